"""MLlib building blocks shared by the forecasting jobs.

Every model is a ``pyspark.ml`` pipeline (imputation, assembly, estimator),
fitted on executors and saved under the session's output folder, so a job
can reload it and score new rows. Probabilities are read with
``vector_to_array``; nothing but model metadata reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import output_path

SEED = 7
TREES = (DecisionTreeClassifier, GBTClassifier, GBTRegressor, RandomForestClassifier, RandomForestRegressor)
#: Fewest training rows that are worth a task of their own, and most that one task holds.
ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 1_000_000


def fill_features(df: DataFrame, features: list[str], value: float = -1.0) -> DataFrame:
    """Trees and linear models need every input present: NULL and NaN become ``value``."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(value)) for c in features})


def classifier(kind: str, label: str = "label", weight: str | None = None, **params):
    """An MLlib binary classifier by short name: gbt, rf, lr (with ``penalty`` 'l1' or 'l2'), svm or mlp."""
    common = {"featuresCol": "features", "labelCol": label}
    if kind == "gbt":
        est = GBTClassifier(maxIter=params.get("trees", 30), maxDepth=params.get("depth", 5),
                            subsamplingRate=params.get("rows", 0.8), featureSubsetStrategy=params.get("cols", "0.8"),
                            stepSize=params.get("rate", 0.1), minInstancesPerNode=params.get("min_rows", 1),
                            seed=SEED, **common)
    elif kind == "rf":
        est = RandomForestClassifier(numTrees=params.get("trees", 40), maxDepth=params.get("depth", 8),
                                     subsamplingRate=params.get("rows", 1.0), featureSubsetStrategy=params.get("cols", "auto"),
                                     seed=SEED, **common)
    elif kind == "lr":
        l1 = params.get("penalty", "l2") == "l1"
        est = LogisticRegression(regParam=params.get("reg", 0.01), elasticNetParam=1.0 if l1 else 0.0,
                                 maxIter=params.get("iters", 100), **common)
    elif kind == "svm":
        est = LinearSVC(regParam=params.get("reg", 0.01), maxIter=params.get("iters", 100), **common)
    elif kind == "mlp":
        est = MultilayerPerceptronClassifier(layers=params["layers"], maxIter=params.get("iters", 200), seed=SEED,
                                             **common)
    else:
        raise ValueError(f"unknown classifier {kind}")
    if weight is not None and kind in ("gbt", "rf", "lr", "svm"):
        est = est.setWeightCol(weight)
    return est


def regressor(kind: str, label: str = "label", **params):
    """An MLlib regressor by short name: gbt (squared or absolute loss), rf, or linear (elastic net)."""
    common = {"featuresCol": "features", "labelCol": label}
    if kind == "gbt":
        return GBTRegressor(maxIter=params.get("trees", 30), maxDepth=params.get("depth", 4),
                            lossType=params.get("loss", "squared"), stepSize=params.get("rate", 0.1),
                            subsamplingRate=params.get("rows", 0.8), seed=SEED, **common)
    if kind == "rf":
        return RandomForestRegressor(numTrees=params.get("trees", 40), maxDepth=params.get("depth", 6), seed=SEED,
                                     **common)
    if kind == "linear":
        return LinearRegression(regParam=params.get("reg", 0.01), elasticNetParam=params.get("l1_ratio", 0.0),
                                maxIter=params.get("iters", 100), **common)
    raise ValueError(f"unknown regressor {kind}")


def pipeline(features: list[str], estimator, scale: bool = False) -> Pipeline:
    stages = [VectorAssembler(inputCols=features, outputCol="features_raw" if scale else "features",
                              handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True))
    stages.append(estimator)
    return Pipeline(stages=stages)


def fit(df: DataFrame, features: list[str], estimator, scale: bool = False) -> PipelineModel:
    """Fit a pipeline. Trees learn from a stored copy of their inputs in as few partitions as it needs."""
    if not isinstance(estimator, TREES):
        return pipeline(features, estimator, scale).fit(df)
    others = [estimator.getOrDefault(p) for p in ("labelCol", "weightCol") if estimator.hasParam(p) and estimator.isDefined(p)]
    train = df.select(*dict.fromkeys([*features, *others])).persist()
    try:
        return pipeline(features, estimator, scale).fit(gathered(train, train.count()))
    finally:
        train.unpersist()


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "probability_1") -> DataFrame:
    """Rows of ``df`` with P(class 1) from a fitted classifier pipeline."""
    scored = model.transform(df).withColumn("_p1", vector_to_array("probability")[1])
    return scored.drop("features", "features_raw", "rawPrediction", "probability", "prediction").withColumnRenamed(
        "_p1", out)


def predicted_value(model: PipelineModel, df: DataFrame, out: str = "prediction_value") -> DataFrame:
    scored = model.transform(df).withColumn("_pred", F.col("prediction"))
    return scored.drop("features", "features_raw", "prediction").withColumnRenamed("_pred", out)


def gathered(train: DataFrame, rows: int) -> DataFrame:
    """Training rows in no more partitions than they need. Trees take a Spark job per level, so idle tasks add up.

    Beyond two tasks per core, more rows make the tasks larger up to ``MOST_ROWS_PER_TASK``, and then more.
    """
    enough = min(rows // ROWS_PER_TASK, 2 * train.sparkSession.sparkContext.defaultParallelism)
    return train.coalesce(max(enough, rows // MOST_ROWS_PER_TASK, 1))


def fit_together(spark, fits: list[Callable], at_once: int = 8) -> list:
    """Run independent fits side by side and return their results in order.

    One fit is a long row of short Spark jobs, so a single one leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda fit: inheritable_thread_target(spark)(fit)(), fits))


def save_and_reload(model: PipelineModel, name: str, spark) -> PipelineModel:
    """Save a fitted pipeline under the output folder (replacing it) and load it back."""
    path = output_path(spark, f"models/{name}")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def tree_importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the pipeline's tree model, summing to 1."""
    imp = model.stages[-1].featureImportances
    total = float(sum(imp.toArray())) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, imp.toArray())]
