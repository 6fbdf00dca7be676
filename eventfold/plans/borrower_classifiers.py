"""Compare kinds of classifier on the same folds of borrowers."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.operators import models as ml
from eventfold.operators.encoding import fit_mixed
from eventfold.operators.ranking import auc_from_counts
from eventfold.plans.loan_models import FORECAST_CUTOFF, folds, source_features
from eventfold.plans.loans import FOLDS, TERMS, borrowers
from eventfold.session import cut_lineage

COUNTS = ["n_all", "n_last", *[f"term_{t}" for t in TERMS]]
FEATURES = ["age", "sex", "limit", "active_days", *COUNTS, "sum_all", "mean_all", "max_all", "sum_last", "days_since_loan",
            "balance", "monthly"]
HIDDEN_UNITS = 8


def borrower_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower with a profile, loan statistics up to the end of November, and whether they borrowed in December."""
    parts = source_features(spark, data_dir, FORECAST_CUTOFF)
    label = F.coalesce((F.col("loan_sum_next") > 0).cast("double"), F.lit(0.0))
    rows = parts["profile"].join(parts["loans"], "uid", "left").fillna(0, COUNTS)
    return rows.join(borrowers(spark, data_dir).select("uid", label.alias("label")), "uid")


def compare_classifiers(rows: DataFrame, features: list[str], kinds: dict[str, object], n_folds: int) -> DataFrame:
    """Accuracy and AUC of every kind of classifier over the same folds.

    ``rows`` has ``label`` (0 or 1), ``fold`` and the features; each fold is scored by models fitted on the others. Rows
    are ranked by the raw score, so classifiers without probabilities take part as well.
    """
    pairs = [(name, f) for name in kinds for f in range(n_folds)]
    models = ml.fit_together(rows.sparkSession, [
        lambda name=name, f=f: fit_mixed(rows.where(F.col("fold") != f), features, [], kinds[name]) for name, f in pairs])
    scored = cut_lineage(reduce(DataFrame.unionByName, [
        model.transform(rows.where(F.col("fold") == f)).select(
            F.lit(name).alias("model"), "fold", "label", "prediction", vector_to_array("rawPrediction")[1].alias("score"))
        for (name, f), model in zip(pairs, models)]))
    right = scored.groupBy("model", "fold").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("right"))
    per_fold = right.join(auc_from_counts(scored, ["model", "fold"], "label", "score"), ["model", "fold"])
    summary = per_fold.groupBy("model").agg(F.avg("right").alias("accuracy"), F.stddev_samp("right").alias("accuracy_sd"), F.avg("auc").alias("auc"))
    best_first = Window.orderBy(F.col("auc").desc_nulls_last(), "model")  # one row per kind of classifier
    return summary.withColumn("rank", F.row_number().over(best_first))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of five kinds of classifier tells best who will borrow next month."""
    rows = cut_lineage(folds(borrower_label_rows(spark, data_dir)))
    inputs = 2 * len(FEATURES)  # the value of each feature, and whether it was missing
    return compare_classifiers(rows, FEATURES, {
        "logistic": ml.classifier("lr", reg=0.01),
        "forest": ml.classifier("rf", trees=40, depth=6),
        "boosted_trees": ml.classifier("gbt", trees=12, depth=3, rate=0.2),
        "linear_svm": ml.classifier("svm", reg=0.01),
        "feed_forward": ml.classifier("mlp", layers=[inputs, HIDDEN_UNITS, 2], iters=60),
    }, FOLDS)
