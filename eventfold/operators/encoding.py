"""Model pipelines over tables of mixed columns: numbers with gaps and outliers, text with unseen and missing values."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.models import gathered

#: Readings beyond these quantiles of the training rows are pulled back to them.
LOW, HIGH = 0.005, 0.995
MISSING = "(missing)"


def fit_mixed(train: DataFrame, numbers: list[str], texts: list[str], estimator) -> PipelineModel:
    """Fit ``estimator`` on ``features`` made of number and text columns; the pipeline encodes new rows by itself.

    All that the encoding knows comes from ``train``. A missing number becomes the training median and sets an
    indicator; outliers are pulled back to the training range, and everything is scaled. A text value gets an
    indicator of its own, and so do missing text and, together, all values that ``train`` doesn't have. Columns
    may be empty throughout. Text columns should have few distinct values: their list passes through the driver.
    """
    def known(c: str) -> F.Column:
        return F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None))

    found = train.agg(F.count(F.lit(1)).alias("__rows"), *[F.percentile_approx(known(c), [LOW, 0.5, HIGH], 10_000).alias(c) for c in numbers]).first()
    columns = []
    for c in numbers:
        low, middle, high = found[c] or (0.0, 0.0, 0.0)
        value = f"nanvl(CAST(`{c}` AS DOUBLE), NULL)"
        columns.append(f"coalesce(least(greatest({value}, {low!r}D), {high!r}D), {middle!r}D) AS `{c}__number`")
        columns.append(f"CAST({value} IS NULL AS DOUBLE) AS `{c}__gap`")
    columns += [f"coalesce(nullif(CAST(`{c}` AS STRING), ''), '{MISSING}') AS `{c}__text`" for c in texts]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")]
    inputs = [f"{c}__{part}" for c in numbers for part in ("number", "gap")]
    if texts:
        stages += [
            StringIndexer(inputCols=[f"{c}__text" for c in texts], outputCols=[f"{c}__index" for c in texts], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}__index" for c in texts], outputCols=[f"{c}__flags" for c in texts], dropLast=False)]
        inputs += [f"{c}__flags" for c in texts]
    stages += [VectorAssembler(inputCols=inputs, outputCol="features__raw"),
               StandardScaler(inputCol="features__raw", outputCol="features", withMean=True), estimator]
    return Pipeline(stages=stages).fit(gathered(train, found["__rows"]))
