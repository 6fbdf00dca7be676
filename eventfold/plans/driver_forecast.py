"""Forecast the claim value of devices from how they were driven."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_unit
from eventfold.operators import models as ml
from eventfold.operators.encoding import fit_mixed
from eventfold.operators.ranking import global_positions
from eventfold.plans.driving import driver_feature_table
from eventfold.plans.loans import HOLDOUT_FRACTION
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store, write_delimited

#: The smallest claim value that is forecast.
LEAST_CLAIM = 1e-6


def distinct_scores(rows: DataFrame, score: str, key: str) -> DataFrame:
    """Raise positive scores by less than a millionth, so that no two are the same and their order stays; ties go by ``key``."""
    count = rows.agg(F.count(F.lit(1)).alias("_count"))
    placed = global_positions(rows, [F.col(score), F.col(key)], "_place").crossJoin(F.broadcast(count))  # one row
    return placed.withColumn(score, F.col(score) * (1 + 1e-6 * F.col("_place") / F.col("_count"))).drop("_place", "_count")


def driver_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A claim value for every device that has none yet, all different, since they are ranked by it.

    A ridge regression learns the log of the claims from speed, height, hours, calls and sessions. Its features and
    predictions are rounded, so neither repeated points nor their order change a prediction. The error on a fifth of
    the known devices is written next to that of the training mean.
    """
    table = driver_feature_table(spark, data_dir)
    features = [c for c in table.columns if c not in ("terminal_no", "y")]
    rows = cut_lineage(table.select("terminal_no", *[F.round(c, 9).alias(c) for c in features], "y").withColumn(
        "label", F.log1p(F.greatest("y", F.lit(0.0)))))
    known, held_out = rows.where("y IS NOT NULL"), keyed_unit("terminal_no") < HOLDOUT_FRACTION

    def fit(train: DataFrame):
        return fit_mixed(train, features, [], ml.regressor("linear", reg=0.5))

    def claim(model, devices: DataFrame) -> DataFrame:
        value = F.greatest(F.round(F.expm1("prediction"), 6), F.lit(LEAST_CLAIM))
        return model.transform(devices).select("terminal_no", "y", value.alias("prediction"))

    train = known.where(~held_out)
    checked = claim(fit(train), known.where(held_out)).crossJoin(train.agg(F.avg("y").alias("_mean")))  # one row
    store(checked.agg(F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)).alias("rmse"),
                      F.sqrt(F.avg((F.col("_mean") - F.col("y")) ** 2)).alias("training_mean_rmse")), "driver_risk_forecast_metrics")
    model = ml.save_and_reload(fit(known), "driver_risk_forecast", spark)
    predicted = claim(model, rows.where("y IS NULL")).drop("y")
    out = store(distinct_scores(predicted, "prediction", "terminal_no"), "driver_risk_forecast")
    write_delimited(out, "driver_risk_forecast_submission", order=["prediction"])
    return out
