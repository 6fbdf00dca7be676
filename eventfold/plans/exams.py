"""Health exams: a table of mixed columns with gaps, cleaned, encoded, stacked and blended into one forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_unit
from eventfold.operators import frames
from eventfold.operators import models as ml
from eventfold.operators.encoding import fit_mixed
from eventfold.operators.stacking import Fitter, out_of_fold_scores
from eventfold.plans.loans import HOLDOUT_FRACTION
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store, write_delimited
from eventfold.sources.tables import read_table

SKEWED = ["triglyceride", "alt", "ast", "creatinine", "hepatitis_antigen"]
SMOKING = {"从不": 0, "已戒": 1, "吸烟": 2}
TEXTS = ["sex", "clinic", "smoking", "area", "age_band"]
#: Weight of the stacked prediction in the blend; the forest has the rest.
STACK_WEIGHT = 0.7


def exam_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned exams with derived columns, and ``label``, the log of the glucose value (NULL where it is to be predicted)."""
    rows = frames.sentinels_to_null(read_table(spark, data_dir, "health_exams"), sentinels=("??",))
    rows = rows.withColumn("exam_date", F.try_to_date("exam_date", "d/M/yyyy"))
    rows = frames.calendar_features(rows, "exam_date", "exam_").drop("exam_date")
    rows = frames.log_transform(rows, SKEWED)
    rows = frames.map_values(rows, "smoking", SMOKING, out="smoking_level")
    rows = frames.bin_fixed(rows, "age", [30, 40, 50, 60, 70], out="age_band")
    rows = frames.extract_category(rows, "clinic", "^(城)", aliases={"城": "town"}, out="area")
    fat = F.col("cholesterol") - F.col("hdl")
    return rows.withColumns({"other_cholesterol": fat, "label": F.when(F.col("glucose") > 0, F.log("glucose"))})


def _fitter(numbers: list[str], estimator) -> Fitter:
    def fit(train: DataFrame):
        model = fit_mixed(train, numbers, TEXTS, estimator)
        return lambda rows: model.transform(rows).select(*rows.columns, F.col("prediction").alias("score"))
    return fit


def stack_and_blend(train: DataFrame, rows: DataFrame, numbers: list[str]) -> tuple[DataFrame, DataFrame]:
    """Predict ``label`` of ``rows`` by every model and by their blend; also the first-level scores that were learned from.

    Boosted trees and an elastic net score the training rows out of fold, and a linear model learns how far to trust
    each. Its prediction is blended with that of a forest fitted on all training rows.
    """
    bases = {"boosted": _fitter(numbers, ml.regressor("gbt", trees=12, depth=3, rate=0.25)),
             "elastic_net": _fitter(numbers, ml.regressor("linear", reg=0.01, l1_ratio=0.5))}
    scored, first = out_of_fold_scores(train, rows, bases, "exam_id")
    second = ml.fit(scored.join(train.select("exam_id", "label"), "exam_id"), list(bases), ml.regressor("linear", reg=0.0))
    stacked = ml.predicted_value(second, first, "stack")
    forest = _fitter(numbers, ml.regressor("rf", trees=40, depth=7))(train)
    found = forest(rows).select("exam_id", F.col("score").alias("forest")).join(stacked, "exam_id")
    blend = STACK_WEIGHT * F.col("stack") + (1 - STACK_WEIGHT) * F.col("forest")
    levels = frames.union_tagged({"train": scored, "predict": first})
    return found.select("exam_id", *bases, "stack", "forest", blend.alias("blend")), levels


def tabular_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood glucose of the exams that lack it, from all their other columns.

    The whole job runs twice: first without a fifth of the known exams, to report half the mean squared error of every
    model on them next to that of the training mean, then on all known exams. The first-level scores, the errors and
    the predictions are written.
    """
    rows = cut_lineage(exam_features(spark, data_dir))
    numbers = frames.select_features(rows, drop=["exam_id", "glucose", "label", "age_band"], numeric_only=True).columns
    known, unknown = rows.where("label IS NOT NULL"), rows.where("glucose IS NULL")
    held_out = keyed_unit("exam_id") < HOLDOUT_FRACTION
    train, hold = known.where(~held_out), known.where(held_out)
    tried, _ = stack_and_blend(train, hold, numbers)
    models = [c for c in tried.columns if c != "exam_id"]
    checked = tried.join(hold.select("exam_id", "glucose"), "exam_id").crossJoin(train.agg(F.avg("glucose").alias("_mean")))  # one row
    guesses = {**{m: F.exp(m) for m in models}, "training_mean": F.col("_mean")}
    errors = checked.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), ((p - F.col("glucose")) ** 2 / 2).alias("error")) for m, p in guesses.items()])).alias("e"))
    store(errors.groupBy("e.model").agg(F.avg("e.error").alias("half_mse")), "tabular_forecast_metrics")
    predicted, levels = stack_and_blend(known, unknown, numbers)
    store(levels, "tabular_forecast_first_level")
    out = store(predicted.select("exam_id", F.exp("blend").alias("prediction")), "tabular_forecast")
    write_delimited(out, "tabular_forecast_submission", order=["exam_id"])
    return out
