"""Purchase-date forecast: who orders a target category next month, and on which day.

Order lines are first reduced to one summary row per user and month. Each
summary is then tagged with the later months it is history for, so the features of every training month come from one
aggregation over a table of users x months, never from the raw lines again.
A classifier ranks users by the chance of a target order in the month. The same chance gives the day of the first one,
which comes earlier for those who order often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import count_if
from eventfold.operators import models as ml
from eventfold.plans.shop_orders import (
    BASELINE_K, FORECAST_MONTH, closeness, first_target_days, frequency_baseline, is_target, orders, ranked_date_scores,
)
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store, write_delimited

FIRST_TRAIN_MONTH = dt.date(2024, 12, 1)
VALIDATION_MONTH = dt.date(2025, 7, 1)
SHOP_FEATURES = ["tgt_1", "tgt_2", "tgt_3", "tgt_6", "tgt_all", "any_1", "any_3", "qty_3", "months_tgt",
                 "since_tgt", "since_any", "mean_dom"]


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first
    while m <= last:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Per user and month: target orders, any orders, target quantity, first target day, last days."""
    m = F.trunc("o_date", "month")
    return lines.groupBy("user_id", m.alias("month")).agg(
        F.count_distinct(F.when(is_target(), F.col("o_id"))).alias("tgt"),
        F.count_distinct("o_id").alias("any"),
        F.coalesce(F.sum(F.when(is_target(), F.col("o_sku_num"))), F.lit(0)).alias("qty"),
        F.min(F.when(is_target(), F.col("o_date"))).alias("first_tgt"),
        F.max(F.when(is_target(), F.col("o_date"))).alias("last_tgt"),
        F.max("o_date").alias("last_any"))


def month_rows(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """Feature rows per (user, target month) for all users with an order before it, with labels."""
    summ = monthly_summary(lines)
    targets = F.array(*[F.lit(t) for t in months])
    ahead = F.filter(targets, lambda t: t > F.col("month"))
    hist = summ.select("*", F.explode(ahead).alias("target_month"))
    age = F.months_between("target_month", "month")

    def tsum(c, k):
        return F.coalesce(F.sum(F.when(age <= k, F.col(c))), F.lit(0))

    feats = hist.groupBy("user_id", "target_month").agg(
        tsum("tgt", 1).alias("tgt_1"), tsum("tgt", 2).alias("tgt_2"), tsum("tgt", 3).alias("tgt_3"),
        tsum("tgt", 6).alias("tgt_6"), F.sum("tgt").alias("tgt_all"), tsum("any", 1).alias("any_1"),
        tsum("any", 3).alias("any_3"), tsum("qty", 3).alias("qty_3"), count_if(F.col("tgt") > 0).alias("months_tgt"),
        F.datediff("target_month", F.max("last_tgt")).alias("since_tgt"),
        F.datediff("target_month", F.max("last_any")).alias("since_any"),
        F.avg(F.dayofmonth("first_tgt")).alias("mean_dom"))
    label = summ.filter(F.col("tgt") > 0).select(
        "user_id", F.col("month").alias("target_month"), F.dayofmonth("first_tgt").cast("double").alias("first_dom"))
    rows = feats.join(label, ["user_id", "target_month"], "left").withColumn(
        "label", F.col("first_dom").isNotNull().cast("double"))
    return ml.fill_features(rows, SHOP_FEATURES)


def likely_first_day(chance: Column, month: dt.date) -> Column:
    """The day of ``month`` expected to score best as the first order of someone who orders in it with this chance.

    Orders that fall at random through a month, with a chance of none of 1 - ``chance``, come at the rate -ln(1 - ``chance``);
    the chance that the first is still to come falls by that rate. Of equally good days the first is taken.
    """
    days = F.sequence(F.lit(1), F.dayofmonth(F.last_day(F.lit(month))))
    rate = -F.log(F.greatest(1 - chance, F.lit(1e-9))) / F.size(days)
    gain = lambda day: F.aggregate(days, F.lit(0.0), lambda total, first: total + F.exp(-rate * first) * closeness(day - first))
    return -F.array_max(F.transform(days, lambda day: F.struct(gain(day).alias("gain"), (-day).alias("early"))))["early"]


def forecast_month(rows: DataFrame, month: dt.date, k: int = BASELINE_K) -> DataFrame:
    """Rank users of ``month`` by P(target order), learned from earlier months, and predict the day."""
    train = rows.filter(F.col("target_month") < F.lit(month))
    score = rows.filter(F.col("target_month") == F.lit(month))
    model = ml.fit(train, SHOP_FEATURES, ml.classifier("lr"), scale=True)
    order = [F.col("probability").desc(), F.col("user_id")]
    top = ml.positive_probability(model, score, "probability").orderBy(*order).limit(k)
    return top.select("user_id", F.date_add(F.lit(month), likely_first_day(F.col("probability"), month) - 1).alias("pred_date"),
                      F.row_number().over(Window.orderBy(*order)).alias("rank"))


def purchase_date_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50,000 users most likely to order a target category in August 2025, ranked, with a predicted day.

    Validation (July, trained on earlier months) and the August result are
    both scored with the ranked date metric next to the frequency baseline;
    the label never enters the features.
    """
    lines = orders(spark, data_dir)
    rows = cut_lineage(month_rows(lines, _months(FIRST_TRAIN_MONTH, FORECAST_MONTH)))
    report = []
    for name, month in (("validation", VALIDATION_MONTH), ("forecast", FORECAST_MONTH)):
        pred = forecast_month(rows, month)
        if month == FORECAST_MONTH:
            pred = out = store(pred, "purchase_date_forecast")
        actual = first_target_days(lines, month)
        ours = ranked_date_scores(pred, actual).select(F.lit(name).alias("check"), F.col("score").alias("model_score"))
        base = ranked_date_scores(frequency_baseline(lines, month), actual).select(F.col("score").alias("baseline_score"))
        report.append(ours.crossJoin(base))
    store(report[0].unionByName(report[1]), "purchase_date_forecast_metrics")
    write_delimited(out, "purchase_date_forecast_submission", sep=",", header=True)
    return out
