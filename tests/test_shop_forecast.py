"""The purchase-date forecast ranks all users, beats the frequency baseline, and picks days by expected closeness."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from eventfold.plans import shop_models
from eventfold.session import output_path


def test_forecast_beats_the_frequency_baseline(spark, data_root):
    out = shop_models.purchase_date_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
    assert len({r.user_id for r in out}) == len(out)
    assert all(dt.date(2025, 8, 1) <= r.pred_date <= dt.date(2025, 8, 31) for r in out)
    checks = spark.read.parquet(output_path(spark, "purchase_date_forecast_metrics")).collect()
    assert {c.check for c in checks} == {"validation", "forecast"}
    assert all(c.model_score > c.baseline_score for c in checks)


def test_likely_first_day_is_the_best_of_all_days(spark):
    chances = [0.0, 0.2, 0.5, 0.9, 0.99, 1.0]
    rows = spark.createDataFrame([(c,) for c in chances], "chance double")
    found = [r.day for r in rows.select("chance", shop_models.likely_first_day(F.col("chance"), dt.date(2025, 2, 1)).alias("day"))
             .orderBy("chance").collect()]
    for chance, day in zip(chances, found):
        rate = -math.log(max(1 - chance, 1e-9)) / 28
        gain = {d: sum(math.exp(-rate * f) * 10 / (10 + (d - f) ** 2) for f in range(1, 29)) for d in range(1, 29)}
        assert gain[day] >= max(gain.values()) - 1e-9
    assert found == sorted(found, reverse=True)
