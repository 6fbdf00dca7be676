"""The claim forecast of devices: every device once, no ties, and no effect of repeated or reordered points."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventfold.plans.driver_forecast import distinct_scores, driver_risk_forecast


def test_ties_are_broken_without_changing_the_order(spark):
    rows = spark.createDataFrame([(i, [1e-6, 2.0, 2.0000001, 5.0][i % 4]) for i in range(400)], "id int, score double")
    found = distinct_scores(rows, "score", "id").collect()
    assert len({r.score for r in found}) == 400
    assert [r.id for r in sorted(found, key=lambda r: r.score)] == sorted(range(400), key=lambda i: (i % 4, i))


def test_repeated_and_reordered_points_change_no_prediction(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    points = spark.read.parquet(f"{folder}/driving_points.parquet")
    expected = {r.terminal_no: r.prediction for r in driver_risk_forecast(spark, folder).collect()}
    unknown = points.groupBy("terminal_no").agg(F.max("y").alias("y")).where("y IS NULL").collect()
    assert set(expected) == {r.terminal_no for r in unknown} and len(set(expected.values())) == len(expected)
    assert min(expected.values()) > 0
    points.union(points.where("time % 7 = 0")).orderBy(F.rand(3)).write.parquet(f"{tmp_path}/driving_points.parquet")
    assert {r.terminal_no: r.prediction for r in driver_risk_forecast(spark, str(tmp_path)).collect()} == expected
