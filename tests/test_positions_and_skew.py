"""Row numbering at a size where sorts sample their bounds, and joins with a hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventfold.operators.ranking import global_positions
from eventfold.operators.skew import salted_join
from eventfold.plans.behaviour import downsample
from eventfold.sources.tables import read_table


def test_positions_are_unique_with_columns_beside_the_order(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("order"), F.repeat(F.lit("x"), 20).alias("more"), "id")
    found = global_positions(rows, [F.col("order")]).agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(found) == (300_000, 0, 299_999)


def test_downsampling_keeps_the_exact_number_of_negatives(spark):
    rows = spark.range(400_000).select(F.col("id").alias("user_id"), (F.col("id") % 97).alias("item_id"),
                                       (F.col("id") % 200 == 0).cast("int").alias("label"), F.lit("y").alias("more"))
    kept = downsample(rows).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in kept} == {1: 2_000, 0: 180_000}


def test_a_hot_key_is_dealt_to_several_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), "id")
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    joined = salted_join(rows, counts, ["key"])
    assert joined.where("key = 0").agg(F.count(F.lit(1)), F.min("n"), F.max("n")).first() == (10_000, 10_000, 10_000)
    assert joined.count() == 20_000
    assert salted_join(rows, counts.where("n = 1"), ["key"], "left").where("n IS NULL").count() == 10_000
    assert salted_join(rows, counts.where("n = 1"), ["key"], "left_anti").count() == 10_000
