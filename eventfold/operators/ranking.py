"""Ranks, positions and AUC computed without putting a whole group in one task.

A window ordered over raw rows sends each group to a single task, which is
fine for bounded groups but not for a hot key. These helpers first collapse
rows to one row per (group, value) with counts, run the window over that
much smaller table (its size per group is bounded by the number of distinct
values, not rows), and join the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.session import cut_lineage


def rank_desc(df: DataFrame, groups: list[str], value: str, out: str = "rank") -> DataFrame:
    """SQL ``rank()`` by ``value`` descending within ``groups``, NULLs last.

    Equal values share the smallest rank (1, 1, 3). Computed as one plus the
    number of rows of the group with a larger value.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = counts.withColumn(out, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return _join_null_safe(df, ranked, groups, value)


def _join_null_safe(df: DataFrame, ranked: DataFrame, groups: list[str], value: str) -> DataFrame:
    r = ranked.withColumnRenamed(value, "_v")
    for g in groups:
        r = r.withColumnRenamed(g, f"_g_{g}")
    cond = [F.col(g) == F.col(f"_g_{g}") for g in groups] + [F.col(value).eqNullSafe(F.col("_v"))]
    return df.join(r, cond, "left").drop("_v", *[f"_g_{g}" for g in groups])


def running_sum(rows: DataFrame, groups: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows of the group that come before in ``order``; 0 for the first.

    Rows are dealt to ranges of (group, order), so a large group spans many tasks. Each range is summed up on its own and
    raised by the totals of the group's ranges before it. ``order`` must not repeat within a group. The ranges are
    checkpointed, since Spark may draw others when it reads the rows again.
    """
    ranged = cut_lineage(rows.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    before = F.coalesce(F.sum(value).over(Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ranged.groupBy(*groups, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_range").alias("_of_range"),
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups] + [F.col("_range") == F.col("_of_range")]
    return ranged.withColumn("_before", before).join(offsets, same).withColumn(out, F.col("_before") + F.col("_offset")).select(*rows.columns, out)


def auc_from_counts(scored: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """AUC per group: share of (positive, negative) pairs ranked right, ties worth one half.

    Rows are collapsed to positive and negative counts per (group, score); a
    distributed running sum gives the negatives below each score, so no task
    holds all scores of a group. Groups missing a class get a NULL AUC.
    """
    counts = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
    )
    counts = running_sum(counts, groups, score, "_neg", "_neg_below")
    per_group = counts.groupBy(*groups).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_wins"),
    )
    return per_group.select(
        *groups, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def global_positions(df: DataFrame, order: list, out: str = "pos") -> DataFrame:
    """0-based position of each row in the total order ``order`` (a unique order).

    The rows are range-partitioned by a distributed sort; each partition
    numbers its own rows and adds the row count of the partitions before it.
    Only one count per partition is combined, so no task sees more than its
    own range. The sorted rows are checkpointed with their partition: a second
    sort would sample other range bounds, and counts wouldn't fit the rows.
    """
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(*order)
    local = sorted_df.withColumn("_local", F.row_number().over(w) - 1)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    # One row per partition of the sort: a bounded table, safe to broadcast.
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_offset")


def coupon_aucs(scored: DataFrame) -> DataFrame:
    """AUC of every coupon with both labels, and their unweighted mean on each row.

    ``scored`` has user_id, coupon_id, day, label (1 or 0) and score, one row per receipt. Rows without a label or
    score are left out; repeated rows count each time. Ties are worth one half.
    """
    known = scored.where(F.col("label").isNotNull() & F.col("score").isNotNull())
    per_coupon = auc_from_counts(known, ["coupon_id"], "label", "score").where(F.col("auc").isNotNull())
    return per_coupon.crossJoin(F.broadcast(per_coupon.agg(F.avg("auc").alias("mean_auc"))))  # one row
