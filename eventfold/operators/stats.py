"""Exact statistics that stay distributed: quantiles, modes and moments.

``group_quantiles`` gives exact quantiles with linear interpolation at
position p(n-1) (the common "type 7" definition; the median of an even count
is the mean of the two middle values). Instead of gathering each group's
values into one buffer, it counts every distinct value, sums the counts up in
order across the cluster, and picks the values that hold the two places around
each requested quantile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.ranking import running_sum
from eventfold.operators.skew import salted_join


def _pname(p: float) -> str:
    return f"q{p:g}".replace(".", "_")


def group_quantiles(df: DataFrame, groups: list[str], value: str, probs, names=None) -> DataFrame:
    """One row per group with exact interpolated quantiles of ``value`` (NULLs ignored, as are rows with a NULL group).

    Output columns are ``groups`` then one column per probability, named by
    ``names`` or ``q0_25``-style names.
    """
    names = list(names or [_pname(p) for p in probs])
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    if not groups:
        rows = rows.withColumn("_g", F.lit(0))
        gcols = ["_g"]
    else:
        gcols = list(groups)
    counts = rows.groupBy(*gcols, "_v").agg(F.count(F.lit(1)).alias("_n"))
    placed = running_sum(counts, gcols, "_v", "_n", "_start")
    places = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("_size") - 1)).alias("h")) for i, p in enumerate(probs)])
    targets = counts.groupBy(*gcols).agg(F.sum("_n").alias("_size")).select(*gcols, places.alias("_t"))

    def weight(t: Column) -> Column:
        """How much of this value goes into the quantile between its two neighbouring places."""
        def holds(place: Column) -> Column:
            return (F.col("_start") <= place) & (place < F.col("_start") + F.col("_n"))

        above = t["h"] - F.floor(t["h"])
        return F.when(holds(F.floor(t["h"])), 1 - above).otherwise(0.0) + F.when(holds(F.ceil(t["h"])), above).otherwise(0.0)

    near = salted_join(placed, targets, gcols).select(
        *gcols, "_v", F.explode(F.transform("_t", lambda t: F.struct(t["i"].alias("i"), weight(t).alias("w")))).alias("_p")).where("_p.w > 0")
    picked = near.groupBy(*gcols, F.col("_p.i").alias("_i")).agg(F.sum(F.col("_v") * F.col("_p.w")).alias("_q"))
    wide = picked.groupBy(*gcols).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n)
                                        for i, n in enumerate(names)])
    if not groups:
        wide = wide.drop("_g")
    return wide


def quantile_row(df: DataFrame, value: str, probs, names=None) -> DataFrame:
    """A one-row table of exact interpolated quantiles of one column."""
    names = list(names or [_pname(p) for p in probs])
    got = group_quantiles(df, [], value, probs, names)
    return _one_row(df, got, names)


def _one_row(df: DataFrame, got: DataFrame, names: list[str]) -> DataFrame:
    """``got`` as exactly one row; a table without values yields a row of NULLs."""
    one = df.sparkSession.range(1).select(F.lit(1).alias("_k"))
    return one.join(got.withColumn("_k", F.lit(1)), "_k", "left").select(*names)


def mode_of(df: DataFrame, value: str, groups: list[str] | None = None, exclude=None) -> DataFrame:
    """Most frequent value per group (smallest value on ties), NULLs and ``exclude`` left out."""
    groups = groups or []
    rows = df.filter(F.col(value).isNotNull())
    if exclude is not None:
        rows = rows.filter(F.col(value) != F.lit(exclude))
    counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*groups).agg(F.max(F.struct(F.col("_n"), (-F.col(value)).alias("_neg"))).alias("_b"))
    return best.select(*groups, (-F.col("_b._neg")).alias(value))


def unmask(c) -> Column:
    """Money masked as log5(x + 1), back to x."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pow(F.lit(5.0), c) - F.lit(1.0)


def mask(c) -> Column:
    """x masked as log5(x + 1)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.log(5.0, c + F.lit(1.0))
