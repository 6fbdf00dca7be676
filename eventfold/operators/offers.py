"""Per-entity coupon features: history counts, outcome mixes and redemption profiles.

Each profile is one hash aggregate with conditional expressions, so Spark
combines map-side before the shuffle: a hot merchant costs one partial row
per task, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import count_if, safe_ratio
from eventfold.functions.offers import HORIZON_DAYS, days_to_use, is_timely
from eventfold.operators.skew import salted_join
from eventfold.operators.snapshots import history_rows, window_rows

def is_coupon():
    """Rows that carry a coupon: unused or used."""
    return F.col("kind").isin("unused", "used")


def is_used():
    """Coupon rows that were paid, at any delay."""
    return F.col("kind") == "used"


def history_counts(history: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """received = coupon rows, used = used rows (any delay), per snapshot and keys."""
    return history.groupBy("snapshot", *keys).agg(
        count_if(is_coupon()).alias(f"{prefix}_received"),
        count_if(is_used()).alias(f"{prefix}_used"),
    )


def offer_training_rows(log: DataFrame, snaps: DataFrame) -> DataFrame:
    """Labelled coupon receipts of each label window with history and window features.

    One row per coupon row received in a window (repeats stay repeats). The
    pair counts are aggregated first; user and merchant totals are rolled up
    from that much smaller table instead of re-aggregating the log.
    """
    hist = history_rows(log, snaps)
    pair = history_counts(hist, ["user_id", "merchant_id"], "pair")
    user = pair.groupBy("snapshot", "user_id").agg(
        F.sum("pair_received").alias("user_received"), F.sum("pair_used").alias("user_used"))
    merchant = pair.groupBy("snapshot", "merchant_id").agg(
        F.sum("pair_received").alias("merchant_received"), F.sum("pair_used").alias("merchant_used"))

    win = window_rows(log, snaps)
    # Look-ahead counts of the label window: rows per (user, coupon, day), then per (user, coupon).
    day_counts = win.groupBy("snapshot", "user_id", "coupon_id", "date_received").agg(
        F.count(F.lit(1)).alias("lw_same_day"))
    # At most one row per day of the window per group, so this window stays small.
    day_counts = day_counts.withColumn(
        "lw_pair_coupon",
        F.sum("lw_same_day").over(Window.partitionBy("snapshot", "user_id", "coupon_id")),
    )

    rows = (
        win.select(
            "snapshot", "user_id", "merchant_id", "coupon_id", "date_received",
            is_timely().cast("int").alias("label"),
            "price_rate", "distance",
            (F.weekday("date_received") + 1).alias("weekday"),
        )
        .join(user, ["snapshot", "user_id"], "left")
        .join(pair, ["snapshot", "user_id", "merchant_id"], "left")
        .join(day_counts, ["snapshot", "user_id", "coupon_id", "date_received"], "left")
    )
    rows = salted_join(rows, merchant, ["snapshot", "merchant_id"], "left")
    counts = ["user_received", "user_used", "merchant_received", "merchant_used",
              "pair_received", "pair_used", "lw_pair_coupon", "lw_same_day"]
    return rows.select(
        "snapshot", "user_id", "merchant_id", "coupon_id", "date_received", "label",
        "price_rate", "distance", "weekday",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def outcome_mix(log: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and shares of plain, unused and used rows; used over received (-1 if none)."""
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("kind") == "plain").alias("plain"),
        count_if(F.col("kind") == "unused").alias("unused"),
        count_if(F.col("kind") == "used").alias("used"),
    ).select(
        *keys, "rows", "plain", "unused", "used",
        safe_ratio("plain", "rows").alias("plain_share"),
        safe_ratio("unused", "rows").alias("unused_share"),
        safe_ratio("used", "rows").alias("used_share"),
        safe_ratio("used", F.col("unused") + F.col("used"), on_zero=-1.0).alias("used_rate"),
    )


def threshold_band_profile(log: DataFrame, keys: list[str], edges=(50.0, 200.0, 500.0)) -> DataFrame:
    """Receipts and timely uses of threshold coupons per left-closed spend band.

    timely_share is the band's share of the entity's timely uses over all
    bands, computed with a window over the (small) per-band table.
    """
    band = F.lit(0)
    for i, e in enumerate(edges, start=1):
        band = F.when(F.col("threshold") >= e, F.lit(i)).otherwise(band)
    coupons = log.filter(is_coupon() & F.col("threshold").isNotNull()).withColumn("band", band.cast("int"))
    per_band = coupons.groupBy(*keys, "band").agg(
        F.count(F.lit(1)).alias("received"),
        count_if(is_timely()).alias("timely"),
    )
    total = F.sum("timely").over(Window.partitionBy(*keys))
    return per_band.select(
        *keys, "band", "received", "timely",
        safe_ratio("timely", "received").alias("timely_rate"),
        safe_ratio(F.col("timely"), total).alias("timely_share"),
    )


def redemption_profile(log: DataFrame, key: str, other: str = "user_id") -> DataFrame:
    """Receipts, timely and late uses, and what timely uses look like, per ``key``."""
    coupons = log.filter(is_coupon()).withColumns({
        "_timely": is_timely(),
        "_days": days_to_use(),
    })
    t = F.col("_timely")
    saving = F.lit(1.0) - F.col("price_rate")
    return coupons.groupBy(key).agg(
        F.count(F.lit(1)).alias("received"),
        count_if(t).alias("timely"),
        count_if(is_used() & ~t).alias("late"),
        F.avg(F.when(t, saving)).alias("saving_mean"),
        F.min(F.when(t, saving)).alias("saving_min"),
        F.max(F.when(t, saving)).alias("saving_max"),
        F.avg(F.when(t, F.col("distance") / 10.0)).alias("distance_mean"),
        F.avg(F.when(t, F.lit(1.0) - F.col("_days") / float(HORIZON_DAYS))).alias("speed_mean"),
        F.count_distinct(F.when(t, F.col(other))).alias("timely_users"),
        F.count_distinct(F.when(t, F.col("coupon_id"))).alias("timely_coupons"),
    ).select(
        key, "received", "timely", "late",
        safe_ratio("timely", "received").alias("rate"),
        "saving_mean", "saving_min", "saving_max", "distance_mean", "speed_mean",
        F.col("timely_users").cast("bigint"), F.col("timely_coupons").cast("bigint"),
        safe_ratio("timely", "timely_users").alias("uses_per_user"),
    )


def offer_history(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per coupon (or user and coupon): received, timely, rate, speed with unused as 15 days."""
    coupons = log.filter(is_coupon())
    t = is_timely()
    d = F.when(t, days_to_use()).otherwise(F.lit(HORIZON_DAYS))
    return coupons.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("received"),
        count_if(t).alias("timely"),
        F.avg(d).alias("_mean_days"),
    ).select(
        *keys, "received", "timely",
        safe_ratio("timely", "received").alias("rate"),
        (F.lit(1.0) - F.col("_mean_days") / float(HORIZON_DAYS)).alias("speed"),
    )


def plain_purchase_share(log: DataFrame, keys: list[str]) -> DataFrame:
    """Plain purchases against plain plus timely coupon purchases (-2 when none)."""
    return log.groupBy(*keys).agg(
        count_if(F.col("kind") == "plain").alias("plain"),
        count_if(is_timely()).alias("timely"),
    ).select(
        *keys, "plain", "timely", (F.col("plain") + F.col("timely")).alias("total"),
        safe_ratio("plain", F.col("plain") + F.col("timely"), on_zero=-2.0).alias("share"),
    )


def share_of_parent(log: DataFrame) -> DataFrame:
    """A user-merchant pair's timely uses as a share of its user's and its merchant's."""
    pairs = log.filter(is_coupon()).groupBy("user_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("received"),
        count_if(is_timely()).alias("timely"),
    )
    # Parent totals are joined back with the pairs of a hot merchant dealt to several tasks.
    user_t = pairs.groupBy("user_id").agg(F.sum("timely").alias("_user_t"))
    merchant_t = pairs.groupBy("merchant_id").agg(F.sum("timely").alias("_merchant_t"))
    return salted_join(pairs.join(user_t, "user_id"), merchant_t, ["merchant_id"]).select(
        "user_id", "merchant_id", "received", "timely",
        safe_ratio("timely", "_user_t").alias("user_share"),
        safe_ratio("timely", "_merchant_t").alias("merchant_share"),
    )


def label_window_activity(log: DataFrame, snaps: DataFrame) -> DataFrame:
    """Look-ahead counts of each label window per user: receipts, coupons, merchants."""
    win = window_rows(log, snaps)
    return win.groupBy("snapshot", "user_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_distinct("coupon_id").cast("bigint").alias("coupons"),
        F.count_distinct("merchant_id").cast("bigint").alias("merchants"),
    )
