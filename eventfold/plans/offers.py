"""Coupon-log jobs: ingest, the labelled training table and per-entity profiles.

Every job takes ``(spark, data_dir)``, reads the raw tables of that folder with
their declared schemas and returns a DataFrame. Jobs that store a table write
it under the session's output folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import count_if, safe_ratio
from eventfold.functions.offers import is_timely
from eventfold.operators import offers as ops
from eventfold.operators.snapshots import OFFER_SNAPSHOTS, snapshot_table
from eventfold.plans.sqltext import TIMELY, VALID_OFFLINE, VALID_ONLINE
from eventfold.sources.offers import (
    OFFLINE_COLUMNS, ONLINE_COLUMNS, quarantined, type_offline, type_online, valid_offline, valid_online,
)
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store
from eventfold.sources.tables import SCHEMAS, read_table


def _raw_columns(name: str) -> list[str]:
    return [part.strip().split(" ")[0].strip("`") for part in SCHEMAS[name].split(",")]


def offline_log(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Typed, valid offline coupon rows.

    Jobs that read the log in several branches (history, label window,
    window counts) pass ``materialize`` to type it once into a reliable
    checkpoint instead of re-parsing the raw text in every branch.
    """
    log = valid_offline(read_table(spark, data_dir, "offline_offers"))
    return cut_lineage(log) if materialize else log


def online_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, valid online rows (not stored)."""
    return valid_online(read_table(spark, data_dir, "online_offers"))


def offline_offer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the raw offline log; store it by month, set bad rows aside.

    The typed table is partitioned by the month of the row's final date
    (payment, else receipt) so month-bounded history slices prune files. A
    rerun overwrites both tables.
    """
    raw = read_table(spark, data_dir, "offline_offers")
    typed = type_offline(raw).persist()
    store(quarantined(typed, _raw_columns("offline_offers")), "offline_offers_quarantine")
    valid = typed.filter(F.col("reason").isNull()).select(
        "user_id", "merchant_id", *[F.col(f"t_{c}").alias(c) for c in OFFLINE_COLUMNS[2:]])
    month = F.date_format(F.coalesce("date_pay", "date_received"), "yyyy-MM")
    written = store(valid.withColumn("month", month), "offline_offers_typed", partition_by=["month"])
    typed.unpersist()
    return written.select(*OFFLINE_COLUMNS)


def online_offer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the raw online log; store it and the quarantined rows."""
    raw = read_table(spark, data_dir, "online_offers")
    typed = type_online(raw).persist()
    store(quarantined(typed, _raw_columns("online_offers")), "online_offers_quarantine")
    valid = typed.filter(F.col("reason").isNull()).select(
        "user_id", "merchant_id", "action", *[F.col(f"t_{c}").alias(c) for c in ONLINE_COLUMNS[3:]])
    written = store(valid, "online_offers_typed")
    typed.unpersist()
    return written.select(*ONLINE_COLUMNS)


def offer_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled coupon receipts of snapshots A and B with history and window features.

    Written partitioned by snapshot, so each snapshot's training rows can be
    read alone.
    """
    rows = ops.offer_training_rows(offline_log(spark, data_dir, materialize=True),
                                   snapshot_table(spark, OFFER_SNAPSHOTS))
    written = store(rows, "offer_training_table", partition_by=["snapshot"])
    return written.select(*rows.columns)


SNAPSHOTS_SQL = """
snaps(snapshot, h_start, h_end, w_start, w_end) AS (VALUES
  ('A', DATE '2025-01-01', DATE '2025-04-13', DATE '2025-04-14', DATE '2025-05-14'),
  ('B', DATE '2025-02-01', DATE '2025-05-14', DATE '2025-05-15', DATE '2025-06-15'))"""

# Training rows: every coupon receipt of a label window with its history counts.
OFFER_TRAINING_TABLE_SQL = f"""
WITH {VALID_OFFLINE}, {SNAPSHOTS_SQL},
hist AS (
  SELECT s.snapshot, v.* FROM valid_offline v JOIN snaps s
  ON v.date_pay BETWEEN s.h_start AND s.h_end
     OR (v.kind = 'unused' AND v.date_received BETWEEN s.h_start AND s.h_end)),
win AS (
  SELECT s.snapshot, v.* FROM valid_offline v JOIN snaps s
  ON v.coupon_id IS NOT NULL AND v.date_received BETWEEN s.w_start AND s.w_end),
u AS (SELECT snapshot, user_id, count(*) FILTER (WHERE kind <> 'plain') r, count(*) FILTER (WHERE kind = 'used') d
      FROM hist GROUP BY ALL),
m AS (SELECT snapshot, merchant_id, count(*) FILTER (WHERE kind <> 'plain') r, count(*) FILTER (WHERE kind = 'used') d
      FROM hist GROUP BY ALL),
p AS (SELECT snapshot, user_id, merchant_id, count(*) FILTER (WHERE kind <> 'plain') r,
             count(*) FILTER (WHERE kind = 'used') d FROM hist GROUP BY ALL)
SELECT w.snapshot, w.user_id, w.merchant_id, w.coupon_id, w.date_received,
  CASE WHEN {TIMELY.replace('kind', 'w.kind').replace('date_pay', 'w.date_pay').replace('date_received', 'w.date_received')}
       THEN 1 ELSE 0 END AS label,
  w.price_rate, w.distance, isodow(w.date_received) AS weekday,
  coalesce(u.r, 0)::BIGINT AS user_received, coalesce(u.d, 0)::BIGINT AS user_used,
  coalesce(m.r, 0)::BIGINT AS merchant_received, coalesce(m.d, 0)::BIGINT AS merchant_used,
  coalesce(p.r, 0)::BIGINT AS pair_received, coalesce(p.d, 0)::BIGINT AS pair_used,
  (SELECT count(*) FROM win x WHERE x.snapshot = w.snapshot AND x.user_id = w.user_id
     AND x.coupon_id = w.coupon_id)::BIGINT AS lw_pair_coupon,
  (SELECT count(*) FROM win x WHERE x.snapshot = w.snapshot AND x.user_id = w.user_id
     AND x.coupon_id = w.coupon_id AND x.date_received = w.date_received)::BIGINT AS lw_same_day
FROM win w
LEFT JOIN u ON u.snapshot = w.snapshot AND u.user_id = w.user_id
LEFT JOIN m ON m.snapshot = w.snapshot AND m.merchant_id = w.merchant_id
LEFT JOIN p ON p.snapshot = w.snapshot AND p.user_id = w.user_id AND p.merchant_id = w.merchant_id
"""

# Valid offline rows, typed.
OFFLINE_OFFER_INGEST_SQL = f"WITH {VALID_OFFLINE} SELECT * FROM valid_offline"
# Valid online rows, typed.
ONLINE_OFFER_INGEST_SQL = f"WITH {VALID_ONLINE} SELECT * FROM valid_online"


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: plain, unused and used rows with their shares, and used over received."""
    return ops.outcome_mix(offline_log(spark, data_dir), ["user_id"])


OUTCOME_MIX_SQL = f"""
WITH {VALID_OFFLINE}
SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE kind = 'plain') AS plain,
  count(*) FILTER (WHERE kind = 'unused') AS unused, count(*) FILTER (WHERE kind = 'used') AS used,
  count(*) FILTER (WHERE kind = 'plain') / count(*) AS plain_share,
  count(*) FILTER (WHERE kind = 'unused') / count(*) AS unused_share,
  count(*) FILTER (WHERE kind = 'used') / count(*) AS used_share,
  CASE WHEN count(*) FILTER (WHERE kind <> 'plain') = 0 THEN -1.0
       ELSE count(*) FILTER (WHERE kind = 'used') / count(*) FILTER (WHERE kind <> 'plain') END AS used_rate
FROM valid_offline GROUP BY user_id
"""


def threshold_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and spend band of threshold coupons: receipts, timely uses, rate and share."""
    return ops.threshold_band_profile(offline_log(spark, data_dir), ["user_id"])


THRESHOLD_BAND_PROFILE_SQL = f"""
WITH {VALID_OFFLINE},
b AS (SELECT user_id, CASE WHEN threshold >= 500 THEN 3 WHEN threshold >= 200 THEN 2
                           WHEN threshold >= 50 THEN 1 ELSE 0 END AS band,
             count(*) AS received, count(*) FILTER (WHERE {TIMELY}) AS timely
      FROM valid_offline WHERE kind <> 'plain' AND threshold IS NOT NULL GROUP BY ALL)
SELECT user_id, band, received, timely, timely / received AS timely_rate,
  CASE WHEN sum(timely) OVER (PARTITION BY user_id) = 0 THEN NULL
       ELSE timely / sum(timely) OVER (PARTITION BY user_id) END AS timely_share
FROM b
"""


def redemption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: receipts, timely and late uses, and the shape of timely uses."""
    return ops.redemption_profile(offline_log(spark, data_dir), "merchant_id", "user_id")


REDEMPTION_PROFILE_SQL = f"""
WITH {VALID_OFFLINE},
c AS (SELECT *, {TIMELY} AS t, date_pay - date_received AS days FROM valid_offline WHERE kind <> 'plain')
SELECT merchant_id, count(*) AS received, count(*) FILTER (WHERE t) AS timely,
  count(*) FILTER (WHERE kind = 'used' AND NOT t) AS late,
  count(*) FILTER (WHERE t) / count(*) AS rate,
  avg(1 - price_rate) FILTER (WHERE t) AS saving_mean, min(1 - price_rate) FILTER (WHERE t) AS saving_min,
  max(1 - price_rate) FILTER (WHERE t) AS saving_max, avg(distance / 10.0) FILTER (WHERE t) AS distance_mean,
  avg(1 - days / 15.0) FILTER (WHERE t) AS speed_mean,
  count(DISTINCT user_id) FILTER (WHERE t) AS timely_users,
  count(DISTINCT coupon_id) FILTER (WHERE t) AS timely_coupons,
  CASE WHEN count(DISTINCT user_id) FILTER (WHERE t) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE t) / count(DISTINCT user_id) FILTER (WHERE t) END AS uses_per_user
FROM c GROUP BY merchant_id
"""


def offer_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: offline used coupons, their mean saving and rate-type share; online fixed and used."""
    off = offline_log(spark, data_dir).filter(F.col("kind") == "used")
    off_agg = off.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("offline_used"),
        F.avg(F.lit(1.0) - F.col("price_rate")).alias("saving_mean"),
        F.avg(F.col("threshold").isNull().cast("double")).alias("rate_share"),
    )
    on = online_log(spark, data_dir).filter(F.col("kind").isin("used", "fixed"))
    on_agg = on.groupBy("user_id").agg(
        count_if(F.col("kind") == "fixed").alias("online_fixed"),
        count_if(F.col("kind") == "used").alias("online_used"),
    )
    return off_agg.join(on_agg, "user_id", "full").select(
        "user_id",
        F.coalesce("offline_used", F.lit(0)).cast("bigint").alias("offline_used"),
        "saving_mean", "rate_share",
        F.coalesce("online_fixed", F.lit(0)).cast("bigint").alias("online_fixed"),
        F.coalesce("online_used", F.lit(0)).cast("bigint").alias("online_used"),
    )


OFFER_KIND_PROFILE_SQL = f"""
WITH {VALID_OFFLINE}, {VALID_ONLINE},
a AS (SELECT user_id, count(*) AS offline_used, avg(1 - price_rate) AS saving_mean,
             avg(CASE WHEN threshold IS NULL THEN 1.0 ELSE 0.0 END) AS rate_share
      FROM valid_offline WHERE kind = 'used' GROUP BY user_id),
b AS (SELECT user_id, count(*) FILTER (WHERE kind = 'fixed') AS online_fixed,
             count(*) FILTER (WHERE kind = 'used') AS online_used
      FROM valid_online WHERE kind IN ('used', 'fixed') GROUP BY user_id)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(offline_used, 0) AS offline_used,
  saving_mean, rate_share, coalesce(online_fixed, 0) AS online_fixed, coalesce(online_used, 0) AS online_used
FROM a FULL JOIN b ON a.user_id = b.user_id
"""


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon: receipts, timely uses, rate and speed (unused or late counted as 15 days)."""
    return ops.offer_history(offline_log(spark, data_dir), ["coupon_id"])


OFFER_HISTORY_SQL = f"""
WITH {VALID_OFFLINE}
SELECT coupon_id, count(*) AS received, count(*) FILTER (WHERE {TIMELY}) AS timely,
  count(*) FILTER (WHERE {TIMELY}) / count(*) AS rate,
  1 - avg(CASE WHEN {TIMELY} THEN date_pay - date_received ELSE 15 END) / 15.0 AS speed
FROM valid_offline WHERE kind <> 'plain' GROUP BY coupon_id
"""


def online_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per online user: rows, click/buy/receive shares, timely and other coupon outcomes."""
    log = online_log(spark, data_dir)
    used = F.col("kind") == "used"
    timely = used & is_timely()
    agg = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("action") == 0).alias("_clicks"),
        count_if(F.col("action") == 1).alias("_buys"),
        count_if(F.col("action") == 2).alias("_receipts"),
        count_if(timely).alias("timely"),
        count_if((F.col("action") == 2) | (used & ~is_timely())).alias("not_timely"),
    )
    return agg.select(
        "user_id", "rows",
        safe_ratio("_clicks", "rows").alias("click_share"),
        safe_ratio("_buys", "rows").alias("buy_share"),
        safe_ratio("_receipts", "rows").alias("receive_share"),
        "timely", "not_timely",
        safe_ratio("timely", "rows").alias("timely_rate"),
    )


ONLINE_CHANNEL_ACTIVITY_SQL = f"""
WITH {VALID_ONLINE}
SELECT user_id, count(*) AS rows,
  count(*) FILTER (WHERE action = 0) / count(*) AS click_share,
  count(*) FILTER (WHERE action = 1) / count(*) AS buy_share,
  count(*) FILTER (WHERE action = 2) / count(*) AS receive_share,
  count(*) FILTER (WHERE {TIMELY}) AS timely,
  count(*) FILTER (WHERE action = 2 OR (kind = 'used' AND NOT {TIMELY})) AS not_timely,
  count(*) FILTER (WHERE {TIMELY}) / count(*) AS timely_rate
FROM valid_online GROUP BY user_id
"""


def cross_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offline user: the offline share of each outcome and of all rows across both channels."""
    off = offline_log(spark, data_dir).groupBy("user_id").agg(
        count_if(F.col("kind") == "plain").alias("off_plain"),
        count_if(F.col("kind") == "unused").alias("off_unused"),
        count_if(F.col("kind") == "used").alias("off_used"),
        F.count(F.lit(1)).alias("off_all"),
    )
    on = online_log(spark, data_dir).groupBy("user_id").agg(
        count_if(F.col("kind").isin("plain", "fixed")).alias("on_plain"),
        count_if(F.col("kind") == "received").alias("on_unused"),
        count_if(F.col("kind") == "used").alias("on_used"),
        F.count(F.lit(1)).alias("on_all"),
    )
    j = off.join(on, "user_id", "left").fillna(0, ["on_plain", "on_unused", "on_used", "on_all"])
    return j.select(
        "user_id",
        *[safe_ratio(f"off_{k}", F.col(f"off_{k}") + F.col(f"on_{k}")).alias(f"{k}_share")
          for k in ("plain", "unused", "used", "all")],
    )


CROSS_CHANNEL_SHARE_SQL = f"""
WITH {VALID_OFFLINE}, {VALID_ONLINE},
a AS (SELECT user_id, count(*) FILTER (WHERE kind = 'plain') p, count(*) FILTER (WHERE kind = 'unused') u,
             count(*) FILTER (WHERE kind = 'used') d, count(*) n FROM valid_offline GROUP BY user_id),
b AS (SELECT user_id, count(*) FILTER (WHERE kind IN ('plain', 'fixed')) p, count(*) FILTER (WHERE kind = 'received') u,
             count(*) FILTER (WHERE kind = 'used') d, count(*) n FROM valid_online GROUP BY user_id)
SELECT a.user_id,
  CASE WHEN a.p + coalesce(b.p, 0) = 0 THEN NULL ELSE a.p / (a.p + coalesce(b.p, 0)) END AS plain_share,
  CASE WHEN a.u + coalesce(b.u, 0) = 0 THEN NULL ELSE a.u / (a.u + coalesce(b.u, 0)) END AS unused_share,
  CASE WHEN a.d + coalesce(b.d, 0) = 0 THEN NULL ELSE a.d / (a.d + coalesce(b.d, 0)) END AS used_share,
  a.n / (a.n + coalesce(b.n, 0)) AS all_share
FROM a LEFT JOIN b ON a.user_id = b.user_id
"""


def label_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-ahead counts inside each label window: receipts, coupons, merchants per user."""
    return ops.label_window_activity(offline_log(spark, data_dir), snapshot_table(spark, OFFER_SNAPSHOTS))


LABEL_WINDOW_ACTIVITY_SQL = f"""
WITH {VALID_OFFLINE}, {SNAPSHOTS_SQL}
SELECT s.snapshot, v.user_id, count(*) AS received, count(DISTINCT v.coupon_id) AS coupons,
  count(DISTINCT v.merchant_id) AS merchants
FROM valid_offline v JOIN snaps s ON v.coupon_id IS NOT NULL AND v.date_received BETWEEN s.w_start AND s.w_end
GROUP BY ALL
"""


def plain_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: plain purchases against plain plus timely coupon purchases."""
    return ops.plain_purchase_share(offline_log(spark, data_dir), ["merchant_id"])


PLAIN_PURCHASE_SHARE_SQL = f"""
WITH {VALID_OFFLINE}
SELECT merchant_id, count(*) FILTER (WHERE kind = 'plain') AS plain, count(*) FILTER (WHERE {TIMELY}) AS timely,
  count(*) FILTER (WHERE kind = 'plain' OR {TIMELY}) AS total,
  CASE WHEN count(*) FILTER (WHERE kind = 'plain' OR {TIMELY}) = 0 THEN -2.0
       ELSE count(*) FILTER (WHERE kind = 'plain') / count(*) FILTER (WHERE kind = 'plain' OR {TIMELY}) END AS share
FROM valid_offline GROUP BY merchant_id
"""


def pair_share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user-merchant pair's timely uses as a share of its user's and its merchant's."""
    return ops.share_of_parent(offline_log(spark, data_dir))


PAIR_SHARE_OF_PARENT_SQL = f"""
WITH {VALID_OFFLINE},
p AS (SELECT user_id, merchant_id, count(*) AS received, count(*) FILTER (WHERE {TIMELY}) AS timely
      FROM valid_offline WHERE kind <> 'plain' GROUP BY ALL)
SELECT user_id, merchant_id, received, timely,
  CASE WHEN sum(timely) OVER (PARTITION BY user_id) = 0 THEN NULL
       ELSE timely / sum(timely) OVER (PARTITION BY user_id) END AS user_share,
  CASE WHEN sum(timely) OVER (PARTITION BY merchant_id) = 0 THEN NULL
       ELSE timely / sum(timely) OVER (PARTITION BY merchant_id) END AS merchant_share
FROM p
"""
