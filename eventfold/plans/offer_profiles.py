"""Coupon profiles over the whole log: merchants, users, pairs, repeated receipts and neighbouring offers.

Measures per key are hash aggregates with partial sums on the map side, so a hot merchant or user costs one
partial row per task. Ordered windows see one row per day, or the offers of one user and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import count_if, safe_ratio
from eventfold.functions.offers import days_to_use, is_timely
from eventfold.operators.offers import is_coupon, is_used
from eventfold.operators.snapshots import OFFER_SNAPSHOTS, history_rows, snapshot_table, window_rows
from eventfold.plans.offer_sequences import trailing_rows
from eventfold.plans.offers import SNAPSHOTS_SQL, offline_log
from eventfold.plans.sqltext import TIMELY, VALID_OFFLINE
from eventfold.session import cut_lineage

#: Stands for "no such offer" in neighbour features.
NO_OFFER = -2
#: Log rows of one task that profiles pairs. A row becomes a group in each window that holds it, far larger than the row.
LOG_ROWS_PER_TASK = 100_000


def _is_purchase() -> Column:
    return F.col("kind").isin("plain", "used")


def _use_distances() -> list[Column]:
    """Least, greatest, mean and median distance over used coupons that have one."""
    distance = F.when(is_used(), F.col("distance"))
    return [F.min(distance).alias("distance_min"), F.max(distance).alias("distance_max"),
            F.avg(distance).alias("distance_mean"), F.median(distance).alias("distance_median")]


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: sales, coupons issued and used, their ratios, and how far away coupon users live."""
    return offline_log(spark, data_dir).groupBy("merchant_id").agg(
        count_if(_is_purchase()).alias("sales"), count_if(is_coupon()).alias("received"),
        count_if(is_used()).alias("used"), *_use_distances(),
    ).withColumns({"used_per_received": safe_ratio("used", "received"), "used_per_sale": safe_ratio("used", "sales")})


_COUPON_DISTANCES_SQL = """min(distance) FILTER (WHERE kind = 'used') AS distance_min,
  max(distance) FILTER (WHERE kind = 'used') AS distance_max, avg(distance) FILTER (WHERE kind = 'used') AS distance_mean,
  median(distance) FILTER (WHERE kind = 'used') AS distance_median"""

MERCHANT_PROFILE_SQL = f"""
WITH {VALID_OFFLINE},
p AS (SELECT merchant_id, count(date_pay) AS sales, count(coupon_id) AS received,
        count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_pay IS NOT NULL) AS used, {_COUPON_DISTANCES_SQL}
      FROM valid_offline GROUP BY merchant_id)
SELECT *, used / nullif(received, 0) AS used_per_received, used / nullif(sales, 0) AS used_per_sale FROM p
"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: purchases, merchants bought from, coupons received and used, distances and days taken to use one."""
    days = F.when(is_used(), days_to_use())
    return offline_log(spark, data_dir).groupBy("user_id").agg(
        count_if(_is_purchase()).alias("purchases"),
        F.count_distinct(F.when(_is_purchase(), F.col("merchant_id"))).alias("merchants"),
        count_if(is_coupon()).alias("received"), count_if(is_used()).alias("used"), *_use_distances(),
        F.min(days).alias("days_min"), F.max(days).alias("days_max"), F.avg(days).alias("days_mean"),
    ).withColumns({"used_per_received": safe_ratio("used", "received"),
                   "used_per_purchase": safe_ratio("used", "purchases")})


USER_PROFILE_SQL = f"""
WITH {VALID_OFFLINE},
p AS (SELECT user_id, count(date_pay) AS purchases, count(DISTINCT merchant_id) FILTER (WHERE date_pay IS NOT NULL) AS merchants,
        count(coupon_id) AS received, count(*) FILTER (WHERE kind = 'used') AS used, {_COUPON_DISTANCES_SQL},
        min(date_pay - date_received) AS days_min, max(date_pay - date_received) AS days_max,
        avg(date_pay - date_received) AS days_mean
      FROM valid_offline GROUP BY user_id)
SELECT *, used / nullif(received, 0) AS used_per_received, used / nullif(purchases, 0) AS used_per_purchase FROM p
"""


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and merchant: visits, purchases with and without a coupon, coupons received, and their ratios."""
    return offline_log(spark, data_dir).groupBy("user_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), count_if(_is_purchase()).alias("purchases"),
        count_if(F.col("kind") == "plain").alias("plain"), count_if(is_coupon()).alias("received"),
        count_if(is_used()).alias("used"),
    ).withColumns({
        "used_per_received": safe_ratio("used", "received"), "used_per_purchase": safe_ratio("used", "purchases"),
        "plain_per_purchase": safe_ratio("plain", "purchases"), "purchase_share": safe_ratio("purchases", "rows")})


PAIR_PROFILE_SQL = f"""
WITH {VALID_OFFLINE},
p AS (SELECT user_id, merchant_id, count(*) AS rows, count(date_pay) AS purchases,
        count(*) FILTER (WHERE coupon_id IS NULL AND date_pay IS NOT NULL) AS plain, count(coupon_id) AS received,
        count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_pay IS NOT NULL) AS used
      FROM valid_offline GROUP BY ALL)
SELECT *, used / nullif(received, 0) AS used_per_received, used / nullif(purchases, 0) AS used_per_purchase,
  plain / nullif(purchases, 0) AS plain_per_purchase, purchases / rows AS purchase_share FROM p
"""


def repeat_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each coupon receipt: is it the user's first or last of that coupon, and the days to the nearest others.

    Receipts of one day are counted first and written out again at the end, so no join brings the answers back.
    """
    keys = ["user_id", "coupon_id"]
    days = offline_log(spark, data_dir).where(is_coupon()).groupBy(*keys, "date_received").agg(
        F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("date_received")
    days = days.select(
        *keys, "date_received", "_n", (F.sum("_n").over(group) == 1).alias("_single"),
        F.datediff("date_received", F.lag("date_received").over(ordered)).alias("_before"),
        F.datediff(F.lead("date_received").over(ordered), "date_received").alias("_after"))

    def end_flag(gap: str) -> Column:
        return F.when(F.col("_single"), -1).otherwise(F.col(gap).isNull().cast("int"))

    return days.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(
        *keys, "date_received", end_flag("_before").alias("is_first"), end_flag("_after").alias("is_last"),
        F.coalesce("_before", F.lit(-1)).alias("gap_before"), F.coalesce("_after", F.lit(-1)).alias("gap_after"))


REPEAT_RECEIPTS_SQL = f"""
WITH {VALID_OFFLINE},
c AS (SELECT user_id, coupon_id, date_received FROM valid_offline WHERE coupon_id IS NOT NULL),
g AS (SELECT user_id, coupon_id, count(*) AS n, min(date_received) AS lo, max(date_received) AS hi FROM c GROUP BY ALL)
SELECT c.*, CASE WHEN n = 1 THEN -1 WHEN date_received = lo THEN 1 ELSE 0 END AS is_first,
  CASE WHEN n = 1 THEN -1 WHEN date_received = hi THEN 1 ELSE 0 END AS is_last,
  coalesce(date_received - (SELECT max(b.date_received) FROM c b WHERE b.user_id = c.user_id
    AND b.coupon_id = c.coupon_id AND b.date_received < c.date_received), -1) AS gap_before,
  coalesce((SELECT min(b.date_received) FROM c b WHERE b.user_id = c.user_id
    AND b.coupon_id = c.coupon_id AND b.date_received > c.date_received) - date_received, -1) AS gap_after
FROM c JOIN g ON c.user_id = g.user_id AND c.coupon_id = g.coupon_id
"""


def merchant_trailing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30- and 60-day coupon profile per merchant, user-merchant pair and user-coupon pair.

    The rows of a pair are brought together before they are repeated for each window that holds them. Distinct users
    and coupons are counted as rows of a finer level, which has one row for each. An id that a level doesn't use is -1.
    Pairs are dealt by the number of log rows: by its bytes, a task would get more groups than its memory holds.
    """
    log = cut_lineage(offline_log(spark, data_dir).select(
        "user_id", "merchant_id", "coupon_id", "distance", "kind", "date_received", "date_pay"))
    window = ["snapshot_end", "horizon"]
    counts, sums = ["received", "used", "timely", "purchases"], ["_days", "_distance", "_distances"]

    def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
        used_distance = F.when(F.col("is_used"), F.col("distance"))
        return trailing_rows(rows, [*keys, "distance"]).groupBy(*keys, *window).agg(
            *[count_if(F.col(f"is_{c}")).alias(c) for c in counts[:3]], count_if(F.col("is_purchase")).alias("purchases"),
            F.sum("use_days").alias("_days"), F.sum(used_distance).alias("_distance"), F.count(used_distance).alias("_distances"))

    def rolled_up(finer: DataFrame, keys: list[str], users: Column, coupons: Column) -> DataFrame:
        return finer.groupBy(*keys, *window).agg(
            *[F.sum(c).alias(c) for c in counts + sums], users.cast("bigint").alias("users"), coupons.cast("bigint").alias("coupons"))

    bought, got = F.col("purchases") > 0, F.col("received") > 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-log.count() // LOG_ROWS_PER_TASK))
    pairs = rolled_up(summed(log.repartition(tasks, "user_id", "merchant_id"), ["user_id", "merchant_id", "coupon_id"]),
                      ["user_id", "merchant_id"], F.max(F.when(bought, 1).otherwise(0)), F.count_if(got & F.col("coupon_id").isNotNull()))
    coupons = summed(log.where(is_coupon()).repartition(tasks, "user_id", "coupon_id"), ["user_id", "coupon_id"]).withColumns(
        {"users": bought.cast("bigint"), "coupons": got.cast("bigint")})
    by_coupon = summed(log, ["merchant_id", "coupon_id"]).withColumns(
        {"users": F.lit(0).cast("bigint"), "coupons": (got & F.col("coupon_id").isNotNull()).cast("bigint")})
    purchases = trailing_rows(log.where(_is_purchase()).repartition(tasks, "user_id", "merchant_id"), ["user_id", "merchant_id"])
    buyers = purchases.where("is_purchase").select("user_id", "merchant_id", *window).distinct().select(
        "merchant_id", *window, *[F.lit(None).cast(by_coupon.schema[c].dataType).alias(c) for c in counts + sums],
        F.lit(1).cast("bigint").alias("users"), F.lit(0).cast("bigint").alias("coupons"))
    merchants = rolled_up(by_coupon.drop("coupon_id").unionByName(buyers), ["merchant_id"], F.sum("users"), F.sum("coupons"))

    def level(name: str, rows: DataFrame) -> DataFrame:
        ids = [F.col(c) if c in rows.columns else F.lit(-1).cast("bigint").alias(c) for c in ("user_id", "merchant_id", "coupon_id")]
        return rows.select(
            F.lit(name).alias("level"), *ids, *window, *counts, "users", "coupons", safe_ratio("_days", "used").alias("use_days_mean"),
            safe_ratio("_distance", "_distances").alias("distance_mean"),
            safe_ratio("used", "received", on_zero=-1.0).alias("use_rate"),
            safe_ratio("timely", "received", on_zero=-1.0).alias("timely_rate"))

    return level("merchant", merchants).unionByName(level("user_merchant", pairs)).unionByName(level("user_coupon", coupons))


_TRAILING_LEVEL_SQL = f"""
SELECT '{{level}}' AS level, {{ids}}, e AS snapshot_end, h AS horizon,
  count(*) FILTER (WHERE cin) AS received, count(*) FILTER (WHERE used) AS used,
  count(*) FILTER (WHERE used AND {TIMELY}) AS timely, count(*) FILTER (WHERE pin) AS purchases,
  count(DISTINCT t.user_id) FILTER (WHERE pin) AS users, count(DISTINCT t.coupon_id) FILTER (WHERE cin) AS coupons,
  avg(date_pay - date_received) FILTER (WHERE used) AS use_days_mean, avg(distance) FILTER (WHERE used) AS distance_mean,
  coalesce(count(*) FILTER (WHERE used) / nullif(count(*) FILTER (WHERE cin), 0), -1) AS use_rate,
  coalesce(count(*) FILTER (WHERE used AND {TIMELY}) / nullif(count(*) FILTER (WHERE cin), 0), -1) AS timely_rate
FROM t WHERE {{keep}} GROUP BY {{keys}}, e, h"""

MERCHANT_TRAILING_PROFILE_SQL = f"""
WITH {VALID_OFFLINE},
ends(e) AS (VALUES (DATE '2025-02-27'), (DATE '2025-03-30'), (DATE '2025-04-30'), (DATE '2025-05-31'),
                   (DATE '2025-07-01')),
hs(h) AS (VALUES (30), (60)),
w AS (SELECT v.*, e, h, coalesce(coupon_id IS NOT NULL AND date_received > e - h AND date_received <= e, false) AS cin,
        coalesce(date_pay > e - h AND date_pay <= e, false) AS pin FROM valid_offline v, ends, hs),
t AS (SELECT *, cin AND coalesce(date_pay <= e, false) AS used FROM w WHERE cin OR pin)
{_TRAILING_LEVEL_SQL.format(level='merchant', ids='-1 AS user_id, merchant_id, -1 AS coupon_id', keep='true',
                            keys='merchant_id')}
UNION ALL
{_TRAILING_LEVEL_SQL.format(level='user_merchant', ids='user_id, merchant_id, -1 AS coupon_id', keep='true',
                            keys='t.user_id, merchant_id')}
UNION ALL
{_TRAILING_LEVEL_SQL.format(level='user_coupon', ids='user_id, -1 AS merchant_id, coupon_id',
                            keep='coupon_id IS NOT NULL', keys='t.user_id, t.coupon_id')}
"""


def offer_neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer a user received: kind, gap, same coupon, larger saving and higher past use rate of its neighbours.

    An offer is a user's receipts of one coupon on one day. Offers are ordered by day, then coupon. A neighbour
    lies on the same day, or is the last or first offer of the nearest other day; so one window sorts the offers
    of a user's day and another the days, and no task sorts all offers of a busy user.
    """
    log = offline_log(spark, data_dir, materialize=True)
    snapshots = snapshot_table(spark, OFFER_SNAPSHOTS)
    pair = ["snapshot", "user_id", "coupon_id"]
    past = history_rows(log, snapshots).where(is_coupon()).groupBy(*pair).agg(
        (count_if(is_timely()) / F.count(F.lit(1))).alias("past_rate"))
    offers = window_rows(log, snapshots).groupBy(*pair, "date_received").agg(
        F.min("price_rate").alias("price_rate"), F.max(F.col("threshold").isNotNull().cast("int")).alias("kind"))
    offers = offers.join(past, pair, "left").withColumn(
        "offer", F.struct("coupon_id", "date_received", "price_rate", "kind", "past_rate"))
    day = ["snapshot", "user_id", "date_received"]
    by_date = Window.partitionBy("snapshot", "user_id").orderBy("date_received")
    days = offers.groupBy(*day).agg(F.min("offer").alias("first"), F.max("offer").alias("last")).select(
        *day, F.lag("last").over(by_date).alias("day_before"), F.lead("first").over(by_date).alias("day_after"))
    in_day = Window.partitionBy(*day).orderBy("coupon_id")
    placed = offers.withColumns({"before": F.lag("offer").over(in_day), "after": F.lead("offer").over(in_day)}).join(
        days, day).withColumns({"prev": F.coalesce("before", "day_before"), "next": F.coalesce("after", "day_after")})

    def described(side: str) -> list[Column]:
        other = F.col(side)
        measures = {
            "kind": other["kind"], "gap": F.datediff("date_received", other["date_received"]),
            "same_coupon": other["coupon_id"] == F.col("coupon_id"),
            "larger_saving": other["price_rate"] < F.col("price_rate"),
            "higher_rate": F.coalesce(other["past_rate"] > F.col("past_rate"), F.lit(False))}
        return [F.when(other.isNull(), NO_OFFER).otherwise(m.cast("int")).alias(f"{side}_{name}")
                for name, m in measures.items()]

    return placed.select("snapshot", "user_id", "date_received", "coupon_id", *described("prev"), *described("next"))


def _neighbour_sql(side: str, function: str) -> str:
    there = f"{function}(coupon_id) OVER w IS NULL"
    return f"""
  CASE WHEN {there} THEN -2 ELSE {function}(kind) OVER w END AS {side}_kind,
  CASE WHEN {there} THEN -2 ELSE date_received - {function}(date_received) OVER w END AS {side}_gap,
  CASE WHEN {there} THEN -2 WHEN {function}(coupon_id) OVER w = coupon_id THEN 1 ELSE 0 END AS {side}_same_coupon,
  CASE WHEN {there} THEN -2 WHEN {function}(price_rate) OVER w < price_rate THEN 1 ELSE 0 END AS {side}_larger_saving,
  CASE WHEN {there} THEN -2 WHEN {function}(past_rate) OVER w > past_rate THEN 1 ELSE 0 END AS {side}_higher_rate"""


OFFER_NEIGHBOUR_FEATURES_SQL = f"""
WITH {VALID_OFFLINE}, {SNAPSHOTS_SQL},
past AS (
  SELECT s.snapshot, v.user_id, v.coupon_id, count(*) FILTER (WHERE {TIMELY}) / count(*) AS past_rate
  FROM valid_offline v JOIN snaps s ON v.coupon_id IS NOT NULL AND (v.date_pay BETWEEN s.h_start AND s.h_end
     OR (v.kind = 'unused' AND v.date_received BETWEEN s.h_start AND s.h_end)) GROUP BY ALL),
o AS (
  SELECT s.snapshot, v.user_id, v.date_received, v.coupon_id, min(price_rate) AS price_rate,
    max(CASE WHEN threshold IS NOT NULL THEN 1 ELSE 0 END) AS kind
  FROM valid_offline v JOIN snaps s ON v.coupon_id IS NOT NULL AND v.date_received BETWEEN s.w_start AND s.w_end
  GROUP BY ALL),
j AS (SELECT o.*, past_rate FROM o LEFT JOIN past USING (snapshot, user_id, coupon_id))
SELECT snapshot, user_id, date_received, coupon_id, {_neighbour_sql('prev', 'lag')}, {_neighbour_sql('next', 'lead')}
FROM j WINDOW w AS (PARTITION BY snapshot, user_id ORDER BY date_received, coupon_id)
"""
