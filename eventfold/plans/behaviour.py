"""Mobile behaviour jobs: cleaning, next-day candidates, window counts and per-entity activity.

The log has one row per action with an hour-resolution ``time`` text. All
window work is expressed as conditional aggregates over a day column, so a
label day or horizon is a column value, not a separate pass over the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import count_if, keyed_hash_int, safe_ratio
from eventfold.operators.ranking import global_positions
from eventfold.sources.sinks import store
from eventfold.sources.tables import read_table

# Days with abnormal volume that every job leaves out of training windows.
ABNORMAL_DAYS = (dt.date(2025, 3, 12), dt.date(2025, 3, 13))
LOG_START, LOG_END = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
FORECAST_DAY = dt.date(2025, 3, 31)
WINDOW_HORIZONS = (1, 3, 5, 7, 30)
ACTION_TYPES = (1, 2, 3, 4)
BUY = 4
CART = 3
NEGATIVES_PER_POSITIVE = 90
LABEL_DAYS = 15
HISTORY_DAYS = 9


def event_time() -> Column:
    return F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd HH"))


def with_day_hour(log: DataFrame) -> DataFrame:
    """Day and hour read from the text fields, so no session zone (or its clock changes) can shift them."""
    return log.withColumns({"day": F.try_to_date(F.substring("time", 1, 10), "yyyy-MM-dd"),
                            "hour": F.substring("time", 12, 2).try_cast("int")})


def behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with ``day`` and ``hour`` columns."""
    return with_day_hour(read_table(spark, data_dir, "behaviour_log"))


def clean_behaviour(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows of catalogue items outside the abnormal days, with day and hour; geohash dropped.

    The catalogue lists an item once per location, so it is reduced to its
    distinct item ids and used as a semi-join filter: a row is kept once,
    however often its item is listed.
    """
    items = catalogue.select("item_id").distinct()
    rows = with_day_hour(log).filter(~F.col("day").isin(*ABNORMAL_DAYS))
    return rows.join(items, "item_id", "left_semi").select(
        "user_id", "item_id", "behavior_type", "item_category", "day", "hour")


def behaviour_log_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the behaviour log and store it partitioned by day."""
    cleaned = clean_behaviour(read_table(spark, data_dir, "behaviour_log"),
                              read_table(spark, data_dir, "item_catalogue"))
    written = store(cleaned, "behaviour_clean", partition_by=["day"])
    return written.select("user_id", "item_id", "behavior_type", "item_category", "day", "hour")


BEHAVIOUR_LOG_CLEANING_SQL = """
SELECT user_id, item_id, behavior_type, item_category, strptime(time, '%Y-%m-%d %H')::DATE AS day,
  hour(strptime(time, '%Y-%m-%d %H'))::INTEGER AS hour
FROM behaviour_log
WHERE item_id IN (SELECT item_id FROM item_catalogue)
  AND strptime(time, '%Y-%m-%d %H')::DATE NOT IN (DATE '2025-03-12', DATE '2025-03-13')
"""


def candidates_for(log: DataFrame, day: dt.date) -> DataFrame:
    """Pairs active on the day before ``day``, labelled by a purchase on ``day``."""
    before = log.filter(F.col("day") == F.lit(day - dt.timedelta(days=1))).select("user_id", "item_id").distinct()
    buyers = log.filter((F.col("day") == F.lit(day)) & (F.col("behavior_type") == BUY)).select(
        "user_id", "item_id").distinct().withColumn("label", F.lit(1))
    return before.join(buyers, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", F.coalesce("label", F.lit(0)).alias("label"))


def next_day_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair active on 2025-03-30, labelled 1 if it buys on 2025-03-31."""
    return candidates_for(behaviour(spark, data_dir), FORECAST_DAY)


NEXT_DAY_CANDIDATES_SQL = """
WITH b AS (SELECT *, strptime(time, '%Y-%m-%d %H')::DATE AS day FROM behaviour_log)
SELECT DISTINCT user_id, item_id,
  CASE WHEN EXISTS (SELECT 1 FROM b x WHERE x.user_id = a.user_id AND x.item_id = a.item_id
       AND x.day = DATE '2025-03-31' AND x.behavior_type = 4) THEN 1 ELSE 0 END AS label
FROM b a WHERE day = DATE '2025-03-30'
"""


def window_counts(log: DataFrame, keys: list[str], cut: dt.date, horizons=WINDOW_HORIZONS) -> DataFrame:
    """Rows per keys, action type and horizon h over days [cut - h, cut - 1]; daily = n / h.

    Each row is exploded into the horizons that contain its day (a literal
    list), so one aggregation covers every horizon.
    """
    rows = log.filter((F.col("day") < F.lit(cut)) & (F.col("day") >= F.lit(cut - dt.timedelta(days=max(horizons)))))
    age = F.datediff(F.lit(cut), F.col("day"))
    hs = F.filter(F.array(*[F.lit(h) for h in horizons]), lambda h: age <= h)
    tagged = rows.select(*keys, "behavior_type", F.explode(hs).alias("horizon"))
    return tagged.groupBy(*keys, "behavior_type", "horizon").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "behavior_type", F.col("horizon").cast("int"), "n", (F.col("n") / F.col("horizon")).alias("daily"))


def behaviour_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-item pair and action type: rows over the last 1, 3, 5, 7 and 30 days before 2025-03-31."""
    return window_counts(behaviour(spark, data_dir), ["user_id", "item_id"], FORECAST_DAY)


BEHAVIOUR_WINDOW_COUNTS_SQL = """
WITH b AS (SELECT *, strptime(time, '%Y-%m-%d %H')::DATE AS day FROM behaviour_log),
h(horizon) AS (VALUES (1), (3), (5), (7), (30))
SELECT user_id, item_id, behavior_type, horizon, count(*) AS n, count(*) / horizon AS daily
FROM b JOIN h ON b.day >= DATE '2025-03-31' - horizon AND b.day <= DATE '2025-03-30'
GROUP BY user_id, item_id, behavior_type, horizon
"""


def action_counts(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each action type per keys, in one aggregation."""
    names = {1: "views", 2: "collects", 3: "carts", 4: "buys"}
    return log.groupBy(*keys).agg(*[count_if(F.col("behavior_type") == t).alias(n) for t, n in names.items()])


def actions_per_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: views, collects and carts per purchase, 0 when never bought."""
    c = action_counts(read_table(spark, data_dir, "behaviour_log"), ["item_id"])
    return c.select(
        "item_id", "views", "collects", "carts", "buys",
        *[F.coalesce(safe_ratio(n, "buys"), F.lit(0.0)).alias(f"{n[:-1]}_per_buy") for n in ("views", "collects", "carts")])


ACTIONS_PER_PURCHASE_SQL = """
WITH c AS (SELECT item_id, count(*) FILTER (WHERE behavior_type = 1) AS views,
             count(*) FILTER (WHERE behavior_type = 2) AS collects, count(*) FILTER (WHERE behavior_type = 3) AS carts,
             count(*) FILTER (WHERE behavior_type = 4) AS buys FROM behaviour_log GROUP BY item_id)
SELECT *, CASE WHEN buys = 0 THEN 0.0 ELSE views / buys END AS view_per_buy,
  CASE WHEN buys = 0 THEN 0.0 ELSE collects / buys END AS collect_per_buy,
  CASE WHEN buys = 0 THEN 0.0 ELSE carts / buys END AS cart_per_buy
FROM c
"""


def distinct_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per item and distinct active days per user, for each action type."""
    log = behaviour(spark, data_dir)

    def per(kind: str, key: str, what: str) -> DataFrame:
        return log.groupBy(F.col(key).alias("entity_id")).agg(*[
            F.count_distinct(F.when(F.col("behavior_type") == t, F.col(what))).cast("bigint").alias(f"t{t}")
            for t in ACTION_TYPES
        ]).select(F.lit(kind).alias("entity_kind"), "entity_id", *[f"t{t}" for t in ACTION_TYPES])

    return per("item", "item_id", "user_id").unionByName(per("user", "user_id", "day"))


DISTINCT_BY_ACTION_SQL = """
WITH b AS (SELECT *, strptime(time, '%Y-%m-%d %H')::DATE AS day FROM behaviour_log)
SELECT 'item' AS entity_kind, item_id AS entity_id,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 1) AS t1, count(DISTINCT user_id) FILTER (WHERE behavior_type = 2) AS t2,
  count(DISTINCT user_id) FILTER (WHERE behavior_type = 3) AS t3, count(DISTINCT user_id) FILTER (WHERE behavior_type = 4) AS t4
FROM b GROUP BY item_id
UNION ALL
SELECT 'user', user_id,
  count(DISTINCT day) FILTER (WHERE behavior_type = 1), count(DISTINCT day) FILTER (WHERE behavior_type = 2),
  count(DISTINCT day) FILTER (WHERE behavior_type = 3), count(DISTINCT day) FILTER (WHERE behavior_type = 4)
FROM b GROUP BY user_id
"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour of day (all 24), rows of each action type, zero-filled."""
    log = behaviour(spark, data_dir)
    counts = log.groupBy("user_id", "hour").agg(*[count_if(F.col("behavior_type") == t).alias(f"c{t}")
                                                  for t in ACTION_TYPES])
    grid = log.select("user_id").distinct().select("user_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["user_id", "hour"], "left").select(
        "user_id", "hour", *[F.coalesce(f"c{t}", F.lit(0)).cast("bigint").alias(f"c{t}") for t in ACTION_TYPES])


HOURLY_ACTIVITY_SQL = """
WITH b AS (SELECT *, hour(strptime(time, '%Y-%m-%d %H'))::INTEGER AS hour FROM behaviour_log),
g AS (SELECT user_id, unnest(range(0, 24))::INTEGER AS hour FROM (SELECT DISTINCT user_id FROM b))
SELECT g.user_id, g.hour,
  count(b.user_id) FILTER (WHERE behavior_type = 1) AS c1, count(b.user_id) FILTER (WHERE behavior_type = 2) AS c2,
  count(b.user_id) FILTER (WHERE behavior_type = 3) AS c3, count(b.user_id) FILTER (WHERE behavior_type = 4) AS c4
FROM g LEFT JOIN b ON g.user_id = b.user_id AND g.hour = b.hour GROUP BY g.user_id, g.hour
"""


def touch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-item pair: first and last hour of day, their range, top action and whole days first to last."""
    # Hours since 1970 from the wall-clock text, so the span never depends on a session's zone.
    hours = F.unix_date(F.col("day")).cast("bigint") * 24 + F.col("hour")
    log = behaviour(spark, data_dir).withColumn("_h", hours)
    agg = log.groupBy("user_id", "item_id").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.max("behavior_type").alias("top_action"),
        F.min("_h").alias("_t0"), F.max("_h").alias("_t1"))
    seconds = (F.col("_t1") - F.col("_t0")) * 3600
    return agg.select(
        "user_id", "item_id", "first_hour", "last_hour", (F.col("last_hour") - F.col("first_hour")).alias("hour_range"),
        "top_action", F.floor(seconds / 86400).cast("int").alias("day_span"))


TOUCH_SPAN_SQL = """
WITH b AS (SELECT *, strptime(time, '%Y-%m-%d %H') AS ts FROM behaviour_log)
SELECT user_id, item_id, min(hour(ts))::INTEGER AS first_hour, max(hour(ts))::INTEGER AS last_hour,
  (max(hour(ts)) - min(hour(ts)))::INTEGER AS hour_range, max(behavior_type) AS top_action,
  floor(epoch(max(ts) - min(ts)) / 86400)::INTEGER AS day_span
FROM b GROUP BY user_id, item_id
"""


def kept_days(start=LOG_START, end=LOG_END, excluded=ABNORMAL_DAYS) -> list[dt.date]:
    n = (end - start).days + 1
    return [d for d in (start + dt.timedelta(days=i) for i in range(n)) if d not in excluded]


def rolling_snapshots_of(log: DataFrame, days: list[dt.date], label_days: int = LABEL_DAYS,
                         history: int = HISTORY_DAYS) -> DataFrame:
    """Tag each row with every label day whose history (the ``history`` kept days before it) holds its day.

    Kept days are numbered on a calendar of one row per day (a bounded,
    broadcast table); a row with number k belongs to label numbers k+1 .. k+h
    that are label days, found by exploding those offsets.
    """
    spark = log.sparkSession
    cal = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "day date, _k int")
    first_label = len(days) - label_days
    labels = cal.select(F.col("day").alias("label_day"), F.col("_k").alias("_lk"))
    rows = log.join(F.broadcast(cal), "day").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(history))).alias("offset"))
    rows = rows.withColumn("_lk", F.col("_k") + F.col("offset")).filter(
        (F.col("_lk") >= first_label) & (F.col("_lk") < len(days)))
    return rows.join(F.broadcast(labels), "_lk").drop("_k", "_lk")


def rolling_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per label day over the last 15 kept days, each with the 9 kept days before it."""
    tagged = rolling_snapshots_of(behaviour(spark, data_dir), kept_days())
    return tagged.select("label_day", "user_id", "item_id", "behavior_type", "day", F.col("offset").cast("int"))


ROLLING_SNAPSHOTS_SQL = """
WITH cal AS (SELECT d::DATE AS day, (row_number() OVER (ORDER BY d) - 1) AS k
             FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
             WHERE d::DATE NOT IN (DATE '2025-03-12', DATE '2025-03-13')),
lab AS (SELECT day AS label_day, k AS lk FROM cal WHERE k >= (SELECT count(*) FROM cal) - 15),
b AS (SELECT *, strptime(time, '%Y-%m-%d %H')::DATE AS day FROM behaviour_log)
SELECT lab.label_day, b.user_id, b.item_id, b.behavior_type, b.day, (lab.lk - cal.k)::INTEGER AS offset
FROM b JOIN cal ON b.day = cal.day JOIN lab ON lab.lk - cal.k BETWEEN 1 AND 9
"""


def downsample(cands: DataFrame, per_positive: int = NEGATIVES_PER_POSITIVE,
               keys: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """All positives plus the ``per_positive`` x P negatives with the smallest keyed hash of ``keys``.

    Negatives get their position in (hash, keys) order from a distributed
    sort; the cut is a filter on that position, so no group is gathered
    anywhere. Every input column is kept.
    """
    pos = cands.filter(F.col("label") == 1)
    neg = cands.filter(F.col("label") != 1).withColumn("_u", keyed_hash_int(*keys))
    ordered = global_positions(neg, [F.col("_u"), *[F.col(k) for k in keys]], "_pos")
    budget = pos.agg((F.count(F.lit(1)) * per_positive).alias("_budget"))
    kept = ordered.crossJoin(F.broadcast(budget)).filter(F.col("_pos") < F.col("_budget"))
    return pos.unionByName(kept.drop("_u", "_pos", "_budget"))


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day candidates with every positive and exactly 90 negatives per positive (or all)."""
    return downsample(next_day_candidates(spark, data_dir))


DOWNSAMPLE_NEGATIVES_SQL = f"""
WITH c AS ({NEXT_DAY_CANDIDATES_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('7:' || user_id || ':' || item_id), 1, 8))::BIGINT,
        user_id, item_id) AS rn FROM c WHERE label <> 1)
SELECT user_id, item_id, label FROM c WHERE label = 1
UNION ALL
SELECT user_id, item_id, label FROM n WHERE rn <= 90 * (SELECT count(*) FROM c WHERE label = 1)
"""


def set_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of pairs carted on 2025-03-30 against pairs bought on 2025-03-31."""
    log = behaviour(spark, data_dir)
    predicted = log.filter((F.col("day") == F.lit(FORECAST_DAY - dt.timedelta(days=1)))
                           & (F.col("behavior_type") == CART)).select("user_id", "item_id").distinct()
    actual = log.filter((F.col("day") == F.lit(FORECAST_DAY)) & (F.col("behavior_type") == BUY)).select(
        "user_id", "item_id").distinct()
    return set_scores(predicted, actual, ["user_id", "item_id"])


def set_scores(predicted: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Sizes of two key sets, their overlap, and precision, recall and F1 (0 on a zero denominator)."""
    both = predicted.select(*keys).distinct().withColumn("_p", F.lit(1)).join(
        actual.select(*keys).distinct().withColumn("_a", F.lit(1)), keys, "full")
    c = both.agg(count_if(F.col("_p") == 1).alias("predicted"), count_if(F.col("_a") == 1).alias("actual"),
                 count_if((F.col("_p") == 1) & (F.col("_a") == 1)).alias("hits"))
    p = F.coalesce(safe_ratio("hits", "predicted"), F.lit(0.0))
    r = F.coalesce(safe_ratio("hits", "actual"), F.lit(0.0))
    return c.select("predicted", "actual", "hits", p.alias("precision"), r.alias("recall"),
                    F.coalesce(safe_ratio(2 * p * r, p + r), F.lit(0.0)).alias("f1"))


SET_F1_SQL = """
WITH b AS (SELECT *, strptime(time, '%Y-%m-%d %H')::DATE AS day FROM behaviour_log),
p AS (SELECT DISTINCT user_id, item_id FROM b WHERE day = DATE '2025-03-30' AND behavior_type = 3),
a AS (SELECT DISTINCT user_id, item_id FROM b WHERE day = DATE '2025-03-31' AND behavior_type = 4),
c AS (SELECT (SELECT count(*) FROM p) AS predicted, (SELECT count(*) FROM a) AS actual,
        (SELECT count(*) FROM (SELECT * FROM p INTERSECT SELECT * FROM a)) AS hits),
s AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS precision,
        CASE WHEN actual = 0 THEN 0.0 ELSE hits / actual END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM s
"""

# Relative standard deviation of the distinct-count sketch.
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per item and action type from a mergeable HyperLogLog++ sketch.

    Partial sketches are built per task and merged, so a hot item never
    needs its full user set in one place.
    """
    log = read_table(spark, data_dir, "behaviour_log")
    return log.groupBy("item_id", "behavior_type").agg(
        F.approx_count_distinct("user_id", DISTINCT_SKETCH_RSD).cast("bigint").alias("users"))
