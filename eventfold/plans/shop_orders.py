"""Shop-order jobs: target-category order counts, demand windows, candidates and the date baseline.

The forecast asks who orders a target category next month and on which day.
Candidates are users x categories x days, built by exploding a per-user
array (no cross join); recency is an as-of lookup done as a conditional
``max`` per user and category, joined onto the candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import count_if
from eventfold.sources.tables import read_table

# Categories whose orders the forecast is about.
TARGET_CATES = (101, 30)
FORECAST_MONTH = dt.date(2025, 8, 1)
ACTIVE_FROM = dt.date(2025, 6, 1)
NO_ORDER_DAY = dt.date(2000, 1, 1)
BASELINE_K = 50000
DATE_CYCLE = 15
BEST_K = 1000
# Mean-quantity lookbacks and the label lookahead around each anchor day, in days.
DEMAND_LOOKBACKS = (3, 7, 14)
DEMAND_SPAN = 29
DEMAND_ANCHORS = tuple(dt.date(2024 + (9 + i) // 12, (9 + i) % 12 + 1, 1) for i in range(11))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def is_target() -> F.Column:
    return F.col("cate").isin(*TARGET_CATES)


def month_start(c) -> F.Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: target-category orders overall and per calendar month number."""
    lines = orders(spark, data_dir)
    per_order = lines.groupBy("user_id", "o_id").agg(
        F.min("o_date").alias("_d"), F.max(is_target().cast("int")).alias("_t")).filter(F.col("_t") == 1)
    m = F.month("_d")
    return per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), *[count_if(m == k).alias(f"m{k:02d}") for k in range(1, 13)])


MONTHLY_ORDER_COUNTS_SQL = """
WITH o AS (SELECT user_id, o_id, min(o_date) AS d FROM shop_orders GROUP BY ALL
           HAVING max(CASE WHEN cate IN (101, 30) THEN 1 ELSE 0 END) = 1)
SELECT user_id, count(*) AS total,
""" + ",\n".join(f"  count(*) FILTER (WHERE month(d) = {k}) AS m{k:02d}" for k in range(1, 13)) + """
FROM o GROUP BY user_id
"""


def trailing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and monthly anchor: mean daily quantity over 3, 7, 14 days before, 29-day sum, 30-day label.

    Quantities are summed per user and day first; each day is then tagged
    with the anchors within 29 days of it (a literal list), so one
    aggregation covers every anchor.
    """
    daily = orders(spark, data_dir).groupBy("user_id", "o_date").agg(F.sum("o_sku_num").alias("_q"))
    anchors = F.array(*[F.lit(a) for a in DEMAND_ANCHORS])
    near = F.filter(anchors, lambda a: F.abs(F.datediff(F.col("o_date"), a)) <= DEMAND_SPAN)
    tagged = daily.select("user_id", "o_date", "_q", F.explode(near).alias("anchor"))
    age = F.datediff("anchor", "o_date")

    def qsum(h):
        return F.coalesce(F.sum(F.when((age >= 1) & (age <= h), F.col("_q"))), F.lit(0))

    agg = tagged.groupBy("user_id", "anchor").agg(
        *[(qsum(h) / float(h)).alias(f"q{h}") for h in DEMAND_LOOKBACKS],
        qsum(DEMAND_SPAN).cast("bigint").alias("sum29"),
        F.max((age <= 0).cast("int")).alias("label"),
    )
    return agg.select("user_id", "anchor", *[f"q{h}" for h in DEMAND_LOOKBACKS], "sum29", "label")


def _anchors_sql() -> str:
    return ", ".join(f"(DATE '{a.isoformat()}')" for a in DEMAND_ANCHORS)


TRAILING_DEMAND_SQL = f"""
WITH d AS (SELECT user_id, o_date, sum(o_sku_num) AS q FROM shop_orders GROUP BY ALL),
a(anchor) AS (VALUES {_anchors_sql()}),
t AS (SELECT d.*, anchor, anchor - o_date AS age FROM d JOIN a ON abs(o_date - anchor) <= 29)
SELECT user_id, anchor,
  coalesce(sum(q) FILTER (WHERE age BETWEEN 1 AND 3), 0) / 3.0 AS q3,
  coalesce(sum(q) FILTER (WHERE age BETWEEN 1 AND 7), 0) / 7.0 AS q7,
  coalesce(sum(q) FILTER (WHERE age BETWEEN 1 AND 14), 0) / 14.0 AS q14,
  coalesce(sum(q) FILTER (WHERE age BETWEEN 1 AND 29), 0)::BIGINT AS sum29,
  max(CASE WHEN age <= 0 THEN 1 ELSE 0 END) AS label
FROM t GROUP BY ALL
"""

LINE_COLUMNS = ["user_id", "sku_id", "o_id", "o_date", "o_area", "o_sku_num", "cate"]


def first_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per user: the earliest target-category line (ties by order, sku, quantity)."""
    lines = orders(spark, data_dir).filter(is_target())
    best = lines.groupBy("user_id").agg(F.min(F.struct("o_date", "o_id", "sku_id", "o_sku_num", "o_area", "cate"))
                                        .alias("_b"))
    return best.select("user_id", *[F.col(f"_b.{c}").alias(c) for c in LINE_COLUMNS[1:]]).select(*LINE_COLUMNS)


FIRST_ORDER_PER_USER_SQL = """
SELECT user_id, sku_id, o_id, o_date, o_area, o_sku_num, cate FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY o_date, o_id, sku_id, o_sku_num, o_area, cate) AS rn
  FROM shop_orders WHERE cate IN (101, 30)) WHERE rn = 1
"""


def _month_days(month: dt.date) -> list[dt.date]:
    nxt = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    return [month + dt.timedelta(days=i) for i in range((nxt - month).days)]


def candidates(lines: DataFrame, month: dt.date = FORECAST_MONTH, active_from: dt.date = ACTIVE_FROM) -> DataFrame:
    """Users with a line in [active_from, month) x target categories x days of ``month``."""
    users = lines.filter((F.col("o_date") >= F.lit(active_from)) & (F.col("o_date") < F.lit(month))).select(
        "user_id").distinct()
    combos = F.array(*[F.struct(F.lit(c).alias("cate"), F.lit(d).alias("day"))
                       for c in TARGET_CATES for d in _month_days(month)])
    return users.select("user_id", F.inline(combos))


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user active in June or July 2025 x both target categories x every day of August 2025."""
    return candidates(orders(spark, data_dir))


CANDIDATE_GRID_SQL = """
SELECT user_id, cate, d::DATE AS day
FROM (SELECT DISTINCT user_id FROM shop_orders WHERE o_date >= DATE '2025-06-01' AND o_date < DATE '2025-08-01') u,
  (VALUES (101), (30)) c(cate), range(DATE '2025-08-01', DATE '2025-09-01', INTERVAL 1 DAY) t(d)
"""


def recency(lines: DataFrame, cands: DataFrame, cutoff: dt.date = FORECAST_MONTH) -> DataFrame:
    """Days from the last order of the candidate's category (and of any category) before ``cutoff``."""
    before = lines.filter(F.col("o_date") < F.lit(cutoff))
    per_cate = before.filter(is_target()).groupBy("user_id", "cate").agg(F.max("o_date").alias("_last_cate"))
    per_user = before.groupBy("user_id").agg(F.max("o_date").alias("_last_any"))
    never = F.lit(NO_ORDER_DAY)
    j = cands.join(per_cate, ["user_id", "cate"], "left").join(per_user, "user_id", "left")
    return j.select(
        "user_id", "cate", "day",
        F.datediff("day", F.coalesce("_last_cate", never)).alias("since_cate"),
        F.datediff("day", F.coalesce("_last_any", never)).alias("since_any"))


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: days since the user's last order of that category, and of any, before August."""
    lines = orders(spark, data_dir)
    return recency(lines, candidates(lines))


RECENCY_FEATURES_SQL = f"""
WITH c AS ({CANDIDATE_GRID_SQL}),
lc AS (SELECT user_id, cate, max(o_date) AS d FROM shop_orders WHERE o_date < DATE '2025-08-01' GROUP BY ALL),
la AS (SELECT user_id, max(o_date) AS d FROM shop_orders WHERE o_date < DATE '2025-08-01' GROUP BY ALL)
SELECT c.user_id, c.cate, c.day, (c.day - coalesce(lc.d, DATE '2000-01-01'))::INTEGER AS since_cate,
  (c.day - coalesce(la.d, DATE '2000-01-01'))::INTEGER AS since_any
FROM c LEFT JOIN lc ON c.user_id = lc.user_id AND c.cate = lc.cate LEFT JOIN la ON c.user_id = la.user_id
"""


def shifted_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """First target order day per user and month (label 1), and days 1-2 either side (label 0).

    A shifted day must stay in the month and must not be a day on which the
    user has any target line; repeats collapse to one row per user and day.
    """
    target = orders(spark, data_dir).filter(is_target())
    firsts = target.groupBy("user_id", month_start("o_date").alias("_m")).agg(F.min("o_date").alias("day"))
    shifted = firsts.select("user_id", "_m", F.explode(F.array(*[
        F.date_add("day", s) for s in (-2, -1, 1, 2)])).alias("day")).filter(month_start("day") == F.col("_m"))
    busy = target.select("user_id", F.col("o_date").alias("day")).distinct()
    negatives = shifted.select("user_id", "day").distinct().join(busy, ["user_id", "day"], "left_anti")
    return firsts.select("user_id", "day", F.lit(1).alias("label")).unionByName(
        negatives.withColumn("label", F.lit(0)))


SHIFTED_NEGATIVES_SQL = """
WITH t AS (SELECT * FROM shop_orders WHERE cate IN (101, 30)),
f AS (SELECT user_id, date_trunc('month', o_date) AS m, min(o_date) AS day FROM t GROUP BY ALL),
s AS (SELECT DISTINCT user_id, (day + sh)::DATE AS day FROM f, (VALUES (-2), (-1), (1), (2)) x(sh)
      WHERE date_trunc('month', day + sh) = m)
SELECT user_id, day, 1 AS label FROM f
UNION ALL
SELECT user_id, day, 0 FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = s.user_id AND t.o_date = s.day)
"""


def frequency_baseline(lines: DataFrame, cutoff: dt.date, k: int = BASELINE_K, cycle: int = DATE_CYCLE) -> DataFrame:
    """Rank users by target orders before ``cutoff`` (then by those in the month before it) and spread dates.

    The i-th user (0-based) gets ``cutoff + (i mod cycle)`` days. The ranking
    is a top-k report: only k rows are kept, and k bounds the final window.
    """
    prev_month = dt.date(cutoff.year - (cutoff.month == 1), (cutoff.month - 2) % 12 + 1, 1)
    per_order = lines.filter(is_target() & (F.col("o_date") < F.lit(cutoff))).groupBy("user_id", "o_id").agg(
        F.min("o_date").alias("_d"))
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("_d") >= F.lit(prev_month)).alias("recent"))
    order = [F.col("total").desc(), F.col("recent").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("user_id", "total", "recent", F.col("rank").cast("int"),
                         F.date_add(F.lit(cutoff), ((F.col("rank") - 1) % cycle).cast("int")).alias("pred_date"))


def purchase_date_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50,000 users with most past target orders, with August dates on a 15-day cycle."""
    return frequency_baseline(orders(spark, data_dir), FORECAST_MONTH)


def _baseline_sql(cutoff: str, prev: str) -> str:
    return f"""
WITH o AS (SELECT user_id, o_id, min(o_date) AS d FROM shop_orders WHERE cate IN (101, 30) AND o_date < DATE '{cutoff}'
           GROUP BY ALL),
u AS (SELECT user_id, count(*) AS total, count(*) FILTER (WHERE d >= DATE '{prev}') AS recent FROM o GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, recent DESC, user_id) AS rank FROM u)
SELECT user_id, total, recent, rank::INTEGER AS rank, (DATE '{cutoff}' + ((rank - 1) % 15)::INTEGER)::DATE AS pred_date
FROM r WHERE rank <= 50000"""


PURCHASE_DATE_BASELINE_SQL = _baseline_sql("2025-08-01", "2025-07-01")


def closeness(days: Column) -> Column:
    """1 for the right day, falling with the square of the days between."""
    return F.lit(10.0) / (F.lit(10.0) + days * days)


def ranked_date_scores(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """S1 (weighted hit rate by rank), S2 (date closeness of hits over actual buyers) and 0.4 S1 + 0.6 S2.

    ``predicted`` has user_id, pred_date and rank; ``actual`` has user_id and
    the real first day.
    """
    w = F.lit(1.0) / (F.lit(1.0) + F.log(F.col("rank").cast("double")))
    act = actual.select("user_id", F.col("day").alias("_day"), F.lit(1).alias("_hit"))
    j = predicted.join(act, "user_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(0))
    d = F.datediff("pred_date", "_day")
    parts = j.agg(F.sum(hit * w).alias("_hw"), F.sum(w).alias("_w"),
                  F.sum(F.when(hit == 1, closeness(d))).alias("_close"))
    n_actual = actual.agg(F.count(F.lit(1)).alias("_a"))
    s1 = F.coalesce(F.try_divide(F.col("_hw"), F.col("_w")), F.lit(0.0))
    s2 = F.coalesce(F.try_divide(F.col("_close"), F.col("_a")), F.lit(0.0))
    return parts.crossJoin(n_actual).select(s1.alias("s1"), s2.alias("s2"), (0.4 * s1 + 0.6 * s2).alias("score"))


def first_target_days(lines: DataFrame, month: dt.date) -> DataFrame:
    """Per user, the first day in ``month`` with a target-category line."""
    end = _month_days(month)[-1]
    return lines.filter(is_target() & F.col("o_date").between(F.lit(month), F.lit(end))).groupBy("user_id").agg(
        F.min("o_date").alias("day"))


def ranked_date_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency baseline built on orders before July 2025, scored against real July first orders."""
    lines = orders(spark, data_dir)
    july = dt.date(2025, 7, 1)
    return ranked_date_scores(frequency_baseline(lines, july), first_target_days(lines, july))


RANKED_DATE_SCORE_SQL = f"""
WITH p AS ({_baseline_sql("2025-07-01", "2025-06-01")}),
a AS (SELECT user_id, min(o_date) AS day FROM shop_orders WHERE cate IN (101, 30)
      AND o_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' GROUP BY user_id),
j AS (SELECT p.*, a.day, 1.0 / (1.0 + ln(rank)) AS w, CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS hit
      FROM p LEFT JOIN a ON p.user_id = a.user_id),
s AS (SELECT coalesce(sum(hit * w) / sum(w), 0) AS s1,
        coalesce(sum(CASE WHEN hit = 1 THEN 10.0 / (10.0 + (pred_date - day) * (pred_date - day)) END)
                 / (SELECT count(*) FROM a), 0) AS s2 FROM j)
SELECT s1, s2, 0.4 * s1 + 0.6 * s2 AS score FROM s
"""


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's best candidate by s = 1/(1 + since_cate), then the 1,000 users with the best s."""
    rec = recency_features(spark, data_dir).withColumn("s", F.lit(1.0) / (F.lit(1.0) + F.col("since_cate")))
    best = rec.groupBy("user_id").agg(
        F.max(F.struct(F.col("s"), (-F.unix_date("day")).alias("_nd"), F.col("cate"))).alias("_b"))
    best = best.select("user_id", F.col("_b.cate").alias("cate"), F.date_from_unix_date(-F.col("_b._nd")).alias("day"),
                       F.col("_b.s").alias("s"))
    return best.orderBy(F.col("s").desc(), F.col("user_id").asc()).limit(BEST_K)


BEST_CANDIDATES_SQL = f"""
WITH r AS ({RECENCY_FEATURES_SQL}),
s AS (SELECT user_id, cate, day, 1.0 / (1.0 + since_cate) AS s,
        row_number() OVER (PARTITION BY user_id ORDER BY 1.0 / (1.0 + since_cate) DESC, day, cate DESC) AS rn FROM r)
SELECT user_id, cate, day, s FROM s WHERE rn = 1 ORDER BY s DESC, user_id LIMIT 1000
"""
