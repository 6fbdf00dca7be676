"""Ad-impression jobs: de-duplication, cleaning, group sizes, calendar fields, indicators and samples.

An impression may be stored more than once; copies share ``instance_id``
and every other column, so jobs keep one row per instance. Ids, levels and
scores use -1 for missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import keyed_unit, local_fields
from eventfold.operators.ranking import global_positions
from eventfold.operators.skew import salted_join
from eventfold.operators.stats import mode_of, quantile_row
from eventfold.sources.sinks import store, write_by_class as write_classes
from eventfold.sources.tables import SCHEMAS, read_table

LOCAL_OFFSET_HOURS = 8
TRAIN_DAYS = ("2025-09-01", "2025-09-07")
HOLDOUT_DAY = "2025-09-08"
MODE_FILLED = ("user_gender_id", "user_age_level", "user_occupation_id", "user_star_level", "item_sales_level")
MEAN_FILLED = ("shop_review_positive_rate", "shop_score_service", "shop_score_delivery", "shop_score_description")
CORRELATED = ("item_price_level", "item_sales_level", "user_star_level", "shop_score_service", "is_trade")
NEGATIVE_KEEP = 0.1
POSITIVE_COPIES = 3


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct impression."""
    return read_table(spark, data_dir, "ad_impressions").dropDuplicates(["instance_id"])


def utc_day(c: str = "context_timestamp") -> F.Column:
    return local_fields(c, 0)["day"]


def ad_impression_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """-1 markers become each column's mode (levels, ids) or mean (shop scores); scores are min-max scaled.

    Modes and means are fitted on one aggregate per column over distinct
    impressions and broadcast as a one-row table; the cleaned table is stored.
    """
    ads = impressions(spark, data_dir)
    modes = None
    for c in MODE_FILLED:
        m = mode_of(ads, c, exclude=-1).select(F.col(c).alias(f"_mode_{c}"))
        modes = m if modes is None else modes.crossJoin(m)
    stats = ads.agg(*[F.avg(F.when(F.col(c) != -1, F.col(c))).alias(f"_mean_{c}") for c in MEAN_FILLED],
                    *[F.min(F.when(F.col(c) != -1, F.col(c))).alias(f"_min_{c}") for c in MEAN_FILLED],
                    *[F.max(F.when(F.col(c) != -1, F.col(c))).alias(f"_max_{c}") for c in MEAN_FILLED])
    j = ads.crossJoin(F.broadcast(modes)).crossJoin(F.broadcast(stats))
    types = {"user_gender_id": "bigint", "user_occupation_id": "bigint"}

    def filled(c):
        return F.when(F.col(c) == -1, F.col(f"_mode_{c}")).otherwise(F.col(c)).cast(types.get(c, "int")).alias(c)

    def scaled(c):
        x = F.when(F.col(c) == -1, F.col(f"_mean_{c}")).otherwise(F.col(c))
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)).alias(c)

    cleaned = j.select("instance_id", *[filled(c) for c in MODE_FILLED], *[scaled(c) for c in MEAN_FILLED])
    written = store(cleaned, "ad_impressions_clean")
    return written.select("instance_id", *MODE_FILLED, *MEAN_FILLED)


def _cleaning_sql() -> str:
    modes = ",\n".join(
        f"(SELECT {c} FROM d WHERE {c} <> -1 GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS m_{c}" for c in MODE_FILLED)
    stats = ",\n".join(f"avg({c}) FILTER (WHERE {c} <> -1) AS a_{c}, min({c}) FILTER (WHERE {c} <> -1) AS lo_{c}, "
                       f"max({c}) FILTER (WHERE {c} <> -1) AS hi_{c}" for c in MEAN_FILLED)
    cols = ",\n".join([f"CASE WHEN {c} = -1 THEN m_{c} ELSE {c} END AS {c}" for c in MODE_FILLED] + [
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE (CASE WHEN {c} = -1 THEN a_{c} ELSE {c} END - lo_{c}) / (hi_{c} - lo_{c}) "
        f"END AS {c}" for c in MEAN_FILLED])
    return f"""
WITH d AS (SELECT DISTINCT * FROM ad_impressions),
m AS (SELECT {modes}),
s AS (SELECT {stats} FROM d)
SELECT instance_id, {cols} FROM d, m, s
"""


AD_IMPRESSION_CLEANING_SQL = _cleaning_sql()


def impression_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions sharing the user, item, shop, user-day and user-day-hour of each impression.

    Each count is an aggregate joined back on its key, with the rows of a hot
    shop dealt to several tasks.
    """
    ads = impressions(spark, data_dir)
    lf = local_fields("context_timestamp", LOCAL_OFFSET_HOURS)
    rows = ads.select("instance_id", "user_id", "item_id", "shop_id", lf["day"].alias("_day"), lf["hour"].alias("_hour"))
    groups = {"n_user": ["user_id"], "n_item": ["item_id"], "n_shop": ["shop_id"], "n_user_day": ["user_id", "_day"],
              "n_user_hour": ["user_id", "_day", "_hour"]}
    out = rows
    for name, keys in groups.items():
        out = salted_join(out, rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys)
    return out.select("instance_id", *groups)


IMPRESSION_GROUP_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT instance_id, user_id, item_id, shop_id, context_timestamp + 8 * 3600 AS t FROM ad_impressions),
r AS (SELECT *, t // 86400 AS dy, (t % 86400) // 3600 AS hr FROM d)
SELECT instance_id, count(*) OVER (PARTITION BY user_id) AS n_user, count(*) OVER (PARTITION BY item_id) AS n_item,
  count(*) OVER (PARTITION BY shop_id) AS n_shop, count(*) OVER (PARTITION BY user_id, dy) AS n_user_day,
  count(*) OVER (PARTITION BY user_id, dy, hr) AS n_user_hour
FROM r
"""


def timestamp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local time text, date, hour and weekday (Sunday = 0) of each impression at UTC+8."""
    lf = local_fields("context_timestamp", LOCAL_OFFSET_HOURS)
    return impressions(spark, data_dir).select(
        "instance_id", lf["text"].alias("local_time"), lf["day"].alias("day"), lf["hour"].alias("hour"),
        lf["weekday"].alias("weekday"))


TIMESTAMP_FEATURES_SQL = """
SELECT DISTINCT instance_id, strftime(to_timestamp(context_timestamp + 8 * 3600) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
    AS local_time,
  (to_timestamp(context_timestamp + 8 * 3600) AT TIME ZONE 'UTC')::DATE AS day,
  hour(to_timestamp(context_timestamp + 8 * 3600) AT TIME ZONE 'UTC')::INTEGER AS hour,
  dayofweek(to_timestamp(context_timestamp + 8 * 3600) AT TIME ZONE 'UTC')::INTEGER AS weekday
FROM ad_impressions
"""


def category_parts() -> F.Column:
    parts = F.transform(F.split(F.col("item_category_list"), ";"), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 row per impression and category of the shared domain of all category lists.

    Every impression has a row for every category, so the result is as large as both together. The domain stays
    a table of its own.
    """
    ads = impressions(spark, data_dir).select("instance_id", category_parts().alias("_cats"))
    domain = ads.select(F.explode("_cats").alias("category")).distinct()
    return ads.crossJoin(domain).select(
        "instance_id", "category", F.coalesce(F.array_contains("_cats", F.col("category")), F.lit(False)).cast("int").alias("flag"))


MULTI_HOT_SQL = """
WITH d AS (SELECT DISTINCT instance_id, item_category_list FROM ad_impressions),
p AS (SELECT instance_id, trim(unnest(string_split(item_category_list, ';'))) AS c FROM d),
dom AS (SELECT DISTINCT c FROM p WHERE c <> '')
SELECT d.instance_id, dom.c AS category,
  CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.instance_id = d.instance_id AND p.c = dom.c) THEN 1 ELSE 0 END AS flag
FROM d, dom
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and pair count of every ordered pair of five columns over rows where both are present."""
    ads = impressions(spark, data_dir).select(*[F.when(F.col(c) != -1, F.col(c).cast("double")).alias(c)
                                                for c in CORRELATED])
    aggs, pairs = [], []
    for i, a in enumerate(CORRELATED):
        for j, b in enumerate(CORRELATED):
            x = F.when(F.col(b).isNotNull(), F.col(a))
            y = F.when(F.col(a).isNotNull(), F.col(b))
            aggs += [F.corr(x, y).alias(f"r_{i}_{j}"), F.count(x).alias(f"n_{i}_{j}"),
                     F.var_samp(x).alias(f"va_{i}_{j}"), F.var_samp(y).alias(f"vb_{i}_{j}")]
            pairs.append((i, j, a, b))
    wide = ads.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                             F.when((F.col(f"n_{i}_{j}") >= 2) & (F.col(f"va_{i}_{j}") > 0) & (F.col(f"vb_{i}_{j}") > 0),
                                    F.col(f"r_{i}_{j}")).alias("r"),
                             F.col(f"n_{i}_{j}").cast("bigint").alias("n")) for i, j, a, b in pairs])
    return wide.select(F.inline(arr))


def _corr_sql() -> str:
    parts = []
    for a in CORRELATED:
        for b in CORRELATED:
            w = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) FILTER (WHERE {w}) >= 2 "
                         f"AND var_samp({a}) FILTER (WHERE {w}) > 0 AND var_samp({b}) FILTER (WHERE {w}) > 0 "
                         f"THEN corr({a}, {b}) FILTER (WHERE {w}) END AS r, count(*) FILTER (WHERE {w}) AS n FROM c")
    cols = ", ".join(f"CASE WHEN {c} <> -1 THEN {c}::DOUBLE END AS {c}" for c in CORRELATED)
    return f"WITH c AS (SELECT {cols} FROM (SELECT DISTINCT * FROM ad_impressions))\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def numeric_columns() -> list[str]:
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(SCHEMAS["ad_impressions"])
    return [f.name for f in schema.fields
            if f.dataType.typeName() in ("integer", "long", "double") and f.name not in ("instance_id", "is_trade")]


def select_by_importance(spark: SparkSession, data_dir: str, share: float = 0.95) -> DataFrame:
    """Stand-in importances |r(feature, is_trade)| normalised to 1; keep features while the running share <= 0.95.

    The importance table has one row per column, so its ordered window is
    bounded by the schema, not the data.
    """
    cols = numeric_columns()
    ads = impressions(spark, data_dir)
    y = F.col("is_trade").cast("double")
    wide = ads.agg(*[F.corr(F.when(F.col(c) != -1, F.col(c).cast("double")), y).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.select(F.expr(f"stack({len(cols)}, {stack}) AS (feature, r)")).select(
        "feature", F.coalesce(F.abs(F.when(~F.isnan("r"), F.col("r"))), F.lit(0.0)).alias("_w"))
    total = F.sum("_w").over(Window.partitionBy(F.lit(1)))
    weighted = long.select("feature", F.coalesce(F.try_divide(F.col("_w"), total), F.lit(0.0)).alias("weight"))
    w = Window.orderBy(F.col("weight").desc(), F.col("feature")).rowsBetween(Window.unboundedPreceding, 0)
    running = weighted.withColumn("running", F.sum("weight").over(w))
    return running.filter(F.col("running") <= share + 1e-12)


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives kept when their keyed hash is below 0.1; every positive repeated three times."""
    ads = impressions(spark, data_dir).select("instance_id", "is_trade")
    neg = ads.filter((F.col("is_trade") == 0) & (keyed_unit("instance_id") < NEGATIVE_KEEP)).withColumn("copy", F.lit(0))
    pos = ads.filter(F.col("is_trade") == 1).select(
        "instance_id", "is_trade", F.explode(F.sequence(F.lit(0), F.lit(POSITIVE_COPIES - 1))).alias("copy"))
    return neg.unionByName(pos)


REBALANCE_CLASSES_SQL = """
WITH d AS (SELECT DISTINCT instance_id, is_trade FROM ad_impressions)
SELECT instance_id, is_trade, 0 AS copy FROM d
WHERE is_trade = 0 AND ('0x' || substr(md5('7:' || instance_id), 1, 8))::BIGINT / 4294967296.0 < 0.1
UNION ALL
SELECT instance_id, is_trade, c.copy FROM d, (VALUES (0), (1), (2)) c(copy) WHERE is_trade = 1
"""


def write_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impressions written one folder per ``is_trade`` value; rows per class read back."""
    ads = read_table(spark, data_dir, "ad_impressions").distinct()
    path = write_classes(ads, "ad_impressions_by_class", "is_trade")
    return spark.read.parquet(path).groupBy("is_trade").agg(F.count(F.lit(1)).alias("rows"))


WRITE_BY_CLASS_SQL = """
SELECT is_trade, count(*) AS rows FROM (SELECT DISTINCT * FROM ad_impressions) GROUP BY is_trade
"""


def ads_age_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    ads = impressions(spark, data_dir)
    mode = mode_of(ads, "user_age_level", exclude=-1).select(F.col("user_age_level").alias("_m"))
    return ads.crossJoin(F.broadcast(mode)).select(
        F.lit("ads").alias("source"), F.col("instance_id").alias("id"),
        F.when(F.col("user_age_level") == -1, F.col("_m")).otherwise(F.col("user_age_level")).cast("double").alias("value"))


def fill_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing borrower ages become the median age; -1 impression age levels become the mode level."""
    b = read_table(spark, data_dir, "borrowers")
    med = quantile_row(b, "age", [0.5], ["_med"])
    ages = b.crossJoin(F.broadcast(med)).select(
        F.lit("borrowers").alias("source"), F.col("uid").alias("id"),
        F.coalesce(F.col("age").cast("double"), F.col("_med")).alias("value"))
    return ages.unionByName(ads_age_filled(spark, data_dir))


FILL_STATISTIC_SQL = """
SELECT 'borrowers' AS source, uid AS id, coalesce(age::DOUBLE, (SELECT quantile_cont(age, 0.5) FROM borrowers)) AS value
FROM borrowers
UNION ALL
SELECT 'ads', instance_id, CASE WHEN user_age_level = -1 THEN (SELECT user_age_level FROM ad_impressions
    WHERE user_age_level <> -1 GROUP BY user_age_level ORDER BY count(DISTINCT instance_id) DESC, user_age_level LIMIT 1)
  ELSE user_age_level END::DOUBLE
FROM (SELECT DISTINCT instance_id, user_age_level FROM ad_impressions)
"""


def shuffle_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions that led to a trade and those that didn't, merged into one table in reproducible random order.

    The order is that of a hash of the instance, so it doesn't depend on how the input is ordered or split. The
    merged table is written in that order.
    """
    rows = read_table(spark, data_dir, "ad_impressions").select("instance_id", "is_trade")
    classes = [rows.where(F.col("is_trade") == value) for value in (1, 0)]
    merged = classes[0].unionByName(classes[1]).withColumn("_key", F.md5(F.concat(F.lit("7:"), F.col("instance_id").cast("string"))))
    numbered = global_positions(merged, ["_key", "instance_id", "is_trade"], "_at")
    return store(numbered.select((F.col("_at") + 1).alias("position"), "instance_id", "is_trade").orderBy("position"),
                 "shuffle_merge")


SHUFFLE_MERGE_SQL = """
SELECT row_number() OVER (ORDER BY md5('7:' || instance_id) NULLS FIRST, instance_id, is_trade) AS position, instance_id, is_trade
FROM ad_impressions WHERE is_trade IN (0, 1)
"""
