"""Data-quality and profiling reports over the raw coupon tables.

These read the raw text on purpose: a report about bad rows must see them
before validation removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import count_if, is_missing, strict_date, stripped
from eventfold.functions.offers import parse_distance
from eventfold.operators.offers import is_used
from eventfold.operators.ranking import global_positions
from eventfold.plans.offers import offline_log
from eventfold.plans.sqltext import VALID_OFFLINE, bad_date, date, missing, s
from eventfold.sources.tables import read_table

KEY_KINDS = ("user_id", "merchant_id")


def offer_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the users and merchants of the offers to score overlap those of the two logs.

    All key sets are tagged and unioned, then one aggregation per key marks
    where it was seen; set sizes are counts of those marks. No set is ever
    collected or joined against another.
    """
    tables = {"score": "offers_to_score", "offline": "offline_offers", "online": "online_offers"}
    parts = []
    for tag, name in tables.items():
        t = read_table(spark, data_dir, name)
        for kind in KEY_KINDS:
            parts.append(t.select(F.lit(kind.replace("_id", "")).alias("key_kind"), F.col(kind).alias("key"),
                                  F.lit(tag).alias("src")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    seen = tagged.groupBy("key_kind", "key").agg(
        *[F.max((F.col("src") == tag).cast("int")).alias(tag) for tag in tables])
    return seen.groupBy("key_kind").agg(
        count_if(F.col("score") == 1).alias("n_score"),
        count_if(F.col("offline") == 1).alias("n_offline"),
        count_if(F.col("online") == 1).alias("n_online"),
        count_if((F.col("score") == 1) & (F.col("offline") == 1)).alias("score_and_offline"),
        count_if((F.col("score") == 1) & (F.col("online") == 1)).alias("score_and_online"),
        count_if((F.col("score") == 1) & (F.col("offline") == 0) & (F.col("online") == 0)).alias("score_only"),
        F.count(F.lit(1)).alias("union_all"),
    )


def _key_overlap_sql() -> str:
    parts = []
    for kind in KEY_KINDS:
        k = kind.replace("_id", "")
        parts.append(f"""
SELECT '{k}' AS key_kind,
  (SELECT count(DISTINCT {kind}) FROM offers_to_score) AS n_score,
  (SELECT count(DISTINCT {kind}) FROM offline_offers) AS n_offline,
  (SELECT count(DISTINCT {kind}) FROM online_offers) AS n_online,
  (SELECT count(*) FROM (SELECT {kind} FROM offers_to_score INTERSECT SELECT {kind} FROM offline_offers)) AS score_and_offline,
  (SELECT count(*) FROM (SELECT {kind} FROM offers_to_score INTERSECT SELECT {kind} FROM online_offers)) AS score_and_online,
  (SELECT count(*) FROM (SELECT {kind} FROM offers_to_score EXCEPT SELECT {kind} FROM offline_offers
                         EXCEPT SELECT {kind} FROM online_offers)) AS score_only,
  (SELECT count(*) FROM (SELECT {kind} FROM offers_to_score UNION SELECT {kind} FROM offline_offers
                         UNION SELECT {kind} FROM online_offers)) AS union_all""")
    return "\nUNION ALL\n".join(parts)


OFFER_KEY_OVERLAP_SQL = _key_overlap_sql()

CARDINALITY_TABLES = ("offline_offers", "online_offers", "offers_to_score")
CARDINALITY_KEY_SETS = (
    ("user_id",), ("merchant_id",), ("coupon_id",), ("user_id", "coupon_id"),
    ("user_id", "coupon_id", "date_received"),
)


def offer_cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct value combinations of each key set of the offer tables (raw values)."""
    out = None
    for name in CARDINALITY_TABLES:
        t = read_table(spark, data_dir, name)
        # A struct is never NULL, so a NULL part still makes a value of its own.
        agg = t.agg(F.count(F.lit(1)).alias("rows"), *[
            F.count_distinct(F.struct(*ks)).alias("+".join(ks)) for ks in CARDINALITY_KEY_SETS])
        stack = ", ".join(f"'{'+'.join(ks)}', `{'+'.join(ks)}`" for ks in CARDINALITY_KEY_SETS)
        part = agg.select(
            F.lit(name).alias("table_name"), "rows",
            F.expr(f"stack({len(CARDINALITY_KEY_SETS)}, {stack}) AS (key_set, distinct_values)"),
        ).select("table_name", "key_set", F.col("rows").cast("bigint"),
                 F.col("distinct_values").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def _cardinality_sql() -> str:
    parts = []
    for name in CARDINALITY_TABLES:
        for ks in CARDINALITY_KEY_SETS:
            cols = ", ".join(ks)
            parts.append(f"SELECT '{name}' AS table_name, '{'+'.join(ks)}' AS key_set, "
                         f"(SELECT count(*) FROM {name}) AS rows, "
                         f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS distinct_values")
    return "\nUNION ALL\n".join(parts)


OFFER_CARDINALITY_REPORT_SQL = _cardinality_sql()

RULES = (
    "receipt_without_coupon", "coupon_without_receipt", "coupon_without_discount", "discount_without_coupon",
    "no_dates", "bad_date", "pay_before_receipt", "bad_distance", "exact_repeats",
)


#: Rows that one task compares with each other.
COMPARED_PER_TASK = 500_000


def exact_repeats(rows: DataFrame) -> DataFrame:
    """One row: how many rows equal an earlier one in every column.

    Equal rows are brought together first, in more tasks the more rows there are. Distinct rows are thus never
    gathered where they were read, and what a task keeps in memory doesn't grow with the table.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // COMPARED_PER_TASK))
    groups = rows.repartition(parts, *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("exact_repeats"))


def offer_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw offline rows breaking each cross-column rule, one row per rule (zeros kept)."""
    raw = read_table(spark, data_dir, "offline_offers")
    coupon, disc = ~is_missing("coupon_id"), ~is_missing("discount_rate")
    recv, pay = ~is_missing("date_received"), ~is_missing("date_pay")
    recv_d, pay_d = strict_date(stripped("date_received")), strict_date(stripped("date_pay"))

    def bad(c, typed):
        return ~is_missing(c) & typed.isNull()

    counts = raw.agg(
        count_if(~coupon & recv).alias("receipt_without_coupon"),
        count_if(coupon & ~recv).alias("coupon_without_receipt"),
        count_if(coupon & ~disc).alias("coupon_without_discount"),
        count_if(disc & ~coupon).alias("discount_without_coupon"),
        count_if(~recv & ~pay).alias("no_dates"),
        count_if(bad("date_received", recv_d) | bad("date_pay", pay_d)).alias("bad_date"),
        count_if(pay_d < recv_d).alias("pay_before_receipt"),
        count_if(~is_missing("distance") & parse_distance("distance").isNull()).alias("bad_distance"),
    ).crossJoin(exact_repeats(raw))
    stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in RULES)
    return counts.select(F.expr(f"stack({len(RULES)}, {stack}) AS (rule, violations)"))


def _rule_sql() -> str:
    dist_ok = ("(regexp_full_match(" + s("distance") + ", '[0-9]{1,2}') AND TRY_CAST(" + s("distance")
               + " AS INTEGER) BETWEEN 0 AND 10)")
    rules = {
        "receipt_without_coupon": f"{missing('coupon_id')} AND NOT {missing('date_received')}",
        "coupon_without_receipt": f"NOT {missing('coupon_id')} AND {missing('date_received')}",
        "coupon_without_discount": f"NOT {missing('coupon_id')} AND {missing('discount_rate')}",
        "discount_without_coupon": f"NOT {missing('discount_rate')} AND {missing('coupon_id')}",
        "no_dates": f"{missing('date_received')} AND {missing('date_pay')}",
        "bad_date": f"{bad_date('date_received')} OR {bad_date('date_pay')}",
        "pay_before_receipt": f"{date('date_pay')} < {date('date_received')}",
        "bad_distance": f"NOT {missing('distance')} AND NOT coalesce({dist_ok}, false)",
    }
    parts = [f"SELECT '{r}' AS rule, (SELECT count(*) FROM offline_offers WHERE {cond}) AS violations"
             for r, cond in rules.items()]
    parts.append("SELECT 'exact_repeats', (SELECT count(*) FROM offline_offers) - "
                 "(SELECT count(*) FROM (SELECT DISTINCT * FROM offline_offers))")
    return "\nUNION ALL\n".join(parts)


OFFER_RULE_VIOLATIONS_SQL = _rule_sql()


def offer_log_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the stored offline log clustered by user? Runs of equal consecutive ids against distinct users.

    Row order is file order: each scan split keeps it, and split numbers
    grow with file offset. Runs are counted inside each split, then the
    boundaries between consecutive splits are checked on a table with one
    row per split.
    """
    raw = read_table(spark, data_dir, "offline_offers", keep_order=True).select(
        "user_id", F.monotonically_increasing_id().alias("_rid"), F.spark_partition_id().alias("_pid"))
    w = Window.partitionBy("_pid").orderBy("_rid")
    inner = raw.withColumn("_prev", F.lag("user_id").over(w))
    parts = inner.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_rid").alias("_first_rid"),
        count_if(~F.col("_prev").eqNullSafe(F.col("user_id")) & F.col("_prev").isNotNull()).alias("_breaks"),
        F.min_by("user_id", "_rid").alias("_first"),
        F.max_by("user_id", "_rid").alias("_last"),
    )
    across = Window.orderBy("_first_rid")
    parts = parts.withColumn("_edge", F.when(
        F.lag("_last").over(across).isNotNull() & ~F.lag("_last").over(across).eqNullSafe(F.col("_first")),
        F.lit(1)).otherwise(F.lit(0)))
    summary = parts.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_breaks") + F.sum("_edge") + F.when(F.sum("_n") > 0, 1).otherwise(0)).cast("bigint").alias("runs"),
    )
    users = read_table(spark, data_dir, "offline_offers").agg(
        F.count_distinct("user_id").cast("bigint").alias("distinct_users"))
    return summary.crossJoin(users).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "distinct_users", (F.coalesce("runs", F.lit(0)) == F.col("distinct_users")).alias("clustered"))


# Relative rank error of the quantile sketch: 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_merchant_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, quartiles of distance over used coupons from a mergeable quantile sketch.

    The sketch is built map-side and merged, so a merchant with a tenth of
    all rows costs one bounded sketch per task instead of a full sort.
    """
    used = offline_log(spark, data_dir).filter(is_used() & F.col("distance").isNotNull())
    q = F.percentile_approx("distance", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return used.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "merchant_id", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


APPROX_MERCHANT_DISTANCE_QUANTILES_SQL = f"""
WITH {VALID_OFFLINE},
g AS (SELECT merchant_id, count(*) AS n, list_sort(list(distance)) AS ds FROM valid_offline
      WHERE kind = 'used' AND distance IS NOT NULL GROUP BY merchant_id)
SELECT merchant_id, n, ds[greatest(ceil(0.25 * n), 1)::BIGINT] AS q25, ds[greatest(ceil(0.5 * n), 1)::BIGINT] AS q50,
  ds[greatest(ceil(0.75 * n), 1)::BIGINT] AS q75
FROM g
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each raw discount text, missing markers included."""
    raw = read_table(spark, data_dir, "offline_offers")
    counts = raw.groupBy(F.col("discount_rate").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = raw.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select("value", "n", (F.col("n") / F.col("_all")).alias("share"))


VALUE_COUNTS_SQL = """
SELECT discount_rate AS value, count(*) AS n, count(*) / (SELECT count(*) FROM offline_offers) AS share
FROM offline_offers GROUP BY discount_rate
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw discount text with its 0-based index in code-point order."""
    values = read_table(spark, data_dir, "offline_offers").select(F.col("discount_rate").alias("value")).distinct()
    values = values.filter(F.col("value").isNotNull())
    return global_positions(values, [F.col("value")], "index").select("value", F.col("index").cast("int"))


LABEL_ENCODE_SQL = """
SELECT value, (row_number() OVER (ORDER BY value) - 1)::INTEGER AS index
FROM (SELECT DISTINCT discount_rate AS value FROM offline_offers WHERE discount_rate IS NOT NULL)
"""
