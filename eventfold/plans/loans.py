"""Consumer-loan jobs: amount statistics, balances, spend, pivots, splits and column statistics.

Money arrives masked as log5(x + 1). Jobs unmask before any sum or mean and
re-mask results only where the output is stated in masked units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_hash_int, keyed_unit
from eventfold.operators.stats import group_quantiles, mask, quantile_row, unmask
from eventfold.sources.tables import read_table

LATEST_MONTH = dt.date(2025, 11, 1)
REFERENCE_MONTH = dt.date(2025, 12, 1)
TERMS = (1, 3, 6, 12)
ORDER_CATEGORIES = tuple(range(1, 45))
HOLDOUT_FRACTION = 0.2
FOLDS = 5
SMALL_LIMIT = 4.0


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrowers")


def borrower_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrower_orders")


def in_month(c: str, month: dt.date) -> F.Column:
    return F.trunc(F.col(c), "month") == F.lit(month)


def period_stats_of(rows: DataFrame, key: str, value: str, latest: dt.date, time_col: str) -> DataFrame:
    """Per key and period ('last' = the latest month, 'all'): n, sum, mean, mean absolute deviation,
    median, min and max of the unmasked value, each re-masked.

    The deviation needs each group's mean, so the mean is aggregated and
    joined back (no window over a possibly hot key); the median comes from
    the distributed exact quantile.
    """
    periods = F.array(F.lit("all"), F.when(in_month(time_col, latest), F.lit("last")))
    x = rows.select(key, unmask(value).alias("_x"), F.explode(F.filter(periods, lambda p: p.isNotNull())).alias("period"))
    base = x.groupBy(key, "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_x").alias("_sum"), F.avg("_x").alias("_mean"),
        F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    dev = x.join(base.select(key, "period", "_mean"), [key, "period"]).groupBy(key, "period").agg(
        F.avg(F.abs(F.col("_x") - F.col("_mean"))).alias("_mad"))
    med = group_quantiles(x, [key, "period"], "_x", [0.5], ["_median"])
    j = base.join(dev, [key, "period"]).join(med, [key, "period"])
    return j.select(key, "period", "n", *[mask(f"_{s}").alias(f"{s}_m") for s in ("sum", "mean", "mad", "median", "min",
                                                                                 "max")])


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: loan amount statistics for November 2025 and for all history, re-masked."""
    return period_stats_of(loans(spark, data_dir), "uid", "loan_amount", LATEST_MONTH, "loan_time")


PERIOD_STATS_SQL = """
WITH x AS (SELECT uid, pow(5, loan_amount) - 1 AS x, 'all' AS period FROM loans
           UNION ALL
           SELECT uid, pow(5, loan_amount) - 1, 'last' FROM loans WHERE date_trunc('month', loan_time) = DATE '2025-11-01'),
m AS (SELECT uid, period, avg(x) AS mean FROM x GROUP BY ALL)
SELECT x.uid, x.period, count(*) AS n, log(5, sum(x) + 1) AS sum_m, log(5, avg(x) + 1) AS mean_m,
  log(5, avg(abs(x - m.mean)) + 1) AS mad_m, log(5, quantile_cont(x, 0.5) + 1) AS median_m,
  log(5, min(x) + 1) AS min_m, log(5, max(x) + 1) AS max_m
FROM x JOIN m ON x.uid = m.uid AND x.period = m.period GROUP BY ALL
"""


def outstanding_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower at the end of November 2025: remaining loan balance, monthly instalments and headroom."""
    ref = REFERENCE_MONTH
    ln = loans(spark, data_dir)
    elapsed = F.lit(12) * (F.lit(ref.year) - F.year("loan_time")) + (F.lit(ref.month) - F.month("loan_time"))
    x = unmask("loan_amount")
    remaining = x * F.greatest(F.col("plannum") - elapsed, F.lit(0)) / F.col("plannum")
    per_loan = ln.select("uid", remaining.alias("_rem"), x.alias("_x"), "plannum")
    per_loan = per_loan.withColumn("_inst", F.when(F.col("_rem") > 0, F.col("_x") / F.col("plannum")).otherwise(0.0))
    per_uid = per_loan.groupBy("uid").agg(F.sum("_rem").alias("_bal"), F.sum("_inst").alias("_mon"))
    b = borrowers(spark, data_dir).join(per_uid, "uid", "left")
    bal = F.coalesce("_bal", F.lit(0.0))
    return b.select("uid", bal.alias("balance"), F.coalesce("_mon", F.lit(0.0)).alias("monthly"),
                    F.greatest(unmask("limit") - bal, F.lit(0.0)).alias("headroom"))


OUTSTANDING_BALANCE_SQL = """
WITH l AS (SELECT uid, pow(5, loan_amount) - 1 AS x, plannum,
             12 * (2025 - year(loan_time)) + (12 - month(loan_time)) AS el FROM loans),
r AS (SELECT uid, x * greatest(plannum - el, 0) / plannum AS rem, x / plannum AS inst FROM l),
u AS (SELECT uid, sum(rem) AS bal, sum(CASE WHEN rem > 0 THEN inst ELSE 0 END) AS mon FROM r GROUP BY uid)
SELECT b.uid, coalesce(bal, 0.0) AS balance, coalesce(mon, 0.0) AS monthly,
  greatest(pow(5, b."limit") - 1 - coalesce(bal, 0.0), 0.0) AS headroom
FROM borrowers b LEFT JOIN u ON b.uid = u.uid
"""


def net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower and month: order lines, net spend max(price x qty - discount, 0) and its masked form."""
    o = borrower_orders(spark, data_dir)
    line = F.when(F.col("price").isNull(), F.lit(0.0)).otherwise(
        F.greatest(unmask("price") * F.col("qty") - unmask("discount"), F.lit(0.0)))
    agg = o.groupBy("uid", F.trunc("buy_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line).alias("spend"))
    return agg.select("uid", "month", "lines", "spend", mask("spend").alias("masked_spend"))


NET_SPEND_SQL = """
SELECT uid, date_trunc('month', buy_time)::DATE AS month, count(*) AS lines,
  sum(CASE WHEN price IS NULL THEN 0.0 ELSE greatest((pow(5, price) - 1) * qty - (pow(5, discount) - 1), 0.0) END) AS spend,
  log(5, sum(CASE WHEN price IS NULL THEN 0.0 ELSE greatest((pow(5, price) - 1) * qty - (pow(5, discount) - 1), 0.0) END) + 1)
    AS masked_spend
FROM borrower_orders GROUP BY ALL
"""


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: loans per term (1, 3, 6, 12) and order lines per category (1..44), zero-filled.

    Both tables are tagged and unioned, then one aggregation builds every
    column over the fixed domains, so the width never depends on the data.
    """
    ln = loans(spark, data_dir).select("uid", F.col("plannum").alias("_term"), F.lit(None).cast("int").alias("_cate"))
    od = borrower_orders(spark, data_dir).select("uid", F.lit(None).cast("int").alias("_term"),
                                                 F.col("cate_id").alias("_cate"))
    both = ln.unionByName(od)
    return both.groupBy("uid").agg(
        *[F.count_if(F.col("_term") == t).cast("bigint").alias(f"term_{t}") for t in TERMS],
        *[F.count_if(F.col("_cate") == c).cast("bigint").alias(f"cate_{c}") for c in ORDER_CATEGORIES])


CATEGORY_PIVOT_SQL = """
WITH u AS (SELECT uid, plannum AS t, NULL::INTEGER AS c FROM loans UNION ALL SELECT uid, NULL, cate_id FROM borrower_orders)
SELECT uid,
""" + ",\n".join([f"  count(*) FILTER (WHERE t = {t}) AS term_{t}" for t in TERMS]
                 + [f"  count(*) FILTER (WHERE c = {c}) AS cate_{c}" for c in ORDER_CATEGORIES]) + """
FROM u GROUP BY uid
"""


def november_masked_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower, the masked sum of their November 2025 loans (0 with none)."""
    nov = loans(spark, data_dir).filter(in_month("loan_time", LATEST_MONTH)).groupBy("uid").agg(
        F.sum(unmask("loan_amount")).alias("_s"))
    return borrowers(spark, data_dir).join(nov, "uid", "left").select(
        "uid", mask(F.coalesce("_s", F.lit(0.0))).alias("prediction"),
        F.coalesce("loan_sum_next", F.lit(0.0)).alias("target"))


def regression_scores(df: DataFrame, label: str = "target", pred: str = "prediction") -> DataFrame:
    """RMSE, RMSE of log1p values, half MSE and R^2 = 1 - SSE/SST (NULL when SST is 0), in one pass."""
    e = F.col(pred) - F.col(label)
    le = F.log1p(F.col(pred)) - F.log1p(F.col(label))
    agg = df.agg(F.avg(e * e).alias("_mse"), F.avg(le * le).alias("_lmse"), F.sum(e * e).alias("_sse"),
                 F.var_pop(label).alias("_var"), F.count(F.lit(1)).alias("_n"))
    sst = F.col("_var") * F.col("_n")
    return agg.select(F.sqrt("_mse").alias("rmse"), F.sqrt("_lmse").alias("rmse_log"), (F.col("_mse") / 2).alias("half_mse"),
                      F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a stand-in forecast (November's masked borrowing) against the December target."""
    return regression_scores(november_masked_sum(spark, data_dir))


REGRESSION_METRICS_SQL = """
WITH n AS (SELECT uid, sum(pow(5, loan_amount) - 1) AS s FROM loans
           WHERE date_trunc('month', loan_time) = DATE '2025-11-01' GROUP BY uid),
j AS (SELECT log(5, coalesce(s, 0.0) + 1) AS p, coalesce(loan_sum_next, 0.0) AS y FROM borrowers b LEFT JOIN n ON b.uid = n.uid)
SELECT sqrt(avg((p - y) * (p - y))) AS rmse, sqrt(avg((ln(1 + p) - ln(1 + y)) * (ln(1 + p) - ln(1 + y)))) AS rmse_log,
  avg((p - y) * (p - y)) / 2 AS half_mse,
  CASE WHEN sum((y - (SELECT avg(y) FROM j)) * (y - (SELECT avg(y) FROM j))) > 0
       THEN 1 - sum((p - y) * (p - y)) / sum((y - (SELECT avg(y) FROM j)) * (y - (SELECT avg(y) FROM j))) END AS r2
FROM j
"""


def fill_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages become reproducible uniform integers in [floor(mean - sd), floor(mean + sd))."""
    b = borrowers(spark, data_dir)
    st = b.agg(F.avg("age").alias("_m"), F.stddev_samp("age").alias("_s"))
    lo = F.floor(F.col("_m") - F.col("_s"))
    hi = F.floor(F.col("_m") + F.col("_s"))
    drawn = lo + F.floor(keyed_unit("uid") * (hi - lo))
    return b.crossJoin(F.broadcast(st)).select("uid", F.coalesce(F.col("age"), drawn.cast("int")).alias("age"))


FILL_RANDOM_SQL = """
WITH s AS (SELECT avg(age) AS m, stddev_samp(age) AS sd FROM borrowers)
SELECT uid, coalesce(age, (floor(m - sd) + floor(
    ('0x' || substr(md5('7:' || uid), 1, 8))::BIGINT / 4294967296.0 * (floor(m + sd) - floor(m - sd))))::INTEGER) AS age
FROM borrowers, s
"""


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit limit centred by its median and divided by its interquartile range."""
    b = borrowers(spark, data_dir)
    q = quantile_row(b, "limit", [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"])
    iqr = F.col("_q3") - F.col("_q1")
    centred = F.col("limit") - F.col("_q2")
    return b.crossJoin(F.broadcast(q)).select("uid", F.when(iqr == 0, centred).otherwise(centred / iqr).alias("limit_r"))


SCALE_ROBUST_SQL = """
WITH q AS (SELECT quantile_cont("limit", 0.25) AS q1, quantile_cont("limit", 0.5) AS q2, quantile_cont("limit", 0.75) AS q3
           FROM borrowers)
SELECT uid, CASE WHEN q3 = q1 THEN "limit" - q2 ELSE ("limit" - q2) / (q3 - q1) END AS limit_r FROM borrowers, q
"""


def bin_fitted(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Age in n equal-width and n equal-frequency right-closed bins (the first bin holds the minimum)."""
    b = borrowers(spark, data_dir)
    ks = [k / n for k in range(1, n)]
    freq = quantile_row(b, "age", ks, [f"_f{k}" for k in range(1, n)])
    span = b.agg(F.min("age").alias("_lo"), F.max("age").alias("_hi"))
    width_edges = [F.col("_lo") + k * (F.col("_hi") - F.col("_lo")) / n for k in range(1, n)]

    def bin_of(edges):
        return F.when(F.col("age").isNull(), F.lit(None)).otherwise(
            sum((F.col("age") > e).cast("int") for e in edges))

    j = b.crossJoin(F.broadcast(freq)).crossJoin(F.broadcast(span))
    return j.select("uid", bin_of(width_edges).cast("int").alias("width_bin"),
                    bin_of([F.col(f"_f{k}") for k in range(1, n)]).cast("int").alias("freq_bin"))


BIN_FITTED_SQL = """
WITH s AS (SELECT min(age) AS lo, max(age) AS hi, quantile_cont(age, 0.25) AS f1, quantile_cont(age, 0.5) AS f2,
             quantile_cont(age, 0.75) AS f3 FROM borrowers)
SELECT uid,
  CASE WHEN age IS NULL THEN NULL ELSE (age > lo + (hi - lo) / 4)::INT + (age > lo + 2 * (hi - lo) / 4)::INT
       + (age > lo + 3 * (hi - lo) / 4)::INT END AS width_bin,
  CASE WHEN age IS NULL THEN NULL ELSE (age > f1)::INT + (age > f2)::INT + (age > f3)::INT END AS freq_bin
FROM borrowers, s
"""

DESCRIBED = ("age", "sex", "limit", "loan_sum_next")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of four borrower columns (NULLs ignored)."""
    b = borrowers(spark, data_dir)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in DESCRIBED)
    long = b.select(F.expr(f"stack({len(DESCRIBED)}, {stack}) AS (column, v)"))
    moments = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = group_quantiles(long, ["column"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    names = spark.createDataFrame([(c,) for c in DESCRIBED], "column string")
    return names.join(moments, "column", "left").join(q, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "sd", "min", "q25", "q50", "q75",
        "max")


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count("{c}") AS count, avg("{c}") AS mean, stddev_samp("{c}") AS sd,
  min("{c}")::DOUBLE AS min, quantile_cont("{c}", 0.25) AS q25, quantile_cont("{c}", 0.5) AS q50,
  quantile_cont("{c}", 0.75) AS q75, max("{c}")::DOUBLE AS max FROM borrowers""" for c in DESCRIBED)

# Probabilities of the normality report, with the standard normal quantile of each.
NORMAL_QUANTILES = (
    (0.01, -2.3263478740408408), (0.05, -1.6448536269514722), (0.1, -1.2815515655446004),
    (0.25, -0.6744897501960817), (0.5, 0.0), (0.75, 0.6744897501960817), (0.9, 1.2815515655446004),
    (0.95, 1.6448536269514722), (0.99, 2.3263478740408408),
)


def normality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the credit limit against those of a normal with its mean and population sd."""
    b = borrowers(spark, data_dir)
    probs = [p for p, _ in NORMAL_QUANTILES]
    q = quantile_row(b, "limit", probs, [f"_s{i}" for i in range(len(probs))])
    m = b.agg(F.avg("limit").alias("mean"), F.stddev_pop("limit").alias("sd_pop"))
    rows = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"_s{i}").alias("sample"), F.lit(z).alias("_z"))
                     for i, (p, z) in enumerate(NORMAL_QUANTILES)])
    return q.crossJoin(m).select(F.inline(rows), "mean", "sd_pop").select(
        "p", "sample", (F.col("mean") + F.col("sd_pop") * F.col("_z")).alias("normal"), "mean", "sd_pop")


NORMALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT {p} AS p, quantile_cont("limit", {p}) AS sample, avg("limit") + stddev_pop("limit") * {z} AS normal,
  avg("limit") AS mean, stddev_pop("limit") AS sd_pop FROM borrowers""" for p, z in NORMAL_QUANTILES)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'valid' for borrowers whose keyed hash falls below 0.2, else 'train'."""
    return split_by_hash(borrowers(spark, data_dir), "uid")


def split_by_hash(df: DataFrame, key: str, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    return df.select(key, F.when(keyed_unit(key) < fraction, F.lit("valid")).otherwise(F.lit("train")).alias("split"))


HASH_UNIT_SQL = "('0x' || substr(md5('7:' || {key}), 1, 8))::BIGINT / 4294967296.0"

HOLDOUT_SPLIT_SQL = f"""
SELECT uid, CASE WHEN {HASH_UNIT_SQL.format(key='uid')} < 0.2 THEN 'valid' ELSE 'train' END AS split FROM borrowers
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0..4 per borrower from the keyed hash."""
    return borrowers(spark, data_dir).select("uid", (keyed_hash_int("uid") % FOLDS).cast("int").alias("fold"))


ASSIGN_FOLDS_SQL = """
SELECT uid, (('0x' || substr(md5('7:' || uid), 1, 8))::BIGINT % 5)::INTEGER AS fold FROM borrowers
"""


def target_class() -> F.Column:
    return (F.when(F.col("loan_sum_next").isNull(), F.lit("none"))
            .when(F.col("loan_sum_next") < SMALL_LIMIT, F.lit("small")).otherwise(F.lit("large")))


def cascade_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 'none' against rest table for every borrower, and a large against small table for the rest."""
    b = borrowers(spark, data_dir).withColumn("_c", target_class())
    gate = b.select(F.lit("gate").alias("stage"), "uid", (F.col("_c") == "none").cast("int").alias("target"))
    detail = b.filter(F.col("_c") != "none").select(F.lit("detail").alias("stage"), "uid",
                                                    (F.col("_c") == "large").cast("int").alias("target"))
    return gate.unionByName(detail)


CASCADE_TRAINING_SETS_SQL = """
SELECT 'gate' AS stage, uid, CASE WHEN loan_sum_next IS NULL THEN 1 ELSE 0 END AS target FROM borrowers
UNION ALL
SELECT 'detail', uid, CASE WHEN loan_sum_next >= 4 THEN 1 ELSE 0 END FROM borrowers WHERE loan_sum_next IS NOT NULL
"""


def cascade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-stage class from stand-in scores: the gate's 'none' when it wins, else large or small by the detail score."""
    b = borrowers(spark, data_dir)
    gate_p = F.when(F.col("loan_sum_next").isNull(), F.lit(1.0)).otherwise(F.lit(0.3))
    detail_p = F.least(F.greatest((F.col("limit") - 3) / 5, F.lit(0.0)), F.lit(1.0))
    return b.select("uid", cascade(gate_p, detail_p).alias("class"))


def cascade(gate_p: F.Column, detail_large_p: F.Column) -> F.Column:
    """The gate class 'none' when its probability is at least that of rest, else the detail model's class."""
    return (F.when(gate_p >= F.lit(1.0) - gate_p, F.lit("none"))
            .when(detail_large_p >= 0.5, F.lit("large")).otherwise(F.lit("small")))


CASCADE_SCORES_SQL = """
SELECT uid, CASE WHEN loan_sum_next IS NULL THEN 'none'
                 WHEN least(greatest(("limit" - 3) / 5, 0.0), 1.0) >= 0.5 THEN 'large' ELSE 'small' END AS class
FROM borrowers
"""


def correct_skew(spark: SparkSession, data_dir: str, limit: float = 0.75, lam: float = 0.15) -> DataFrame:
    """Box-Cox shift ((1 + x)^lam - 1)/lam of order columns whose population skewness exceeds the limit."""
    o = borrower_orders(spark, data_dir)
    cols = ("price", "qty", "discount")
    g = o.agg(*[F.skewness(c).alias(f"_g_{c}") for c in cols])

    def shifted(c):
        x = F.col(c).cast("double")
        bc = F.when(x > -1, (F.pow(F.lit(1.0) + x, F.lit(lam)) - 1) / lam)
        return F.when(F.abs(F.col(f"_g_{c}")) > limit, bc).otherwise(x).alias(c)

    return o.crossJoin(F.broadcast(g)).select("uid", *[shifted(c) for c in cols])


def _skew_sql(c: str) -> str:
    return (f"(avg(power({c} - (SELECT avg({c}) FROM borrower_orders), 3)) / "
            f"power(avg(power({c} - (SELECT avg({c}) FROM borrower_orders), 2)), 1.5))")


CORRECT_SKEW_SQL = f"""
WITH g AS (SELECT {_skew_sql('price')} AS gp, {_skew_sql('qty')} AS gq, {_skew_sql('discount')} AS gd FROM borrower_orders)
SELECT uid,
  CASE WHEN abs(gp) > 0.75 THEN CASE WHEN price > -1 THEN (power(1 + price, 0.15) - 1) / 0.15 END ELSE price END AS price,
  CASE WHEN abs(gq) > 0.75 THEN CASE WHEN qty > -1 THEN (power(1 + qty, 0.15) - 1) / 0.15 END ELSE qty::DOUBLE END AS qty,
  CASE WHEN abs(gd) > 0.75 THEN CASE WHEN discount > -1 THEN (power(1 + discount, 0.15) - 1) / 0.15 END ELSE discount END
    AS discount
FROM borrower_orders, g
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0/1 column per loan term of the declared domain; other or missing terms give all zeros."""
    ln = loans(spark, data_dir)
    return ln.select("uid", "loan_time", *[F.coalesce((F.col("plannum") == t).cast("int"), F.lit(0)).alias(f"p{t}")
                                           for t in TERMS])


ONE_HOT_SQL = """
SELECT uid, loan_time, """ + ", ".join(f"CASE WHEN plannum = {t} THEN 1 ELSE 0 END AS p{t}" for t in TERMS) + """
FROM loans
"""


def fill_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing order prices become the median price of their category."""
    o = borrower_orders(spark, data_dir)
    med = group_quantiles(o, ["cate_id"], "price", [0.5], ["_med"])
    return o.join(med, "cate_id", "left").select("uid", "buy_time", "cate_id", "qty",
                                                 F.coalesce("price", "_med").alias("price"))


FILL_GROUP_MEDIAN_SQL = """
SELECT o.uid, o.buy_time, o.cate_id, o.qty, coalesce(o.price, m.med) AS price
FROM borrower_orders o LEFT JOIN (SELECT cate_id, quantile_cont(price, 0.5) AS med FROM borrower_orders GROUP BY cate_id) m
  ON o.cate_id = m.cate_id
"""

