"""Jobs over stored model outputs: probabilities, deduplication, ranks, blends and metrics.

A stored row holds the predicted class and the confidence of that class; the
probability of the positive class is the confidence for class 1 and its
complement for class 0. Ranks and AUCs collapse rows to one row per distinct
score before any ordered window (see ``operators.ranking``), because scores
are rounded and many tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import count_if, safe_ratio
from eventfold.functions.offers import parse_distance
from eventfold.operators.ranking import auc_from_counts, rank_desc
from eventfold.sources.sinks import store
from eventfold.sources.tables import read_table

OFFER_KEY = ["user_id", "coupon_id", "date_received"]
# Blend weights of the reciprocal-rank blend, per stored model.
RANK_BLEND_WEIGHTS = {"gbrt_a": 0.38, "gbrt_d": 0.32, "rf_c": 0.30}
# Weights of the two-model probability blend.
PROBABILITY_BLEND_WEIGHTS = {"gbrt_a": 0.65, "lr_b": 0.35}
# Clipping bound of probabilities inside logarithms.
LOG_EPS = 1e-15
# Weight of a positive row in the weighted log loss.
POSITIVE_WEIGHT = 10.0
THRESHOLD = 0.5
HISTOGRAM_BINS = 10

P_SQL = "CASE WHEN prediction_result = 1 THEN prediction_score ELSE 1 - prediction_score END"


def positive_probability() -> Column:
    """P(class 1) from the predicted class and its confidence; NULL confidence stays NULL."""
    return F.when(F.col("prediction_result") == 1, F.col("prediction_score")).otherwise(
        F.lit(1.0) - F.col("prediction_score"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_predictions")


def with_p(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).withColumn("p", positive_probability())


def keep_top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and offer key, every row whose label is the key's highest label.

    The highest label per key is aggregated and joined back (a hot key is
    split by the skew-join rule, not windowed in one task).
    """
    rows = predictions(spark, data_dir)
    top = rows.groupBy("model", *OFFER_KEY).agg(F.max("label").alias("label"))
    return rows.join(top, ["model", *OFFER_KEY, "label"], "left_semi")


KEEP_TOP_RANKED_SQL = """
SELECT * FROM offer_predictions o
WHERE label = (SELECT max(label) FROM offer_predictions i WHERE i.model = o.model AND i.user_id = o.user_id
               AND i.coupon_id = o.coupon_id AND i.date_received = o.date_received)
"""


def reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and 1/rank of each prediction within its model and coupon, by probability descending."""
    rows = with_p(spark, data_dir).filter(F.col("p").isNotNull())
    ranked = rank_desc(rows, ["model", "coupon_id"], "p")
    return ranked.select("model", "user_id", "coupon_id", "date_received", "p", "rank",
                         (F.lit(1.0) / F.col("rank")).alias("rr"))


RECIPROCAL_RANK_SQL = f"""
SELECT model, user_id, coupon_id, date_received, p, rank::INTEGER AS rank, 1.0 / rank AS rr
FROM (SELECT *, rank() OVER (PARTITION BY model, coupon_id ORDER BY p DESC) AS rank
      FROM (SELECT *, {P_SQL} AS p FROM offer_predictions) WHERE p IS NOT NULL)
"""


def _best_p_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_p(spark, data_dir).groupBy("model", *OFFER_KEY).agg(F.max("p").alias("p"))


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.35 * p(lr_b) + 0.65 * p(gbrt_a) per offer key present in both models."""
    best = _best_p_per_key(spark, data_dir)
    a = best.filter(F.col("model") == "gbrt_a").select(*OFFER_KEY, F.col("p").alias("p_gbrt_a"))
    b = best.filter(F.col("model") == "lr_b").select(*OFFER_KEY, F.col("p").alias("p_lr_b"))
    return a.join(b, OFFER_KEY).select(
        *OFFER_KEY, "p_gbrt_a", "p_lr_b",
        (F.lit(PROBABILITY_BLEND_WEIGHTS["lr_b"]) * F.col("p_lr_b")
         + F.lit(PROBABILITY_BLEND_WEIGHTS["gbrt_a"]) * F.col("p_gbrt_a")).alias("blend"))


WEIGHTED_BLEND_SQL = f"""
WITH b AS (SELECT model, user_id, coupon_id, date_received, max({P_SQL}) AS p FROM offer_predictions GROUP BY ALL)
SELECT a.user_id, a.coupon_id, a.date_received, a.p AS p_gbrt_a, l.p AS p_lr_b, 0.35 * l.p + 0.65 * a.p AS blend
FROM b a JOIN b l ON a.model = 'gbrt_a' AND l.model = 'lr_b' AND a.user_id = l.user_id
  AND a.coupon_id = l.coupon_id AND a.date_received = l.date_received
"""


def boost_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double a stand-in distance score of offers whose user and coupon also appear among June predictions."""
    offers = read_table(spark, data_dir, "offers_to_score")
    seen = predictions(spark, data_dir).select("user_id", "coupon_id").distinct().withColumn("matched", F.lit(1))
    s = (F.coalesce(parse_distance("distance"), F.lit(11)) + F.lit(1)) / F.lit(12.0)
    j = offers.withColumn("s", s).join(seen, ["user_id", "coupon_id"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(0))
    return j.select("user_id", "coupon_id", "date_received", "s", matched.alias("matched"),
                    F.when(matched == 1, F.col("s") * 2).otherwise(F.col("s")).alias("boosted"))


def _distance_sql() -> str:
    from eventfold.plans.sqltext import distance
    return distance("o.distance")


BOOST_MATCHES_SQL = f"""
SELECT o.user_id, o.coupon_id, o.date_received, (coalesce({_distance_sql()}, 11) + 1) / 12.0 AS s,
  CASE WHEN m.user_id IS NULL THEN 0 ELSE 1 END AS matched,
  CASE WHEN m.user_id IS NULL THEN 1 ELSE 2 END * (coalesce({_distance_sql()}, 11) + 1) / 12.0 AS boosted
FROM offers_to_score o
LEFT JOIN (SELECT DISTINCT user_id, coupon_id FROM offer_predictions) m
  ON o.user_id = m.user_id AND o.coupon_id = m.coupon_id
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model at threshold 0.5: rows, predicted positives and negatives, TP, TN, FP, FN."""
    rows = with_p(spark, data_dir).filter(F.col("p").isNotNull())
    pos, truth = F.col("p") >= THRESHOLD, F.col("label") == 1
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(pos).alias("pred_pos"), count_if(~pos).alias("pred_neg"),
        count_if(pos & truth).alias("tp"), count_if(~pos & ~truth).alias("tn"),
        count_if(pos & ~truth).alias("fp"), count_if(~pos & truth).alias("fn"),
    )


CONFUSION_COUNTS_SQL = f"""
SELECT model, count(*) AS rows, count(*) FILTER (WHERE p >= 0.5) AS pred_pos, count(*) FILTER (WHERE p < 0.5) AS pred_neg,
  count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p < 0.5 AND label <> 1) AS tn,
  count(*) FILTER (WHERE p >= 0.5 AND label <> 1) AS fp, count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn
FROM (SELECT *, {P_SQL} AS p FROM offer_predictions) WHERE p IS NOT NULL GROUP BY model
"""


def overall_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One AUC per model over all its rows (no deduplication), ties worth one half."""
    rows = with_p(spark, data_dir).filter(F.col("p").isNotNull())
    return auc_from_counts(rows, ["model"], "label", "p")


OVERALL_AUC_SQL = f"""
WITH r AS (SELECT model, label, {P_SQL} AS p FROM offer_predictions WHERE prediction_score IS NOT NULL),
c AS (SELECT model, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM r GROUP BY model),
w AS (SELECT a.model, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
      FROM r a JOIN r b ON a.model = b.model AND a.label = 1 AND b.label <> 1 GROUP BY a.model)
SELECT c.model, pos AS positives, neg AS negatives,
  CASE WHEN pos > 0 AND neg > 0 THEN coalesce(wins, 0) / (pos * neg) END AS auc
FROM c LEFT JOIN w ON c.model = w.model
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped cross-entropy per model, plain and with positives weighted 10."""
    rows = with_p(spark, data_dir).filter(F.col("p").isNotNull())
    p = F.least(F.greatest(F.col("p"), F.lit(LOG_EPS)), F.lit(1 - LOG_EPS))
    y = (F.col("label") == 1).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    w = F.when(F.col("label") == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0))
    return rows.groupBy("model").agg(
        F.avg(loss).alias("log_loss"), (F.sum(w * loss) / F.sum(w)).alias("weighted_log_loss"))


LOG_LOSS_SQL = f"""
WITH r AS (SELECT model, CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END AS y,
             least(greatest({P_SQL}, 1e-15), 1 - 1e-15) AS p FROM offer_predictions WHERE prediction_score IS NOT NULL),
l AS (SELECT model, y, -(y * ln(p) + (1 - y) * ln(1 - p)) AS loss, CASE WHEN y = 1 THEN 10.0 ELSE 1.0 END AS w FROM r)
SELECT model, avg(loss) AS log_loss, sum(w * loss) / sum(w) AS weighted_log_loss FROM l GROUP BY model
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: precision, recall, F1 and support per class, macro, micro and weighted, with accuracy."""
    rows = predictions(spark, data_dir)
    t, p = F.col("label"), F.col("prediction_result")
    c = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        *[count_if((t == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[count_if(p == k).alias(f"pp{k}") for k in (0, 1)],
        *[count_if(t == k).alias(f"sup{k}") for k in (0, 1)],
    )
    per = []
    for k in (0, 1):
        prec = F.coalesce(safe_ratio(f"tp{k}", f"pp{k}"), F.lit(0.0))
        rec = F.coalesce(safe_ratio(f"tp{k}", f"sup{k}"), F.lit(0.0))
        f1 = F.coalesce(safe_ratio(2 * prec * rec, prec + rec), F.lit(0.0))
        per.append((prec, rec, f1))
    acc = F.coalesce(safe_ratio(F.col("tp0") + F.col("tp1"), "n"), F.lit(0.0))
    c = c.select("*", *[x.alias(f"{n}{k}") for k, trio in enumerate(per) for n, x in zip(("prec", "rec", "f1"), trio)],
                 acc.alias("accuracy"))

    def wavg(m):
        return F.coalesce(safe_ratio(F.col(f"{m}0") * F.col("sup0") + F.col(f"{m}1") * F.col("sup1"), "n"),
                          F.lit(0.0))

    entries = [
        ("0", F.col("prec0"), F.col("rec0"), F.col("f10"), F.col("sup0")),
        ("1", F.col("prec1"), F.col("rec1"), F.col("f11"), F.col("sup1")),
        ("macro", (F.col("prec0") + F.col("prec1")) / 2, (F.col("rec0") + F.col("rec1")) / 2,
         (F.col("f10") + F.col("f11")) / 2, F.col("n")),
        ("micro", F.col("accuracy"), F.col("accuracy"), F.col("accuracy"), F.col("n")),
        ("weighted", wavg("prec"), wavg("rec"), wavg("f1"), F.col("n")),
    ]
    arr = F.array(*[F.struct(F.lit(name).alias("class"), pr.cast("double").alias("precision"),
                             re.cast("double").alias("recall"), f.cast("double").alias("f1"),
                             su.cast("bigint").alias("support")) for name, pr, re, f, su in entries])
    return c.select("model", "accuracy", F.inline(arr)).select(
        "model", "class", "precision", "recall", "f1", "support", "accuracy")


CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT model, count(*) AS n,
   count(*) FILTER (WHERE label = 0 AND prediction_result = 0) AS tp0, count(*) FILTER (WHERE label = 1 AND prediction_result = 1) AS tp1,
   count(*) FILTER (WHERE prediction_result = 0) AS pp0, count(*) FILTER (WHERE prediction_result = 1) AS pp1,
   count(*) FILTER (WHERE label = 0) AS s0, count(*) FILTER (WHERE label = 1) AS s1
   FROM offer_predictions GROUP BY model),
m AS (SELECT *, CASE WHEN pp0 = 0 THEN 0 ELSE tp0 / pp0 END AS p0, CASE WHEN pp1 = 0 THEN 0 ELSE tp1 / pp1 END AS p1,
        CASE WHEN s0 = 0 THEN 0 ELSE tp0 / s0 END AS r0, CASE WHEN s1 = 0 THEN 0 ELSE tp1 / s1 END AS r1,
        (tp0 + tp1) / n AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
        CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT model, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, acc AS accuracy FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1, acc FROM f
UNION ALL SELECT model, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, acc FROM f
UNION ALL SELECT model, 'micro', acc, acc, acc, n, acc FROM f
UNION ALL SELECT model, 'weighted', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n, acc FROM f
"""


def misclassified_rows(spark: SparkSession, data_dir: str, model: str = "gbrt_a") -> DataFrame:
    """The stored rows of one model whose predicted class differs from the label."""
    rows = predictions(spark, data_dir)
    return rows.filter((F.col("model") == model) & (F.col("prediction_result") != F.col("label")))


MISCLASSIFIED_ROWS_SQL = """
SELECT * FROM offer_predictions WHERE model = 'gbrt_a' AND prediction_result <> label
"""


def shape_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid stretch 1/(1+e^(30-60p)), snapping below 0.3 and above 0.7, and a 0.5 threshold."""
    p = F.col("p")
    return with_p(spark, data_dir).select(
        "model", "user_id", "coupon_id", "date_received",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(30.0) - F.lit(60.0) * p))).alias("sig"),
        F.when(p < 0.3, F.lit(0.0)).when(p > 0.7, F.lit(1.0)).otherwise(p).alias("snapped"),
        F.when(p >= THRESHOLD, F.lit(1)).when(p.isNotNull(), F.lit(0)).alias("hard"),
    )


SHAPE_SCORES_SQL = f"""
SELECT model, user_id, coupon_id, date_received, 1.0 / (1.0 + exp(30.0 - 60.0 * p)) AS sig,
  CASE WHEN p < 0.3 THEN 0.0 WHEN p > 0.7 THEN 1.0 ELSE p END AS snapped,
  CASE WHEN p >= 0.5 THEN 1 WHEN p IS NOT NULL THEN 0 END AS hard
FROM (SELECT *, {P_SQL} AS p FROM offer_predictions)
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of each model's probabilities over its own [min, max], zero bins kept."""
    rows = with_p(spark, data_dir).filter(F.col("p").isNotNull())
    span = rows.groupBy("model").agg(F.min("p").alias("_lo"), F.max("p").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / HISTOGRAM_BINS
    raw_bin = F.floor((F.col("p") - F.col("_lo")) / width).cast("int")
    binned = rows.join(F.broadcast(span), "model").select(
        "model", F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
            F.least(raw_bin, F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    counts = binned.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = span.select("model", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model", "bin", (F.col("_lo") + F.col("bin") * width).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


SCORE_HISTOGRAM_SQL = f"""
WITH r AS (SELECT model, {P_SQL} AS p FROM offer_predictions WHERE prediction_score IS NOT NULL),
s AS (SELECT model, min(p) AS lo, max(p) AS hi FROM r GROUP BY model),
b AS (SELECT r.model, CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((p - lo) / ((hi - lo) / 10)), 9) END AS bin
      FROM r JOIN s ON r.model = s.model),
g AS (SELECT model, lo, hi, unnest(range(0, 10)) AS bin FROM s)
SELECT g.model, g.bin::INTEGER AS bin, g.lo + g.bin * (g.hi - g.lo) / 10 AS lo, g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 AS hi,
  (SELECT count(*) FROM b WHERE b.model = g.model AND b.bin = g.bin) AS n
FROM g
"""


def _deduplicated(spark: SparkSession, data_dir: str, drop_null_p: bool) -> DataFrame:
    """One row per model and offer key: the highest label, then the largest probability."""
    rows = with_p(spark, data_dir)
    if drop_null_p:
        rows = rows.filter(F.col("p").isNotNull())
    best = rows.groupBy("model", *OFFER_KEY).agg(F.max(F.struct("label", "p")).alias("_b"))
    return best.select("model", *OFFER_KEY, F.col("_b.label").alias("label"), F.col("_b.p").alias("p"))


def offer_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend three stored models by weighted reciprocal rank of their probabilities within each coupon.

    The blended table is written; keys missing from any blended model are left out.
    """
    dedup = _deduplicated(spark, data_dir, drop_null_p=False).filter(F.col("model").isin(*RANK_BLEND_WEIGHTS))
    ranked = rank_desc(dedup, ["model", "coupon_id"], "p")
    weight = F.coalesce(*[F.when(F.col("model") == m, F.lit(w)) for m, w in RANK_BLEND_WEIGHTS.items()])
    blended = ranked.groupBy(*OFFER_KEY).agg(
        F.count_distinct("model").alias("_models"),
        F.max("label").alias("label"),
        F.sum(weight / F.col("rank")).alias("probability"),
    ).filter(F.col("_models") == len(RANK_BLEND_WEIGHTS)).select(*OFFER_KEY, "label", "probability")
    written = store(blended, "offer_score_blend")
    return written.select(*OFFER_KEY, "label", "probability")


DEDUP_SQL = f"""
SELECT model, user_id, coupon_id, date_received, max(label) AS label, max(p) FILTER (WHERE label = ml) AS p
FROM (SELECT *, {P_SQL} AS p, max(label) OVER (PARTITION BY model, user_id, coupon_id, date_received) AS ml
      FROM offer_predictions {{where}})
GROUP BY ALL"""

OFFER_SCORE_BLEND_SQL = f"""
WITH d AS ({DEDUP_SQL.format(where="WHERE model IN ('gbrt_a', 'gbrt_d', 'rf_c')")}),
r AS (SELECT *, rank() OVER (PARTITION BY model, coupon_id ORDER BY p DESC NULLS LAST) AS rk FROM d)
SELECT user_id, coupon_id, date_received, max(label) AS label,
  sum(CASE model WHEN 'gbrt_a' THEN 0.38 WHEN 'gbrt_d' THEN 0.32 ELSE 0.30 END / rk) AS probability
FROM r GROUP BY ALL HAVING count(DISTINCT model) = 3
"""


def offer_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model: coupons with both classes, and the mean of their AUCs."""
    dedup = _deduplicated(spark, data_dir, drop_null_p=True)
    per_coupon = auc_from_counts(dedup, ["model", "coupon_id"], "label", "p")
    models = dedup.select("model").distinct()
    evaluated = per_coupon.filter(F.col("auc").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("coupons"), F.avg("auc").alias("mean_auc"))
    return models.join(evaluated, "model", "left").select(
        "model", F.coalesce("coupons", F.lit(0)).cast("bigint").alias("coupons"), "mean_auc")


OFFER_MODEL_EVALUATION_SQL = f"""
WITH d AS ({DEDUP_SQL.format(where="WHERE prediction_score IS NOT NULL")}),
pairs AS (SELECT a.model, a.coupon_id, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
          FROM d a JOIN d b ON a.model = b.model AND a.coupon_id = b.coupon_id AND a.label = 1 AND b.label <> 1
          GROUP BY ALL)
SELECT m.model, count(pairs.auc) AS coupons, avg(pairs.auc) AS mean_auc
FROM (SELECT DISTINCT model FROM d) m LEFT JOIN pairs ON m.model = pairs.model GROUP BY m.model
"""
