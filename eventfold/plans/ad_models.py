"""Ad conversion models: shared impression features, the validated forecast and model variants.

Features are the stored levels and scores, the hour, list sizes, whether the
item's categories appear among the query's predicted categories, and counts
of impressions by the same user, item and shop on the same day up to the
impression's own second, so that nothing is known ahead of time. Training days are
2025-09-01..07 (UTC); 2025-09-08 is the holdout and scoring day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from eventfold.operators import models as ml
from eventfold.plans.ads import HOLDOUT_DAY, LOCAL_OFFSET_HOURS, category_parts
from eventfold.functions.core import local_fields
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store, write_delimited
from eventfold.sources.tables import read_table

LEVELS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level", "user_gender_id",
          "user_age_level", "user_occupation_id", "user_star_level", "context_page_id", "shop_review_num_level",
          "shop_star_level", "shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
          "shop_score_description"]
COUNTS = ["n_user_day", "n_user_hour", "n_item_day", "n_shop_day", "n_user_item_day"]
AD_FEATURES = LEVELS + ["hour", "n_categories", "n_properties", "category_hit"] + COUNTS
LOG_EPS = 1e-15
BAGS = 20
BAG_FRACTION = 0.8


def _seen_that_day(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: impressions of the same ``key`` and day up to the row's own second.

    Each hour is counted on its own and raised by the hours before it, so that the rows of a frequent item or shop
    are dealt to many tasks.
    """
    part = [key, "_day", "_hour"]
    before = Window.partitionBy(key, "_day").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).select(
        *part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.count(F.lit(1)).over(Window.partitionBy(*part).orderBy("context_timestamp"))
    return rows.withColumn(out, own).join(hours, part).withColumn(out, F.col(out) + F.col("_before")).drop("_before")


def with_counts(rows: DataFrame) -> DataFrame:
    """Add the counts of impressions so far to rows with a user, item, shop and time; others are left out.

    Only ids and times are shuffled for the counts, and each count reads the rows themselves, not the result of the
    one before. For that they are stored with a number for each row.
    """
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    ids = rows.select("_row", "user_id", "item_id", "shop_id", "context_timestamp", "_day", "_hour").dropna(
        subset=["user_id", "context_timestamp"])

    def so_far(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("context_timestamp")

    of_user = ids.withColumns({
        "n_user_day": F.count(F.lit(1)).over(so_far("user_id", "_day")),
        "n_user_hour": F.count(F.lit(1)).over(so_far("user_id", "_day", "_hour")),
        "n_user_item_day": F.count("shop_id").over(so_far("user_id", "_day", "item_id"))})
    with_item = ids.dropna(subset=["item_id"])
    of_item = _seen_that_day(with_item.select("_row", "item_id", "context_timestamp", "_day", "_hour"), "item_id", "n_item_day")
    of_shop = _seen_that_day(with_item.dropna(subset=["shop_id"]).select(
        "_row", "shop_id", "context_timestamp", "_day", "_hour"), "shop_id", "n_shop_day")
    for counted, names in ((of_user, ["n_user_day", "n_user_hour", "n_user_item_day"]), (of_item, ["n_item_day"]), (of_shop, ["n_shop_day"])):
        rows = rows.join(counted.select("_row", *names), "_row")
    return rows.drop("_row")


def ad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per distinct impression, with ``is_trade`` as label and ``_utc_day``."""
    lf = local_fields("context_timestamp", LOCAL_OFFSET_HOURS)
    predicted = F.transform(F.split("predict_category_property", ";"), lambda x: F.split(x, ":")[0])
    # The long texts are summed up first, so that no shuffle carries them.
    rows = read_table(spark, data_dir, "ad_impressions").select(
        "instance_id", "user_id", "item_id", "shop_id", "context_timestamp", *LEVELS,
        lf["day"].alias("_day"), lf["hour"].alias("_hour"), local_fields("context_timestamp", 0)["day"].alias("_utc_day"),
        lf["hour"].alias("hour"), F.size(category_parts()).alias("n_categories"),
        F.size(F.split("item_property_list", ";")).alias("n_properties"),
        F.size(F.array_intersect(category_parts(), predicted)).alias("category_hit"),
        F.col("is_trade").cast("double").alias("label")).dropDuplicates(["instance_id"])
    rows = with_counts(rows)
    rows = rows.withColumns({c: F.when(F.col(c) != -1, F.col(c)) for c in LEVELS})
    return ml.fill_features(rows, AD_FEATURES)


def split_days(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    holdout = F.col("_utc_day") == F.lit(HOLDOUT_DAY).cast("date")
    return rows.filter(~holdout & (F.col("_utc_day") < F.lit(HOLDOUT_DAY).cast("date"))), rows.filter(holdout)


def log_loss_of(scored: DataFrame, label: str = "label", prob: str = "probability") -> F.Column:
    p = F.least(F.greatest(F.col(prob), F.lit(LOG_EPS)), F.lit(1 - LOG_EPS))
    y = F.col(label)
    return F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)))


def holdout_report(train: DataFrame, scored: DataFrame, name: str) -> DataFrame:
    """Log loss of the model and of the constant training positive rate, and AUC, on the holdout day."""
    from eventfold.operators.ranking import auc_from_counts
    rate = train.agg(F.avg("label").alias("_rate"))
    with_rate = scored.crossJoin(F.broadcast(rate))
    losses = with_rate.agg(log_loss_of(with_rate).alias("log_loss"),
                           log_loss_of(with_rate, prob="_rate").alias("constant_log_loss"))
    auc = auc_from_counts(scored.withColumn("_g", F.lit(1)), ["_g"], "label", "probability").select("auc")
    return losses.crossJoin(auc).select(F.lit(name).alias("model"), "log_loss", "constant_log_loss", "auc")


def _fit_and_score(spark, data_dir, name, estimator, scale=False, weight=False):
    rows = ad_rows(spark, data_dir).persist()
    train, hold = split_days(rows)
    if weight:
        ratio = train.agg((F.sum(1 - F.col("label")) / F.greatest(F.sum("label"), F.lit(1.0))).alias("_w"))
        train = train.crossJoin(F.broadcast(ratio)).withColumn(
            "weight", F.when(F.col("label") == 1, F.col("_w")).otherwise(F.lit(1.0)))
    model = ml.save_and_reload(ml.fit(train, AD_FEATURES, estimator, scale=scale), name, spark)
    scored = ml.positive_probability(model, hold, "probability")
    store(holdout_report(train, scored, name), f"{name}_metrics")
    return rows, model, scored


def conversion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability of each 2025-09-08 impression from a logistic model trained on the week before.

    A linear model on standardised inputs is used because its probabilities
    stay calibrated when positives are rare (about 2%), which is what the
    log loss rewards.

    Writes the holdout log loss and a space-separated submission with header.
    """
    rows, _, scored = _fit_and_score(spark, data_dir, "conversion_forecast", ml.classifier("lr", reg=0.01),
                                     scale=True)
    out = store(scored.select("instance_id", F.least(F.greatest("probability", F.lit(1e-6)), F.lit(1 - 1e-6))
                              .alias("probability")), "conversion_forecast")
    write_delimited(out, "conversion_forecast_submission", sep=" ", header=True)
    rows.unpersist()
    return out


def fit_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with row and column sampling and positives weighted by negatives/positives."""
    est = ml.classifier("gbt", weight="weight", trees=50, depth=3, rate=0.1, min_rows=20, rows=0.8, cols="0.7")
    rows, _, scored = _fit_and_score(spark, data_dir, "fit_boosted_classifier", est, weight=True)
    out = store(scored.select("instance_id", "probability"), "fit_boosted_classifier")
    rows.unpersist()
    return out


def fit_logistic(spark: SparkSession, data_dir: str, penalty: str = "l2") -> DataFrame:
    """Logistic regression on standardised impression features (L2 unless stated)."""
    est = ml.classifier("lr", penalty=penalty, reg=0.01)
    rows, _, scored = _fit_and_score(spark, data_dir, "fit_logistic", est, scale=True)
    out = store(scored.select("instance_id", "probability"), "fit_logistic")
    rows.unpersist()
    return out


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of boosted trees and a random forest on the training days, each summing to 1, and their mean."""
    # Stored, since each of the many tasks would report on all steps that its rows came from.
    train = cut_lineage(split_days(ad_rows(spark, data_dir))[0].select("label", *AD_FEATURES))
    per_model = []
    for name, est in (("gbt", ml.classifier("gbt", trees=30, depth=4)), ("rf", ml.classifier("rf", trees=30, depth=6))):
        model = ml.fit(train, AD_FEATURES, est)
        per_model += [(name, f, v) for f, v in ml.tree_importances(model, AD_FEATURES)]
    table = spark.createDataFrame(per_model, "model string, feature string, importance double")
    mean = table.groupBy("feature").agg(F.avg("importance").alias("importance")).select(
        F.lit("mean").alias("model"), "feature", "importance")
    return table.unionByName(mean)


def bag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean holdout probability over 20 trees fitted on bootstrap samples of 80%, thresholded at 0.5.

    The trees see every feature and grow side by side, each on its own sample, so that one pass over the stored
    training rows serves a level of all of them.
    """
    rows = cut_lineage(ad_rows(spark, data_dir).select("instance_id", "_utc_day", "label", *AD_FEATURES))
    train, hold = split_days(rows)
    bag = ml.classifier("rf", trees=BAGS, depth=5, rows=BAG_FRACTION, cols="all")
    mean = ml.positive_probability(ml.fit(train, AD_FEATURES, bag), hold, "probability").select("instance_id", "probability")
    return store(mean.withColumn("predicted", (F.col("probability") >= 0.5).cast("int")), "bag_models")
