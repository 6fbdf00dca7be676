"""Loan-demand models: borrower features as of a cutoff, the monthly forecast, and model-selection jobs.

``borrower_features`` builds one row per borrower from data strictly before
a cutoff month (loan statistics, balance at the cutoff, term counts, order
spend, profile), so a model trained on one month's target never sees that
month. Folds and holdouts come from the keyed hash of ``uid``, so they do
not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_hash_int, keyed_unit
from eventfold.operators import models as ml
from eventfold.operators.stats import mask, unmask
from eventfold.plans.loans import FOLDS, HOLDOUT_FRACTION, TERMS, borrower_orders, borrowers, loans
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store, write_delimited

LOAN_FEATURES = [
    "age", "sex", "limit", "active_days", "n_all", "sum_all", "mean_all", "max_all", "n_last", "sum_last",
    "days_since_loan", "balance", "monthly", *[f"term_{t}" for t in TERMS], "lines_all", "spend_all", "spend_last",
]
# What the loans table alone says about a borrower's past periods.
PERIOD_FEATURES = ["n_all", "sum_all", "mean_all", "max_all", "n_last", "sum_last"]
THRESHOLDS = (1.0, 2.0, 3.0, 4.0)
FORECAST_CUTOFF = dt.date(2025, 12, 1)
VALIDATION_CUTOFF = dt.date(2025, 11, 1)
TRAIN_CUTOFFS = (dt.date(2025, 9, 1), dt.date(2025, 10, 1))
AGE_BOUNDS = (18.0, 60.0)
MOST_ROUNDS = 40


def _prev_month(d: dt.date) -> dt.date:
    return dt.date(d.year - (d.month == 1), (d.month - 2) % 12 + 1, 1)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def source_features(spark: SparkSession, data_dir: str, cutoff: dt.date) -> dict[str, DataFrame]:
    """Per-source feature tables keyed by uid, from rows strictly before ``cutoff``."""
    last = _prev_month(cutoff)
    ln = loans(spark, data_dir).filter(F.col("loan_time") < F.lit(cutoff).cast("timestamp_ntz"))
    x = unmask("loan_amount")
    in_last = F.trunc("loan_time", "month") == F.lit(last)
    elapsed = F.lit(12) * (F.lit(cutoff.year) - F.year("loan_time")) + (F.lit(cutoff.month) - F.month("loan_time"))
    remaining = x * F.greatest(F.col("plannum") - elapsed, F.lit(0)) / F.col("plannum")
    loan_f = ln.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_all"), mask(F.sum(x)).alias("sum_all"), mask(F.avg(x)).alias("mean_all"),
        mask(F.max(x)).alias("max_all"), F.count_if(in_last).alias("n_last"),
        mask(F.coalesce(F.sum(F.when(in_last, x)), F.lit(0.0))).alias("sum_last"),
        F.datediff(F.lit(cutoff), F.to_date(F.max("loan_time"))).alias("days_since_loan"),
        F.sum(remaining).alias("balance"),
        F.sum(F.when(remaining > 0, x / F.col("plannum")).otherwise(0.0)).alias("monthly"),
        *[F.count_if(F.col("plannum") == t).alias(f"term_{t}") for t in TERMS])
    od = borrower_orders(spark, data_dir).filter(F.col("buy_time") < F.lit(cutoff))
    spend = F.when(F.col("price").isNull(), F.lit(0.0)).otherwise(
        F.greatest(unmask("price") * F.col("qty") - unmask("discount"), F.lit(0.0)))
    order_f = od.groupBy("uid").agg(
        F.count(F.lit(1)).alias("lines_all"), mask(F.sum(spend)).alias("spend_all"),
        mask(F.coalesce(F.sum(F.when(F.trunc("buy_time", "month") == F.lit(last), spend)), F.lit(0.0))).alias("spend_last"))
    prof = borrowers(spark, data_dir).select(
        "uid", "age", "sex", "limit", F.datediff(F.lit(cutoff), "active_date").alias("active_days"))
    return {"profile": prof, "loans": loan_f, "orders": order_f}


def borrower_features(spark: SparkSession, data_dir: str, cutoff: dt.date, keep_all_sources: bool = False) -> DataFrame:
    """One row per borrower (or per uid seen in any source) with features as of ``cutoff``."""
    parts = source_features(spark, data_dir, cutoff)
    how = "full" if keep_all_sources else "left"
    j = parts["profile"].join(parts["loans"], "uid", how).join(parts["orders"], "uid", how)
    return j.withColumn("cutoff", F.lit(cutoff))


def month_target(spark: SparkSession, data_dir: str, month: dt.date) -> DataFrame:
    """Per uid, the masked sum of loans taken in ``month`` (absent uids borrowed nothing)."""
    end = _next_month(month)
    ln = loans(spark, data_dir).filter((F.col("loan_time") >= F.lit(month).cast("timestamp_ntz"))
                                       & (F.col("loan_time") < F.lit(end).cast("timestamp_ntz")))
    return ln.groupBy("uid").agg(mask(F.sum(unmask("loan_amount"))).alias("_t"))


def training_rows(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    """Borrower features as of ``cutoff`` with the masked borrowing of the cutoff month as label."""
    feats = borrower_features(spark, data_dir, cutoff)
    tgt = month_target(spark, data_dir, cutoff)
    return ml.fill_features(feats.join(tgt, "uid", "left").withColumn("label", F.coalesce("_t", F.lit(0.0))).drop("_t"),
                            LOAN_FEATURES)


def given_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as of December with the stored December borrowing (NULL = 0) as label."""
    feats = ml.fill_features(borrower_features(spark, data_dir, FORECAST_CUTOFF), LOAN_FEATURES)
    b = borrowers(spark, data_dir).select("uid", F.coalesce("loan_sum_next", F.lit(0.0)).alias("label"))
    return feats.join(b, "uid")


def loan_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uid seen in any source: loan, balance, term and spend features as of December 2025."""
    feats = borrower_features(spark, data_dir, FORECAST_CUTOFF, keep_all_sources=True)
    counts = ["n_all", "n_last", "lines_all", *[f"term_{t}" for t in TERMS]]
    return feats.fillna(0, counts).select("uid", *LOAN_FEATURES)


def rmse(df: DataFrame, pred: str, label: str = "label") -> F.Column:
    return F.sqrt(F.avg((F.col(pred) - F.col(label)) ** 2))


def loan_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """December borrowing per borrower from boosted trees trained on earlier months.

    Validation: trained on September and October targets, scored on
    features to October 31 against November's real borrowing, next to the
    baseline that repeats each borrower's October borrowing. The final
    model adds November and predicts December; it is saved, reloaded, and
    its predictions written.
    """
    est = ml.regressor("gbt", trees=40, depth=4)
    train = None
    for c in TRAIN_CUTOFFS:
        part = training_rows(spark, data_dir, c)
        train = part if train is None else train.unionByName(part)
    train = cut_lineage(train)
    valid = training_rows(spark, data_dir, VALIDATION_CUTOFF)
    model = ml.fit(train, LOAN_FEATURES, est)
    scored = ml.predicted_value(model, valid, "_p").withColumn("_p", F.greatest("_p", F.lit(0.0)))
    scored = scored.withColumn("_last", F.greatest("sum_last", F.lit(0.0)))  # without earlier loans: borrowed nothing
    report = scored.agg(rmse(scored, "_p").alias("rmse"), rmse(scored, "_last").alias("previous_month_rmse")).select(
        F.lit("2025-11").alias("validated_on"), "rmse", "previous_month_rmse")
    final_train = train.unionByName(valid.select(*train.columns))
    final = ml.save_and_reload(ml.fit(final_train, LOAN_FEATURES, est), "loan_demand_forecast", spark)
    given = given_label_rows(spark, data_dir)
    pred = ml.predicted_value(final, given, "prediction").withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
    report = report.crossJoin(pred.agg(rmse(pred, "prediction").alias("given_label_rmse")))
    store(report, "loan_demand_forecast_metrics")
    out = store(pred.select("uid", "prediction"), "loan_demand_forecast")
    write_delimited(out, "loan_demand_forecast_submission", sep=",", header=False)
    return out


def folds(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", (keyed_hash_int("uid") % FOLDS).cast("int"))


def exceedance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold P(December borrowing >= t) per borrower for t in 1..4, as inputs for a regressor.

    For each fold, one logistic model per threshold is fitted on the other
    folds and scores this fold, so no probability comes from a model that
    saw the row.
    """
    rows = cut_lineage(folds(given_label_rows(spark, data_dir)))
    out = rows.select("uid", "fold")
    for i, t in enumerate(THRESHOLDS):
        part = None
        labelled = rows.withColumn("_y", (F.col("label") >= t).cast("double"))
        for f in range(FOLDS):
            model = ml.fit(labelled.filter(F.col("fold") != f), LOAN_FEATURES,
                           ml.classifier("lr", label="_y", reg=0.01), scale=True)
            scored = ml.positive_probability(model, labelled.filter(F.col("fold") == f), f"p_ge_{i + 1}")
            scored = scored.select("uid", f"p_ge_{i + 1}")
            part = scored if part is None else part.unionByName(scored)
        out = out.join(part, "uid", "left")
    return out


def fit_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, elastic net and degree-2 ridge fitted on the training split, scored on the hash holdout."""
    rows = cut_lineage(given_label_rows(spark, data_dir).withColumn("_valid", keyed_unit("uid") < HOLDOUT_FRACTION))
    train, hold = rows.filter(~F.col("_valid")), rows.filter(F.col("_valid"))
    out = hold.select("uid", "label")
    models = {
        "p_gbt": ml.pipeline(LOAN_FEATURES, ml.regressor("gbt", trees=40, depth=4)),
        "p_enet": ml.pipeline(LOAN_FEATURES, ml.regressor("linear", reg=0.01, l1_ratio=0.5), scale=True),
        "p_ridge2": Pipeline(stages=[
            VectorAssembler(inputCols=LOAN_FEATURES, outputCol="features_raw", handleInvalid="keep"),
            PolynomialExpansion(degree=2, inputCol="features_raw", outputCol="features"),
            ml.regressor("linear", reg=0.1, l1_ratio=0.0)]),
    }
    for name, pipe in models.items():
        scored = ml.predicted_value(pipe.fit(train), hold, name).select("uid", name)
        out = out.join(scored, "uid")
    metrics = out.agg(*[rmse(out, n).alias(f"rmse_{n[2:]}") for n in models],
                      F.sqrt(F.avg((F.col("label") - train.agg(F.avg("label")).first()[0]) ** 2)).alias("rmse_mean"))
    store(metrics, "fit_regressors_metrics")
    return out


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each of five hash folds scored by boosted trees fitted on the others, with mean and sd."""
    rows = cut_lineage(folds(given_label_rows(spark, data_dir)))
    parts = []
    for f in range(FOLDS):
        model = ml.fit(rows.filter(F.col("fold") != f), PERIOD_FEATURES, ml.regressor("gbt", trees=30, depth=3))
        scored = ml.predicted_value(model, rows.filter(F.col("fold") == f), "_p")
        parts.append(scored.agg(rmse(scored, "_p").alias("rmse")).select(F.lit(f).alias("fold"), "rmse"))
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    per = cut_lineage(per)
    summary = per.agg(F.avg("rmse").alias("_m"), F.stddev_samp("rmse").alias("_s"))
    return per.unionByName(summary.select(F.lit(-1).alias("fold"), F.col("_m").alias("rmse"))).unionByName(
        summary.select(F.lit(-2).alias("fold"), F.col("_s").alias("rmse"))).select(F.col("fold").cast("int"), "rmse")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the elastic-net penalty by five-fold cross-validated RMSE, then refit on all rows."""
    rows = cut_lineage(folds(given_label_rows(spark, data_dir)))
    est = ml.regressor("linear", reg=0.01, l1_ratio=0.5)
    pipe = ml.pipeline(LOAN_FEATURES, est, scale=True)
    regs = [0.001, 0.01, 0.1, 1.0]
    grid = ParamGridBuilder().addGrid(est.regParam, regs).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                        foldCol="fold", numFolds=FOLDS, seed=ml.SEED)
    fitted = cv.fit(rows)
    best = min(range(len(regs)), key=lambda i: fitted.avgMetrics[i])
    ml.save_and_reload(fitted.bestModel, "grid_search", spark)
    table = [(float(r), float(m), i == best) for i, (r, m) in enumerate(zip(regs, fitted.avgMetrics))]
    return spark.createDataFrame(table, "reg_param double, cv_rmse double, chosen boolean")


def error_by_round(rows: DataFrame, features: list[str], rounds: int, depth: int = 3) -> list[float]:
    """Root mean squared error after each boosting round: the mean over folds, each scored by a model that never saw it."""
    def fit_fold(f: int) -> list[float]:
        model = ml.fit(rows.where(F.col("fold") != f), features, ml.regressor("gbt", trees=rounds, depth=depth))
        unseen = model.stages[0].transform(rows.where(F.col("fold") == f))
        return [e ** 0.5 for e in model.stages[-1].evaluateEachIteration(unseen, "squared")]

    errors = ml.fit_together(rows.sparkSession, [lambda f=f: fit_fold(f) for f in range(FOLDS)])
    return [sum(by_fold) / FOLDS for by_fold in zip(*errors)]


def early_stopped_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many boosting rounds to train, by the error of every round over five folds, and the error that results.

    A fifth of the borrowers takes no part in the choice; a model trained on the others with the chosen count is
    scored on them. The model that is saved has the same count and learns from all. The error of every round is written.
    """
    rows = cut_lineage(folds(given_label_rows(spark, data_dir)).withColumn("_valid", keyed_unit("uid") < HOLDOUT_FRACTION))
    train, hold = rows.filter(~F.col("_valid")), rows.filter(F.col("_valid"))
    errors = error_by_round(train, LOAN_FEATURES, MOST_ROUNDS)
    found = errors.index(min(errors)) + 1
    store(spark.createDataFrame([(i + 1, e) for i, e in enumerate(errors)], "round int, rmse double"), "early_stopped_fit_metrics")
    tested, final = ml.fit_together(spark, [
        lambda part=part: ml.fit(part, LOAN_FEATURES, ml.regressor("gbt", trees=found, depth=3)) for part in (train, rows)])
    checked = ml.predicted_value(tested, hold, "_p")
    ml.save_and_reload(final, "early_stopped_fit", spark)
    return checked.agg(rmse(checked, "_p").alias("holdout_rmse")).select(F.lit(found).alias("rounds"), "holdout_rmse")


def stack_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of boosted trees and a linear model train a second linear model.

    Training rows are the 'train' split; each base model is fitted five
    times, once per held-out fold, so a training row's base score never
    comes from a model that saw it. Holdout ('valid') inputs are the mean
    over the five fold models.
    """
    rows = cut_lineage(folds(given_label_rows(spark, data_dir)).withColumn("_valid", keyed_unit("uid") < HOLDOUT_FRACTION))
    train, hold = rows.filter(~F.col("_valid")), rows.filter(F.col("_valid"))
    bases = {"b_gbt": (ml.regressor("gbt", trees=30, depth=3), False), "b_lin": (ml.regressor("linear", reg=0.1), True)}
    oof, test = train.select("uid", "label"), hold.select("uid", "label")
    for name, (est, scale) in bases.items():
        oof_parts, test_parts = None, None
        for f in range(FOLDS):
            model = ml.fit(train.filter(F.col("fold") != f), LOAN_FEATURES, est, scale=scale)
            o = ml.predicted_value(model, train.filter(F.col("fold") == f), name).select("uid", name)
            t = ml.predicted_value(model, hold, name).select("uid", name)
            oof_parts = o if oof_parts is None else oof_parts.unionByName(o)
            test_parts = t if test_parts is None else test_parts.unionByName(t)
        oof = oof.join(oof_parts, "uid")
        test = test.join(test_parts.groupBy("uid").agg(F.avg(name).alias(name)), "uid")
    oof, test = cut_lineage(oof), cut_lineage(test)
    meta = ml.fit(oof, list(bases), ml.regressor("linear", reg=0.0))
    scored = ml.predicted_value(meta, test, "prediction").withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
    mean = train.agg(F.avg("label").alias("_m"))
    store(scored.crossJoin(mean).agg(rmse(scored, "prediction").alias("rmse"), rmse(scored, "_m").alias("mean_rmse")),
          "stack_out_of_fold_metrics")
    return scored.select("uid", "prediction")


def fill_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages predicted by a random forest fitted on complete rows (sex, limit, days active), within [18, 60]."""
    cutoff = FORECAST_CUTOFF
    b = borrowers(spark, data_dir).select("uid", "age", "sex", "limit",
                                          F.datediff(F.lit(cutoff), "active_date").cast("double").alias("active_days"))
    feats = ["sex", "limit", "active_days"]
    complete = b.filter(F.col("age").isNotNull()).withColumn("label", F.col("age").cast("double"))
    holdout = keyed_unit("uid") < HOLDOUT_FRACTION
    est = ml.regressor("rf", trees=40, depth=5)
    check = ml.predicted_value(ml.fit(complete.filter(~holdout), feats, est), complete.filter(holdout), "_p")
    mean_age = complete.filter(~holdout).agg(F.avg("label").alias("_m"))
    store(check.crossJoin(mean_age).agg(F.avg(F.abs(F.col("_p") - F.col("label"))).alias("mae"),
                                        F.avg(F.abs(F.col("_m") - F.col("label"))).alias("mean_mae")),
          "fill_by_model_metrics")
    model = ml.fit(complete, feats, est)
    lo, hi = AGE_BOUNDS
    pred = ml.predicted_value(model, b, "_p")
    return pred.select("uid", F.coalesce(F.col("age").cast("double"),
                                         F.least(F.greatest("_p", F.lit(lo)), F.lit(hi))).alias("age"))
