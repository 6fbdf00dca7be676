"""Model jobs meet their held-out checks; fitted pipelines reload and score the same."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel

from eventfold.functions.core import keyed_unit
from eventfold.operators import models as ml
from eventfold.plans import ad_models, loan_models
from eventfold.session import output_path


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def metrics(spark, name):
    return spark.read.parquet(output_path(spark, f"{name}_metrics")).first()


def test_conversion_forecast_beats_constant_rate(spark, folder):
    out = ad_models.conversion_forecast(spark, folder)
    m = metrics(spark, "conversion_forecast")
    assert m.log_loss < m.constant_log_loss
    assert out.filter("probability <= 0 or probability >= 1").count() == 0
    assert out.count() == out.select("instance_id").distinct().count()


def test_logistic_beats_constant_rate(spark, folder):
    ad_models.fit_logistic(spark, folder)
    m = metrics(spark, "fit_logistic")
    assert m.log_loss < m.constant_log_loss


def test_bagged_trees_grow_together(spark, folder):
    spark.sparkContext.setJobGroup("bagging", "bagged trees")
    out = ad_models.bag_models(spark, folder)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("bagging")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 3 * ad_models.BAGS  # trees that grow one by one take several jobs each
    assert out.count() == out.select("instance_id").distinct().count() > 0
    assert out.filter("probability < 0 or probability > 1 or predicted <> int(probability >= 0.5)").count() == 0


def test_loan_forecast_beats_last_month(spark, folder):
    out = loan_models.loan_demand_forecast(spark, folder)
    m = metrics(spark, "loan_demand_forecast")
    assert m.rmse < m.previous_month_rmse
    assert out.filter("prediction < 0").count() == 0
    model = PipelineModel.load(output_path(spark, "models/loan_demand_forecast"))
    assert model.stages


def test_stack_beats_training_mean(spark, folder):
    out = loan_models.stack_out_of_fold(spark, folder)
    m = metrics(spark, "stack_out_of_fold")
    assert m.rmse < m.mean_rmse
    assert out.filter("prediction < 0").count() == 0


def test_model_fill_of_ages(spark, folder):
    out = loan_models.fill_by_model(spark, folder)
    m = metrics(spark, "fill_by_model")
    assert m.mae <= m.mean_mae + 0.5
    raw = spark.read.parquet(os.path.join(folder, "borrowers.parquet")).select("uid", "age")
    j = out.withColumnRenamed("age", "filled").join(raw, "uid")
    assert j.filter("filled is null").count() == 0
    assert j.filter("age is null and (filled < 18 or filled > 60)").count() == 0
    assert j.filter("age is not null and filled <> age").count() == 0


def test_rounds_are_chosen_and_checked_on_rows_the_model_never_saw(spark, folder):
    (found,) = loan_models.early_stopped_fit(spark, folder).collect()
    errors = {r.round: r.rmse for r in spark.read.parquet(output_path(spark, "early_stopped_fit_metrics")).collect()}
    assert min(errors, key=lambda r: (errors[r], r)) == found.rounds
    rows = loan_models.given_label_rows(spark, folder).withColumn("_valid", keyed_unit("uid") < 0.2)
    saved = PipelineModel.load(output_path(spark, "models/early_stopped_fit"))
    assert saved.stages[-1].getNumTrees == found.rounds
    seen = ml.predicted_value(saved, rows.where("_valid"), "_p")
    assert found.holdout_rmse > seen.agg(loan_models.rmse(seen, "_p")).first()[0]


def test_tested_and_saved_models_are_fitted_side_by_side(spark, data_root, monkeypatch):
    together, fit_together = [], ml.fit_together
    monkeypatch.setattr(ml, "fit_together", lambda session, fits: together.append(len(fits)) or fit_together(session, fits))
    loan_models.early_stopped_fit(spark, f"{data_root}/sf0.001")
    assert together == [loan_models.FOLDS, 2]


def test_borrowers_without_earlier_loans_count_as_zero_in_the_baseline(spark, folder):
    rows = loan_models.training_rows(spark, folder, loan_models.VALIDATION_CUTOFF).select("label", "sum_last").collect()
    expected = (sum((max(r.sum_last, 0) - r.label) ** 2 for r in rows) / len(rows)) ** 0.5
    assert metrics(spark, "loan_demand_forecast").previous_month_rmse == pytest.approx(expected)


def test_trees_learn_in_a_bounded_number_of_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 400, 1, 40 * cores)
    assert ml.gathered(rows, 400).rdd.getNumPartitions() == 1
    assert ml.gathered(rows, 900_000).rdd.getNumPartitions() == 2 * cores


def test_ad_features_carry_no_long_texts(spark, folder):
    assert "string" not in dict(ad_models.ad_rows(spark, folder).dtypes).values()


def test_impressions_so_far_are_counted_from_one_stored_table(spark):
    # Made up for this test: (instance_id, user_id, item_id, shop_id, second of the day).
    seen = [(1, 1, 1, 1, 10), (2, 1, 1, 1, 10), (3, 1, 2, 1, 4000), (4, 2, 1, 1, 4000), (5, 1, 1, 2, 9000), (6, 1, 1, None, 5)]
    rows = spark.createDataFrame(seen, "instance_id long, user_id long, item_id long, shop_id long, context_timestamp long")
    rows = rows.selectExpr("*", "DATE '2025-09-01' AS _day", "int(context_timestamp / 3600) AS _hour")
    out = ad_models.with_counts(rows)
    # The impression without a shop is left out, but counts for its user and item.
    assert {r.instance_id: (r.n_user_day, r.n_user_hour, r.n_item_day, r.n_shop_day, r.n_user_item_day) for r in out.collect()} == {
        1: (3, 3, 3, 2, 2), 2: (3, 3, 3, 2, 2), 3: (4, 1, 1, 4, 1), 4: (1, 1, 4, 4, 1), 5: (5, 1, 5, 1, 3)}
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join") <= 5


def test_importances_are_learned_from_stored_rows(spark, data_root, monkeypatch):
    plans, fit = [], ad_models.ml.fit
    monkeypatch.setattr(ad_models.ml, "fit", lambda df, *rest: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or fit(df, *rest))
    ad_models.feature_importance(spark, f"{data_root}/sf0.001")
    assert len(plans) == 2 and not any("Join" in p or "Window" in p for p in plans)
