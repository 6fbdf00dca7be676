"""Encoding, stacking and comparing models over mixed tables, and the jobs built on them."""

from __future__ import annotations

import math
import os
from itertools import product

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from eventfold.operators import models as ml
from eventfold.operators.encoding import fit_mixed
from eventfold.operators.stacking import out_of_fold_scores
from eventfold.plans import borrower_classifiers, exams, spectra
from eventfold.session import output_path


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_encoder_learns_from_training_rows_only_and_takes_gaps_and_new_values(spark):
    rows = [(float(i), ["a", "b", None, ""][i % 4], 2.0 * i) for i in range(100)]
    schema = "x double, kind string, label double"
    train = spark.createDataFrame(rows, schema).withColumns({"empty": F.lit(None).cast("double"), "blank": F.lit(None).cast("string")})
    model = fit_mixed(train, ["x", "empty"], ["kind", "blank"], ml.regressor("linear", reg=0.001))
    new = [(50.0, "a"), (50.0, "never seen"), (None, None), (math.nan, "b"), (1e9, "b"), (99.0, "b")]
    odd = spark.createDataFrame([(i, *r) for i, r in enumerate(new)], "i int, x double, kind string").withColumns(
        {"empty": F.lit(3.0), "blank": F.lit("new")})
    found = [r.prediction for r in model.transform(odd).orderBy("i").collect()]
    assert all(math.isfinite(p) for p in found)
    assert found[0] == pytest.approx(100, abs=5)
    assert found[4] == pytest.approx(found[5], abs=2)  # an outlier is pulled back to the training range


def test_no_row_is_scored_by_a_model_that_saw_it(spark):
    def remember(train):
        seen = train.select("id", F.lit(1.0).alias("was_seen"))
        return lambda rows: rows.join(seen, "id", "left").withColumn("score", F.coalesce("was_seen", F.lit(0.0))).drop("was_seen")

    train, others = spark.range(200), spark.range(150, 260)
    scored, means = out_of_fold_scores(train, others, {"a": remember, "b": remember}, "id")
    assert {tuple(r) for r in scored.collect()} == {(i, 0.0, 0.0) for i in range(200)}
    assert {r.id: round(r.a, 6) for r in means.collect()} == {i: 0.8 if i < 200 else 0.0 for i in range(150, 260)}


def test_glucose_forecast_beats_the_mean(spark, folder):
    out = exams.tabular_forecast(spark, folder).collect()
    missing = spark.read.parquet(f"{folder}/health_exams.parquet").where("glucose IS NULL")
    assert sorted(r.exam_id for r in out) == sorted(r.exam_id for r in missing.collect())
    assert all(0 < r.prediction < math.inf for r in out)
    errors = {r.model: r.half_mse for r in spark.read.parquet(output_path(spark, "tabular_forecast_metrics")).collect()}
    assert errors["blend"] < errors["training_mean"]
    written = spark.read.csv(output_path(spark, "tabular_forecast_submission"), schema="exam_id long, prediction double")
    assert {r.exam_id: r.prediction for r in written.collect()} == {r.exam_id: r.prediction for r in out}


def test_classifiers_are_compared_by_all_pairs(spark):
    rows = [(i, i % 3 % 2, i % 2, float(i * 7 % 11 + 4 * (i % 3 % 2))) for i in range(120)]
    table = spark.createDataFrame(rows, "id int, label int, fold int, x double").withColumn("label", F.col("label").cast("double"))
    kinds = {"linear_svm": ml.classifier("svm"), "logistic": ml.classifier("lr")}
    found = {r.model: r for r in borrower_classifiers.compare_classifiers(table, ["x"], kinds, 2).collect()}
    aucs = []
    for fold in (0, 1):  # one feature: every sensible score orders rows like it
        positive, negative = ([x for _, label, f, x in rows if f == fold and label == y] for y in (1, 0))
        aucs.append(sum((p > n) + (p == n) / 2 for p, n in product(positive, negative)) / len(positive) / len(negative))
    assert found["linear_svm"].auc == pytest.approx(sum(aucs) / 2) == found["logistic"].auc
    assert (found["linear_svm"].rank, found["logistic"].rank) == (1, 2)


def test_every_kind_of_classifier_tells_borrowers_apart(spark, folder):
    found = borrower_classifiers.classifier_comparison(spark, folder).collect()
    assert {r.model for r in found} == {"logistic", "forest", "boosted_trees", "linear_svm", "feed_forward"}
    assert all(0 <= r.accuracy <= 1 and 0.5 < r.auc <= 1 for r in found)
    assert max(r.auc for r in found) >= 0.58
    assert [r.rank for r in sorted(found, key=lambda r: (-r.auc, r.model))] == [1, 2, 3, 4, 5]


def test_brightness_and_background_leave_a_spectrum_as_it_is(spark):
    flux = [math.sin(i / 5) + i % 7 for i in range(128)]
    rows = [(0, flux), (1, [x * 1000 for x in flux]), (2, [x + 77 for x in flux]), (3, [5.0] * 128), (4, []), (5, [None, 1.0, math.nan]), (6, None)]
    table = spark.createDataFrame(rows, "spectrum_id int, flux array<double>")
    found = {r.spectrum_id: r.features for r in spectra.spectrum_features(table).collect()}
    assert found[0] == found[1] == found[2] != found[3]
    assert all(len(found[i]) == 64 and all(map(math.isfinite, found[i])) for i in range(7))


def test_rare_kinds_of_spectra_are_found(spark, folder):
    out = spectra.spectrum_classification(spark, folder)
    assert out.where("class NOT IN ('star', 'galaxy', 'qso', 'unknown') OR class IS NULL").count() == 0
    report = {r["class"]: r for r in spark.read.parquet(output_path(spark, "spectrum_classification_report")).collect()}
    assert report["macro"].f1 >= 0.5
    assert report["macro"].f1 == pytest.approx(sum(r.f1 for c, r in report.items() if c != "macro") / (len(report) - 1))
    assert PipelineModel.load(output_path(spark, "models/spectrum_classification")).stages
