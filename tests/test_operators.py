"""Hand-built cases for the shared operators and column functions, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_hash_int, keyed_unit, local_fields, strict_date, whole_number
from eventfold.functions.offers import discount_terms, with_discount_terms
from eventfold.operators.ranking import auc_from_counts, global_positions, rank_desc
from eventfold.operators.stats import group_quantiles, mode_of
from eventfold.plans import offer_profiles
from eventfold.plans.behaviour import downsample
from eventfold.plans.driving import sessions_of
from eventfold.plans.offer_profiles import merchant_trailing_profile
from eventfold.plans.offers import offline_log
from eventfold.plans.spectra import shape_features
from eventfold.sources.tables import schema_of


def test_keyed_hash_matches_md5(spark):
    rows = spark.createDataFrame([(1,), (42,), (10000000001,)], "k long")
    got = {r.k: (r.h, r.u) for r in rows.select("k", keyed_hash_int("k").alias("h"), keyed_unit("k").alias("u")).collect()}
    for k, (h, u) in got.items():
        want = int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:8], 16)
        assert h == want
        assert u == pytest.approx(want / 2 ** 32)


def test_missing_markers_are_no_numbers_and_are_not_cast(spark):
    texts = spark.createDataFrame([(" 12\t",), ("-7",), ("null",), (" ",), (None,), ("1x",), ("99999999999999999999",)], "s string")
    numbers = texts.select(whole_number("s").alias("n"))
    assert [r.n for r in numbers.collect()] == [12, -7, None, None, None, None, None]
    assert "CASE WHEN" in numbers._jdf.queryExecution().optimizedPlan().toString()


def test_rank_desc_ties_and_nulls(spark):
    data = [("a", 0.9), ("a", 0.5), ("a", 0.9), ("a", None), ("a", 0.1), ("b", 0.3)]
    df = spark.createDataFrame(data, "g string, p double")
    got = sorted(((r.g, -1.0 if r.p is None else r.p, r.rank) for r in rank_desc(df, ["g"], "p").collect()))
    want = sorted([("a", 0.9, 1), ("a", 0.9, 1), ("a", 0.5, 3), ("a", 0.1, 4), ("a", -1.0, 5), ("b", 0.3, 1)])
    assert got == want


def test_auc_matches_all_pairs(spark):
    rng = random.Random(3)
    data = [(g, rng.choice([0, 1]), round(rng.random(), 1)) for g in ("x", "y") for _ in range(60)]
    data += [("z", 1, 0.5), ("z", 1, 0.7)]  # one class only: AUC must be NULL
    df = spark.createDataFrame(data, "g string, label int, s double")
    got = {r.g: r.auc for r in auc_from_counts(df, ["g"], "label", "s").collect()}
    for g in ("x", "y"):
        pos = [s for gg, lab, s in data if gg == g and lab == 1]
        neg = [s for gg, lab, s in data if gg == g and lab == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))
    assert got["z"] is None


def test_global_positions_are_a_total_order(spark):
    rng = random.Random(5)
    vals = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(vals, "v int, i int").repartition(7)
    got = sorted((r.pos, r.v, r.i) for r in global_positions(df, [F.col("v"), F.col("i")], "pos").collect())
    assert [p for p, _, _ in got] == list(range(500))
    assert [(v, i) for _, v, i in got] == sorted(vals)


def test_group_quantiles_match_numpy(spark):
    rng = random.Random(11)
    data = [("one", 5.0)] + [("two", 1.0), ("two", 4.0)] + [("many", float(rng.randint(0, 30))) for _ in range(101)]
    data += [("many", None), ("nulls", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r for r in group_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    assert "nulls" not in got
    for g in ("one", "two", "many"):
        xs = np.array([v for gg, v in data if gg == g and v is not None])
        for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.75)):
            assert got[g][name] == pytest.approx(float(np.percentile(xs, p * 100)))


def test_mode_prefers_smallest_on_ties(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (1,), (-1,), (-1,), (-1,), (None,)], "v int")
    assert mode_of(df, "v", exclude=-1).first().v == 1


# Made-up discount texts covering each parsing rule, with the kind they must give.
DISCOUNTS = [
    ("0.85", "rate"), (" 0.5 ", "rate"), ("1", "rate"), ("0", None), ("1.5", None), ("150:20", "threshold"),
    (" 5:1 ", "threshold"), ("300：30", "threshold"), ("5:6", None), ("5:0", None), (".5", None), ("5.", None),
    ("abc", None), ("", None), (None, None), ("null", None), ("1:2:3", None), ("fixed", None),
]


@pytest.mark.parametrize("text,kind", DISCOUNTS)
def test_discount_kinds(spark, text, kind):
    df = spark.createDataFrame([(text,)], "d string")
    one = df.select(discount_terms("d").alias("t")).first().t
    staged = with_discount_terms(df, "d").first()
    assert one.kind == kind == staged["_dt_kind"]
    assert one.price_rate == staged["_dt_price_rate"]
    if kind == "threshold":
        x, y = text.replace("：", ":").strip().split(":")
        assert one.price_rate == pytest.approx(1 - float(y) / float(x))


# Made-up date texts: a real day, a leap day, a day that does not exist, other layouts.
DATES = [("20250307", dt.date(2025, 3, 7)), ("20240229", dt.date(2024, 2, 29)), ("20250229", None),
         ("20251301", None), ("20250431", None), ("2025-03-07", None), ("2025030", None), ("", None), (None, None)]


@pytest.mark.parametrize("text,day", DATES)
def test_strict_date(spark, text, day):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(strict_date("d").alias("x")).first().x == day


def test_local_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([(0,), (1757347200,)], "t long")
    rows = df.select(*[e.alias(k) for k, e in local_fields("t", 8).items()]).collect()
    assert rows[0].text == "1970-01-01 08:00:00" and rows[0].hour == 8 and rows[0].weekday == 4
    assert rows[1].day == dt.date(2025, 9, 9) and rows[1].hour == 0 and rows[1].weekday == 2


def test_session_gap_splits_only_above_step(spark):
    pts = spark.createDataFrame([(1, t) for t in (0, 60, 121, 181, 181, 300)], "terminal_no long, time long")
    got = sorted((r.session_start, r.session_end, r.points) for r in sessions_of(pts).collect())
    assert got == [(0, 60, 2), (121, 181, 2), (300, 300, 1)]


def test_downsample_keeps_exact_ratio(spark):
    rows = [(u, i, 1 if (u * 7 + i) % 97 == 0 else 0) for u in range(40) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, label int").repartition(5)
    pos = sum(r[2] for r in rows)
    out = downsample(df, per_positive=3)
    assert out.filter("label = 1").count() == pos
    assert out.filter("label = 0").count() == min(len(rows) - pos, 3 * pos)
    # The kept negatives are the ones with the smallest keyed hash.
    neg = sorted((int(hashlib.md5(f"7:{u}:{i}".encode()).hexdigest()[:8], 16), u, i) for u, i, lab in rows if lab == 0)
    want = {(u, i) for _, u, i in neg[:3 * pos]}
    assert {(r.user_id, r.item_id) for r in out.filter("label = 0").collect()} == want


def test_long_spectrum_is_centred_and_scaled(spark):
    flux = [float((i * 37) % 101) for i in range(2000)]
    mean = sum(flux) / len(flux)
    spread = (sum((x - mean) ** 2 for x in flux) / len(flux)) ** 0.5
    shape = spark.createDataFrame([(flux,)], "flux array<double>").select(shape_features("flux").alias("s")).first().s
    assert shape == pytest.approx([(x - mean) / spread for x in flux])


def test_trailing_profile_counts_users_and_coupons_without_repeating_rows(spark, data_root, capsys):
    merchant_trailing_profile(spark, f"{data_root}/sf0.001").explain()
    assert "Expand" not in capsys.readouterr().out


def test_trailing_profile_deals_pairs_to_tasks_of_a_bounded_size(spark, data_root, monkeypatch, capsys):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(offer_profiles, "LOG_ROWS_PER_TASK", 50)
    merchant_trailing_profile(spark, folder).explain()
    tasks = -(-offline_log(spark, folder).count() // 50)
    assert tasks > spark.sparkContext.defaultParallelism
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert f"hashpartitioning(user_id, merchant_id, {tasks})" in plan
    assert f"hashpartitioning(user_id, coupon_id, {tasks})" in plan


def test_trailing_profile_counts_a_buyer_once_and_only_where_the_payment_lies(spark, tmp_path):
    # Made up for this test: repeated rows, a missing user, and a coupon received before the window that it is paid in.
    plain, unused = (1, 5, "null", "null", "1", "null", "20250610"), (2, 5, "7", "0.9", None, "20250605", None)
    rows = [plain, plain, unused, unused, (1, 5, "7", "0.9", "2", "20250605", "20250607"),
            (3, 5, "8", "0.9", "0", "20250401", "20250620"), (None, 5, "7", "0.9", "2", "20250605", "20250607")]
    spark.createDataFrame(rows, schema_of("offline_offers")).write.parquet(f"{tmp_path}/offline_offers.parquet")
    got = merchant_trailing_profile(spark, str(tmp_path)).where("level = 'merchant' AND horizon = 30").collect()
    cols = ["received", "used", "timely", "purchases", "users", "coupons", "use_days_mean", "distance_mean"]
    assert {r.snapshot_end: tuple(r[c] for c in cols) for r in got} == {
        dt.date(2025, 4, 30): (1, 0, 0, 0, 0, 1, None, None), dt.date(2025, 7, 1): (3, 1, 1, 4, 2, 1, 2.0, 2.0)}


def test_trailing_profile_of_an_empty_log_is_empty(spark, tmp_path):
    spark.createDataFrame([], schema_of("offline_offers")).write.parquet(f"{tmp_path}/offline_offers.parquet")
    assert merchant_trailing_profile(spark, str(tmp_path)).count() == 0
