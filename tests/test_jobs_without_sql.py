"""Jobs whose result SQL cannot state directly, checked against brute-force Python over the same tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventfold.plans import ads, behaviour, driving, offer_reports, offers


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_log_clustering_counts_runs_in_file_order(spark, data_root, which):
    folder = os.path.join(data_root, which)
    users = pq.read_table(os.path.join(folder, "offline_offers.parquet"), columns=["user_id"]).column(0).to_pylist()
    runs = sum(1 for i, u in enumerate(users) if i == 0 or u != users[i - 1])
    got = offer_reports.offer_log_clustering(spark, folder).first()
    assert (got.rows, got.runs, got.distinct_users) == (len(users), runs, len(set(users)))
    assert got.clustered == (runs == len(set(users)))


def test_approx_distinct_users_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = pq.read_table(os.path.join(folder, "behaviour_log.parquet"), columns=["item_id", "behavior_type", "user_id"])
    exact: dict = {}
    for i, b, u in zip(*[t.column(c).to_pylist() for c in ("item_id", "behavior_type", "user_id")]):
        exact.setdefault((i, b), set()).add(u)
    got = {(r.item_id, r.behavior_type): r.users for r in offer_users(spark, folder)}
    assert set(got) == set(exact)
    close = 0
    for k, users in exact.items():
        n, a = len(users), got[k]
        if n >= 100:
            assert abs(a - n) <= 0.10 * n
        else:
            assert abs(a - n) <= 10 or a == n
        close += abs(a - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def offer_users(spark, folder):
    return behaviour.approx_distinct_users_per_item(spark, folder).collect()


def _risk_by_loop(rows):
    """Row-by-row version of the session risk rules, for a reference."""
    out = {}
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r["terminal_no"], {}).setdefault(r["time"], r)
    for dev, pts in by_dev.items():
        phone = turn = slope = 0.0
        prev_t = prev_h = None
        v0 = d0 = None
        for t in sorted(pts):
            p = pts[t]
            v = p["speed"] if p["speed"] != -1 else None
            d = p["direction"] if p["direction"] != -1 else None
            gap = None if prev_t is None else t - prev_t
            if gap is None or gap > 60:
                v0, d0 = v, d
            if v0 is not None and v0 > 0 and p["callstate"] != 4:
                phone += math.exp(v0 / 10) * (0.02 if p["callstate"] == 0 else 1.0)
            if gap == 60:
                if v0 is not None and v0 != 0 and v is not None and v > 0 and d is not None and d0 is not None:
                    turn += (v / 10) ** (min(abs(d - d0), abs(360 + d0 - d)) / 90)
                if v is not None and v0 is not None:
                    slope += (abs(v - v0) / 10) ** (abs(p["height"] - prev_h) / 100)
            prev_t, prev_h = t, p["height"]
        out[dev] = (phone, turn, slope)
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_session_risk_matches_row_loop(spark, data_root, which):
    small = os.path.join(data_root, which)
    t = pq.read_table(os.path.join(small, "driving_points.parquet")).to_pylist()
    # The job keeps the smallest reading per (device, time); the loop keeps it too.
    t = [r for r in t if r["terminal_no"] is not None and r["time"] is not None]
    t.sort(key=lambda r: (r["terminal_no"], r["time"], *[(r[c] is not None, r[c] or 0) for c in
                                                         ("trip_id", "speed", "direction", "height", "callstate")]))
    want = _risk_by_loop(t)
    got = {r.terminal_no: (r.phone_risk, r.turn_risk, r.slope_risk) for r in driving.session_risk(spark, small).collect()}
    assert set(got) == set(want)
    for dev, vals in want.items():
        assert got[dev] == pytest.approx(vals, rel=1e-9, abs=1e-9)


def test_select_by_importance_matches_numpy(spark, small):
    t = pq.read_table(os.path.join(small, "ad_impressions.parquet")).to_pylist()
    seen, rows = set(), []
    for r in t:
        if r["instance_id"] not in seen:
            seen.add(r["instance_id"])
            rows.append(r)
    y = np.array([r["is_trade"] for r in rows], dtype=float)
    weights = {}
    for c in ads.numeric_columns():
        x = np.array([np.nan if r[c] == -1 or r[c] is None else float(r[c]) for r in rows])
        ok = ~np.isnan(x)
        r_ = np.corrcoef(x[ok], y[ok])[0, 1] if ok.sum() > 1 and x[ok].std() > 0 and y[ok].std() > 0 else 0.0
        weights[c] = 0.0 if np.isnan(r_) else abs(r_)
    total = sum(weights.values())
    ranked = sorted(((w / total, c) for c, w in weights.items()), key=lambda x: (-x[0], x[1]))
    want, run = [], 0.0
    for w, c in ranked:
        run += w
        if run <= 0.95 + 1e-12:
            want.append(c)
    got = [r.feature for r in ads.select_by_importance(spark, small).orderBy("running").collect()]
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(map(tuple, offers.redemption_profile(spark, small).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    b = sorted(map(tuple, offers.redemption_profile(spark, small).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_driver_feature_table_is_scaled(spark, small):
    t = driving.driver_feature_table(spark, small)
    devices = spark.read.parquet(os.path.join(small, "driving_points.parquet")).select("terminal_no").distinct().count()
    assert t.count() == t.select("terminal_no").distinct().count() == devices
    for c in t.columns:
        if c not in ("terminal_no", "y"):
            assert t.filter(f"`{c}` < -1e-9 or `{c}` > 1 + 1e-9").count() == 0
