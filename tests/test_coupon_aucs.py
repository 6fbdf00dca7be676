"""The AUC per coupon on a small scored table, made up for the test."""

from __future__ import annotations

from eventfold.operators.ranking import coupon_aucs


def test_ties_missing_values_and_single_labels(spark):
    rows = [(1, 10, 1, 0.9), (2, 10, 0, 0.9), (3, 10, 0, 0.1), (4, 10, None, 0.5), (5, 10, 1, None),
            (6, 11, 1, 0.2), (7, 11, 0, 0.3), (8, 12, 1, 0.4)]
    scored = spark.createDataFrame([(u, c, None, y, p) for u, c, y, p in rows],
                                   "user_id long, coupon_id long, day date, label int, score double")
    got = {r.coupon_id: (r.positives, r.negatives, r.auc, r.mean_auc) for r in coupon_aucs(scored).collect()}
    assert got == {10: (1, 2, 0.75, 0.375), 11: (1, 1, 0.0, 0.375)}
