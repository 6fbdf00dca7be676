"""Typing and validation of the raw coupon logs.

Raw rows carry text dates (``yyyyMMdd``), text ids and the text ``null`` for
missing values. ``type_offline`` / ``type_online`` turn them into typed rows
plus a ``reason`` column that is NULL for valid rows; the ingest jobs split on
it, so valid and quarantined rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.core import is_missing, strict_date, stripped, whole_number
from eventfold.functions.offers import discount_terms, parse_distance, with_discount_terms

OFFLINE_COLUMNS = [
    "user_id", "merchant_id", "coupon_id", "threshold", "amount", "price_rate",
    "distance", "date_received", "date_pay", "kind",
]
ONLINE_COLUMNS = [
    "user_id", "merchant_id", "action", "coupon_id", "is_fixed", "price_rate",
    "date_received", "date_pay", "kind",
]


def parsed_once(raw: DataFrame, fields: dict, staged_columns: list[str] | None = None) -> DataFrame:
    """``raw`` with the given parsed fields, each computed exactly once per row.

    The fields are computed in one projection (where shared parts are
    evaluated once) and passed through a one-row generator. Catalyst pushes
    a filter below the projection that defines its columns by inlining their
    definitions, so validity rules over parse results would otherwise
    re-parse each field once per rule and grow past the size whole-stage
    code generation can compile. A filter cannot move below a generator's
    output, so the rules read the parsed values.
    """
    staged_columns = staged_columns or []
    base = [c for c in raw.columns if c not in staged_columns]
    staged = raw.select("*", *[e.alias(n) for n, e in fields.items()])
    carried = [*staged_columns, *fields]
    return staged.select(*base, F.inline(F.array(F.struct(*[F.col(n) for n in carried]))))


def type_offline(raw: DataFrame) -> DataFrame:
    """Raw offline rows with typed columns, ``kind`` and a quarantine ``reason``."""
    staged = with_discount_terms(raw, "discount_rate", "_dt")
    terms = ["_dt_kind", "_dt_threshold", "_dt_amount", "_dt_price_rate"]
    df = parsed_once(staged, {
        "_has_coupon": ~is_missing("coupon_id"),
        "_has_discount": ~is_missing("discount_rate"),
        "_has_recv": ~is_missing("date_received"),
        "_has_pay": ~is_missing("date_pay"),
        "_recv": strict_date(stripped("date_received")),
        "_pay": strict_date(stripped("date_pay")),
        "_coupon": whole_number("coupon_id"),
        "_distance": parse_distance("distance"),
    }, staged_columns=terms)
    has_coupon, has_discount = F.col("_has_coupon"), F.col("_has_discount")
    has_recv, has_pay = F.col("_has_recv"), F.col("_has_pay")
    reason = (
        F.when(F.col("user_id").isNull() | F.col("merchant_id").isNull(), F.lit("missing_id"))
        .when(has_recv & F.col("_recv").isNull(), F.lit("bad_receipt_date"))
        .when(has_pay & F.col("_pay").isNull(), F.lit("bad_pay_date"))
        .when(has_coupon & F.col("_coupon").isNull(), F.lit("bad_coupon_id"))
        .when(has_coupon & ~has_discount, F.lit("coupon_without_discount"))
        .when(has_coupon & F.col("_dt_kind").isNull(), F.lit("bad_discount"))
        .when(has_coupon & ~has_recv, F.lit("coupon_without_receipt"))
        .when(has_coupon & has_pay & (F.col("_pay") < F.col("_recv")), F.lit("pay_before_receipt"))
        .when(~has_coupon & has_discount, F.lit("discount_without_coupon"))
        .when(~has_coupon & has_recv, F.lit("receipt_without_coupon"))
        .when(~has_coupon & ~has_pay, F.lit("no_coupon_no_pay"))
    )
    kind = F.when(~has_coupon, F.lit("plain")).when(has_pay, F.lit("used")).otherwise(F.lit("unused"))
    return df.withColumns({
        "reason": reason,
        "t_coupon_id": F.col("_coupon"),
        "t_threshold": F.col("_dt_threshold"),
        "t_amount": F.col("_dt_amount"),
        "t_price_rate": F.col("_dt_price_rate"),
        "t_distance": F.col("_distance"),
        "t_date_received": F.col("_recv"),
        "t_date_pay": F.col("_pay"),
        "t_kind": kind,
    }).drop("_has_coupon", "_has_discount", "_has_recv", "_has_pay", "_recv", "_pay", "_coupon", "_distance", *terms)


def valid_offline(raw: DataFrame) -> DataFrame:
    """Typed offline log: one row per valid raw row (repeats kept)."""
    typed = type_offline(raw).filter(F.col("reason").isNull())
    return typed.select(
        "user_id", "merchant_id",
        *[F.col(f"t_{c}").alias(c) for c in OFFLINE_COLUMNS[2:]],
    )


def quarantined(typed: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Invalid rows unchanged, with the reason they were set aside."""
    return typed.filter(F.col("reason").isNotNull()).select(*raw_columns, "reason")


def type_online(raw: DataFrame) -> DataFrame:
    """Raw online rows with typed columns, ``kind`` and a quarantine ``reason``."""
    coupon_text = stripped("coupon_id")
    fixed = F.coalesce((coupon_text == "fixed") | (stripped("discount_rate") == "fixed"), F.lit(False))
    staged = with_discount_terms(raw, "discount_rate", "_dt").drop("_dt_kind", "_dt_threshold", "_dt_amount")
    df = parsed_once(staged, {
        "_fixed": fixed,
        "_has_coupon": ~is_missing("coupon_id"),
        "_has_recv": ~is_missing("date_received"),
        "_has_pay": ~is_missing("date_pay"),
        "_recv": strict_date(stripped("date_received")),
        "_pay": strict_date(stripped("date_pay")),
        "_coupon": F.when(coupon_text != "fixed", whole_number("coupon_id")),
        "_rate": F.when(~fixed, F.col("_dt_price_rate")),
    }, staged_columns=["_dt_price_rate"])
    has_coupon, has_recv, has_pay = F.col("_has_coupon"), F.col("_has_recv"), F.col("_has_pay")
    a = F.col("action")
    reason = (
        F.when(F.col("user_id").isNull() | F.col("merchant_id").isNull(), F.lit("missing_id"))
        .when(a.isNull() | ~a.isin(0, 1, 2), F.lit("bad_action"))
        .when(has_recv & F.col("_recv").isNull(), F.lit("bad_receipt_date"))
        .when(has_pay & F.col("_pay").isNull(), F.lit("bad_pay_date"))
        .when(has_coupon & ~F.col("_fixed") & F.col("_coupon").isNull(), F.lit("bad_coupon_id"))
        .when((a == 0) & has_coupon, F.lit("click_with_coupon"))
        .when((a == 0) & ~has_pay, F.lit("click_without_date"))
        .when((a == 1) & ~has_pay, F.lit("buy_without_pay_date"))
        .when((a == 1) & has_coupon & ~has_recv, F.lit("coupon_without_receipt"))
        .when((a == 1) & has_coupon & (F.col("_recv") > F.col("_pay")), F.lit("receipt_after_pay"))
        .when((a == 2) & ~has_coupon, F.lit("receipt_without_coupon"))
        .when((a == 2) & ~has_recv, F.lit("receipt_without_date"))
        .when((a == 2) & has_pay, F.lit("receipt_with_pay_date"))
    )
    kind = (
        F.when(a == 0, F.lit("click"))
        .when((a == 1) & F.col("_fixed"), F.lit("fixed"))
        .when((a == 1) & ~has_coupon, F.lit("plain"))
        .when(a == 1, F.lit("used"))
        .when(a == 2, F.lit("received"))
    )
    return df.withColumns({
        "reason": reason,
        "t_coupon_id": F.col("_coupon"),
        "t_is_fixed": F.col("_fixed").cast("int"),
        "t_price_rate": F.col("_rate"),
        "t_date_received": F.col("_recv"),
        "t_date_pay": F.col("_pay"),
        "t_kind": kind,
    }).drop("_fixed", "_has_coupon", "_has_recv", "_has_pay", "_recv", "_pay", "_coupon", "_rate", "_dt_price_rate")


def valid_online(raw: DataFrame) -> DataFrame:
    """Typed online log: one row per valid raw row (repeats kept)."""
    typed = type_online(raw).filter(F.col("reason").isNull())
    return typed.select(
        "user_id", "merchant_id", "action",
        *[F.col(f"t_{c}").alias(c) for c in ONLINE_COLUMNS[3:]],
    )


def parse_scoring_offers(raw: DataFrame) -> DataFrame:
    """Offers to score, typed like offline coupon rows (no validity filter)."""
    terms = discount_terms("discount_rate")
    return raw.select(
        "user_id", "merchant_id",
        whole_number("coupon_id").alias("coupon_id"),
        F.col("coupon_id").alias("coupon_text"),
        F.col("date_received").alias("date_text"),
        terms["threshold"].alias("threshold"),
        terms["amount"].alias("amount"),
        terms["price_rate"].alias("price_rate"),
        parse_distance("distance").alias("distance"),
        strict_date(stripped("date_received")).alias("date_received"),
    )
