"""Column expressions for coupon offers: discount terms, outcome kind, timeliness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold.functions.core import all_digits, col, is_missing, stripped

# A coupon counts as used "in time" when paid this many days after receipt or fewer.
HORIZON_DAYS = 15

# Raw discount text: a plain rate "0.x", or "threshold:amount" (spend x, save y).
RATE_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
THRESHOLD_PATTERN = r"^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$"
FULL_WIDTH_COLON = "："


def clean_discount(c) -> Column:
    """Trimmed discount text with a full-width colon read as ':'."""
    return stripped(F.replace(col(c), F.lit(FULL_WIDTH_COLON), F.lit(":")))


def plain_number(s: Column) -> Column:
    """Text matching RATE_PATTERN (digits with at most one inner decimal point), without a regex."""
    dots = F.length(s) - F.length(F.replace(s, F.lit("."), F.lit("")))
    return ((F.length(s) > 0) & (F.translate(s, "0123456789.", "") == "") & (dots <= 1)
            & ~s.startswith(".") & ~s.endswith("."))


def discount_terms(c) -> Column:
    """Struct(kind, threshold, amount, price_rate) parsed from raw discount text.

    kind is 'rate' for 0 < r <= 1, 'threshold' for x:y with 0 < y <= x, else NULL.
    price_rate is r, or 1 - y/x for a threshold offer. The text forms are the
    two patterns above, checked with plain string functions.
    """
    d = clean_discount(c)
    colons = F.length(d) - F.length(F.replace(d, F.lit(":"), F.lit("")))
    xs, ys = F.split_part(d, F.lit(":"), F.lit(1)), F.split_part(d, F.lit(":"), F.lit(2))
    is_pair = (colons == 1) & plain_number(xs) & plain_number(ys)
    rate = F.when((colons == 0) & plain_number(d), d.try_cast("double"))
    x = F.when(is_pair, xs.try_cast("double"))
    y = F.when(is_pair, ys.try_cast("double"))
    rate_ok = rate.isNotNull() & (rate > 0) & (rate <= 1)
    thr_ok = x.isNotNull() & y.isNotNull() & (y > 0) & (y <= x)
    kind = F.when(rate_ok, F.lit("rate")).when(thr_ok, F.lit("threshold"))
    return F.struct(
        kind.alias("kind"),
        F.when(thr_ok, x).alias("threshold"),
        F.when(thr_ok, y).alias("amount"),
        F.when(rate_ok, rate).when(thr_ok, F.lit(1.0) - y / x).alias("price_rate"),
    )


def parse_distance(c) -> Column:
    """Distance as an integer 0-10 (x 500 m); anything else is NULL."""
    s = stripped(col(c))
    v = F.when((F.length(s) <= 2) & all_digits(s), s.try_cast("int"))
    return F.when(~is_missing(c) & (v >= 0) & (v <= 10), v).cast("int")


def days_to_use(received="date_received", paid="date_pay") -> Column:
    return F.datediff(col(paid), col(received))


def is_timely(received="date_received", paid="date_pay", horizon: int = HORIZON_DAYS) -> Column:
    """Paid 0..horizon days after receipt (NULL-safe: false when unpaid)."""
    d = days_to_use(received, paid)
    return F.coalesce(col(received).isNotNull() & col(paid).isNotNull() & (d >= 0) & (d <= horizon), F.lit(False))


def with_discount_terms(df, c: str, prefix: str = "_dt"):
    """``df`` with ``{prefix}_kind``, ``_threshold``, ``_amount`` and ``_price_rate`` parsed from ``c``.

    Same rules as ``discount_terms``, computed in stages: the cleaned text,
    then its parts, then the form checks, then the numbers. Each stage is a
    projection of its own whose results later stages reuse, so every piece
    is evaluated once per row instead of once per field that needs it.
    """
    p = prefix
    df = df.withColumn(f"{p}_d", clean_discount(c))
    d = F.col(f"{p}_d")
    df = df.withColumns({
        f"{p}_colons": F.length(d) - F.length(F.replace(d, F.lit(":"), F.lit(""))),
        f"{p}_xs": F.split_part(d, F.lit(":"), F.lit(1)),
        f"{p}_ys": F.split_part(d, F.lit(":"), F.lit(2)),
    })
    df = df.withColumns({
        f"{p}_is_rate": (F.col(f"{p}_colons") == 0) & plain_number(d),
        f"{p}_is_pair": (F.col(f"{p}_colons") == 1) & plain_number(F.col(f"{p}_xs")) & plain_number(F.col(f"{p}_ys")),
    })
    df = df.withColumns({
        f"{p}_r": F.when(F.col(f"{p}_is_rate"), d.try_cast("double")),
        f"{p}_x": F.when(F.col(f"{p}_is_pair"), F.col(f"{p}_xs").try_cast("double")),
        f"{p}_y": F.when(F.col(f"{p}_is_pair"), F.col(f"{p}_ys").try_cast("double")),
    })
    r, x, y = F.col(f"{p}_r"), F.col(f"{p}_x"), F.col(f"{p}_y")
    df = df.withColumns({
        f"{p}_rate_ok": F.coalesce(r.isNotNull() & (r > 0) & (r <= 1), F.lit(False)),
        f"{p}_thr_ok": F.coalesce(x.isNotNull() & y.isNotNull() & (y > 0) & (y <= x), F.lit(False)),
    })
    rate_ok, thr_ok = F.col(f"{p}_rate_ok"), F.col(f"{p}_thr_ok")
    df = df.withColumns({
        f"{p}_kind": F.when(rate_ok, F.lit("rate")).when(thr_ok, F.lit("threshold")),
        f"{p}_threshold": F.when(thr_ok, x),
        f"{p}_amount": F.when(thr_ok, y),
        f"{p}_price_rate": F.when(rate_ok, r).when(thr_ok, F.lit(1.0) - y / x),
    })
    helpers = ["d", "colons", "xs", "ys", "is_rate", "is_pair", "r", "x", "y", "rate_ok", "thr_ok"]
    return df.drop(*[f"{p}_{h}" for h in helpers])
