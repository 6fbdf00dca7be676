"""DuckDB text fragments for the reference SQL that tests compare the jobs with.

The fragments spell out, in plain SQL over the raw tables, the same parsing
rules the Spark jobs use (missing markers, strict dates, discount terms), so
each query's reference SQL can be read on its own.
"""

from __future__ import annotations


def s(c: str) -> str:
    """Text without leading and trailing white space."""
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {s(c)} IN ('', 'null'))"


def date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({s(c)}, '[0-9]{{8}}') THEN try_strptime({s(c)}, '%Y%m%d')::DATE END)"


def bad_date(c: str) -> str:
    return f"(NOT {missing(c)} AND {date(c)} IS NULL)"


def disc(c: str) -> str:
    return f"regexp_replace(replace({c}, '：', ':'), '^\\s+|\\s+$', '', 'g')"


RATE_RE = "[0-9]+([.][0-9]+)?"
THR_RE = "[0-9]+([.][0-9]+)?:[0-9]+([.][0-9]+)?"


def distance(c: str) -> str:
    v = f"(CASE WHEN regexp_full_match({s(c)}, '[0-9]{{1,2}}') THEN TRY_CAST({s(c)} AS INTEGER) END)"
    return f"(CASE WHEN {v} BETWEEN 0 AND 10 THEN {v} END)"


# Typed discount terms of a raw discount column `discount_rate` (use inside a SELECT *, ... list).
DISCOUNT_TERMS = f"""
    CASE WHEN regexp_full_match({disc('discount_rate')}, '{RATE_RE}') THEN TRY_CAST({disc('discount_rate')} AS DOUBLE) END AS _rate,
    CASE WHEN regexp_full_match({disc('discount_rate')}, '{THR_RE}') THEN TRY_CAST(split_part({disc('discount_rate')}, ':', 1) AS DOUBLE) END AS _x,
    CASE WHEN regexp_full_match({disc('discount_rate')}, '{THR_RE}') THEN TRY_CAST(split_part({disc('discount_rate')}, ':', 2) AS DOUBLE) END AS _y
"""

# Valid rows of offline_offers, typed; one row per valid raw row.
VALID_OFFLINE = f"""
valid_offline AS (
  SELECT user_id, merchant_id, coupon_id, threshold, amount, price_rate, distance, date_received, date_pay, kind
  FROM (
    SELECT *,
      CASE WHEN _rate > 0 AND _rate <= 1 THEN 'rate'
           WHEN _x IS NOT NULL AND _y > 0 AND _y <= _x THEN 'threshold' END AS _dkind,
      CASE WHEN _x IS NOT NULL AND _y > 0 AND _y <= _x AND NOT coalesce(_rate > 0 AND _rate <= 1, false) THEN _x END AS threshold,
      CASE WHEN _x IS NOT NULL AND _y > 0 AND _y <= _x AND NOT coalesce(_rate > 0 AND _rate <= 1, false) THEN _y END AS amount,
      CASE WHEN _rate > 0 AND _rate <= 1 THEN _rate
           WHEN _x IS NOT NULL AND _y > 0 AND _y <= _x THEN 1 - _y / _x END AS price_rate,
      CASE WHEN NOT _has_coupon THEN 'plain' WHEN _has_pay THEN 'used' ELSE 'unused' END AS kind
    FROM (
      SELECT user_id, merchant_id,
        TRY_CAST({s('coupon_id')} AS BIGINT) AS coupon_id,
        NOT {missing('coupon_id')} AS _has_coupon,
        NOT {missing('discount_rate')} AS _has_disc,
        NOT {missing('date_received')} AS _has_recv,
        NOT {missing('date_pay')} AS _has_pay,
        {bad_date('date_received')} OR {bad_date('date_pay')} AS _bad_dates,
        {date('date_received')} AS date_received,
        {date('date_pay')} AS date_pay,
        {distance('distance')} AS distance,
        {DISCOUNT_TERMS}
      FROM offline_offers
    ) r0
  ) r
  WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND NOT _bad_dates
    AND ((_has_coupon AND coupon_id IS NOT NULL AND _has_disc AND _dkind IS NOT NULL AND _has_recv
          AND (NOT _has_pay OR date_pay >= date_received))
      OR (NOT _has_coupon AND NOT _has_disc AND NOT _has_recv AND _has_pay))
)"""

# Valid rows of online_offers, typed.
VALID_ONLINE = f"""
valid_online AS (
  SELECT user_id, merchant_id, action, coupon_id, is_fixed, price_rate, date_received, date_pay,
    CASE WHEN action = 0 THEN 'click' WHEN action = 1 AND is_fixed = 1 THEN 'fixed'
         WHEN action = 1 AND NOT _has_coupon THEN 'plain' WHEN action = 1 THEN 'used'
         ELSE 'received' END AS kind
  FROM (
    SELECT *,
      CASE WHEN is_fixed = 0 AND _rate > 0 AND _rate <= 1 THEN _rate
           WHEN is_fixed = 0 AND _x IS NOT NULL AND _y > 0 AND _y <= _x THEN 1 - _y / _x END AS price_rate
    FROM (
      SELECT user_id, merchant_id, action,
        CASE WHEN {s('coupon_id')} <> 'fixed' THEN TRY_CAST({s('coupon_id')} AS BIGINT) END AS coupon_id,
        CASE WHEN coalesce({s('coupon_id')} = 'fixed', false) OR coalesce({s('discount_rate')} = 'fixed', false)
             THEN 1 ELSE 0 END AS is_fixed,
        NOT {missing('coupon_id')} AS _has_coupon,
        NOT {missing('date_received')} AS _has_recv,
        NOT {missing('date_pay')} AS _has_pay,
        {bad_date('date_received')} OR {bad_date('date_pay')} AS _bad_dates,
        {date('date_received')} AS date_received,
        {date('date_pay')} AS date_pay,
        {DISCOUNT_TERMS}
      FROM online_offers
    ) r0
  ) r
  WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND action IN (0, 1, 2) AND NOT _bad_dates
    AND NOT (_has_coupon AND is_fixed = 0 AND coupon_id IS NULL)
    AND ((action = 0 AND NOT _has_coupon AND _has_pay)
      OR (action = 1 AND _has_pay AND (NOT _has_coupon OR (_has_recv AND date_received <= date_pay)))
      OR (action = 2 AND _has_coupon AND _has_recv AND NOT _has_pay))
)"""

TIMELY = "(kind = 'used' AND date_pay - date_received BETWEEN 0 AND 15)"
