"""Column expressions shared by the jobs: missing markers, dates, keyed hashes, ratios.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the raw offer logs.
MISSING_TEXT = ("", "null")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from raw text: the characters of the regular-expression class \s.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stripped(c) -> Column:
    """Text with leading and trailing white space removed (a plain trim, no regular expression)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def is_missing(c) -> Column:
    """SQL NULL, empty, all-white-space or the text ``null``."""
    s = stripped(c)
    return col(c).isNull() | s.isin(*MISSING_TEXT)


def whole_number(c) -> Column:
    """Text as a whole number, else NULL. Missing markers are not cast: a failing cast costs far more than the check."""
    s = stripped(c)
    return F.when(~s.isin(*MISSING_TEXT), s.try_cast("bigint"))


def all_digits(s: Column) -> Column:
    """Non-empty text made only of the digits 0-9 (no regular expression)."""
    return (F.length(s) > 0) & (F.translate(s, "0123456789", "") == "")


def strict_date(c) -> Column:
    """A real calendar day written as 8 digits yyyyMMdd, else NULL.

    The digits are put into the form that a cast to date reads, so each row is checked and parsed once, without a
    date-format parser.
    """
    s = col(c)
    ok = (F.length(s) == 8) & all_digits(s) & (s >= "0001")
    dashed = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return F.when(ok, dashed.try_cast("date"))


def keyed_hash_int(*parts) -> Column:
    """First eight hex digits of md5('7:' || parts joined by ':') as an integer.

    The value depends only on the key, never on partitioning, so splits,
    folds and samples built on it are reproducible.
    """
    pieces = [F.lit("7")]
    for p in parts:
        pieces.append(col(p).cast("string"))
    key = F.concat_ws(":", *pieces)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def keyed_unit(*parts) -> Column:
    """keyed_hash_int scaled into [0, 1)."""
    return keyed_hash_int(*parts) / F.lit(4294967296.0)


def safe_ratio(num, den, on_zero=None) -> Column:
    """num / den, with ``on_zero`` (NULL by default) when den is 0 or NULL."""
    n, d = col(num), col(den)
    value = n.cast("double") / d.cast("double")
    fallback = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(value)


def unmask(c) -> Column:
    """Money masked as log5(x + 1) back to x."""
    return F.pow(F.lit(5.0), col(c)) - F.lit(1.0)


def mask(c) -> Column:
    """log5(x + 1)."""
    return F.log(5.0, col(c) + F.lit(1.0))


def count_if(cond) -> Column:
    """Rows where ``cond`` holds; 0 for none (a NULL condition does not count)."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")


def local_fields(epoch_seconds, offset_hours: int) -> dict[str, Column]:
    """Calendar fields of epoch seconds at a fixed UTC offset, independent of the session zone.

    Returns ``day`` (date), ``hour`` (0-23), ``weekday`` (Sunday = 0) and
    ``text`` ('yyyy-MM-dd HH:mm:ss').
    """
    local = col(epoch_seconds).cast("bigint") + F.lit(offset_hours * 3600)
    day = F.date_from_unix_date(F.floor(local / 86400).cast("int"))
    sec = F.pmod(local, F.lit(86400))
    hour = (sec / 3600).cast("int")
    minute = (F.pmod(sec, F.lit(3600)) / 60).cast("int")
    second = F.pmod(sec, F.lit(60)).cast("int")
    text = F.format_string("%s %02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"), hour, minute, second)
    return {"day": day, "hour": hour, "weekday": F.dayofweek(day) - 1, "text": text}
