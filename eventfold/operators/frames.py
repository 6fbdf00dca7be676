"""General table operators: column choice, missing markers, unions, recodes and calendar fields.

Each is a single projection, filter or set operation on DataFrames, so it
composes into the callers' plans without extra passes.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def select_features(df: DataFrame, drop=(), regex: str | None = None, numeric_only: bool = False) -> DataFrame:
    """Columns chosen by exclusion list, name pattern and type."""
    keep = []
    for f in df.schema.fields:
        if f.name in drop or (regex and not re.search(regex, f.name)):
            continue
        if numeric_only and not isinstance(f.dataType, NumericType):
            continue
        keep.append(f.name)
    return df.select(*keep)


def sentinels_to_null(df: DataFrame, sentinels=("null", -1), types: dict[str, str] | None = None) -> DataFrame:
    """Marker values, NaN and infinities become NULL, then columns are cast (``try_cast``) as declared."""
    types = types or {}
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        isnum = isinstance(f.dataType, NumericType)
        marks = [s for s in sentinels if isinstance(s, (int, float)) == isnum]
        bad = reduce(lambda a, b: a | b, [c == F.lit(s) for s in marks], F.lit(False))
        if f.dataType.typeName() in ("double", "float"):
            bad = bad | F.isnan(c) | c.isin(math.inf, -math.inf)
        v = F.when(~F.coalesce(bad, F.lit(False)), c)
        out.append((v.try_cast(types[f.name]) if f.name in types else v).alias(f.name))
    return df.select(*out)


def union_tagged(tables: dict[str, DataFrame], tag: str = "split") -> DataFrame:
    """Union by column name, absent columns padded with NULL, each row tagged with its table's name."""
    parts = [t.withColumn(tag, F.lit(name)) for name, t in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def log_transform(df: DataFrame, cols: list[str], base: float | None = None, offset: float = 1.0,
                  inverse: bool = False) -> DataFrame:
    """log(x + offset) in the given base (natural when None), or its inverse."""
    def one(c):
        x = F.col(c)
        if inverse:
            return ((F.exp(x) if base is None else F.pow(F.lit(base), x)) - offset).alias(c)
        return (F.log(x + offset) if base is None else F.log(float(base), x + offset)).alias(c)
    return df.select(*[one(c) if c in cols else F.col(c) for c in df.columns])


def map_values(df: DataFrame, col: str, mapping: dict, default=None, out: str | None = None) -> DataFrame:
    """Recode a column through a small literal mapping; values not in it get ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out or col, F.coalesce(F.try_element_at(m, F.col(col)), F.lit(default)))


def bin_fixed(df: DataFrame, col: str, edges: list[float], out: str = "bin") -> DataFrame:
    """Right-closed bin index over increasing inner edges: (-inf, e1] is 0, (e1, e2] is 1, and so on."""
    x = F.col(col)
    idx = reduce(lambda a, b: a + b, [(x > F.lit(e)).cast("int") for e in edges], F.lit(0))
    return df.withColumn(out, F.when(x.isNotNull(), idx))


def extract_category(df: DataFrame, col: str, pattern: str, aliases: dict | None = None, rare=(), rare_name="Rare",
                     out: str = "category") -> DataFrame:
    """First regex group (or "") with synonyms merged and listed values folded into one rare class."""
    v = F.regexp_extract(F.col(col), pattern, 1)
    for src, dst in (aliases or {}).items():
        v = F.when(v == src, F.lit(dst)).otherwise(v)
    if rare:
        v = F.when(v.isin(*rare), F.lit(rare_name)).otherwise(v)
    return df.withColumn(out, v)


def calendar_features(df: DataFrame, date: str, prefix: str = "") -> DataFrame:
    """Weekday (Monday = 1), day of month, month, weekend flag and one flag per weekday."""
    wd = F.weekday(F.col(date)) + 1
    cols = {f"{prefix}weekday": wd, f"{prefix}day": F.dayofmonth(date), f"{prefix}month": F.month(date),
            f"{prefix}weekend": (wd >= 6).cast("int")}
    cols.update({f"{prefix}weekday_{k}": (wd == k).cast("int") for k in range(1, 8)})
    return df.withColumns(cols)
