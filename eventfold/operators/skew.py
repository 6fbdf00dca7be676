"""Joins that stay even when one key holds a large share of the rows.

Spark splits an oversized join partition by itself only when neither side is an
aggregate on the join key. Rows joined with their own per-key totals are exactly
that case, so the key is salted here instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt to.
SALTS = 16


def salted_join(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner",
                salts: int = SALTS) -> DataFrame:
    """Join ``rows`` with ``per_key``, which has one row per key, with each key's rows dealt to ``salts`` tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The small side is repeated once per salt.
    A key with a NULL in it matches nothing, as in any equi-join. Rows are dealt by the hash of all their
    columns; rows that are equal in every column go to the same task.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(salts)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [*keys, "_salt"], how).drop("_salt")
