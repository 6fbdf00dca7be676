"""Gather the turns of conversations into one row each, and hand rows on to Arrow in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text that are sent back to Spark in one batch; a longer row travels alone.
BATCH_CHARS = 4 << 20
#: Characters of the fingerprint of one turn.
MARK = 20


def turn_mark(role: Column, text: Column) -> Column:
    """A fingerprint of 120 bits, written in 20 characters, that tells turns apart by role and text."""
    whole = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.base64(F.unhex(F.substring(whole, 1, 30)))


def gather_turns(turns: DataFrame, content: dict[str, Column], ids: DataFrame | None = None,
                 id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of structs with ``turn`` and the ``content`` columns.

    Turns stand in the order of their numbers, those without a number first; turns with the same number are ordered
    by their content, so the order never depends on how rows are stored. Rows without an id belong to no conversation
    and are left out. ``ids`` may name further conversations; those that have no turns get an empty array. A
    conversation is one training example and has to fit into the memory of a task.
    """
    number = F.col(turn_column).alias("turn")
    rows = turns.select(F.col(id_column).alias("_id"), F.struct(number, *[c.alias(n) for n, c in content.items()]).alias("_turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_column).alias("_id")), allowMissingColumns=True)
    return rows.where("_id IS NOT NULL").groupBy(F.col("_id").alias(id_column)).agg(
        F.sort_array(F.collect_list("_turn")).alias("turns"))


def in_batches(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack (characters, row) pairs into record batches that end once they hold ``BATCH_CHARS`` characters."""
    held, size = [], 0
    for chars, row in rows:
        held.append(row)
        size += chars + 100
        if size >= BATCH_CHARS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
