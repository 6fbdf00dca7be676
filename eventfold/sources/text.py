"""Readers of delimited text with declared names, types, null marker and date layout."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, names: list[str], types: dict[str, str], sep: str = ",",
                   header: bool = False, null_value: str = "null", date_format: str = "yyyyMMdd",
                   columns: list[str] | None = None) -> DataFrame:
    """Delimited text as typed columns; a field that cannot be typed becomes NULL instead of failing.

    Every field is read as text under its declared name (the file needs no
    header, and a header line is skipped when ``header`` is set), the null
    marker becomes NULL, and the kept ``columns`` are typed with ``try_cast``
    or, for ``date`` columns, parsed with ``date_format``. Files are in UTF-8; see ``read_encoded`` for others.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    raw = (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
           .option("nullValue", null_value).option("mode", "PERMISSIVE").csv(path))
    return raw.select(*[_typed(F.col(c), types.get(c, "string"), date_format).alias(c) for c in columns or names])


def _typed(text: Column, type_name: str, date_format: str) -> Column:
    return F.try_to_date(text, date_format) if type_name == "date" else text.try_cast(type_name)


def read_encoded(spark: SparkSession, path: str, headings: dict[str, str], types: dict[str, str], encoding: str = "gbk",
                 sep: str = ",", date_format: str = "d/M/yyyy") -> DataFrame:
    """Delimited text in another character set, with a heading line in every file, as typed columns.

    ``headings`` gives the column name for each heading that is wanted; the files may hold more columns, but all in
    the same order. Fields may be quoted and then hold separators and doubled quotes, but not line breaks. Empty fields
    and those that can't be typed become NULL. Spark hands over the bytes of each line, and they are decoded in
    batches on the executors; any ASCII-based character set will do in which no character contains a line-feed byte, such
    as GBK, Big5 or Shift-JIS. Bytes that mean nothing in it become the replacement character.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line.decode(encoding, "replace") for line in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["line"])

    lines = spark.read.text(path).select(F.col("value").cast("binary")).mapInArrow(decode, "line string")
    first = lines.first()
    if first is None:
        return spark.createDataFrame([], ", ".join(f"`{n}` {types.get(n, 'string')}" for n in headings.values()))
    options = {"sep": sep, "escape": '"', "mode": "PERMISSIVE"}
    width = first["line"].count(sep) + 1
    titles = spark.createDataFrame([first]).select(F.from_csv("line", ", ".join(f"c{i} string" for i in range(width)), options)).first()[0]
    places = {title: i for i, title in enumerate(titles)}
    fields = lines.where(F.col("line") != first["line"]).select(
        F.from_csv("line", ", ".join(f"c{i} string" for i in range(width)), options).alias("f"))
    return fields.select(*[_typed(F.nullif(F.col(f"f.c{places[title]}"), F.lit("")), types.get(name, "string"), date_format).alias(name)
                           for title, name in headings.items()])
