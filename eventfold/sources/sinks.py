"""Writers: stored tables, delimited predictions, one folder per class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import output_path


def store(df: DataFrame, name: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table under the output folder and read it back.

    ``overwrite`` replaces the whole table on a rerun; ``ignore`` keeps an
    existing one. Reading back cuts the lineage, so later stages start from the
    stored files instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.parquet(path)


def write_delimited(df: DataFrame, name: str, sep: str = ",", header: bool = False,
                    decimals: int | None = None, order: list[str] | None = None) -> str:
    """Delimited text output; doubles optionally fixed to ``decimals`` places."""
    out = df
    if decimals is not None:
        out = out.select(*[
            F.format_number(F.col(f.name), decimals).alias(f.name) if f.dataType.typeName() == "double"
            else F.col(f.name)
            for f in out.schema.fields
        ])
        out = out.select(*[F.regexp_replace(F.col(c), ",", "").alias(c) if dict(df.dtypes)[c] == "double"
                           else F.col(c) for c in out.columns])
    if order:
        out = out.orderBy(*order)
    path = output_path(df.sparkSession, name)
    out.write.mode("overwrite").option("sep", sep).option("header", str(header).lower()).csv(path)
    return path


def write_by_class(df: DataFrame, name: str, label: str) -> str:
    """One folder per label value (``label=v``), so each class reads alone."""
    path = output_path(df.sparkSession, name)
    df.write.mode("overwrite").partitionBy(label).parquet(path)
    return path
