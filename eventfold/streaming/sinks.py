"""Exactly-once sinks for micro-batch streams, and readers of their current contents.

``versioned_sink`` is a ``foreachBatch`` writer: each micro-batch is written
to its own ``batch=<id>`` folder with overwrite, so a batch replayed after a
restart replaces its own earlier attempt instead of adding to it. Stateful
aggregations in update mode write the new value of every changed key; the
current table is the row of each key from its latest batch, found by a
distributed ``max_by`` (see ``latest_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.session import checkpoint_dir, output_path

BATCH_COLUMN = "batch"


def sink_path(spark: SparkSession, name: str) -> str:
    return output_path(spark, f"streams/{name}")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of a named stream, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/streams/{name}"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def versioned_sink(path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own replaceable folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table of an update-mode sink: for each key, its row from the latest batch.

    Each value is looked up on its own: Spark hashes numbers, but would sort all rows to keep a struct of them.
    """
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    return rows.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in values])


def run_to_end(query_writer, name: str, spark: SparkSession) -> None:
    """Start a stream that processes everything available now, in micro-batches, and wait for it."""
    q = query_writer.option("checkpointLocation", stream_checkpoint(spark, name)).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {q.exception()}")
