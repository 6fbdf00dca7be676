"""Session helpers: building a session, and where jobs write and checkpoint.

Jobs never invent machine-local folders. Written tables go under
``spark.eventfold.output.dir`` when it is set, else under the session's
``spark.sql.warehouse.dir`` (shared storage on a cluster). Lineage is cut with
``DataFrame.checkpoint()`` into ``spark.checkpoint.dir``; when a session has
no such setting the warehouse is used for it as well.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.eventfold.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("eventfold")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (value or _warehouse(spark)).rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set on the context."""
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not value:
        value = f"{_warehouse(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location for a named streaming query."""
    return f"{checkpoint_dir(spark)}/streams/{name}"


def cut_lineage(df):
    """Reliable checkpoint of a DataFrame (never a local checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
