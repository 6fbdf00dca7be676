"""Spread rows over numbered shards by jump consistent hashing, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.session import cut_lineage

SHARDS = 24
#: A key takes about ln(shards) jumps; more than this many are looked for only where a key needs them.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards``, from 0.

    The key seeds a stream of random numbers that make it jump to ever higher shards; the last one below
    ``shards`` is its own. The stream doesn't depend on the number of shards, so one more shard only takes the
    keys that jump exactly there: about 1 in ``shards + 1``, and no key moves between the others. A NULL key
    has a stream like any other value.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jumps(limit: int) -> Column:
        def jump(state: Column, turn: Column) -> Column:
            draw = F.shiftrightunsigned(F.xxhash64(key, turn), 33) + 1
            further = F.floor((state["next"] + 1) * (F.lit(float(2**31)) / draw)).cast("long")
            moved = F.struct(state["next"].alias("shard"), further.alias("next"))
            return F.when(state["next"] < shards, moved).otherwise(state)

        start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(limit)), start, jump)

    found = jumps(min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return found["shard"].cast("int")
    return F.when(found["next"] >= shards, found["shard"]).otherwise(jumps(shards)["shard"]).cast("int")


def number_within(rows: DataFrame, group: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in stored order, however large a group is.

    The rows are checkpointed with the input partition they came from. Each (group, partition) is numbered on
    its own and moved up by the counts of the partitions before it, so no task sees a whole group.
    """
    placed = cut_lineage(rows.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_count")).select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_place")) - 1
    numbered = placed.withColumn("_local", local).join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).select(*rows.columns, out)


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every row its shard, its slot within the shard and the shard it would have with one more.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8 for the id), ``text_crc32``, ``law`` (always
    ``key``: id and number of shards alone decide), ``shard``, ``slot`` (from 0, without gaps) and
    ``grown_shard``. A NULL text has no bytes, so its size is 8 and its checksum 0. Rows that repeat an id go to
    the same shard with slots of their own; so do rows without an id. Other columns are ignored.
    """
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    key = F.col(id_column)
    rows = docs.select(
        key.alias(id_column), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"))
    return number_within(rows, "shard", "slot").select(
        id_column, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents dealt to 24 shards."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
