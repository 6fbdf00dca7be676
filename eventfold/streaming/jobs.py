"""Streaming jobs over arriving files of the raw tables.

Each job reads a landing folder of Parquet files as a stream with the
table's declared schema, one or more files per micro-batch in arrival
order, keeps event-time state bounded by a watermark, and writes through an
exactly-once sink. Each returns the sink's current table once every file
available at start has been processed; run again on a folder with more
files, it continues from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import count_if, is_missing
from eventfold.functions.offers import is_timely
from eventfold.plans.behaviour import event_time
from eventfold.plans.driving import SESSION_GAP, STEP_SECONDS
from eventfold.sources.offers import type_offline
from eventfold.sources.tables import schema_of
from eventfold.streaming.sinks import (
    BATCH_COLUMN, batch_folder, latest_rows, run_to_end, sink_path, versioned_sink,
)

# One step beyond the promised lateness: a row exactly as old as the watermark is dropped.
OFFER_LATENESS = "181 days"
BEHAVIOUR_LATENESS = "48 hours 1 second"
AD_LATENESS = "24 hours 1 second"
DRIVING_LATENESS_SECONDS = 3600


def read_arrivals(spark: SparkSession, table: str, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the files in ``landing`` (oldest first) with the declared schema of ``table``.

    A file is often a single row group, which one task reads. With fewer than one file for two cores in a batch, the rows
    are dealt to all cores for the work that follows.
    """
    cores = spark.sparkContext.defaultParallelism
    files = (spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").parquet(landing))
    return files.repartition(cores) if files_per_batch * 2 <= cores else files


def valid_offline_stream(raw: DataFrame) -> DataFrame:
    """Valid typed offline rows of a raw stream (the same rules as batch ingest)."""
    typed = type_offline(raw).filter(F.col("reason").isNull())
    return typed.select("user_id", "merchant_id", F.col("t_coupon_id").alias("coupon_id"),
                        F.col("t_price_rate").alias("price_rate"), F.col("t_date_received").alias("date_received"),
                        F.col("t_date_pay").alias("date_pay"), F.col("t_kind").alias("kind"))


def offer_daily_counts(spark: SparkSession, landing: str, name: str = "offer_daily_stream_counts",
                       files_per_batch: int = 1) -> DataFrame:
    """Per merchant and receipt day: received, used and timely coupon rows, counting rows up to 180 days late.

    Plain purchases have no coupon and are left out before their text is parsed. Distances, which neither the counts
    nor the validity rules use, are not parsed either.
    """
    arrived = read_arrivals(spark, "offline_offers", landing, files_per_batch).filter(~is_missing("coupon_id"))
    coupons = valid_offline_stream(arrived.withColumn("distance", F.lit(None).cast("string"))).withColumn(
        "_et", F.col("date_received").cast("timestamp")).withWatermark("_et", OFFER_LATENESS)
    agg = coupons.groupBy("merchant_id", F.col("_et").alias("_day_ts")).agg(
        F.count(F.lit(1)).alias("received"), count_if(F.col("kind") == "used").alias("used"),
        count_if(is_timely()).alias("timely"))
    out = agg.select("merchant_id", F.to_date("_day_ts").alias("day"), "received", "used", "timely")
    path = sink_path(spark, name)
    run_to_end(out.writeStream.outputMode("update").foreachBatch(versioned_sink(path)), name, spark)
    return latest_rows(spark, path, ["merchant_id", "day"])


def behaviour_hourly_counts(spark: SparkSession, landing: str, name: str = "behaviour_hourly_stream_counts",
                            files_per_batch: int = 1) -> DataFrame:
    """Per item, event hour and action type: rows, counting rows up to 48 hours late."""
    log = read_arrivals(spark, "behaviour_log", landing, files_per_batch).withColumn("_et", event_time()).withWatermark(
        "_et", BEHAVIOUR_LATENESS)
    agg = log.groupBy("item_id", F.window("_et", "1 hour").alias("_w"), "behavior_type").agg(
        F.count(F.lit(1)).alias("n"))
    out = agg.select("item_id", F.col("_w.start").alias("hour"), "behavior_type", "n")
    path = sink_path(spark, name)
    run_to_end(out.writeStream.outputMode("update").foreachBatch(versioned_sink(path)), name, spark)
    return latest_rows(spark, path, ["item_id", "hour", "behavior_type"])


def ad_hourly_conversion(spark: SparkSession, landing: str, name: str = "ad_hourly_stream_conversion",
                         files_per_batch: int = 1) -> DataFrame:
    """Per shop and UTC hour: distinct impressions and trades; copies of an instance within 24 hours count once."""
    ads = read_arrivals(spark, "ad_impressions", landing, files_per_batch).withColumn(
        "_et", F.timestamp_seconds("context_timestamp")).withWatermark("_et", AD_LATENESS)
    unique = ads.dropDuplicatesWithinWatermark(["instance_id"])
    agg = unique.groupBy("shop_id", F.window("_et", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("impressions"), count_if(F.col("is_trade") == 1).alias("trades"))
    out = agg.select("shop_id", F.col("_w.start").alias("window_start"), "impressions", "trades")
    path = sink_path(spark, name)
    run_to_end(out.writeStream.outputMode("update").foreachBatch(versioned_sink(path)), name, spark)
    return latest_rows(spark, path, ["shop_id", "window_start"])


def _sessions(points: DataFrame) -> DataFrame:
    """Sessions of distinct (device, time) points: a gap above the step starts a new one."""
    return points.groupBy("terminal_no", F.session_window(F.timestamp_seconds("time"), SESSION_GAP).alias("_w")).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count(F.lit(1)).alias("points"))


def driving_sessions(spark: SparkSession, landing: str, name: str = "driving_session_stream",
                     files_per_batch: int = 1) -> DataFrame:
    """Driving sessions per device from arriving points; a session is emitted once the watermark closes it.

    The watermark is the latest point time seen minus one hour; points older
    than it when they arrive are dropped, as a watermarked aggregation
    would. Each micro-batch joins its distinct points with the open tail
    (points of sessions a point within the allowed lateness could still
    extend), rebuilds those sessions, emits the ones ending more than one
    gap before the watermark and keeps the rest as the new tail. Every write
    is keyed by batch id, so a replayed batch replaces its own output. The
    returned table is the emitted sessions plus those still open at the end.
    """
    path = sink_path(spark, name)
    closed_path, tail_path, seen_path = f"{path}/closed", f"{path}/tail", f"{path}/seen"
    point_schema = "terminal_no bigint, time bigint"

    def previous(batch_id: int):
        if batch_id == 0:
            return spark.createDataFrame([], point_schema), None
        tail = spark.read.schema(point_schema).parquet(batch_folder(tail_path, batch_id - 1))
        seen = spark.read.parquet(batch_folder(seen_path, batch_id - 1)).first()["seen"]
        return tail, seen

    def step(batch: DataFrame, batch_id: int) -> None:
        tail, seen = previous(batch_id)
        pts = batch.select("terminal_no", "time").distinct()
        if seen is not None:
            pts = pts.filter(F.col("time") >= seen - DRIVING_LATENESS_SECONDS)
        pts = pts.unionByName(tail).distinct().persist()
        newest = pts.agg(F.max("time").alias("m")).first()["m"]
        latest = max(x for x in (seen, newest) if x is not None) if (seen, newest) != (None, None) else None
        spark.createDataFrame([(latest,)], "seen bigint").write.mode("overwrite").parquet(
            batch_folder(seen_path, batch_id))
        if latest is None:
            pts.write.mode("overwrite").parquet(batch_folder(tail_path, batch_id))
            pts.unpersist()
            return
        cut = latest - DRIVING_LATENESS_SECONDS - STEP_SECONDS
        sessions = _sessions(pts).drop("_w")
        sessions.filter(F.col("session_end") < cut).write.mode("overwrite").parquet(batch_folder(closed_path, batch_id))
        still_open = sessions.filter(F.col("session_end") >= cut).select(
            F.col("terminal_no").alias("_d"), "session_start", "session_end")
        keep = pts.join(still_open, (F.col("terminal_no") == F.col("_d"))
                        & F.col("time").between(F.col("session_start"), F.col("session_end")), "left_semi")
        keep.write.mode("overwrite").parquet(batch_folder(tail_path, batch_id))
        pts.unpersist()

    raw = read_arrivals(spark, "driving_points", landing, files_per_batch).select("terminal_no", "time")
    run_to_end(raw.writeStream.foreachBatch(step), name, spark)
    closed = spark.read.parquet(closed_path).drop(BATCH_COLUMN)
    last_batch = spark.read.parquet(seen_path).agg(F.max(BATCH_COLUMN)).first()[0]
    open_now = _sessions(spark.read.schema(point_schema).parquet(batch_folder(tail_path, last_batch))).drop("_w")
    return closed.unionByName(open_now).select("terminal_no", "session_start", "session_end", "points")


#: Micro-batches after which their changes are merged into the stored profile.
MERGE_EVERY = 20


def profile_changes(rows: DataFrame) -> DataFrame:
    """What each row adds to its user's profile: coupon received, used, used within 15 days, plain purchase, day seen."""
    kind = F.col("kind")
    adds = {"received": kind.isin("unused", "used"), "used": kind == "used", "timely": is_timely(), "plain": kind == "plain"}
    return rows.select("user_id", *[does.cast("bigint").alias(c) for c, does in adds.items()],
                       F.greatest("date_received", "date_pay").alias("last_day"))


def merge_profiles(parts: DataFrame) -> DataFrame:
    """One profile per user from several: counts add up, the latest day is the latest of all."""
    counts = ["received", "used", "timely", "plain"]
    return parts.groupBy("user_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts], F.max("last_day").alias("last_day"))


def _profile_of(rows: DataFrame) -> DataFrame:
    """The profile of all rows at once."""
    return merge_profiles(profile_changes(rows))


def offer_profile_upsert(spark: SparkSession, landing: str, name: str = "offer_profile_upsert",
                         files_per_batch: int = 1) -> DataFrame:
    """Keep a per-user coupon profile current by merging each arriving file of offline rows into it.

    A micro-batch writes what its rows change, without grouping them: few users come twice in one file. Every
    ``MERGE_EVERY`` batches the stored profile and the changes since are merged into a new one, so that the cost
    of a batch follows its own size.
    Each write replaces the folder of its batch; with the stream's checkpoint this gives exactly one effect per
    input row however often the job stops and restarts. Late rows are merged when they arrive. Returns the
    current profile.
    """
    path = sink_path(spark, name)
    schema = "user_id bigint, received bigint, used bigint, timely bigint, plain bigint, last_day date"

    def merged(stored: int, last: int) -> DataFrame:
        """The profile stored at batch ``stored`` (-1: none yet) with the changes after it, up to batch ``last``."""
        read = spark.read.schema(schema)
        # Read apart: next to many small files, Spark would give the whole stored profile to one task.
        parts = [read.parquet(batch_folder(f"{path}/profiles", stored))] if stored >= 0 else []
        if last > stored:
            parts.append(read.parquet(*[batch_folder(f"{path}/changes", i) for i in range(stored + 1, last + 1)]))
        return merge_profiles(reduce(DataFrame.unionByName, parts))

    def step(batch: DataFrame, batch_id: int) -> None:
        profile_changes(batch).write.mode("overwrite").parquet(batch_folder(f"{path}/changes", batch_id))
        if (batch_id + 1) % MERGE_EVERY == 0:
            merged(batch_id - MERGE_EVERY, batch_id).write.mode("overwrite").parquet(batch_folder(f"{path}/profiles", batch_id))

    rows = valid_offline_stream(read_arrivals(spark, "offline_offers", landing, files_per_batch))
    run_to_end(rows.writeStream.foreachBatch(step), name, spark)
    last = spark.read.parquet(f"{path}/changes").agg(F.max(BATCH_COLUMN)).first()[0]
    return merged((last + 1) // MERGE_EVERY * MERGE_EVERY - 1, last)
