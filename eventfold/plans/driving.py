"""Driving jobs: per-device sensor statistics, sessions, risk sums, scaling and missing-value reports.

Points are about 60 s apart per device. Sessions are built with
``session_window`` (a built-in, sort-based session merge), so the same
definition serves batch jobs and the streaming job. A gap above 60 s starts
a new session. ``session_window`` merges a point lying exactly one gap after
the previous one, so its gap is the step itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.functions.core import count_if, keyed_unit, local_fields
from eventfold.sources.tables import read_table

STEP_SECONDS = 60
SESSION_GAP = f"{STEP_SECONDS} seconds"
LOCAL_OFFSET_HOURS = 8
CALL_STATES = (0, 1, 2, 3, 4)
HUNG_UP = 4
UNKNOWN_CALL = 0
UNKNOWN_CALL_FACTOR = 0.02


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driving_points")


def present(c: str) -> Column:
    """Speed and direction use -1 for a missing reading."""
    return F.when(F.col(c) != -1, F.col(c))


def sensor_profile_of(pts: DataFrame) -> DataFrame:
    """Per device over distinct rows: speed and height statistics, hours seen, call-state shares."""
    rows = pts.dropDuplicates()
    hour = local_fields("time", LOCAL_OFFSET_HOURS)["hour"]
    speed = present("speed")
    agg = rows.groupBy("terminal_no").agg(
        F.max(speed).alias("speed_max"), F.avg(speed).alias("speed_mean"), F.var_samp(speed).alias("speed_var"),
        F.max("height").alias("height_max"), F.avg("height").alias("height_mean"),
        F.var_samp("height").alias("height_var"),
        F.max(hour.between(7, 9).cast("int")).alias("morning"),
        F.max(hour.between(17, 19).cast("int")).alias("evening"),
        F.max(hour.between(0, 6).cast("int")).alias("night"),
        F.count(F.lit(1)).alias("_n"),
        *[count_if(F.col("callstate") == k).alias(f"_c{k}") for k in CALL_STATES],
    )
    return agg.select(
        "terminal_no", "speed_max", "speed_mean", "speed_var", "height_max", "height_mean", "height_var",
        (F.col("speed_mean") * F.col("height_mean")).alias("sp_he"), "morning", "evening", "night",
        *[(F.col(f"_c{k}") / F.col("_n")).alias(f"share_{k}") for k in CALL_STATES])


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: speed and height statistics, time-of-day presence and call-state shares."""
    return sensor_profile_of(points(spark, data_dir))


SENSOR_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM driving_points),
r AS (SELECT *, CASE WHEN speed <> -1 THEN speed END AS sp, hour(to_timestamp(time + 8 * 3600) AT TIME ZONE 'UTC') AS h
      FROM d)
SELECT terminal_no, max(sp) AS speed_max, avg(sp) AS speed_mean, var_samp(sp) AS speed_var, max(height) AS height_max,
  avg(height) AS height_mean, var_samp(height) AS height_var, avg(sp) * avg(height) AS sp_he,
  max(CASE WHEN h BETWEEN 7 AND 9 THEN 1 ELSE 0 END) AS morning, max(CASE WHEN h BETWEEN 17 AND 19 THEN 1 ELSE 0 END) AS evening,
  max(CASE WHEN h BETWEEN 0 AND 6 THEN 1 ELSE 0 END) AS night,
""" + ",\n".join(f"  count(*) FILTER (WHERE callstate = {k}) / count(*) AS share_{k}" for k in CALL_STATES) + """
FROM r GROUP BY terminal_no
"""


def sessions_of(pts: DataFrame) -> DataFrame:
    """One row per device session: first and last point time and the distinct times in it.

    Sessions are first built inside (device, day) buckets with
    ``session_window``, so a device with a large share of all points is
    merged in many tasks. Bucket sessions are then stitched: ordered per
    device (a table of sessions, far smaller than the points), a session
    joins the previous one when it starts at most one step after the
    previous one ends.
    """
    times = pts.select("terminal_no", "time").distinct().withColumns({
        "_ts": F.timestamp_seconds("time"), "_day": F.floor(F.col("time") / 86400)})
    parts = times.groupBy("terminal_no", "_day", F.session_window("_ts", SESSION_GAP).alias("_w")).agg(
        F.min("time").alias("_start"), F.max("time").alias("_end"), F.count(F.lit(1)).alias("_points"))
    w = Window.partitionBy("terminal_no").orderBy("_start")
    breaks = F.when(F.col("_start") - F.lag("_end").over(w) <= STEP_SECONDS, 0).otherwise(1)
    parts = parts.withColumn("_sid", F.sum(breaks).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("terminal_no", "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_points").alias("points")).drop("_sid")


def longest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: number of sessions and the longest one in seconds (a gap above 60 s splits)."""
    s = sessions_of(points(spark, data_dir))
    return s.groupBy("terminal_no").agg(
        F.count(F.lit(1)).alias("sessions"), F.max(F.col("session_end") - F.col("session_start")).alias("longest"))


LONGEST_SESSION_SQL = """
WITH t AS (SELECT DISTINCT terminal_no, time FROM driving_points),
g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY terminal_no ORDER BY time) <= 60 THEN 0 ELSE 1 END AS b FROM t),
s AS (SELECT *, sum(b) OVER (PARTITION BY terminal_no ORDER BY time) AS sid FROM g),
d AS (SELECT terminal_no, sid, max(time) - min(time) AS dur FROM s GROUP BY ALL)
SELECT terminal_no, count(*) AS sessions, max(dur) AS longest FROM d GROUP BY terminal_no
"""


def forward_fill_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and time: the speed reading, or the latest earlier present reading.

    The fill runs inside (device, day) buckets, so a device with a large
    share of all points is ordered in many tasks instead of one. Each
    bucket's last present reading goes to a small per-(device, day) table;
    a running ``last`` over that table (bounded by the days per device)
    gives the value carried into the bucket from earlier days.
    """
    per_time = points(spark, data_dir).groupBy("terminal_no", "time").agg(F.max(present("speed")).alias("_r"))
    per_time = per_time.withColumn("_day", F.floor(F.col("time") / 86400))
    inside = Window.partitionBy("terminal_no", "_day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    filled = per_time.withColumn("_f", F.last("_r", ignorenulls=True).over(inside))
    last_of_day = per_time.groupBy("terminal_no", "_day").agg(F.max_by("_r", F.when(F.col("_r").isNotNull(), F.col("time")))
                                                          .alias("_day_last"))
    before = Window.partitionBy("terminal_no").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_day.withColumn("_carry", F.last("_day_last", ignorenulls=True).over(before)).select(
        "terminal_no", "_day", "_carry")
    return filled.join(carry, ["terminal_no", "_day"]).select(
        "terminal_no", "time", F.coalesce("_f", "_carry").alias("speed_f"))


FORWARD_FILL_SENSOR_SQL = """
WITH r AS (SELECT terminal_no, time, max(CASE WHEN speed <> -1 THEN speed END) AS r FROM driving_points GROUP BY ALL)
SELECT terminal_no, time, last(r IGNORE NULLS) OVER (PARTITION BY terminal_no ORDER BY time
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS speed_f FROM r
"""


def session_risk_of(pts: DataFrame) -> DataFrame:
    """Per device: phone, turning and slope risk summed over sessions.

    Each distinct (device, time) keeps its first reading (smallest trip,
    then smallest values). Within a session
    (gap above 60 s splits), v0 and d0 are the speed and direction at the
    session's first point.
      * phone: every point with v0 > 0 and call state not hung up adds
        e^(v0/10), scaled by 0.02 when the call state is unknown;
      * turning: every 60 s step with v0 != 0 and v > 0 adds
        (v/10)^(angle(d, d0)/90), angle being the smaller way round;
      * slope: every 60 s step adds (|v - v0|/10)^(|h - h_prev|/100).
    Missing speed or direction (-1) contributes nothing.
    """
    one = pts.groupBy("terminal_no", "time").agg(
        F.min(F.struct("trip_id", "speed", "direction", "height", "callstate")).alias("_p"))
    one = one.select("terminal_no", "time", "_p.*").withColumn("_day", F.floor(F.col("time") / 86400))
    # Ordered work happens inside (device, day) buckets; what crosses a bucket edge (the previous
    # point, the start of a session still running) comes from a per-(device, day) table.
    wd = Window.partitionBy("terminal_no", "_day").orderBy("time")
    one = one.withColumns({"_prev_t": F.lag("time").over(wd), "_prev_h": F.lag("height").over(wd)})
    edges = one.groupBy("terminal_no", "_day").agg(
        F.max_by(F.struct(F.col("time").alias("t"), F.col("height").alias("h")), "time").alias("_last"))
    by_day = Window.partitionBy("terminal_no").orderBy("_day")
    edges = edges.withColumn("_before", F.lag("_last").over(by_day))
    one = one.join(edges.select("terminal_no", "_day", "_before"), ["terminal_no", "_day"])
    one = one.withColumns({
        "_prev_t": F.coalesce("_prev_t", F.col("_before.t")), "_prev_h": F.coalesce("_prev_h", F.col("_before.h"))})
    one = one.withColumn("_gap", F.col("time") - F.col("_prev_t"))
    starts = F.when(F.col("_gap").isNull() | (F.col("_gap") > STEP_SECONDS), F.col("time"))
    one = one.withColumn("_start_in", F.last(starts, ignorenulls=True).over(
        wd.rowsBetween(Window.unboundedPreceding, 0)))
    last_start = one.groupBy("terminal_no", "_day").agg(F.max(starts).alias("_day_start"))
    carried = last_start.withColumn("_carry", F.last("_day_start", ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))).select("terminal_no", "_day", "_carry")
    one = one.join(carried, ["terminal_no", "_day"]).withColumn("_start", F.coalesce("_start_in", "_carry"))
    firsts = one.select("terminal_no", F.col("time").alias("_start"), present("speed").alias("_v0"),
                        present("direction").alias("_d0"))
    one = one.join(firsts, ["terminal_no", "_start"]).withColumn("_h_prev", F.col("_prev_h"))
    v, d, v0, d0 = present("speed"), present("direction"), F.col("_v0"), F.col("_d0")
    phone = F.when((v0 > 0) & (F.col("callstate") != HUNG_UP),
                   F.exp(v0 / 10) * F.when(F.col("callstate") == UNKNOWN_CALL, UNKNOWN_CALL_FACTOR).otherwise(1.0))
    step = F.col("_gap") == STEP_SECONDS
    angle = F.least(F.abs(d - d0), F.abs(F.lit(360.0) + d0 - d))
    turn = F.when(step & (v0 != 0) & (v > 0), F.pow(v / 10, angle / 90))
    slope = F.when(step, F.pow(F.abs(v - v0) / 10, F.abs(F.col("height") - F.col("_h_prev")) / 100))
    return one.groupBy("terminal_no").agg(
        F.coalesce(F.sum(phone), F.lit(0.0)).alias("phone_risk"),
        F.coalesce(F.sum(turn), F.lit(0.0)).alias("turn_risk"),
        F.coalesce(F.sum(slope), F.lit(0.0)).alias("slope_risk"))


def session_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: phone, turning and slope risk relative to each session's starting speed and direction."""
    return session_risk_of(points(spark, data_dir))


def scale_minmax_of(df: DataFrame, cols: list[str], smooth: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Fit min and max of ``cols`` once and apply (x - min + s)/(max - min + s); returns (scaled, fitted).

    A column whose span is zero (constant, no smoothing) becomes 0.
    """
    fitted = df.agg(*[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols])
    def scaled_col(c):
        span = F.col(f"_max_{c}") - F.col(f"_min_{c}") + smooth
        # A constant column (zero span without smoothing) scales to 0 rather than dividing by zero.
        return F.when(span == 0, F.when(F.col(c).isNotNull(), F.lit(0.0))).otherwise(
            (F.col(c) - F.col(f"_min_{c}") + smooth) / span).alias(c)

    scaled = df.crossJoin(F.broadcast(fitted)).select(*[c for c in df.columns if c not in cols],
                                                      *[scaled_col(c) for c in cols])
    return scaled, fitted


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and height scaled by min and max fitted over all points, with smoothing 1."""
    p = points(spark, data_dir).select("terminal_no", "time", present("speed").alias("speed_s"),
                                       F.col("height").alias("height_s"))
    scaled, _ = scale_minmax_of(p, ["speed_s", "height_s"], smooth=1.0)
    return scaled.select("terminal_no", "time", "speed_s", "height_s")


SCALE_MINMAX_SQL = """
WITH p AS (SELECT terminal_no, time, CASE WHEN speed <> -1 THEN speed END AS sp, height FROM driving_points),
s AS (SELECT min(sp) AS a, max(sp) AS b, min(height) AS c, max(height) AS d FROM p)
SELECT terminal_no, time, (sp - a + 1) / (b - a + 1) AS speed_s, (height - c + 1) / (d - c + 1) AS height_s FROM p, s
"""


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores fitted on labelled devices: height by sample sd, speed by population sd."""
    p = points(spark, data_dir).withColumn("_sp", present("speed"))
    fit = p.filter(F.col("y").isNotNull()).agg(
        F.avg("height").alias("_hm"), F.stddev_samp("height").alias("_hs"),
        F.avg("_sp").alias("_sm"), F.stddev_pop("_sp").alias("_ss"))

    def z(c, m, s):
        return F.when(F.col(s) != 0, (F.col(c) - F.col(m)) / F.col(s))

    return p.crossJoin(F.broadcast(fit)).select(
        "terminal_no", "time", z("height", "_hm", "_hs").alias("height_z"), z("_sp", "_sm", "_ss").alias("speed_z"))


SCALE_STANDARD_SQL = """
WITH p AS (SELECT *, CASE WHEN speed <> -1 THEN speed END AS sp FROM driving_points),
f AS (SELECT avg(height) AS hm, stddev_samp(height) AS hs, avg(sp) AS sm, stddev_pop(sp) AS ss FROM p WHERE y IS NOT NULL)
SELECT terminal_no, time, CASE WHEN hs <> 0 THEN (height - hm) / hs END AS height_z,
  CASE WHEN ss <> 0 THEN (sp - sm) / ss END AS speed_z FROM p, f
"""

POINT_COLUMNS = ("terminal_no", "time", "trip_id", "longitude", "latitude", "direction", "height", "speed", "callstate",
                 "y")
MINUS_ONE_MISSING = ("speed", "direction")


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage of each point column, for train, test and all rows."""
    p = points(spark, data_dir)
    split = F.when(F.col("y").isNotNull(), F.lit("train")).otherwise(F.lit("test"))

    def miss(c):
        m = F.col(c).isNull()
        return m | (F.col(c) == -1) if c in MINUS_ONE_MISSING else m

    per = p.select(F.explode(F.array(split, F.lit("all"))).alias("split"), *[miss(c).alias(c) for c in POINT_COLUMNS])
    agg = per.groupBy("split").agg(F.count(F.lit(1)).alias("_rows"), *[count_if(F.col(c)).alias(c) for c in POINT_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in POINT_COLUMNS)
    long = agg.select("split", "_rows", F.expr(f"stack({len(POINT_COLUMNS)}, {stack}) AS (column, missing)"))
    return long.select("split", "column", F.col("missing").cast("bigint"),
                       (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("pct"))


def _missing_sql() -> str:
    parts = []
    for split, cond in (("train", "y IS NOT NULL"), ("test", "y IS NULL"), ("all", "true")):
        for c in POINT_COLUMNS:
            m = f"({c} IS NULL OR {c} = -1)" if c in MINUS_ONE_MISSING else f"{c} IS NULL"
            parts.append(f"SELECT '{split}' AS split, '{c}' AS column, count(*) FILTER (WHERE {m}) AS missing, "
                         f"100.0 * count(*) FILTER (WHERE {m}) / count(*) AS pct FROM driving_points WHERE {cond} "
                         f"HAVING count(*) > 0")
    return "\nUNION ALL\n".join(parts)


MISSING_REPORT_SQL = _missing_sql()


def break_zero_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero claim scores become distinct values below the smallest positive one, from a keyed hash."""
    dev = points(spark, data_dir).filter(F.col("y").isNotNull()).groupBy("terminal_no").agg(F.max("y").alias("s"))
    m = dev.agg(F.min(F.when(F.col("s") > 0, F.col("s"))).alias("_m"))
    u = keyed_unit("terminal_no")
    return dev.crossJoin(F.broadcast(m)).select(
        "terminal_no", "s",
        F.when(F.col("s") > 0, F.col("s")).when(F.col("_m").isNull(), u).otherwise(F.col("_m") * u).alias("out"))


BREAK_ZERO_TIES_SQL = """
WITH d AS (SELECT terminal_no, max(y) AS s FROM driving_points WHERE y IS NOT NULL GROUP BY terminal_no),
m AS (SELECT min(s) FILTER (WHERE s > 0) AS m FROM d)
SELECT terminal_no, s, CASE WHEN s > 0 THEN s
  WHEN m IS NULL THEN ('0x' || substr(md5('7:' || terminal_no), 1, 8))::BIGINT / 4294967296.0
  ELSE m * ('0x' || substr(md5('7:' || terminal_no), 1, 8))::BIGINT / 4294967296.0 END AS out
FROM d, m
"""


def driver_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device of min-max scaled risk features: sensor profile, sessions and session risk.

    The claim value ``y`` is carried unscaled as the learning target.
    """
    pts = points(spark, data_dir)
    prof = sensor_profile_of(pts)
    sess = sessions_of(pts).groupBy("terminal_no").agg(
        F.count(F.lit(1)).alias("sessions"), F.max(F.col("session_end") - F.col("session_start")).alias("longest"))
    risk = session_risk_of(pts)
    target = pts.groupBy("terminal_no").agg(F.max("y").alias("y"))
    j = prof.join(sess, "terminal_no", "left").join(risk, "terminal_no", "left").join(target, "terminal_no", "left")
    features = [c for c in j.columns if c not in ("terminal_no", "y")]
    j = j.select("terminal_no", "y", *[F.col(c).cast("double").alias(c) for c in features])
    scaled, _ = scale_minmax_of(j, features)
    return scaled.select("terminal_no", *features, "y")
