"""Status-log alarms and rack temperature bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coolant.functions.timecols import floor_ts
from coolant.sources.tables import read_table

HOT_RETURN_AIR_C = 27.0
RACK_CRITICAL_C = 27.0
RACK_WARNING_C = 25.0
ALARMS_KEPT = 10
LEVEL_ORDER = {"ERROR": 0, "WARN": 1, "INFO": 2}


def normalize_scenario(c="scenario") -> F.Column:
    """Scenario names: trimmed, lower case, spaces as underscores; NULL stays NULL."""
    return F.regexp_replace(F.lower(F.trim(F.col(c))), " ", "_")


def build_alarm_events(status: DataFrame) -> DataFrame:
    """Alarms from a hall's status evaluations in time order.

    The effective scenario carries forward over NULLs and starts as normal. A change to a
    crisis raises WARN, a change back to normal INFO; hot return air raises ERROR on its own.
    """
    # Copies of an evaluation share its hall, so one partitioning by hall serves both the
    # removal of copies and the time-ordered window: a single shuffle.
    copies = Window.partitionBy("hall_id", "log_id").orderBy("ts")
    once = (status.repartition("hall_id").withColumn("__copy", F.row_number().over(copies))
            .where(F.col("__copy") == 1).drop("__copy"))
    w = Window.partitionBy("hall_id").orderBy("ts", "log_id")
    s = once.withColumn("__s", normalize_scenario())
    s = s.withColumn("scenario_eff", F.coalesce(
        F.last("__s", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.lit("normal")))
    s = s.withColumn("__prev", F.lag("scenario_eff", 1, "normal").over(w))
    changed = F.col("scenario_eff") != F.col("__prev")
    eff = F.col("scenario_eff")
    change_alarm = F.when(changed, F.struct(
        F.when(eff == "normal", "INFO").otherwise("WARN").alias("level"),
        F.when(eff == "normal", F.concat(F.lit("returned to normal from "), F.col("__prev")))
        .otherwise(F.concat(F.lit("crisis scenario "), eff)).alias("message")))
    hot = F.col("max_return_temp_c") > HOT_RETURN_AIR_C
    hot_alarm = F.when(hot, F.struct(
        F.lit("ERROR").alias("level"),
        F.format_string("return air %.2f C above %.0f C", F.col("max_return_temp_c"), F.lit(HOT_RETURN_AIR_C))
        .alias("message")))
    alarms = s.select("log_id", "hall_id", "ts", "scenario_eff",
                      F.explode(F.array_compact(F.array(change_alarm, hot_alarm))).alias("a"))
    return alarms.select("log_id", "hall_id", "ts", "a.level", F.col("scenario_eff").alias("scenario"), "a.message")


def alarm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms derived from each hall's status log."""
    return build_alarm_events(read_table(spark, data_dir, "status_log"))


def level_rank(c="level") -> F.Column:
    expr = None
    for k, v in LEVEL_ORDER.items():
        expr = F.when(F.col(c) == k, v) if expr is None else expr.when(F.col(c) == k, v)
    return expr.otherwise(len(LEVEL_ORDER))


def build_latest_alarms(alarms: DataFrame, k: int = ALARMS_KEPT) -> DataFrame:
    w = Window.partitionBy("hall_id").orderBy(F.col("ts").desc(), F.col("log_id").desc(), level_rank().asc())
    return (alarms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hall_id", "rank", "log_id", "ts", "level"))


def latest_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest alarms of each hall (a top-k report)."""
    return build_latest_alarms(alarm_events(spark, data_dir))


def build_rack_status(racks: DataFrame) -> DataFrame:
    r = racks.where(F.col("inlet_temp_c").isNotNull()).withColumns({
        "rack": F.upper(F.trim("rack_label")), "hour": floor_ts("ts", 3600)})
    latest = r.groupBy("hall_id", "rack", "hour").agg(
        F.max_by("inlet_temp_c", F.struct("ts", "reading_id")).alias("t"))
    t = F.col("t")
    return latest.groupBy("hall_id", "hour").agg(
        F.count("*").alias("racks"),
        F.count_if(t > RACK_CRITICAL_C).alias("critical_racks"),
        F.count_if((t > RACK_WARNING_C) & (t <= RACK_CRITICAL_C)).alias("warning_racks"),
        F.count_if(t <= RACK_WARNING_C).alias("normal_racks"),
        F.max("t").alias("max_inlet_c"))


def rack_temperature_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hall and hour, racks banded normal, warning or critical by inlet temperature."""
    return build_rack_status(read_table(spark, data_dir, "rack_readings"))


# Reference SQL (DuckDB dialect): the ten newest alarms per hall, stated independently.
LATEST_ALARMS_SQL = """
WITH s AS (SELECT DISTINCT log_id, hall_id, ts, replace(lower(trim(scenario)), ' ', '_') AS scen, max_return_temp_c
           FROM status_log),
     e AS (SELECT *, coalesce(last_value(scen IGNORE NULLS) OVER (PARTITION BY hall_id ORDER BY ts, log_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'normal') AS eff FROM s),
     p AS (SELECT *, coalesce(lag(eff) OVER (PARTITION BY hall_id ORDER BY ts, log_id), 'normal') AS prev FROM e),
     a AS (SELECT hall_id, log_id, ts, CASE WHEN eff = 'normal' THEN 'INFO' ELSE 'WARN' END AS level FROM p
           WHERE eff <> prev
           UNION ALL
           SELECT hall_id, log_id, ts, 'ERROR' FROM p WHERE max_return_temp_c > 27)
SELECT hall_id, rank, log_id, ts, level FROM (
  SELECT *, row_number() OVER (PARTITION BY hall_id ORDER BY ts DESC, log_id DESC,
                                CASE WHEN level = 'ERROR' THEN 0 ELSE 1 END)::INT AS rank FROM a)
WHERE rank <= 10
"""

# Reference SQL (DuckDB dialect): racks banded per hall and hour from each rack's latest reading.
RACK_TEMPERATURE_STATUS_SQL = """
WITH r AS (SELECT hall_id, upper(trim(rack_label)) AS rack, date_trunc('hour', ts) AS hour, ts, reading_id, inlet_temp_c
           FROM rack_readings WHERE inlet_temp_c IS NOT NULL),
     l AS (SELECT hall_id, rack, hour, arg_max(inlet_temp_c, (ts, reading_id)) AS t FROM r GROUP BY ALL)
SELECT hall_id, hour, count(*) AS racks, count(*) FILTER (WHERE t > 27) AS critical_racks,
       count(*) FILTER (WHERE t > 25 AND t <= 27) AS warning_racks, count(*) FILTER (WHERE t <= 25) AS normal_racks,
       max(t) AS max_inlet_c
FROM l GROUP BY hall_id, hour
"""
