"""Weather jobs: landed observations to a clean hourly table, 5-minute grids and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coolant.functions.control import forecast_cooling_mode as forecast_mode_rule
from coolant.functions.timecols import is_whole_hour
from coolant.operators.grid import resample_forward as resample_forward_op
from coolant.operators.grid import resample_linear
from coolant.operators.series import fill_forward_backward, interpolate_linear, past
from coolant.session import job_dir
from coolant.sources import sinks
from coolant.sources.tables import read_table
from coolant.sources.weather import (WEATHER_MEASURES, forecast_records, landing_items,
                                     landing_quarantine)

TEMP_MIN_C = -30.0
TEMP_MAX_C = 50.0
FIVE_MINUTES = 300
# Defaults for weather that was never observed: 20 C, 50 %, 0 m/s.
WEATHER_DEFAULTS = {"outdoor_temp_c": 20.0, "outdoor_humidity": 50.0, "outdoor_wind_speed": 0.0}


def build_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed hourly items: usable landings, latest fetch per station-month, one per time."""
    return landing_items(read_table(spark, data_dir, "weather_landing"))


def build_clean_hourly(items: DataFrame) -> DataFrame:
    """Clean hourly weather per station and calendar month, in row order.

    Short gaps (up to 3 rows) of temperature and humidity are interpolated, missing wind is
    0, remaining gaps take the previous (else next) value, out-of-range temperatures are
    blanked and interpolated again without limit, humidity is clipped to [0, 100] and wind
    floored at 0.
    """
    keys = ["station_code", "__month"]
    order = ["timestamp"]
    df = items.withColumn("__month", F.trunc(F.to_date("timestamp"), "month"))
    df = interpolate_linear(df, keys, order, ["outdoor_temp_c", "outdoor_humidity"], limit=3)
    df = df.withColumn("outdoor_wind_speed", F.coalesce("outdoor_wind_speed", F.lit(0.0)))
    df = fill_forward_backward(df, keys, order, WEATHER_MEASURES)
    t = F.col("outdoor_temp_c")
    df = df.withColumn("outdoor_temp_c", F.when(t.between(TEMP_MIN_C, TEMP_MAX_C), t))
    df = interpolate_linear(df, keys, order, ["outdoor_temp_c"], limit=None)
    h = F.col("outdoor_humidity")
    df = df.withColumns({
        "outdoor_humidity": F.least(F.lit(100.0), F.greatest(F.lit(0.0), h)),
        "outdoor_wind_speed": F.greatest(F.lit(0.0), F.col("outdoor_wind_speed")),
    })
    return df.select("station_code", "timestamp", *WEATHER_MEASURES)


def build_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_hourly(build_raw_items(spark, data_dir))


def weather_hourly_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean hourly weather per station, written partitioned by station and month.

    Partitions are replaced per station and month, so a later fetch of a month replaces the
    earlier one. Failed or unparsable landings go to a quarantine table with the reason, and counts
    of missing values before and after cleaning to ``<output>/null_counts``.
    Returns the written table read back.
    """
    out = output_dir or job_dir(spark, data_dir, "weather_hourly")
    landings = read_table(spark, data_dir, "weather_landing")
    clean = build_clean_hourly(landing_items(landings))
    staged = clean.withColumn("month", F.date_format("timestamp", "yyyyMM"))
    sinks.replace_partitions(staged, f"{out}/hourly", ["station_code", "month"])
    sinks.write_table(landing_quarantine(landings), f"{out}/quarantine")
    back = sinks.read_back(spark, f"{out}/hourly")
    sinks.write_table(_null_counts(landing_items(landings), "raw").unionByName(_null_counts(back, "clean")), f"{out}/null_counts")
    return back.select("station_code", "timestamp", *WEATHER_MEASURES)


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings that could not be used, with the reason."""
    return landing_quarantine(read_table(spark, data_dir, "weather_landing"))


def range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw temperatures outside the plausible range [-30, 50] C, before any filling."""
    items = build_raw_items(spark, data_dir)
    t = F.col("outdoor_temp_c")
    return items.where(t.isNotNull() & ~t.between(TEMP_MIN_C, TEMP_MAX_C)).select(
        "station_code", "timestamp", "outdoor_temp_c")


def clip_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items with humidity clipped to [0, 100] and wind floored at 0 (missing wind 0)."""
    items = build_raw_items(spark, data_dir)
    h = F.col("outdoor_humidity")
    return items.select(
        "station_code", "timestamp", "outdoor_temp_c",
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), h)).alias("outdoor_humidity"),
        F.greatest(F.lit(0.0), F.coalesce("outdoor_wind_speed", F.lit(0.0))).alias("outdoor_wind_speed"))


def _null_counts(df: DataFrame, stage: str) -> DataFrame:
    aggs = []
    for c in WEATHER_MEASURES:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count(c).alias(f"{c}__present")]
    wide = df.groupBy("station_code").agg(*aggs)
    stacked = wide.select("station_code", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__present").alias("present")) for c in WEATHER_MEASURES])).alias("s"))
    return stacked.select("station_code", F.lit(stage).alias("stage"), "s.column_name", "s.nulls", "s.present")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present counts per station and weather column, before and after cleaning."""
    items = build_raw_items(spark, data_dir)
    return _null_counts(items, "raw").unionByName(_null_counts(build_clean_hourly(items), "clean"))


def build_degree_days(hourly: DataFrame) -> DataFrame:
    day = Window.partitionBy("station_code", F.to_date("timestamp"))
    mean_t = F.avg("outdoor_temp_c").over(day)
    return hourly.select("station_code", "timestamp", "outdoor_temp_c",
                         F.when(mean_t.isNotNull(), F.greatest(mean_t - 18.0, F.lit(0.0))).alias("cooling_degree_days"))


def cooling_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling degree days from the station's daily mean temperature, on every hourly row."""
    return build_degree_days(build_weather_hourly(spark, data_dir))


def build_resample_5min(hourly: DataFrame) -> DataFrame:
    on_hour = hourly.where(is_whole_hour("timestamp"))
    return resample_linear(on_hour, ["station_code"], "timestamp", WEATHER_MEASURES, FIVE_MINUTES)


def weather_resample_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly weather upsampled to 5 minutes by linear interpolation in time."""
    return build_resample_5min(build_weather_hourly(spark, data_dir))


def resample_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly weather forward-filled onto a 5-minute grid."""
    hourly = build_weather_hourly(spark, data_dir)
    return resample_forward_op(hourly, ["station_code"], "timestamp", WEATHER_MEASURES, FIVE_MINUTES)


def build_forecast_grid(forecasts: DataFrame) -> DataFrame:
    """Forecast payloads to a 5-minute forward-filled grid per forecast."""
    recs = forecast_records(forecasts).where(F.col("timestamp").isNotNull())
    first = Window.partitionBy("forecast_id", "timestamp").orderBy("__pos")
    recs = recs.withColumn("__r", F.row_number().over(first)).where(F.col("__r") == 1)
    grid = resample_forward_op(recs, ["forecast_id", "site_id"], "timestamp", WEATHER_MEASURES, FIVE_MINUTES)
    return grid.select("forecast_id", "site_id", "timestamp", *WEATHER_MEASURES)


def weather_forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued forecasts of any payload shape as a 5-minute forward-filled table."""
    return build_forecast_grid(read_table(spark, data_dir, "weather_forecasts"))


def last_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast row, the last known earlier value of each measure, else its default."""
    grid = weather_forecast_ingest(spark, data_dir)
    keys, order = ["forecast_id"], ["timestamp"]
    w = past(keys, order)
    names = {"outdoor_temp_c": "last_temp_c", "outdoor_humidity": "last_humidity",
             "outdoor_wind_speed": "last_wind_speed"}
    return grid.select("forecast_id", "timestamp", *[
        F.coalesce(F.last(m, ignorenulls=True).over(w), F.lit(WEATHER_DEFAULTS[m])).alias(names[m])
        for m in WEATHER_MEASURES])


def forecast_cooling_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling mode expected at every forecast weather row."""
    grid = weather_forecast_ingest(spark, data_dir)
    return grid.select("forecast_id", "timestamp", forecast_mode_rule("outdoor_temp_c").alias("cooling_mode"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed hourly weather and issued 5-minute forecasts stacked by column name."""
    observed = build_weather_hourly(spark, data_dir).withColumn("source", F.lit("observed"))
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    sites = read_table(spark, data_dir, "sites").select("site_id", "station_code")
    issued = forecasts.select("forecast_id", "issued_at")
    fc = (build_forecast_grid(forecasts).join(sites, "site_id").join(issued, "forecast_id")
          .drop("site_id").withColumn("source", F.lit("forecast")))
    both = observed.unionByName(fc, allowMissingColumns=True)
    return both.select("source", "station_code", "timestamp", F.col("forecast_id").cast("bigint"),
                       F.col("issued_at").cast("timestamp_ntz"), *WEATHER_MEASURES)


def build_asof_weather(trace_once: DataFrame, halls: DataFrame, sites: DataFrame,
                       hourly: DataFrame) -> DataFrame:
    """Trace readings with their station's latest clean hourly weather at or before them.

    Readings before a station's first hour take that first hour; a station without weather
    leaves the weather columns NULL.
    """
    from coolant.operators.asof import asof_join

    stations = halls.select("hall_id", "site_id").join(sites.select("site_id", "station_code"), "site_id", "left")
    readings = trace_once.select("trace_id", "hall_id", "ts").join(
        stations.select("hall_id", "station_code"), "hall_id", "left")
    w = hourly.select(F.col("station_code").alias("__st"), F.col("timestamp").alias("__wts"), *WEATHER_MEASURES)
    m = asof_join(readings, w, "station_code", "__st", "ts", "__wts", WEATHER_MEASURES,
                  before_first="first", matched_ts_col="weather_ts")
    return m.select("trace_id", "hall_id", "ts", "weather_ts", *WEATHER_MEASURES)


def asof_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace reading (once per trace_id) with the site's latest hourly weather."""
    from coolant.plans.trace import read_trace_once

    return build_asof_weather(read_trace_once(spark, data_dir), read_table(spark, data_dir, "halls"),
                              read_table(spark, data_dir, "sites"), build_weather_hourly(spark, data_dir))


# Reference SQL (DuckDB dialect): parsed items of the usable landings, stated independently.
RAW_WEATHER_ITEMS_SQL = """
WITH ok AS (
  SELECT * FROM weather_landing
  WHERE http_status = 200 AND json_valid(payload)
    AND json_type(payload, '$.response.body.items.item') = 'ARRAY'),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code, period
                                              ORDER BY fetched_at DESC, landing_id DESC) AS r FROM ok)
  WHERE r = 1),
items AS (
  SELECT station_code, period, unnest(json_extract(payload, '$.response.body.items.item[*]')) AS it,
         unnest(range(json_array_length(payload, '$.response.body.items.item')::BIGINT)) AS ord
  FROM latest),
typed AS (
  SELECT station_code, period, ord, TRY_CAST(trim(it ->> 'tm') AS TIMESTAMP) AS timestamp,
         TRY_CAST(trim(it ->> 'ta') AS DOUBLE) AS ta, TRY_CAST(trim(it ->> 'hm') AS DOUBLE) AS hm,
         TRY_CAST(trim(it ->> 'ws') AS DOUBLE) AS ws
  FROM items)
SELECT station_code, timestamp,
       CASE WHEN isnan(ta) OR isinf(ta) THEN NULL ELSE ta END AS outdoor_temp_c,
       CASE WHEN isnan(hm) OR isinf(hm) THEN NULL ELSE hm END AS outdoor_humidity,
       CASE WHEN isnan(ws) OR isinf(ws) THEN NULL ELSE ws END AS outdoor_wind_speed
FROM (SELECT *, row_number() OVER (PARTITION BY station_code, timestamp ORDER BY period, ord) AS first_seen
      FROM typed WHERE timestamp IS NOT NULL)
WHERE first_seen = 1
"""

RANGE_OUTLIERS_SQL = f"""
SELECT station_code, timestamp, outdoor_temp_c FROM ({RAW_WEATHER_ITEMS_SQL})
WHERE outdoor_temp_c IS NOT NULL AND NOT (outdoor_temp_c BETWEEN -30 AND 50)
"""

CLIP_AND_FILL_SQL = f"""
SELECT station_code, timestamp, outdoor_temp_c, least(100.0, greatest(0.0, outdoor_humidity)) AS outdoor_humidity,
       greatest(0.0, coalesce(outdoor_wind_speed, 0.0)) AS outdoor_wind_speed
FROM ({RAW_WEATHER_ITEMS_SQL})
"""
