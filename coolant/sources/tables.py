"""Reading the raw telemetry tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads select the known
columns (so scans are pruned and missing columns fail early) and turn floating NaN into
NULL, the only missing marker the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Column lists of the raw tables, in their stored order.
TABLE_COLUMNS = {
    "sites": ["site_id", "site_name", "station_code", "country_code", "design_supply_temp_c",
              "commissioned_on"],
    "halls": ["hall_id", "site_id", "hall_code", "n_cpu_servers", "n_gpu_servers", "cpu_spec_id",
              "gpu_spec_id", "rack_count", "supply_temp_c"],
    "server_specs": ["spec_id", "vendor", "system", "processor", "server_category", "server_type",
                     "num_cores", "num_chips", "p_idle_w", "p_max_w"],
    "workload_trace": ["trace_id", "hall_id", "site_id", "ts", "avg_cpu", "avg_mem",
                       "avg_assigned_mem", "it_power_kw", "ingested_at"],
    "plant_readings": ["reading_id", "hall_id", "ts", "outdoor_temp", "it_power", "hvac_power",
                       "power_unit", "zone_temp", "cpu_fraction", "east_flow", "east_supply_temp",
                       "east_return_temp", "west_flow", "west_supply_temp", "west_return_temp"],
    "rack_readings": ["reading_id", "hall_id", "rack_label", "ts", "inlet_temp_c"],
    "weather_landing": ["landing_id", "station_code", "period", "fetched_at", "http_status",
                        "payload"],
    "weather_forecasts": ["forecast_id", "site_id", "issued_at", "payload"],
    "status_log": ["log_id", "hall_id", "ts", "scenario", "max_return_temp_c", "source"],
    "forecast_requests": ["request_id", "hall_id", "requested_at", "current_timestamp_at",
                          "prediction_target", "model_type", "forecast_horizon_hours",
                          "include_prediction_interval"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Timestamps are zone-less; time arithmetic converts them through the session zone, which
    must not have daylight-saving jumps for the arithmetic to be exact.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its known columns; NaN becomes NULL."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    wanted = columns or TABLE_COLUMNS.get(name) or df.columns
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return nan_to_null(df.select(*wanted))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export with a header and an explicit schema."""
    return nan_to_null(spark.read.csv(path, header=True, schema=schema))
