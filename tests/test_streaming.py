"""Streaming jobs equal their batch twins, keep state across restarts and count late rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from coolant.plans.plant import build_pid

BASE = dt.datetime(2024, 1, 1)
PLANT_SCHEMA = "reading_id long, hall_id long, ts timestamp_ntz, zone_temp double"
STATUS_SCHEMA = "log_id long, hall_id long, ts timestamp_ntz, scenario string, max_return_temp_c double, source string"


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_pid_worked_example(spark):
    rows = [(i, 1, BASE + dt.timedelta(minutes=i), t) for i, t in enumerate([25.0, 24.0, 22.0])]
    out = build_pid(spark.createDataFrame(rows, PLANT_SCHEMA)).orderBy("ts").toPandas()
    assert out["output"].round(6).tolist() == [-10.5, -5.5, -0.5]


TRACE_SCHEMA = ("trace_id long, hall_id long, site_id long, ts timestamp_ntz, avg_cpu double, avg_mem double, "
                "avg_assigned_mem double, it_power_kw double, ingested_at timestamp_ntz")
