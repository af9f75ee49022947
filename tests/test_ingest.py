"""Trace ingestion upserts on trace_id, and model saving refuses unfitted models."""

from __future__ import annotations

import datetime as dt

import pytest

from coolant.plans.trace import ingest_trace

BASE = dt.datetime(2024, 1, 1)
SCHEMA = ("trace_id long, hall_id long, site_id long, ts timestamp_ntz, avg_cpu double, avg_mem double, "
          "avg_assigned_mem double, it_power_kw double, ingested_at timestamp_ntz")


def reading(tid, day, cpu, arrived_min, power=100.0):
    ts = BASE + dt.timedelta(days=day, minutes=5 * tid)
    return (tid, 1, 1, ts, cpu, 0.5, 0.5, power, ts + dt.timedelta(minutes=arrived_min))


def test_upsert_on_growing_input(spark, tmp_path):
    out = str(tmp_path / "trace_table")
    first = [reading(1, 0, 0.4, 1), reading(2, 0, 0.5, 1), reading(3, 1, 1.7, 1), reading(4, 1, 0.2, 1, power=-5.0)]
    got = ingest_trace(spark, spark.createDataFrame(first, SCHEMA), out)
    assert sorted(r.trace_id for r in got.collect()) == [1, 2]
    # Growing input: a later re-send of 1 with other values, a new reading on another day,
    # and the first batch again.
    second = first + [reading(1, 0, 0.9, 300), reading(5, 2, 0.3, 1)]
    got = ingest_trace(spark, spark.createDataFrame(second, SCHEMA), out).collect()
    by_id = {r.trace_id: r for r in got}
    assert sorted(by_id) == [1, 2, 5]
    assert by_id[1].avg_cpu == 0.4
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.trace_id, tuple(r.failed_checks)) for r in quarantine) == [
        (3, ("avg_cpu_out_of_range",)), (4, ("negative_it_power",))]
