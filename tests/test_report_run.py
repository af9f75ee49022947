"""Energy report runs replace only their date range and never duplicate keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from coolant.plans.energy_report import run_energy_report


def test_rerun_and_overlapping_ranges(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "report")
    first = run_energy_report(spark, data, "2024-01-02", "2024-01-03", out).count()
    hourly = spark.read.parquet(f"{out}/hall_hourly_energy")
    day2 = hourly.where(F.col("date") == "2024-01-02").count()
    assert day2 > 0 and first > 0

    again = run_energy_report(spark, data, "2024-01-02", "2024-01-03", out).count()
    assert again == first
    run_energy_report(spark, data, "2024-01-03", "2024-01-04", out)

    hourly = spark.read.parquet(f"{out}/hall_hourly_energy")
    dates = sorted(str(r.date) for r in hourly.select("date").distinct().collect())
    assert dates == ["2024-01-02", "2024-01-03", "2024-01-04"]
    assert hourly.groupBy("hall_id", "hour").count().where(F.col("count") > 1).count() == 0
    assert hourly.where(F.col("date") == "2024-01-02").count() == day2
    kpis = spark.read.parquet(f"{out}/daily_kpi_summary")
    assert kpis.groupBy("site_id", "date").count().where(F.col("count") > 1).count() == 0
    for table in ("esg_summary", "mode_distribution", "scenario_delta", "alarm_events"):
        assert spark.read.parquet(f"{out}/{table}").count() > 0, table
