"""Late readings, lossless exports, features by name and controller runs, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pandas as pd
import pytest

from coolant.operators.series import rolling_known
from coolant.plans import energy_report, features, plant
from coolant.sources import sinks
from tests.compare import assert_frames_match

BASE = dt.datetime(2024, 1, 1)


def minutes(n):
    return BASE + dt.timedelta(minutes=n)


def test_late_hours_are_replaced_and_a_second_run_changes_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path)
    report = energy_report.late_data_correction(spark, small_dir, out).toPandas()
    stored = spark.read.parquet(f"{out}/hourly").select(*energy_report.HOURLY_COLUMNS).toPandas()
    assert_frames_match(stored, energy_report.hall_hourly_energy(spark, small_dir).toPandas(), ["hall_id", "hour"])
    again = energy_report.late_data_correction(spark, small_dir, out).toPandas()
    assert_frames_match(again, report, ["hall_id", "hour"])
    assert_frames_match(spark.read.parquet(f"{out}/hourly").select(*energy_report.HOURLY_COLUMNS).toPandas(), stored, ["hall_id", "hour"])
    assert len(report) and (report["late_readings"] > 0).all() and (report["late_readings"] <= report["readings"]).all()
    assert (report["it_power_before_kw"].isna() == (report["late_readings"] == report["readings"])).all()


def test_late_counts_match_plain_rules(spark, small_dir):
    trace = pd.read_parquet(os.path.join(small_dir, "workload_trace.parquet")).sort_values("ingested_at").drop_duplicates("trace_id")
    trace = trace[trace["avg_cpu"].between(0, 1)]
    trace["hour"] = trace["ts"].dt.floor("h")
    trace["late"] = trace["ingested_at"] > trace["hour"] + pd.Timedelta(hours=3)
    want = trace.groupby(["hall_id", "hour"]).agg(readings=("late", "size"), late_readings=("late", "sum")).reset_index()
    got = energy_report.late_data_correction(spark, small_dir).select("hall_id", "hour", "readings", "late_readings").toPandas()
    assert_frames_match(got, want[want["late_readings"] > 0], ["hall_id", "hour"])


def test_replaced_rows_leave_others_as_they_were(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, v string, day int"
    sinks.replace_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], schema), path, ["day"])
    sinks.replace_rows(spark, spark.createDataFrame([(2, "new", 1), (4, "d", 3)], schema), path, ["k"], ["day"])
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v", "day").collect())) == [
        (1, "a", 1), (2, "new", 1), (3, "c", 2), (4, "d", 3)]


def test_csv_gives_every_value_back(spark, tmp_path):
    texts = [None, "", " ", "  padded ", 'say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "two\nlines", "win\r\ndows", "old\rmac",
             "São Brás Kōbe 漢字 😀", "null", "#comment", "\ttab\t", "'", ",", "\n", "\\N"]
    rows = [(i, t, 0.1 * i if i % 5 else None, BASE.date() if i % 3 else None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, name string, value double, day date")
    for _ in range(2):
        back = sinks.export_csv(table.repartition(3), str(tmp_path / "csv"))
        assert sorted(map(tuple, back.collect())) == rows
    assert spark.read.text(str(tmp_path / "csv")).where("value = 'id,name,value,day'").count() > 0


def test_report_export_keeps_names(spark, small_dir, tmp_path):
    got = energy_report.esg_report_export(spark, small_dir, str(tmp_path)).toPandas()
    sites = pd.read_parquet(os.path.join(small_dir, "sites.parquet")).set_index("site_id")
    assert len(got) and got["site_name"].tolist() == sites["site_name"].loc[got["site_id"]].tolist()
    want = energy_report.esg_summary(spark, small_dir).select("site_id", "date", "energy_kwh", "co2_t", "cost_krw", "water_l").toPandas()
    assert_frames_match(got[want.columns], want, ["site_id", "date"])


def test_named_features(spark):
    rows = [(1, minutes(5 * i), v, i) for i, v in enumerate([1.0, None, 3.0, 4.0, None])]
    table = spark.createDataFrame(rows, "hall_id long, timestamp timestamp_ntz, x_lag double, n int")
    names = ["x_lag_lag_2", "x_lag_lag_5", "x_lag_roll_mean_2", "x_lag_roll_std_2", "n_lag_1", "absent_lag_3", "x_lag_lag_2"]
    last = features.add_named_features(table, names).orderBy("timestamp").toPandas().iloc[-1]
    assert [last[n] for n in names[:3]] == [3, 1, 3.5] and last[names[3]] == pytest.approx(math.sqrt(0.5))
    assert last["n_lag_1"] == 3 and last["absent_lag_3"] == 0
    for wrong in ("x_lag", "x_lag_0", "x_roll_2"):
        with pytest.raises(ValueError):
            features.add_named_features(table, [wrong])


def test_equal_values_have_no_deviation(spark):
    values = [1000.0 * (i % 7) + 0.1 for i in range(300)] + [0.1] * 20 + [None, 0.7]
    rows = [(1, i, v) for i, v in enumerate(values)]
    got = rolling_known(spark.createDataFrame(rows, "k int, t int, x double"), ["k"], ["t"], "x", [12, 50]).orderBy("t").toPandas()
    for i in (0, 1, 5, 200, 315, 320, 321):
        for n in (12, 50):
            known = [v for v in values[:i] if v is not None][-n:]
            assert got[f"x_roll_mean_{n}"][i] == pytest.approx(statistics.fmean(known) if known else 0)
            assert got[f"x_roll_std_{n}"][i] == pytest.approx(statistics.stdev(known) if len(known) > 1 else 0)
    assert got["x_roll_std_12"][315] == 0 and got["x_roll_std_12"][320] == 0


def test_controller_starts_anew_at_scenario_changes(spark):
    readings = [(i, 1, minutes(t), z) for i, (t, z) in enumerate([(0, 25.0), (10, 24.0), (15, None), (30, 22.0), (40, 21.0)])]
    status = [(1, 1, minutes(20), "heat wave", None), (2, 1, minutes(25), "normal", 30.0), (3, 1, minutes(30), "Server Surge", None),
              (3, 1, minutes(30), "Server Surge", None), (4, 1, minutes(90), "normal", None)]
    got = plant.build_pid_runs(spark.createDataFrame(readings, "reading_id int, hall_id int, ts timestamp_ntz, zone_temp double"),
                               spark.createDataFrame(status, "log_id int, hall_id int, ts timestamp_ntz, scenario string, max_return_temp_c double"))
    assert sorted(map(tuple, got.drop("hall_id").collect())) == [
        (minutes(0), "normal", 2, 2.5, 10.5), (minutes(30), "server_surge", 2, 0.5, 3.5)]
