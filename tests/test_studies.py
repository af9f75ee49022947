"""Planning reports on small made-up rows with known results, and against plain rules over whole tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from coolant.functions import energy as E
from coolant.plans import energy_report, studies
from tests.compare import assert_frames_match

BASE = dt.datetime(2024, 1, 31, 10)


def at(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def test_savings_of_a_cold_and_a_hot_hour(spark):
    hours = spark.createDataFrame([(1, BASE, 10.0, 500.0), (1, at(60), 35.0, 500.0), (1, at(24 * 60), 18.5, 70.0), (2, BASE, None, 5.0)],
                                  "site_id int, hour timestamp_ntz, t double, it double")
    chain = E.energy_balance_columns("t", "it")
    rows = studies.build_savings(hours.withColumns({c: chain[c] for c in ("cop", "cooling_load_kw", "chiller_power_kw")}))
    found = {r.month: r for r in rows.collect()}
    january, february = found[dt.date(2024, 1, 1)], found[dt.date(2024, 2, 1)]
    assert january.mechanical_kwh == pytest.approx(76.923077 + 125) and january.chiller_kwh == pytest.approx(125)
    assert january.saved_kwh == pytest.approx(76.923077) and january.saved_cost_krw == pytest.approx(76.923077 * 120)
    assert february.hall_hours == 1 and february.saved_pct == pytest.approx(50)


def test_measured_air_is_weighted_by_flow(spark):
    schema = ("hall_id int, ts timestamp_ntz, east_flow double, east_supply_temp double, east_return_temp double, "
              "west_flow double, west_supply_temp double, west_return_temp double")
    rows = [(1, at(5), 30.0, 18.0, 22.0, 10.0, 20.0, 26.0), (1, at(20), 0.0, 1.0, 99.0, 5.0, 20.0, 10.0), (2, at(5), None, 18.0, 22.0, 1.0, None, 26.0)]
    found = studies.build_measured_air(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(1, BASE, 18.5, 23.0)]


def test_incidents_collect_what_happens_in_them(spark):
    alarms = spark.createDataFrame([
        (1, 1, at(0), "WARN", "heat_wave"), (2, 1, at(60), "WARN", "server_surge"), (2, 1, at(60), "ERROR", "server_surge"),
        (3, 1, at(120), "INFO", "normal"), (4, 1, at(130), "ERROR", "normal"), (5, 1, at(200), "WARN", "heat_wave"), (6, 2, at(0), "ERROR", "normal")],
        "log_id int, hall_id int, ts timestamp_ntz, level string, scenario string")
    racks = spark.createDataFrame([(1, at(10), " r07", 28.0), (1, at(20), "R07", 29.0), (1, at(119), "R08", 26.0), (1, at(120), "R09", 40.0),
                                   (1, at(-1), "R01", 50.0)], "hall_id int, ts timestamp_ntz, rack_label string, inlet_temp_c double")
    power = spark.createDataFrame([(1, at(0), 5.0), (1, at(150), 9.0), (1, at(250), None)], "hall_id int, ts timestamp_ntz, it_power_kw double")
    found = studies.build_incident_report(alarms, racks, power).orderBy("incident_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, at(0), at(120), ["heat_wave", "server_surge"], 1, 1, 29.0, 5.0), (5, 1, at(200), None, ["heat_wave"], 0, 0, None, None)]


def test_statement_estimates_missing_hours(spark, small_dir):
    got = studies.energy_statement(spark, small_dir).toPandas()
    hourly = energy_report.hall_hourly_energy(spark, small_dir).toPandas()
    hourly["month"] = hourly["hour"].dt.to_period("M").dt.start_time.dt.date
    measured = hourly.groupby(["hall_id", "month"])["total_power_kw"].sum().rename("measured_kwh").reset_index()
    assert_frames_match(got[["hall_id", "month", "measured_kwh"]], measured, ["hall_id", "month"])
    span = hourly.groupby("hall_id")["hour"].agg(lambda h: (h.max() - h.min()) / pd.Timedelta(hours=1) + 1)
    hours = got.groupby("hall_id")[["measured_hours", "estimated_hours", "open_hours"]].sum().sum(axis=1)
    assert (hours == span.loc[hours.index]).all() and np.allclose(got["total_kwh"], got["measured_kwh"] + got["estimated_kwh"])


def test_power_calibration(spark):
    rows = [(1, u, p) for u, p in ((0.2, 120.0), (0.4, 140.0), (0.6, 160.0), (None, 5.0))] + [(2, 0.5, 9.0), (2, 0.5, 11.0)]
    specs = spark.createDataFrame([(h, 1, 90_000.0, 190_000.0, 0, 0.0, 0.0) for h in (1, 2)],
                                  "hall_id int, n_cpu_servers int, cpu_idle_w double, cpu_max_w double, n_gpu_servers int, gpu_idle_w double, gpu_max_w double")
    one, two = studies.build_power_calibration(spark.createDataFrame(rows, "hall_id int, avg_cpu double, it_power_kw double"), specs).orderBy("hall_id").collect()
    assert tuple(one)[1:] == pytest.approx((3, 100, 200, 0, 90, 190, 7.142857), abs=1e-6)
    assert (two.readings, two.fitted_idle_kw, two.fitted_error_pct, two.catalogue_idle_kw) == (2, None, None, 90)


def test_setpoints(spark):
    hour = spark.createDataFrame([(1, 18.5, 75.0, 500.0, 60.0)], "hall_id int, outdoor_temp_c double, humidity double, it_power_kw double, flow_kg_s double")
    found = {r.setpoint_c: r for r in studies.build_setpoint_study(hour).collect()}
    assert found[14].free_cooling_kwh == pytest.approx(216.125) and found[18].free_cooling_kwh == pytest.approx(235.125)
    rise = 500 / (60 * 1.005)
    assert found[20].max_return_air_c == pytest.approx(20 + rise)
    assert [s for s, r in found.items() if r.recommended] == [max(s for s in found if s + rise <= 27)]


def test_forecast_accuracy_and_plan(spark, small_dir):
    accuracy = studies.weather_forecast_accuracy(spark, small_dir).toPandas()
    assert len(accuracy) and (accuracy["lead_hours"] >= 0).all()
    known = accuracy.dropna(subset=["temp_mae_c"])  # hours whose forecasts hold no temperature have none
    assert len(known) and (known["temp_rmse_c"] >= known["temp_mae_c"] - 1e-9).all()
    plan = studies.cooling_plan(spark, small_dir).toPandas()
    halls = pd.read_parquet(os.path.join(small_dir, "halls.parquet"))
    assert len(plan) and not plan.duplicated(["hall_id", "hour"]).any() and set(plan["hall_id"]) <= set(halls["hall_id"])
    known = plan.dropna(subset=["pue"])
    assert np.allclose(known["pue"], known["total_power_kw"] / known["it_power_kw"])


def test_hourly_air_is_never_colder_than_supply_when_measured(spark, small_dir):
    got = studies.hall_air_temperatures(spark, small_dir).toPandas()
    measured = got[got["is_measured"]]
    assert len(measured) and (measured["return_air_c"] >= measured["supply_air_c"]).all()
    assert (got[~got["is_measured"]]["return_air_c"].dropna() == got[~got["is_measured"]]["modelled_return_air_c"].dropna()).all()
