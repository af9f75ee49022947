"""Report builders over small built hall-hour tables."""

from __future__ import annotations

import datetime as dt

import pytest

from coolant.plans.energy_report import (build_esg, build_mode_distribution, build_peak_snapshot,
                                         build_scenario_delta)

H = dt.datetime(2024, 3, 1)
HOURLY = ("hall_id long, site_id long, hour timestamp_ntz, cpu_utilization double, it_power_kw double, "
          "outdoor_temp_c double, cooling_load_kw double, chiller_power_kw double, total_power_kw double, "
          "return_air_c double, cop double, pue double, cooling_mode string")


def hourly(spark, rows):
    return spark.createDataFrame(rows, HOURLY)


def row(hall, hour, it, total, mode, temp=20.0, site=1):
    return (hall, site, H + dt.timedelta(hours=hour), 0.5, it, temp, it, None, total, 25.0, 4.0, None, mode)


def test_esg_worked_example(spark):
    out = build_esg(hourly(spark, [row(1, 0, 100.0, 130.0, "chiller"), row(1, 1, 100.0, 105.0, "free_cooling")]))
    r = out.collect()[0]
    assert r.energy_kwh == pytest.approx(235.0) and r.it_kwh == pytest.approx(200.0)
    assert r.co2_t == pytest.approx(0.107865) and r.cost_krw == pytest.approx(28200.0)
    assert r.monthly_energy_kwh == pytest.approx(7050.0)
    assert r.water_l == pytest.approx(200.0) and r.wue == pytest.approx(1.0)


def test_esg_unknown_mode_and_zero_it(spark):
    out = build_esg(hourly(spark, [row(1, 0, 50.0, 60.0, None), row(2, 0, 0.0, 1.0, "hybrid", site=2)]))
    got = {r.site_id: r for r in out.collect()}
    assert got[1].water_l == pytest.approx(50.0)
    assert got[2].wue == 0.0


def test_peak_ties_go_to_earliest_hour_then_smallest_hall(spark):
    rows = [row(5, 3, 300.0, 330.0, "chiller", temp=18.5), row(4, 3, 300.0, 330.0, "chiller", temp=18.5),
            row(3, 5, 300.0, 330.0, "chiller"), row(2, 1, 100.0, 110.0, "hybrid"), row(1, 0, None, None, None)]
    r = build_peak_snapshot(hourly(spark, rows)).collect()[0]
    assert (r.hall_id, r.hour.hour) == (4, 3)
    assert r.free_cooling_available is False
    assert r.supply_air_temp_setpoint_c == 20.0 and r.free_cooling_ratio == pytest.approx(0.5)


def test_mode_shares_sum_to_one(spark):
    rows = [row(1, h, 10.0, 12.0, m) for h, m in enumerate(["chiller", "chiller", "hybrid", None, "free_cooling"])]
    out = {r.cooling_mode: r for r in build_mode_distribution(hourly(spark, rows)).collect()}
    assert out["chiller"].hours == 2 and out["chiller"].share == pytest.approx(0.5)
    assert sum(r.share for r in out.values()) == pytest.approx(1.0)


def test_scenario_delta_against_normal(spark):
    schema = ("hall_id long, site_id long, hour timestamp_ntz, scenario string, u double, outdoor_temp_c double, "
              "it_power_kw double, cooling_load_kw double, chiller_power_kw double, total_power_kw double, pue double, "
              "return_air_c double, unmet_load_kw double")
    rows = [(1, 1, H, "normal", 0.5, 20.0, 100.0, 100.0, 10.0, 115.0, 1.15, 25.0, 0.0),
            (1, 1, H, "server_surge", 0.65, 20.0, 130.0, 130.0, 13.0, 149.5, 1.15, 26.0, 0.0),
            (1, 1, H, "heat_wave", 0.5, 38.0, 100.0, 100.0, 25.0, 130.0, 1.30, 25.0, 0.0)]
    out = {r.scenario: r for r in build_scenario_delta(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"server_surge", "heat_wave"}
    assert out["server_surge"].it_change_pct == pytest.approx(30.0)
    assert out["heat_wave"].delta_mean_pue == pytest.approx(0.15)
    assert out["heat_wave"].delta_cost_krw == pytest.approx(15.0 * 120)


def test_weekly_energy_groups_monday_weeks(spark):
    from coolant.plans.energy_report import build_weekly_energy

    # 2024-03-03 is a Sunday and 2024-03-04 a Monday.
    sunday = dt.datetime(2024, 3, 3, 23)
    rows = [(1, 1, sunday, 0.5, 100.0, 20.0, 100.0, 10.0, 115.0, 25.0, 4.0, 1.15, "hybrid"),
            (1, 1, sunday + dt.timedelta(hours=1), 0.5, 200.0, 20.0, 200.0, 20.0, 230.0, 25.0, 4.0, 1.15, "hybrid"),
            (1, 1, sunday + dt.timedelta(hours=2), 0.5, None, None, None, None, None, None, None, None, None)]
    out = {str(r.week_start): r for r in build_weekly_energy(spark.createDataFrame(rows, HOURLY)).collect()}
    assert set(out) == {"2024-02-26", "2024-03-04"}
    assert out["2024-02-26"].energy_kwh == pytest.approx(115.0)
    nxt = out["2024-03-04"]
    assert nxt.hours == 2 and nxt.energy_kwh == pytest.approx(230.0) and nxt.peak_it_kw == pytest.approx(200.0)
    assert nxt.cost_krw == pytest.approx(230.0 * 120) and nxt.co2_t == pytest.approx(230.0 * 0.459 / 1000)


def test_daily_kpis(spark):
    from coolant.plans.energy_report import build_daily_kpis

    rows = [row(1, 0, 100.0, 130.0, "chiller"), row(1, 1, 300.0, 330.0, "free_cooling"), row(2, 1, None, None, None),
            row(1, 24, 50.0, 60.0, None)]
    first, second = build_daily_kpis(hourly(spark, rows)).orderBy("date").collect()
    assert (first.site_id, str(first.date), first.hall_hours) == (1, "2024-03-01", 3)
    assert (first.mean_it_kw, first.mean_total_kw, first.peak_it_kw, first.mean_cop) == (200.0, 230.0, 300.0, 4.0)
    assert first.free_cooling_share == 0.5 and first.mean_chiller_kw is None and first.max_return_air_c == 25.0
    assert second.free_cooling_share is None and second.hall_hours == 1


def test_carbon_leaves_out_unknown_modes_and_powers(spark, monkeypatch):
    from coolant.plans import energy_report

    table = hourly(spark, [row(1, 0, 90.0, 100.0, "chiller"), row(2, 0, 90.0, 200.0, "chiller"), row(1, 1, 90.0, None, "chiller"),
                           row(1, 2, 90.0, 999.0, None), row(1, 3, 90.0, 100.0, "hybrid", site=2)])
    monkeypatch.setattr(energy_report, "hourly_energy_for", lambda spark, data_dir: table)
    found = {(r.site_id, r.cooling_mode): r.kg_co2_per_hour for r in energy_report.carbon_by_mode(spark, "").collect()}
    assert found == {(1, "chiller"): pytest.approx(150 * 0.459), (2, "hybrid"): pytest.approx(45.9)}


def test_benchmark_gap_and_bands(spark):
    from coolant.plans.energy_report import build_benchmark_gap

    kpis = spark.createDataFrame([(1, H.date(), 1.4), (2, H.date(), 1.8), (3, H.date(), 1.39), (4, H.date(), None)],
                                 "site_id long, date date, mean_pue double")
    found = {(r.site_id, r.benchmark): r for r in build_benchmark_gap(spark, kpis).collect()}
    assert len(found) == 18
    assert [found[s, "global_average"].band for s in (1, 2, 3)] == ["average", "inefficient", "efficient"]
    assert found[1, "global_average"].ratio == pytest.approx(1.4 / 1.58)
    assert found[2, "domestic_public"].gap_pct == pytest.approx((1.8 - 3.13) / 3.13 * 100)


def test_what_if_scenarios(spark):
    from coolant.plans.energy_report import build_what_if

    # 1,000 CPU servers of 200 to 500 W at half load take 350 kW; at 15 degrees the COP is 6.
    context = spark.createDataFrame([(1, 1000, None, 200.0, 500.0, 300.0, 1500.0, 18.0, 100.0)],
                                    "hall_id long, n_cpu_servers int, n_gpu_servers int, cpu_idle_w double, cpu_max_w double, "
                                    "gpu_idle_w double, gpu_max_w double, supply_c double, flow_kg_s double")
    found = {r.scenario: r for r in build_what_if(spark, hourly(spark, [row(1, 0, 1.0, 1.0, None, temp=15.0)]), context).collect()}
    normal, surge, failure, heat = (found[s] for s in ("normal", "server_surge", "chiller_failure", "heat_wave"))
    assert normal.it_power_kw == pytest.approx(350.0) and normal.unmet_load_kw == 0
    assert normal.return_air_c == pytest.approx(18 + 350 / (100 * 1.005))
    assert surge.u == pytest.approx(0.65) and surge.it_power_kw == pytest.approx(395.0)
    assert failure.unmet_load_kw == pytest.approx(175.0)
    assert failure.chiller_power_kw == pytest.approx(normal.chiller_power_kw / 2)
    assert failure.return_air_c == pytest.approx(18 + 525 / (100 * 1.005))
    assert heat.outdoor_temp_c == 38.0 and heat.chiller_power_kw == pytest.approx(350 / (6 - 2.3))
    for r in found.values():
        assert r.total_power_kw == pytest.approx(1.05 * r.it_power_kw + r.chiller_power_kw)
        assert r.pue == pytest.approx(r.total_power_kw / r.it_power_kw)
