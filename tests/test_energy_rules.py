"""Energy and control formulas at their boundaries and worked examples."""

from __future__ import annotations

import math

import pytest

from coolant.functions import energy as E
from coolant.functions.control import forecast_cooling_mode, recommendation_columns


def evaluate(spark, rows, schema, exprs):
    df = spark.createDataFrame(rows, schema)
    return [r.asDict() for r in df.select(*[c.alias(n) for n, c in exprs.items()]).collect()]


def test_chiller_power_examples(spark):
    temps = [10.0, 18.5, 35.0, 38.0, None]
    out = evaluate(spark, [(t, 500.0) for t in temps], "t double, q double",
                   {"p": E.chiller_kw("q", "t"), "mode": E.chiller_mode("t"), "cop": E.cop("t")})
    assert out[0]["p"] == 0.0 and out[0]["mode"] == "free_cooling"
    assert math.isclose(out[1]["p"], 44.247788, rel_tol=1e-6) and out[1]["mode"] == "hybrid"
    assert math.isclose(out[2]["p"], 125.0) and out[2]["mode"] == "chiller"
    assert math.isclose(out[3]["p"], 135.135135, rel_tol=1e-6)
    assert out[4] == {"p": None, "mode": None, "cop": None}


def test_cop_floor_and_no_cap(spark):
    out = evaluate(spark, [(5.0,), (35.0,), (60.0,)], "t double", {"cop": E.cop("t")})
    assert [r["cop"] for r in out] == pytest.approx([7.0, 4.0, 2.0])


def test_energy_balance_pue_examples(spark):
    out = evaluate(spark, [(t, 1000.0) for t in (5.0, 15.0, 25.0, 35.0, 38.0)], "t double, it double",
                   {"pue": E.energy_balance_columns("t", "it")["pue"]})
    assert [r["pue"] for r in out] == pytest.approx([1.05, 1.05, 1.25, 1.30, 1.320270], rel=1e-6)


def test_fleet_power_examples(spark):
    cpu = E.server_watts("u", E.DEFAULT_CPU_IDLE_W, E.DEFAULT_CPU_MAX_W)
    gpu = E.server_watts("u", E.DEFAULT_GPU_IDLE_W, E.DEFAULT_GPU_MAX_W)
    out = evaluate(spark, [(0.7, 500, None), (0.6, 400, 20)], "u double, n_cpu int, n_gpu int",
                   {"kw": E.fleet_it_kw(cpu, "n_cpu", gpu, "n_gpu"), "cpu_w": cpu})
    assert out[0]["kw"] == pytest.approx(205.0) and out[0]["cpu_w"] == pytest.approx(410.0)
    assert out[1]["kw"] == pytest.approx(172.4)


def test_recommendation_boundaries(spark):
    temps = [14.9, 15.0, 18.5, 22.0, 22.1]
    rec = recommendation_columns("t")
    out = evaluate(spark, [(t,) for t in temps], "t double", rec)
    got = [(r["cooling_mode"], r["supply_air_temp_setpoint_c"], r["free_cooling_ratio"]) for r in out]
    assert got == [("free_cooling", 22.0, 1.0), ("hybrid", 20.0, 1.0), ("hybrid", 20.0, 0.5),
                   ("hybrid", 20.0, 0.0), ("chiller", 18.0, 0.0)]


def test_forecast_mode_counts_15_as_free_and_unknown_as_chiller(spark):
    out = evaluate(spark, [(15.0,), (None,), (22.0,), (22.5,)], "t double", {"m": forecast_cooling_mode("t")})
    assert [r["m"] for r in out] == ["free_cooling", "chiller", "hybrid", "chiller"]


def test_free_cooling_efficiency_stays_in_unit_interval(spark):
    rows = [(t / 2.0, h, s) for t in range(-20, 90, 7) for h in (0.0, 50.0, 100.0) for s in (16.0, 18.0, 27.0)]
    out = evaluate(spark, rows, "t double, h double, s double", {"e": E.free_cooling_efficiency("t", "h", "s")})
    assert all(0.0 <= r["e"] <= 1.0 for r in out)


def test_validation_rules_flag_each_violation(spark):
    from coolant.plans.plant import build_violations, validate_readings
    from coolant.sources.tables import TABLE_COLUMNS

    cols = TABLE_COLUMNS["plant_readings"]
    base = dict(zip(cols, [1, 7, None, 20.0, 500.0, 100.0, "kW", 24.0, 0.5, 10.0, 18.0, 26.0, None, None, None]))
    import datetime as dt

    base["ts"] = dt.datetime(2024, 1, 1)
    variants = [dict(base), dict(base, reading_id=2, cpu_fraction=1.5), dict(base, reading_id=3, it_power=-1.0),
                dict(base, reading_id=4, east_return_temp=17.0, hvac_power=-5.0), dict(base, reading_id=5, east_flow=-1.0)]
    schema = ("reading_id long, hall_id long, ts timestamp_ntz, outdoor_temp double, it_power double, hvac_power double, "
              "power_unit string, zone_temp double, cpu_fraction double, east_flow double, east_supply_temp double, "
              "east_return_temp double, west_flow double, west_supply_temp double, west_return_temp double")
    df = spark.createDataFrame([tuple(v[c] for c in cols) for v in variants], schema)
    got = {r.reading_id: r.violations for r in build_violations(df).collect()}
    assert got == {1: [], 2: ["cpu_out_of_range"], 3: ["negative_it_power"],
                   4: ["negative_hvac_power", "return_below_supply"], 5: ["negative_flow"]}
    assert [r.reading_id for r in validate_readings(df, "drop").collect()] == [1]
    with pytest.raises(ValueError):
        validate_readings(df, "error")


def test_free_cooling_worked_example(spark):
    e = E.free_cooling_efficiency("t", "h", "s")
    cols = E.free_cooling_columns("q", e)
    out = evaluate(spark, [(500.0, 18.5, 75.0, 18.0), (500.0, None, 75.0, 18.0), (500.0, 10.0, 40.0, 18.0)],
                   "q double, t double, h double, s double", cols)
    assert out[0]["efficiency"] == pytest.approx(0.47025)
    assert out[0]["cooling_kw"] == pytest.approx(235.125) and out[0]["fan_kw"] == pytest.approx(29.419375)
    assert out[0]["regime"] == "mixed" and out[0]["available"] is True
    assert all(v is None for v in out[1].values())
    assert out[2]["regime"] == "full"
