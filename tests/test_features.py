"""Forecasting features and interval reports over a small training table, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from coolant.plans import features

START = dt.datetime(2024, 2, 29, 21, 35)  # a leap day; the table runs into a weekend
STEP = dt.timedelta(minutes=5)
SCHEMA = ("hall_id long, timestamp timestamp_ntz, cpu_utilization double, outdoor_temp_c double, outdoor_humidity double, "
          "it_power_kw double, cooling_load_kw double, chiller_power_kw double, pue double, cooling_degree_days double, "
          "free_cooling_available boolean, raw_avg_cpu double, raw_avg_mem double, raw_avg_assigned_mem double")


def made_up_rows():
    """Hall 1 has 400 rows with gaps, hall 2 has 30, hall 3 has one, hall 4 has no power at all."""
    rng = np.random.default_rng(5)
    some = lambda value, share: None if rng.random() < share else float(value)
    rows = []
    for hall, number in ((1, 400), (2, 30), (3, 1), (4, 5)):
        for i in range(number):
            it = None if hall == 4 else some(rng.normal(100, 20), 0.2)
            rows.append((hall, START + i * STEP, some(rng.random(), 0.1), some(rng.normal(15, 6), 0.3), some(rng.uniform(20, 90), 0.3),
                         it, 50.0, some(rng.uniform(5, 20), 0.1), None, None, None,
                         some(rng.random(), 0.3), some(rng.choice([0.0, 0.4, 0.7]), 0.3), some(rng.random(), 0.3)))
    return rows


ROWS = made_up_rows()
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


def history(column):
    """For each row: the row as a dictionary, and the known values of ``column`` in the hall's earlier rows."""
    seen: dict[int, list[float]] = {}
    for values in ROWS:
        row = dict(zip(NAMES, values))
        earlier = seen.setdefault(row["hall_id"], [])
        yield row, list(earlier)
        if row[column] is not None:
            earlier.append(row[column])


def lag(earlier, n):
    return earlier[-min(n, len(earlier))] if earlier else 0.0


@pytest.fixture()
def run(spark, monkeypatch):
    """Runs a query of the module over the made-up table; gives rows by hall and time, without these two columns."""
    table = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    monkeypatch.setattr(features, "build_training_table",
                        lambda spark, data_dir, keep_raw=False: table if keep_raw else table.select(*features.TRAINING_COLUMNS))

    def result(query):
        rows = [tuple(r) for r in query(spark, "").collect()]
        found = {r[:2]: r[2:] for r in rows}
        assert len(found) == len(rows)
        return found

    return result


def check(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-9, nan_ok=True), key


def by_key(rows):
    return {(row["hall_id"], row["timestamp"]): values for row, values in rows}


def test_calendar(run):
    def of(t):
        day, turn = t.weekday(), 2 * math.pi
        return (t.hour, t.minute, day, t.day, t.month, day >= 5, math.sin(turn * t.hour / 24), math.cos(turn * t.hour / 24),
                math.sin(turn * day / 7), math.cos(turn * day / 7))

    check(run(features.calendar_features), by_key((r, of(r["timestamp"])) for r, _ in history("it_power_kw")))


def weather():
    for (row, temps), (_, humidities) in zip(history("outdoor_temp_c"), history("outdoor_humidity")):
        t, h = row["outdoor_temp_c"], row["outdoor_humidity"]
        yield (row, (temps or [20.0])[-1] if t is None else t, (humidities or [50.0])[-1] if h is None else h)


def test_weather(run):
    check(run(features.weather_features),
          by_key((r, (t, h, t <= 15, max(t - 18, 0), max(t - 15, 0), max(15 - t, 0), t * h)) for r, t, h in weather()))


def test_lags_and_their_differences(run):
    earlier = [(r, e) for r, e in history("it_power_kw")]
    check(run(features.lag_features), by_key((r, tuple(lag(e, n) for n in (1, 2, 3, 12, 288))) for r, e in earlier))
    check(run(features.diff_features),
          by_key((r, (lag(e, 1) - lag(e, 2), lag(e, 1) - lag(e, 12))) for r, e in earlier))
    check(run(features.quantile_interval),
          by_key((r, (min(lag(e, 1), lag(e, 12)), max(lag(e, 1), lag(e, 12)), lag(e, 1) > lag(e, 12))) for r, e in earlier))


def test_rolling_statistics(run):
    def of(e):
        return (statistics.fmean(e) if e else 0.0, statistics.stdev(e) if len(e) > 1 else 0.0)

    check(run(features.rolling_features), by_key((r, of(e[-12:]) + of(e[-288:])) for r, e in history("it_power_kw")))


def test_interactions(run):
    last = (lag(e, 1) for _, e in history("it_power_kw"))
    check(run(features.interaction_features),
          by_key((r, (it * t, it * h, it if t <= 15 else 0.0)) for (r, t, h), it in zip(weather(), last)))


def test_resources(run):
    parts = zip(*(history(f"raw_{c}") for c in ("avg_cpu", "avg_mem", "avg_assigned_mem")))
    columns = ["hall_id", "timestamp", *features.RESOURCE]
    check(run(lambda spark, data_dir: features.build_feature_table(spark, data_dir).select(columns)),
          by_key((r, (lag(cpu, 1) / max(lag(mem, 1), 1e-6), lag(assigned, 1) - lag(mem, 1)))
                 for (r, cpu), (_, mem), (_, assigned) in parts))


def test_bounds_have_fixed_margins(run):
    scaled = lambda value, share: None if value is None else value * share
    found = run(features.prediction_bounds)
    for row, _ in history("it_power_kw"):
        it, chiller = row["it_power_kw"], row["chiller_power_kw"]
        want = (scaled(it, 0.9), scaled(it, 1.1), scaled(chiller, 0.88), scaled(chiller, 1.12))
        for got, value in zip(found[row["hall_id"], row["timestamp"]], want, strict=True):
            assert got is value is None or got == pytest.approx(value)


def test_sequence_windows(run):
    found = run(features.sequence_windows)
    assert len(found) == 400 - 24 + 30 - 24
    hall = [dict(zip(NAMES, values)) for values in ROWS if values[0] == 2]
    window, target = found[2, hall[24]["timestamp"]]
    single = lambda value: None if value is None else float(np.float32(value))
    assert window == [[single(r[c]) for c in features.SEQUENCE_FEATURES] for r in hall[:24]]
    assert target == hall[24]["it_power_kw"]


def test_residual_intervals_and_their_quality(run, spark):
    known = [(r, e[-1]) for r, e in history("it_power_kw") if e]
    residuals: dict[int, list[float]] = {}
    for row, last in known:
        if row["it_power_kw"] is not None:
            residuals.setdefault(row["hall_id"], []).append(row["it_power_kw"] - last)
    margins = {hall: np.quantile(r, [0.05, 0.95]) for hall, r in residuals.items()}
    want = by_key((r, (last, last + margins[r["hall_id"]][0], last + margins[r["hall_id"]][1])) for r, last in known)
    check(run(features.residual_interval), want)

    quality = {r.hall_id: r for r in features.interval_quality(spark, "").collect()}
    assert quality.keys() == residuals.keys()
    for hall, values in residuals.items():
        low, high = margins[hall]
        assert quality[hall].rows == len(values)
        assert quality[hall].coverage == pytest.approx(np.mean([low - 1e-9 <= v <= high + 1e-9 for v in values]), abs=0.011)
        assert quality[hall].mean_width == pytest.approx(high - low)


def test_persistence_accuracy(run, spark):
    found = {(r.hall_id, r.horizon_steps): r for r in features.forecast_accuracy(spark, "").collect()}
    for hall in (1, 2):
        pairs = [(r["it_power_kw"], e) for r, e in history("it_power_kw") if e and r["hall_id"] == hall and r["it_power_kw"] is not None]
        for steps in (1, 12, 288):
            errors = [abs(actual - lag(e, steps)) for actual, e in pairs]
            row = found[hall, steps]
            assert (row.model, row.rows) == ("persistence", len(pairs))
            assert row.mape == pytest.approx(np.mean([100 * x / abs(a) for x, (a, _) in zip(errors, pairs)]))
            assert row.nmae == pytest.approx(sum(errors) / sum(abs(a) for a, _ in pairs))
    assert len(found) == 6
