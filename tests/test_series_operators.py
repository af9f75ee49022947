"""Time-series operators against plain pandas and brute-force versions on small built series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from coolant.operators.asof import asof_join
from coolant.operators.series import fill_forward_backward, interpolate_linear, lag_known, rolling_known

BASE = dt.datetime(2024, 1, 1)


def series_frame(spark, values_by_key):
    rows = [(k, BASE + dt.timedelta(minutes=5 * i), v) for k, vals in values_by_key.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k long, ts timestamp_ntz, x double")


def random_values(rng, n, p_null=0.35):
    return [None if rng.random() < p_null else round(rng.uniform(-50, 50), 3) for _ in range(n)]


@pytest.mark.parametrize("limit", [3, None])
def test_interpolate_matches_pandas(spark, limit):
    rng = random.Random(7)
    data = {k: random_values(rng, 40) for k in range(5)}
    data[9] = [None] * 6  # a series with no known value at all
    out = interpolate_linear(series_frame(spark, data), ["k"], ["ts"], ["x"], limit=limit).toPandas()
    for k, vals in data.items():
        s = pd.Series(vals, dtype=float)
        want = s.interpolate(method="linear", limit=limit) if limit else s.interpolate(method="linear")
        got = out[out.k == k].sort_values("ts")["x"].to_numpy()
        assert np.allclose(got, want.to_numpy(), equal_nan=True), (k, got, want.to_numpy())


def test_interpolation_sorts_once(spark):
    rows = spark.createDataFrame([("a", 1, 1.0, None), ("a", 2, None, 2.0)], "k string, ts int, x double, y double")
    plan = interpolate_linear(rows, ["k"], ["ts"], ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_short_gaps_are_filled_in_ascending_order(spark, small_dir):
    from coolant.plans import trace

    plan = trace.interpolate_linear(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert " DESC " not in plan


def test_fill_forward_backward_matches_pandas(spark):
    rng = random.Random(11)
    data = {k: random_values(rng, 30, 0.5) for k in range(4)}
    out = fill_forward_backward(series_frame(spark, data), ["k"], ["ts"], ["x"]).toPandas()
    for k, vals in data.items():
        want = pd.Series(vals, dtype=float).ffill().bfill().to_numpy()
        got = out[out.k == k].sort_values("ts")["x"].to_numpy()
        assert np.allclose(got, want, equal_nan=True)


def test_lag_and_rolling_match_brute_force(spark):
    rng = random.Random(3)
    data = {k: random_values(rng, 50, 0.3) for k in range(3)}
    df = series_frame(spark, data)
    df = df.withColumns({f"lag_{n}": lag_known(["k"], ["ts"], "x", n) for n in (1, 2, 12)})
    df = rolling_known(df, ["k"], ["ts"], "x", [3, 12])
    out = df.toPandas()
    for k, vals in data.items():
        got = out[out.k == k].sort_values("ts").reset_index(drop=True)
        for i in range(len(vals)):
            known = [v for v in vals[:i] if v is not None]
            for n in (1, 2, 12):
                want = known[-n] if len(known) >= n else (known[0] if known else 0.0)
                assert math.isclose(got.loc[i, f"lag_{n}"], want, abs_tol=1e-9)
            for n in (3, 12):
                w = known[-n:]
                mean = float(np.mean(w)) if w else 0.0
                std = float(np.std(w, ddof=1)) if len(w) > 1 else 0.0
                assert math.isclose(got.loc[i, f"x_roll_mean_{n}"], mean, abs_tol=1e-7)
                assert math.isclose(got.loc[i, f"x_roll_std_{n}"], std, abs_tol=1e-7)


def test_lag_zero_is_rejected():
    with pytest.raises(ValueError):
        lag_known(["k"], ["ts"], "x", 0)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(5)
    right_rows = []
    for key in ["A", "B"]:
        times = sorted(rng.sample(range(0, 48 * 60), 30))
        right_rows += [(key, BASE + dt.timedelta(minutes=m), float(m)) for m in times]
    left_rows = [(i, rng.choice(["A", "B", "C"]), BASE + dt.timedelta(minutes=rng.randrange(-120, 50 * 60)))
                 for i in range(300)]
    right = spark.createDataFrame(right_rows, "rk string, rts timestamp_ntz, v double")
    left = spark.createDataFrame(left_rows, "id long, key string, ts timestamp_ntz")
    out = asof_join(left, right, "key", "rk", "ts", "rts", ["v"], bucket_seconds=3600,
                    before_first="first", matched_ts_col="matched").toPandas().set_index("id")
    for i, key, ts in left_rows:
        candidates = sorted((t, v) for k, t, v in right_rows if k == key)
        if not candidates:
            assert pd.isna(out.loc[i, "v"])
            continue
        before = [c for c in candidates if c[0] <= ts]
        want = before[-1] if before else candidates[0]
        assert out.loc[i, "v"] == want[1]
        assert out.loc[i, "matched"].to_pydatetime() == want[0]


def test_asof_worked_example(spark):
    right = spark.createDataFrame([("S", BASE + dt.timedelta(hours=1), 1.0), ("S", BASE + dt.timedelta(hours=2), 2.0)],
                                  "rk string, rts timestamp_ntz, v double")
    times = [dt.timedelta(minutes=30), dt.timedelta(hours=1, minutes=59), dt.timedelta(hours=2), dt.timedelta(hours=9)]
    left = spark.createDataFrame([(i, "S", BASE + t) for i, t in enumerate(times)], "id long, key string, ts timestamp_ntz")
    got = asof_join(left, right, "key", "rk", "ts", "rts", ["v"]).orderBy("id").toPandas()["v"].tolist()
    assert got == [1.0, 1.0, 2.0, 2.0]


def test_rolling_sorts_once_and_goes_on_across_batches(spark):
    rows = [(k, t, None if t % 5 == 0 else float(k * t * t % 7)) for k in (1, 2, 3) for t in range(30)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = rolling_known(spark.createDataFrame(rows, "k int, t int, x double").repartition(2), ["k"], ["t"], "x", [2, 4])
        assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
        got = {(r.k, r.t): r for r in found.where("x > 2").collect()}  # the rows left out still count
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == sum(x is not None and x > 2 for _, _, x in rows)
    for (k, t), row in got.items():
        for n in (2, 4):
            known = [x for other, at, x in rows if other == k and at < t and x is not None][-n:]
            assert row[f"x_roll_mean_{n}"] == pytest.approx(np.mean(known) if known else 0.0)
            assert row[f"x_roll_std_{n}"] == pytest.approx(np.std(known, ddof=1) if len(known) > 1 else 0.0)
