"""Weather cleaning against plain pandas, resampling shapes, and forecast payload shapes."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pandas as pd

from coolant.plans.weather import build_clean_hourly, build_forecast_grid, build_raw_items, build_resample_5min

MEASURES = ["outdoor_temp_c", "outdoor_humidity", "outdoor_wind_speed"]


def pandas_clean(items: pd.DataFrame) -> pd.DataFrame:
    """The cleaning chain written with pandas, one station and calendar month at a time."""
    out = []
    items = items.assign(month=items["timestamp"].dt.to_period("M"))
    for _, g in items.sort_values("timestamp").groupby(["station_code", "month"], sort=False):
        g = g.copy()
        g[["outdoor_temp_c", "outdoor_humidity"]] = g[["outdoor_temp_c", "outdoor_humidity"]].interpolate(
            method="linear", limit=3)
        g["outdoor_wind_speed"] = g["outdoor_wind_speed"].fillna(0.0)
        g[MEASURES] = g[MEASURES].ffill().bfill()
        g.loc[~g["outdoor_temp_c"].between(-30, 50), "outdoor_temp_c"] = np.nan
        g["outdoor_temp_c"] = g["outdoor_temp_c"].interpolate(method="linear")
        g["outdoor_humidity"] = g["outdoor_humidity"].clip(0, 100)
        g["outdoor_wind_speed"] = g["outdoor_wind_speed"].clip(lower=0)
        out.append(g)
    return pd.concat(out)[["station_code", "timestamp", *MEASURES]]


def test_clean_hourly_matches_pandas_on_landed_data(spark, data_root):
    for folder in ("sf0.001", "odd"):
        items = build_raw_items(spark, os.path.join(data_root, folder))
        want = pandas_clean(items.toPandas()).sort_values(["station_code", "timestamp"]).reset_index(drop=True)
        got = build_clean_hourly(items).toPandas().sort_values(["station_code", "timestamp"]).reset_index(drop=True)
        assert len(got) == len(want) and len(got) > 0
        assert (got["timestamp"] == want["timestamp"]).all()
        for m in MEASURES:
            assert np.allclose(got[m].to_numpy(dtype=float), want[m].to_numpy(dtype=float), equal_nan=True), (folder, m)


def test_resample_gives_twelve_points_per_hour(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("S", base + dt.timedelta(hours=h), float(h), 50.0, None) for h in range(5)]
    rows.append(("S", base + dt.timedelta(hours=2, minutes=30), 99.0, 99.0, 9.0))  # off the hour: ignored
    df = spark.createDataFrame(rows, "station_code string, timestamp timestamp_ntz, outdoor_temp_c double, "
                                     "outdoor_humidity double, outdoor_wind_speed double")
    out = build_resample_5min(df).orderBy("timestamp").toPandas()
    assert len(out) == 12 * 4 + 1
    assert np.allclose(out["outdoor_temp_c"], np.arange(49) / 12.0)
    assert out["outdoor_wind_speed"].isna().all()


def test_forecast_payload_shapes(spark):
    def rec(ts, t):
        return {"timestamp": ts, "outdoor_temp_c": t, "outdoor_humidity": 60}

    payloads = [
        (1, json.dumps([rec("2024-01-01T00:00:00", 1.0), rec("2024-01-01 00:10:00", 2.0)])),
        (2, json.dumps({"meta": [1, 2], "hourly": [rec("2024-01-01T01:00:00", 5.0)],
                        "items": [rec("2024-01-01T09:00:00", 9.0)]})),
        (3, json.dumps(rec("2024-01-01T02:03:00", 7.0))),
        (4, json.dumps({"rows": "not a list", "note": "no records"})),
        (5, "{not json"),
        (6, json.dumps([rec("2024-01-01T03:00:00", 1.0), rec("2024-01-01T03:00:00", 8.0),
                        rec("2024-01-01T03:05:00", None)])),
    ]
    df = spark.createDataFrame([(i, 10, dt.datetime(2024, 1, 1), p) for i, p in payloads],
                               "forecast_id long, site_id long, issued_at timestamp_ntz, payload string")
    out = build_forecast_grid(df).toPandas()
    counts = out.groupby("forecast_id").size().to_dict()
    assert counts == {1: 3, 2: 1, 3: 1, 6: 2}
    one = out[out.forecast_id == 1].sort_values("timestamp")["outdoor_temp_c"].tolist()
    assert one == [1.0, 1.0, 2.0]
    assert out[out.forecast_id == 2]["outdoor_temp_c"].tolist() == [5.0]
    # A single record at 02:03 gives the grid point 02:00, which no record precedes.
    three = out[out.forecast_id == 3]
    assert three["timestamp"].tolist() == [pd.Timestamp("2024-01-01 02:00:00")] and three["outdoor_temp_c"].isna().all()
    six = out[out.forecast_id == 6].sort_values("timestamp")["outdoor_temp_c"].tolist()
    assert six[0] == 1.0 and pd.isna(six[1])


def test_degree_days_take_the_mean_of_the_day(spark):
    from coolant.plans.weather import build_degree_days

    rows = [("a", "2024-07-01 00:00", 20.0), ("a", "2024-07-01 23:00", 30.0), ("a", "2024-07-01 12:00", None),
            ("a", "2024-07-02 00:00", 10.0), ("b", "2024-07-01 00:00", None)]
    table = spark.createDataFrame(rows, "station_code string, t string, outdoor_temp_c double").selectExpr(
        "station_code", "cast(t as timestamp_ntz) as timestamp", "outdoor_temp_c")
    found = {(r.station_code, r.timestamp.day, r.timestamp.hour): r.cooling_degree_days for r in build_degree_days(table).collect()}
    assert found == {("a", 1, 0): 7.0, ("a", 1, 23): 7.0, ("a", 1, 12): 7.0, ("a", 2, 0): 0.0, ("b", 1, 0): None}


def test_last_observed_looks_at_earlier_rows_only(spark, monkeypatch):
    from coolant.plans import weather

    rows = [(1, 0, 5.0, None, 1.0), (1, 5, None, 40.0, None), (1, 10, 7.0, None, 3.0), (2, 0, 9.0, 9.0, 9.0)]
    table = spark.createDataFrame(rows, "forecast_id long, m int, outdoor_temp_c double, outdoor_humidity double, "
                                        "outdoor_wind_speed double").selectExpr(
        "forecast_id", "make_timestamp_ntz(2024, 1, 1, 0, m, 0) as timestamp", "* except (forecast_id, m)")
    monkeypatch.setattr(weather, "weather_forecast_ingest", lambda spark, data_dir: table)
    found = {(r[0], r[1].minute): tuple(r[2:]) for r in weather.last_observed(spark, "").collect()}
    assert found == {(1, 0): (20.0, 50.0, 0.0), (1, 5): (5.0, 50.0, 1.0), (1, 10): (5.0, 40.0, 1.0), (2, 0): (20.0, 50.0, 0.0)}


def test_stacked_weather_keeps_every_row(spark, small_dir):
    from coolant.plans import weather

    found = {r[0]: r for r in weather.union_batches(spark, small_dir).groupBy("source").agg(
        {"*": "count", "forecast_id": "count", "station_code": "count"}).withColumnRenamed("count(1)", "rows").collect()}
    assert found["observed"]["rows"] == weather.weather_hourly_clean(spark, small_dir).count()
    assert found["observed"]["count(forecast_id)"] == 0
    assert found["forecast"]["rows"] == weather.weather_forecast_ingest(spark, small_dir).count()


def test_null_counts_add_up(spark, small_dir):
    from coolant.plans import weather

    found = weather.null_profile(spark, small_dir).toPandas()
    clean = weather.weather_hourly_clean(spark, small_dir).toPandas()
    after = found[found.stage == "clean"].set_index(["station_code", "column_name"])
    for station, own in clean.groupby("station_code"):
        for column in ("outdoor_temp_c", "outdoor_humidity", "outdoor_wind_speed"):
            counts = after.loc[(station, column)]
            assert (counts.nulls, counts.present) == (own[column].isna().sum(), own[column].notna().sum())
    totals = (found.nulls + found.present).groupby([found.station_code, found.stage]).nunique()
    assert (totals == 1).all() and found.groupby("stage").nulls.sum()["raw"] > found.groupby("stage").nulls.sum()["clean"]
