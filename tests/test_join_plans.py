"""Joins with tables that grow while they are made: these must not be broadcast, however small their source is."""

from __future__ import annotations

import re

import pytest

from coolant.plans import features

QUERIES = [
    "prediction_bounds",
    "quantile_interval",
    "residual_interval",
    "rolling_features",
    "sequence_windows",
    "forecast_accuracy",
    "weather_features",
    "calendar_features",
    "diff_features",
    "features_by_name",
    "lag_features",
]


def broadcast_keys(table) -> list[str]:
    """The left keys of every broadcast join in a table's plan."""
    return re.findall(r"BroadcastHashJoin \[([^\]]*)\]", table._jdf.queryExecution().executedPlan().toString())


def test_feature_table_joins_weather_without_broadcast(spark, small_dir):
    assert not [keys for keys in broadcast_keys(features.build_feature_table(spark, small_dir)) if "timestamp" in keys]


@pytest.mark.parametrize("name", QUERIES)
def test_query_joins_weather_without_broadcast(spark, small_dir, name):
    assert not [keys for keys in broadcast_keys(getattr(features, name)(spark, small_dir)) if "timestamp" in keys]
