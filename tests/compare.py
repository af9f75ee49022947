"""Helpers to compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns, key) -> list[tuple]:
    d = df[list(columns)].sort_values(list(key), kind="stable")
    return [tuple(_norm(v) for v in row) for row in d.astype(object).itertuples(index=False)]


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key, rel: float = 1e-9, abs_tol: float = 1e-9):
    columns = list(want.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got, columns, key), rows_of(want, columns, key)
    for a, b in zip(g, w):
        for col, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or (
                    x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)), (col, a, b)
            else:
                assert x == y, (col, a, b)
