"""Order-dependent operators on keyed series: interpolation, fills, lags and rolling stats.

All are window functions partitioned by the series keys, or take their rows in that order. Look-ahead uses ``lead`` or a
descending running frame instead of a frame ending at unbounded following, so each window is a
single pass over the sorted partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolant.session import ship_package


def _window(keys: Sequence[str], order: Sequence[str], descending: bool = False):
    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(*keys).orderBy(*order_cols)


def running(keys, order, descending=False):
    """Frame from the first row of the series to the current row."""
    return _window(keys, order, descending).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def past(keys, order):
    """Frame of all strictly earlier rows of the series."""
    return _window(keys, order).rowsBetween(Window.unboundedPreceding, -1)


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       columns: Sequence[str], limit: int | None = None,
                       position_col: str | None = None) -> DataFrame:
    """Linear interpolation by row position, one column at a time.

    Within a run of NULLs between two known values, the first ``limit`` NULLs (all of them
    when ``limit`` is None) take values on the straight line between the two known values.
    Trailing NULLs repeat the last known value for up to ``limit`` rows; leading NULLs stay.
    """
    pos = "__pos"
    base = df.withColumn(pos, F.row_number().over(_window(keys, order)))
    if position_col:
        base = base.withColumn(position_col, F.col(pos))
    out = {}
    for c in columns:
        # Both neighbours are found in the same order, so a task sorts and holds its rows only once.
        known = f"IF(`{c}` IS NOT NULL, struct({pos} AS p, `{c}` AS v), NULL)"
        out[f"__prev_{c}"] = F.last(F.expr(known), ignorenulls=True).over(running(keys, order))
        out[f"__next_{c}"] = F.expr(f"lead({known}) IGNORE NULLS").over(_window(keys, order))
    base = base.withColumns(out)
    filled = {}
    for c in columns:
        prev, nxt = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
        gap = F.col(pos) - prev["p"]
        within = F.lit(True) if limit is None else gap <= F.lit(limit)
        line = prev["v"] + (nxt["v"] - prev["v"]) * gap / (nxt["p"] - prev["p"])
        filled[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                     .when(prev.isNotNull() & nxt.isNotNull() & within, line)
                     .when(prev.isNotNull() & nxt.isNull() & within, prev["v"]))
    base = base.withColumns(filled)
    drop = [pos] + [f"__prev_{c}" for c in columns] + [f"__next_{c}" for c in columns]
    return base.drop(*drop)


def fill_forward_backward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                          columns: Sequence[str]) -> DataFrame:
    """Each NULL takes the latest earlier known value, or else the first later one."""
    fwd = running(keys, order)
    bwd = running(keys, order, descending=True)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd))
        for c in columns})


def last_known_before(keys, order, column: str, default=None) -> Column:
    """Latest non-NULL value among strictly earlier rows, else ``default``."""
    value = F.last(column, ignorenulls=True).over(past(keys, order))
    return value if default is None else F.coalesce(value, F.lit(default))


def lag_known(keys, order, column: str, n: int, default: float = 0.0) -> Column:
    """The n-th latest non-NULL earlier value; the earliest known if fewer; else ``default``."""
    if n < 1:
        raise ValueError("lag must be at least 1")
    w = _window(keys, order)
    lagged = F.expr(f"lag(`{column}`, {n}) IGNORE NULLS").over(w)
    earliest = F.first(column, ignorenulls=True).over(past(keys, order))
    return F.coalesce(lagged, earliest, F.lit(default))


def rolling_before(place: np.ndarray, values: np.ndarray, carried: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of the last n known values before each row, for each n, as columns.

    Rows follow one another; ``place`` counts from 1 in each series and NaN is unknown. ``carried`` has the known
    values that came before, as the second result has them for the rows that follow.
    """
    heads = place == 1
    if heads[0]:
        carried = carried[:0]
    known, series = ~np.isnan(values), np.cumsum(heads) - heads[0]
    found = np.concatenate([carried, values[known]])
    series_of = np.concatenate([np.zeros(len(carried), int), series[known]])
    end = len(carried) + np.cumsum(known) - known
    count = end - np.searchsorted(series_of, series)
    out = np.zeros((len(values), 2 * len(sizes)))
    for i, n in enumerate(sizes):
        latest, outside = np.concatenate([np.zeros(n), found]), n - np.minimum(count, n)
        total, mean, squares = np.zeros((3, len(values)))
        for nth in range(n):  # the oldest value first, for all rows at once
            value = latest[end + nth]
            if nth < outside.max():
                value = np.where(nth < outside, 0.0, value)
            total += value
            delta = value - mean
            share = delta / np.maximum(nth + 1 - outside, 1)
            mean += share
            squares += delta * (delta - share)
        number = n - outside
        out[:, 2 * i] = total / np.maximum(number, 1)
        out[:, 2 * i + 1] = np.sqrt(squares / np.maximum(number - 1, 1))
    return out, found[series_of == series[-1]][-max(sizes):]


def rolling_known(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str,
                  sizes: Sequence[int], prefix: str | None = None) -> DataFrame:
    """Mean and sample deviation of the last n known earlier values, for each n.

    Spark sorts each series and its rows pass through in that order, so a task holds the values of one
    batch and the n before it. Equal values have deviation 0, whatever came before them. Undefined
    statistics (no values, or the deviation of a single value) are 0.0.
    """
    prefix = prefix or column
    names = [f"{prefix}_roll_{statistic}_{n}" for n in sizes for statistic in ("mean", "std")]
    ship_package(df.sparkSession)

    def statistics(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        carried, last = np.empty(0), 0
        for place, value in batches:
            place = place.to_numpy()
            if not len(place):
                yield pd.DataFrame(columns=names, dtype=float)
                continue
            if ((place != 1) & (np.diff(place, prepend=last) != 1)).any():
                raise RuntimeError("rows of a series are out of order")
            found, carried = rolling_before(place, value.to_numpy(float), carried, sizes)
            last = place[-1]
            yield pd.DataFrame(found, columns=names)

    # Results depend on the rows before, so filters must not be moved in front of the function.
    rolling = F.pandas_udf(statistics, ", ".join(f"`{name}` double" for name in names)).asNondeterministic()
    placed = df.withColumn("__place", F.row_number().over(_window(keys, order)))
    placed = placed.withColumn("__rolling", rolling("__place", F.col(column).cast("double")))
    return placed.withColumns({name: F.col("__rolling")[name] for name in names}).drop("__place", "__rolling")


def mark_runs(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, carried: Sequence[str],
              tie: str, run_col: str = "run") -> DataFrame:
    """Cut each series of ``rows`` into runs at the events of a second table.

    ``run_col`` counts the events of the series at or before the row's time. The ``carried`` columns
    come from the latest of them (ties: the largest ``tie``), and are NULL before the first. Running
    sums that start anew at each event take ``run_col`` as a further key.
    """
    marks = events.select(*keys, time, F.lit(0).alias("__row"), F.col(tie).alias("__tie"),
                          F.struct(*carried).alias("__event"))
    both = rows.withColumn("__row", F.lit(1)).unionByName(marks, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(time, "__row", "__tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumns({run_col: F.count("__event").over(so_far), "__event": F.last("__event", ignorenulls=True).over(so_far)})
    return both.where("__row = 1").select(*rows.columns, run_col, *(F.col(f"__event.{c}").alias(c) for c in carried))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by`` (a per-key top-1).

    Implemented as an aggregate of ``min_by`` on a sortable composite key, so partial
    aggregation runs before the shuffle and no per-key sort is needed.
    """
    rank_key = F.struct(*order_by)
    aggs = [F.min_by(c, rank_key).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)
