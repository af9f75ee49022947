"""Regular time grids per series: generation, linear resampling and forward resampling.

Grids are generated one day-sized chunk per row and then exploded, so no single array grows
with the length of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coolant.functions.timecols import epoch_micros, epoch_seconds, from_epoch_micros, from_epoch_seconds

CHUNK_SECONDS = 86_400


def resample_linear(df: DataFrame, keys: Sequence[str], ts_col: str, columns: Sequence[str],
                    step_seconds: int) -> DataFrame:
    """Upsample rows to a finer regular grid by linear interpolation in time.

    The grid runs from the first to the last row of each series; rows are expected on the
    grid and unique per key and time. Each measure is interpolated on its own between its
    nearest earlier and later known values; before its first known value it stays NULL, after
    its last that value repeats.
    """
    w = Window.partitionBy(*keys).orderBy(ts_col)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*keys).orderBy(F.col(ts_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    t = epoch_seconds(ts_col)
    base = df.select(*keys, F.col(ts_col), *columns).withColumn("__t", t)
    extra = {"__next_t": F.lead("__t").over(w)}
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("__t").alias("t"), F.col(c).alias("v")))
        extra[f"__p_{c}"] = F.last(known, ignorenulls=True).over(incl)
        extra[f"__n_{c}"] = F.last(known, ignorenulls=True).over(later)
    base = base.withColumns(extra)
    n_steps = F.when(F.col("__next_t").isNull(), F.lit(0)).otherwise(
        F.floor((F.col("__next_t") - F.col("__t")) / step_seconds) - 1)
    # Gaps longer than a chunk are split so no single array is unbounded.
    per_chunk = max(1, CHUNK_SECONDS // step_seconds)
    base = base.withColumn("__last", n_steps.cast("long")).withColumn(
        "__c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("__last") / per_chunk))))
    lo = F.col("__c") * per_chunk
    hi = F.least(F.col("__last"), lo + per_chunk - 1)
    base = base.withColumn("__k", F.explode(F.sequence(lo, hi)))
    g = F.col("__t") + F.col("__k") * step_seconds
    out = [*keys, from_epoch_seconds(g).alias(ts_col)]
    for c in columns:
        p, n = F.col(f"__p_{c}"), F.col(f"__n_{c}")
        line = p["v"] + (n["v"] - p["v"]) * (g - p["t"]) / (n["t"] - p["t"])
        out.append(F.when(p.isNull(), F.lit(None).cast("double"))
                   .when(n.isNull() | (g == p["t"]), p["v"])
                   .otherwise(line).alias(c))
    return base.select(*out)


def resample_forward(df: DataFrame, keys: Sequence[str], ts_col: str, columns: Sequence[str],
                     step_seconds: int) -> DataFrame:
    """Forward-fill rows onto a regular grid.

    The grid runs from the first timestamp floored to the step to the last timestamp. Each
    grid point takes the measures of the latest row at or before it (NULL cells stay NULL);
    a point before the first row has NULL measures. Rows must be unique per key and time.
    """
    step_us = step_seconds * 1_000_000
    w = Window.partitionBy(*keys).orderBy("__ts")
    base = df.select(*keys, F.col(ts_col).alias("__ts"), *columns).withColumns({
        "__us": epoch_micros("__ts"),
    })
    base = base.withColumns({
        "__next_us": F.lead("__us").over(w),
        "__first": F.row_number().over(w) == 1,
    })
    first_pt = F.floor(F.col("__us") / step_us) * step_us
    start = F.ceil(F.col("__us") / step_us) * step_us
    end = F.when(F.col("__next_us").isNull(), F.floor(F.col("__us") / step_us) * step_us) \
        .otherwise(F.floor((F.col("__next_us") - 1) / step_us) * step_us)
    per_chunk = max(1, CHUNK_SECONDS // step_seconds)
    spans = base.withColumns({"__lo": start, "__hi": end, "__f": first_pt})
    pts = (spans.where(F.col("__hi") >= F.col("__lo"))
           .withColumn("__n", F.floor((F.col("__hi") - F.col("__lo")) / step_us))
           .withColumn("__c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("__n") / per_chunk))))
           .withColumn("__k", F.explode(F.sequence(F.col("__c") * per_chunk,
                                                   F.least(F.col("__n"), F.col("__c") * per_chunk + per_chunk - 1))))
           .select(*keys, (F.col("__lo") + F.col("__k") * step_us).alias("__g"), *columns))
    # The floored first point, when the first row is off the grid, has no row at or before it.
    lead_in = (spans.where(F.col("__first") & (F.col("__f") < F.col("__us")))
               .select(*keys, F.col("__f").alias("__g"),
                       *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns]))
    both = pts.unionByName(lead_in)
    return both.select(*keys, from_epoch_micros(F.col("__g")).alias(ts_col), *columns)
