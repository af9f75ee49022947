"""As-of join: attach to each left row the latest right row at or before its time.

Spark has no as-of join, and a union with a window partitioned by the right key would put
every reading of a busy station into one task. Instead each right row is given its validity
interval [t, next t) and is replicated into the fixed-size time buckets that interval
touches; left rows then equi-join on (key, bucket) and keep the one interval that contains
them. The join is a plain shuffle (or broadcast) join on a composite key, so a hot key is
spread over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coolant.functions.timecols import epoch_micros


def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_ts: str, right_ts: str, right_columns: Sequence[str],
              bucket_seconds: int = 3600, before_first: str = "first",
              matched_ts_col: str | None = None) -> DataFrame:
    """Left rows with the right row whose time is the latest at or before theirs.

    ``before_first`` decides left rows earlier than every right row of their key: ``first``
    takes the key's earliest right row, ``null`` leaves them unmatched. A key without right
    rows gives NULLs. Right rows must be unique per key and time.
    """
    b_us = bucket_seconds * 1_000_000
    w = Window.partitionBy("__asof_rk").orderBy("__asof_rt")
    r = right.select(F.col(right_key).alias("__asof_rk"), epoch_micros(right_ts).alias("__asof_rt"),
                     F.col(right_ts).alias("__asof_rts"), *right_columns)
    # One row: the span of all right rows. Intervals at the ends of a key reach to its ends, and left
    # times outside are moved there, so left rows need no bounds of their own key.
    span = F.broadcast(r.agg(F.min("__asof_rt").alias("__asof_lo"), F.max("__asof_rt").alias("__asof_hi")))
    r = r.withColumns({"__asof_next": F.lead("__asof_rt").over(w), "__asof_nth": F.row_number().over(w)}).join(span, how="left")
    start = F.col("__asof_rt")
    if before_first == "first":
        start = F.when(F.col("__asof_nth") == 1, F.col("__asof_lo")).otherwise(start)
    r = r.withColumns({"__asof_from": start, "__asof_to": F.coalesce("__asof_next", F.col("__asof_hi") + 1)})
    r = r.withColumn("__asof_b", F.explode(F.sequence(F.floor(F.col("__asof_from") / b_us),
                                                      F.floor((F.col("__asof_to") - 1) / b_us))))
    probe = F.least(epoch_micros(left_ts), "__asof_hi")
    if before_first == "first":
        probe = F.greatest(probe, "__asof_lo")
    l = left.join(span, how="left").withColumn("__asof_probe", probe).drop("__asof_lo", "__asof_hi").withColumn(
        "__asof_pb", F.floor(F.col("__asof_probe") / b_us))
    # Names are unique across both sides, so the condition uses plain column names.
    cond = ((F.col("__asof_pb") == F.col("__asof_b")) & (F.col(left_key) == F.col("__asof_rk"))
            & (F.col("__asof_from") <= F.col("__asof_probe")) & (F.col("__asof_probe") < F.col("__asof_to")))
    joined = l.join(r.drop("__asof_lo", "__asof_hi"), cond, "left")
    out = [F.col(c) for c in left.columns] + [F.col(c) for c in right_columns]
    if matched_ts_col:
        out.append(F.col("__asof_rts").alias(matched_ts_col))
    return joined.select(*out)
