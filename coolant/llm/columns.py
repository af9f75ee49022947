"""Text columns as flat NumPy arrays, in slices of bounded size.

Python operators of this package receive Arrow batches. These helpers cut a batch into slices
of a few megabytes (a longer text gets a slice of its own) and expose a slice's texts as one
byte array with offsets, so statistics run over all texts of a slice at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from coolant.session import checkpoint_dir, ship_package

SLICE_BYTES = 1 << 20
BATCH_ROWS = 500

_BLANKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors, and send texts there in batches of few rows.

    Spark's usual 10,000 rows for each batch would take hundreds of megabytes of long texts.
    """
    ship_package(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


_noting: list[list[DataFrame]] = []


@contextmanager
def noted(tables: list[DataFrame]) -> Iterator[None]:
    """Add every table that ``staged`` stores meanwhile to ``tables``."""
    _noting.append(tables)
    try:
        yield
    finally:
        _noting.pop()


def staged(frame: DataFrame, **options: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Like ``checkpoint``, this keeps what is costly or must not change; the files are compressed.
    ``options`` go to the Parquet writer.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4()}"
    frame.write.options(**options).parquet(path)
    stored = spark.read.schema(frame.schema).parquet(path)
    stored.staged_in = path
    for tables in _noting:
        tables.append(stored)
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the files of a table that ``staged`` returned, once nothing reads them any more."""
    path = stored.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(stored.staged_in)
    path.getFileSystem(stored.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def utf8(column: pa.Array) -> pa.Array:
    """The column as 64-bit-offset binary; nulls become empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_binary(column.type) else column
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(utf8(column)).to_numpy(zero_copy_only=False)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of ``batch`` with at most ``limit`` text bytes, one row at least."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(byte_lengths(batch.column(text)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each text in it (one more than texts)."""
    column = utf8(column)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts`` (one more start than sums); empty parts give 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, dtype=None if values.dtype.kind == "f" else np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def words_only(text: str | None) -> bytes:
    """The lower-cased words of a text in UTF-8, without ASCII punctuation, with single blanks around them."""
    return b" " + b" ".join((text or "").lower().encode().translate(_BLANKS).split()) + b" "
