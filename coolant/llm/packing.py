"""Packing documents into training sequences of fixed length, best fit first.

Packing works in supersteps, one for each document length from the longest down. Documents are
sorted by length with a range partitioning; a document's place in that order is its rank. In a
superstep the documents of one length sweep over the open gaps in ascending order, starting at
the successor of that length (the smallest gap that holds it). Their ranks settle who gets which
gap, the gaps shrink, and the next superstep follows. Documents that find no gap open sequences.

Lengths are whole numbers up to the capacity, so both sorted orders consist of runs of equal
values. A sweep moves whole runs, and the plan of all supersteps has a size that depends on the
capacity only. Every task then looks its documents' ranks up in that plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from coolant.llm import byte_bpe, columns


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode documents, close each with ``end_id``, and cut those longer than ``capacity``.

    Pieces have ``capacity`` tokens except the first, which takes the rest. Columns: the id, piece,
    start, length, ids_crc32, and with ``keep_ids`` the ids themselves. A null text is empty: its
    piece holds the end id alone.
    """
    columns.prepare(docs.sparkSession)
    vocabulary = byte_bpe.send_vocabulary(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.load(vocabulary.value)
        for batch in batches:
            for part in columns.slices(batch, "text"):
                ids, at = bpe.encode(*columns.flat(part.column("text")))
                row, piece, start, length, crc, kept = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for k, (c, d) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i)
                        piece.append(k)
                        start.append(c)
                        length.append(d - c)
                        crc.append(zlib.crc32(own[c:d].tobytes()))
                        if keep_ids:
                            kept.append(own[c:d].astype(np.int32))
                out = [part.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    out, names = [*out, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.record_batch(out, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def plan_supersteps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each length go: rows (rank, length, sequence, per_sequence, offset).

    ``counts`` has the number of documents by length. Ranks count documents from the longest to
    the shortest. Documents from ``rank`` on (up to the next row's rank) fill sequences from
    ``sequence`` on, ``per_sequence`` in each, one behind the other from ``offset``.
    """
    plan = []
    gaps: list[int] = []  # open gap sizes, ascending
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, number) by gap size
    rank = opened = 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            successor = bisect_left(gaps, length)
            if successor < len(gaps):
                gap = gaps[successor]
                first, number = runs[gap].pop()
                if not runs[gap]:
                    gaps.pop(successor)
            else:
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = gap // length
            placed = min(left, number * each)
            plan.append((rank, length, first, each, capacity - gap))
            full, rest = divmod(placed, each)
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + (rest > 0), number - full - (rest > 0))
            rank += placed
            left -= placed
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. All other columns stay. Pieces of equal
    length, repeated rows included, may take each other's places. An empty table stays empty.
    """
    spark = pieces.sparkSession
    columns.prepare(spark)
    # Both steps are written: the first so that sorting doesn't encode again, the second because
    # ranks must stay the same when a task is repeated.
    pieces = columns.staged(pieces)
    ordered = columns.staged(pieces.repartitionByRange(F.desc("length"), F.xxhash64(*pieces.columns)).sortWithinPartitions(
        F.desc("length")).withColumn("_place", F.monotonically_increasing_id()))
    counts = {r[0]: r[1] for r in ordered.groupBy("length").count().collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    # A place is the partition's number and, in its lower 33 bits, the row's number in it.
    sizes = ordered.groupBy(F.shiftright("_place", 33).alias("part")).count().orderBy("part").collect()
    before = np.zeros(sizes[-1][0] + 2 if sizes else 1, np.int64)
    for part, size in sizes:
        before[part + 1] = size
    plan = np.array(plan_supersteps(counts, capacity), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast((np.cumsum(before), plan))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, steps = shared.value
        for batch in batches:
            place = batch.column("_place").to_numpy()
            ranks = before[place >> 33] + (place & (1 << 33) - 1)
            first_rank, length, first, each, offset = steps[np.searchsorted(steps[:, 0], ranks, side="right") - 1].T
            nth = ranks - first_rank
            out = [*batch.columns[:-1], pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.record_batch(out, [*batch.schema.names[:-1], "sequence_id", "offset"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ordered.mapInArrow(run, StructType([*pieces.schema.fields, *added]))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Token ids take the most room by far, so with ``keep_ids`` pieces are numbered and stored once,
    only numbers and lengths are packed, and each piece then gets its place.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, keep_ids)
    if not keep_ids:
        return pack(pieces, capacity).withColumnRenamed("id", id_col)
    pieces = columns.staged(pieces.withColumn("number", F.monotonically_increasing_id()))
    places = pack(pieces.select("number", "length"), capacity).drop("length")
    return pieces.join(places, "number").drop("number").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
