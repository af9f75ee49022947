"""Removing long byte strings that occur more than once anywhere in a corpus.

1. Every window of ``length`` bytes has an anchor, the place in it where a hash of 32 bytes is
   smallest, so equal windows have equal anchors. Neighbouring windows with the same anchor form
   one stretch. An anchor that occurs once has no repeats. If all stretches around an anchor are
   equal, all their windows repeat. This settles most of the corpus with a few numbers per stretch.
2. The remaining stretches, where repeated and other text meet, are grouped by anchor. Their
   suffixes are sorted in two stages (``suffix_array``), and windows whose neighbours in that order
   share a prefix of ``length`` bytes repeat.
3. Around an anchor with very many different stretches, one task can't hold them all. There,
   stretches are compared by digests that Spark counts, and divided where they differ.
4. Bytes under a repeated window are removed from each document.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coolant.llm import columns
from coolant.llm.chunk_encode import HASHED_BYTES, rolling_hash
from coolant.llm.suffix_array import repeated_starts

SEGMENT = 1 << 20  # windows of a long text that are looked at together
CROWD = 1000  # stretches around an anchor that one task still sorts
BLOCK_BYTES = 1 << 19  # text sorted at a time
PART_WIDTHS = 24, 4, 1  # windows in a part of a crowded anchor's stretch, the last one 1
END = b"\xff"  # in no UTF-8 text


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the last place where the hash of 32 bytes is smallest."""
    span = length - HASHED_BYTES + 1
    n = len(data) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    hashes = rolling_hash(data)[HASHED_BYTES - 1:].astype(np.uint64)
    ranked = hashes << np.uint64(32) | np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    # The minimum of each ``span`` values: of the rest of its block and the beginning of the next.
    blocks = np.full(-(-len(ranked) // span) * span, ~np.uint64(0))
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[span - 1:span - 1 + n])
    return (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Rows (text, first, last, anchor key, stretch key); first and last window count bytes from the text's start."""
    import xxhash

    raw = data.tobytes()
    for start in range(0, len(data), SEGMENT):
        found = anchors(data[start:start + SEGMENT + length - 1], length) + start
        if not len(found):
            continue
        window = np.arange(start, start + len(found))
        text = np.searchsorted(offsets, window, side="right") - 1
        inside = window + length <= offsets[text + 1]
        window, text, found = window[inside], text[inside], found[inside]
        if not len(window):
            continue
        first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])]))
        last = np.append(first[1:], len(window)) - 1
        for t, a, b, at, base in zip(text[first].tolist(), window[first].tolist(), window[last].tolist(),
                                     found[first].tolist(), offsets[text[first]].tolist()):
            # The anchor's place in the stretch is part of its key.
            yield (t, a - base, b - base, xxhash.xxh3_64_intdigest(raw[at:at + HASHED_BYTES]) - (1 << 63),
                   xxhash.xxh3_64_intdigest(raw[a:b + length], at - a) - (1 << 63))


def _find_stretches(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch, "text", SEGMENT):
                found = list(stretches(*columns.flat(part.column("text")), length))
                text, *rest = zip(*found) if found else [()] * 5
                yield pa.record_batch([part.column("row").take(pa.array(text, pa.int64())),
                                       *(pa.array(x, pa.int64()) for x in rest)], ["row", "first", "last", "anchor", "stretch"])

    return texts.mapInArrow(run, "row long, first long, last long, anchor long, stretch long")


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of ``wanted`` stretches (row, first, last, anchor, crowded) as a column ``bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch, "text", SEGMENT):
                rows = []
                for row, text, wants in zip(*(part.column(c) for c in ("row", "text", "wants"))):
                    own = text.as_py().encode()
                    rows += [(row.as_py(), w["first"], w["last"], w["anchor"], w["crowded"], own[w["first"]:w["last"] + length])
                             for w in wants.as_py()]
                values = zip(*rows) if rows else [()] * 6
                kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
                yield pa.record_batch([pa.array(v, kind) for v, kind in zip(values, kinds)],
                                      ["row", "first", "last", "anchor", "crowded", "bytes"])

    wants = wanted.groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor", "crowded")).alias("wants"))
    return texts.join(wants, "row").select("row", "text", "wants").mapInArrow(
        run, "row long, first long, last long, anchor long, crowded boolean, bytes binary")


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def _promising(group: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, bytes]]:
    """Stretches (row, first, bytes) around one anchor, cut down to windows that may repeat.

    Windows that begin in the same band, counted from the anchor, share a core. Equal windows have
    equal cores, so a band whose core nothing else in the group has needs no sorting.
    """
    if len(group) < 2:
        return []
    begin = int(anchors(np.frombuffer(group[0][2][:length], np.uint8), length)[0])
    mark = group[0][2][begin:begin + HASHED_BYTES]
    band, cores, seen = length // 4, [], Counter()
    for _, _, own in group:
        at, own_cores = own.rfind(mark, 0, length), {}
        for latest in range(at, -1, -band):
            # Windows that begin at ``latest`` or up to ``band - 1`` bytes before it.
            low, high = max(latest - band + 1, 0), min(latest, len(own) - length)
            if low <= high:
                own_cores[low, high] = own[latest:latest - band + 1 + length]
        seen.update(own_cores.values())
        cores.append(own_cores)
    kept = []
    for (row, first, own), own_cores in zip(group, cores):
        ranges = [(0, len(own) - length)] if not own_cores else sorted(r for r, core in own_cores.items() if seen[core] > 1)
        merged = []
        for low, high in ranges:
            if merged and merged[-1][1] + 1 == low:
                low = merged.pop()[0]
            merged.append((low, high))
        kept += [(row, first + low, own[low:high + length]) for low, high in merged]
    return kept


def _sort_suffixes(cut: DataFrame, length: int) -> DataFrame:
    """Repeated windows (row, first, last) among stretches with the same anchor."""
    def repeats(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        text = END.join(own for _, _, own in rows)
        begins = np.cumsum([0, *(len(own) + 1 for _, _, own in rows)])
        starts = np.zeros(len(text), bool)
        for begin, (_, _, own) in zip(begins, rows):
            starts[begin:begin + len(own) - length + 1] = True
        first, last = _runs(repeated_starts(text, length, starts) if len(rows) > 1 else starts[:0])
        of = np.searchsorted(begins, first, side="right") - 1
        row, base = (np.array([r[i] for r in rows], np.int64)[of] for i in (0, 1))
        return pa.record_batch([pa.array(row), pa.array(base + first - begins[of]), pa.array(base + last - begins[of])],
                               ["row", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Anchors come one after the other; as many whole groups as fit are sorted together.
        block, group, anchor = [], [], None
        for batch in batches:
            for row, first, own_anchor, own in zip(*(batch.column(c).to_pylist() for c in ("row", "first", "anchor", "bytes"))):
                if own_anchor != anchor:
                    block, group, anchor = block + _promising(group, length), [], own_anchor
                    if sum(len(own) for _, _, own in block) > BLOCK_BYTES:
                        yield repeats(block)
                        block = []
                group.append((row, first, own))
        yield repeats(block + _promising(group, length))

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "row long, first long, last long")


def _count_parts(cut: DataFrame, length: int) -> DataFrame:
    """The same as ``_sort_suffixes``, by counting digests of ever smaller parts of the stretches.

    A part has the windows that begin in one slot, counted from the anchor. Its core is what they all
    share. If nothing else has that core, none of its windows repeats; if another part is equal, all
    do. Only one part of each kind that shares its core with other kinds is divided further.
    """
    found = None
    parts = cut.select("row", "first", F.lit(None).cast("long").alias("at"), "bytes")
    for width in PART_WIDTHS:
        parts = columns.staged(_divide(parts, length, width))
        kinds = parts.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one"))
        equal = parts.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select("row", "first", "last")
        found = equal if found is None else found.union(equal)
        several = kinds.groupBy("core").agg(F.count("*").alias("k")).where("k > 1")
        parts = parts.join(kinds.join(several, "core").select("one.*"), ["row", "first"]).select("row", "first", "at", "bytes")
    return found


def _divide(parts: DataFrame, length: int, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for row, first, at, own in zip(*(batch.column(c).to_pylist() for c in ("row", "first", "at", "bytes"))):
                if at is None:
                    at = first + int(anchors(np.frombuffer(own[:length], np.uint8), length)[0])
                begin, n = 0, len(own) - length + 1
                while begin < n:
                    slot = begin - (first + begin - at) % width
                    end = min(slot + width, n)
                    text = own[begin:end - 1 + length]
                    rows.append((row, first + begin, first + end - 1, at,
                                 xxhash.xxh3_128_digest(own[slot + width - 1:slot + length]),
                                 xxhash.xxh3_128_digest(text, begin - slot), text))
                    begin = end
            values = zip(*rows) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.binary()] * 3
            yield pa.record_batch([pa.array(v, kind) for v, kind in zip(values, kinds)],
                                  ["row", "first", "last", "at", "core", "whole", "bytes"])

    return parts.mapInArrow(run, "row long, first long, last long, at long, core binary, whole binary, bytes binary")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Rows (row, first, last): runs of windows of ``length`` bytes that also start elsewhere, from (row, text)."""
    found = columns.staged(_find_stretches(texts, length))
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("low"),
                                         F.max("stretch").alias("high")).where("n > 1")
    # Stored first: Spark splits a frequent anchor's rows over tasks only if both sides of the join are plain.
    shared = columns.staged(shared.select("anchor", (F.col("low") == F.col("high")).alias("alike")))
    found = columns.staged(found.join(shared, "anchor"))
    settled = found.where("alike").select("row", "first", "last")

    open_ = found.where("not alike")
    kinds = open_.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
    kinds = columns.staged(kinds)
    copies = open_.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select("row", "first", "last")
    crowded = kinds.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    cut = columns.staged(_cut_out(texts, kinds.join(crowded, "anchor").select("one.*", "anchor", "crowded"), length))
    return settled.union(copies).union(_sort_suffixes(cut.where("not crowded"), length)).union(
        _count_parts(cut.where("crowded"), length))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   keep_text: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs``.

    One row per row of ``docs``: the id, n_bytes, n_removed, n_spans, kept_sha256, ``carried`` columns, and
    with ``keep_text`` what is left as ``kept_text`` (a character that a cut splits is left out). Null texts
    are empty. ``docs`` is read once and stored with row numbers, by which the steps find its texts again.
    """
    if length < HASHED_BYTES:
        raise ValueError(f"strings must have {HASHED_BYTES} bytes at least")
    columns.prepare(docs.sparkSession)
    texts = columns.staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.col(id_col).alias("id"), *(F.col(c).alias(f"carried_{c}") for c in carried)))
    windows = repeated_windows(texts.select("row", "text"), length).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("windows"))
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", *carried, *["kept_text"] * keep_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch, "text", SEGMENT):
                rows, kept = [], []
                for text, spans in zip(part.column("text"), part.column("windows")):
                    own = np.frombuffer(text.as_py().encode(), np.uint8)
                    change = np.zeros(len(own) + 1, np.int64)
                    for w in spans.as_py() or ():
                        change[w["first"]] += 1
                        change[w["last"] + length] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    left = own[~gone].tobytes()
                    rows.append((len(own), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(left).hexdigest()))
                    kept.append(left.decode(errors="ignore") if keep_text else None)
                counts = [pa.array(v, kind) for v, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
                out = [part.column("id"), *counts, *(part.column(f"carried_{c}") for c in carried)]
                yield pa.record_batch([*out, pa.array(kept, pa.string())] if keep_text else out, names)

    fields = [StructField(n, LongType()) for n in names[1:4]] + [StructField("kept_sha256", StringType())]
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *fields, *(docs.schema[c] for c in carried),
                         *[StructField("kept_text", StringType())] * keep_text])
    joined = texts.join(windows, "row", "left").drop("row")
    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again in any document."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
