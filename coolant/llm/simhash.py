"""Near-duplicates by SimHash: fingerprints that differ in at most two bits are linked.

A fingerprint is cut into two halves. If two fingerprints differ in two bits, one of the halves
differs in one bit at most, so the two agree in that half once the right bit is ignored. Each
fingerprint is therefore indexed under 64 keys (each half, each of its bits ignored). Those that
share a key are compared in full. Copies share a fingerprint and are handled as one.

Where many fingerprints share a key, comparing them all would take the square of their number.
Such fingerprints are indexed once more under every pair of ignored bits. At most four different
ones share such a key, and all of them are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns
from coolant.llm.components import connected_components
from coolant.session import checkpoint_dir

SEED = 42
CROWD = 256  # fingerprints that share a key and are still compared in place, which is cheaper than 2,016 more keys each
MAX_BITS = 2

_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and every run of ``shingle_words`` words
    counts each time it occurs. A bit is set if it is set in over half the hashes.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    cuts = list(zip(starts[:len(starts) - span].tolist(), ends[span:].tolist()))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(cuts), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts[i:i + _BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(cuts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: id and fp."""
    columns.prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.int64())], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fp long")


def _close_pairs(groups: DataFrame, once: str) -> DataFrame:
    """Pairs (a, b) within ``MAX_BITS`` bits out of small arrays ``fps`` of different fingerprints.

    A pair shares many keys. ``once`` is a condition on ``key`` and ``a ^ b`` that picks very few of them.
    """
    pairs = F.expr(f"""flatten(transform(fps, a -> transform(
        filter(fps, b -> a < b and bit_count(a ^ b) <= {MAX_BITS} and {once}), b -> struct(a, b))))""")
    return groups.select(F.explode(pairs).alias("pair")).select("pair.a", "pair.b").distinct()


# The half that a key is made of differs in the ignored bit alone, or in none if the first bit is ignored.
_ONCE_BY_HALF = """(if(shiftright(key, 37) = 0, (a ^ b) & 4294967295, shiftrightunsigned(a ^ b, 32)) in (
    shiftleft(1L, cast(shiftright(key, 32) & 31 as int)), if((shiftright(key, 32) & 31) = 0, 0L, -1L)))"""
# Both ignored bits differ, or one of them and the other is the lowest that is left.
_ONCE_BY_BITS = """((a ^ b) in (shiftleft(1L, cast(key.bits div 64 as int)) | shiftleft(1L, key.bits % 64),
    if(key.bits % 64 = 0, shiftleft(1L, cast(key.bits div 64 as int)), 0L), if(key.bits = 64, 1L, 0L)))"""


def links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of fingerprints that differ in at most two bits, from a column ``fp`` without repeats.

    Every such pair is found, whatever the number of fingerprints that resemble each other.
    """
    keyed = distinct.select("fp", F.explode(F.expr("""
        transform(sequence(0, 63), i -> shiftleft(cast(i as bigint), 32)
            | (if(i < 32, fp & 4294967295, shiftrightunsigned(fp, 32)) & ~shiftleft(1L, i % 32)))""")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where(
        "n > 1").checkpoint()
    twos = shared.where("n = 2").select("key", F.array("a", "b").alias("fps"))
    few = keyed.join(shared.where(f"n between 3 and {CROWD}").select("key"), "key").groupBy("key").agg(
        F.collect_list("fp").alias("fps"))
    crowded = keyed.join(shared.where(f"n > {CROWD}").select("key"), "key").select("fp").distinct()
    masked = crowded.select("fp", F.explode(F.expr("""
        flatten(transform(sequence(1, 63), i -> transform(sequence(0, i - 1),
            j -> struct(cast(i * 64 + j as int) as bits, fp & ~(shiftleft(1L, i) | shiftleft(1L, j)) as rest))))""")).alias("key"))
    fours = masked.groupBy("key").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
    return _close_pairs(twos.union(few), _ONCE_BY_HALF).union(_close_pairs(fours, _ONCE_BY_BITS))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: the id, its fingerprint in hexadecimal, and component_id.

    ``component_id`` is the smallest id that links lead to, the row's own included. Texts without
    words, null ones too, have fingerprint 0 and are linked like any other. Null ids are never
    the smallest unless a component has no others.
    """
    checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = found.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(links(distinct.select("fp")))
    members = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    smallest = members.groupBy("root").agg(F.min("least").alias("component_id"))
    component = members.join(smallest, "root").select("fp", "component_id")
    return found.join(component, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
