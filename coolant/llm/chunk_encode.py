"""BPE encoding and decoding with reuse of content-defined chunks.

Texts are cut where a rolling hash of the preceding bytes hits a pattern, so a passage that
several documents share is cut alike in each of them. A chunk is encoded once and its ids are
reused. Ids near a chunk's ends depend on what stands next to it, so around every join the text
is encoded again, from each side's nearest place where encoding apart and together must agree:
a single blank between two visible characters always begins a new piece. A chunk without such
a place is encoded together with its neighbours. The result equals encoding the whole text.

Documents that begin alike are brought together first, so copies meet in one process.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import byte_bpe, columns

HASHED_BYTES = 32  # a power of two
CUT_BITS = 10  # chunks have about 2^CUT_BITS bytes
KEPT_BYTES = 32 << 20

# A blank between two visible characters. Of longer UTF-8 sequences only two-byte ones from
# U+00C0 on are taken, because no white space is among them.
_VISIBLE = rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf])"
_FIRST_SAFE = re.compile(rb"(?<=[!-~\x80-\xbf]) (?=" + _VISIBLE + rb")")
_BEFORE = re.compile(_VISIBLE + rb"\Z")
_AFTER = re.compile(_VISIBLE)


def rolling_hash(data: np.ndarray, width: int = HASHED_BYTES) -> np.ndarray:
    """A hash of the ``width`` bytes (a power of two) that end at each byte."""
    h, multiplier, span = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1), 0x01000193, 1
    while span < width:
        h[span:] += h[:-span] * np.uint32(multiplier)
        multiplier, span = multiplier * multiplier & 0xFFFFFFFF, span * 2
    return h


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks begin and end in ``data``, and the number of the first chunk of each text.

    Chunks end before a character, never inside one, and at the end of each text.
    """
    hit = np.flatnonzero(rolling_hash(data) >> np.uint32(32 - CUT_BITS) == 0) + 1
    begins = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]])
    cuts = begins[np.searchsorted(begins, hit)]
    cuts = np.unique(np.concatenate([cuts, offsets]))
    return cuts, np.searchsorted(cuts, offsets)


def _safe(chunk: bytes, at: int) -> bool:
    return bool(_BEFORE.search(chunk[max(0, at - 2):at]) and _AFTER.match(chunk[at + 1:at + 3]))


def safe_places(chunk: bytes) -> tuple[int, int]:
    """The first and last place in ``chunk`` where a piece begins whatever surrounds the chunk, or -1, -1."""
    first = next((m.start() for m in _FIRST_SAFE.finditer(chunk) if _safe(chunk, m.start())), -1)
    last = chunk.rfind(b" ") if first >= 0 else -1
    while last > first and not _safe(chunk, last):
        last = chunk.rfind(b" ", 0, last)
    return first, last


class ChunkEncoder:
    """Encodes texts from chunks that it keeps, up to ``KEPT_BYTES`` of them."""

    def __init__(self, bpe: byte_bpe.ByteBpe):
        self.bpe = bpe
        self.kept: dict[bytes, tuple[int, int, bytes]] = {}
        self.size = 0

    def _encode_all(self, texts: list[bytes]) -> list[bytes]:
        ids, at = self.bpe.encode(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        raw, width = ids.tobytes(), self.bpe.dtype.itemsize
        at = (at * width).tolist()
        return [raw[a:b] for a, b in zip(at, at[1:])]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text. Those that hold a special string are encoded whole."""
        raw = data.tobytes()
        special = [token for token in self.bpe.special if token in raw]
        if special:
            texts = [raw[a:b] for a, b in zip(offsets, offsets[1:])]
            whole = [any(token in text for token in special) for text in texts]
            if any(whole):
                plain = [text for text, w in zip(texts, whole) if not w]
                found = {True: iter(self._encode_all([text for text, w in zip(texts, whole) if w])),
                         False: iter(self.encode(np.frombuffer(b"".join(plain), np.uint8), np.cumsum([0, *map(len, plain)])))}
                return [np.frombuffer(next(found[w]), self.bpe.dtype) if w else next(found[w]) for w in whole]
        cuts, first = chunk_ends(data, offsets)
        chunks = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        if self.size > KEPT_BYTES:
            self.kept, self.size = {}, 0
        new = [c for c in dict.fromkeys(chunks) if c not in self.kept]
        places = [safe_places(c) for c in new]
        for chunk, (a, b), ids in zip(new, places, self._encode_all([c[a:b] for c, (a, b) in zip(new, places)])):
            self.kept[chunk] = (a, b, ids)
            self.size += len(chunk) + len(ids)

        joins: list[bytes] = []  # around each join, up to the nearest safe place on both sides
        inner: list[bytes] = []  # ids of the chunk after it; empty at the end of a text
        ends = [0]
        for start, stop in zip(first[:-1], first[1:]):
            open_text = b""
            for chunk in chunks[start:stop]:
                a, b, ids = self.kept[chunk]
                if a < 0:
                    open_text += chunk
                    continue
                joins.append(open_text + chunk[:a])
                inner.append(ids)
                open_text = chunk[b:]
            joins.append(open_text)
            inner.append(b"")
            ends.append(len(joins))
        again = self._encode_all(joins)
        return [np.frombuffer(b"".join(x for pair in zip(again[a:b], inner[a:b]) for x in pair), self.bpe.dtype)
                for a, b in zip(ends, ends[1:])]


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      keep_ids: bool = False) -> DataFrame:
    """One row per row of ``docs``: the id, the number of tokens and digests of the ids and the decoded text.

    ``tokenizer`` is the path of a byte-level BPE definition. ``keep_ids`` adds the ids themselves
    (``ids``) and the decoded text (``decoded``). A null text counts as empty. Ids may be null or
    repeated; other columns are not read.
    """
    spark = docs.sparkSession
    columns.prepare(spark)
    vocabulary = byte_bpe.send_vocabulary(spark, tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.load(vocabulary.value)
        encoder = ChunkEncoder(bpe)
        decimal = list(map(str, range(len(bpe.token_bytes))))
        for batch in batches:
            for part in columns.slices(batch, "text"):
                found = encoder.encode(*columns.flat(part.column("text")))
                numbers = [ids.tolist() for ids in found]
                decoded = [bpe.decode(ids) for ids in numbers]
                out = [part.column("id"), pa.array([len(ids) for ids in numbers], pa.int64()),
                       pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest()
                                 for ids in numbers], pa.string()),
                       pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string())]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    out += [pa.array(numbers, pa.list_(pa.int32())), pa.array([t.decode() for t in decoded], pa.string())]
                    names += ["ids", "decoded"]
                yield pa.record_batch(out, names)

    alike = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "start", F.xxhash64(F.substring("text", 1, 64)))
    # Spark splits a partition that many alike documents would make too large.
    return alike.hint("rebalance", "start").select("id", "text").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; the digests show that nothing is lost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
