"""Token counts of whole texts without producing ids.

Byte-pair merging keeps a piece's symbols in a linked list and its adjacent pairs in a heap.
The pair of lowest rank is popped and merged until none is left; the piece has as many tokens
as it had bytes, less the merges. Pieces repeat, so each process keeps the counts it has worked
out. A text's count is the sum over its pieces plus one for each special token it names.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import byte_bpe, columns


def merged_count(symbols: list[int], merges: dict[tuple[int, int], int]) -> int:
    """Tokens left of ``symbols`` (ids of single bytes) when no adjacent pair can merge.

    ``merges`` gives the id that a pair becomes; a lower id merges earlier, the leftmost of
    equal pairs first.
    """
    last = len(symbols) - 1
    after, before = list(range(1, last + 2)), list(range(-1, last))
    heap = [(merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    done = 0
    while heap:
        merged, left, pair = heappop(heap)
        right = after[left]
        if right > last or (symbols[left], symbols[right]) != pair:
            continue  # one of the two has merged with its other neighbour meanwhile
        symbols[left], symbols[right] = merged, -1
        following = after[left] = after[right]
        done += 1
        if following <= last:
            before[following] = left
            if (pair := (merged, symbols[following])) in merges:
                heappush(heap, (merges[pair], left, pair))
        if (previous := before[left]) >= 0 and (pair := (symbols[previous], merged)) in merges:
            heappush(heap, (merges[pair], previous, pair))
    return last + 1 - done


class TokenCounter:
    """Counts the tokens of many texts at once."""

    def __init__(self, vocabulary: byte_bpe.Vocabulary):
        bpe = byte_bpe.load(vocabulary)
        single = {token[0]: i for i, token in reversed(list(enumerate(bpe.token_bytes))) if len(token) == 1}
        self.classes, self.special = bpe.classes, sorted(bpe.special, key=len, reverse=True)
        self.kept = byte_bpe.Kept(lambda piece: merged_count([single[b] for b in piece], bpe.merges))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        if any(token in raw for token in self.special):
            return self._count_with_special([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
        pieces, bounds = byte_bpe.pieces(data, offsets, self.classes)
        return columns.sums(np.fromiter(map(self.kept.__getitem__, pieces), np.int64, len(pieces)), bounds)

    def _count_with_special(self, texts: list[bytes]) -> np.ndarray:
        cut = re.compile(b"|".join(map(re.escape, self.special)))
        parts = [cut.split(text) for text in texts]
        offsets = np.cumsum([0, *(len(part) for text in parts for part in text)])
        joined = np.frombuffer(b"".join(part for text in parts for part in text), np.uint8)
        pieces, bounds = byte_bpe.pieces(joined, offsets, self.classes)
        counts = columns.sums(np.fromiter(map(self.kept.__getitem__, pieces), np.int64, len(pieces)), bounds)
        sizes = np.array([len(text) for text in parts])
        return columns.sums(counts, np.concatenate([[0], np.cumsum(sizes)])) + sizes - 1


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, UTF-8 bytes, tokens, and whether tokens exceed ``limit``.

    ``tokenizer`` is the path of a byte-level BPE definition. A null text counts as empty and has
    no tokens. Ids may be null or repeated; other columns are not read.
    """
    spark = docs.sparkSession
    columns.prepare(spark)
    vocabulary = byte_bpe.send_vocabulary(spark, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            for part in columns.slices(batch, "text"):
                data, offsets = columns.flat(part.column("text"))
                tokens = counter.count(data, offsets)
                yield pa.record_batch([part.column("id"), pa.array(np.diff(offsets)), pa.array(tokens),
                                       pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 512 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
