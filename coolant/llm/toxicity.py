"""Toxicity from compression distances between two zstandard dictionaries.

A text is lower-cased, reduced to words, and cut into short overlapping windows. Each window is
compressed with a dictionary of toxic text and with one of ordinary text. A window that needs
fewer bytes with the toxic dictionary holds something that toxic text has and ordinary text lacks.

Both dictionaries are trained on labelled documents. They begin with words of toxic documents
that hold a 6-byte string typical of those. Typical strings are blanked in the ordinary
dictionary, and letters that belong neither to them nor to strings of ordinary documents in both.
Frequent ordinary words follow. As everything that both have stands at the same place, ordinary
windows compress to the same length.

A text's windows give the bytes saved in all, in one window at most, and for its length. A
logistic curve over these, calibrated on labelled documents, turns them into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from coolant.llm import columns, sampling
from coolant.llm.columns import words_only

GRAM = 6  # bytes of the strings by which toxic and ordinary text are compared
WINDOW, OVERLAP = 64, 16
TAIL = bytes(range(1, 9))  # zstandard begins no match in the last 8 bytes, so these, which no text has, end every window
TOXIC_BYTES, ORDINARY_BYTES = 12_000, 8_000
TOXIC_SHARE = 0.1  # of documents, as far as the calibration is concerned


def grams(text: bytes) -> np.ndarray:
    """The distinct ``GRAM``-byte strings of a text, packed into integers."""
    a = np.frombuffer(text, np.uint8).astype(np.uint64)
    if len(a) < GRAM:
        return a[:0]
    packed = a[:len(a) - GRAM + 1].copy()
    for i in range(1, GRAM):
        packed = packed << np.uint64(8) | a[i:len(a) - GRAM + 1 + i]
    return np.unique(packed)


class Dictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """The dictionaries, and the weights of what ``WindowScorer.evidence`` gives."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]


def _content(words: list[bytes], limit: int) -> bytes:
    """Words up to ``limit`` bytes, the first of them last, where matches cost least."""
    sizes = np.cumsum([len(w) + 3 for w in words])
    return b"".join(b" " + w + b" \0" for w in reversed(words[:int(np.searchsorted(sizes, limit, side="right"))]))


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> Dictionaries:
    """Dictionaries from texts in the form of ``words_only``."""
    none = np.empty(0, np.uint64)
    known, known_in = np.unique(np.concatenate([none, *map(grams, ordinary)]), return_counts=True)
    found, found_in = np.unique(np.concatenate([none, *map(grams, toxic)]), return_counts=True)
    ordinary_in = np.zeros(len(found))
    _, at, where = np.intersect1d(found, known, assume_unique=True, return_indices=True)
    ordinary_in[at] = known_in[where]
    scale = len(toxic) / max(1, len(ordinary))
    typical = found[(found_in >= max(5, len(toxic) / 50)) & (ordinary_in * scale <= found_in / 5)]
    as_bytes = lambda packed: {int(g).to_bytes(GRAM, "big") for g in packed}
    typical_grams, ordinary_grams = as_bytes(typical), as_bytes(np.setdiff1d(known, typical))

    toxic_words, ordinary_words = Counter(), Counter()
    for counts, texts in ((toxic_words, toxic), (ordinary_words, ordinary)):
        for text in texts:
            counts.update(set(text.split()))

    def is_typical(word: bytes) -> bool:
        padded = b" " + word + b" "
        return any(padded[i:i + GRAM] in typical_grams for i in range(len(padded) - GRAM + 1))

    by_count = lambda counts: [w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))]
    insults = _content([w for w in by_count(toxic_words) if toxic_words[w] >= 2 and ordinary_words[w] * scale <= toxic_words[w] / 5
                        and is_typical(w)], TOXIC_BYTES)
    common = _content([w for w in by_count(ordinary_words) if len(w) >= 4], ORDINARY_BYTES)
    toxic_part, shared_part = bytearray(len(insults)), bytearray(len(insults))
    for i in range(len(insults) - GRAM + 1):
        gram = insults[i:i + GRAM]
        if gram in ordinary_grams:
            shared_part[i:i + GRAM] = gram
        if gram in ordinary_grams or gram in typical_grams:
            toxic_part[i:i + GRAM] = gram
    return Dictionaries(bytes(toxic_part) + common, bytes(shared_part) + common)


class WindowScorer:
    """Compares the compressed lengths of a text's windows."""

    def __init__(self, dictionaries: Dictionaries):
        import zstandard

        self.compressors = []
        for content in dictionaries:
            # Shorter matches than the compared strings would be chance.
            settings = zstandard.ZstdCompressionParameters(
                window_log=16, hash_log=15, chain_log=15, search_log=5, min_match=GRAM, target_length=16,
                strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False)
            if len(content) < 8:  # too short for a dictionary
                self.compressors.append(zstandard.ZstdCompressor(compression_params=settings))
                continue
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))

    def evidence(self, words: bytes) -> tuple[float, ...]:
        """1, and three measures of the bytes that the toxic dictionary saves; all 0 if it saves none."""
        toxic, ordinary = (c.compress for c in self.compressors)
        windows = (words[i:i + WINDOW] + TAIL for i in range(0, max(1, len(words) - OVERLAP), WINDOW - OVERLAP))
        saved = [max(0, len(ordinary(w)) - len(toxic(w))) for w in windows]
        total = sum(saved)
        return 1.0, math.log1p(total), math.log1p(1000 * total / len(words)), max(saved) / 4


def fit_weights(evidence: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, as if ``TOXIC_SHARE`` of all documents were toxic.

    A step that would raise the loss is halved until it doesn't, so few or well separated examples
    don't drive the weights away. Without examples, every document gets that share as its probability.
    """
    importance = np.where(labels == 1, TOXIC_SHARE / max(1, labels.sum()), (1 - TOXIC_SHARE) / max(1, (1 - labels).sum()))
    importance *= len(labels)
    usual = np.zeros(evidence.shape[1])
    usual[0] = math.log(TOXIC_SHARE / (1 - TOXIC_SHARE))

    def loss(weights: np.ndarray) -> float:
        z = evidence @ weights
        return importance @ (np.logaddexp(0, z) - labels * z) + ridge / 2 * np.sum((weights - usual) ** 2)

    weights = usual.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        gradient = evidence.T @ (importance * (p - labels)) + ridge * (weights - usual)
        curve = (evidence * (importance * p * (1 - p))[:, None]).T @ evidence + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, gradient)
        while np.abs(step).max() > 1e-9 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def fit(samples: list[tuple[int, str]], folds: int = 3) -> ToxicityModel:
    """Train on (label, text) pairs, label 1 for toxic.

    The curve is calibrated on every text, each compared by dictionaries trained without its fold;
    the model's own dictionaries are then trained on all texts.
    """
    # Copies of one document would make its chance words look typical, so equal texts with one label count once.
    texts = list(dict.fromkeys((int(label), words_only(text)) for label, text in samples))

    def train(some: list[tuple[int, bytes]]) -> Dictionaries:
        return train_dictionaries([t for label, t in some if label], [t for label, t in some if not label])

    evidence, labels = [], []
    for fold in range(folds):
        scorer = WindowScorer(train([x for i, x in enumerate(texts) if i % folds != fold]))
        for label, text in texts[fold::folds]:
            evidence.append(scorer.evidence(text))
            labels.append(label)
    weights = fit_weights(np.array(evidence).reshape(-1, 4), np.array(labels, float))
    return ToxicityModel(train(texts), tuple(weights))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text",
          score_col: str = "score", flag_col: str = "predicted") -> DataFrame:
    """All columns of ``docs`` plus the probability of being toxic and 1 where it reaches ``threshold``.

    A null text counts as empty and is scored as having no sign of toxicity.
    """
    if {score_col, flag_col} & set(docs.columns):
        raise ValueError(f"docs already has a column {score_col} or {flag_col}")
    columns.prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the dictionary sizes
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, weights = WindowScorer(sent.value.dictionaries), sent.value.weights
        for batch in batches:
            evidence = [scorer.evidence(words_only(text.as_py())) for text in batch.column(at)]
            found = [1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, e)))) for e in evidence]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.float64()),
                                   pa.array([int(p >= threshold) for p in found], pa.int32())],
                                  [*batch.schema.names, score_col, flag_col])

    added = [StructField(score_col, DoubleType()), StructField(flag_col, IntegerType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def fit_documents(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many ordinary labelled documents outside the held-out fold."""
    return fit(sampling.labelled_texts(docs, labels, "toxic", per_label))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", sampling.held_out("doc_id").alias("held_out"), "score", "predicted")
