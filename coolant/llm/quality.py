"""Quality rules: text statistics with fixed limits, and a classifier for what they can't see.

The classifier is a logistic regression on the shares of hashed words and character 3-grams in a
text. It is fitted on labelled documents, and its output is calibrated on others. Texts are scored
in Arrow batches: a text's score is the mean weight of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns, sampling

BUCKETS = 2048  # for words, and as many for character 3-grams
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Words(NamedTuple):
    """Words of several texts: a hash of each, and where each text's words begin (one more than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space, each with a 64-bit hash of its bytes."""
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_WHITE[data]
    first = np.zeros(len(data), bool)
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    begins = np.flatnonzero(inside & (first | ~np.concatenate([[False], inside[:-1]])))
    # Each byte's value times a power of an odd number, summed from the word's first byte. The sum
    # runs over all texts; the word's first power is divided out.
    factor = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(len(data), factor))
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(int(factor), -1, 1 << 64))))
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    values[_WHITE] = 0
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers)])
    ends = np.append(begins[1:], len(data))
    return Words((total[ends] - total[begins]) * inverse[begins], np.searchsorted(begins, offsets))


def ngram_shares(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """For words and for character 3-grams: the bucket of each, and where each text's begin.

    3-grams that reach into the next text are left out, so a text has the same ones whatever stands beside it.
    """
    spread = (words.hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(53)
    wide = data.astype(np.uint32)
    packed = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:] if len(data) > 2 else wide[:0]
    grams = (packed * np.uint32(0x9E3779B1)) >> np.uint32(21)
    whole = np.ones(len(data), bool)
    for left in 1, 2:
        whole[offsets[offsets >= left] - left] = False
    begins = np.flatnonzero(whole)
    return (spread.astype(np.int64), words.bounds), (grams[begins].astype(np.int64) + BUCKETS, np.searchsorted(begins, offsets))


class QualityModel(NamedTuple):
    """A weight for each bucket, and the slope and shift that calibrate the sum to a log-odds."""

    weights: np.ndarray
    slope: float
    shift: float


def statistics(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The counts on which the fixed limits work, for each text."""
    inside = ~_WHITE[data]
    n_words = np.diff(words.bounds)
    # Lines end at a line feed or with the text.
    raw = data.tobytes()
    duplicates = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        lines = [line for line in raw[a:b].split(b"\n") if line and not line.isspace()]
        duplicates.append(len(lines) - len(set(lines)))
    h = words.hashes
    repeated = np.zeros(len(h) + 2, bool)
    if len(h) > 2:
        mix = np.uint64(0xBF58476D1CE4E5B9)
        windows = ((h[:-2] * mix ^ h[1:-1]) * mix ^ h[2:]) * mix
        text = np.repeat(np.arange(len(n_words)), n_words)
        own = text[:-2] == text[2:]
        windows ^= text[:-2].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        order = np.argsort(windows, kind="stable")
        order = order[own[order]]
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for shift in range(3):
            repeated[again + shift] = True
    return {"n_words": n_words,
            "word_chars": columns.sums(inside & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": columns.sums(_SYMBOL[data], offsets),
            "n_dup_lines": np.array(duplicates, np.int64),
            "n_repeat_words": columns.sums(repeated[:len(h)], words.bounds)}


def log_odds(model: QualityModel, data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    n = len(offsets) - 1
    total = np.zeros(n)
    for buckets, bounds in ngram_shares(data, offsets, words):
        counts = np.diff(bounds)
        # Added up text by text: differences of a running sum would be rounded by the texts before.
        total += np.bincount(np.repeat(np.arange(n), counts), model.weights[buckets], n) / np.maximum(1, counts)
    return model.slope * total + model.shift


def fit(samples: list[tuple[int, str]], ridge: float = 1e-3, steps: int = 300) -> QualityModel:
    """Fit on (label, text) pairs, label 1 for good. Every fourth pair calibrates, the others give the weights."""
    if len({int(label) for label, _ in samples}) < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 1.0, 5.0)  # nothing to tell apart: keep all
    labels = np.array([int(label) for label, _ in samples], float)
    data, offsets = columns.flat(pa.array([text for _, text in samples], pa.large_string()))
    shares = np.zeros((len(samples), 2 * BUCKETS), np.float32)
    for buckets, bounds in ngram_shares(data, offsets, find_words(data, offsets)):
        counts = np.diff(bounds)
        np.add.at(shares, (np.repeat(np.arange(len(samples)), counts), buckets),
                  np.repeat(1 / np.maximum(1, counts), counts).astype(np.float32))
    held = np.arange(len(samples)) % 4 == 0
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    # Accelerated gradient descent on buckets scaled by how much they vary.
    scale = (shares[~held].std(axis=0) + 1e-4).astype(np.float32)
    x = (shares - shares[~held].mean(axis=0)) / scale / np.sqrt(np.float32(2 * BUCKETS))
    train, goal, weight = x[~held], labels[~held], importance[~held] / importance[~held].sum()
    w = ahead = np.zeros(2 * BUCKETS, np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(train @ ahead, -30, 30)))
        new = ahead - 4 * (train.T @ (weight * (p - goal)).astype(np.float32) + np.float32(ridge) * ahead)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    weights = w / scale / np.sqrt(2 * BUCKETS)

    raw = shares[held] @ weights
    middle, spread = raw.mean(), raw.std() + 1e-9
    design = np.column_stack([(raw - middle) / spread, np.ones(held.sum())])
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        gradient = design.T @ (importance[held] * (p - labels[held])) + 0.1 * line
        curve = (design * (importance[held] * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        line = line - np.linalg.solve(curve, gradient)
    slope = float(line[0] / spread)
    return QualityModel(weights.astype(np.float64), slope, float(line[1] - slope * middle))


def judge(docs: DataFrame, model: QualityModel, min_quality: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, text statistics, base_failed, quality and kept.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word windows. ``kept`` also
    needs a quality (a probability) of ``min_quality``. A null text counts as empty and fails.
    """
    columns.prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch, "text"):
                data, offsets = columns.flat(part.column("text"))
                words = find_words(data, offsets)
                found = statistics(data, offsets, words)
                failed = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                quality = 1 / (1 + np.exp(-np.clip(log_odds(sent.value, data, offsets, words), -30, 30)))
                yield pa.record_batch(
                    [part.column("id"), *(pa.array(v.astype(np.int64)) for v in found.values()), pa.array(failed),
                     pa.array(~failed & (quality >= min_quality)), pa.array(quality)],
                    ["id", *found, "base_failed", "kept", "quality"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, quality double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str, per_label: int = 2000) -> DataFrame:
    """Judge every document with a classifier fitted on at most ``per_label`` good and bad labelled ones each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge(docs, fit(sampling.labelled_texts(docs, labels, "quality", per_label)))
