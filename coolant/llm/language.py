"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A document's lower-cased words are encoded
with every dictionary; the language whose dictionary gives the fewest bytes is chosen. Long texts are
encoded in windows, so that the dictionary stays what a window is mostly compared with. If the
runner-up comes too close, the choice is marked as rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns, sampling
from coolant.llm.columns import words_only

WINDOW = 2048  # bytes
LEVEL = 12
DICTIONARY_BYTES = 32_000
UNKNOWN = "und"


def train_dictionaries(samples: list[tuple[str, str]]) -> dict[str, bytes]:
    """The raw content for each language: the beginnings of its texts, an equal share of each."""
    texts = defaultdict(list)
    for lang, text in samples:
        texts[lang].append(words_only(text))
    return {lang: b"".join(t[:max(64, DICTIONARY_BYTES // len(own))] for t in own)[:DICTIONARY_BYTES]
            for lang, own in sorted(texts.items())}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        import zstandard

        self.languages, self.min_margin = list(dictionaries), min_margin
        self.compressors = []
        for content in dictionaries.values():
            settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=WINDOW, dict_size=DICTIONARY_BYTES)
            dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, probability-like score, and by what share the runner-up needs more bytes."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        words = words_only(text)
        windows = [words[i:i + WINDOW] for i in range(0, len(words), WINDOW)]
        sizes = np.array([sum(len(c.compress(w)) for w in windows) for c in self.compressors], float)
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        margin = sizes[order[1]] / best - 1 if len(order) > 1 else 1.0
        # The weight of a language halves with every percent of extra bytes.
        return self.languages[order[0]], float(1 / np.exp2(100 * (1 - sizes / best)).sum()), float(margin)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, lang_pred, score, margin and accepted.

    ``score`` lies between 0 and 1. ``accepted`` is false where the margin is under ``min_margin``
    or the text is null or has no letter; such a text gets ``und`` and score 0.
    """
    columns.prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)  # bounded for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(sent.value, min_margin)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch.column("text")]
            lang, score, margin = zip(*found) if found else ((), (), ())
            accepted = [l != UNKNOWN and m >= min_margin for l, m in zip(lang, margin)]
            yield pa.record_batch([batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                   pa.array(margin, pa.float64()), pa.array(accepted, pa.bool_())],
                                  ["id", "lang_pred", "score", "margin", "accepted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, lang_pred string, score double, margin double, accepted boolean"
    ).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 200) -> DataFrame:
    """Predict every document's language; at most ``per_language`` documents of each language are learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    samples = sampling.labelled_texts(docs, docs, "lang", per_language)
    found = identify(docs, train_dictionaries(samples))
    return found.select("doc_id", sampling.held_out("doc_id").alias("held_out"), "lang_pred", "score", "margin", "accepted")
