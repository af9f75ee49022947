"""Folds of documents, and bounded samples of labelled ones to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str | Column) -> Column:
    """Whether a document is kept out of fitting: a fifth of all, by a checksum of the id (null: kept out)."""
    text = F.coalesce((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id",
                   text_col: str = "text", max_chars: int = 50_000) -> list[tuple[object, str]]:
    """At most ``per_label`` (label, text) pairs for each label, collected for fitting.

    The documents of a label are spread over ``per_label`` buckets by a hash of their id, and each
    bucket gives one. Held-out documents, null labels and texts, and texts over ``max_chars`` give
    none, so what is collected is bounded by these parameters and the number of labels.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & F.col("id").isNotNull() & ~held_out("id"))
    picked = dict(rows.groupBy("label", F.pmod(F.xxhash64("id"), F.lit(per_label)).alias("bucket"))
                  .agg(F.min("id").alias("id")).select("id", "label").collect())
    if not picked:
        return []
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("id").isin(list(picked)) & (F.length("text") <= max_chars))
    found = texts.groupBy("id").agg(F.max("text").alias("text")).collect()
    return [(picked[id_], text) for id_, text in sorted(found)]
