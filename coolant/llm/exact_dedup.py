"""Exact duplicates by most-significant-digit radix partitioning of the texts themselves.

Documents are first split by length and beginning. Groups of two or more are split again by the
next characters, in digits that grow from level to level, until a group has one document or its
texts have ended. Documents that are still together then are equal; no digest is compared. Only
rows in groups keep their text, and equal digits are combined before they are moved, so a text
with very many copies doesn't gather in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.session import checkpoint_dir

FIRST_DIGIT = 64  # characters
GROWTH = 16  # how much wider each level's digit is


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: the id, keep_id, group_size, kept, text_sha256 and ``carried`` columns.

    Texts are equal if they are so once A-Z are lower-cased; null counts as empty. The row with the
    largest id of each group is kept (keep_id), exactly one if ids are repeated. A null id is
    smaller than any other.
    """
    checkpoint_dir(docs.sparkSession)
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    texts = docs.select(F.col(id_col).alias("id"), lower.alias("text"),
                        F.struct(*(F.col(c).alias(c) for c in carried), F.lit(0).alias("_")).alias("carried")).withColumns(
        {"length": F.length("text"), "digit": F.substring("text", 1, FIRST_DIGIT)})
    shared = texts.groupBy("length", "digit").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "part", F.monotonically_increasing_id()).drop("n").checkpoint()
    # From here on rows have a number, and only those that share their beginning have the rest of their text.
    rows = texts.join(shared, ["length", "digit"], "left").select(
        F.monotonically_increasing_id().alias("row"), "id", "carried", F.sha2("text", 256).alias("text_sha256"),
        "length", "part", F.when(F.col("part").isNotNull(), F.substring("text", FIRST_DIGIT + 1, 1 << 30)).alias("rest")
    ).checkpoint()

    together = rows.where("part is not null").select("row", "part", F.col("length") - FIRST_DIGIT)
    together = together.toDF("row", "part", "left")
    texts = rows.where("part is not null").select("row", "rest")
    ended, start, width = [together.where("left <= 0").select("row", "part")], 1, FIRST_DIGIT * GROWTH
    together = together.where("left > 0")
    while not together.isEmpty():
        digits = together.join(texts, "row").select(
            "row", "part", "left", F.substring("rest", start, width).alias("digit"))
        parts = digits.groupBy("part", "digit").agg(F.count("*").alias("n"), F.min("row").alias("first")).where("n > 1")
        split = digits.join(parts, ["part", "digit"]).select(
            "row", F.col("first").alias("part"), (F.col("left") - width).alias("left")).checkpoint()
        ended.append(split.where("left <= 0").select("row", "part"))
        together, start, width = split.where("left > 0"), start + width, width * GROWTH

    # Groups that ended on the first level are numbered apart from those named by a row.
    members = ended[0].withColumn("level", F.lit(0))
    for part in ended[1:]:
        members = members.union(part.withColumn("level", F.lit(1)))
    members = members.join(rows.select("row", "id"), "row").select("row", "id", F.struct("level", "part").alias("part"))
    groups = members.groupBy("part").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    members = members.select("row", "part").join(groups, "part").select("row", "keep", "group_size")
    return rows.select("row", "id", "carried", "text_sha256").join(members, "row", "left").select(
        F.col("id").alias(id_col), F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256",
        *(F.col(f"carried.{c}").alias(c) for c in carried))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its equal copies stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
