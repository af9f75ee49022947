"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. ``docs`` has the columns of the
documents table, and so has what all stages but the last return: documents that stay, in the last
case but one with shorter texts. ``run`` writes every stage's result as Parquet below the shared
checkpoint folder and reads it for the next one, so a lost executor repeats one stage's tasks only.

Stages store working tables there too, and their results read from these. When the next stage
begins, the result has been written, and the tables are removed: write a stage's result before
calling another stage.

In every stage null texts count as empty, repeated rows are documents of their own (copies of one
another), and an empty table stays empty.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns, exact_dedup, packing, simhash, suffix_dedup, toxicity
from coolant.session import checkpoint_dir

# Passages of over fifty words are cut where they occur again. Fifty words of prose rarely take fewer bytes than this.
PASSAGE_BYTES = 250

_working_tables: list[DataFrame] = []


def _stage(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Remove the working tables of earlier stages, except those that ``docs`` is read from, and note the own ones."""
    @wraps(function)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        read = {os.path.dirname(path) for path in docs.inputFiles()} if _working_tables else set()
        for table in _working_tables[:]:
            if not any(folder.endswith(os.path.basename(table.staged_in)) for folder in read):
                columns.discard(table)
                _working_tables.remove(table)
        with columns.noted(_working_tables):
            return function(spark, docs, data_dir)

    return run


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """The documents with a number each, stored: files that are read again can be cut differently and give others."""
    return columns.staged(docs.withColumn(row, F.monotonically_increasing_id()))


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(row), row, "left_anti").drop(row)


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones finds toxic."""
    model = toxicity.fit_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score, flag = _free_name(docs, "_score"), _free_name(docs, "_toxic")
    return toxicity.score(docs, model, score_col=score, flag_col=flag).where(F.col(flag) == 0).drop(score, flag)


@_stage
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    row = _free_name(docs, "_row")
    docs = _numbered(docs, row)
    return _without(docs, row, exact_dedup.exact_duplicates(docs, carried=(row,)).where("not kept"))


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    row = _free_name(docs, "_row")
    docs = _numbered(docs, row)
    return _without(docs, row, simhash.near_duplicates(docs, id_col=row).where(F.col(row) != F.col("component_id")))


@_stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` that occur again out of all texts; n_chars follows the text."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*rest, F.lit(0).alias("_")).alias("rest"))
    cut = suffix_dedup.remove_repeats(packed, length=PASSAGE_BYTES, keep_text=True, carried=("rest",))
    now = {c: F.col("rest").getField(c) for c in rest} | {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in rest:
        now["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(now[c].alias(c) for c in docs.columns))


@_stage
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 1024 tokens, token ids included."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
