"""Small documents with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length long, row string"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "ne", "lo", "tri", "É", "us", "qua")) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: nulls, empty and white texts, repeated ids and rows, copies, shared passages, one long text."""
    shared = prose(1, 120)
    texts = [None, "", " \n\t ", "a", "It's we're 'll  x\n\n y<|endoftext|>z 漢字 😀　b\x85", prose(2, 300), prose(2, 300).upper(),
             prose(2, 300), prose(3, 50) + " " + shared, shared + " " + prose(4, 50), prose(5, 40) + shared[5:] + prose(6, 9),
             "ab " * 400, prose(7, 20_000), prose(8, 300), "\n".join(["the same line"] * 9 + ["another # line |", ""])]
    return [*enumerate(texts, 10), (20, texts[10]), (5, None), (None, "no id"), (None, None), (13, "a"), (13, "another text")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts, tmp_path_factory):
    """The odd texts as a stored table with further columns, some named like the operators' own."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    rows = [(i, t, None, "s", len(t or ""), None, "x") for i, t in odd_texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def restless():
    """Makes a table give its rows in another order each time it is read, as files do that are cut differently."""
    def shuffled(batches):
        table = pa.Table.from_batches(batches)
        yield from table.take(np.random.default_rng().permutation(len(table))).combine_chunks().to_batches()

    return lambda table: table.coalesce(1).mapInArrow(shuffled, table.schema)
