"""Exact, near and passage-level duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from coolant.llm import exact_dedup, simhash, suffix_array, suffix_dedup
from coolant.llm.components import connected_components


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(odd_docs, odd_texts):
    rows = exact_dedup.exact_duplicates(odd_docs, carried=("row",)).collect()
    groups = {}
    for i, t in odd_texts:
        groups.setdefault(lower(t), []).append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, largest[lower(t)], len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in odd_texts]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str) == sorted(want, key=str)
    assert sum(r.kept for r in rows) == len(groups) and {r.row for r in rows} == {"x"}


def test_exact_duplicates_that_differ_late(spark):
    base = "q" * 70_000
    rows = [(1, base), (2, base + "x"), (3, base + "y"), (4, base + "x"), (5, base[:64])]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in got} == {1: (1, True), 2: (4, False), 3: (3, True), 4: (4, True), 5: (5, True)}


def test_fingerprint_counts_every_shingle():
    import xxhash

    words = "The cat sat the cat sat on".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint("The cat\tsat the CAT sat on") % (1 << 64) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_links_find_all_close_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(4)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(25)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    got = {tuple(r) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert got == want


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_near_duplicates(odd_docs, odd_texts):
    rows = simhash.near_duplicates(odd_docs).collect()
    prints = [simhash.fingerprint(t) % (1 << 64) for _, t in odd_texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    least = {g: min((i for (i, _), h in zip(odd_texts, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{p:016x}", least[g]) for (i, _), p, g in zip(odd_texts, prints, group)]
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_suffix_order_and_repeats():
    rng = random.Random(5)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\xffc"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 40)))
        assert suffix_array.suffix_order(text, 100) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 1])
def test_repeated_passages(odd_docs, odd_texts, restless, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    length, counts = 60, {}
    texts = [(t or "").encode() for _, t in odd_texts]
    for t in texts:
        for i in range(len(t) - length + 1):
            counts[t[i:i + length]] = counts.get(t[i:i + length], 0) + 1
    want = []
    for (doc_id, _), t in zip(odd_texts, texts):
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        left = bytes(b for i, b in enumerate(t) if i not in gone)
        want.append((doc_id, len(t), len(gone), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
    for docs in odd_docs, restless(odd_docs):
        got = suffix_dedup.remove_repeats(docs, length, keep_text=True).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_tables(no_docs):
    for frame in (exact_dedup.exact_duplicates(no_docs), simhash.near_duplicates(no_docs), suffix_dedup.remove_repeats(no_docs)):
        assert frame.count() == 0
