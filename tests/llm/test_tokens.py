"""Token counts, the chunked round trip and packing, against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from coolant.llm import byte_bpe, chunk_encode, packing, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_merging_stops_where_no_pair_is_left():
    merges = {(1, 2): 10, (10, 2): 11, (2, 2): 12}
    assert token_counts.merged_count([1, 2, 2, 2], merges) == 2  # 1 2 merge first, then 10 2
    assert token_counts.merged_count([2, 2, 2], merges) == 2
    assert token_counts.merged_count([3], merges) == 1
    assert token_counts.merged_count([], merges) == 0


def test_token_counts_equal_the_library(spark, odd_docs, odd_texts, library):
    got = sorted(map(tuple, token_counts.count_tokens(odd_docs, PATH, limit=100).collect()), key=str)
    want = [(i, len((t or "").encode()), n := len(ids_of(library, t)), n > 100) for i, t in odd_texts]
    assert got == sorted(want, key=str)


def test_round_trip_equals_the_library(spark, odd_docs, odd_texts, library):
    rows = chunk_encode.encode_and_decode(odd_docs, PATH, keep_ids=True).collect()
    got = sorted((r.doc_id, r.n_tokens, r.ids, r.decoded, r.ids_sha256, r.decoded_sha256) for r in rows if r.doc_id)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = sorted((i, len(ids := ids_of(library, t)), ids, t or "", sha(",".join(map(str, ids))), sha(t or ""))
                  for i, t in odd_texts if i)
    assert got == want and len(rows) == len(odd_texts)


def test_chunks_are_reused_and_joins_repaired(library):
    with open(PATH, encoding="utf-8") as file:
        bpe = byte_bpe.ByteBpe(byte_bpe.Vocabulary(file.read(), byte_bpe.character_classes().tobytes()))
    encoder = chunk_encode.ChunkEncoder(bpe)
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("ab'st  é.\n1漢"), 6000)) for _ in range(4)]
    texts.append(texts[0][:100] + "x" + texts[0][100:])
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    assert [ids.tolist() for ids in encoder.encode(data, offsets)] == [ids_of(library, t) for t in texts]
    known = set(encoder.kept)
    encoder.encode(np.frombuffer(raw[0], np.uint8), np.array([0, len(raw[0])]))
    assert set(encoder.kept) == known


def test_only_texts_with_special_strings_pass_the_chunks_by(library):
    with open(PATH, encoding="utf-8") as file:
        bpe = byte_bpe.ByteBpe(byte_bpe.Vocabulary(file.read(), byte_bpe.character_classes().tobytes()))
    encoder = chunk_encode.ChunkEncoder(bpe)
    # The special string lies within the third text, and across the end of the first.
    texts = ["plain words <|endof", "text|> and more", "an <|endoftext|> inside", "", "plain words again"]
    raw = [t.encode() for t in texts]
    found = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert [ids.tolist() for ids in found] == [ids_of(library, t) for t in texts]
    assert b"plain words again" in b"".join(encoder.kept) and b"inside" not in b"".join(encoder.kept)


def test_packing_is_whole_and_gapless(spark, odd_docs, odd_texts, library):
    rows = packing.pack_documents(odd_docs, PATH, capacity=64, keep_ids=True).toPandas()
    assert (rows.groupby("sequence_id").length.sum() <= 64).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows.itertuples())
    text = dict(odd_texts)[22]
    own = rows[rows.doc_id == 22].sort_values("piece")
    assert [i for ids in own.ids for i in ids] == ids_of(library, text) + [2]
    assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[1:] == 64).all()


def test_plan_is_best_fit():
    plan = packing.plan_supersteps({6: 2, 4: 3, 3: 1}, 10)
    # 6+4, 6+4, then 4+3: three sequences.
    assert max(first + (n - 1) // each for (_, _, first, each, _), n in zip(plan, (2, 2, 1, 1))) == 2


def test_empty_tables(no_docs):
    for frame in (token_counts.count_tokens(no_docs, PATH), chunk_encode.encode_and_decode(no_docs, PATH),
                  packing.pack_documents(no_docs, PATH)):
        assert frame.count() == 0
