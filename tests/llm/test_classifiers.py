"""Quality, toxicity and language models: exact statistics, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coolant.llm import columns, language, quality, sampling, toxicity

WHITE = r"\x20\x09-\x0D"


def reference_statistics(text):
    text = text or ""
    words = re.findall(f"[^{WHITE}]+", text)
    lines = [line for line in text.split("\n") if re.search(f"[^{WHITE}]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics(odd_docs, odd_texts):
    rows = quality.judge(odd_docs, quality.fit([])).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = [(r.doc_id, *(r[n] for n in names)) for r in rows]
    assert sorted(got, key=str) == sorted(((i, *reference_statistics(t)) for i, t in odd_texts), key=str)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_quality_depends_on_the_own_text_alone(odd_texts):
    texts = [t for _, t in odd_texts]
    model = quality.QualityModel(np.random.default_rng(3).normal(size=2 * quality.BUCKETS), 1.0, 0.0)

    def scores(some):
        data, offsets = columns.flat(pa.array(some, pa.large_string()))
        return quality.log_odds(model, data, offsets, quality.find_words(data, offsets)).tolist()

    alone = [scores([t])[0] for t in texts]
    assert scores(texts) == alone and scores(texts[::-1]) == alone[::-1]


@pytest.fixture(scope="module")
def accuracy(spark, data_root):
    """Share of right predictions by label among held-out documents."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))

    def measure(found, truth, label, predicted):
        rows = found.join(truth.select("doc_id", label).dropna(), "doc_id").where(sampling.held_out("doc_id"))
        return {r[0]: r[1] for r in rows.groupBy(label).agg({predicted: "avg"}).collect()}

    return folder, docs, labels, measure


def test_quality_held_out(spark, accuracy):
    folder, _, labels, measure = accuracy
    found = quality.document_quality(spark, folder).where("not base_failed").selectExpr("doc_id", "double(kept) as kept")
    share = measure(found, labels, "quality", "kept")
    assert share[1] > 0.98 and share[0] < 0.05


def test_toxicity_held_out(spark, accuracy):
    folder, _, labels, measure = accuracy
    share = measure(toxicity.document_toxicity(spark, folder), labels, "toxic", "predicted")
    assert share[1] > 0.85 and share[0] < 0.05


def test_language_held_out(spark, accuracy):
    folder, docs, _, _ = accuracy
    found = language.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()


def test_ordinary_windows_compress_alike():
    # Invented words; "grubnix" stands for an insult.
    ordinary = [f"the {a} river {b} runs past the old mill {a}{b}" for a in "abcdefghij" for b in "klmno"]
    toxic = [f"the {a} river {b} runs past you grubnix {a}{b}" for a in "pqrstuvwxy" for b in "klmno"]
    model = toxicity.fit([(0, t) for t in ordinary] + [(1, t) for t in toxic])
    scorer = toxicity.WindowScorer(model.dictionaries)
    assert scorer.evidence(toxicity.words_only("the old river runs past the mill"))[1] == 0
    assert scorer.evidence(toxicity.words_only("Go away, GRUBNIX! Past the river."))[1] > 0


def test_texts_that_begin_alike_all_count():
    # Invented words; "grubnix" stands for an insult. All texts share their first 60 bytes.
    start = "every letter of this kind opens with the same long greeting "
    samples = [(i % 2, start + f"and{i} then " + ("you grubnix " if i % 2 else "best wishes ") + f"number{i}") for i in range(60)]
    model = toxicity.fit(samples)
    scorer = toxicity.WindowScorer(model.dictionaries)
    chance = lambda text: float(np.dot(scorer.evidence(toxicity.words_only(text)), model.weights))
    assert chance(start + "you grubnix") > 0 > chance(start + "best wishes")


def test_separated_examples_keep_weights_finite():
    evidence = np.array([[1, 0, 0, 0]] * 50 + [[1, 3, 4, 1]] * 2, float)
    weights = toxicity.fit_weights(evidence, np.array([0] * 50 + [1] * 2, float))
    assert np.abs(weights).max() < 20 and evidence[0] @ weights < 0 < evidence[-1] @ weights


def test_odd_rows(odd_docs, odd_texts, no_docs):
    model = toxicity.fit([(0, "one text"), (1, "another text")])
    assert sorted(r.doc_id or 0 for r in toxicity.score(odd_docs, model).collect()) == sorted(i or 0 for i, _ in odd_texts)
    assert toxicity.score(no_docs, toxicity.fit([])).count() == 0
    found = language.identify(odd_docs, {"aa": b" ba ne lo ", "bb": b" it we're x y "})
    without = {i for i, t in odd_texts if i and not any(map(str.isalpha, t or ""))}
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect() if r.doc_id} == without
    assert found.where("score < 0 or score > 1").count() == 0
    assert language.identify(odd_docs, {}).where("lang_pred != 'und'").count() == 0
    assert language.identify(no_docs, {}).count() == 0 == quality.judge(no_docs, quality.fit([])).count()


def test_samples_are_bounded_and_leave_out_the_held_out_fold(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "string(id) as text", "if(id % 2 = 0, 'a', null) as lang")
    found = sampling.labelled_texts(docs, docs, "lang", 20)
    held = {str(r.doc_id) for r in docs.where(sampling.held_out("doc_id")).collect()}
    assert 10 < len(found) <= 20 and not held & {t for _, t in found} and {label for label, _ in found} == {"a"}
