"""WARC archives, and the stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import os

import pytest

from coolant.llm import warc


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    """Made-up pages: equal payloads, a null one, one that looks like a record, and a repeated row."""
    tricky = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(1, "http://a.example/x?q=1", "<p>same</p>"), (2, "http://b.example", "<p>same</p>"), (3, None, tricky),
            (4, "http://c.example/\r\nX: y", None), (5, "", ""), (6, "http://d.example/", "x" * 50_000),
            (7, "http://e.example/", "twice"), (7, "http://e.example/", "twice")]
    path = str(tmp_path_factory.mktemp("pages") / "pages.parquet")
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2).write.parquet(path)
    return rows, os.path.dirname(path)


def test_captures_hold_what_was_written(spark, pages, tmp_path):
    rows, folder = pages
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), str(tmp_path / "a"), min_revisit_bytes=1000)
    got = warc.read_captures(spark, str(tmp_path / "a")).collect()
    assert all(r.request and r.response and len(r.metadata) == 1 for r in got)
    found = sorted((int(r.metadata[0].fields["pageId"]), r.response.payload.decode()) for r in got)
    assert found == sorted((i, html or "") for i, _, html in rows)


def test_equal_payloads_are_revisits(spark, pages):
    rows, folder = pages
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in warc.archived_pages(spark, folder).collect())
    size = {i: len((html or "").encode()) for i, _, html in rows}
    assert got == [(1, 11, "revisit", 2), (2, 11, "response", 0), (3, size[3], "response", 0), (4, 0, "revisit", 5),
                   (5, 0, "response", 0), (6, 50_000, "response", 0), (7, 5, "response", 0), (7, 5, "revisit", 7)]


def test_revisits_name_an_equal_page_in_any_order(spark, restless, tmp_path):
    # Made-up pages: 20 payloads that occur once, and 20 that occur twice.
    html = {i: f"<p>page {i % 40}</p>" for i in range(60)}
    pages = spark.createDataFrame([(i, "http://a.example/", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(restless(pages), str(tmp_path / "a"))
    got = {r.capture_id: r for r in warc.read_captures(spark, str(tmp_path / "a")).collect()}
    page = {c: int(r.metadata[0].fields["pageId"]) for c, r in got.items()}
    stored = [r.response.payload.decode() for r in got.values() if r.response.record_type == "response"]
    assert sorted(stored) == sorted(set(html.values()))
    for c, r in got.items():
        if r.response.record_type == "revisit":
            assert html[page[r.response.refers_to]] == html[page[c]]


def test_digest_is_base_32(spark):
    import base64
    import hashlib

    text = "payload é"
    got = spark.createDataFrame([(text,)], "t string").select(warc.sha1_base32(warc.F.col("t"))).first()[0]
    assert got == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd_docs, data_root, tmp_path):
    import corpus_pipeline

    labels = spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs, counts = odd_docs, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, str(tmp_path))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.dtypes == docs.dtypes
        found.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
    lowered = {(r.text or "").lower() for r in odd_docs.collect()}
    assert counts[1] == len(lowered) and counts[2] <= counts[1] and counts[3] == counts[2]


@pytest.mark.parametrize("stage", ["drop_copies", "drop_near_duplicates"])
def test_one_of_each_group_stays_in_any_order(spark, restless, stage):
    import corpus_pipeline

    texts = [" ".join(f"w{k}of{n}" for k in range(80)) for n in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:15] * 2)), "doc_id long, text string")
    found = getattr(corpus_pipeline, stage)(spark, restless(docs), "")
    assert sorted(r.text for r in found.collect()) == sorted(texts)


def test_a_shared_passage_of_over_fifty_words_is_cut(spark):
    import corpus_pipeline

    shared = " ".join(f"word{k}" for k in range(52))
    texts = [" ".join(f"w{k}of{n}" for k in range(60)) for n in range(4)]
    docs = spark.createDataFrame([(0, f"{texts[0]} {shared} {texts[1]}"), (1, f"{texts[2]}\n{shared}\n{texts[3]}")],
                                 "doc_id long, text string")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in found] == [f"{texts[0]}  {texts[1]}", f"{texts[2]}\n\n{texts[3]}"]


def test_pipeline_runs_whole(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0
    assert packed.count() > 0


def test_stages_remove_working_tables_of_earlier_ones(spark, odd_docs, tmp_path):
    import corpus_pipeline

    corpus_pipeline.drop_copies(spark, odd_docs, "").write.parquet(str(tmp_path / "1"))
    before = [table.staged_in for table in corpus_pipeline._working_tables]
    lazy = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "1")), "")
    assert before and all(not os.path.exists(path) for path in before)
    count = lazy.count()
    assert corpus_pipeline.drop_copies(spark, lazy, "").count() == count  # what the input is read from stays


@pytest.mark.parametrize("number", range(5))
def test_stages_take_an_empty_table(spark, no_docs, data_root, number):
    import corpus_pipeline

    found = corpus_pipeline.STAGES[number][1](spark, no_docs, os.path.join(data_root, "sf0.001"))
    assert found.count() == 0 and (number == 4 or found.dtypes == no_docs.dtypes)


def test_unusual_header_lines_are_read():
    # A record made up for the test: no blank behind a colon, a line without a colon, and a continued line.
    block = b"a: 1\r\n"
    archive = (b"WARC/1.0\r\nWARC-Type:metadata\r\nno colon here\r\nWARC-Record-ID: <x>\r\nWARC-Target-URI: http://a/\r\n b\r\n"
               b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block))
    record, = warc.parse_records(archive, True)
    assert (record["record_id"], record["record_type"], record["target_uri"]) == ("<x>", "metadata", "http://a/ b")
    assert record["fields"] == [("a", "1")]
