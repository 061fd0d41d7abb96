"""Corpus operators on small made-up tables: NULLs, empty and very long texts, repeated rows,
empty tables, and extra columns whose names the operators use themselves."""

import os
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import (
    decontamination,
    exact_dedup,
    jobs,
    language_id,
    mixing,
    near_dedup,
    quality_model,
    sharding,
    token_files,
    url_filter,
    warc,
)
from pitwall.llm.components import connected_components
from pitwall.llm.storage import shared_dir
from tests.llm import plain

LONG = " ".join(f"word{i % 977} and{i}" for i in range(60_000))
ROWS = [(1, "The cat sat on the mat and looked at the moon", "en", "a"), (2, None, None, None), (3, "", "en", "a"),
        (4, " \n\t ", "en", "b"), (5, LONG, "en", "b"), (6, LONG + " end", "en", "b"), (7, "one two", "en", "a"),
        (8, "ONE two", "en", None), (9, "1234 5678 !?", None, "c"), (None, "one two", "en", "c"), (7, "one two", "en", "a")]
NAMES = "row string, n_words int, score string, batch int, part int, step int, label int, path string, size int, text_sha256 int"


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    for column in NAMES.split(", "):
        name, kind = column.split()
        frame = frame.withColumn(name, F.lit(1).cast(kind))
    return frame


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_shards(docs, none):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == len(ROWS) and len({(r.shard, r.slot) for r in rows}) == len(ROWS)
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id in (2, 3)} == {(1, 0)}
    assert sharding.shard_documents(none, 3).count() == 0


def test_adding_shards_only_fills_the_new_ones(spark):
    keys = spark.range(20_000).select(*(sharding.jump_shard(F.col("id"), n).alias(f"n{n}") for n in (1, 2, 7, 8, 100)))
    rows = keys.collect()
    assert {r.n1 for r in rows} == {0} and all(r.n8 in (r.n7, 7) for r in rows)
    assert min(np.bincount([r.n100 for r in rows], minlength=100)) > 120


def test_mix(docs, none):
    rows = mixing.mix(docs, F.array("source"), [3, 1, 2], 1.5).collect()
    assert len(rows) == len(ROWS) and all(r.taken <= 2 * r.size for r in rows)
    assert mixing.mix(none, F.array("source"), [1], 1.5).count() == 0


def test_shared_documents_serve_the_source_that_lacks_words():
    patterns = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    assert mixing.route(patterns, {"a": 100, "b": 110}, 2) == pytest.approx([100, 100, 10])
    assert sum(mixing.route(patterns, {"a": 200, "b": 200}, 2)) == pytest.approx(400)


def test_near_duplicates(docs, none):
    rows = {(r.doc_id, r.n_shingles > 0): r for r in near_dedup.near_duplicates(docs, 4, 80).collect()}
    assert rows[6, True].component_id == 5 and not rows[6, True].kept
    assert rows[8, True].component_id == 7 and rows[7, True].kept
    assert rows[2, False].kept and rows[3, False].kept and rows[4, False].kept
    assert rows[None, True].component_id is None and rows[None, True].kept
    assert near_dedup.near_duplicates(none).count() == 0


@pytest.mark.parametrize("n", [7, 503])
def test_a_text_and_its_extension_exactly_at_the_threshold_are_linked(spark, n):
    words = [f"w{i}" for i in range(2 * n)]
    texts = [(1, " ".join(words[:n])), (2, " ".join(words[:n + (n - 3) // 4])), (3, " ".join(words[:n + (n - 3) // 4 + n // 3]))]
    rows = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 1, 3: 3}


def test_different_texts_under_one_id_are_judged_each_for_itself(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    texts = [(1, one), (2, one + " end"), (2, two), (2, three), (3, three + " end"), (None, one)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs, 5, 80).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in rows) == [
        (0, 36, 0, True), (1, 36, 1, True), (2, 36, 2, True), (2, 36, 2, True), (2, 37, 1, False), (3, 37, 2, False)]
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if not (r.text or "").endswith(" end"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=30))
def test_components_of_any_graph(spark, links):
    root = {}
    for a, b in links:
        if a != b:
            joined = root.get(a, {a}) | root.get(b, {b})
            root |= dict.fromkeys(joined, joined)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((node, min(group)) for node, group in root.items())


def test_benchmark_matches(docs, none, spark):
    items = spark.createDataFrame([(1, "sat on the mat"), (1, "one"), (None, "the moon"), (3, None), (4, "")],
                                  "item_id long, text string")
    rows = {r.row.doc_id: r for r in decontamination.benchmark_matches(docs, items, 3).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"]) == (11, 6, ["1"])
    assert [tuple(m) for m in rows[1].matches] == [(2, 4, "1"), (9, 2, None)]
    assert (rows[8].n_hit, rows[2].n_words, rows[3].n_words) == (1, 0, 0)
    assert rows[5].row.n_words == 1
    assert all(r.n_hit == 0 for r in decontamination.benchmark_matches(docs, items.where("false")).collect())
    assert decontamination.benchmark_matches(none, items).count() == 0


def test_matches_belong_to_single_items_however_large_the_benchmark(docs, spark, monkeypatch):
    items = spark.createDataFrame([(1, "sat on the mat and"), (2, "and looked at the"), (3, "looked at the moon"), (4, "one two"),
                                   (None, "cat sat on")], "item_id long, text string")
    whole = sorted(map(str, decontamination.benchmark_matches(docs, items, 3).collect()))
    found = {r.row.doc_id: r for r in decontamination.benchmark_matches(docs, items, 3).where("row.doc_id = 1").collect()}[1]
    assert [tuple(m) for m in found.matches] == [(1, 3, None), (2, 5, "1"), (6, 4, "2"), (7, 4, "3")]
    assert (found.n_hit, found["items"]) == (10, ["1", "2", "3"])
    monkeypatch.setattr(decontamination, "MOST_ITEM_WORDS", 7)
    assert sorted(map(str, decontamination.benchmark_matches(docs, items, 3).collect())) == whole


def test_languages(docs, none):
    model = language_id.language_profiles(docs)
    rows = {r.row.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3, 4, 5, 9)] == ["en", "und", "und", "und", "en", "und"]
    assert {r.lang_pred for r in language_id.identify_language(docs, language_id.language_profiles(none)).collect()} == {"und"}
    assert language_id.identify_language(none, model).count() == 0


def test_languages_beyond_one_pass_and_one_task_are_judged_alike(spark, monkeypatch):
    texts = [(i, f"{a}{b}{a} {b}{a}{a}{b} " * 5, a + b) for i, (a, b) in enumerate(product("abcdé", "xyz"))]  # made-up languages
    docs = spark.createDataFrame([*texts, (99, "123", "ax"), (100, "abc", None)], "doc_id long, text string, lang string")
    whole = language_id.identify_language(docs, language_id.language_profiles(docs.coalesce(1))).collect()
    assert all(r.lang_pred == r.row.lang for r in whole if r.row.doc_id < 99)
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 4)
    parts = language_id.identify_language(docs, language_id.language_profiles(docs.repartition(8))).collect()
    assert {r.row.doc_id: r.lang_pred for r in parts} == {r.row.doc_id: r.lang_pred for r in whole}


def test_quality(docs, none):
    rows = quality_model.judge_quality(docs, docs.select("doc_id").where("doc_id in (1, 5)")).collect()
    assert len(rows) == len(ROWS) and {r.kept for r in rows if r.doc_id in (2, 3)} == {True}
    assert all(r.kept for r in quality_model.judge_quality(docs, none).collect())
    assert quality_model.judge_quality(none, none).count() == 0


def test_token_files(docs, none, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    parts = token_files.write_token_files(docs, shared_dir(spark, "tokens"), path, end_id=2)
    rows = sorted(token_files.read_token_files(parts).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    assert [r.n_tokens for r in rows if r.doc_id in (2, 3)] == [1, 1]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
    assert token_files.read_token_files(token_files.write_token_files(none, shared_dir(spark, "tokens"), path, 2)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t.'s1aé　\x1c中", max_size=30), max_size=4))
def test_pieces_make_the_same_ids_as_whole_texts(texts):
    encoder = token_files._encoder(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    encoder.clear()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_archives(spark):
    pages = spark.createDataFrame([(3, "http://a.example/x y\r\n", "é"), (1, None, "é"), (2, "u", None), (5, "u", ""), (4, "u", LONG)],
                                  "page_id long, url string, html string").withColumn("offset", F.lit("x"))
    index = warc.write_warc(pages, shared_dir(spark, "warc"))
    rows = {r.page_id: r for r in warc.read_warc(index).collect()}
    assert (rows[1].record_type, rows[3].record_type, rows[3].refers_to, rows[3].payload_bytes) == ("response", "revisit", 1, 2)
    assert rows[5].refers_to == 2 and rows[4].html == LONG
    assert [r.page_id for r in warc.read_warc(index.where("page_id = 4")).collect()] == [4]
    small = warc.write_warc(pages, shared_dir(spark, "warc"), least_bytes=3)
    assert {r.record_type for r in warc.read_warc(small).collect()} == {"response"}
    assert warc.read_warc(warc.write_warc(pages.where("false"), shared_dir(spark, "warc"))).count() == 0


def test_exact_duplicates(docs, none):
    rows = exact_dedup.exact_duplicates(docs.where("doc_id < 5"), docs.where("doc_id >= 5 or doc_id is null")).collect()
    assert len(rows) == len(ROWS)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.group_size > 1} == {
        (2, 3, 2, False), (3, 3, 2, True), (7, 7, 3, True), (None, 7, 3, False)}
    assert exact_dedup.exact_duplicates(none, docs).count() == len(ROWS)
    assert exact_dedup.exact_duplicates(docs, none).count() == len(ROWS)


def test_a_large_batch_is_screened_in_parts_against_a_small_snapshot(spark, monkeypatch):
    used, build = [], exact_dedup.snapshot_filters
    monkeypatch.setattr(exact_dedup, "snapshot_filters", lambda digests, buckets: used.append(buckets) or build(digests, buckets))
    texts = spark.range(100).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    rows = exact_dedup.exact_duplicates(texts.where("doc_id < 3"), texts.selectExpr("doc_id + 100 AS doc_id", "text"), 10).collect()
    assert used == [10]
    assert {r.doc_id for r in rows if r.group_size == 2} == {0, 1, 2, 100, 101, 102} and len(rows) == 103


@pytest.mark.parametrize("n", [1, 2, 3, 100, 50_000])
def test_fuse_filters_know_all_their_keys(n):
    keys = np.random.default_rng(n).integers(0, 2**60, n).astype(np.uint64)
    made = exact_dedup.FuseFilter.build(keys)
    assert made.contains(keys).all()
    assert made.contains(np.arange(2**61, 2**61 + 20_000, dtype=np.uint64)).mean() < 0.01


def test_urls(spark):
    urls = [None, "no scheme casino", "http://CASINO.org/x", "http://a.org/winner", "http://a.org/win/bonus", "http://a.org/win/win",
            "http://x.example.com/en/casino", "http://www.example.com/en/", "https://example.com?q=1", "http://b.net/fr/1#x"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), jobs.URL_RULES)
    assert [(r.rule, r.verdict) for r in sorted(rows.collect())] == [
        (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "block"), (None, "allow"),
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"), ("net/fr/", "block")]


def test_pairs_grow_with_the_copies_of_a_text_not_with_their_square(spark, monkeypatch):
    compared, likely = [], near_dedup._likely

    def counted(pairs, nodes, percent):
        compared[-1] += pairs.count()
        return likely(pairs, nodes, percent)

    monkeypatch.setattr(near_dedup, "_likely", counted)
    chance = np.random.default_rng(5)
    for n in (300, 600):
        compared.append(0)
        texts = {}
        for i in range(n):  # a made-up text with two words changed in each copy
            words = [f"w{j}" for j in range(100)]
            for j in chance.choice(100, 2, replace=False):
                words[j] = f"x{i}y{j}"
            texts[i] = " ".join(words)
        rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4, 80).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_duplicates(texts, 4, 80)
    assert compared[1] < 3 * compared[0] and compared[1] < 60_000


def test_neighbours_in_one_component_are_not_paired(spark):
    words = [f"w{i}" for i in range(40)]  # a made-up text and three copies with the same edit and an end of their own
    edited = [*words[:10], "x", *words[11:]]
    texts = spark.createDataFrame([(0, " ".join(words)), *((i, " ".join([*edited, f"end{i}"])) for i in (1, 2, 3))], "node long, text string")
    buckets = spark.createDataFrame([(7, node, label, (0, 0)) for node, label in [(0, 0), (1, 1), (2, 1), (3, 3)]],
                                    "band long, node long, label long, centre struct<node: long, label: long>")
    assert {tuple(r) for r in near_dedup._neighbours(buckets, texts, 4).collect()} == {(3, 1), (3, 2)}
