"""Ranked search against a plain scoring of every document, on made-up texts and whole tables."""

import math
from collections import Counter

import pytest

from pitwall.llm import jobs, lexical_search
from tests.llm import plain

DOCS = [(1, "The cat sat on the mat"), (2, None), (3, ""), (4, " ,.! "), (5, "the " * 30_000 + "cat"), (6, "cat"), (7, "CAT"), (7, "cat"),
        (None, "cat"), (8, "dog and cat and dog"), (9, "émile 42"), *((i, f"filler text {i % 7}") for i in range(20, 60))]
ITEMS = [(1, "cat dog dog"), (1, "cat"), (2, None), (3, ""), (None, "the mat"), (5, "nowhere"), (6, "Émile émile 42"), (7, "text 3 cat")]


def ranked(docs: list, items: list, k: int) -> list:
    """(item_id, rank, doc_id, score) of the best k documents, missing ids first among equal scores."""
    words = [(doc, Counter(plain.WORDS.findall(plain.lower(text)))) for doc, text in docs]
    n_docs, n_words = sum(bool(own) for _, own in words), sum(own.total() for _, own in words)
    held, rows = Counter(t for _, own in words for t in own), []
    for item, text in items:
        found = []
        for doc, own in words:
            score = 0
            for t in plain.WORDS.findall(plain.lower(text)):
                if own[t]:
                    m = 75 + 25 * own.total() * n_docs // n_words
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            if score:
                found.append((-score, -1 if doc is None else doc))
        rows += [(item, i + 1, None if doc < 0 else doc, -score) for i, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("k", [1, 3, 100])
@pytest.mark.parametrize("limits", [{}, {"POSTINGS": 5, "MOST_ITEM_WORDS": 4, "FIRST_READ": 1}])
def test_made_up_texts(spark, monkeypatch, k, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS item", "2 AS item_id")
    items = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "3 AS doc_id", "'y' AS block")
    rows = [tuple(r) for r in lexical_search.search(docs, items, k).collect()]
    assert sorted(rows, key=str) == ranked(DOCS, ITEMS, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs, items.where("false")).collect() == []
    assert lexical_search.search(docs.where("false"), items).collect() == []
    assert lexical_search.search(docs, items.where("text is null")).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    rows = [tuple(r) for r in jobs.search_benchmark_items(spark, f"{data_root}/{folder}").collect()]
    assert sorted(rows, key=str) == ranked(docs, items, 20)
