"""The backoff automaton against a plain recursive n-gram model, on made-up texts and whole tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm import jobs, word_model
from tests.llm import plain

TEXTS = [(1, "The cat sat on the mat"), (2, None), (3, ""), (4, " \n "), (5, "the cat " * 3_000 + "sat"), (6, "the dog sat on the cat"),
         (7, "a"), (8, "unseen the words cat sat"), (8, "the cat"), (8, "the cat"), (None, "the mat"), (10, "on the mat the cat sat on the mat")]


def plain_scores(docs: list, order: int, prior: float) -> list:
    """(doc_id, learned, tokens, known tokens, learned tokens, base score, score), word by word."""
    lines = [(doc, learned, ["", *plain.SPACED.findall(plain.lower(text)), ""]) for doc, text, learned in docs]
    counts = Counter(tuple(line[i - k + 1:i + 1]) for _, learned, line in lines if learned for i in range(1, len(line))
                     for k in range(1, min(order, i + 1) + 1))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    size = sum(len(gram) == 1 for gram in counts)

    def odds(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (size + 1))
        return (counts[gram] + prior * odds(gram[1:])) / (counts[gram[:-1]] + prior)

    rows = []
    for doc, learned, line in lines:
        grams = [tuple(line[max(0, i - order + 1):i + 1]) for i in range(1, len(line))]
        rows.append((doc, learned, len(grams), sum(counts[g[-1:]] > 0 for g in grams), total,
                     sum(math.log10(odds(g[-1:])) for g in grams), sum(math.log10(odds(g)) for g in grams)))
    return rows


def same(rows, expected) -> bool:
    def key(row):
        return str(row[:5]), row[5:]
    return all(a[:5] == b[:5] and a[5:] == pytest.approx(b[5:]) for a, b in zip(sorted(rows, key=key), sorted(expected, key=key), strict=True))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
@pytest.mark.parametrize("limits", [{}, {"BLOCK_BYTES": 60, "SHARD_KEYS": 700, "LANE": 3}])
def test_made_up_texts(spark, monkeypatch, order, limits):
    for name, value in limits.items():
        monkeypatch.setattr(word_model, name, value)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS learned", "2 AS words")
    rows = [tuple(r) for r in word_model.score_texts(docs, F.coalesce(F.col("doc_id") != 8, F.lit(True)), order, 2.5).collect()]
    assert same(rows, plain_scores([(doc, text, doc != 8) for doc, text in TEXTS], order, 2.5))


def test_nothing_learned_and_nothing_to_score(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = word_model.score_texts(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score == r.base_score == 0 for r in rows) and len(rows) == len(TEXTS)
    assert word_model.score_texts(docs.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    rows = [tuple(r) for r in jobs.score_documents(spark, f"{data_root}/{folder}").collect()]
    expected = plain_scores([(doc, text, plain.crc(str(doc)) % 10 != 0) for doc, text in docs], 2, 100.0)
    assert same([(r[0], not r[1], *r[2:]) for r in rows], expected)
    held_out = [r for r in rows if r[1]]
    assert sum(r[6] for r in held_out) > sum(r[5] for r in held_out)
