"""Ranked lexical search of whole documents for query items, without random access.

Every task keeps the postings of its own documents as one list per query term, sorted by impact,
and reads the lists of an item from the top. What it has read of a document is the lower end of
its score; the next entries of the lists in which it has not appeared yet bound the upper end.
Documents whose upper end falls below the best k go. Reading stops once the two ends of all that
are left meet, so that membership, ties and scores are exact. Only counts per query term and the
best k of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pitwall.llm.storage import saved
from pitwall.llm.text import ALPHANUMERIC, chunks, text_bytes, word_hashes

#: Words of query items that are searched at a time; more items take another pass over the documents.
MOST_ITEM_WORDS = 1_000_000
#: Postings that a task sorts and searches at a time.
POSTINGS = 1_000_000
#: Entries of each list that are read first; every further turn reads four times as many.
FIRST_READ = 64
#: Impacts stay below this power of two.
IMPACT_BITS = 36
NO_ID = -2**63
#: The number of words in a text.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class ImpactLists:
    """Postings of some documents, one list per term, highest impact first."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        keys = (terms << IMPACT_BITS) + (2**IMPACT_BITS - 1 - impacts)
        order = np.argsort(keys)
        self.n_docs, self.docs, self.impacts = n_docs, docs[order], impacts[order]
        self.bounds = np.searchsorted(keys[order], np.arange(n_terms + 1) << IMPACT_BITS)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may belong to the best k for an item, all ties included, with their scores.

        The item holds each of ``terms`` so many ``times``. Documents below ``floor`` are not wanted.
        """
        at, ends = self.bounds[terms], self.bounds[terms + 1]
        terms, times, at, ends = (x[ends > at] for x in (terms, times, at, ends))
        ahead = times * self.impacts[at]
        if ahead.sum() < max(floor, 1):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, seen = np.zeros(self.n_docs, np.int64), np.zeros((self.n_docs, len(terms)), bool)
        reading, depth = range(len(terms)), FIRST_READ
        while True:
            for i in reading:
                stop = min(at[i] + depth, ends[i])
                docs = self.docs[at[i]:stop]
                low[docs] += times[i] * self.impacts[at[i]:stop]
                seen[docs, i] = True
                at[i], ahead[i] = stop, times[i] * self.impacts[stop] if stop < ends[i] else 0
            least = max(floor, 1, np.partition(low, -k)[-k] if self.n_docs > k else 0)
            left = np.flatnonzero(low + ahead.sum() >= least)
            missing = ~seen[left]
            high = low[left] + missing @ ahead
            left, missing, high = (x[high >= least] for x in (left, missing, high))
            if (high == low[left]).all():
                return left, low[left]
            reading = np.flatnonzero(missing.any(axis=0) & (ahead > 0))
            depth *= 4


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The doc_ids of some documents, their words' hashes and each document's number of words."""
    for batch in batches:
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        data, offsets = text_bytes(batch.column("text"))
        for first, last in chunks(offsets):
            words, firsts = word_hashes(data, offsets[first:last + 1], ALPHANUMERIC)
            yield ids[first:last], words, np.diff(firsts)


def _postings(terms: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) of the given terms, documents and terms as positions."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[at] == words
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(terms) + at[known], return_counts=True)
    return keys // len(terms), keys % len(terms), counts


def _searched(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item, item_id, doc_id, score): each task's best documents for the given items."""
    spark, table = docs.sparkSession, items.toArrow().combine_chunks()
    hashes, firsts = word_hashes(*text_bytes(pa.chunked_array(table.column("text").chunks, pa.string()).combine_chunks()), ALPHANUMERIC)
    terms = np.unique(hashes)
    if not len(terms):
        return None
    queries = [np.unique(np.searchsorted(terms, own), return_counts=True) for own in np.split(hashes, firsts[1:-1])]
    known = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents per term; then documents with words, and all their words."""
        held, total = np.zeros(len(terms), np.int64), np.zeros(2, np.int64)
        for _, words, sizes in _words(batches):
            held += np.bincount(_postings(known.value, words, sizes)[1], minlength=len(held))
            total += [np.count_nonzero(sizes), len(words)]
        found = np.concatenate([held, total])
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])

    counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    numbers = np.zeros(len(terms) + 2, np.int64)
    numbers[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    *held, n_docs, n_words = numbers.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held], np.int64)
    shared = spark.sparkContext.broadcast((queries, weights, table.column("item_id").combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, item_ids = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def look(parts: list[tuple]) -> None:
            """Search the gathered documents and keep each item's best k so far."""
            firsts = np.cumsum([0, *(len(ids) for ids, *_ in parts)])
            ids = np.concatenate([p[0] for p in parts])
            lists = ImpactLists(np.concatenate([p[1] + first for p, first in zip(parts, firsts, strict=False)]),
                                *(np.concatenate([p[i] for p in parts]) for i in (2, 3)), len(ids), len(weights))
            for i, (own, times) in enumerate(queries):
                docs, scores = best[i]
                floor = scores[-1] if len(scores) == k else 0
                new, new_scores = lists.best(own, times, k, floor)
                docs, scores = np.concatenate([docs, ids[new]]), np.concatenate([scores, new_scores])
                order = np.lexsort((docs, -scores))[:k]
                best[i] = docs[order], scores[order]

        parts, size = [], 0
        for ids, words, sizes in _words(batches):
            docs, own, times = _postings(known.value, words, sizes)
            length = 75 + 25 * sizes[docs] * n_docs // max(n_words, 1)
            parts.append((ids, docs, own, weights[own] * (1_000_000_000 * times // (1000 * times + 12 * length))))
            size += len(docs)
            if size >= POSTINGS:
                look(parts)
                parts, size = [], 0
        if parts:
            look(parts)
        rows = np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in best])
        docs, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), item_ids.take(pa.array(rows)),
                                          pa.array(docs, mask=docs == NO_ID), pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    schema = StructType([StructField("item", IntegerType()), items.schema["item_id"], StructField("doc_id", LongType()),
                         StructField("score", LongType())])
    return docs.mapInArrow(search, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that fit each item's words best: item_id, rank, doc_id and score.

    Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII. A document
    scores for each word of the item by how rare the word is among documents and how often it
    stands in this one, less in longer documents. Equal scores rank by ascending doc_id.

    NULL and empty texts have no words: such documents are never found, such items find nothing.
    Rows that repeat a doc_id are found each for itself, as are items with equal ids; a missing
    doc_id ranks before others of its score. Either table may be empty. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select("item_id", F.col("text").cast("string"))
    size = items.agg(F.sum(F.regexp_count("text", F.lit(WORDS)))).first()[0] or 0
    blocks, found = max(1, -(-size // MOST_ITEM_WORDS)), None
    for i in range(blocks):
        part = _searched(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i), k)
        if part is not None:
            part = saved(part.withColumn("block", F.lit(i)), "found")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return items.limit(0).select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    order = [F.desc("score"), F.asc("doc_id")]
    # First among some of the tasks' results, then among the best of those.
    for part in ([F.pmod(F.xxhash64("doc_id"), F.lit(64))], []):
        place = F.row_number().over(Window.partitionBy("block", "item", *part).orderBy(*order))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
