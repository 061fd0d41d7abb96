"""Find passages of benchmark items in training documents with suffix arrays.

Each task sorts the word suffixes of its documents, a few megabytes at a time, and finds every
item's word windows in them by binary search. Windows that follow each other in an item as in
the document join to the longest verbatim matches. Nothing is shuffled: the documents stay where they are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import annotated, saved
from pitwall.llm.text import ALPHANUMERIC, chunks, text_bytes, word_hashes

#: Words of benchmark items that a task holds at a time; larger benchmarks are searched in blocks.
MOST_ITEM_WORDS = 1_000_000
FIELDS = "n_words long, n_hit long, items array<string>, matches array<struct<start: long, words: long, item: string>>"
#: The number of words in any of the matches, which are sorted by their first word.
COVERED = """aggregate(matches, named_struct('n', 0L, 'upto', 0L), (a, m) -> named_struct(
    'n', a.n + greatest(0L, m.start + m.words - greatest(a.upto, m.start)), 'upto', greatest(a.upto, m.start + m.words)), a -> a.n)"""


class SuffixArray:
    """The suffixes of a sequence of word hashes, sorted by their first ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int):
        self.size, self.depth = len(words), depth
        self.known, ranks = np.unique(words, return_inverse=True)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = [(1, ranks.astype(np.int64), self.known)]
        while (span := self.levels[-1][0]) * 2 <= depth:
            pairs = self._pairs(self.levels[-1][1], span)
            keys, ranks = np.unique(pairs, return_inverse=True)
            self.levels.append((span * 2, ranks.astype(np.int64), keys))
        self.order = np.argsort(self._spans(depth), kind="stable")

    def _pairs(self, ranks: np.ndarray, shift: int) -> np.ndarray:
        later = np.zeros_like(ranks)
        later[:max(0, len(ranks) - shift)] = ranks[shift:]
        return ranks * self.size + later

    def _spans(self, length: int) -> np.ndarray:
        """A number for each suffix that orders and identifies its first ``length`` words."""
        span, ranks, _ = [x for x in self.levels if x[0] <= length][-1]
        return self._pairs(ranks, length - span)

    def find(self, windows: np.ndarray) -> list[np.ndarray]:
        """The positions at which each row of ``windows`` occurs; rows have up to ``depth`` words."""
        length = windows.shape[1]
        ranks, held = windows, np.ones(len(windows), bool)
        for span, _, keys in self.levels:
            if span > length:
                break
            if span > 1:
                ranks = ranks[:, :-(span // 2)] * self.size + ranks[:, span // 2:]
            at = np.minimum(np.searchsorted(keys, ranks), len(keys) - 1)
            missing = keys[at] != ranks
            held &= ~missing.any(axis=1)
            ranks = np.where(missing, 0, at).astype(np.int64)
        found = [np.zeros(0, np.int64)] * len(windows)
        if held.any():
            wanted = ranks[:, 0] * self.size + ranks[:, -1]
            spans = self._spans(length)[self.order]
            low, high = np.searchsorted(spans, wanted, "left"), np.searchsorted(spans, wanted, "right")
            for i in np.flatnonzero(held & (high > low)):
                found[i] = self.order[low[i]:high[i]]
        return found


class Items:
    """The distinct word windows of benchmark items, by length, and where items hold each."""

    def __init__(self, ids: list, words: list[np.ndarray], window: int):
        self.window, self.ids, holders = window, ids, {}
        self.lengths = np.array([min(window, len(own)) for own in words], np.int64)
        for item, (own, length) in enumerate(zip(words, self.lengths.tolist(), strict=True)):
            for at in range(len(own) - length + 1 if length else 0):
                holders.setdefault(own[at:at + length].tobytes(), []).append((item, at))
        self.by_length = []
        for n in sorted({len(w) // 8 for w in holders}):
            held = {w: h for w, h in holders.items() if len(w) == 8 * n}
            self.by_length.append((np.frombuffer(b"".join(held), np.uint64).reshape(-1, n),
                                   np.cumsum([0, *map(len, held.values())]), np.array([x for h in held.values() for x in h], np.int64)))

    def search(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, list[list[tuple]]]:
        """Which words of some documents lie in an occurrence, and each document's matches.

        ``firsts`` has each document's first word and the number of all words. A match is its
        first word, its number of words and the item's id.
        """
        n = len(firsts) - 1
        # A 0, which is no word's hash, parts the documents.
        gap = np.arange(n)
        line = np.insert(words, firsts[1:], np.uint64(0))
        starts = firsts[:-1] + gap
        steps, found = np.zeros(len(line) + 1, np.int64), [np.zeros((0, 3), np.int64)]
        array = SuffixArray(line, self.window)
        for windows, bounds, places in self.by_length:
            for i, at in enumerate(array.find(windows)):
                if len(at):
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + windows.shape[1], -1)
                    held = places[bounds[i]:bounds[i + 1]]
                    found.append(np.column_stack([np.tile(held, (len(at), 1)), np.repeat(at, len(held))]))
        return np.delete(np.cumsum(steps[:-1]) > 0, firsts[1:] + gap), self._longest(np.concatenate(found), starts)

    def _longest(self, found: np.ndarray, starts: np.ndarray) -> list[list[tuple]]:
        """Join windows that follow each other both in the item and in the document."""
        matches: list[set] = [set() for _ in starts]
        item, shift, at = found[:, 0], found[:, 2] - found[:, 1], found[:, 2]
        order = np.lexsort((at, shift, item))
        item, shift, at = item[order], shift[order], at[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(at) != 1)])[:len(at)])
        sizes = np.diff(np.append(new, len(at))) + self.lengths[item[new]] - 1
        docs = np.searchsorted(starts, at[new], "right") - 1
        for doc, start, size, own in zip(docs.tolist(), (at[new] - starts[docs]).tolist(), sizes.tolist(), item[new].tolist(), strict=True):
            matches[doc].add((start, size, self.ids[own]))
        return [sorted(m, key=lambda x: (x[0], x[1], x[2] or "")) for m in matches]


def _marked(docs: DataFrame, rows: DataFrame, window: int) -> DataFrame:
    """The documents beside FIELDS for the given benchmark rows."""
    table = rows.toArrow().combine_chunks()
    column = table.column("text").combine_chunks()
    data, offsets = text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
    hashes, firsts = word_hashes(data, offsets, ALPHANUMERIC)
    items = docs.sparkSession.sparkContext.broadcast(
        Items(table.column("item_id").to_pylist(), np.split(hashes, firsts[1:-1]) if len(firsts) > 1 else [], window))

    def judge(texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = text_bytes(texts)
        n_words, n_hit, found, matches = [], [], [], []
        for first, last in chunks(offsets):
            words, firsts = word_hashes(data, offsets[first:last + 1], ALPHANUMERIC)
            hit, held = items.value.search(words, firsts)
            for own, places in zip(np.split(hit, firsts[1:-1]), held, strict=True):
                n_words.append(len(own))
                n_hit.append(int(own.sum()))
                found.append(sorted({i for *_, i in places if i is not None}))
                matches.append([{"start": a, "words": n, "item": i} for a, n, i in places])
        kind = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item", pa.string())])
        return {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                "items": pa.array(found, pa.list_(pa.string())), "matches": pa.array(matches, pa.list_(kind))}

    return annotated(docs, judge, FIELDS)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Mark the words of each document that lie in a ``window``-word passage of an item.

    ``benchmark`` has item_id and text; an item of fewer words, but not none, counts as one
    passage. Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII.

    Returns ``row`` (the document's own columns), n_words, n_hit (words in a passage), items (the
    sorted ids, as text, of items with a passage in the document) and matches (the longest
    verbatim stretches of single items: first word from 0, number of words, and item).

    NULL and empty texts have no words. An item without an id marks words but is not listed.
    Items with equal ids count as one. Either table may be empty.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    blocks = max(1, -(-size // MOST_ITEM_WORDS))
    if blocks == 1:
        return _marked(docs, rows, window)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = saved(_marked(docs, rows.where(block == 0), window), "benchmark-matches")
    for i in range(1, blocks):
        again = _marked(found.select("*", F.col("row.text").alias("text")), rows.where(block == i), window)
        found = saved(again.select(
            "row.row", "n_words", F.array_sort(F.array_union("row.items", "items")).alias("items"),
            F.array_sort(F.array_union("row.matches", "matches")).alias("matches"))
            .select("row", "n_words", F.expr(COVERED).alias("n_hit"), "items", "matches"), "benchmark-matches")
    return found


def contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` of a marked document lies in a passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
