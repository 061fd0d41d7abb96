"""Score texts under an n-gram model of the corpus, run as a weighted backoff automaton.

Every n-gram seen in training is a state. An arc leads from a state over the next word to the
longest known n-gram that ends there, and carries the word's log probability; a state without
an arc for the word pays its backoff weight and falls back to the state of its last words but
one fewer. Reading a text from left to right adds up its log probability.

The counts grow with the corpus, so no machine holds the whole automaton. Texts are packed into
blocks; the distinct n-grams of each block are counted over the corpus in shards, and each
block gets back the counts of its own n-grams, which make the part of the automaton that its
texts can reach. Both ways, a block sends one packed array to each shard instead of a row per
n-gram.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved
from pitwall.llm.text import SPACED, chunks, mixed, text_bytes, word_hashes

#: Bytes of text in a block; a longer text is taken whole, by itself.
BLOCK_BYTES = 4 << 20
#: N-grams of blocks that meet in a shard, about.
SHARD_KEYS = 1_000_000
#: Tokens that one lane of the automaton reads.
LANE = 256
#: The end of a text, which no word's hash equals; every text begins after one.
END = np.uint64(0)
#: What an unseen word counts in the distribution of single words.
ADDED = 0.1
BLOCK = "block long, doc_ids array<long>, learned array<boolean>, sizes array<long>, words binary, tokens binary, n_learned long"
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _planes(values: np.ndarray) -> bytes:
    """Numbers, compressed with their lowest bytes first, then the next ones, which are mostly 0."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(size, -1).T).view(kind)[:, 0]


class Grams:
    """The distinct n-grams of up to ``order`` words in a block of texts, sorted by their hashes.

    ``words`` are the block's distinct words, ``tokens`` the place of each token's word among them;
    each text closes with END, and the END before it counts as its first word. ``ends[k - 1][i]``
    is the n-gram of k words that ends with token i, or -1 where fewer stand there. The lowest bit
    of a hash is 1 for single words only.
    """

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, order: int):
        self.words, self.tokens, self.order = words, tokens, order
        line = np.concatenate([[END], words[tokens]])
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = mixed(line[1:] + np.uint64(1))
        found, inside = [hashes | np.uint64(1)], [place >= 0]
        for k in range(2, order + 1):
            hashes = mixed(hashes * _FACTOR + np.concatenate([np.zeros(k - 2, np.uint64), line])[:len(tokens)])
            inside.append(place + 2 >= k)
            found.append((hashes & ~np.uint64(1))[inside[-1]])
        self.keys, at = np.unique(np.concatenate(found), return_inverse=True)
        self.ends = np.full((order, len(tokens)), -1)
        for own, held, part in zip(self.ends, inside, np.split(at, np.cumsum([*map(len, found)])[:-1]), strict=True):
            own[held] = part

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each n-gram ends with one of the marked tokens."""
        own = self.ends[:, learned].ravel()
        return np.bincount(own[own >= 0], minlength=len(self.keys))


class Automaton:
    """The backoff automaton over the n-grams of a block; state 0 knows no earlier word.

    ``counts`` are the n-grams' counts in all learned texts, which hold ``n_tokens`` tokens,
    ``n_words`` of them distinct. After some words, the probability of the next one is its count
    there plus ``prior`` times its probability after one word less, over the count of the words
    before plus ``prior``.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, n_tokens: int, n_words: int, prior: float):
        self.grams, ends = grams, grams.ends
        single, at = np.unique(ends[0], return_index=True)
        self.odds = np.zeros(len(counts))
        self.odds[single] = (counts[single] + ADDED) / (n_tokens + ADDED * (n_words + 1))
        # State s + 1 follows n-gram s.
        self.back = np.concatenate([[0.0], np.log10(prior / (counts + prior))])
        self.fail, follow = np.zeros(len(counts) + 1, np.int64), np.zeros(len(counts), np.int64)
        if grams.order > 1:
            follow[single] = np.where(counts[single] > 0, single + 1, 0)
        arcs, keys = [single], [grams.tokens[at]]
        for k in range(1, grams.order):
            own, at = np.unique(ends[k], return_index=True)
            known = (own >= 0) & (counts[own] > 0)
            own, at = own[known], at[known]
            # The first text's first word follows the end that closes the block.
            before, shorter = ends[k - 1, at - 1], ends[k - 1, at]
            self.odds[own] = (counts[own] + prior * self.odds[shorter]) / (counts[before] + prior)
            self.fail[own + 1] = shorter + 1
            longest = k + 1 < grams.order
            follow[own] = np.where(grams.words[grams.tokens[at]] == END, follow[ends[0, -1]], own + 1 if longest else follow[shorter])
            arcs.append(own)
            keys.append((before + 1) * len(grams.words) + grams.tokens[at])
        order = np.argsort(np.concatenate(keys))
        arcs = np.concatenate(arcs)[order]
        self.keys, self.gain, self.next = np.concatenate(keys)[order], np.log10(self.odds[arcs]), follow[arcs]

    def read(self) -> np.ndarray:
        """The log10 probability of every token of the block.

        Lanes of tokens are read side by side. Each begins a few tokens early, after which its state
        is that of a reader who has seen the whole text.
        """
        early, n = self.grams.order - 1, len(self.grams.tokens)
        line = np.concatenate([np.repeat(self.grams.tokens[-1:], early), self.grams.tokens])
        starts = np.arange(0, n, LANE)
        gains, state = np.zeros(len(line)), np.zeros(len(starts), np.int64)
        for step in range(min(LANE, n) + early):
            at = starts + step
            at = at[at < len(line)]
            own, words, total = state[:len(at)], line[at], np.zeros(len(at))
            left = np.arange(len(at))
            while len(left):
                keys = own[left] * len(self.grams.words) + words[left]
                arc = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                found = self.keys[arc] == keys
                there, arc, left = left[found], arc[found], left[~found]
                total[there] += self.gain[arc]
                own[there] = self.next[arc]
                total[left] += self.back[own[left]]
                own[left] = self.fail[own[left]]
            if step >= early:
                gains[at] = total
        return gains[early:]


def _packed(docs: DataFrame, learned: Column) -> DataFrame:
    """The texts as rows of BLOCK; frequent words have small numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in chunks(offsets, BLOCK_BYTES):
                parts = [word_hashes(data, offsets[first + i:first + j + 1], SPACED) for i, j in chunks(offsets[first:last + 1])]
                line = np.concatenate([np.insert(words, firsts[1:], END) for words, firsts in parts])
                sizes = np.concatenate([np.diff(firsts) + 1 for _, firsts in parts])
                words, tokens, times = np.unique(line, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                rank = np.empty(len(order), "<u4")
                rank[order] = np.arange(len(order))
                own = batch.slice(first, last - first)
                n_learned = int(sizes[own.column("learned").to_numpy(zero_copy_only=False).astype(bool)].sum())
                lists = (pa.ListArray.from_arrays([0, len(x)], x) for x in (own.column("doc_id"), own.column("learned"), pa.array(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65]), *lists,
                     pa.array([words[order].tobytes()], pa.binary()), pa.array([_planes(rank[tokens])], pa.binary()), pa.array([n_learned])],
                    ["block", "doc_ids", "learned", "sizes", "words", "tokens", "n_learned"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learned.alias("learned")).mapInArrow(pack, BLOCK)


def _grams(row: dict, order: int) -> tuple[Grams, np.ndarray, np.ndarray]:
    """A block's n-grams, its texts' sizes, and which tokens are learned."""
    sizes = np.array(row["sizes"], np.int64)
    tokens = _numbers(row["tokens"], "<u4").astype(np.int64)
    return Grams(np.frombuffer(row["words"], np.uint64), tokens, sizes, order), sizes, np.repeat(np.array(row["learned"], bool), sizes)


def _corpus_counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """(block, shard, counts, n_words): the counts over the corpus of each block's n-grams, in the
    order of their hashes, and in one row of each shard its number of distinct learned words."""
    lows = np.array([i * 2**64 // shards for i in range(shards)], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                grams, _, learned = _grams(row, order)
                counts, bounds = grams.counts(learned).astype("<u4"), [*np.searchsorted(grams.keys, lows).tolist(), len(grams.keys)]
                held = [s for s in range(shards) if bounds[s] < bounds[s + 1]]
                keys = [_planes(np.diff(grams.keys[bounds[s]:bounds[s + 1]], prepend=lows[s])) for s in held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.int32()), pa.array([row["block"]] * len(held)), pa.array(keys, pa.binary()),
                     pa.array([_planes(counts[bounds[s]:bounds[s + 1]]) for s in held], pa.binary())], ["shard", "block", "keys", "counts"])

    def count(group: pa.Table) -> pa.Table:
        low = lows[group.column("shard")[0].as_py()]
        keys = [low + np.cumsum(_numbers(x, "<u8"), dtype=np.uint64) for x in group.column("keys").to_pylist()]
        counts = np.concatenate([_numbers(x, "<u4") for x in group.column("counts").to_pylist()])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, counts).astype("<u8")
        n_words = np.zeros(len(keys), np.int64)
        n_words[0] = np.count_nonzero((totals > 0) & (distinct & np.uint64(1) == 1))
        own = [_planes(x) for x in np.split(totals[at], np.cumsum([*map(len, keys)])[:-1])]
        return pa.table({"block": group.column("block"), "shard": group.column("shard"), "counts": pa.array(own, pa.binary()), "n_words": n_words})

    return (blocks.mapInArrow(deal, "shard int, block long, keys binary, counts binary").groupBy("shard")
            .applyInArrow(count, "block long, shard int, counts binary, n_words long"))


def score_texts(docs: DataFrame, learned: Column, order: int = 2, prior: float = 100.0) -> DataFrame:
    """The log10 probability of every whole text under the n-grams of the texts marked as ``learned``.

    Tokens are the words between ASCII white space, ASCII capitals in lower case, and one end per
    text. ``order`` is the longest n-gram's number of words, ``prior`` the weight of what shorter
    ones predict, in counts.

    Returns, per row of ``docs``: doc_id, learned, n_tokens, n_known (tokens that learned texts
    hold), train_tokens (all tokens of learned texts), base_score (by single words alone) and score.

    NULL and empty texts have only their end. Repeated rows are learned and scored each for itself.
    Without a learned text all words are equally unlikely. The table may be empty. Other columns are
    not read unless ``learned`` does.
    """
    blocks = saved(_packed(docs, learned), "packed-texts", rows_per_file=4)
    n_tokens, n_learned = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)), F.sum("n_learned")).first()
    counts = saved(_corpus_counts(blocks, order, max(1, -(-order * (n_tokens or 0) // SHARD_KEYS))), "n-gram-counts")
    n_words = counts.agg(F.sum("n_words")).first()[0] or 0

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        grams, sizes, _ = _grams(row, order)
        shards = sorted(zip(known.column("shard").to_pylist(), known.column("counts").to_pylist(), strict=True))
        own = np.concatenate([_numbers(x, "<u8") for _, x in shards]).astype(np.int64)
        automaton, firsts = Automaton(grams, own, n_learned, n_words, prior), np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, firsts) for x in ((own[grams.ends[0]] > 0).astype(np.int64), np.log10(automaton.odds[grams.ends[0]]), automaton.read())]
        return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(row["learned"]), sizes, *sums],
                        ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, SCORES)
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(n_learned or 0).cast("long").alias("train_tokens"), "base_score", "score")
