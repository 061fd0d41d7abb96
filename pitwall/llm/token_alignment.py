"""Align the tokens that two tokenizers make of the same texts, and count which tokens they link.

Both token sequences of a text are lists of byte ends. Most of the time they run along a diagonal:
token i of one ends where token i + shift of the other does. Such stretches are jumped by comparing
ever longer slices at the current shift; where the ends part, the few tokens up to the next common
end form a group of their own, which may change the shift.

Neither tokenizer joins words over a plain space, so both sides' tokens end with every word.
Texts are aligned in blocks, each distinct word of a block once. A block keeps its texts as places
in its own list of words, and these words' links as places in its own list of distinct id pairs, so
that only the short lists are counted over the corpus and joined back.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.storage import saved
from pitwall.llm.text import chunks, text_bytes
from pitwall.llm.token_files import CUT, WIDE_GAP

#: Bytes of text in a block; a longer text is taken whole, by itself.
BLOCK_BYTES = 2 << 20
#: Words that are encoded as one text.
LINE_WORDS = 200
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_words long, groups string"
BLOCK = f"block long, documents array<struct<{DOCUMENT}>>, pairs array<long>, times array<long>, words binary, sizes binary, links binary"


def words_of(text: str) -> list[str]:
    """The stretches between plain spaces, over which no token reaches; other white space stays in them."""
    plain = not (WIDE_GAP.search(text) or text[:1].isspace() or text[-1:].isspace())
    return text.split(" ") if plain else CUT.split(text)


class ByteTokens:
    """A byte-level BPE tokenizer for which its special tokens are ordinary text."""

    def __init__(self, path: str):
        # Spark runs a task on every core already; threads of the tokenizer would only wait.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = True
        letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*letters}))}
        names = sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.bytes = [bytes(letters[c] for c in name) if {*name} <= {*letters} else name.encode() for name, _ in names]

    def __len__(self) -> int:
        return len(self.bytes)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordTokens:
    """A sentencepiece model with byte fallback.

    None of its pieces has a space after another character, so that no token reaches over a cut.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]

    def __len__(self) -> int:
        return len(self.bytes)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode(texts, num_threads=1)]


@cache
def _tokenizers(tokenizer: str, model: str) -> tuple[ByteTokens, WordTokens]:
    return ByteTokens(tokenizer), WordTokens(model)


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The tokens of both sequences that end within a group, that is, where the other has no end.

    ``a`` and ``b`` are the byte ends of two tokenizations of the same bytes.
    """
    inner_a, inner_b, i, shift = [], [], 0, 0
    while i < len(a):
        step = 1
        while i < len(a) and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        if i >= len(a):
            break
        j = i + shift
        while a[i] != b[j]:
            if a[i] < b[j]:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
        i, shift = i + 1, j - i
    return inner_a, inner_b


def _lengths(items: list) -> np.ndarray:
    return np.array([*map(len, items)], np.int64)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of stretches of values, as many in each as the sizes say."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])])


def _encoded(encoder: ByteTokens | WordTokens, lines: list[list[str]], lead: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of lines of words, each word's number of them, and whether they give the word
    back; a word that they do not has none. ``lead`` stands before each line.

    Where a line is not given back, each of its words is encoded by itself.
    """
    def encode(lines: list[list[str]]) -> Iterator[np.ndarray | None]:
        texts = [*map(" ".join, lines)]
        for text, data in zip(texts, encoder.encode([lead + t for t in texts]), strict=True):
            ids = np.frombuffer(data, "<u4")
            yield ids if b"".join(map(encoder.bytes.__getitem__, ids.tolist())) == f" {text}".encode() else None

    parts, whole = [np.zeros(0, "<u4")], []
    for line, found in zip(lines, encode(lines), strict=True):
        own = [found] if found is not None else [*encode([[word] for word in line])]
        parts += [ids for ids in own if ids is not None]
        whole += [True] * len(line) if found is not None else [ids is not None for ids in own]
    ids, whole = np.concatenate(parts).astype(np.int64), np.array(whole, bool)
    ends = np.cumsum(np.where(whole, [len(word.encode()) + 1 for line in lines for word in line], 0))
    return ids, np.diff(np.searchsorted(np.cumsum(_lengths(encoder.bytes)[ids]), ends, "right"), prepend=0), whole


def _block(doc_ids: list, texts: list[str], tokenizer: str, model: str) -> dict:
    """One row of BLOCK."""
    first, second = _tokenizers(tokenizer, model)
    lines = [words_of(t) if t else [] for t in texts]
    # White space at the ends of a text would run into the next word's.
    apart = {word for line in lines for word in (*line[:1], *line[-1:]) if word != word.strip()}
    distinct = [*({*chain.from_iterable(lines)} - apart)]
    place = {word: i for i, word in enumerate(chain(distinct, apart))}
    words, n_words = np.fromiter(map(place.__getitem__, chain.from_iterable(lines)), np.int64), _lengths(lines)
    batches = [distinct[i:i + LINE_WORDS] for i in range(0, len(distinct), LINE_WORDS)] + [[word] for word in apart]
    sides = [_encoded(encoder, batches, lead) for encoder, lead in ((first, " "), (second, ""))]

    # Texts with a word that either side cannot give back have no tokens.
    whole = sides[0][2] & sides[1][2]
    lost = _sums(~whole[words], n_words) > 0
    words, n_words = words[~np.repeat(lost, n_words)], np.where(lost, 0, n_words)
    (a, n_a), (b, n_b) = ((ids[np.repeat(whole, n)], np.where(whole, n, 0)) for ids, n, _ in sides)
    ends_a, ends_b = np.cumsum(_lengths(first.bytes)[a]), np.cumsum(_lengths(second.bytes)[b])
    last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
    inner_a, inner_b = inner_tokens(ends_a.tolist(), ends_b.tolist())
    last_a[inner_a], last_b[inner_b] = False, False

    # A link ends where a token of either side ends.
    inner_b = np.array(inner_b, np.int64)
    of_a = np.concatenate([np.arange(len(a)), np.searchsorted(ends_a, ends_b[inner_b])])
    of_b = np.concatenate([np.searchsorted(ends_b, ends_a), inner_b])
    order = np.argsort(np.concatenate([ends_a, ends_b[inner_b]]), kind="stable")
    of_a, of_b = of_a[order], of_b[order]
    owners = np.repeat(np.arange(len(place)), n_a)
    n_groups, n_links = (np.bincount(owners[x], minlength=len(place)) for x in (last_a, of_a))
    pairs, links = np.unique(a[of_a] << 32 | b[of_b], return_inverse=True)
    times = np.bincount(links, np.repeat(np.bincount(words, minlength=len(place)), n_links), len(pairs)).astype(np.int64)

    # Tokens in the order of groups, those of the first side before those of the second.
    upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    line = np.zeros(len(a) + len(b), np.int64)
    line[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = 2 * a + last_a
    line[np.arange(len(b)) + upto_a[group_b]] = 2 * len(first.bytes) + 2 * b + last_b
    names = [*map(_names(len(first.bytes), len(second.bytes)).__getitem__, line.tolist())]
    ends = np.cumsum(n_a + n_b).tolist()
    names = ["".join(names[i:j]) for i, j in zip([0, *ends], ends)]
    ends = np.cumsum(n_words).tolist()
    line = [*map(names.__getitem__, words.tolist())]
    groups = ["".join(line[i:j])[:-1] for i, j in zip([0, *ends], ends)]

    numbers = [_sums(n[words], n_words).tolist() for n in (n_a, n_b, n_groups, n_links)]
    fields = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_words", "groups")
    return {"block": uuid.uuid4().int >> 65,
            "documents": [dict(zip(fields, row, strict=True)) for row in zip(doc_ids, *numbers, n_words.tolist(), groups, strict=True)],
            "pairs": pairs, "times": times, "words": _planes(words), "sizes": _planes(n_links), "links": _planes(links)}


@cache
def _names(n_a: int, n_b: int) -> list[str]:
    """Each id in decimal with the sign that follows it within and at the end of its side of a group."""
    return [f"{i}{sign}" for n, signs in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for sign in signs]


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next ones: the zeros of small numbers compress."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def align_tokens(docs: DataFrame, tokenizer: str, model: str, groups: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Align two tokenizations of every whole text and weigh their links by the whole corpus.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, which reads each text after a
    space, and ``model`` that of a sentencepiece BPE model with byte fallback, which adds the space.

    Returns, per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups (stretches between common
    ends), n_links (pairs of tokens that share bytes), n_best (links whose id pair is the most
    frequent one for its second id in the corpus), count_sum (the corpus counts of all links' id
    pairs) and groups: the ids as text, ``1,2|3;4|5`` for two groups, or what the given function
    makes of that text before it is stored.

    Texts that are NULL or empty, or that either tokenizer cannot give back byte by byte, have no
    tokens: their numbers are 0 and their groups empty. Rows that repeat a doc_id count each for
    itself. The table may be empty. Other columns are not read.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(text_bytes(batch.column("text"))[1], BLOCK_BYTES):
                part = batch.slice(first, last - first).to_pydict()
                row = _block(part["doc_id"], [t or "" for t in part["text"]], tokenizer, model)
                yield pa.RecordBatch.from_pylist([row], schema)

    numbers = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_words")]
    schema = pa.schema([("block", pa.int64()), ("documents", pa.list_(pa.struct([*numbers, ("groups", pa.string())]))),
                        ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
                        *((name, pa.binary()) for name in ("words", "sizes", "links"))])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    stored = F.transform("documents", lambda d: d.withField("groups", groups(d["groups"])))
    blocks = saved(texts.mapInArrow(align, BLOCK).withColumn("documents", stored), "aligned-blocks", rows_per_file=4)

    own = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
    own = own.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    totals = saved(own.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.expr("pair & 4294967295")), "pair-counts")
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = (own.join(totals, "pair").join(best, "b").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("place", "total", (F.col("total") == F.col("most")).alias("best")))).alias("known")))
    known = known.select("block", F.col("known.total").alias("totals"), F.col("known.best").alias("best"))
    fields = blocks.select(F.explode("documents").alias("d")).select("d.*").drop("n_words", "groups").schema.names

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                documents = pa.RecordBatch.from_struct_array(batch.column("documents").slice(i, 1).flatten())
                words, sizes, links = (_numbers(batch.column(c)[i].as_py()) for c in ("words", "sizes", "links"))
                sums = []
                for column in ("best", "totals"):
                    values = batch.column(column).slice(i, 1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                    sums.append(pa.array(_sums(_sums(values[links], sizes)[words], documents.column("n_words").to_numpy())))
                yield pa.RecordBatch.from_arrays([*(documents.column(f) for f in fields), *sums, documents.column("groups")],
                                                 [*fields, "n_best", "count_sum", "groups"])

    kind = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return blocks.select("block", "documents", "words", "sizes", "links").join(known, "block", "left").mapInArrow(weigh, kind)
