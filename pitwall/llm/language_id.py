"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are bound into one
vector by multiplying theirs, each rotated by its place; a text, and the profile of a language,
is the sum of its letter triples' vectors. A text has the language of the profile with the
highest cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved
from pitwall.llm.text import chunks, mixed, text_bytes

DIMENSIONS = 1024
#: Languages whose profiles go to every task at a time; more of them take further passes.
MOST_LANGUAGES = 1000
UNKNOWN = "und"
_BITS = np.uint64(21)
_TEXT = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct letter triples of some texts as numbers, and for each occurrence its triple and
    text. What is no letter counts as a gap, which may stand first or last in a triple."""
    points = np.frombuffer("\n\n".join(["", *texts, ""]).lower().encode("utf-32-le", "replace"), np.uint32).copy()
    points[~_letters()[points]] = 0
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    known, codes = np.unique(points, return_inverse=True) if len(points) < 1000 else _ranked(points)
    n = len(known)
    at = np.flatnonzero(points[1:-1]) + 1
    triples = (codes[at - 1].astype(np.int64) * n + codes[at]) * n + codes[at + 1]
    if n ** 3 <= 1 << 24:
        distinct = np.flatnonzero(np.bincount(triples, minlength=1))
        rank = np.zeros(n ** 3, np.int64)
        rank[distinct] = np.arange(len(distinct))
        which = rank[triples]
    else:
        distinct, which = np.unique(triples, return_inverse=True)
    known = known.astype(np.uint64)
    full = (known[distinct // n // n] << (_BITS + _BITS)) | (known[distinct // n % n] << _BITS) | known[distinct % n]
    return full, which, np.searchsorted(ends, at - 2, "right")


def _ranked(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As np.unique with return_inverse, without sorting all points."""
    seen = np.zeros(0x110000, bool)
    seen[points] = True
    known = np.flatnonzero(seen)
    rank = np.zeros(0x110000, np.int32)
    rank[known] = np.arange(len(known))
    return known, rank[points]


def _vectors(triples: np.ndarray) -> np.ndarray:
    """The bound vectors of letter triples, one a row."""
    made = np.ones((len(triples), DIMENSIONS), np.float32)
    mask = np.uint64((1 << 21) - 1)
    for place in range(3):
        letters, which = np.unique((triples >> (_BITS * np.uint64(place))) & mask, return_inverse=True)
        words = mixed(letters[:, None] * np.uint64(1 << 20) + np.arange(DIMENSIONS // 64, dtype=np.uint64))
        signs = np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        made *= np.roll(signs, place, axis=1)[which]
    return made


def _text_vectors(texts: list[str]) -> np.ndarray:
    """The sums of each text's triples' vectors."""
    triples, which, text = _triples(texts)
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    counts = np.bincount(text * max(len(triples), 1) + which, minlength=len(texts) * len(triples))
    counts = counts.reshape(len(texts), len(triples)).astype(np.float32)
    for at in range(0, len(triples), 8192):
        total += counts[:, at:at + 8192] @ _vectors(triples[at:at + 8192])
    return total


def _parts(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column, a megabyte or one text at a time, with the first one's row."""
    for first, last in chunks(text_bytes(column)[1], _TEXT):
        yield first, [t or "" for t in column[first:last].to_pylist()]


def language_profiles(labelled: DataFrame) -> DataFrame:
    """(lang, profile): the languages in ``lang`` and their profiles, learned from ``text``.

    Rows without a language or letters teach nothing. Triples are counted by language over all
    rows. Each task bundles the triples that it holds, and the bundles of a language are added up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, texts in _parts(batch.column("text")):
                triples, which, text = _triples(texts)
                names, own = np.unique(langs[first:first + len(texts)], return_inverse=True)
                n = np.bincount(own[text] * max(len(triples), 1) + which, minlength=1)
                at = np.flatnonzero(n)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[at // len(triples)].tolist(), pa.string()),
                         pa.array(triples[at % len(triples)].astype(np.int64)), pa.array(n[at].astype(np.int64))],
                        ["lang", "triple", "n"])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, own = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            triples, n = (batch.column(c).to_numpy() for c in ("triple", "n"))
            for at in range(0, len(n), 8192):
                vectors = _vectors(triples[at:at + 8192].astype(np.uint64))
                for i in np.unique(own[at:at + 8192]):
                    totals.setdefault(str(langs[i]), np.zeros(DIMENSIONS))
                    totals[str(langs[i])] += np.where(own[at:at + 8192] == i, n[at:at + 8192], 0).astype(float) @ vectors
        for lang, total in totals.items():
            yield _bundle(lang, total)

    def add(group: pa.Table) -> pa.Table:
        parts = group.column("bundle").combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
        return pa.Table.from_batches([_bundle(group.column("lang")[0].as_py(), parts.sum(axis=0))])

    counts = (labelled.where("lang is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
              .mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")))
    bundles = counts.mapInArrow(bundle, "lang string, bundle array<double>")
    return saved(bundles.groupBy("lang").applyInArrow(add, "lang string, bundle array<double>"), "language-profiles")


def _bundle(lang: str, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total.tolist()], pa.list_(pa.float64()))], ["lang", "bundle"])


def _blocks(profiles: DataFrame) -> Iterator[tuple[list[str], np.ndarray]]:
    """Languages in order with their profiles at length 1, up to MOST_LANGUAGES at a time."""
    rows = profiles.orderBy("lang").toLocalIterator()
    while block := list(islice(rows, MOST_LANGUAGES)):
        vectors = np.array([r.bundle for r in block], np.float32)
        yield [r.lang for r in block], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict the language of every text from the text alone, by ``language_profiles``.

    Returns ``row`` (the document's own columns), lang_pred and score, the cosine from 0 to 1
    between the text and the language's profile. NULL texts and texts without letters, and all
    texts if there is no profile, are ``und`` with score 0. Equal cosines go to the language
    that sorts first.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast("string").alias("lang_pred"), F.lit(-1.0).alias("score"))
    schema = found.schema
    for block in _blocks(profiles):
        found = found.mapInArrow(_nearest(docs.sparkSession.sparkContext.broadcast(block)), schema)
    return found.select("row", F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), F.greatest("score", F.lit(0.0)).alias("score"))


def _nearest(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the nearest of some languages where it is nearer than the one found before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, profiles = shared.value
        for batch in batches:
            names, scores = batch.column("lang_pred").to_pylist(), batch.column("score").to_pylist()
            for first, texts in _parts(batch.column("row").field("text")):
                vectors = _text_vectors(texts)
                length = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ profiles.T / np.maximum(length, 1e-9)[:, None]
                best, near = cosines.argmax(axis=1), np.minimum(cosines.max(axis=1), 1).astype(float)
                for i in np.flatnonzero((length > 0) & (near > scores[first:first + len(texts)])).tolist():
                    names[first + i], scores[first + i] = langs[best[i]], float(near[i])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["row", "lang_pred", "score"])

    return run
