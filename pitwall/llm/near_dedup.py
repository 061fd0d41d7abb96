"""Near-duplicate documents by SetSketch registers.

A document is the set of its k-word shingles. Each register of its sketch is the smallest of
the exponentially distributed hash values of its shingles, on a logarithmic scale and
truncated at both ends. Sketches of parts merge by the greater value, and two sets share a
register with a probability of at least their Jaccard similarity.

The steps: documents with equal sets fold into one representative; representatives that
agree in all registers of a band are candidates; the joint likelihood of both sketches drops
pairs that cannot plausibly reach the threshold; the rest are compared on their full sets;
the links found are followed to connected components.

Documents that share a long passage, or many copies of a text with edits of their own, meet in
many bands without being similar enough, and all pairs of them would be too many. Where a band
holds more than one component, its members are therefore bucketed anew by their rarest
shingles, and a pair is formed only where the shingles' positions in the order of rarity leave
enough of both sets to reach the threshold. This loses no pair that reaches it.

Before that, documents around a common centre are sorted by what sets them apart from it, in
several random orders, and compared with the next few. Two of them can hardly be similar without
sharing such a difference, so these few comparisons join nearly all copies of a text into one
component, within which no further pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import saved
from pitwall.llm.text import SPACED, chunks, mixed, shingles, text_bytes, word_hashes

BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Base and rate of the registers: values from 20 down to 2**-33 fit into 1 to 2**16 - 1.
BASE, RATE = 1.0004, 20.0
#: A pair is dropped unread if its sketches are exp(14) times likelier below the threshold.
DOUBT = 14.0
#: The same for pairs that only join components early; the last comparison meets those again.
EARLY_DOUBT = 2.0
#: Orders in which documents around a centre are sorted, and how many of the next ones each meets.
ORDERS, NEXT = 16, 3
#: Counters of shingle frequencies. They only set the order of rarity, which any size keeps exact.
COUNTERS = 1 << 20

_FACTORS = np.random.default_rng(7).integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(members: np.ndarray) -> bytes:
    """The SetSketch registers of a set of 64-bit hashes, two bytes each; all 0 if it is empty."""
    if not len(members):
        return bytes(2 * REGISTERS)
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    high = (members >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(low, (high[at:at + 4096, None] * _FACTORS).min(axis=0), out=low)
    least = -np.log1p(-(low + 0.5) / 2**32)
    return np.clip(np.floor(1 + np.log(RATE / least) / np.log(BASE)), 0, 65535).astype("<u2").tobytes()


def doubts(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """How far two sketches speak against the sets' similarity reaching percent / 100: they are exp(x)
    times likelier below it. Infinite if the set sizes rule it out.

    a and b hold one sketch per row, n_a and n_b the set sizes. The similarity's likelihood
    follows from how many registers are greater in a, greater in b, and equal. The sizes are
    compared as whole numbers: a set may hold the other and lie exactly at the threshold.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    top = np.minimum(u / (1 - u), (1 - u) / u)
    grid = np.linspace(0, 1, 101)[None, :] * top

    def unequal(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p, q = unequal(u - (1 - u) * grid), unequal(1 - u - u * grid)
    fit = more * np.log(p) + less * np.log(q) + (REGISTERS - more - less) * np.log(np.clip(1 - p - q, 1e-9, 1))
    reaching = np.where(grid >= percent / 100 - 0.01, fit, -np.inf).max(axis=1)
    return np.where(100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b), fit.max(axis=1) - reaching, np.inf)


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        yield from shingles(*word_hashes(data, offsets[first:last + 1], SPACED), k)


def text_hash() -> Column:
    """Tells the texts of rows with the same doc_id apart."""
    return F.xxhash64(F.col("text").cast("string"))


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash().alias("text_hash"))


def sketches(docs: DataFrame, k: int) -> DataFrame:
    """Per document: doc_id, a hash of its text, set size, two hashes of the whole set and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mixed(s).sum(dtype=np.uint64).view(np.int64)),
                     sketch(s)) for s in _sets(batch.column("text"), k)]
            sizes, one, two, registers = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(registers, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "set_1", "set_2", "registers"])

    return _hashed(docs).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_1 long, set_2 long, registers binary")


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave a link possible, with the doubt that remains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                        for c in ("registers_a", "registers_b"))
                doubt = np.concatenate([doubts(x[i:j], y[i:j], *(batch.column(c).to_numpy()[i:j] for c in ("n_a", "n_b")), percent)
                                        for i, j in pairwise([*range(0, len(x), 2000), len(x)])])
                yield (pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(doubt)], ["a", "b", "doubt"])
                       .filter(pa.array(doubt <= DOUBT)))

    def side(c: str) -> DataFrame:
        return nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                            F.col("registers").alias(f"registers_{c}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long, doubt double").distinct()


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")


def _linked(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
                    for x, y in zip(_sets(batch.column("text_a"), k), _sets(batch.column("text_b"), k), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_texts(pairs, texts).mapInArrow(run, "a long, b long")


def _rarest(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """(band, node, size, place, few): each document's rarest shingles as bands.

    Let t be percent / 100. Two sets with a similarity of t share one of the larger set's
    (1 - t) * size + 1 rarest shingles that is also among the ``few`` rarest ones of the
    smaller set, (1 - t) / (1 + t) * size + 1. ``place`` counts the rarer shingles of the set.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for members in _sets(batch.column("text"), k):
                seen[(members % np.uint64(COUNTERS)).astype(np.int64)] += 1
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    frequency = np.zeros(COUNTERS, np.int64)
    counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, members in zip(batch.column("node").to_pylist(), _sets(batch.column("text"), k), strict=True):
                size = len(members)
                n, few = size + percent * size // -100 + 1, size + 2 * percent * size // -(100 + percent) + 1
                order = np.lexsort((members, shared.value[(members % np.uint64(COUNTERS)).astype(np.int64)]))[:n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members[order].view(np.int64)), pa.array(np.full(n, node)), pa.array(np.full(n, size)),
                     pa.array(np.arange(n)), pa.array(np.arange(n) < few)], ["band", "node", "size", "place", "few"])

    return texts.mapInArrow(choose, "band long, node long, size long, place long, few boolean")


def _apart(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one component, with each row's label and the
    bucket's smallest member."""
    buckets = buckets.drop("label", "centre").join(labels, "node")
    several = (buckets.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                           F.min(F.struct("node", "label")).alias("centre"))
               .where("low < high").select("band", "centre"))
    return saved(buckets.join(saved(several, "centres"), "band"), "open-buckets")


def _stars(buckets: DataFrame) -> DataFrame:
    """The members of buckets paired with their bucket's smallest one, unless connected with it."""
    return (buckets.where(F.col("label") != F.col("centre.label"))
            .select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())


def _neighbours(buckets: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Pairs (a, b) of documents that differ from the centre they share by the same shingles.

    Each document goes by its smallest centre. In each order, those with the same first difference
    are sorted by the next ones; a document is paired with those of the NEXT that follow which are
    not in its component yet."""

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, centres, labels = (batch.column(c).to_numpy() for c in ("a", "b", "label"))
            for node, centre, label, x, y in zip(nodes, centres, labels, _sets(batch.column("text_a"), k), _sets(batch.column("text_b"), k), strict=True):
                apart = np.setxor1d(x, y, assume_unique=True)
                if len(apart):
                    first = [np.sort(apart * np.uint64(f))[:4].view(np.int64) for f in _FACTORS[:ORDERS].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(ORDERS, node)), pa.array(np.full(ORDERS, label)), pa.array(np.full(ORDERS, centre)), pa.array(np.arange(ORDERS)),
                         pa.array([f[0] for f in first]), pa.array([f.tolist() for f in first], pa.list_(pa.int64()))],
                        ["node", "label", "centre", "turn", "first", "differences"])

    centres = buckets.groupBy(F.col("node").alias("a")).agg(F.min("centre.node").alias("b"), F.first("label").alias("label")).where("a <> b")
    sorted_by = _with_texts(centres, texts).mapInArrow(differences, "node long, label long, centre long, turn long, first long, differences array<long>")
    order = Window.partitionBy("centre", "turn", "first").orderBy("differences", "node")
    following = F.array(*(F.lead(F.struct("node", "label"), i).over(order) for i in range(1, NEXT + 1)))
    pairs = (sorted_by.select("node", "label", following.alias("following"))
             .select("node", "label", F.explode("following").alias("next")).where("label <> next.label"))
    return pairs.select(F.greatest("node", "next.node").alias("a"), F.least("node", "next.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose k-word shingle sets have a Jaccard similarity of percent / 100.

    Returns doc_id, text_hash, n_shingles, component_id (the smallest doc_id that links lead to,
    its own included) and kept (doc_id = component_id), one row per row of ``docs``.

    NULL, empty and blank texts have an empty set and link with nothing. Different texts under
    one doc_id are judged each for itself; doc_id and text_hash together tell them apart. A row
    without a doc_id links with nothing, has no component and is kept. Rows of
    a component that share its smallest doc_id are all kept. Other columns are not read.

    The only chance in it is that similar documents agree in no band at all, about 5 in 10**8
    for a pair exactly at a threshold of 0.8.
    """
    marked = saved(sketches(docs, k), "sketches")
    sets = ["n_shingles", "set_1", "set_2"]
    filled = marked.where("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    nodes = saved(filled.groupBy(*sets).agg(first, F.first("registers").alias("registers"))
                  .select(F.monotonically_increasing_id().alias("node"), "first.*", *sets, "registers"), "representatives")
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    alone = nodes.select("node", F.col("node").alias("label"))
    buckets = _apart(nodes.select(F.explode(band).alias("band"), "node"), alone)
    wanted = nodes.select("node", "doc_id", "text_hash").join(buckets.select("node").distinct(), "node", "left_semi")
    texts = saved(_hashed(docs).join(wanted, ["doc_id", "text_hash"]).select("node", "text"), "candidate-texts")

    def compare(pairs: DataFrame, labels: DataFrame, doubt: float = EARLY_DOUBT) -> DataFrame:
        """Each representative's component once the links among the given pairs are followed as well."""
        likely = _likely(pairs, nodes, percent).where(F.col("doubt") <= doubt).select("a", "b")
        found = _linked(saved(likely, "candidates"), texts, k, percent)
        between = (found.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b")
                   .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
        merged = labels.join(connected_components(between).toDF("label", "component"), "label", "left")
        return saved(merged.select("node", F.coalesce("component", "label").alias("label")), "components")

    labels = compare(_stars(buckets), alone)
    unsettled = texts.join(_apart(buckets, labels).select("node").distinct(), "node", "left_semi")
    buckets = _apart(saved(_rarest(unsettled, k, percent), "rarest-shingles"), labels)
    labels = compare(_stars(buckets), labels)
    labels = compare(_neighbours(_apart(buckets, labels), texts, k), labels)
    rest = _apart(buckets, labels)
    x, y = rest.alias("x"), rest.where("few").alias("y")
    across = (x.join(y, "band").where("x.label != y.label and (y.size, y.node) < (x.size, x.node)")
              .where(f"{100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)")
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    labels = compare(across, labels, DOUBT)

    members = saved(nodes.select("node", "doc_id", *sets).join(labels, "node"), "members")
    classes = members.join(members.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select(*sets, "component_id")
    found = marked.drop("registers").join(saved(classes, "classes"), sets, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
