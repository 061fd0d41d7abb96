"""Exact duplicates of incoming documents, within the batch and against immutable snapshots.

A snapshot keeps a static binary fuse filter per bucket of its digests, nine bits or so a
text. Incoming digests that a filter rejects are certainly new; the others are joined with
the snapshot's exact buckets, and texts that share a digest are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved
from pitwall.llm.text import mixed

#: Slots of repeated digests, which bound the table of them that every task holds.
SLOTS = 1 << 20


class FuseFilter:
    """A static 3-wise binary fuse filter with 8-bit fingerprints of distinct 64-bit keys."""

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys + mixed(np.array([seed + 1], np.uint64)))
        starts = n_slots // segment - 2
        first = ((h >> np.uint64(40)) * np.uint64(starts) >> np.uint64(24)).astype(np.int64)
        g = mixed(h)
        places = np.stack([(first + i) * segment + ((g >> np.uint64(20 * i)) % np.uint64(segment)).astype(np.int64)
                           for i in range(3)])
        return places, (h & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel keys that are alone in a slot, layer by layer, then fill slots backwards."""
        keys = np.unique(keys)
        segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
        for seed in range(1000):
            size = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 3))) * (1 + seed / 50)
            n_slots = (int(np.ceil(len(keys) * size / segment)) + 3) * segment
            places, prints = cls._places(keys, seed, segment, n_slots)
            left, layers = np.arange(len(keys)), []
            while len(left):
                degree = np.bincount(places[:, left].ravel(), minlength=n_slots)
                alone = degree[places[:, left]] == 1
                free = alone.any(axis=0)
                if not free.any():
                    break
                layers.append((left[free], alone[:, free].argmax(axis=0)))
                left = left[~free]
            if not len(left):
                slots = np.zeros(n_slots, np.uint8)
                for layer, which in reversed(layers):
                    at = places[:, layer]
                    own = at[which, np.arange(len(layer))]
                    slots[own] = 0
                    slots[own] = prints[layer] ^ slots[at[0]] ^ slots[at[1]] ^ slots[at[2]]
                return cls(seed, segment, slots)
        raise RuntimeError("no binary fuse filter found")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        return (self.slots[places[0]] ^ self.slots[places[1]] ^ self.slots[places[2]]) == prints


def _keyed(digests: DataFrame, buckets: int) -> DataFrame:
    """digest, the number that filters know it by, and its bucket."""
    key = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    return digests.select("digest", key.alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def snapshot_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's distinct digests: bucket, seed, segment, slots."""

    def build(group: pa.Table) -> pa.Table:
        made = FuseFilter.build(group.column("key").to_numpy().astype(np.uint64))
        return pa.table({"bucket": group.column("bucket")[:1], "seed": pa.array([made.seed], pa.int64()),
                         "segment": pa.array([made.segment], pa.int64()), "slots": pa.array([made.slots.tobytes()], pa.binary())})

    return _keyed(digests, buckets).groupBy("bucket").applyInArrow(build, "bucket long, seed long, segment long, slots binary")


def _screened(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Incoming digests that may be in the snapshot; all that are, and about 1 in 256 others."""

    def screen(group: pa.Table, made: pa.Table) -> pa.Table:
        if not group.num_rows or not made.num_rows:
            return group.select(["digest"]).slice(0, 0)
        own = made.to_pylist()[0]
        known = FuseFilter(own["seed"], own["segment"], np.frombuffer(own["slots"], np.uint8))
        return group.select(["digest"]).filter(pa.array(known.contains(group.column("key").to_numpy().astype(np.uint64))))

    return _keyed(digests, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, "digest string")


def exact_duplicates(snapshot: DataFrame, batch: DataFrame, keys_per_filter: int = 1_000_000) -> DataFrame:
    """Group the rows of a snapshot and an incoming batch by identical texts.

    Both have doc_id and text. Returns, for every row of both: doc_id, keep_id (the largest
    doc_id of its group), group_size, kept, text_sha256 and incoming.

    NULL counts as an empty text; texts are compared as they are. Rows that repeat a doc_id and
    text are all kept if that doc_id is the largest. A group whose doc_ids are all NULL keeps
    all its rows. Either table may be empty. Other columns are not read.
    """
    def digested(docs: DataFrame, incoming: bool) -> DataFrame:
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        return docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"), F.lit(incoming).alias("incoming"))

    texts = digested(snapshot, False).unionByName(digested(batch, True))
    rows = saved(texts.drop("text"), "digests")
    groups = saved(rows.groupBy("digest", "incoming").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")), "digest-groups")
    old, new = groups.where("not incoming"), groups.where("incoming")
    # The larger side decides, so that neither a filter nor the digests it screens outgrow a task.
    buckets = max(1, -(-max(old.count(), new.count()) // keys_per_filter))
    hits = saved(_screened(new, saved(snapshot_filters(old, buckets), "fuse-filters"), buckets), "screened")
    known = old.join(hits, "digest", "left_semi").select("digest")
    repeated = saved(known.union(groups.where("n > 1").select("digest")).distinct(), "repeated-digests")

    # Equal digests are compared by their bytes; rows whose texts differ after all are regrouped by text.
    # Only texts whose digest shares a slot with a repeated one are moved, each once per task.
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS)).alias("slot")
    moved = texts.select("digest", "text", slot).join(F.broadcast(repeated.select(slot).distinct()), "slot", "left_semi")
    several = moved.groupBy("digest", "text").agg(F.lit(1).alias("one")).groupBy("digest").count().where("count > 1").select("digest")
    several = saved(several, "digest-clashes")
    if not several.isEmpty():
        clash = texts.join(several, "digest", "left_semi")
        of = clash.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = clash.join(of, ["digest", "text"]).select("doc_id", "digest", "incoming", "keep_id", "group_size")
        rows = rows.join(several, "digest", "left_anti")
    merged = (groups.join(repeated, "digest", "left_semi").groupBy("digest")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    single = F.col("group_size").isNull()
    found = rows.join(merged, "digest", "left").select(
        "doc_id", "digest", "incoming", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
    if not several.isEmpty():
        found = found.unionByName(apart)
    return found.select("doc_id", "keep_id", F.col("group_size").cast("long"),
                        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                        F.col("digest").alias("text_sha256"), "incoming")
