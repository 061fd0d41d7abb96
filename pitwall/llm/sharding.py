"""Shards by jump consistent hashing, with DataFrame functions only.

A key walks through growing shard numbers in random jumps that depend on nothing but the key;
its shard is the last number below the shard count. So adding a shard moves only the rows that
the new shard takes, and no ring or table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved

#: Jumps followed at most. A key makes about ln(shards) of them; one that made more would stay
#: where it is, which keeps the law that only a new shard takes rows.
JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to shards - 1, of a key column; a NULL key has a shard as well."""
    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        further = F.floor((state["next"] + 1) * (F.lit(float(2**31)) / draw)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), further.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"]).cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 (of those bytes), law
    ("key": doc_id and shard count alone decide), shard, slot (a gapless number from 0 within
    the shard, in the order of the input) and grown_shard (the shard with one shard more).

    A NULL text has no bytes: size 1, CRC 0. Rows with the same doc_id, NULL included, share a
    shard and have slots of their own. Other columns are not read.

    Slots are numbered within each part of the input and shard, so that a hot key spreads over
    as many tasks as its rows come from; the parts' counts, summed up, give their first slots.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    placed = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row")).withColumn("part", F.shiftright("row", 33)), "shards")
    return placed.sparkSession.sql("""
        WITH parts AS (SELECT shard, part, count(*) AS n FROM {placed} GROUP BY shard, part),
             firsts AS (SELECT shard, part, sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS first FROM parts),
             ranked AS (SELECT *, row_number() OVER (PARTITION BY shard, part ORDER BY row) - 1 AS place FROM {placed})
        SELECT doc_id, size, text_crc32, 'key' AS law, shard, first + place AS slot, grown_shard
        FROM ranked JOIN firsts USING (shard, part)""", placed=placed)
