"""A text quality filter: perplexity under a Kneser-Ney model of trusted text, and telling words.

The model is interpolated modified Kneser-Ney over pairs of words. Its counts grow with the
text, so they stay tables spread over the cluster, and the distinct pairs of every document are
joined with them. A few bad words in otherwise ordinary text hardly change its perplexity;
they show in how many rejected and how many trusted documents hold each word.

Texts belong to one of two sides by their hash, and each is judged by what the labelled texts
of the other side hold. So no text is judged by its own words, and trusted texts set limits
that hold for new ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved
from pitwall.llm.text import SPACED, chunks, text_bytes, word_hashes

PAIR = ["side", "context", "word"]


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _pairs(texts: DataFrame, label: Column) -> DataFrame:
    """Each text's distinct pairs of a word and the one before it, 0 at the start.

    Returns text_hash, side, context, word, n (times in the text), fresh (1 in one of the
    word's pairs, else 0) and label.
    """
    schema = "text_hash long, side int, context long, word long, n long, fresh int, label int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels = (batch.column(c).to_numpy() for c in ("text_hash", "label"))
            data, offsets = text_bytes(batch.column("text"))
            for first, last in chunks(offsets):
                words, starts = word_hashes(data, offsets[first:last + 1], SPACED)
                if not len(words):
                    continue
                before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
                before[starts[:-1][starts[:-1] < len(words)]] = 0
                text = np.repeat(np.arange(first, last), np.diff(starts))
                order = np.lexsort((before, words, text))
                text, words, before = text[order], words[order], before[order]
                fresh = np.concatenate([[True], (text[1:] != text[:-1]) | (words[1:] != words[:-1])])
                at = np.flatnonzero(fresh | np.concatenate([[True], before[1:] != before[:-1]]))
                key = keys[text[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array((key & 1).astype(np.int32)), pa.array(before[at].view(np.int64)),
                     pa.array(words[at].view(np.int64)), pa.array(np.diff(np.append(at, len(words)))),
                     pa.array(fresh[at].astype(np.int32)), pa.array(labels[text[at]])],
                    ["text_hash", "side", "context", "word", "n", "fresh", "label"])

    return texts.select(_text_hash().alias("text_hash"), F.col("text").cast("string"), label.cast("int").alias("label")).mapInArrow(run, schema)


def _discount(counts: DataFrame, n: str) -> Column:
    """What modified Kneser-Ney takes off counts of 1, 2 and more."""
    having = {r[0]: r[1] for r in counts.where(F.col(n).between(1, 4)).groupBy(n).count().collect()}
    of = [having.get(i, 0) for i in range(1, 5)]
    y = of[0] / (of[0] + 2 * of[1]) if of[0] else 0.0
    # Tables too small for the estimate take half of a count.
    off = [x if of[i - 1] and 0 < (x := i - (i + 1) * y * of[i] / of[i - 1]) < i else 0.5 * i for i in range(1, 4)]
    return F.when(F.col(n) == 1, off[0]).when(F.col(n) == 2, off[1]).otherwise(off[2])


def _odds(wanted: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each wanted pair: log_p, the log probability of its word after its context, and
    telling, the log ratio of rejected to trusted documents with the word.

    ``labelled`` has the pairs of labelled texts, with label 1 if trusted and 2 if rejected.
    """
    def total(value: str, label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col(value)).otherwise(0))

    counts = saved(labelled.withColumn("side", 1 - F.col("side")).groupBy(*PAIR)
                   .agg(total("n", 1).alias("n"), total("fresh", 1).alias("good"), total("fresh", 2).alias("bad")), "pair-counts")
    words = saved(counts.groupBy("side", "word").agg(F.sum((F.col("n") > 0).cast("long")).alias("before"), F.sum("good").alias("good"),
                                                     F.sum("bad").alias("bad")), "word-counts")
    seen = counts.where("n > 0").select(*PAIR, "n").withColumn("off", _discount(counts, "n"))
    contexts = seen.groupBy("side", "context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("back"))
    words = words.withColumn("word_off", F.when(F.col("before") > 0, _discount(words, "before")).otherwise(0.0))
    sides = words.where("before > 0").groupBy("side").agg(
        F.sum("before").alias("pairs"), (F.sum("word_off") / F.sum("before") / (F.count("*") + 1)).alias("unseen"))
    found = (wanted.join(seen, PAIR, "left").join(contexts, ["side", "context"], "left").join(words, ["side", "word"], "left")
             .join(F.broadcast(sides), "side", "left"))
    alone = F.coalesce((F.col("before") - F.col("word_off")) / F.col("pairs"), F.lit(0.0)) + F.col("unseen")
    after = F.coalesce((F.col("n") - F.col("off")) / F.col("total"), F.lit(0.0)) + F.coalesce("back", F.lit(1.0)) * alone
    telling = F.log(F.coalesce("bad", F.lit(0)) + 0.5) - F.log(F.coalesce("good", F.lit(0)) + 0.5)
    return found.select(*PAIR, F.log(after).alias("log_p"), telling.alias("telling"))


def judge_quality(docs: DataFrame, trusted: DataFrame, rejected: DataFrame | None = None, quantile: float = 0.995) -> DataFrame:
    """Keep documents no more surprising than trusted text of their language, and without words
    that tell rejected documents from trusted ones.

    ``trusted`` and ``rejected`` hold doc_ids; one in both counts as rejected. A language's limits
    are the given quantile of its trusted documents' values; a language without any takes the
    highest limits.

    Returns doc_id, lang, perplexity (per word), limit, telling (the highest log ratio of rejected
    to trusted documents with one of its words), telling_limit, fluent and clean (whether each value
    is within its limit) and kept (both are). Texts without words, NULL
    included, have no values and are kept; so is everything if no document is trusted. Without
    rejected documents only the perplexity counts. NULL counts as a language. Other columns are
    not read.
    """
    labels = trusted.select("doc_id", F.lit(1).alias("label"))
    if rejected is not None:
        labels = labels.union(rejected.select("doc_id", F.lit(2)))
    labels = saved(labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels")
    judged_words = rejected is not None and not labels.where("label = 2").isEmpty()
    pairs = _pairs(docs, F.lit(0)).drop("label", "fresh")
    labelled = _pairs(docs.select("doc_id", "text").join(labels, "doc_id"), F.col("label"))
    odds = saved(_odds(pairs.select(*PAIR).distinct(), labelled), "pair-odds")
    values = (pairs.join(odds, PAIR).groupBy("text_hash")
              .agg(F.exp(-F.sum(F.col("n") * F.col("log_p")) / F.sum("n")).alias("perplexity"), F.max("telling").alias("telling")))
    if not judged_words:
        values = values.withColumn("telling", F.lit(None).cast("double"))
    scored = saved(docs.select("doc_id", "lang", _text_hash().alias("text_hash")).join(values, "text_hash", "left").drop("text_hash"), "perplexities")
    limits = (scored.join(labels.where("label = 1"), "doc_id", "left_semi").groupBy(F.col("lang").alias("of"))
              .agg(*(F.percentile_approx(c, quantile, 10_000).alias(f"own_{c}") for c in ("perplexity", "telling"))))
    highest = limits.agg(*(F.max(f"own_{c}").alias(f"highest_{c}") for c in ("perplexity", "telling")))
    limit, telling_limit = (F.coalesce(f"own_{c}", f"highest_{c}") for c in ("perplexity", "telling"))
    fluent, clean = F.coalesce(F.col("perplexity") <= limit, F.lit(True)), F.coalesce(F.col("telling") <= telling_limit, F.lit(True))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(highest))
            .select("doc_id", "lang", "perplexity", limit.alias("limit"), "telling", telling_limit.alias("telling_limit"),
                    fluent.alias("fluent"), clean.alias("clean"), (fluent & clean).alias("kept")))
