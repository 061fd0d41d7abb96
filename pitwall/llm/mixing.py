"""Mix documents of several, possibly overlapping sources to target weights.

Documents with the same sources form a pattern. A min-cost flow sends each pattern's words to
the quotas of its sources; every further repetition of a pattern costs more than the one
before, so that repeats are spread before anything is taken a third time. The flow runs over
the table of patterns, never over documents. Each pattern's share then goes to whole
documents in a seeded order.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved

#: Patterns that the flow accepts; above it the mix is refused rather than cut.
MOST_PATTERNS = 100_000
#: Steps of the seeded order in which a pattern's words are summed up.
STEPS = 4096


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: float, repeats: float) -> dict:
    """Split ``total`` by weight, no source above ``repeats`` times its size.

    What a full source leaves goes to the others by weight, until none is above.
    """
    targets, free, left = {}, list(sizes), float(total)
    while free:
        weight = sum(weights[s] for s in free)
        full = [s for s in free if left * weights[s] / weight > repeats * sizes[s]]
        if not full:
            return targets | {s: left * weights[s] / weight for s in free}
        for s in full:
            targets[s] = repeats * float(sizes[s])
            left -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def route(patterns: list[tuple[tuple, int]], quotas: dict, repeats: int) -> list[float]:
    """Words to take of each pattern (its sources, its words) so that the quotas are met.

    Successive cheapest paths in the graph from patterns to sources; the r-th repetition of a
    pattern costs r a word. Returns one number a pattern, at most ``repeats`` times its words.
    """
    taken, sent = [0.0] * len(patterns), {}
    members: dict = {}
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            members.setdefault(s, []).append(i)
    for source in quotas:
        left = float(quotas[source])
        while left > 1e-6:
            # Cheapest way to another word for this source: from a pattern of its own, or by
            # handing on words that a shared pattern now sends elsewhere.
            order, best, came, end = count(), {("s", source): 0.0}, {}, None
            heap = [(0.0, next(order), ("s", source))]
            while heap:
                cost, _, node = heapq.heappop(heap)
                if cost > best[node]:
                    continue
                kind, at = node
                if kind == "end":
                    end = node
                    break
                if kind == "s":
                    steps = [(("p", i), 0.0) for i in members.get(at, ())]
                else:
                    words = patterns[at][1]
                    turn = int(taken[at] / words + 1e-9) if words else repeats
                    steps = [(("end", at), 1.0 + turn)] if turn < repeats else []
                    steps += [(("s", s), 0.0) for s in patterns[at][0] if sent.get((at, s), 0) > 1e-6]
                for then, price in steps:
                    if cost + price < best.get(then, float("inf")):
                        best[then], came[then] = cost + price, node
                        heapq.heappush(heap, (cost + price, next(order), then))
            if end is None:
                break
            path = [end]
            while path[-1] in came:
                path.append(came[path[-1]])
            path.reverse()
            at = end[1]
            room = patterns[at][1] * (int(taken[at] / patterns[at][1] + 1e-9) + 1) - taken[at]
            moved = [(path[j][1], path[j + 1][1]) for j in range(1, len(path) - 2, 2)]
            amount = min([left, room, *(sent[m] for m in moved)])
            for j in range(0, len(path) - 2, 2):
                key = (path[j + 1][1], path[j][1])
                sent[key] = sent.get(key, 0.0) + amount
            for m in moved:
                sent[m] -= amount
            taken[at] += amount
            left -= amount
    return taken


def mix(docs: DataFrame, sources: Column, weights: list[float], share: float, repeats: int = 2, seed: int = 0,
        whole_rows: bool = False) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    ``sources`` is an array column: the sources a document belongs to; NULL is a source as any
    other. Sources in code point order, NULL last, weigh ``weights`` in turn and share ``share``
    times all words, none more than ``repeats`` times its own (see ``capped_targets``).

    Returns doc_id, size (words), sources, source_size and target (sums over the document's
    sources), repeats (whole times the document is taken) and taken (words, repeats counted).
    Texts that are NULL or have no words have size 0 and are taken once, which costs nothing.
    The same rows give the same mix in any order. Rows that share doc_id and text are taken or
    left together only by chance. A source's words are within one document of its target.
    With ``whole_rows``, ``row`` holds each document's own columns as well; ``docs`` is read again
    for them, and has to hold the same rows then.
    """
    own = ["row"] if whole_rows else []
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    drawn = docs.select(F.struct("*").alias("row"), "doc_id", F.array_sort(F.array_distinct(sources)).alias("sources"), draw.alias("draw"),
                        F.floor(F.pmod(draw, F.lit(2**40)) / 2**40 * STEPS).alias("step"))
    size = word_count(F.col("row.text").cast("string"))
    sized = saved(drawn.select("doc_id", size.alias("size"), "sources", "draw", "step"), "sizes")
    rows = sized.groupBy("sources").agg(F.sum("size").alias("words")).limit(MOST_PATTERNS + 1).collect()
    if len(rows) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources; mix by coarser sources")
    patterns = sorted(((tuple(r.sources), r.words) for r in rows), key=lambda p: [(s is None, s or "") for s in p[0]])
    sizes: dict = {}
    for names, words in patterns:
        for name in names:
            sizes[name] = sizes.get(name, 0) + words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets = capped_targets(sizes, weight, share * sum(w for _, w in patterns), repeats)
    taken = route(patterns, targets, repeats)

    plan = sized.sparkSession.createDataFrame(
        [(list(names), int(t // words) if words else 1, float(t % words) if words else 0.0,
          sum(sizes[s] for s in names), float(sum(targets[s] for s in names)))
         for (names, words), t in zip(patterns, taken, strict=True)],
        "sources array<string>, whole int, part double, source_size long, target double")
    # ``part`` words are taken once more: whole steps of the seeded order, then the documents of
    # one step in which the sum comes nearest.
    steps = (sized.groupBy("sources", "step").agg(F.sum("size").alias("words"))
             .selectExpr("sources", "step", "sum(words) OVER (PARTITION BY sources ORDER BY step) - words AS before", "words"))
    edges = (steps.join(F.broadcast(plan), "sources").where("before <= part and part < before + words")
             .select("sources", F.col("step").alias("edge"), "before"))
    marked = (drawn if whole_rows else sized).join(F.broadcast(plan), "sources").join(F.broadcast(edges), "sources", "left")
    inner, outer = marked.where("step = edge"), marked.where("edge is null or step <> edge")
    if whole_rows:
        inner, outer = inner.withColumn("size", size), outer.withColumn("size", size)
    inner = inner.selectExpr("*", "before + sum(size) OVER (PARTITION BY sources ORDER BY draw, doc_id, size "
                             "ROWS UNBOUNDED PRECEDING) - size / 2 <= part AS more")
    outer = outer.withColumn("more", F.expr("edge is not null and step < edge"))
    times = (F.col("whole") + F.col("more").cast("int")).alias("repeats")
    return inner.unionByName(outer).select(*own, "doc_id", "size", "sources", "source_size", "target", times,
                                     (F.col("size") * times).alias("taken"))
