"""The nearest-sample operators against brute force on random data with ties, gaps and
empty buckets."""

import datetime as dt
import random

from pitwall.operators.nearest import nearest_by_sweep, nearest_in_time

BASE = dt.datetime(2025, 1, 1)


def _brute_time(probes, samples):
    out = {}
    for key, pt in probes:
        cands = [st for k, st in samples if k == key]
        if not cands:
            continue
        out[(key, pt)] = min(cands, key=lambda st: (abs((st - pt).total_seconds()), -st.timestamp()))
    return out


def test_nearest_in_time_equals_brute_force(spark):
    rng = random.Random(7)
    samples, probes = [], []
    for key in range(4):
        # Clustered samples leave empty buckets between clusters; whole seconds make ties.
        for c in range(rng.randint(0, 4)):
            start = rng.randint(0, 2000)
            for _ in range(rng.randint(1, 20)):
                samples.append((key, BASE + dt.timedelta(seconds=start + rng.randint(0, 30))))
        for _ in range(25):
            probes.append((key, BASE + dt.timedelta(seconds=rng.randint(-100, 2200))))
    probes = sorted(set(probes))
    p = spark.createDataFrame(probes, "k long, pt timestamp_ntz")
    s = spark.createDataFrame(samples, "k long, st timestamp_ntz")
    got = {(r.k, r.pt): r.st for r in nearest_in_time(p, s, ["k"], "pt", "st", bucket_seconds=60).collect()}
    assert got == _brute_time(probes, samples)


def test_nearest_by_sweep_equals_brute_force(spark):
    rng = random.Random(11)
    refs, probes = [], []
    for g in range(3):
        for i in range(30):
            refs.append((g, round(rng.random(), 1), i))  # coarse values: many ties
        for j in range(40):
            probes.append((g, j, rng.choice([round(rng.random(), 2), None])))
    r = spark.createDataFrame(refs, "g long, v double, rid long").withColumnRenamed("rid", "ref_id")
    p = spark.createDataFrame(probes, "g long, pid long, v double")
    out = nearest_by_sweep(p, r.withColumn("payload", r.v * 10), ["g"], "v", "ref_id", ["payload"]).collect()
    got = {(row.g, row.pid): row.ref_id for row in out}
    expected = {}
    for g, pid, v in probes:
        if v is None:
            continue
        cands = [(abs(rv - v), rid) for gg, rv, rid in refs if gg == g]
        expected[(g, pid)] = min(cands)[1]
    assert got == expected
