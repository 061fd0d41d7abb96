"""Hashing of words and shingles."""

import tracemalloc

import pyarrow as pa

from pitwall.llm import near_dedup


def test_hashing_many_texts_takes_little_memory():
    # Made-up texts, 10 MB together.
    texts = pa.array([" ".join(f"w{i * j}" for j in range(200)) for i in range(8000)])
    tracemalloc.start()
    assert sum(len(s) > 0 for s in near_dedup._sets(texts, 5)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
