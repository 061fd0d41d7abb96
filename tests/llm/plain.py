"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    """ASCII capitals in lower case, all else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_duplicates(docs: dict, k: int, percent: int) -> dict:
    """doc_id: (set size, component), comparing every pair."""
    sets = {}
    for doc, text in docs.items():
        words = SPACED.findall(lower(text))
        n = min(k, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {doc: doc for doc in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for doc, own in sets.items():
        for s in own:
            holders[s].append(doc)
    for a, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for b in holders[s]:
                if b < a:
                    shared[b] += 1
        for b, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[b]) - n):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def benchmark_hits(docs: dict, items: list, window: int) -> dict:
    """doc_id: (words, words in a passage, sorted items)."""
    holders = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            holders[tuple(words[i:i + n])].add(str(item))
    lengths, found = {len(w) for w in holders}, {}
    for doc, text in docs.items():
        words = ALPHANUMERIC.findall(lower(text))
        hit, own = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if at := holders.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    own |= at
        found[doc] = (len(words), len(hit), sorted(own))
    return found


def crc(data: bytes | str | None) -> int:
    return zlib.crc32(data.encode() if isinstance(data, str) else data or b"")


def sha1_base32(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
