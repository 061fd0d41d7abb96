"""The corpus jobs over whole tables, with and without odd rows, against plain Python."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from pitwall.llm import jobs
from pitwall.llm.url_filter import STRICT
from tests.llm import plain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, folder, texts):
    rows = jobs.shard_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, plain.crc(data), "key")
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 16 for r in rows) < len(rows) / 8


def test_mix_meets_its_targets(spark, folder, texts):
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.mix_sources(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        assert r.size == len(plain.SPACED.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(2 * sizes[s], level * weight[s]) for s in sizes) < 1.5 * sum(sizes.values()):
            low = level
        else:
            high = level
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s]
        assert r.target == pytest.approx(min(2 * sizes[s], level * weight[s]), rel=1e-6)
        assert abs(taken[s] - r.target) <= longest[s]
    assert sorted(rows) == sorted(jobs.mix_sources(spark, folder).collect())


def test_near_duplicates_equal_all_pairs(spark, folder, texts):
    expected = plain.near_duplicates(texts, 4, 80)
    rows = jobs.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_benchmark_passages_equal_a_plain_search(spark, folder, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = plain.benchmark_hits(texts, items, 13)
    rows = jobs.benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, own = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(own))
        assert r.items_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    assert any(r.contaminated for r in rows)


def test_token_files_hold_every_text(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    rows = {r.doc_id: r for r in jobs.document_tokens(spark, folder).collect()}
    start = 0
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        crc = plain.crc(b"".join(i.to_bytes(4, "little") for i in ids))
        assert rows[doc][1:] == (start, len(ids), crc)
        start += len(ids)


def test_archives_hold_every_page(spark, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page] or "", page)
    rows = {r.page_id: r for r in jobs.archive_pages(spark, folder).collect()}
    assert len(rows) == len(pages)
    for page, html in pages.items():
        to = first[html or ""]
        assert rows[page][1:] == (len((html or "").encode()), plain.sha1_base32(html),
                                  "response" if to == page else "revisit", None if to == page else to)


def test_exact_duplicates_equal_a_plain_grouping(spark, folder, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text or ""].append(doc)
    rows = jobs.exact_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_languages_are_right_for_held_out_documents(spark, folder, texts):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(texts)
    judged = [r for r in rows if r.held_out and lang[r.doc_id] and any(c.isalpha() for c in texts[r.doc_id] or "")]
    assert all(r.held_out == (plain.crc(str(r.doc_id)) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) for r in rows)
    assert sum(r.lang_pred == lang[r.doc_id] for r in judged) >= 0.97 * len(judged)


def test_quality_keeps_trusted_text_and_drops_junk(spark, folder):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {r.doc_id: r.kept for r in jobs.document_quality(spark, folder).collect()}
    good = [kept[d] for d, r in labels.items() if r.quality == 1 and r.toxic == 0 and d in kept]
    junk = [kept[d] for d, r in labels.items() if r.quality == 0 and d in kept]
    toxic = [kept[d] for d, r in labels.items() if r.quality == 1 and r.toxic == 1 and d in kept]
    assert sum(good) >= 0.97 * len(good)
    assert sum(junk) <= 0.3 * len(junk)
    assert sum(toxic) <= 0.5 * len(toxic)


def test_every_page_has_a_verdict(spark, folder):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.judge_page_urls(spark, folder).collect()
    assert sorted(r.page_id for r in rows) == sorted(urls)
    for r in rows:
        rest = (urls[r.page_id] or "").partition("://")[2]
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        assert r.host == plain.lower(rest[:end]) and r.path == rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert r.rule == (max(fits)[1] if fits else None)
        assert r.verdict == (max(fits)[2] if fits else "block" if len(r.terms) > 1 or {*r.terms} & {*STRICT} else "allow")
