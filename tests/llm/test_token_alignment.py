"""Alignment of two tokenizations against plain Python, on made-up texts and whole tables."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import jobs, token_alignment

SMALL = settings(max_examples=200, deadline=None)


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.TOKENIZER, jobs.PIECE_MODEL)]


def plain_alignment(docs: dict) -> dict:
    """doc_id: all results, comparing the byte range of every token with the other side's."""
    tokenizer, model = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    tokenizer.encode_special_tokens = True
    # Characters that byte-level vocabularies write for bytes.
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    aligned, counts = {}, Counter()
    for doc, text in docs.items():
        text, a = text or "", []
        for i in tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []:
            a.append((i, bytes(byte[c] for c in tokenizer.id_to_token(i))))
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
             for i in (model.encode(text) if text else [])]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        owners = [[(n, i) for n, (i, x) in enumerate(side) for _ in x] for side in (a, b)]
        ends = [set(), set()]
        for side, own in zip((a, b), ends, strict=True):
            at = 0
            for _, x in side:
                at += len(x)
                own.add(at)
        links = list(dict.fromkeys(zip(*owners, strict=True)))
        groups, first = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for _, i in dict.fromkeys(own[first:end])) for own in owners))
            first = end
        counts.update((x[1], y[1]) for x, y in links)
        aligned[doc] = len(a), len(b), groups, [(x[1], y[1]) for x, y in links]
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {doc: (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
            for doc, (n_a, n_b, groups, links) in aligned.items()}


TEXTS = [None, "", " ", "\n", "Hello  world", " a b", "a▁b", "x<|endoftext|>y </s> <s>", "naïve café\t 中文字 \U0001F600", "ten 1234567 !?",
         "word " * 20_000, "the cat", "the cat", "trailing ", "a\n b", "\x00 nul", "<0x41> <unk>"]


def test_made_up_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS n_a", "'x' AS links", "2 AS block")
    rows = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *paths()).collect()}
    assert rows == plain_alignment(dict(enumerate(TEXTS)))
    assert token_alignment.align_tokens(docs.where("false"), *paths()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = {r.doc_id: tuple(r)[1:] for r in jobs.align_document_tokens(spark, f"{data_root}/{folder}").collect()}
    assert rows == {doc: (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
                    for doc, row in plain_alignment(docs).items()}


@SMALL
@given(st.lists(st.tuples(st.booleans(), st.booleans()).filter(any), max_size=60))
def test_tokens_within_groups(cuts):
    cuts = [*cuts, (True, True)]
    a, b = ([i for i, cut in enumerate(cuts) if cut[side]] for side in (0, 1))
    inner_a, inner_b = token_alignment.inner_tokens(a, b)
    assert [a[i] for i in inner_a] == [x for x in a if x not in b]
    assert [b[i] for i in inner_b] == [x for x in b if x not in a]


@SMALL
@given(st.text(alphabet=" \n\t.'s1aé　\x1c中", max_size=30))
@example(" a")
@example("a ")
def test_words_make_the_same_pieces_as_whole_texts(text):
    encoder = token_alignment.WordTokens(paths()[1])
    assert b"".join(encoder.encode([text])) == b"".join(i.to_bytes(4, "little") for i in encoder.model.encode(text))


def test_encoders_remember_a_bounded_number_of_words():
    texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(600)]
    for encoder in (token_alignment.ByteTokens(paths()[0]), token_alignment.WordTokens(paths()[1])):
        first = encoder.encode(texts[:1])
        assert max(encoder.encode([text]) and len(encoder) for text in texts) < 300_000
        assert encoder.encode(texts[:1]) == first


def test_each_distinct_word_is_encoded_once(monkeypatch):
    read = []
    for kind in (token_alignment.ByteTokens, token_alignment.WordTokens):
        encode = kind.encode
        monkeypatch.setattr(kind, "encode", lambda self, texts, encode=encode: read.extend(texts) or encode(self, texts))
    block = token_alignment._block([1, 2, 3], ["some more words " * 500 + "end", "more words", "a▁b words"], *paths())
    assert [d["n_words"] for d in block["documents"]] == [1501, 2, 0]
    assert sum(map(len, read)) < 200
