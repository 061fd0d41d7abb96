"""Runnable corpus jobs: each takes a SparkSession and the folder of the tables and returns a
DataFrame that covers all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    decontamination,
    exact_dedup,
    language_id,
    lexical_search,
    mixing,
    near_dedup,
    quality_model,
    sharding,
    token_alignment,
    token_files,
    url_filter,
    warc,
    word_model,
)
from pitwall.llm.storage import shared_dir

#: Addresses that are judged by host and path before any vocabulary.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards that stay put when a shard is added."""
    return sharding.shard_documents(_table(spark, base_dir, "documents"), 16)


def mix_documents(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The mix of all documents' sources at weights 3, 1, 2 and half as many words again."""
    return mixing.mix(docs, F.array("source"), [3, 1, 2], share=1.5, repeats=2, whole_rows=whole_rows)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_documents(_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document against text that is labelled as good and not toxic; words
    that mark toxic documents count against it as well."""
    labels = _table(spark, base_dir, "labels")
    return quality_model.judge_quality(_table(spark, base_dir, "documents"), trusted_documents(labels), labels.where("toxic = 1"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"), k=4, percent=80).drop("text_hash")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in every document."""
    found = decontamination.benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def tokenize(docs: DataFrame, copies: str | None = None) -> DataFrame:
    """Write documents as token files with two bytes an id and read them back; ``copies`` names the
    column that says how often each is written."""
    parts = token_files.write_token_files(docs, shared_dir(docs.sparkSession, "token-files"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id=2, width=2, copies=copies)
    return token_files.read_token_files(parts, width=2)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return tokenize(_table(spark, base_dir, "documents"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back."""
    index = warc.write_warc(_table(spark, base_dir, "pages"), shared_dir(spark, "warc"))
    return warc.read_warc(index).drop("html")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical documents, half of them taken as an earlier snapshot and half as a
    new batch, told apart by a hash of doc_id."""
    docs, late = _table(spark, base_dir, "documents"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2, F.lit(1)) == 1
    return exact_dedup.exact_duplicates(docs.where(~late), docs.where(late))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return url_filter.judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, base_dir, "documents")
    model = language_id.language_profiles(docs.where(~_held_out()))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def search_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item's words best."""
    return lexical_search.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), 20)


def align_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers cut every document, with a digest of the aligned groups."""
    found = token_alignment.align_tokens(
        _table(spark, base_dir, "documents"), *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, PIECE_MODEL)),
        groups=lambda text: F.when(text == "", "").otherwise(F.sha2(text, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document under the word pairs of nine tenths of them."""
    learned = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 != 0, F.lit(True))
    return word_model.score_texts(_table(spark, base_dir, "documents"), learned).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
