"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as written to Parquet, and returns
those it keeps with the same columns. The last one writes the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, jobs, language_id, near_dedup
from pitwall.llm.storage import saved
from pitwall.llm.token_files import runs_of_copies


def with_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without any letters. The others
    get the recognised language where they name none."""
    found = language_id.identify_language(docs, language_id.language_profiles(docs)).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    dropped = near_dedup.near_duplicates(docs, k=5, percent=80).where("not kept").select("doc_id", "text_hash").distinct()
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", near_dedup.text_hash().alias("text_hash"))
    return keyed.join(dropped, ["doc_id", "text_hash"], "left_anti").select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages of 13 words."""
    found = decontamination.benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.where(~decontamination.contaminated()).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    taken = jobs.mix_documents(docs, whole_rows=True).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the mix as token files; one row per document with its place in them. A document that
    the mix repeats is moved and encoded once."""
    return jobs.tokenize(runs_of_copies(docs), copies="copies")


STAGES = [("language identification", with_language), ("near-duplicate removal", without_near_duplicates),
          ("benchmark decontamination", without_benchmark_passages), ("mixing to source weights", mixed),
          ("token files", token_files)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
