"""Stages of the corpus pipeline on small made-up tables, with missing and repeated ids."""

from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import jobs, token_files


def test_the_mix_takes_each_row_as_often_as_planned(spark):
    rows = [(None if i % 3 == 0 else i % 5, f"text {i} of" + " more" * (i % 7), "abc"[i % 4 % 3]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {r.row.text: r.repeats for r in jobs.mix_documents(docs, whole_rows=True).collect()}
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(map(tuple, mixed.collect()))
    assert taken == Counter({row: planned[row[1]] for row in rows if planned[row[1]]})
    assert any(doc is None for doc, _, _ in taken)


def test_documents_without_letters_go_and_missing_languages_are_filled(spark):
    rows = [(1, "the moon and the stars above the sea", "en"), (2, "der Mond und die Sterne über dem Meer", "de"),
            (3, "the stars and the moon", None), (4, "12 34 !?", "en"), (5, None, None), (None, "der Mond und das Meer", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit(1))
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.lang, r.lang_pred) for r in kept.collect()} == {(1, "en", 1), (2, "de", 1), (3, "en", 1), (None, "de", 1)}


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    passage = " ".join(f"passage{i}" for i in "abcdefghijklmno")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"before {passage} after"), (2, passage + " word" * 400), (3, "nothing of it"), (4, None), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path)).collect()} == {2, 3, 4}


def test_repeated_documents_are_written_as_often_as_they_occur(spark):
    rows = [(i % 7 if i % 5 else None, f"text {i % 7}" if i % 3 else None) for i in range(40) for _ in range(i % 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)

    def written(found):
        return Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found.collect())

    assert written(corpus_pipeline.token_files(spark, docs, "")) == written(jobs.tokenize(docs))
    assert sum(r.copies for r in token_files.runs_of_copies(docs).collect()) == len(rows)


def test_all_stages_over_a_folder(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001").orderBy("start").collect()
    assert found and found[0].start == 0
    assert all(a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id for a, b in pairwise(found))
