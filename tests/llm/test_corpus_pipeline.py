"""The corpus pipeline on a small corpus. Texts and credentials are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm import packing, queries

SECRET = "password = Zk3vPq81LmTx90"


def test_stages_take_effect(spark, scratch):
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(80)) + "."
    texts = [good() if i % 2 else "$$ " * 90 + str(i) for i in range(60)]
    texts[3] = texts[1] + " end"
    texts[5] += f" {SECRET} tail"
    rows = [(i, t, "en", "web" if i < 50 else None, len(t), "extra") for i, t in enumerate(texts)] + [(None, good() + f" {SECRET}", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")

    kept = corpus_pipeline.good_documents(spark, docs, scratch)
    assert {r[0] for r in kept.select("doc_id").collect()} == {None, *range(1, 60, 2)}
    single = corpus_pipeline.one_of_each(spark, kept, scratch)
    assert {r[0] for r in single.select("doc_id").collect()} == {None, *range(1, 60, 2)} - {3}
    clean = corpus_pipeline.without_secrets(spark, single, scratch)
    assert clean.columns == docs.columns and clean.count() == single.count()
    by_id = {r["doc_id"]: r for r in clean.collect()}
    assert by_id[5]["text"] == texts[5].replace(SECRET, "[secret]") and by_id[5]["n_chars"] == len(by_id[5]["text"])
    assert by_id[None]["text"].endswith("[secret]") and by_id[7]["text"] == texts[7]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in single.select("doc_id").collect()}
    tokens = packing.tokenizer(queries.tokenizer_file())(by_id[5]["text"]) + bytes(4)
    assert {b"".join(i.to_bytes(4, "little") for i in r["ids"]) for r in packed.where("doc_id = 5").collect()} == {tokens}


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(99, 0), (98, 1)]])
def test_without_a_classifier_all_documents_stay(spark, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web", 6) for i in range(20)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.good_documents(spark, docs, scratch).count() == 20


def test_rows_that_share_an_id_are_judged_each(spark, scratch):
    draw = random.Random(9)
    words = lambda: " ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(60)) + "."
    rows = [(i, words() if i % 2 else "$$ " * 60 + str(i), "en", "web", 1) for i in range(40)]
    twin, alone = words(), words()
    rows += [(7, twin, "en", "small", 1), (7, twin, "en", "small", 1), (None, twin, "en", "small", 1), (7, "$$ " * 70, "en", "web", 1), (None, alone, "en", "small", 1), (50, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.range(30).where("id <> 7").select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    count = lambda found: Counter((r["doc_id"], r["text"]) for r in found.collect())
    good = count(corpus_pipeline.good_documents(spark, docs, scratch))
    assert good[7, twin] == 2 and good[7, rows[7][1]] == 1 and (7, "$$ " * 70) not in good
    single = count(corpus_pipeline.one_of_each(spark, docs, scratch))
    assert single[7, twin] == 1 and (None, twin) not in single and single[None, alone] == single[50, None] == 1
    mixed = count(corpus_pipeline.mixed_documents(spark, docs, scratch))
    assert set(mixed) == {r[:2] for r in rows} and mixed[7, twin] <= 8 and mixed[None, alone] >= 2 and mixed[1, rows[1][1]] == 1


def test_no_documents_at_all(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_are_not_shuffled_for_decisions(spark, scratch):
    rows = [(i, f"plain words {i} and more of them" if i % 2 else f"$$ {i} " * 30, "en", "web", 1) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        for stage in (corpus_pipeline.good_documents, corpus_pipeline.without_secrets):
            assert "SortMergeJoin" not in stage(spark, docs, scratch)._jdf.queryExecution().executedPlan().toString()
        numbers = spark.range(5000).select(F.xxhash64("id").alias("row"), "id")
        numbers.where("id % 9 = 0").select("row").write.parquet(f"{scratch}/dropped")
        left = corpus_pipeline.without_rows(numbers, spark.read.parquet(f"{scratch}/dropped"))
        assert sorted(r["id"] for r in left.collect()) == [i for i in range(5000) if i % 9]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
