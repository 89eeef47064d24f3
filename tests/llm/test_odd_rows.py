"""Every training-data operator on odd tables: nulls, repeated rows and ids, clashing column names, no rows. All texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm import mixing, near_text, packing, personal, quality, repeats, secrets, sharding, vectors

LONG = " ".join(f"word{i}" for i in range(30_000))
ROWS = [(1, "same words in the same order here", "a"), (1, "same words in the same order here", "a"), (None, "text without an id", None),
        (2, None, "a"), (3, "", None), (4, " \n\t ", "b"), (5, LONG, "b"), (6, LONG, "b"), (7, "tie", "a"), (8, "tie", "a")]
CLASHES = ["id", "n", "key", "post", "class", "component", "_source", "_slice", "epoch", "spans", "stats", "length", "shard", "block"]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "passages": repeats.repeated_passages,
    "near text": near_text.near_duplicate_documents,
    "packing": lambda docs: packing.pack_documents(docs, tokenizer_path(), 1 << 18),
    "mixing": mixing.mix_sources,
    "secrets": secrets.find_secrets,
    "shards": lambda docs: sharding.shard_documents(docs, 4),
    "personal data": personal.personal_data,
    "quality": lambda docs: quality.quality_scores(docs, docs.select("doc_id", F.lit(1).alias("label"))),
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return rows.select("*", *(F.lit("x").alias(c) for c in CLASHES))


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(odd_documents, name):
    found = [r["doc_id"] for r in OPERATORS[name](odd_documents).select("doc_id").collect()]
    if name == "mixing":  # small sources may come more than once
        assert set(found) == {r[0] for r in ROWS} and len(found) >= len(ROWS)
    else:
        assert sorted(found, key=str) == sorted((r[0] for r in ROWS), key=str)
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0


def test_vectors_without_rows_or_with_few(spark):
    schema = "vec_id long, embedding array<float>, id int, vector int, leaf int"
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1, 1, 1), (1, [1.0, 0.0], 1, 1, 1), (2, [0.0, -2.0], 1, 1, 1), (3, None, 1, 1, 1), (None, [1.0, 0.0], 1, 1, 1)], schema)
    near = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(rows).collect()}
    assert (near[0]["n_links"], near[1]["component_id"], near[2]["n_links"], near[3]["kept"], near[None]["n_links"]) == (1, 0, 0, True, 0)
    found = vectors.nearest_neighbours(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 1.0), (2, 0.0)]
    assert vectors.near_duplicate_vectors(rows.limit(0)).count() == 0
    assert vectors.nearest_neighbours(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_small_leaves_still_give_all_neighbours(spark):
    """A query alone in its leaf goes on to other leaves until it has enough rows."""
    points = [(i, [float(i % 7), 1.0 + i % 3]) for i in range(60)] + [(60, [900.0, 900.0])]
    rows = spark.createDataFrame(points, "vec_id long, embedding array<double>")
    assert vectors.nearest_neighbours(rows, F.col("vec_id") == 60, k=20, recall=0.01, leaf_rows=4).count() == 20


def test_cached_words_give_the_tokenizers_ids():
    texts = ["Plain words, and (marks)!", "İ.", "ΟΣ, Σ.", "café́ x y", "a\x1cb", "don't 12.5% 中文!"]
    own, model = packing.WordTokenizer(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for text in texts * 2:
        assert own(text) == b"".join(i.to_bytes(4, "little") for i in model.encode(text, add_special_tokens=False).ids)
