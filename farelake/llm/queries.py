"""The training-data operators over whole tables, with production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import infill, mixing, near_text, packing, personal, quality, repeats, secrets, sharding, vectors, whitening, word_windows
from farelake.llm.common import table

SEQUENCE_TOKENS = 2048
SHARDS = 24
GOOD = 0.7


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def joined(spans: Column, *columns: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", *(s[c].cast("string") for c in columns))))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return repeats.repeated_passages(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS).drop("ids")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document that bring sources half-way to equal weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vectors.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of those in known formats, and all spans."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known, "kind", "start", "stop").cast("binary"), 256).alias("base_sha256"), joined(spans, "kind", "start", "stop").alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards; one more shard would move only what it takes."""
    rows = sharding.shard_documents(table(spark, folder, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_text.near_duplicate_documents(table(spark, folder, "documents"), words=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of that in fixed formats, and all spans."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    kinds = F.array(*map(F.lit, personal.KINDS))
    by_kind = F.array_sort(F.transform(F.concat("known", "added"), lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("order"), s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return personal.personal_data(table(spark, folder, "documents")).select(
        "doc_id", *map(count, personal.KINDS), F.sha2(joined(F.col("known"), "kind", "start", "stop").cast("binary"), 256).alias("base_sha256"),
        joined(by_kind, "kind", "start", "stop").alias("spans"))


def held_out() -> Column:
    """A quarter of all documents, by their id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter."""
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once runs of 13 words of earlier documents are removed."""
    return word_windows.without_repeated_windows(table(spark, folder, "documents")).drop("kept")


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text rebuilt from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    examples = infill.infill_examples(table(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                           digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four components with the most variance, scaled to unit variance."""
    rows = whitening.whitened_vectors(table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation as long)"))
