"""From raw documents to training sequences, in five stages that each write their result.

Texts stay where they are. Scores, credentials and copies are worked out beside
the document they belong to; only documents that may be near duplicates are
shuffled, to be matched with the list of those to drop.

All stages take tables with null or repeated ids, null, empty and very long
texts, repeated rows and no rows at all; other columns pass through. Null
texts count as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import mixing, near_text, packing, quality, queries, secrets
from farelake.llm.common import staged, table


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a ``row`` number of their own.

    Decisions go by this number, so rows without an id, with a repeated one
    or alike in all columns are each judged. It comes from the row's place in
    its file, and stays the same however often the table is read. ``docs`` is a
    table as read from Parquet; rows from elsewhere are written first. The
    number is a 64-bit hash, which two of a billion rows share once in 40 tables.
    """
    def with_places(docs: DataFrame) -> DataFrame:
        place = docs.metadataColumn("_metadata")
        return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(place["file_path"], place["row_index"]).alias("row"))

    try:
        return with_places(docs)
    except AnalysisException:
        return with_places(staged(docs, "unnumbered"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Where no classifier can be learned, since labels are missing or all
    alike, every document stays.
    """
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = numbered(docs)
    known = staged(rows.select("row", "doc.doc_id").join(labels, "doc_id").select(F.col("row").alias("doc_id"), "label"), "labelled")
    if known.where("label in (0, 1)").select("label").distinct().count() < 2:
        return docs
    scores = quality.quality_scores(rows.select("row", "doc.text", "doc"), known, "row", carried=("doc",))
    return scores.where(F.col("score") >= queries.GOOD).select("doc.*")


# Bits for each row to drop, and the most bits there may be (32 MB).
BITS_A_ROW, MOST_BITS = 16, 1 << 28


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number is in ``dropped``, a written table.

    Every dropped number sets one of many bits. Rows whose bit is not set stay
    without a join, so only the others, few more than those dropped, are shuffled.
    """
    size = min(MOST_BITS, 1 << max(15, (BITS_A_ROW * dropped.count()).bit_length()))
    place = F.pmod("row", F.lit(size))
    bits = staged(dropped.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")), "dropped-bits")
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"), "left")
    doubtful = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~doubtful).select(*rows.columns).unionByName(
        marked.where(doubtful).select(*rows.columns).join(dropped, "row", "left_anti"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; those without an id come last."""
    rows = numbered(docs)
    groups = staged(near_text.near_duplicate_documents(rows.select("row", "doc.text"), id_column="row").select(F.col("doc_id").alias("row"), "component_id"), "groups")
    several = groups.where("row <> component_id").select("component_id").distinct()
    order = F.struct(F.isnull("doc_id").alias("without"), "doc_id", "row")
    members = groups.join(several, "component_id").join(rows.select("row", "doc.doc_id"), "row").select("component_id", order.alias("member"))
    kept = members.groupBy("component_id").agg(F.min("member").alias("kept"))
    copies = staged(members.join(kept, "component_id").where("member.row <> kept.row").select("member.row"), "copies")
    return without_rows(rows, copies).select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    found = secrets.find_secrets(docs.select("text", F.struct(*docs.columns).alias("doc")), "text", carried=("doc",))
    some, text = F.size("spans") > 0, secrets.redacted(F.col("doc.text"), F.col("spans"))
    clean = found.select("doc", F.when(some, text).otherwise(F.col("doc.text")).alias("clean"), some.alias("some"))
    length = F.when(F.col("some"), F.length("clean")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("clean"), "n_chars": length}
    return clean.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights.

    Every document stays at least once. Packing deals documents to sequences
    by length, so the order that the mix proposes is not used.
    """
    rows = numbered(docs)
    return mixing.mix_sources(rows.select("row", "doc.text", "doc.source", "doc"), id_column="row", carried=("doc",)).select("doc.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences; each row holds the token ids of its piece."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over ``documents``; each reads what the one before wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
