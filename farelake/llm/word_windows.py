"""Remove runs of words that earlier documents already hold, found through difference-cover anchors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import mixed, staged_alone, text_bytes
from farelake.llm.near_text import BASE, INVERSE, SPACE, powers

WORDS = 13
# For any two positions there is a step below PERIOD that takes both to a residue in COVER.
PERIOD, COVER = 7, (0, 1, 3)
COVERED = np.isin(np.arange(PERIOD), COVER)
LETTERS = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
CHUNK = 1 << 19
NO_ID = -(1 << 63)
ANCHORS = "print long, id long, place long, known boolean"
RUNS = "print long, print2 long, id long, place long, words int, known boolean"


def word_prints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of some joined texts, and each text's first word with the total at the end.

    Words are what ASCII white space separates. Texts are joined without a
    gap, so a word also ends where its text does.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    # A word's fingerprint is a difference of running sums, brought to the same power.
    up, down = powers(BASE, len(data) + 1), powers(INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * up[:len(data)], out=sums[1:])
    prints = mixed((sums[ends] - sums[starts]) * down[starts], (ends - starts).astype(np.uint64))
    return prints, np.searchsorted(starts, offsets)


def run_prints(prints: np.ndarray, words: int) -> np.ndarray:
    """Fingerprints of every run of ``words`` neighbours, from pairs of shorter runs."""
    width = 1
    while width < words:
        step = min(width, words - width)
        prints = mixed(prints[:-step], prints[step:])
        width += step
    return prints


def batch_of(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def groups(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal fingerprints side by side, and the first place of each group."""
    order = np.argsort(prints)
    ordered = prints[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(prints) else order


def spread(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Fingerprints for rows that are decided, which deal them to all tasks."""
    return mixed(ids.view(np.uint64), places.view(np.uint64))


def place(salts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A word's number in its text, below a fingerprint of the text that tells rows with one id apart."""
    return (salts.astype(np.int64) << 32) | at


def anchors(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of short runs at the cover positions of every text.

    An anchor that several documents of one batch share is known to be so. Only
    the smallest document's goes on under its fingerprint, so that a common
    passage costs a row per batch and not per document.
    """
    for batch in batches:
        ids, salts = (batch.column(c).to_numpy() for c in (0, 1))
        parts = []
        for row, end, data, offsets in text_bytes(batch.column(2), CHUNK):
            prints, first = word_prints(data, offsets)
            runs = run_prints(prints, words - PERIOD + 1)
            size = np.diff(first)
            owner = np.repeat(np.arange(end - row), size)[:len(runs)]
            at = np.arange(len(runs)) - first[owner]
            chosen = np.flatnonzero(COVERED[at % PERIOD] & (at + words - PERIOD + 1 <= size[owner]) & (size[owner] >= words))
            who = row + owner[chosen]
            parts.append((runs[chosen], ids[who], place(salts[who], at[chosen])))
        if not parts:
            continue
        prints, who, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, first = groups(prints)
        prints, who, places = prints[order], who[order], places[order]
        count = np.diff(np.append(first, len(who)))
        least, most = (np.repeat(f.reduceat(who, first), count) if len(who) else who for f in (np.minimum, np.maximum))
        yield batch_of(print=np.where(who > least, spread(who, places), prints), id=who, place=places, known=least < most)


def windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Extend the shared anchors of each text to all full runs that hold them.

    Runs that a batch already shows to repeat a smaller document become ranges
    under fingerprints of their own.
    """
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        ids, salts = (batch.column(c).to_numpy() for c in ("id", "salt"))
        bodies = pa.array([unpack.decompress(x.as_buffer()) for x in batch.column("body")], pa.binary())
        spots, parts = batch.column("spots"), []
        for row, end, data, offsets in text_bytes(bodies, CHUNK):
            prints, first = word_prints(data, offsets)
            own = spots.slice(row, end - row)
            at = own.flatten().to_numpy() + np.repeat(first[:-1], own.value_lengths().to_numpy())
            open_ = np.zeros(len(prints) + PERIOD, bool)
            for step in range(PERIOD):
                open_[at + step] = True
            cut = words // 3
            half = run_prints(prints, words - cut)
            left, right = half[:-cut], half[cut:]
            owner = np.repeat(np.arange(end - row), np.diff(first))[:len(left)]
            at = np.flatnonzero(open_[PERIOD - 1:][:len(left)])
            inside = at - first[owner[at]]
            fits = (at + words <= first[owner[at] + 1])
            at, inside = at[fits], inside[fits]
            who = row + owner[at]
            parts.append((mixed(left[at], right[at]), mixed(right[at], left[at]), ids[who], place(salts[who], inside)))
        if not parts:
            continue
        prints, prints2, who, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, first = groups(prints)
        least = np.zeros_like(who)
        if len(who):
            least[order] = np.repeat(np.minimum.reduceat(who[order], first), np.diff(np.append(first, len(who))))
        later = who > least
        done, starts, lengths = joined(who[later], places[later], words)
        rest = ~later
        yield batch_of(print=np.concatenate([prints[rest], spread(done, starts)]), print2=np.concatenate([prints2[rest], np.zeros(len(done), np.uint64)]),
                       id=np.concatenate([who[rest], done]), place=np.concatenate([places[rest], starts]),
                       words=np.concatenate([np.full(int(rest.sum()), words), lengths]).astype(np.int32), known=np.repeat([False, True], [int(rest.sum()), len(done)]))


def joined(ids: np.ndarray, places: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that cover runs of ``words`` words at some places: owners, first places and lengths."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    head = np.ones(len(ids), bool)
    head[1:] = (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + words)
    heads = np.flatnonzero(head)
    return ids[heads], places[heads], places[np.append(heads[1:], len(ids))[:len(heads)] - 1] - places[heads] + words


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before they are shuffled."""
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary()).fill_null(b"")
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([pack.compress(x.as_buffer()) for x in texts], pa.binary())], names=["id", "salt", "body"])


def remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the found ranges out of every text."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for doc, body, spots in zip(*(batch.column(c) for c in ("id", "body", "spots")), strict=True):
            words = unpack.decompress(body.as_py()).split()
            change = np.zeros(len(words) + 1, np.int64)
            if spots.is_valid:
                starts, lengths = (spots.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(change, starts, 1)
                np.add.at(change, starts + lengths, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words)
            rows.append((doc.as_py(), len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = (*[pa.int64()] * 3, pa.string(), pa.binary())
        *counts, kept = (pa.array(c, t) for c, t in zip(columns, types, strict=True))
        yield pa.RecordBatch.from_arrays([*counts, kept.view(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def without_repeated_windows(docs: DataFrame, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``words`` words that also starts in a smaller document.

    Fingerprints of short runs are taken only at positions whose number modulo
    7 is 0, 1 or 3. Whatever the places of two equal runs of ``words`` words, at
    least one such anchor lies at the same place in both. Anchors found in one
    document alone are dropped; around the others, all full runs are compared
    by 128-bit fingerprints.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``, the
    remaining words joined by single spaces. Runs are judged on the input, not
    on what is left. Null texts are empty. A null id is smaller than any other.
    Rows with one id are judged each, and none removes words of another. Other
    columns are ignored. ``words`` must be at least 7.
    """
    if words < PERIOD:
        raise ValueError(f"words must be at least {PERIOD}")
    source = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text_column).alias("salt"), F.col(text_column).alias("text"))
    texts = source.mapInArrow(packed, "id long, salt int, body binary")
    salt, at = F.shiftright("place", 32).cast("int").alias("salt"), F.col("place").bitwiseAND((1 << 32) - 1).cast("int").alias("at")

    same = Window.partitionBy("print")
    shared = (source.mapInArrow(lambda b: anchors(b, words), ANCHORS)
              .withColumn("least", F.min("id").over(same)).withColumn("most", F.max("id").over(same)).where("known or least < most"))
    spots = staged_alone(shared.select("id", salt, at).groupBy("id", "salt").agg(F.collect_list("at").alias("spots")), "shared-anchors")

    equal = Window.partitionBy("print", "print2")
    repeated = (texts.join(spots, ["id", "salt"]).select("id", "salt", "body", "spots").mapInArrow(lambda b: windows(b, words), RUNS)
                .withColumn("least", F.min("id").over(equal)).where("known or least < id"))
    ranges = staged_alone(repeated.select("id", salt, at, "words").groupBy("id", "salt").agg(F.collect_list(F.struct("at", "words")).alias("spots")), "repeated-windows")

    result = (texts.join(ranges, ["id", "salt"], "left").select("id", "body", "spots")
              .mapInArrow(remainder, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))
    return result.withColumn("doc_id", F.when(F.col("doc_id") > NO_ID, F.col("doc_id")))
