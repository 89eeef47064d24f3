"""Remove passages that earlier documents already hold, by ranking positions at growing lengths."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import mixed, release_shuffles, staged, text_bytes

LENGTH = 50
GRAM = 16
CHUNK = 1 << 18
# Positions that are ranked and sorted together in memory.
POSITIONS = 1 << 20
LETTERS = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x5851F42D4C957F2D
# A width below 64 is packed with two hints of 12 bits on the bytes beside the sample.
WIDTH, HINT = 63, 4095
# Ranks of short strings and of what surrounds them keep 48 bits: enough to tell
# them apart, and a quarter less to sort.
SHORT = np.uint64(16)
MARKS = "rank long, detail long, id long, start long, width int"


def doubled_ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the strings of ``GRAM`` and of 32 bytes at every position.

    Ranks are fingerprints. Those of doubled length come from the pair of
    ranks at a position and one length further on: 1, 2, 4, 8, 16, 32.
    """
    rank, length, short = LETTERS[data], 1, None
    while length < 32:
        step = np.uint64(pow(BASE, length, 1 << 64))
        rank = rank[:-length] * step + rank[length:]
        length *= 2
        if length == GRAM:
            short = rank
    return short, rank


def window_ranks(long: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ranks of the ``LENGTH`` bytes at some positions, from two overlapping ranks."""
    return mixed(long[at], long[at + (LENGTH - 32)])


def marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group the starts of all ``LENGTH``-byte strings by the sampled position they hold.

    Each string holds ``LENGTH - GRAM + 1`` short strings; the one with the
    smallest rank is its sample. Equal strings hold equal samples, so only
    positions with equal samples need to be compared. Neighbouring starts
    mostly share a sample, one in about 18. Returns the sample's rank, the
    rank of all bytes that its starts cover, the first start, and the number of
    further starts with hints on the ``GRAM`` bytes before and behind the sample.
    Each string holds one of these two neighbours whole.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none
    short, long = doubled_ranks(data)
    short, top = mixed(short, short), np.uint64(0xFFFFFFFF)
    least = (short & ~top) | (np.uint64(len(short) - 1) - np.arange(len(short), dtype=np.uint64))
    width = 1
    while width * 2 <= LENGTH - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    inside = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least)) >= LENGTH
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none
    sample = len(short) - 1 - (least[starts] & top).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], sample[1:] != sample[:-1]]))
    first, sample = starts[new], sample[new]
    more = np.concatenate([new[1:], [len(starts)]]) - new - 1
    place = (more * 64 + sample - first).astype(np.uint64)
    hint = lambda at: (short[np.clip(at, 0, len(short) - 1)] & np.uint64(HINT)).astype(np.int64)
    packed_width = more | hint(sample - GRAM) << 6 | hint(sample + GRAM) << 18
    return short[sample] >> SHORT, mixed(mixed(window_ranks(long, first), window_ranks(long, first + more)), place) >> SHORT, first, packed_width


def merged(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join ranges that touch or overlap."""
    if not len(ids):
        return ids, starts, stops
    order = np.lexsort((stops, starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    owner = np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]]))
    # A running maximum that starts anew for each document.
    span = int(stops.max()) + 1
    reach = np.maximum.accumulate(stops + owner * span) - owner * span
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] > reach[:-1])]))
    return ids[new], starts[new], reach[np.concatenate([new[1:], [len(ids)]]) - 1]


def rows_out(rank, detail, ids, starts, widths) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(rank).view(np.int64)), pa.array(np.asarray(detail).view(np.int64)), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
         pa.array(widths, pa.int32())], names=["rank", "detail", "id", "start", "width"])


def settle_early(rank, detail, ids, starts, widths) -> pa.RecordBatch:
    """Leave one row per document and string to the sort, where a batch already shows a smaller document.

    What is found to repeat goes on as finished ranges, marked by a negative
    width under a rank of its own. A passage that a third of all documents
    share so costs one row per batch, not one per document.
    """
    order = np.lexsort((ids, detail, rank))
    r, d, i = rank[order], detail[order], ids[order]
    new = np.concatenate([[True], (r[1:] != r[:-1]) | (d[1:] != d[:-1])]) if len(r) else np.zeros(0, bool)
    first = i[np.maximum.accumulate(np.where(new, np.arange(len(i)), 0))] if len(i) else i
    done = np.zeros(len(ids), bool)
    done[order] = i > first
    who, begin, end = merged(ids[done], starts[done], starts[done] + (widths[done] & WIDTH) + LENGTH)
    spread = mixed(who.astype(np.uint64), begin.astype(np.uint64))
    keep = ~done
    return rows_out(np.concatenate([rank[keep], spread]), np.concatenate([detail[keep], np.zeros(len(who), np.uint64)]), np.concatenate([ids[keep], who]),
                    np.concatenate([starts[keep], begin]), np.concatenate([widths[keep], begin - end]))


def settled(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Settle marks in groups of about ``POSITIONS``, so that memory doesn't grow with the share of texts that repeats."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= POSITIONS:
            yield settle_early(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield settle_early(*(np.concatenate(x) for x in zip(*held, strict=True)))


def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, _, data, offsets in text_bytes(batch.column(1), CHUNK):
            rank, detail, first, more = marks(data, offsets)
            own = np.searchsorted(offsets, first, "right") - 1
            yield rank, detail, ids[row + own], first - offsets[own], more

    for batch in batches:
        yield from settled(parts(batch))


def related(rank: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Which rows share their rank and a neighbour of the sample with another row."""
    shared = np.zeros(len(rank), bool)
    for shift in (6, 18):
        pair = mixed(rank.view(np.uint64), (widths.astype(np.uint64) >> np.uint64(shift)) & np.uint64(HINT))
        _, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        shared |= count[which] > 1
    return shared


def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by rank, detail and document into finished ranges and open rows.

    A row whose string starts in a smaller document is finished. One that has
    no such row, but shares its rank with other strings, stays open; all
    others are unique and go. Only the last row is carried to the next batch.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rank, detail, ids, starts, widths = (c.to_numpy() for c in batch.columns)
        n = len(rank)
        new_rank, new_detail = np.ones(n, bool), np.ones(n, bool)
        new_rank[1:] = rank[1:] != rank[:-1]
        new_detail[1:] = new_rank[1:] | (detail[1:] != detail[:-1])
        first_id, several = ids[0], False
        if last and last[0] == rank[0]:
            new_rank[0] = False
            if last[1] == detail[0]:
                new_detail[0], first_id, several = False, last[2], last[3]
            else:
                several = True
        run = np.maximum.accumulate(np.where(new_detail, np.arange(n), 0))
        first = ids[run]
        if not new_detail[0]:
            first[run == 0] = first_id
        # Whether another string of the same rank stands before or after; unknown counts as yes.
        before = (~new_rank)[run]
        if not new_detail[0] or several:
            before[run == 0] = several
        following = np.concatenate([np.flatnonzero(new_detail), [n]])
        after = following[np.searchsorted(following, np.arange(n), "right")]
        after = np.where(after < n, ~new_rank[np.minimum(after, n - 1)], True)
        last = (rank[-1], detail[-1], first[-1], bool(before[-1]))
        early = widths < 0
        done = (ids > first) & ~early
        open_ = ~done & ~early & (before | after)
        some = np.flatnonzero(open_)
        # The first and the last rank may go on in other batches.
        open_[some] = related(rank[some], widths[some]) | (rank[some] == rank[0]) | (rank[some] == rank[-1])
        who, begin, end = merged(np.concatenate([ids[done], ids[early]]), np.concatenate([starts[done], starts[early]]),
                                 np.concatenate([starts[done] + (widths[done] & WIDTH) + LENGTH, starts[early] - widths[early]]))
        yield rows_out(np.zeros(len(who) + int(open_.sum()), np.int64), np.zeros(len(who) + int(open_.sum()), np.int64), np.concatenate([who, ids[open_]]),
                       np.concatenate([begin, starts[open_]]), np.concatenate([begin - end, widths[open_] & WIDTH]))


def sorted_by_rank(rows: DataFrame) -> DataFrame:
    return rows.repartition("rank").sortWithinPartitions("rank", "detail", "id").mapInArrow(resolve, MARKS)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before they are shuffled."""
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        raw = [x.as_py() for x in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([codec.compress(x, asbytes=True) for x in raw], pa.binary()), pa.array(map(len, raw), pa.int64())], names=["id", "body", "size"])


def unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Id, text and the two columns of its range list, of each row."""
    codec = pa.Codec("zstd")
    for doc, body, size, spots in zip(*(batch.column(c) for c in ("id", "body", "size", "spots")), strict=True):
        text = codec.decompress(body.as_buffer(), size.as_py(), asbytes=True) if size.as_py() else b""
        spots = spots.values
        empty = np.zeros(0, np.int64)
        yield doc.as_py(), text, *((spots.field(k).to_numpy(zero_copy_only=False) if spots is not None else empty) for k in (0, 1))


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks at the full length, for every start that is still open."""
    def parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for doc, text, starts, widths in unpacked(batch):
            _, long = doubled_ranks(np.frombuffer(text, np.uint8))
            at = np.unique(np.repeat(starts, widths + 1) + np.arange(int((widths + 1).sum())) - np.repeat(np.cumsum(widths + 1) - widths - 1, widths + 1))
            yield window_ranks(long, at), mixed(long[at + (LENGTH - 32)], long[at]) >> np.uint64(48), np.full(len(at), doc), at, np.zeros(len(at), np.int64)

    for batch in batches:
        yield from settled(parts(batch))


def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, starts, stops in unpacked(batch):
            _, starts, stops = merged(np.zeros(len(starts), np.int64), starts, stops)
            kept, at = hashlib.sha256(), 0
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
                kept.update(text[at:start])
                at = stop
            kept.update(text[at:])
            rows.append((doc, len(text), int((stops - starts).sum()), len(starts), kept.hexdigest(), starts.tolist(), stops.tolist()))
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        kinds = (*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "starts", "stops"])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every byte covered by a ``LENGTH``-byte string that also starts in a smaller document.

    Prefix doubling over all texts at once: positions are ranked by ever longer
    strings, sorted with their ranks, and dropped as soon as they are unique.
    The first sort takes sampled positions at 16 bytes and settles those whose
    whole surroundings repeat; the second takes what is left at the full length.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the other bytes), and the removed runs as ``starts``
    and ``stops``. Null texts are empty. Positions can't be told apart between
    rows that share an id, so those rows stay whole, though later documents
    lose what they hold. A null id is an id too, smaller than any other. Other
    columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text_column).alias("text"))
    found = staged(sorted_by_rank(source.mapInArrow(sampled, MARKS)).select("id", "start", "width"), "repeats")
    release_shuffles(docs.sparkSession)
    twice = staged(source.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    texts = source.mapInArrow(packed, "id long, body binary, size long")
    spots = lambda rows, *columns: rows.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("spots"))
    left = spots(found.where("width >= 0").join(twice, "id", "left_anti"), "start", F.col("width").cast("long").alias("width"))
    rest = staged(sorted_by_rank(texts.join(left, "id").select("id", "body", "size", "spots").mapInArrow(windows, MARKS))
                  .where("width < 0").select("id", "start", "width"), "repeats")
    release_shuffles(docs.sparkSession)
    ranges = found.union(rest).where("width < 0").select("id", "start", (F.col("start") - F.col("width")).alias("stop")).join(twice, "id", "left_anti")
    result = (texts.join(spots(ranges, "start", "stop"), "id", "left").select("id", "body", "size", "spots")
              .mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, stops array<long>"))
    return result.withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))
