"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import staged, text_bytes

CACHED_WORDS = 150_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Ids leave Python in batches of about this many bytes.
BATCH_BYTES = 16 << 20
# Texts are encoded together up to about this many bytes.
GROUP_BYTES = 2 << 20


class Cache:
    """Values by key, in two generations.

    When the newer one is full, the older one goes. What was used since then
    is kept, so common keys never have to be made again.
    """

    def __init__(self, limit: int):
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.limit = limit

    def fetch(self, keys: set[str], make: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """Values of all ``keys``; ``make`` gives those of unknown ones, in their order."""
        new, old = self.new, self.old
        found = {k: v for k in keys if (v := new.get(k, old.get(k))) is not None}
        unknown = [k for k in keys if k not in found]
        found.update(zip(unknown, make(unknown), strict=True))
        new.update(found)
        if len(new) > self.limit:
            self.new, self.old = {}, new
        return found


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, through a word cache.

    For tokenizers that lower case, drop white space and split letters from
    punctuation, the ids of a text are those of its parts in turn. A new word
    is thus looked up as letters in lower case and closing punctuation before
    the tokenizer is asked.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.parts = Cache(CACHED_WORDS)
        suffix, vocabulary = self.model.model.end_of_word_suffix or "", self.model.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(x.ids, "<u4").tobytes() for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode words of letters as one text and cut its ids behind the tokens that end a word."""
        if not words:
            return []
        ids = np.asarray(self.model.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            return self._encode(words)
        data, cuts = ids.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        letters = [x for x in parts if x.isalpha()]
        others = [x for x in parts if not x.isalpha()]
        ids = dict(zip(letters, self._encode_letters(letters), strict=True)) | dict(zip(others, self._encode(others), strict=True))
        return [ids[x] for x in parts]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        heads, tails = [], []
        for word in words:
            core = word.rstrip(punctuation)
            lower = core.lower()
            # Capital sigma has two lower-case forms; a dotted capital I becomes a letter and a mark.
            plain = lower.isalpha() and core.isalpha() and "\u03a3" not in core
            heads.append(lower if plain else word)
            tails.append(word[len(core):] if plain else "")
        ids = self.parts.fetch({*heads, *tails}, self._encode_parts)
        return [ids[a] + ids[b] if b else ids[a] for a, b in zip(heads, tails, strict=True)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text. Every different word of them is looked up once."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        each = self._encode_words(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, each), np.int64, len(each)) // 4
        first, code = np.cumsum(size) - size, coded.indices.to_numpy()
        count = size[code]
        ends = np.cumsum(count)
        at = np.repeat(first[code] - ends + count, count) + np.arange(int(count.sum()))
        ids = np.frombuffer(b"".join(each), "<u4")[at].tobytes()
        words_before = split.offsets.to_numpy() - split.offsets[0].as_py()
        cuts = (4 * np.concatenate([[0], ends])[words_before]).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def __call__(self, text: str) -> bytes:
        return self.encode(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; its cache serves all tasks that run there."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces of at most ``capacity``.

    ``ids`` are little-endian 32-bit bytes, which Spark moves faster than arrays.
    Each task numbers its pieces of every length: ``nth`` counts from 0 within
    ``task`` and ``length``.
    """
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = tokenizer(tokenizer_path), np.asarray([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, held = [], 0
            for row, stop, _, _ in text_bytes(batch.column(1), GROUP_BYTES):
                docs, texts = (column.slice(row, stop - row) for column in batch.columns)
                for doc, ids in zip(docs.to_pylist(), model.encode(texts), strict=True):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc, k, at // 4, length, zlib.crc32(part), part, task, seen[length]))
                        seen[length] += 1
                    held += len(ids)
                if held > BATCH_BYTES:
                    yield out(rows)
                    rows, held = [], 0
            yield out(rows)
            pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(cut, PIECES + ", ids binary, task int, nth long")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths and their numbers in the fullest bin that holds the longest item.

    Subset sums are bits of one integer. Lengths enter from long to short, in
    powers of two of their count, until the bin can be filled or none is left.
    """
    lengths = sorted((x for x, n in counts.items() if n), reverse=True)
    room = capacity - lengths[0]
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        left, take = min(counts[length] - (length == lengths[0]), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            left, take = left - take, take * 2
        if sums >> room & 1:
            break
    total, used = sums.bit_length() - 1, {lengths[0]: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Minimum-bin-slack plan for a histogram of piece lengths.

    The fullest bin is found, and repeated as often as the counts allow, then
    removed. The plan's size depends on the number of different lengths, at
    most ``capacity``, not on the number of pieces. A row says: pieces
    ``first``, ``first + 1``, ... of this ``length`` go ``used`` at a time to
    bins ``bin``, ``bin + 1``, ... from ``offset`` on.
    """
    left, given, rows, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(left.values()):
        used = fullest(left, capacity)
        times = min(left[x] // n for x, n in used.items())
        offset = 0
        for length, n in used.items():
            rows.append((length, given[length], n, bins, offset))
            offset += n * length
            given[length] += n * times
            left[length] -= n * times
        bins += times
    return pd.DataFrame(rows, columns=["length", "first", "used", "bin", "offset"]).astype("int64").sort_values(["length", "first"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Documents longer than a sequence are cut, no others. Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and ``ids``, the token
    ids themselves. A sequence is the ``ids`` of its pieces in the order of
    ``offset``. A null or empty text is the end token alone; repeated rows are
    packed each. Only the histogram of lengths, with at most ``capacity`` rows,
    reaches the driver.

    The ids are never shuffled or sorted: a piece's number among all of its
    length is its number in the task that made it, after those of earlier tasks.
    """
    pieces = staged(token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column), "pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    made = staged(pieces.groupBy("length", "task").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["count"] for r in made.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    plan = packing_plan(counts, capacity)
    span = 1 << 44
    starts = plan["length"].to_numpy() * span + plan["first"].to_numpy()
    first, used, bins, offsets = (plan[c].to_numpy() for c in ("first", "used", "bin", "offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            k = np.searchsorted(starts, length * span + number, "right") - 1
            at = number - first[k]
            # The lists share the memory of the bytes that came in.
            ids = batch.column("ids").cast(pa.binary())
            _, ends, data = ids.buffers()
            ends = np.frombuffer(ends, np.int32)[ids.offset:ids.offset + len(ids) + 1] // 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(bins[k] + at // used[k]), pa.array(offsets[k] + at % used[k] * length),
                 pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, data]))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    numbered = pieces.join(made.select("length", "task", "before"), ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "number").mapInArrow(
        place, PIECES + ", sequence_id long, offset long, ids array<int>")
