"""Turn documents into fill-in-the-middle examples, cut at character boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import text_bytes

BLOCK = 1 << 16
ARRAY_LIMIT = 4096
# Marks in front of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


class Run:
    """Positions in unbroken runs: their first positions and the number of positions before each."""

    def __init__(self, starts: np.ndarray, before: np.ndarray):
        self.starts, self.before = starts, before

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.starts[run] + k - self.before[run]

    def rank(self, at: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, at, "right") - 1
        inside = self.before[run] + np.minimum(at - self.starts[run], np.diff(self.before)[run])
        return np.where(run < 0, 0, inside)


class Array:
    """Few positions, listed."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype(np.uint16)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.positions[k].astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.positions, at)


class Bitmap:
    """Many scattered positions: one bit each, and the number of positions before each byte."""

    def __init__(self, mask: np.ndarray):
        self.bytes = np.packbits(mask)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)])

    def select(self, k: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, k, "right") - 1
        bits = np.unpackbits(self.bytes[byte]).reshape(-1, 8)
        wanted = np.cumsum(bits, axis=1) == (k - self.before[byte] + 1)[:, None]
        return byte * 8 + np.argmax(wanted, axis=1)

    def rank(self, at: np.ndarray) -> np.ndarray:
        byte = np.minimum(at >> 3, len(self.bytes) - 1)
        high = (0xFF00 >> (at - byte * 8)) & 0xFF
        return self.before[byte] + np.bitwise_count(self.bytes[byte] & high)


def container(mask: np.ndarray) -> Run | Array | Bitmap:
    """The smallest form for the positions set in one block."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    count = int(np.count_nonzero(mask))
    if 2 * len(edges) <= min(2 * count, BLOCK // 8):  # two 16-bit numbers a run
        return Run(edges[::2], np.concatenate([[0], np.cumsum(edges[1::2] - edges[::2])]))
    return Array(np.flatnonzero(mask)) if count <= ARRAY_LIMIT else Bitmap(mask)


class BoundarySet:
    """The positions at which texts may be cut, in one container for each 65,536 bytes.

    ``before`` holds the number of boundaries before each container, so both
    ``select`` (the k-th boundary) and ``rank`` (boundaries before a position)
    look at a single container.
    """

    def __init__(self, data: np.ndarray):
        """All characters of UTF-8 bytes begin a boundary, and so does their end."""
        self.blocks = []
        counts = [0]
        for at in range(0, len(data) + 1, BLOCK):
            mask = (data[at:at + BLOCK] & 0xC0) != 0x80
            if at + BLOCK > len(data):
                mask = np.append(mask, True)
            self.blocks.append(container(mask))
            counts.append(int(np.count_nonzero(mask)))
        self.before = np.cumsum(counts)

    def _by_block(self, block: np.ndarray, local: np.ndarray, method: str) -> np.ndarray:
        out = np.zeros(len(local), np.int64)
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order])) + 1
        for part in np.split(order, cuts):
            if len(part):
                out[part] = getattr(self.blocks[block[part[0]]], method)(local[part])
        return out

    def select(self, k: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, k, "right") - 1
        return block * BLOCK + self._by_block(block, k - self.before[block], "select")

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at // BLOCK
        return self.before[block] + self._by_block(block, at % BLOCK, "rank")


def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text at its two drawn places and put the parts in the order of its form."""
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in MARKS)
    for batch in batches:
        forms, draws = batch.column("form"), [batch.column(c).to_numpy() for c in ("draw1", "draw2")]
        for row, end, data, offsets in text_bytes(batch.column("text")):
            boundaries, size = BoundarySet(data), end - row
            first = boundaries.rank(offsets)
            units = np.diff(first)
            cuts = np.sort([d[row:end] % (units + 1) for d in draws], axis=0)
            one, two = (boundaries.select(first[:-1] + c) for c in cuts)
            form, raw, out = forms.slice(row, size), data.tobytes(), []
            for kind, start, a, b, stop in zip(form.to_pylist(), *(x.tolist() for x in (offsets[:-1], one, two, offsets[1:])), strict=True):
                if kind == "plain":
                    out.append(raw[start:stop])
                elif kind == "psm":
                    out.append(b"".join((prefix_mark, raw[start:a], suffix_mark, raw[b:stop], middle_mark, raw[a:b])))
                else:
                    out.append(b"".join((suffix_mark, raw[b:stop], prefix_mark, raw[start:a], middle_mark, raw[a:b])))
            plain = np.array([x == "plain" for x in form.to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, size), pa.array(units), form, pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain),
                 pa.array(out, pa.binary()).view(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def infill_examples(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rearrange documents so that a model learns to fill in their middle.

    Two places drawn from the id cut a text into prefix, middle and suffix.
    ``psm`` puts prefix and suffix before the middle, ``spm`` suffix and prefix;
    ``plain`` leaves ``plain_percent`` of all texts as they are, as well as empty
    ones and those that hold one of the marks already.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``. A null text is empty, and a
    null id draws like an empty one. Rows with one id draw alike. Other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")
    marked = F.contains(text, F.lit(MARKS[0])) | F.contains(text, F.lit(MARKS[1])) | F.contains(text, F.lit(MARKS[2]))
    form = (F.when((text == "") | marked | (draw(3) % 100 >= 100 - plain_percent), "plain")
            .when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), form.alias("form"), draw(1).alias("draw1"), draw(2).alias("draw2"))
    return rows.mapInArrow(rearranged, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an example. Marks are found safely, as only plain texts may hold them."""
    parts = F.split(output, "|".join(MARKS), -1)
    one, two, three = (F.get(parts, k) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, three, two)).when(form == "spm", F.concat(two, three, one)).otherwise(output)
