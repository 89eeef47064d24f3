"""Near-duplicate documents by MinHash signatures and full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import forest, grouped, mixed, staged, text_bytes
from farelake.llm.components import connected_components

COORDINATES = 24
# Of 24 coordinates, texts with a similarity of 0.8 agree in 19 on average and
# in fewer than 10 once in 100,000 pairs.
MATCHES = 10
BLOCK_ROWS = 16384
BLOCK_BYTES = 16 << 20
# Copies of one text are dealt to this many parts, so that none of the joins holds them all in one task.
COPY_PARTS = 64

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1]
BASE = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
FACTORS = np.random.default_rng(12).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle fingerprints of each text, in chunks with their first row.

    A-Z count as lower case; words are what white space (ASCII) separates. A
    text with fewer words than a shingle is one shingle; one without is none.
    """
    up, down = powers(BASE, 1), powers(INVERSE, 1)
    for row, end, data, offsets in text_bytes(column):
        if len(data) >= len(up):
            up, down = powers(BASE, len(data) + 1), powers(INVERSE, len(data) + 1)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~SPACE[data]
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        cuts = offsets[1:-1][offsets[1:-1] < len(data)]
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        if not len(starts):
            yield row, [np.zeros(0, np.uint64)] * (end - row)
            continue
        # A word ends at white space, or where the next text begins.
        last = ~inside[1:] & inside[:-1]
        before = cuts[cuts > 0] - 1
        last[before] = inside[before]
        ends = np.flatnonzero(last) + 1
        # Fingerprints of words: differences of running sums, brought to the same power.
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * up[:len(data)], out=sums[1:])
        word = mixed((sums[ends] - sums[starts]) * down[starts], (ends - starts).astype(np.uint64))
        bounds = np.searchsorted(starts, offsets)
        run = word
        for k in range(1, words):
            run = mixed(run[:-1], word[k:]) if len(word) > k else run[:0]
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= words:
                sets.append(np.unique(run[a:b - words + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                for x in word[a:b]:
                    whole = mixed(np.array([whole]), np.array([x]))[0]
                sets.append(np.array([whole]))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield row, sets


def signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per text: the set's size, a fingerprint of the set, and the postings of its signature."""
    for batch in batches:
        for row, sets in shingle_sets(batch.column(1), words):
            sizes = np.array([len(s) for s in sets])
            flat, filled = np.concatenate(sets), np.flatnonzero(sizes)
            posts, prints = np.zeros((len(sets), COORDINATES), np.uint64), np.zeros((len(sets), 2), np.uint64)
            if len(filled):
                at = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                for k, factor in enumerate(FACTORS):
                    least = np.minimum.reduceat(flat * factor, at)
                    posts[filled, k] = mixed(least, np.full(len(least), k + 1, np.uint64))
                for k, factor in enumerate(FACTORS[:2]):
                    prints[filled, k] = np.add.reduceat(mixed(flat, np.full(len(flat), factor)), at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array(sizes, pa.int64()), pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, posts.size + 1, COORDINATES, dtype=np.int32), pa.array(posts.reshape(-1).view(np.int64)))],
                names=["id", "shingles", "print", "print2", "posts"])


def in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Deal each group of ``key`` to ``blocks`` blocks; every pair of blocks meets under one (key, i, j)."""
    return (rows.withColumn("_own", F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int"))
            .withColumn("_with", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
            .withColumn("i", F.least("_own", "_with")).withColumn("j", F.greatest("_own", "_with"))
            .drop("_own", "_with", blocks).repartition(key, "i", "j").sortWithinPartitions(key, "i", "j"))


def edges_out(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*edges, strict=True) if edges else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning edges between the texts of a posting list whose signatures agree in ``MATCHES`` coordinates."""
    edges: list[tuple[int, int]] = []
    for group in grouped(batches, ["post", "i", "j"]):
        if group.num_rows > 1:
            ids = group.column("id").to_numpy()
            posts = group.column("posts").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            near = lambda x, others, posts=posts: (posts[others] == posts[x]).sum(axis=1) >= MATCHES
            edges += [(ids[a], ids[b]) for a, b in forest(len(ids), near)]
        if len(edges) > 50_000:
            yield edges_out(edges)
            edges = []
    yield edges_out(edges)


def confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning edges between the texts of a candidate class that are alike by their full sets."""
    for group in grouped(batches, ["class", "i", "j"]):
        if group.num_rows < 2:
            continue
        ids = group.column("id").to_numpy()
        sets = [s for _, part in shingle_sets(group.column("text").combine_chunks(), words) for s in part]
        sizes = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts, marks = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(flat.max(initial=0) + 1, bool)

        def near(x: int, others: np.ndarray) -> np.ndarray:
            # Only texts of a similar size can be alike.
            fit = (100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])) & (sizes[others] > 0)
            hit, some = np.zeros(len(others), bool), others[fit]
            if len(some):
                own = flat[starts[x]:starts[x + 1]]
                marks[own] = True
                at = np.concatenate([[0], np.cumsum(sizes[some])])
                where = np.arange(at[-1]) + np.repeat(starts[some] - at[:-1], sizes[some])
                both = np.add.reduceat(marks[flat[where]].astype(np.int64), at[:-1])
                marks[own] = False
                hit[fit] = 100 * both >= percent * (sizes[some] + sizes[x] - both)
            return hit

        yield edges_out([(ids[a], ids[b]) for a, b in forest(len(ids), near)])


def near_duplicate_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Classes of documents linked by a shingle similarity of ``percent`` or more.

    Of texts with equal shingle sets, the one with the smallest id stands for
    all until the end. It is posted under the coordinates of its MinHash
    signature; coordinates that no other text shares are skipped, and texts
    with fewer than ``MATCHES`` left are done. The rest go to the posting lists
    of their rarest coordinates, just enough of them that two texts with that
    many collisions meet. Texts that collide often enough form candidate
    classes, and full shingle sets decide within those. Long lists and large
    classes are split into blocks that meet in pairs, so no task holds a whole one.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable) and ``kept`` (whether it is its own). Texts without words,
    null ones and rows without an id are linked with nothing and kept.
    Repeated ids count as one document. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, shingles long, print long, print2 long, posts array<long>"
    signed = staged(source.mapInArrow(lambda b: signatures(b, words), schema), "signatures")
    part = F.when(F.col("id").isNotNull() & (F.col("shingles") > 0), F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)))
    signed, text = signed.withColumn("part", part), ["print", "print2", "shingles"]
    parts = signed.where(F.col("part").isNotNull()).groupBy(*text, "part").agg(F.min("id").alias("least"))
    copies = staged(parts.join(parts.groupBy(*text).agg(F.min("least").alias("first")), text).select(*text, "part", "first"), "copies")
    firsts = staged(signed.join(copies, [*text, "part"]).select("id", "first", F.when(F.col("id") == F.col("first"), F.col("posts")).alias("posts")), "signatures")
    single = firsts.where("id = first").select("id", "posts")

    posts = single.select("id", F.explode("posts").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    counted = posts.join(shared, "post").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "post"))).alias("lists"))
    open_ = staged(counted.where(F.size("lists") >= MATCHES).join(single, "id")
                   .select("id", "posts", F.explode(F.slice("lists", F.lit(1), F.size("lists") - MATCHES + 1)).alias("list"))
                   .select("id", "posts", "list.post", F.ceil(F.col("list.n") / BLOCK_ROWS).cast("int").alias("blocks")), "postings")
    candidates = in_blocks(open_, "post", "blocks").mapInArrow(colliding, "a long, b long")
    classes = connected_components(candidates)

    members = classes.select(F.col("node").alias("id"), F.col("component").alias("class"))
    texts = staged(source.join(members, "id"), "candidates")
    sizes = texts.groupBy("class").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))
    alike = in_blocks(texts.join(sizes, "class"), "class", "blocks").mapInArrow(lambda b: confirmed(b, words, percent), "a long, b long")
    # An id that several texts share links their groups.
    shared_ids = firsts.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("last")).where("a <> last").select("id", "a")
    linked = connected_components(alike.union(firsts.join(staged(shared_ids, "shared-ids"), "id").select("a", F.col("first").alias("b"))))
    named = (copies.join(linked, copies["first"] == linked["node"], "left")
             .select(*text, "part", F.coalesce("component", "first").alias("component")))
    return (signed.select("id", *text, "part").join(named, [*text, "part"], "left")
            .select(F.col("id").alias("doc_id"), F.col("shingles").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
