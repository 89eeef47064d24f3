"""Training-data operators against brute force, on small rows with odd values. All texts, credentials and addresses are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farelake.llm import mixing, near_text, packing, personal, quality, repeats, secrets, sharding, vectors

WORDS = random.Random(3)
SCHEMA = "doc_id long, text string, source string, shard int, id string, `_row` int"


def sentence(n: int) -> str:
    return " ".join("".join(WORDS.choices("abcdefghijklmnop", k=5)) for _ in range(n))


BASE = sentence(60)
TEXTS = [BASE, BASE, None, "", "One two.", "One two.", sentence(40) + " " + BASE[:200] + " " + sentence(20), BASE.replace(BASE[:5], "other"), sentence(3000)]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "a" if i % 3 else None, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_match_brute_force(spark):
    seen, expected = {}, {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                covered[at:at + 50] = True
        expected[i] = (len(data), int(covered.sum()))
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"]) for r in repeats.repeated_passages(documents(spark)).collect()}
    assert found == expected and found[1][1] == found[1][0] > 0
    assert repeats.repeated_passages(documents(spark).limit(0)).count() == 0


def test_near_duplicate_documents(spark):
    rows = {r["doc_id"]: r for r in near_text.near_duplicate_documents(documents(spark), words=4).collect()}
    assert [rows[i]["component_id"] for i in range(len(TEXTS))] == [0, 0, 2, 3, 4, 4, 6, 0, 8]
    assert rows[2]["n_shingles"] == 0 and rows[4]["n_shingles"] == 1
    assert near_text.near_duplicate_documents(documents(spark).limit(0)).count() == 0


def test_chunks_may_begin_without_words(spark):
    for first in (None, ""):
        rows = documents(spark, [first, None, BASE, BASE, "one two", "one too"]).coalesce(1)
        found = {r["doc_id"]: r for r in near_text.near_duplicate_documents(rows, words=2).collect()}
        assert [found[i]["n_shingles"] for i in range(6)] == [0, 0, 59, 59, 1, 1]
        assert [found[i]["component_id"] for i in range(6)] == [0, 1, 2, 2, 4, 5]
    alone, led = (next(near_text.shingle_sets(pa.array(texts), 2))[1][-1] for texts in (["one two"], [None, "one two"]))
    assert alone.tolist() == led.tolist()


def vector_rows(spark):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(300, 16))
    rows[200:] = rows[:100] + draw.normal(size=(100, 16)) * 0.4
    rows[150:160] = rows[149]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    return rows, spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")


def test_near_duplicate_vectors_match_brute_force(spark):
    rows, table = vector_rows(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(304)] == [*links, 0, 0, 0, 0]
    assert found[155]["component_id"] <= 149 and found[301]["kept"]


def test_nearest_neighbours_reach_their_recall(spark):
    rows, table = vector_rows(spark)
    found = vectors.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, leaf_rows=30).toPandas()
    hits = []
    for query, group in found.groupby("query_id"):
        scores = (rows * rows[query]).sum(axis=1)
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:10]) & set(group["vec_id"])) / 10)
    assert len(hits) == 15 and np.mean(hits) >= 0.9


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark), path, 256).toPandas()
    ends = rows.sort_values(["sequence_id", "offset"])
    for _, sequence in ends.groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    total = sum(len(packing.tokenizer(path)(t or "")) // 4 + 1 for t in TEXTS)
    assert rows["length"].sum() == total and rows["sequence_id"].nunique() <= -(-total // 256) + 1
    for i, text in enumerate(TEXTS):
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert np.concatenate(own["ids"].tolist()).astype("<u4").tobytes() == packing.tokenizer(path)(text or "") + bytes(4)


def test_packing_never_shuffles_or_sorts_token_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark).repartition(3), path, 256)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort [" not in plan
    assert rows.select("sequence_id", "offset").distinct().count() == rows.count()


def test_repeats_are_ranked_in_groups_of_bounded_size(monkeypatch):
    """Every start of every text is open, as where all of them repeat in part."""
    monkeypatch.setattr(repeats, "POSITIONS", 1000)
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdefgh ", k=360)).encode() for _ in range(40)]
    spots = [[{"start": 0, "width": len(t) - repeats.LENGTH}] for t in texts]
    packed = next(repeats.packed(iter([pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array([t.decode() for t in texts])], names=["id", "text"])])))
    batch = pa.RecordBatch.from_arrays([*packed.columns, pa.array(spots, pa.list_(pa.struct({"start": pa.int64(), "width": pa.int64()})))],
                                       names=["id", "body", "size", "spots"])
    found = list(repeats.windows(iter([batch])))
    assert max(b.num_rows for b in found) < 1000 + max(map(len, texts))
    assert sum(b.num_rows for b in found) == sum(len(t) - repeats.LENGTH + 1 for t in texts)


def test_secrets_in_fixed_and_random_form(spark):
    key = "AKIA" + "Q7RT" * 4
    text = f"é password = 'abcdef123456ghi' then {key} and 0123456789abcdef0 token=short"
    found = secrets.find_secrets(documents(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"]:s["stop"]]) for s in found[0]["spans"]] == [
        ("assign", "password = 'abcdef123456ghi"), ("access", key), ("hex", "0123456789abcdef0")]
    assert found[1]["spans"] == [] == found[2]["spans"]


def test_lone_random_strings_are_found(spark):
    draw = random.Random(20)  # draws four strings that fit worse than most random ones do
    alphabets = {"hex": "0123456789ABCDEF", "base32": secrets.UPPER + "234567", "alnum_lower": secrets.DIGITS + secrets.LOWER, "base64": secrets.UPPER + secrets.LOWER + secrets.DIGITS + "+/"}
    tokens = ["".join(draw.choices(a, k=40)) for a in alphabets.values()]
    name = "compute_all_the_values_of_the_table_2"
    rows = secrets.find_secrets(documents(spark, [f"see {t} here" for t in [*tokens, name]])).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["spans"]] for r in rows] == [[(4, 44, "random")]] * 4 + [[]]


def test_limits_of_small_classes_are_fixed(spark):
    words = spark.createDataFrame([("hex", 5, 0.3)], "encoding string, class int, fit double")
    assert [r["limit"] for r in secrets.fit_limits(words).collect()] == [secrets.FIXED_LIMIT]


def test_shards_move_only_to_the_new_one(spark):
    rows = sharding.shard_documents(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), 8).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {8} and 400 < len(moved) < 720
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_mixing_keeps_documents_and_lifts_small_sources(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    found = mixing.mix_sources(rows).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()
    found = {r["source"]: r for r in found}
    assert (found["large"]["n"], found["small"]["ids"]) == (1800, 200) and found["small"]["n"] > 300


def test_personal_data_in_fixed_formats(spark):
    text = "é a.b@c.example 10.2.3.4 x 4111 1111 1111 1111 y +1 (555) 010-9999 z 999.1.1.1 v 4.0."
    row = personal.personal_data(documents(spark, [text, None])).orderBy("doc_id").first()
    assert [(s["kind"], text[s["start"]:s["stop"]]) for s in row["known"]] == [
        ("email", "a.b@c.example"), ("ip", "10.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_personal_data_beyond_fixed_formats(spark):
    """Card numbers come late in the table, and two side by side fit no fixed format."""
    draw = random.Random(6)

    def card() -> str:
        digits = "4" + "".join(draw.choices("0123456789", k=14))
        digits += next(d for d in "0123456789" if personal.luhn(digits + d))
        return " ".join(digits[i:i + 4] for i in range(0, 16, 4))

    first, second = card(), card()
    texts = [f"item {i} of the list" for i in range(1500)] + [f"card {card()} was used" for _ in range(100)] + [f"cards {first} {second} were used"]
    row = personal.personal_data(documents(spark, texts).coalesce(1)).where("doc_id = 1600").first()
    assert row["known"] == [] and [(s["kind"], texts[-1][s["start"]:s["stop"]]) for s in row["added"]] == [("card", first), ("card", second)]


def test_quality_tells_held_out_texts_apart(spark):
    texts = [sentence(50) if i % 2 else sentence(50).upper().replace(" ", "!! ") for i in range(80)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, labels).collect()}
    assert len(scores) == 82 and all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(60, 80))
