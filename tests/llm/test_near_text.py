"""Classes of near duplicates against full comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

from farelake.llm import near_text

WORDS = 4


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))} if words else set()


def expected(rows):
    """Per row: id, size of its set, and the smallest id reachable over ids and alike texts."""
    sets = [(i, shingles(t)) for i, t in rows]
    least = {i: i for i, _ in rows}
    links = [(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((i, len(s), least[i] if s else i) for i, s in sets)


def found(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = near_text.near_duplicate_documents(table, words=WORDS).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in out)


def test_classes_match_comparison_of_all_pairs(spark):
    draw, rows = random.Random(4), []
    for _ in range(12):
        text = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 60, 150]))]
        for _ in range(draw.randrange(1, 9)):
            changed = [f"x{draw.randrange(500)}" if draw.random() < draw.choice([0, 0, 0.01, 0.1]) else w for w in text]
            rows.append(" ".join(changed))
    rows += ["One word\tmore", "one  WORD more", "", None, " \n"] + ["a very common text that many documents hold"] * 300
    draw.shuffle(rows)
    rows = list(enumerate(rows, 7))
    assert found(spark, rows) == expected(rows)


def test_an_id_shared_by_several_texts_links_their_groups(spark):
    rows = [(1, "first text of five words"), (5, "first text of five words"), (5, "quite another text it is"), (4, "quite another text it is"),
            (5, "a third one that differs"), (9, "a third one that differs"), (8, "not linked with any other")]
    assert found(spark, rows) == sorted((i, 2, 8 if i == 8 else 1) for i, _ in rows)
