"""Mix sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import number_rows, staged

GRID, ROUNDS = 32, 4


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def temperature(sources: DataFrame, entropy_share: float, most_repeats: float) -> float:
    """Exponent for the token shares of ``sources`` (column ``tokens``, each above 0).

    Weights are shares to this power, normalised: 1 keeps the corpus as it is,
    0 makes all sources equal. The largest exponent is sought at which the
    weights' entropy reaches ``entropy_share`` of the way from the corpus' own
    to the greatest possible, unless a source would then be repeated more than
    ``most_repeats`` times as often as the least repeated; that limit wins.
    Both measures fall as the exponent grows, so the interval that holds the
    answer is cut in ``GRID`` parts, ``ROUNDS`` times. Sources stay in Spark.
    """
    total = sources.agg(F.sum("tokens"), F.count("*"), F.max("tokens"), F.min("tokens")).first()
    if not total[0] or total[1] == 1 or total[2] == total[3]:
        return 1.0
    share = F.col("tokens") / F.lit(float(total[0]))

    def measures(exponents: list[float]) -> list[tuple[float, float]]:
        """Entropy, and greatest over smallest number of repeats, at each exponent."""
        power = lambda x: F.pow(share, F.lit(x))
        row = sources.agg(*(f for x in exponents for f in (
            F.sum(power(x)), F.sum(power(x) * F.lit(x) * F.log(share)), F.max(F.pow(share, F.lit(x - 1))), F.min(F.pow(share, F.lit(x - 1)))))).first()
        return [(math.log(row[i]) - row[i + 1] / row[i], row[i + 2] / row[i + 3]) for i in range(0, 4 * len(exponents), 4)]

    (own, _), (most, _) = measures([1.0, 0.0])
    target, low, high = own + entropy_share * (most - own), 0.0, 1.0

    def search(low: float, high: float, above) -> tuple[float, float]:
        for _ in range(ROUNDS):
            grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
            last = max((k for k, m in enumerate(measures(grid)) if above(m)), default=0)
            low, high = grid[last], grid[min(last + 1, GRID)]
        return low, high

    by_entropy = search(low, high, lambda m: m[0] >= target)[0]
    by_repeats = search(low, high, lambda m: m[1] > most_repeats)[1] if most_repeats < float("inf") else 0.0
    return max(by_entropy, by_repeats)


def mix_sources(docs: DataFrame, entropy_share: float = 0.5, most_repeats: float = 4.0, blocks: int = 64, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", carried: tuple = ()) -> DataFrame:
    """Copies of each document, and their place, that give sources their weights.

    A source's budget is its weight of the smallest total at which no source
    loses a document. Spending it takes whole passes over the source, then a
    part of one. A source is split in ``blocks`` by hash; each pass orders
    them by another permutation, and the last takes blocks from the front,
    the cut one in part, until the budget is spent. Returns the id, source,
    ``tokens``, ``epoch`` (from 0) and ``position`` in 0..1; sorting by
    position gives the training order, with each source spread evenly. Every
    document comes at least once. A null source is a source of its own; texts
    without words have no tokens and come once. The columns ``carried`` of each
    document come along with every copy, and others are ignored. With these, words are
    counted a second time instead of joining copies and documents.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.concat(F.lit("s:"), source_column), F.lit("null")).alias("_source"),
                       word_count(text).alias("tokens"), F.crc32(text.cast("binary")).alias("_text"), *carried)
    if not carried:
        rows = staged(rows, "mixing")
    block = F.pmod(F.xxhash64("_id", "_text", F.lit(seed)), F.lit(blocks)).cast("int")
    rows = rows.withColumn("_block", block)
    sizes = staged(rows.groupBy("_source", "_block").agg(F.sum("tokens").alias("block_tokens")), "mixing-blocks")
    sources = sizes.groupBy("_source").agg(F.sum("block_tokens").alias("tokens")).where("tokens > 0")
    power = temperature(sources, entropy_share, most_repeats)
    # Repeats are weight over share, scaled so that the least repeated source comes once.
    raw = F.pow(F.col("tokens").cast("double"), F.lit(power - 1.0))
    least = sources.agg(F.min(raw)).first()[0] or 1.0
    budget = sources.select(F.col("_source"), F.greatest(raw / F.lit(least), F.lit(1.0)).alias("repeats"), F.col("tokens").alias("source_tokens"))
    # The last pass: blocks in the order of its own permutation, until the rest of the budget is spent.
    passes = F.floor("repeats").cast("int")
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block", passes, F.lit(seed)), "_block")
    before = F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = (F.col("repeats") - passes) * F.col("source_tokens") - before
    plan = staged(sizes.join(budget, "_source").select(
        "_source", "_block", passes.alias("passes"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(rest, "block_tokens"))).alias("taken")), "mixing-plan")
    draw = (F.shiftrightunsigned(F.xxhash64("_id", "_text", F.lit(seed + 1)), 11)) / F.lit(float(1 << 53))
    epochs = F.coalesce("passes", F.lit(1)) + F.when((F.col("tokens") > 0) & (draw < F.coalesce("taken", F.lit(0.0))), 1).otherwise(0)
    place = (F.shiftrightunsigned(F.xxhash64("_source", "_block", "epoch", F.lit(seed)), 11) / F.lit(float(1 << 53)) +
             F.shiftrightunsigned(F.xxhash64("_id", "_text", "epoch"), 11) / F.lit(float(1 << 53)) / blocks)
    mixed = (rows.join(plan, ["_source", "_block"], "left")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.when(F.col("tokens") > 0, epochs).otherwise(1) - 1))))
    return mixed.select(F.col("_id").alias(id_column), F.when(F.col("_source") != "null", F.substring("_source", 3, 1 << 30)).alias(source_column),
                        "tokens", "epoch", (F.pmod(place, F.lit(1.0))).alias("position"), *carried)
