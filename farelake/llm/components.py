"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and
    loops do not matter. Returns ``node`` and ``component``.

    Each round, every node joins the neighbour (or itself) with the smallest
    random priority, and the edges are carried over to the joined nodes. The
    graph shrinks by a constant share a round, also for long chains, and a
    hub with many neighbours vanishes in one or two. No table of nodes or
    edges reaches the driver; it sees only whether edges remain.
    """
    live = staged(edges.where("a <> b").selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not live.isEmpty():
        seed = F.lit(len(steps))
        both = live.union(live.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, seed).alias("priority"), F.col(c).alias("id"))
        best = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
        step = staged(best.select("node", F.least("best", rank("node"))["id"].alias("parent")), "parents")
        steps.append(step)
        live = staged(live.join(step.toDF("a", "pa"), "a").join(step.toDF("b", "pb"), "b")
                      .where("pa <> pb").selectExpr("least(pa, pb) as a", "greatest(pa, pb) as b").distinct(), "edges")
    if not steps:
        return live.selectExpr("a as node", "b as component")

    def follow(so_far: DataFrame, step: DataFrame) -> DataFrame:
        return (so_far.join(step.toDF("parent", "next"), "parent", "left")
                .select("node", F.coalesce("next", "parent").alias("parent")))

    joined = reduce(follow, steps[1:], steps[0])
    names = joined.groupBy("parent").agg(F.min("node").alias("least"))
    return staged(joined.join(names, "parent").select("node", F.col("least").alias("component")), "components")
