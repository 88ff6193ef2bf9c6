"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize, release_shuffles


LINKS_PER_TASK = 250_000
LEAST_TASKS = 8


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Every directed edge (u, v) with `low`, the smallest of u and its neighbours."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return edges.join(low, "u")


def _state(edges: DataFrame) -> tuple:
    """Number of links and a sum over all of them, which tells whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str, max_rounds: int = 60) -> DataFrame:
    """Return (node, component) for every node that has a link to another one.

    `component` is the smallest node that can be reached. Each round rewires
    every node to the smallest neighbour it knows, first for larger and then
    for smaller neighbours, so long chains shrink quickly; the rounds end when
    the links stop changing. Links stay distributed and each round starts from
    a checkpoint. Steps run in as many tasks as the number of links calls for, since each
    shuffle keeps files per task and there are many rounds. Self links and nulls are ignored; no links give no rows.
    """
    pair = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = materialize(pair.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    release_shuffles(links.sparkSession)  # finding the links may have filled much of the disks
    before = _state(edges)
    for _ in range(max_rounds):
        tasks = max(LEAST_TASKS, -(-before[0] // LINKS_PER_TASK))
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest_neighbour(both).coalesce(tasks).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = larger.distinct().coalesce(tasks)
        smaller = _lowest_neighbour(down).coalesce(tasks)
        edges = materialize(smaller.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                            .unionByName(smaller.select("u", F.col("low").alias("v"))).distinct().coalesce(tasks))
        now = _state(edges)
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
