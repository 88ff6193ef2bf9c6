"""Link near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions. On each, the values are
sorted and a window is centred on every query; a pair collides when one lies in
the window of the other. Close vectors collide on most directions, others on
few. Pairs with enough collisions are verified with their exact cosine.

Window and count are calibrated for a pair at the very threshold: a Gaussian
projection moves it apart by a normal distance of known width, so the number of
collisions is binomial, and the count is the highest that keeps `RECALL` of such pairs.

Equal vectors are one node from the start. Values on the first direction deal
vectors into cells as wide as its window, and cells into blocks of bounded size. Blocks
of the same and the next cell are compared in separate tasks, which return counts
per vector and a spanning forest, not pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.components import connected_components

DIRECTIONS = 32
WINDOW = 1.645         # half width in standard deviations of a pair at the threshold: 90 % collide
FIRST_WINDOW = 2.81    # 99.5 % of such pairs lie within one cell of each other
RECALL = 0.99
BLOCK = 2048


def least_collisions(directions: int = DIRECTIONS, recall: float = RECALL, window: float = WINDOW) -> int:
    """The highest count that at least `recall` of the pairs at the threshold reach."""
    chance = math.erf(window / math.sqrt(2))
    total = 0.0
    for count in range(directions, -1, -1):
        total += math.comb(directions, count) * chance ** count * (1 - chance) ** (directions - count)
        if total >= recall:
            return count
    return 0


def directions_for(size: int, count: int = DIRECTIONS + 1) -> np.ndarray:
    """Seeded Gaussian directions; the first one deals vectors into cells."""
    return np.random.default_rng(size).standard_normal((size, count))


def colliding_pairs(left: np.ndarray, right: np.ndarray, half: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two projected blocks that meet in the windows of at least `least` directions."""
    hits = np.zeros((len(left), len(right)), np.uint8)
    for line in range(left.shape[1]):
        order = np.argsort(right[:, line])
        values = right[order, line]
        low = np.searchsorted(values, left[:, line] - half, "left")
        high = np.searchsorted(values, left[:, line] + half, "right")
        for row in range(len(left)):
            hits[row, order[low[row]:high[row]]] += 1
    return np.nonzero(hits >= least)


def _spanning(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the lowest one that the links connect it with."""
    low = np.arange(count)
    while True:
        now = low.copy()
        np.minimum.at(now, a, low[b])
        np.minimum.at(now, b, low[a])
        now = now[now]
        if (now == low).all():
            return low
        low = now


def _compare(threshold: float):
    half = WINDOW * math.sqrt(2 - 2 * threshold)
    least = least_collisions()

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = key[-2:]
        rows = rows.sort_values("node")
        parts = [rows[rows["block"] == b] for b in dict.fromkeys((first, second))]
        units = []
        for part in parts:
            vectors = np.array(part["embedding"].tolist(), np.float64)
            scale = np.abs(vectors).max(axis=1, keepdims=True)
            vectors = vectors / scale
            units.append(vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)))
        lines = directions_for(units[0].shape[1])[:, 1:]
        a, b = colliding_pairs(units[0] @ lines, units[-1] @ lines, half, least)
        if len(parts) == 1:
            a, b = a[a < b], b[a < b]
        near = np.einsum("ij,ij->i", units[0][a], units[-1][b]) >= threshold
        a, b = a[near], b[near] + (len(parts[0]) if len(parts) > 1 else 0)
        nodes = np.concatenate([p["node"].to_numpy() for p in parts])
        copies = np.concatenate([p["copies"].to_numpy() for p in parts])
        links = (np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))).astype(np.int64)
        low = _spanning(len(nodes), a, b)
        kept = links > 0
        return pd.DataFrame({"node": nodes[kept], "links": links[kept], "low": nodes[low[kept]]})
    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding, label).

    Vectors with equal labels link when their cosine is at least `threshold`.
    `n_links` counts the other vectors linked directly, `component_id` is the
    smallest vec_id that links reach. A vector links with nothing when its label
    or it is null, it is empty or zero, or one component is null or not finite.
    Vectors of different lengths don't link. Links below the threshold are
    never made; `RECALL` says how many above it are found at least.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    sound = F.expr("""label IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
        AND exists(embedding, x -> x <> 0)""")
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    nodes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))

    width = FIRST_WINDOW * math.sqrt(2 - 2 * threshold)

    def cell(embedding: pd.Series) -> pd.Series:
        found = []
        for v in embedding:
            unit = np.asarray(v, np.float64)
            unit = unit / np.abs(unit).max()
            found.append(math.floor(unit @ directions_for(len(unit), 1)[:, 0] / np.sqrt(unit @ unit) / width))
        return pd.Series(found, dtype="int32")

    placed = materialize(nodes.select("*", F.size("embedding").alias("length"),
                                      F.pandas_udf(cell, "int")("embedding").alias("cell")))
    place = ["label", "length", "cell"]
    counts = placed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    after = counts.select("label", "length", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("blocks_after"))
    before = counts.select("label", "length", (F.col("cell") + 1).alias("cell"), F.col("blocks").alias("blocks_before"))
    around = counts.join(after, place, "left").join(before, place, "left").na.fill(0)
    name = "named_struct('cell', {}, 'part', {})".format
    dealt = placed.join(around, place).withColumn("part", F.expr("cast(pmod(xxhash64(node), blocks) AS int)")).select(
        "label", "length", "node", "copies", "embedding", F.expr(name("cell", "part")).alias("block"),
        F.explode(F.expr(f"""concat(
            transform(sequence(0, blocks - 1), p -> {name('cell', 'p')}),
            transform(filter(sequence(0, blocks_after), p -> p < blocks_after), p -> {name('cell + 1', 'p')}),
            transform(filter(sequence(0, blocks_before), p -> p < blocks_before), p -> {name('cell - 1', 'p')}))""")
                  ).alias("other"))
    text = lambda c: F.format_string("%d/%d", F.col(f"{c}.cell"), F.col(f"{c}.part"))
    pairs = dealt.select("label", "length", "node", "copies", "embedding", text("block").alias("block"),
                         text("other").alias("other"))
    pairs = pairs.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    found = materialize(pairs.groupBy("label", "length", "first", "second").applyInPandas(
        _compare(threshold), "node long, links long, low long"))

    joined = connected_components(found, "node", "low")
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node", "left")
    known = nodes.join(linked, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
