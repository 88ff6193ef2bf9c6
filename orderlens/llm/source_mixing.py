"""Mix documents of many sources to target weights by systematic sampling.

Sources share the words of all documents by weight; none may be repeated more
than `most_copies` times. Within a source every document expects the same
number of copies. Its documents are laid out by size, their expected copies are
summed up, one random offset is added, and a document is emitted once per whole
number that its own share crosses. Neighbours in the order have like sizes, so
the words taken stay close to the target, whatever the offset.

Everything is built-in column functions. A source may hold most of all rows:
positions are counted per size and hash part first, and only those counts are
ordered within a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
PARTS = 64


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = 3) -> DataFrame:
    """Return (source, source_size, target) from rows of (source, size).

    Sources in order of code points, nulls last, take the `weights` in turn and
    share the sum of all sizes. A target stops at `most_copies` times the size
    of its source; what is over goes to the others by weight. That has one
    solution, a level `l` with target = min(cap, l * weight), found by filling
    sources in the order of cap / weight. Works on one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    shares = totals.select("source", "source_size", F.array(*map(F.lit, map(float, weights)))[turn].alias("weight"),
                           (F.col("source_size") * most_copies).cast("double").alias("cap"))
    upto = Window.orderBy(F.col("cap") / F.col("weight"), "weight").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    filled = shares.select("*", F.sum("cap").over(upto).alias("caps"),
                           (F.sum("weight").over(whole) - F.sum("weight").over(upto)).alias("open"),
                           F.sum("source_size").over(whole).cast("double").alias("all"))
    full = filled.select("*", (F.col("caps") + F.col("cap") / F.col("weight") * F.col("open")
                               <= F.col("all")).alias("full"))
    level = ((F.col("all") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(whole), F.lit(0.0)))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole))
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("cap")).otherwise(
                           F.least("cap", level * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = 3,
                seed: int = 7, carry: Sequence[str] = ("*",)) -> DataFrame:
    """Return one row per row of `docs`: `row` (its `carry` columns, all by default), size, source_size, target, copies.

    `docs` needs doc_id, text and source. `size` counts words; a null text has
    none. `copies` is how often the mix takes the document: at most
    `most_copies`, often 0 where a source is cut down. Nulls in `source` are a
    source of their own, documents without words are taken like others, repeated rows count
    each, and an empty table gives an empty result. The same input and seed
    give the same copies.
    """
    row = docs.select(F.struct(*carry).alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("source"),
                      F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                      F.xxhash64("text").alias("content"))
    row = row.withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)))
    # A name that is never null: joined and ranked by equal columns, the texts are shuffled once for both.
    row = row.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    place = ["name", "size", "part"]
    counts = row.groupBy("source", *place).agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(counts.select("source", (F.col("size") * F.col("n")).alias("size")), weights, most_copies)
    before = Window.partitionBy("source").orderBy(F.col("size").desc(), "part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select("source", *place, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    levels = targets.select(F.col("source").alias("of"), "source_size", "target")
    layout = (starts.join(levels, F.col("source").eqNullSafe(F.col("of")))
              .select(*place, "start", "source_size", "target"))
    placed = row.join(layout, place)
    rank = F.col("start") + F.row_number().over(Window.partitionBy(*place).orderBy("id", "content"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    ranked = placed.select("row", "size", "source_size", "target", rank.alias("rank"), rate.alias("rate"),
                           offset.alias("offset"))
    copies = F.floor(F.expr("offset + rate * rank")) - F.floor(F.expr("offset + rate * (rank - 1)"))
    return ranked.select("row", "size", "source_size", "target",
                         F.least(copies, F.lit(most_copies)).cast("int").alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it was taken."""
    return (mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("row.*"))
