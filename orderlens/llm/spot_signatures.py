"""Fingerprint texts by spot signatures.

Common words are spread over all prose, but rare in menus, tables and other
trimmings. Each is an anchor, as is the start of the text. The next two content
words, other anchors left out, form a chain, and the hash of a chain is a signature. An edit
changes only the signatures next to it.

Other languages, tables and code have few of these words or none. In a long stretch
without any, each word whose hash is the lowest among its neighbours starts a chain too,
about every third, so that signatures cover all of any text.

Sets are compared by Jaccard likeness. Their lengths alone bound it: only sets in the same
length partition or in neighbouring ones are ever compared when near copies are searched.
Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize

# Common function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from in is it of on or that the this to was were with "
    "auf aus das dem den der des die ein eine im ist mit nicht sich sie und von zu "
    "au aux ce dans de du elle en est et il la le les ne ou par pas pour que qui sur un une "
    "al como con del el es las los no para por se su una y"
).split()

CHAIN = 2
STRETCH = 32   # characters without an anchor, from which words are chosen by hash


def _low_chains(stretch: Column) -> Column:
    """Chains from the words of a stretch whose hash no neighbour undercuts."""
    words = F.transform(F.split(F.trim(stretch), " "), lambda w: F.struct(w.alias("word"), F.hash(w).alias("hash")))

    def chosen(words: Column) -> Column:
        low = lambda w, i: ((w["hash"] <= F.coalesce(F.get(words, i - 1)["hash"], w["hash"]))
                            & (w["hash"] <= F.coalesce(F.get(words, i + 1)["hash"], w["hash"])))
        return F.filter(F.transform(words, lambda w, i: F.when(
            low(w, i), F.concat_ws(" ", w["word"], F.get(words, i + 1)["word"]))), lambda c: c.isNotNull())

    return F.transform(F.array(words), chosen)[0]


def signatures(text: Column) -> Column:
    """Sorted distinct signatures of a text, as integers.

    Letter case and everything but letters and digits are ignored. A text with neither has
    one signature, of all its characters; a null or empty text has none.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    spots = F.split(words, f" (?:{'|'.join(sorted(set(ANCHORS)))})(?= )", -1)

    def chains(spots: Column) -> Column:
        after = lambda i: F.coalesce(F.get(spots, i), F.lit(""))
        near = F.transform(spots, lambda words, i: F.substring_index(
            F.trim(F.concat(words, after(i + 1), after(i + 2))), " ", CHAIN))
        return F.concat(near, F.flatten(F.transform(F.filter(spots, lambda s: F.length(s) > STRETCH), _low_chains)))

    found = F.transform(F.array(spots), lambda s: F.array_sort(F.array_distinct(F.transform(
        F.filter(chains(s), lambda c: c != ""), lambda c: F.hash(c)))))[0]
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.array(found), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(text))))[0])


def fingerprint(signatures: Column) -> Column:
    """Signatures as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s.bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets. Two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        F.transform(F.array(shared), lambda s: s / (F.size(a) + F.size(b) - s))[0])


def length_partition(size: Column, least: float) -> Column:
    """Sets that are `least` alike or more lie in the same or in neighbouring partitions."""
    return F.floor(F.log(size.cast("double")) / -math.log(least) + 1e-9).cast("int")


def similar_documents(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Find documents whose signature sets are `least` alike or more, for `docs` with doc_id and text.

    Returns members (doc_id, class_id) and pairs (first, second, likeness) of class ids. Documents with equal
    sets are one class, named by its smallest doc_id, so that copies are never paired one by one. Texts
    without signatures and rows without doc_id are in no class; repeated rows are members once.

    Sets meet on a few of their signatures, within the same length partition and the next one. Two sets that
    are alike share one of the first `(1 - least) * size + 1` of each in a common order, rare signatures first.
    """
    sets = docs.where(F.col("doc_id").isNotNull()).select("doc_id", signatures(F.col("text")).alias("set")).where(
        F.size("set") > 0).distinct()
    keyed = sets.withColumn("class", F.sha2(fingerprint(F.col("set")), 256))
    classes = materialize(keyed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.first("set").alias("set")))
    members = keyed.select("doc_id", "class").join(classes.select("class", "class_id"), "class").select("doc_id", "class_id")

    spots = classes.select("class_id", F.size("set").alias("size"), F.explode("set").alias("signature"))
    often = spots.groupBy("signature").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # A signature that no other set has can't be shared: it only counts towards the size.
    known = spots.join(often, "signature").groupBy("class_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("often", "signature"))).alias("order"))
    spare = F.floor((1 - least) * F.col("size") + 1e-9) - (F.col("size") - F.size("order"))
    keys = known.select("class_id", "size", length_partition(F.col("size"), least).alias("part"),
                        F.explode(F.slice("order", 1, F.greatest(spare + 1, F.lit(0)).cast("int"))).alias("key")).select(
                            "class_id", "size", "part", "key.signature")
    other = keys.select(F.col("class_id").alias("second"), F.col("size").alias("second_size"), "signature",
                        F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    # The shorter set comes first, and lengths alone rule out what they can.
    met = keys.withColumnRenamed("class_id", "first").join(other, ["signature", "part"]).where(
        (F.struct("size", "first") < F.struct("second_size", "second")) & (F.col("size") >= least * F.col("second_size"))
    ).select("first", "second").distinct()
    a = classes.select(F.col("class_id").alias("first"), F.col("set").alias("first_set"))
    b = classes.select(F.col("class_id").alias("second"), F.col("set").alias("second_set"))
    pairs = met.join(a, "first").join(b, "second").select(
        "first", "second", likeness(F.col("first_set"), F.col("second_set")).alias("likeness")).where(
            F.col("likeness") >= least)
    return members, pairs
