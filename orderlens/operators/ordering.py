"""Global orderings at scale: running totals and ranks without a
single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here the rows are first cut into ordered buckets by approximate quantiles of
the leading sort column (computed inside the same plan), each bucket's totals
are summed (one row per bucket), the bucket offsets are a tiny prefix sum, and
the running total inside each bucket is a window partitioned by bucket.
Results are exact; only the bucket sizes are approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def side_table(df: DataFrame, many_groups: bool) -> DataFrame:
    """A table of rows per group: broadcast unless the number of groups grows with the data."""
    return df if many_groups else F.broadcast(df)


def running_totals(df: DataFrame, lead: str, ties: Sequence[str], sums: Sequence[str],
                   descending: bool = False, buckets: int = DEFAULT_BUCKETS,
                   prefix: str = "cum_", group: Sequence[str] = (), many_groups: bool = False) -> DataFrame:
    """Add inclusive running sums of `sums` in the order (lead, *ties), per `group`.

    `lead` must be numeric and non-null; `ties` make the order total. Output
    columns are `prefix + name` for each summed column, plus `row_pos`, the
    1-based position in the order within the group.

    Bucket boundaries are approximate quantiles of `lead` computed in the same
    plan (one aggregate per group, `buckets` values each) and joined back as a
    small broadcast table, so no separate job runs on the Spark driver. Set `many_groups`
    where groups are keys of the data; nothing is forced into a broadcast then.
    """
    group = list(group)
    probs = [i / buckets for i in range(1, buckets)]
    lead_d = F.col(lead).cast("double")
    if group:
        splits = df.groupBy(*group).agg(F.percentile_approx(lead_d, probs, 10 * buckets).alias("_sp"))
    else:
        splits = df.agg(F.percentile_approx(lead_d, probs, 10 * buckets).alias("_sp"))
    splits = splits.withColumn("_sp", F.array_sort(F.array_distinct("_sp")))
    if group:
        # One row per group with at most `buckets` boundaries.
        staged = df.join(side_table(splits, many_groups), group)
    else:
        staged = df.select("*", splits.select("_sp").scalar().alias("_sp"))
    raw_b = F.size(F.filter(F.col("_sp"), lambda x: x < lead_d))
    bucket = (F.size("_sp") - raw_b) if descending else raw_b
    staged = staged.withColumn("_bucket", bucket.cast("int")).drop("_sp")
    keys = group + ["_bucket"]
    totals = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_all = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most `buckets` rows per group: the offset window runs over bucket totals only.
    offsets = totals.select(*keys, F.coalesce(F.sum("_n").over(w_all), F.lit(0)).alias("_off_n"),
                            *[F.coalesce(F.sum(f"_t_{c}").over(w_all), F.lit(0)).alias(f"_off_{c}") for c in sums])
    order: list[Column] = [F.col(lead).desc() if descending else F.col(lead).asc()]
    order += [F.col(t).asc() for t in ties]
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(side_table(offsets, many_groups), keys)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) + F.col("_off_n")).alias("row_pos"),
        *[(F.sum(c).over(w_in) + F.col(f"_off_{c}")).alias(prefix + c) for c in sums])


def value_rank_pct(df: DataFrame, key: str, col: str, out: str,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Average-tie percentile rank of `col`: (smaller + (equal + 1) / 2) / n.

    Distinct values are counted first (one row per value), so a value shared
    by many rows is a single row in the ordering step.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_eq"))
    ranked = running_totals(counts.where(F.col(col).isNotNull()), col, [], ["_eq"],
                            buckets=buckets, prefix="_cum")
    total = counts.agg(F.sum("_eq")).scalar()
    table = ranked.select(col, ((F.col("_cum_eq") - F.col("_eq") + (F.col("_eq") + 1) / 2.0)
                                / total).alias(out))
    return df.select(key, col).join(table, col, "left").select(key, out)


def exact_percentiles(df: DataFrame, value: str, qs: Sequence[float], group: Sequence[str] = (),
                      many_groups: bool = False) -> DataFrame:
    """Percentiles with linear interpolation between order statistics, per group.

    Values are first counted per distinct value (ties collapse to one row),
    ordered with bucketed running totals, and each percentile reads the one or
    two order statistics it interpolates between. Memory per task is bounded by
    the bucket size, not by the number of distinct values in a group. Output:
    the group columns and `p_0`, `p_1`, ... in the order of `qs`.
    """
    group = list(group)
    base = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = base.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, "_v", [], ["_c"], group=group, prefix="_cum", many_groups=many_groups)
    if group:
        sizes = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
        ranked = ranked.join(side_table(sizes, many_groups), group)
    else:
        ranked = ranked.withColumn("_n", counts.agg(F.sum("_c")).scalar())
    first = F.col("_cum_c") - F.col("_c")
    last = F.col("_cum_c") - 1
    aggs = []
    for i, q in enumerate(qs):
        h = (F.col("_n") - 1) * float(q)
        lo, hi = F.floor(h), F.ceil(h)
        lo_v = F.max(F.when((first <= lo) & (lo <= last), F.col("_v")))
        hi_v = F.max(F.when((first <= hi) & (hi <= last), F.col("_v")))
        aggs.append((lo_v + F.max(h - lo) * (hi_v - lo_v)).alias(f"p_{i}"))
    return ranked.groupBy(*group).agg(*aggs) if group else ranked.agg(*aggs)
