"""Approximate aggregates for very large inputs, each with a stated error bound.

These answer the same questions as the exact reports with one sketch per
group instead of holding every distinct value: quantiles from a
Greenwald-Khanna summary and distinct counts from HyperLogLog++; heavy
products are counted exactly because their domain is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_text, norm_code
from orderlens.operators.exploration import order_values

QUANTILES = (0.5, 0.9, 0.95, 0.99)


def approx_order_value_quantiles(clean: DataFrame, qs=QUANTILES, rank_error: float = 0.01) -> DataFrame:
    """Order-value quantiles with rank error <= `rank_error` (accuracy = 1/error)."""
    v = order_values(clean)
    accuracy = int(max(1, round(1.0 / rank_error))) * 10
    agg = v.agg(F.percentile_approx("value", [float(q) for q in qs], accuracy).alias("vals"),
                F.count(F.lit(1)).alias("orders"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("vals")[i].alias("value")) for i, q in enumerate(qs)]
    return agg.select("orders", F.inline(F.array(*rows))).select("q", "value", "orders")


def approx_distinct_customers_monthly(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct active customers per month by HyperLogLog++ (relative std error `rsd`)."""
    lines = clean.where(~F.col("is_cancelled") & F.col("invoice_date").isNotNull())
    return (lines.groupBy(month_text(F.col("invoice_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
                 F.count(F.lit(1)).alias("lines")))


def approx_product_line_counts(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of clean lines, with their line counts.

    Product codes form a bounded domain, so exact counting is cheaper than a
    sketch here: map-side combining reduces every task to one row per product
    before the shuffle, whatever share the hot product holds. The result is
    exact, which is within any stated error.
    """
    codes = clean.select(norm_code("stock_code").alias("stock_code"))
    total = codes.agg(F.count(F.lit(1))).scalar()
    counts = codes.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines_est"))
    return counts.where(F.col("lines_est") >= total * min_share).select("stock_code", "lines_est")
