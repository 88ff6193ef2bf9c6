"""Leakage-free customer features and targets around a cutoff date.

Observation window: lines dated on or before the cutoff C. Prediction window:
(C, C + horizon]. Purchases are lines with quantity > 0 that are not
cancelled; cancels are cancelled lines or negative quantities. Day counts are
floored 24-hour periods.

Plan shape, for one or many cutoffs:
  1. the columns needed of the lines are stored once, and summed up to one row
     per customer, invoice and time;
  2. these few rows, not the lines, are copied to the cutoffs whose windows they
     can affect (a generator, not a join), and summed up per (cutoff, customer);
  3. two narrow side aggregates (distinct products, commonest country) and the
     largest gap between orders, each one row per (cutoff, customer), joined
     on the same key so the joins reuse one hash partitioning.
All steps are partial-aggregating group-bys; nothing collects a customer's
lines into one task, so a wholesaler holding a large share of the lines does
not create a straggler.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import floor_days, fractional_days
from orderlens.functions.lineage import store
from orderlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL

DEFAULT_CUTOFF = dt.datetime(2024, 9, 10)
DEFAULT_CUTOFFS = (dt.datetime(2024, 3, 10), dt.datetime(2024, 6, 10), dt.datetime(2024, 9, 10))
HORIZON_DAYS = 90
RECENT_DAYS = 90

FEATURE_COLUMNS = [
    "recency", "frequency", "monetary", "total_orders", "total_items", "gross_revenue",
    "average_order_value", "average_quantity", "unique_products", "customer_lifetime_days",
    "days_since_first_purchase", "avg_days_between_orders", "max_days_between_orders",
    "cancellation_count", "cancellation_rate", "cancelled_revenue", "recent_spend_90d",
    "historical_spend_prior", "recent_order_count_90d", "spend_trend", "order_frequency_trend",
    "recency_acceleration", "spending_momentum", "product_diversity_ratio",
    "cancellation_revenue_ratio", "purchase_frequency_rate",
]
TARGET_COLUMNS = ["future_orders_90d", "future_revenue_90d", "churn_label"]
OUTPUT_COLUMNS = (["customer_id"] + FEATURE_COLUMNS[:16] + ["country"] + FEATURE_COLUMNS[16:]
                  + TARGET_COLUMNS)
RATIO_COLUMNS = ["spend_trend", "order_frequency_trend", "recency_acceleration",
                 "product_diversity_ratio", "cancellation_revenue_ratio"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _money(name: str) -> Column:
    """A sum of amounts, 0 without any. Rounding takes away what the order of the additions leaves in the last digits."""
    return F.round(F.coalesce(F.sum(name), F.lit(0.0)), 6)


def _features(lines: DataFrame, horizon_days: int, with_targets: bool, cutoffs: Sequence[dt.datetime] = (),
              extra_keys: Sequence[str] = ()) -> DataFrame:
    """Core builder for one or many `cutoffs`; without any, lines carry their own in a column `cutoff`.

    `extra_keys` are further grouping columns placed before customer_id (an
    upload session, for example), so many independent data sets are built in
    the same job without mixing.
    """
    t = F.col("invoice_date")
    c = F.col("cutoff")
    horizon = F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    recent_start = c - F.expr(f"INTERVAL {RECENT_DAYS} DAYS")
    owner = [*([] if cutoffs else ["cutoff"]), *extra_keys, "customer_id"]
    key = ["cutoff", *extra_keys, "customer_id"]
    points = F.array(*[_ts(x) for x in sorted(cutoffs)])

    def at_cutoffs(rows: DataFrame, reaches: Callable[[Column], Column]) -> DataFrame:
        """One copy of a row for each cutoff that it counts for."""
        return rows.withColumn("cutoff", F.explode(F.filter(points, reaches))) if cutoffs else rows.where(reaches(c))

    # 1. the columns needed are stored once, so that the lines are cleaned once for both branches below
    lines = lines.where(t.isNotNull())
    if cutoffs:
        lines = lines.where(t <= _ts(max(cutoffs) + dt.timedelta(days=horizon_days)))
    lines = store(lines.select(
        *owner, "invoice", "stock_code", "country", "invoice_date", "quantity", "revenue",
        ((F.col("quantity") > 0) & ~F.col("is_cancelled")).alias("bought"),
        (F.col("is_cancelled") | (F.col("quantity") < 0)).alias("cancelled")))
    # What a line counts for depends on its time alone, so lines of one time are summed up before they meet the cutoffs.
    visits = store(lines.groupBy(*owner, "invoice", "country", "invoice_date").agg(
        F.count_if("bought").alias("n_bought"), F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("bought").cast("int")).alias("bought"), F.max(F.col("cancelled").cast("int")).alias("cancelled"),
        F.sum(F.when(F.col("bought"), F.col("quantity"))).alias("items"),
        F.sum(F.when(F.col("bought"), F.col("revenue"))).alias("spent"),
        F.sum(F.when(F.col("cancelled"), F.col("revenue"))).alias("returned")))
    parts = at_cutoffs(visits, lambda x: t <= x + horizon)
    seen, later = t <= c, t > c
    recent, order = seen & (t > recent_start), seen & (F.col("bought") == 1)
    inv = parts.groupBy(*key, "invoice").agg(
        F.min(F.when(order, t)).alias("inv_first"), F.max(F.when(order, t)).alias("inv_last"),
        F.min(F.when(seen, t)).alias("line_first"), F.max(F.when(seen, t)).alias("line_last"),
        *[F.max(F.when(when, F.col(flag)).otherwise(0)).alias(name) for name, when, flag in (
            ("is_order", seen, "bought"), ("is_recent_order", recent, "bought"), ("is_cancel", seen, "cancelled"),
            ("is_future_order", later, "bought"))],
        F.max(seen.cast("int")).alias("has_obs"),
        *[F.sum(F.when(when, F.col(value))).alias(name) for name, when, value in (
            ("rev", seen, "spent"), ("items", seen, "items"), ("recent_rev", recent, "spent"),
            ("hist_rev", t <= recent_start, "spent"), ("cancel_rev", seen, "returned"), ("future_rev", later, "spent"))])

    # 2. customer level
    cust = inv.groupBy(*key).agg(
        F.max("has_obs").alias("has_obs"),
        F.sum("is_order").alias("frequency"),
        F.sum("is_recent_order").alias("recent_order_count_90d"),
        F.sum("is_cancel").alias("cancellation_count"),
        F.sum("is_future_order").alias("future_orders_90d"),
        _money("rev").alias("monetary"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("total_items"),
        _money("recent_rev").alias("recent_spend_90d"),
        _money("hist_rev").alias("historical_spend_prior"),
        F.abs(_money("cancel_rev")).alias("cancelled_revenue"),
        _money("future_rev").alias("future_revenue_90d"),
        F.min("inv_first").alias("first_purchase"),
        F.max("inv_last").alias("last_purchase"),
        F.max("inv_first").alias("last_order_start"),
        F.min("line_first").alias("first_line"),
        F.max("line_last").alias("last_line"),
    ).where(F.col("has_obs") == 1)

    # 3a. distinct purchased products: each counts from its first purchase on
    firsts = lines.where("bought").groupBy(*owner, "stock_code").agg(F.min(t).alias("first_bought"))
    products = (at_cutoffs(firsts, lambda x: F.col("first_bought") <= x)
                .groupBy(*key).agg(F.count(F.lit(1)).alias("unique_products")))

    # 3b. commonest country of purchases, of all observed lines when none
    country_counts = parts.where(seen).groupBy(*key, "country").agg(
        F.sum("n_bought").alias("n_p"), F.sum("n_lines").alias("n_all"))
    country = country_counts.groupBy(*key).agg(
        F.min_by(F.when(F.col("n_p") > 0, F.col("country")),
                 F.when(F.col("n_p") > 0, F.struct(-F.col("n_p"), F.col("country")))).alias("c_p"),
        F.min_by("country", F.struct(-F.col("n_all"), F.col("country"))).alias("c_all"),
    ).select(*key, F.coalesce("c_p", "c_all").alias("country"))

    # 3c. largest gap between consecutive orders (orders sorted by first line time)
    gaps = max_gap_days(inv.where(F.col("is_order") == 1).select(*key, F.col("inv_first").alias("ts")),
                        key)

    cutoff_col = F.col("cutoff")
    has_orders = F.col("frequency") > 0
    feats = (cust.join(products, key, "left").join(country, key, "left").join(gaps, key, "left")
             .select(
                 *key, "country",
                 F.when(has_orders, floor_days(F.col("last_purchase"), cutoff_col))
                  .otherwise(floor_days(F.col("last_line"), cutoff_col)).alias("recency"),
                 F.col("frequency").cast("long").alias("frequency"),
                 F.col("monetary"),
                 F.col("frequency").cast("long").alias("total_orders"),
                 F.col("total_items").cast("long").alias("total_items"),
                 F.col("monetary").alias("gross_revenue"),
                 F.when(has_orders, F.col("monetary") / F.col("frequency")).otherwise(0.0)
                  .alias("average_order_value"),
                 F.when(has_orders, F.col("total_items") / F.col("frequency")).otherwise(0.0)
                  .alias("average_quantity"),
                 F.coalesce("unique_products", F.lit(0)).cast("long").alias("unique_products"),
                 F.when(has_orders, floor_days(F.col("first_purchase"), F.col("last_purchase")))
                  .otherwise(0).cast("long").alias("customer_lifetime_days"),
                 F.when(has_orders, floor_days(F.col("first_purchase"), cutoff_col))
                  .otherwise(floor_days(F.col("first_line"), cutoff_col))
                  .alias("days_since_first_purchase"),
                 F.when(F.col("frequency") > 1,
                        fractional_days(F.col("first_purchase"), F.col("last_order_start"))
                        / (F.col("frequency") - 1)).otherwise(0.0).alias("avg_days_between_orders"),
                 F.when(F.col("frequency") > 1, F.col("max_gap")).otherwise(0.0)
                  .alias("max_days_between_orders"),
                 F.col("cancellation_count").cast("long").alias("cancellation_count"),
                 F.when(~has_orders, F.lit(1.0))
                  .otherwise(F.col("cancellation_count") / (F.col("frequency") + F.col("cancellation_count")))
                  .alias("cancellation_rate"),
                 "cancelled_revenue", "recent_spend_90d", "historical_spend_prior",
                 F.col("recent_order_count_90d").cast("long").alias("recent_order_count_90d"),
                 F.col("future_orders_90d").cast("long").alias("future_orders_90d"),
                 "future_revenue_90d",
             ))
    feats = feats.select(
        "*",
        (F.col("recent_spend_90d") / (F.col("historical_spend_prior") + 1.0)).alias("spend_trend"),
        (F.col("recent_order_count_90d") / (F.col("total_orders") + 1.0)).alias("order_frequency_trend"),
        (F.col("recency") / (F.col("avg_days_between_orders") + 1.0)).alias("recency_acceleration"),
        (F.col("recent_spend_90d") / (F.col("historical_spend_prior") + 1.0)).alias("spending_momentum"),
        (F.col("unique_products") / (F.col("total_items") + 1.0)).alias("product_diversity_ratio"),
        (F.col("cancelled_revenue") / (F.col("gross_revenue") + 1.0)).alias("cancellation_revenue_ratio"),
        (F.col("total_orders") / (F.col("customer_lifetime_days") + 1.0)).alias("purchase_frequency_rate"),
        F.when(F.col("future_orders_90d") == 0, 1).otherwise(0).cast("int").alias("churn_label"),
    )
    cols = ["cutoff", *extra_keys] + OUTPUT_COLUMNS
    if not with_targets:
        cols = [c for c in cols if c not in TARGET_COLUMNS]
    return feats.select(*cols)


def max_gap_days(orders: DataFrame, key: list[str]) -> DataFrame:
    """Largest gap, in fractional days, between consecutive order times per key.

    Computed in two levels so no key's orders are sorted in one task: gaps
    inside each hour bucket (window over (key, hour)), then gaps across bucket
    boundaries (window over the bucket summaries, at most one row per hour of
    the span per key). The maximum of both equals the maximum consecutive gap
    of the full sorted sequence.
    """
    ts = F.col("ts")
    bucketed = orders.withColumn("bucket", F.date_trunc("hour", ts))
    w_inner = Window.partitionBy(*key, "bucket").orderBy(ts)
    inner = bucketed.withColumn("gap", fractional_days(F.lag(ts).over(w_inner), ts))
    buckets = inner.groupBy(*key, "bucket").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"),
                                                 F.max("gap").alias("inner_gap"))
    w_outer = Window.partitionBy(*key).orderBy("bucket")
    across = buckets.withColumn("edge_gap", fractional_days(F.lag("hi").over(w_outer), F.col("lo")))
    return across.groupBy(*key).agg(
        F.greatest(F.coalesce(F.max("inner_gap"), F.lit(0.0)),
                   F.coalesce(F.max("edge_gap"), F.lit(0.0))).alias("max_gap"))


def build_customer_features(clean: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                            horizon_days: int = HORIZON_DAYS, with_targets: bool = True) -> DataFrame:
    """One feature (and target) row per customer with a line dated on or before `cutoff`."""
    return _features(clean, horizon_days, with_targets, [cutoff]).drop("cutoff")


def build_multi_cutoff_features(clean: DataFrame,
                                cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                                horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Feature rows for several cutoffs in one pass, keyed by (cutoff, customer_id)."""
    return _features(clean, horizon_days, True, cutoffs)


def features_at_own_cutoff(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Features without targets where each group's cutoff is its own latest line time.

    Used for uploaded files: every upload is scored as of its last invoice.
    `group_cols` (e.g. ["session_id"]) become part of the key; the per-group
    cutoff is a one-row-per-group aggregate joined back on the group key.
    """
    dated = lines.where(F.col("invoice_date").isNotNull())
    last = dated.groupBy(*group_cols).agg(F.max("invoice_date").alias("cutoff"))
    with_cut = dated.join(last, list(group_cols))
    return _features(with_cut, HORIZON_DAYS, with_targets=False, extra_keys=group_cols)


def customer_features_sql(cutoff: str = "2024-09-10 00:00:00", horizon_days: int = 90) -> str:
    """The single-cutoff feature table as a DuckDB query over a `clean` CTE.

    Written independently of the Spark plan (per-customer windows, FILTER
    aggregates) so the tests compare two formulations of the same definition.
    """
    return f"""
p AS (SELECT TIMESTAMP '{cutoff}' AS c),
l AS (SELECT clean.*, p.c, invoice_date <= p.c AS ob,
             quantity > 0 AND NOT is_cancelled AS pu, (is_cancelled OR quantity < 0) AS ca
      FROM clean, p WHERE invoice_date IS NOT NULL AND invoice_date <= p.c + INTERVAL {horizon_days} DAY),
obs AS (SELECT * FROM l WHERE ob),
cust AS (SELECT customer_id, any_value(c) AS c,
   count(DISTINCT invoice) FILTER (WHERE pu) AS frequency,
   coalesce(sum(revenue) FILTER (WHERE pu), 0) AS monetary,
   coalesce(sum(quantity) FILTER (WHERE pu), 0) AS total_items,
   count(DISTINCT stock_code) FILTER (WHERE pu) AS unique_products,
   min(invoice_date) FILTER (WHERE pu) AS first_p, max(invoice_date) FILTER (WHERE pu) AS last_p,
   min(invoice_date) AS first_l, max(invoice_date) AS last_l,
   count(DISTINCT invoice) FILTER (WHERE ca) AS cancellation_count,
   abs(coalesce(sum(revenue) FILTER (WHERE ca), 0)) AS cancelled_revenue,
   coalesce(sum(revenue) FILTER (WHERE pu AND invoice_date > c - INTERVAL 90 DAY), 0) AS recent_spend_90d,
   coalesce(sum(revenue) FILTER (WHERE pu AND invoice_date <= c - INTERVAL 90 DAY), 0) AS historical_spend_prior,
   count(DISTINCT invoice) FILTER (WHERE pu AND invoice_date > c - INTERVAL 90 DAY) AS recent_order_count_90d
  FROM obs GROUP BY customer_id),
inv AS (SELECT customer_id, invoice, min(invoice_date) AS t FROM obs WHERE pu GROUP BY 1, 2),
gaps AS (SELECT customer_id, avg(g) AS avg_gap, max(g) AS max_gap FROM (
   SELECT customer_id, (epoch(t) - epoch(lag(t) OVER (PARTITION BY customer_id ORDER BY t, invoice))) / 86400.0 AS g
   FROM inv) WHERE g IS NOT NULL GROUP BY 1),
cc AS (SELECT customer_id, country, count(*) FILTER (WHERE pu) AS n_p, count(*) AS n_all FROM obs GROUP BY 1, 2),
ctry AS (SELECT customer_id, coalesce(arg_min(country, (-n_p, country)) FILTER (WHERE n_p > 0),
                                      arg_min(country, (-n_all, country))) AS country FROM cc GROUP BY 1),
fut AS (SELECT customer_id, count(DISTINCT invoice) AS fo, sum(revenue) AS fr FROM l
        WHERE NOT ob AND pu GROUP BY 1),
base AS (SELECT cust.customer_id,
   CAST(floor((epoch(c) - epoch(CASE WHEN frequency > 0 THEN last_p ELSE last_l END)) / 86400) AS BIGINT) AS recency,
   frequency, monetary, frequency AS total_orders, CAST(total_items AS BIGINT) AS total_items, monetary AS gross_revenue,
   CASE WHEN frequency > 0 THEN monetary / frequency ELSE 0.0 END AS average_order_value,
   CASE WHEN frequency > 0 THEN total_items / frequency ELSE 0.0 END AS average_quantity,
   unique_products,
   CAST(CASE WHEN frequency > 0 THEN floor((epoch(last_p) - epoch(first_p)) / 86400) ELSE 0 END AS BIGINT) AS customer_lifetime_days,
   CAST(floor((epoch(c) - epoch(CASE WHEN frequency > 0 THEN first_p ELSE first_l END)) / 86400) AS BIGINT) AS days_since_first_purchase,
   CASE WHEN frequency > 1 THEN avg_gap ELSE 0.0 END AS avg_days_between_orders,
   CASE WHEN frequency > 1 THEN max_gap ELSE 0.0 END AS max_days_between_orders,
   cancellation_count,
   CASE WHEN frequency = 0 THEN 1.0 ELSE cancellation_count / (frequency + cancellation_count) END AS cancellation_rate,
   cancelled_revenue, ctry.country, recent_spend_90d, historical_spend_prior, recent_order_count_90d,
   coalesce(fo, 0) AS future_orders_90d, coalesce(fr, 0.0) AS future_revenue_90d
  FROM cust LEFT JOIN gaps USING (customer_id) LEFT JOIN ctry USING (customer_id) LEFT JOIN fut USING (customer_id)),
features AS (SELECT customer_id, recency, frequency, monetary, total_orders, total_items, gross_revenue,
   average_order_value, average_quantity, unique_products, customer_lifetime_days, days_since_first_purchase,
   avg_days_between_orders, max_days_between_orders, cancellation_count, cancellation_rate, cancelled_revenue,
   country, recent_spend_90d, historical_spend_prior, recent_order_count_90d,
   recent_spend_90d / (historical_spend_prior + 1.0) AS spend_trend,
   recent_order_count_90d / (total_orders + 1.0) AS order_frequency_trend,
   recency / (avg_days_between_orders + 1.0) AS recency_acceleration,
   recent_spend_90d / (historical_spend_prior + 1.0) AS spending_momentum,
   unique_products / (total_items + 1.0) AS product_diversity_ratio,
   cancelled_revenue / (gross_revenue + 1.0) AS cancellation_revenue_ratio,
   total_orders / (customer_lifetime_days + 1.0) AS purchase_frequency_rate,
   future_orders_90d, future_revenue_90d, CAST(CASE WHEN future_orders_90d = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn_label
  FROM base)"""


def with_features(body: str, cutoff: str = "2024-09-10 00:00:00") -> str:
    """DuckDB query with `clean` and `features` CTEs in scope."""
    text = body.strip()
    ctes = f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),\n{customer_features_sql(cutoff)}"
    if text.upper().startswith("WITH "):
        return f"{ctes},\n{text[5:]}"
    return f"{ctes}\n{text}"


BUILD_CUSTOMER_FEATURES_SQL = with_features("SELECT * FROM features")
