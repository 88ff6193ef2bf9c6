"""Scores of all customers as of many dates, and who moved between risk levels.

A customer changes only between two cutoffs in which they have lines. So lines are summed up once, by
customer and stretch between cutoffs. Running totals over these few rows give the customer's state at
every cutoff, and no line is copied to the cutoffs that it counts for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import floor_days
from orderlens.operators.features import HORIZON_DAYS
from orderlens.operators.scoring import customer_risk_scores
from orderlens.sources.sinks import read_parts, replace_parts

MONTH_STARTS = tuple(dt.datetime(2023 + m // 12, m % 12 + 1, 1) for m in range(5, 21))
RISK_ORDER = ("Low Risk", "Medium Risk", "High Risk")
COLUMNS = ["cutoff", "customer_id", "recency", "frequency", "monetary", "churn_probability", "predicted_future_value",
           "revenue_at_risk", "risk_level", "segment_name", "churn_label", "previous_risk_level", "movement"]


def customer_states(clean: DataFrame, cutoffs: Sequence[dt.datetime], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Recency, orders, spend and later churn of each customer at every cutoff since their first line."""
    cutoffs = sorted(cutoffs)
    points = F.array(*[F.lit(c).cast("timestamp_ntz") for c in cutoffs])
    end = F.lit(cutoffs[-1] + dt.timedelta(days=horizon_days)).cast("timestamp_ntz")
    time = F.col("invoice_date")
    bought = (F.col("quantity") > 0) & ~F.col("is_cancelled")
    lines = clean.where(time <= end).select(
        "customer_id", "invoice", F.size(F.filter(points, lambda c: c < time)).alias("stretch"), time.alias("line"),
        F.when(bought, time).alias("purchase"), F.when(bought, F.col("revenue")).alias("revenue"))
    invoices = lines.groupBy("customer_id", "invoice", "stretch").agg(
        F.min("purchase").alias("first_purchase"), F.max("purchase").alias("last_purchase"),
        F.max("line").alias("last_line"), F.sum("revenue").alias("revenue"))
    # An invoice with lines on both sides of a cutoff is a new order only once.
    first_stretch = F.min(F.when(F.col("first_purchase").isNotNull(), F.col("stretch"))).over(
        Window.partitionBy("customer_id", "invoice"))
    changes = invoices.withColumn("is_new", F.col("stretch") == first_stretch).groupBy("customer_id", "stretch").agg(
        F.count_if("is_new").alias("orders"), F.sum("revenue").alias("revenue"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.max("last_line").alias("last_line"))
    until_now = Window.partitionBy("customer_id").orderBy("stretch")
    later = until_now.rowsBetween(1, Window.unboundedFollowing)
    states = changes.select(
        "customer_id", "stretch", F.coalesce(F.lead("stretch").over(until_now), F.lit(len(cutoffs))).alias("next_stretch"),
        F.sum("orders").over(until_now).alias("frequency"),
        F.coalesce(F.sum("revenue").over(until_now), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.max("last_purchase").over(until_now), F.max("last_line").over(until_now)).alias("last_seen"),
        F.min("first_purchase").over(later).alias("next_purchase")).where(F.col("stretch") < len(cutoffs))
    held = states.withColumn("at", F.explode(F.sequence("stretch", F.col("next_stretch") - 1))).withColumn(
        "cutoff", F.get(points, F.col("at")))
    stays = F.col("next_purchase") <= F.col("cutoff") + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return held.select("cutoff", "customer_id", floor_days(F.col("last_seen"), F.col("cutoff")).alias("recency"),
                       "frequency", "monetary", F.when(stays, 0).otherwise(1).alias("churn_label"))


def score_history(clean: DataFrame, cutoffs: Sequence[dt.datetime] = MONTH_STARTS,
                  only: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Scores per cutoff and customer, each with the level at the cutoff before and the move since then.

    `only` keeps some of the cutoffs; their rows are the same as in the full history.
    """
    scores = customer_risk_scores(customer_states(clean, cutoffs).withColumn("country", F.lit(None)), ["cutoff"])
    before = F.lag("risk_level").over(Window.partitionBy("customer_id").orderBy("cutoff"))
    rank = lambda level: F.array_position(F.array(*[F.lit(r) for r in RISK_ORDER]), level)
    change = rank(F.col("risk_level")) - rank(F.col("previous_risk_level"))
    movement = (F.when(F.col("previous_risk_level").isNull(), "new").when(change > 0, "up").when(change < 0, "down")
                .otherwise("same"))
    history = scores.withColumn("previous_risk_level", before).withColumn("movement", movement).select(*COLUMNS)
    if only is None:
        return history
    return history.where(F.col("cutoff").isin(*[F.lit(c).cast("timestamp_ntz") for c in only]))


def store_score_history(clean: DataFrame, root: str, cutoffs: Sequence[dt.datetime] = MONTH_STARTS,
                        only: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Write the history, or only some cutoffs of it, to the table `score_history` under `root`; return the whole table."""
    spark, name = clean.sparkSession, "score_history"
    parts = [f"{c:%Y%m%dT%H%M%S}" for c in (cutoffs if only is None else only)]
    replace_parts(spark, score_history(clean, cutoffs, only), root, name,
                  F.date_format("cutoff", "yyyyMMdd'T'HHmmss"), parts)
    return read_parts(spark, root, name)
