"""Model-free customer scores: the documented fallback churn and value rules.

These give every serving query exact, reproducible scores without a trained
model: churn probability from recency and order count, 90-day value from
spend, revenue at risk, risk band, rule segment and 30-day measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.operators.features import with_features

SCORE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "country", "churn_label",
                 "churn_probability", "predicted_future_value", "revenue_at_risk", "risk_level",
                 "segment_name", "expected_30d_revenue", "may_lose_30d", "loss_pct_30d"]


def customer_risk_scores(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One scored row per feature row (narrow: no shuffle); `keys` are further columns to carry along."""
    prob = rules.fallback_churn_probability(F.col("recency"), F.col("frequency"))
    scored = features.select(
        *keys, "customer_id", "recency", "frequency", "monetary", "country", "churn_label",
        prob.alias("churn_probability"),
        rules.fallback_future_value(F.col("monetary")).alias("predicted_future_value"))
    scored = scored.withColumn("revenue_at_risk",
                               F.col("churn_probability") * F.col("predicted_future_value"))
    measures = rules.thirty_day_measures(F.col("predicted_future_value"), F.col("revenue_at_risk"))
    return scored.select(
        *scored.columns,
        rules.risk_level(F.col("churn_probability")).alias("risk_level"),
        rules.rule_segment(F.col("monetary"), F.col("recency"), F.col("churn_probability"))
        .alias("segment_name"),
        *[v.alias(k) for k, v in measures.items()],
    ).select(*keys, *SCORE_COLUMNS)


SCORES_CTE_SQL = """scores AS (
  SELECT customer_id, recency, frequency, monetary, country, churn_label, p AS churn_probability,
         v AS predicted_future_value, p * v AS revenue_at_risk,
         CASE WHEN p >= 0.70 THEN 'High Risk' WHEN p >= 0.40 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
         CASE WHEN monetary >= 2000 AND recency <= 60 THEN 'Top VIP Customers'
              WHEN monetary >= 2000 AND (recency > 60 OR p >= 0.40) THEN 'At-Risk VIP Customers'
              WHEN monetary < 2000 AND recency <= 90 THEN 'Active Customers'
              ELSE 'Inactive / Dormant Customers' END AS segment_name,
         v / 3.0 AS expected_30d_revenue, p * v / 3.0 AS may_lose_30d,
         CASE WHEN v / 3.0 <> 0 THEN (p * v / 3.0) / (v / 3.0) * 100.0 ELSE 0.0 END AS loss_pct_30d
  FROM (SELECT *, least(greatest(1.0 / (1.0 + exp(-0.03 * (recency - 60) + 0.1 * frequency)), 0.05), 0.95) AS p,
               0.25 * monetary AS v FROM features) f)"""


def with_scores(body: str) -> str:
    """DuckDB query with `clean`, `features` and `scores` CTEs in scope."""
    text = body.strip()
    if text.upper().startswith("WITH "):
        return with_features(f"WITH {SCORES_CTE_SQL},\n{text[5:]}")
    return with_features(f"WITH {SCORES_CTE_SQL}\n{text}")


CUSTOMER_RISK_SCORES_SQL = with_scores("SELECT * FROM scores")


# Explanation rules, in the order they are checked. Risk drivers: recency
# above 90 days, at most 2 orders, spend trend below 0.2, cancellation rate
# above 0.15. Protective factors: recency of 90 days or less, at least 10
# orders, spend trend of 0.2 or more, at least 20 distinct products.

def _factor(name: str, value, impact: str, text):
    return F.struct(F.lit(name).alias("feature_name"), value.alias("feature_value"),
                    F.lit(impact).alias("impact"), text.alias("description"))


def customer_risk_explanation(features: DataFrame, scores: DataFrame, top: int = 3) -> DataFrame:
    """Up to three risk drivers and three protective factors per customer, in rule order.

    Built with array and struct expressions on each customer's feature row
    (no per-row Python), then joined to the customer's score and band.
    """
    r, f = F.col("recency"), F.col("frequency")
    trend, cancel, prods = F.col("spend_trend"), F.col("cancellation_rate"), F.col("unique_products")
    up, down = "raises risk", "lowers risk"
    drivers = F.array(
        F.when(r > 90, _factor("Long pause", F.format_string("%d days", r), up,
                               F.format_string("The last order was %d days ago; 90 is the limit.", r))),
        F.when(f <= 2, _factor("Few orders", F.format_string("%d orders", f), up,
                               F.format_string("Has ordered %d time(s).", f))),
        F.when(trend < 0.2, _factor("Falling spend", F.format_string("%s of earlier spend", trend), up,
                                    F.lit("The last 90 days brought under a fifth of all earlier spend."))),
        F.when(cancel > 0.15, _factor("Many cancellations", F.format_string("%.1f%%", cancel * 100), up,
                                      F.lit("More than 15 % of the orders were cancelled or sent back."))))
    protective = F.array(
        F.when(r <= 90, _factor("Bought lately", F.format_string("%d days ago", r), down,
                                F.format_string("The last order is %d days old.", r))),
        F.when(f >= 10, _factor("Regular buyer", F.format_string("%d orders", f), down,
                                F.format_string("Came back for %d orders.", f))),
        F.when(trend >= 0.2, _factor("Steady spend", F.format_string("%s of earlier spend", trend), down,
                                     F.lit("The last 90 days brought a fifth of all earlier spend or more."))),
        F.when(prods >= 20, _factor("Wide basket", F.format_string("%d products", prods), down,
                                    F.lit("Has bought 20 or more different products."))))
    expl = features.select(
        "customer_id",
        F.slice(F.filter(drivers, lambda x: x.isNotNull()), 1, top).alias("top_risk_drivers"),
        F.slice(F.filter(protective, lambda x: x.isNotNull()), 1, top).alias("protective_factors"))
    return (scores.select("customer_id", "churn_probability", "risk_level").join(expl, "customer_id")
            .select("customer_id", "churn_probability", "risk_level", "top_risk_drivers", "protective_factors"))
