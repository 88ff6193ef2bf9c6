"""Retention targeting: buyers of expiring products, retention summary,
recommended campaigns, the retention list, campaign audiences and history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import norm_code, pct
from orderlens.operators.customers import page_rows
from orderlens.operators.expiry import EXPIRY_STATUS_CTE_SQL
from orderlens.operators.scoring import with_scores

AT_RISK = 0.40
HIGH_RISK = 0.70


def _purchase_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs of clean purchase lines."""
    return (clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled"))
            .select("customer_id", norm_code("stock_code").alias("stock_code")).distinct())


def expiring_buyers(status: DataFrame, clean: DataFrame, stock_code: str | None = None) -> DataFrame:
    """(customer, products_bought) for customers who bought a product that is Expiring Soon.

    The expiring products are a filtered product table, broadcast after a
    size check; the purchase pairs are de-duplicated before counting.
    """
    expiring = status.where(F.col("status") == "Expiring Soon").select("stock_code")
    if stock_code:
        expiring = expiring.where(F.col("stock_code") == stock_code.strip().upper())
    pairs = _purchase_pairs(clean).join(expiring, "stock_code", "left_semi")
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products_bought"))


def expiring_product_buyers(status: DataFrame, scores: DataFrame, clean: DataFrame,
                            stock_code: str | None = None, n: int = 50) -> DataFrame:
    buyers = expiring_buyers(status, clean, stock_code)
    j = buyers.join(scores.select("customer_id", "churn_probability", "revenue_at_risk", "risk_level"),
                    "customer_id")
    return (j.orderBy(F.desc("churn_probability"), F.asc("customer_id")).limit(n)
            .select("customer_id", "churn_probability", "revenue_at_risk", "risk_level", "products_bought"))


def retention_summary(scores: DataFrame, status: DataFrame, clean: DataFrame) -> DataFrame:
    at_risk_buyers = (expiring_buyers(status, clean)
                      .join(scores.where(F.col("churn_probability") >= AT_RISK).select("customer_id"),
                            "customer_id", "left_semi"))
    n_buyers = at_risk_buyers.agg(F.count(F.lit(1))).scalar()
    n_expiring = status.agg(F.count_if(F.col("status") == "Expiring Soon")).scalar()
    vip = F.col("segment_name") == "At-Risk VIP Customers"
    return scores.agg(
        F.count_if(F.col("churn_probability") >= HIGH_RISK).alias("high_risk_customers"),
        F.count_if(vip).alias("vip_at_risk_customers"),
        F.coalesce(F.sum(F.when(vip, F.col("revenue_at_risk"))), F.lit(0.0)).alias("vip_at_risk_value"),
        F.coalesce(F.sum("revenue_at_risk"), F.lit(0.0)).alias("total_revenue_at_risk"),
        F.coalesce(F.sum("predicted_future_value"), F.lit(0.0)).alias("total_predicted_value"),
    ).select("*", n_expiring.alias("expiring_products"), n_buyers.alias("expiring_buyers_at_risk"))


def recommended_campaigns(scores: DataFrame, status: DataFrame, clean: DataFrame) -> DataFrame:
    """Three campaigns with audience size, revenue at stake (each customer once) and mean churn."""
    buyers = expiring_buyers(status, clean).select("customer_id")
    tagged = (scores.join(buyers.withColumn("_buyer", F.lit(True)), "customer_id", "left")
              .select("customer_id", "churn_probability", "revenue_at_risk",
                      (F.col("segment_name") == "At-Risk VIP Customers").alias("c1"),
                      (F.col("_buyer").isNotNull() & (F.col("churn_probability") >= AT_RISK)).alias("c2"),
                      (F.col("churn_probability") >= HIGH_RISK).alias("c3")))
    names = ["VIP at risk", "Expiring product buyers", "High risk"]
    aggs = []
    for i in (1, 2, 3):
        c = F.col(f"c{i}")
        aggs += [F.count_if(c).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(c, F.col("revenue_at_risk"))), F.lit(0.0)).alias(f"r{i}"),
                 F.coalesce(F.avg(F.when(c, F.col("churn_probability"))), F.lit(0.0)).alias(f"p{i}")]
    wide = tagged.agg(*aggs)
    rows = [F.struct(F.lit(nm).alias("campaign"), F.col(f"n{i + 1}").alias("customers"),
                     F.col(f"r{i + 1}").alias("revenue_at_risk"),
                     F.col(f"p{i + 1}").alias("avg_churn_probability")) for i, nm in enumerate(names)]
    return wide.select(F.inline(F.array(*rows)))


def retention_customer_list(scores: DataFrame, clean: DataFrame, contacts: DataFrame | None = None,
                            segment: str | None = None, risk_level: str | None = None,
                            stock_code: str | None = None, search: str | None = None,
                            page: int = 1, limit: int = 50) -> DataFrame:
    limit = min(100, max(1, int(limit)))
    f = scores
    if segment:
        f = f.where(F.col("segment_name") == segment)
    if risk_level:
        f = f.where(F.col("risk_level") == risk_level)
    if stock_code:
        bought = _purchase_pairs(clean).where(F.col("stock_code") == stock_code.strip().upper())
        f = f.join(bought.select("customer_id"), "customer_id", "left_semi")
    if search:
        f = f.where(F.lower("customer_id").contains(search.lower()))
    rows = page_rows(f, [F.col("revenue_at_risk").desc(), F.col("customer_id").asc()], page, limit)
    total = f.agg(F.count(F.lit(1))).scalar()
    if contacts is not None:
        rows = rows.join(contacts.select(F.col("customer_id").cast("string").alias("customer_id"),
                                         "contact_email"), "customer_id", "left")
    else:
        rows = rows.withColumn("contact_email", F.lit(None).cast("string"))
    return rows.select("position", "customer_id", "churn_probability", "revenue_at_risk", "risk_level",
                       "segment_name", "contact_email", total.alias("total"))


def campaign_audience_totals(campaigns: DataFrame, scores: DataFrame) -> DataFrame:
    """Per campaign: distinct audience, scored members, expected value, risk and loss share."""
    members = (campaigns.select("campaign_id", F.explode_outer("audience").alias("cid"))
               .where(F.col("cid").isNotNull()).distinct()
               .select("campaign_id", F.col("cid").cast("string").alias("customer_id")))
    s = scores.select("customer_id", "expected_30d_revenue", "may_lose_30d", "churn_probability",
                      F.lit(1).alias("_scored"))
    per = (members.join(s, "customer_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("audience_size"),
        F.count("_scored").alias("scored_customers"),
        F.coalesce(F.sum("expected_30d_revenue"), F.lit(0.0)).alias("expected_30d_revenue"),
        F.coalesce(F.sum("may_lose_30d"), F.lit(0.0)).alias("may_lose_30d"),
        F.avg("churn_probability").alias("avg_churn_probability")))
    out = campaigns.select("campaign_id").join(per, "campaign_id", "left")
    return out.select("campaign_id", F.coalesce("audience_size", F.lit(0)).cast("long").alias("audience_size"),
                      F.coalesce("scored_customers", F.lit(0)).cast("long").alias("scored_customers"),
                      F.coalesce("expected_30d_revenue", F.lit(0.0)).alias("expected_30d_revenue"),
                      F.coalesce("may_lose_30d", F.lit(0.0)).alias("may_lose_30d"),
                      "avg_churn_probability",
                      pct(F.coalesce("may_lose_30d", F.lit(0.0)), F.coalesce("expected_30d_revenue", F.lit(0.0)))
                      .alias("loss_pct"))


def campaign_history(campaigns: DataFrame, n: int = 50) -> DataFrame:
    """The n most recent campaigns (a top-k report) with distinct audience size."""
    rows = page_rows(campaigns, [F.col("created_at").desc(), F.col("campaign_id").desc()], 1, n)
    return rows.select(F.col("position").cast("int").alias("position"), "campaign_id", "campaign_name",
                       "target_group", "status", "created_at",
                       F.when(F.col("audience").isNull(), F.lit(0))
                       .otherwise(F.size(F.array_distinct("audience"))).cast("long").alias("audience_size"))


CAMPAIGN_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, campaign_id DESC) AS INTEGER) AS position, campaign_id,
       campaign_name, target_group, status, created_at,
       CASE WHEN audience IS NULL THEN 0 ELSE len(list_distinct(audience)) END AS audience_size
FROM campaigns ORDER BY created_at DESC, campaign_id DESC LIMIT 50
"""


def _campaign_sql() -> str:
    return with_scores("""
WITH m AS (SELECT DISTINCT campaign_id, CAST(unnest(audience) AS VARCHAR) AS customer_id FROM campaigns),
j AS (SELECT m.campaign_id, s.* EXCLUDE (customer_id), s.customer_id IS NOT NULL AS scored
      FROM m LEFT JOIN scores s USING (customer_id)),
g AS (SELECT campaign_id, count(*) AS audience_size, count(*) FILTER (WHERE scored) AS scored_customers,
             coalesce(sum(expected_30d_revenue), 0.0) AS e, coalesce(sum(may_lose_30d), 0.0) AS m,
             avg(churn_probability) AS p FROM j GROUP BY 1)
SELECT c.campaign_id, coalesce(audience_size, 0) AS audience_size, coalesce(scored_customers, 0) AS scored_customers,
       coalesce(e, 0.0) AS expected_30d_revenue, coalesce(m, 0.0) AS may_lose_30d, p AS avg_churn_probability,
       CASE WHEN coalesce(e, 0.0) <> 0 THEN m * 100.0 / e ELSE 0.0 END AS loss_pct
FROM campaigns c LEFT JOIN g USING (campaign_id)
""")


CAMPAIGN_AUDIENCE_TOTALS_SQL = _campaign_sql()


def _retention_sql(body: str) -> str:
    text = body.strip()
    ctes = EXPIRY_STATUS_CTE_SQL + """,
buyers AS (SELECT customer_id, count(*) AS products_bought FROM (
             SELECT DISTINCT customer_id, upper(trim(stock_code)) AS stock_code FROM clean
             WHERE quantity > 0 AND NOT is_cancelled) p
           WHERE stock_code IN (SELECT stock_code FROM status WHERE d >= 0 AND d <= 30) GROUP BY 1)"""
    return with_scores(f"WITH {ctes}\n{text}")


EXPIRING_PRODUCT_BUYERS_SQL = _retention_sql("""
SELECT b.customer_id, s.churn_probability, s.revenue_at_risk, s.risk_level, b.products_bought
FROM buyers b JOIN scores s USING (customer_id)
ORDER BY s.churn_probability DESC, b.customer_id LIMIT 50
""")

RETENTION_SUMMARY_SQL = _retention_sql("""
SELECT count(*) FILTER (WHERE churn_probability >= 0.70) AS high_risk_customers,
       count(*) FILTER (WHERE segment_name = 'At-Risk VIP Customers') AS vip_at_risk_customers,
       coalesce(sum(revenue_at_risk) FILTER (WHERE segment_name = 'At-Risk VIP Customers'), 0.0) AS vip_at_risk_value,
       coalesce(sum(revenue_at_risk), 0.0) AS total_revenue_at_risk,
       coalesce(sum(predicted_future_value), 0.0) AS total_predicted_value,
       (SELECT count(*) FROM status WHERE d >= 0 AND d <= 30) AS expiring_products,
       (SELECT count(*) FROM buyers JOIN scores USING (customer_id) WHERE churn_probability >= 0.40) AS expiring_buyers_at_risk
FROM scores
""")

RECOMMENDED_CAMPAIGNS_SQL = _retention_sql("""
SELECT 'VIP at risk' AS campaign, count(*) AS customers, coalesce(sum(revenue_at_risk), 0.0) AS revenue_at_risk,
       coalesce(avg(churn_probability), 0.0) AS avg_churn_probability
FROM scores WHERE segment_name = 'At-Risk VIP Customers'
UNION ALL
SELECT 'Expiring product buyers', count(*), coalesce(sum(revenue_at_risk), 0.0), coalesce(avg(churn_probability), 0.0)
FROM scores WHERE churn_probability >= 0.40 AND customer_id IN (SELECT customer_id FROM buyers)
UNION ALL
SELECT 'High risk', count(*), coalesce(sum(revenue_at_risk), 0.0), coalesce(avg(churn_probability), 0.0)
FROM scores WHERE churn_probability >= 0.70
""")


def campaign_mailing(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """One entry per active campaign and selected customer, with address and promo code if they may be mailed.

    `contacts` has one row per customer. An entry that is held back names the first reason that applies.
    """
    active = campaigns.where(F.col("status") == "Active")
    selected = active.select("campaign_id", F.explode(F.array_distinct("audience")).alias("customer_id"),
                             "discount_percent").where(F.col("customer_id").isNotNull())
    known = contacts.select("customer_id", "consent", F.col("email").alias("address"), F.lit(True).alias("known"))
    delivery = (F.when(F.col("known").isNull(), "unknown customer")
                .when(~F.coalesce("consent", F.lit(False)), "no consent").when(F.col("address").isNull(), "no address")
                .otherwise("ready"))
    entries = selected.join(known, "customer_id", "left").select(
        "campaign_id", "customer_id", delivery.alias("delivery"),
        F.when(delivery == "ready", F.col("address")).alias("email"),
        F.concat(F.lit("SAVE"), F.floor("discount_percent").cast("string")).alias("promo_code"))
    # Messages can be long, so they join when everything else is settled.
    return entries.join(active.select("campaign_id", "message"), "campaign_id")


def mailing_log(campaigns: DataFrame, mailing: DataFrame) -> DataFrame:
    """One log row per active campaign: when it ran, for whom, and how many entries were ready."""
    ready = mailing.where(F.col("delivery") == "ready").groupBy("campaign_id").agg(F.count(F.lit(1)).alias("recipients"))
    return (campaigns.where(F.col("status") == "Active").join(ready, "campaign_id", "left")
            .select("campaign_id", F.current_timestamp().alias("run_at"), "campaign_name", "target_group",
                    F.coalesce("recipients", F.lit(0)).alias("recipients"), "message", "status"))
