"""Serving queries over scored customers: portfolio summary, segments, risk
breakdowns, paging, detail, recent purchases and the priority grid.

`scores` is the output of `scoring.customer_risk_scores` (or of the trained
models in `modelling`, which carry the same columns). Totals that every row
needs (portfolio sums, maxima, filtered counts) are scalar subqueries, so
no query funnels customer rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import clamp, pct
from orderlens.operators.features import with_features
from orderlens.operators.listing import for_requests, with_positions
from orderlens.operators.masterdata import MERGE_CUSTOMER_CONTACTS_SQL
from orderlens.operators.ordering import exact_percentiles
from orderlens.operators.scoring import with_scores

SORTABLE = ["churn_probability", "revenue_at_risk", "predicted_future_value", "monetary",
            "recency", "frequency"]


def executive_summary(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("risk_level") == "High Risk").alias("high_risk"),
        F.count_if(F.col("risk_level") == "Medium Risk").alias("medium_risk"),
        F.count_if(F.col("risk_level") == "Low Risk").alias("low_risk"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.sum("predicted_future_value").alias("total_predicted_value"),
        F.sum("revenue_at_risk").alias("total_revenue_at_risk"),
        F.count_distinct("segment_name").alias("segments"),
        F.sum("expected_30d_revenue").alias("expected_30d_revenue"),
        F.sum("may_lose_30d").alias("may_lose_30d"),
    ).withColumn("loss_pct_30d", pct(F.col("may_lose_30d"), F.col("expected_30d_revenue")))


EXECUTIVE_SUMMARY_SQL = with_scores("""
SELECT count(*) AS total_customers, count(*) FILTER (WHERE risk_level = 'High Risk') AS high_risk,
       count(*) FILTER (WHERE risk_level = 'Medium Risk') AS medium_risk,
       count(*) FILTER (WHERE risk_level = 'Low Risk') AS low_risk,
       avg(churn_probability) AS avg_churn_probability, sum(predicted_future_value) AS total_predicted_value,
       sum(revenue_at_risk) AS total_revenue_at_risk, count(DISTINCT segment_name) AS segments,
       sum(expected_30d_revenue) AS expected_30d_revenue, sum(may_lose_30d) AS may_lose_30d,
       CASE WHEN sum(expected_30d_revenue) <> 0 THEN sum(may_lose_30d) * 100.0 / sum(expected_30d_revenue) ELSE 0.0 END AS loss_pct_30d
FROM scores
""")


def segment_summary(scores: DataFrame) -> DataFrame:
    per = scores.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency").alias("avg_recency"), F.avg("frequency").alias("avg_frequency"),
        F.sum("monetary").alias("total_monetary"), F.avg("monetary").alias("avg_monetary"),
        F.avg("churn_probability").alias("avg_churn_prob"),
        F.sum("revenue_at_risk").alias("total_revenue_at_risk"),
        F.avg("predicted_future_value").alias("avg_predicted_value"),
        F.sum("expected_30d_revenue").alias("expected_30d_revenue"),
        F.sum("may_lose_30d").alias("may_lose_30d"))
    all_customers = scores.agg(F.count(F.lit(1))).scalar()
    all_risk = scores.agg(F.sum("revenue_at_risk")).scalar()
    return per.select("*", pct(F.col("customer_count"), all_customers).alias("customer_share_pct"),
                      pct(F.col("total_revenue_at_risk"), all_risk).alias("risk_share_pct"))


SEGMENT_SUMMARY_SQL = with_scores("""
WITH per AS (SELECT segment_name, count(*) AS customer_count, avg(recency) AS avg_recency,
        avg(frequency) AS avg_frequency, sum(monetary) AS total_monetary, avg(monetary) AS avg_monetary,
        avg(churn_probability) AS avg_churn_prob, sum(revenue_at_risk) AS total_revenue_at_risk,
        avg(predicted_future_value) AS avg_predicted_value, sum(expected_30d_revenue) AS expected_30d_revenue,
        sum(may_lose_30d) AS may_lose_30d FROM scores GROUP BY 1),
tot AS (SELECT count(*) AS n, sum(revenue_at_risk) AS r FROM scores)
SELECT per.*, customer_count * 100.0 / n AS customer_share_pct,
       CASE WHEN r <> 0 THEN total_revenue_at_risk * 100.0 / r ELSE 0.0 END AS risk_share_pct
FROM per, tot
""")


def _breakdown(scores: DataFrame, dim: str, col: str) -> DataFrame:
    return (scores.groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("expected_30d_revenue").alias("expected_30d_revenue"),
                 F.sum("may_lose_30d").alias("may_lose_30d"))
            .select(F.lit(dim).alias("dimension"), "value", "customers", "expected_30d_revenue",
                    "may_lose_30d",
                    pct(F.col("may_lose_30d"), F.col("expected_30d_revenue")).alias("loss_pct")))


def revenue_risk_breakdown(scores: DataFrame, top_countries: int = 5) -> DataFrame:
    """Expected 30-day revenue and possible loss by segment, risk level and top countries."""
    countries = _breakdown(scores, "country", "country")
    w = Window.orderBy(F.desc("may_lose_30d"), F.asc("value"))
    # One row per country: the ranking window runs over the small grouped table.
    top = (countries.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_countries)
           .drop("_r"))
    return (_breakdown(scores, "segment", "segment_name")
            .unionByName(_breakdown(scores, "risk_level", "risk_level")).unionByName(top))


REVENUE_RISK_BREAKDOWN_SQL = with_scores("""
WITH b AS (
  SELECT 'segment' AS dimension, segment_name AS value, count(*) AS customers, sum(expected_30d_revenue) AS e,
         sum(may_lose_30d) AS m FROM scores GROUP BY 2
  UNION ALL SELECT 'risk_level', risk_level, count(*), sum(expected_30d_revenue), sum(may_lose_30d) FROM scores GROUP BY 2
  UNION ALL SELECT * FROM (SELECT 'country', country, count(*), sum(expected_30d_revenue) AS e, sum(may_lose_30d) AS m
                           FROM scores GROUP BY 2 ORDER BY m DESC, 2 LIMIT 5))
SELECT dimension, value, customers, e AS expected_30d_revenue, m AS may_lose_30d,
       CASE WHEN e <> 0 THEN m * 100.0 / e ELSE 0.0 END AS loss_pct FROM b
""")


def priority_matrix(scores: DataFrame) -> DataFrame:
    top = scores.agg(F.max("monetary")).scalar()
    value_pct = F.when(top > 0, clamp(F.col("monetary") / top * 100.0, 5.0, 95.0)).otherwise(5.0)
    out = scores.select("customer_id", "churn_probability", value_pct.alias("value_pct"),
                        clamp((1.0 - F.col("churn_probability")) * 100.0, 5.0, 95.0).alias("retention_pct"))
    hi_value = F.col("value_pct") >= 50
    churny = F.col("churn_probability") >= 0.5
    quadrant = (F.when(hi_value & churny, "Priority Customers").when(~hi_value & churny, "Lower Priority")
                .when(hi_value & ~churny, "Loyal Customers").otherwise("Healthy Customers"))
    return out.select("customer_id", "value_pct", "retention_pct", quadrant.alias("quadrant"))


PRIORITY_MATRIX_SQL = with_scores("""
WITH m AS (SELECT max(monetary) AS top FROM scores),
v AS (SELECT customer_id, churn_probability,
             CASE WHEN top > 0 THEN least(greatest(monetary / top * 100.0, 5.0), 95.0) ELSE 5.0 END AS value_pct,
             least(greatest((1.0 - churn_probability) * 100.0, 5.0), 95.0) AS retention_pct FROM scores, m)
SELECT customer_id, value_pct, retention_pct,
       CASE WHEN value_pct >= 50 AND churn_probability >= 0.5 THEN 'Priority Customers'
            WHEN value_pct < 50 AND churn_probability >= 0.5 THEN 'Lower Priority'
            WHEN value_pct >= 50 AND churn_probability < 0.5 THEN 'Loyal Customers'
            ELSE 'Healthy Customers' END AS quadrant FROM v
""")


def page_rows(filtered: DataFrame, order_cols: list, page: int, limit: int) -> DataFrame:
    """Rows of one page of `filtered` in the given order, with 1-based position.

    `orderBy(...).limit(k)` is planned as a per-partition top-k followed by a
    merge of at most k rows per partition, so a page never sorts the whole
    table in one task. The position window then runs over at most k rows.
    """
    page = max(1, int(page))
    limit = max(1, int(limit))
    upto = page * limit
    top = filtered.orderBy(*order_cols).limit(upto)
    w = Window.orderBy(*order_cols)
    return (top.withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") > upto - limit))


def _list_filter(search: str | None = None, risk_level: str | None = None, segment: str | None = None) -> Column:
    holds = F.lit(True)
    if search:
        holds &= F.lower("customer_id").contains(search.lower())
    if risk_level:
        holds &= F.col("risk_level") == risk_level
    if segment:
        holds &= F.col("segment_name") == segment
    return holds


# Pages that customer lists are asked for in daily use: by id, by risk, by segment, and far down the list.
LIST_REQUESTS = (
    {"search": "10", "limit": 10, "page": 2},
    {"risk_level": "High Risk", "sort_by": "churn_probability", "order": "asc"},
    {"segment": "Active Customers", "sort_by": "monetary", "limit": 100},
    {"search": "1", "risk_level": "Medium Risk", "segment": "At-Risk VIP Customers", "sort_by": "recency", "order": "asc"},
    {"sort_by": "country", "order": "asc", "page": 2},
    {"risk_level": "high risk"},
    {"sort_by": "frequency", "page": 1_000_000},
)


def customer_list_pages(scores: DataFrame, contacts: DataFrame, requests: Sequence[dict] = LIST_REQUESTS) -> DataFrame:
    """The pages of several list requests, numbered from 1; each has the parameters of `customer_list_page`."""
    filters, keys, pages = {}, {}, {}
    for number, request in enumerate(requests, 1):
        filters[number] = _list_filter(*[request.get(name) for name in ("search", "risk_level", "segment")])
        column = F.col(request["sort_by"] if request.get("sort_by") in SORTABLE else "revenue_at_risk")
        keys[number] = column if str(request.get("order", "desc")).lower() == "asc" else -column
        pages[number] = max(1, int(request.get("page", 1))), min(100, max(1, int(request.get("limit", 20))))
    listed = with_positions(for_requests(scores, filters), keys, "customer_id")
    limit = F.coalesce(*[F.when(F.col("request") == n, F.lit(size)) for n, (_, size) in pages.items()])
    wanted = F.coalesce(*[F.when(F.col("request") == n, F.lit(page).cast("long")) for n, (page, _) in pages.items()])
    emails = contacts.select(F.col("customer_id").cast("string").alias("customer_id"), F.col("contact_email").alias("email"))
    return (listed.where(F.ceil(F.col("position") / limit) == wanted).join(emails, "customer_id", "left")
            .select("request", "position", "customer_id", "churn_probability", "revenue_at_risk", "predicted_future_value",
                    "monetary", "recency", "frequency", "risk_level", "segment_name", "email", "total",
                    F.ceil(F.col("total") / limit).cast("long").alias("total_pages")))


def churn_composition(scores: DataFrame) -> DataFrame:
    """Churned and retained customers per segment and overall; the segment with the highest mean risk is marked."""
    rows = scores.rollup("segment_name").agg(
        F.grouping("segment_name").alias("is_all"), F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn_label") == 1).alias("churned"), F.count_if(F.col("churn_label") == 0).alias("retained"),
        F.avg("churn_probability").alias("avg_churn_probability")).where("customers > 0")
    # One row per segment, so the ranking window is small.
    first = F.row_number().over(Window.partitionBy("is_all").orderBy(F.desc("avg_churn_probability"), "segment_name")) == 1
    return rows.select(
        F.when(F.col("is_all") == 1, "All").otherwise(F.col("segment_name")).alias("segment_name"), "customers", "churned",
        "retained", pct(F.col("churned"), F.col("customers")).alias("churned_pct"), "avg_churn_probability",
        (first & (F.col("is_all") == 0)).alias("is_highest"))


CHURN_COMPOSITION_SQL = with_scores("""
WITH s AS (SELECT segment_name, count(*) AS customers, sum(churn_label)::BIGINT AS churned, avg(churn_probability) AS p
           FROM scores GROUP BY ROLLUP (segment_name)),
top AS (SELECT segment_name FROM s WHERE segment_name IS NOT NULL ORDER BY p DESC, segment_name LIMIT 1)
SELECT coalesce(segment_name, 'All') AS segment_name, customers, churned, customers - churned AS retained,
       churned * 100.0 / customers AS churned_pct, p AS avg_churn_probability,
       coalesce(segment_name IN (SELECT segment_name FROM top), false) AS is_highest
FROM s WHERE customers > 0
""")


def top_future_spenders(features: DataFrame, n: int = 10) -> DataFrame:
    """The customers who spent most after the cutoff, next to their spend before it."""
    total = features.agg(F.sum("future_revenue_90d")).scalar()
    order = [F.desc("future_revenue_90d"), F.asc("customer_id")]
    top = features.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id", "monetary",
                      "recent_spend_90d", "future_revenue_90d", "churn_label",
                      pct(F.col("future_revenue_90d"), total).alias("future_share_pct"))


TOP_FUTURE_SPENDERS_SQL = with_features("""
SELECT CAST(row_number() OVER (ORDER BY future_revenue_90d DESC, customer_id) AS INTEGER) AS rank, customer_id, monetary,
       recent_spend_90d, future_revenue_90d, churn_label,
       coalesce(future_revenue_90d * 100.0 / nullif(sum(future_revenue_90d) OVER (), 0), 0) AS future_share_pct
FROM features QUALIFY rank <= 10
""")


def customer_list_page(scores: DataFrame, contacts: DataFrame | None = None, search: str | None = None,
                       risk_level: str | None = None, segment: str | None = None,
                       sort_by: str = "revenue_at_risk", order: str = "desc", page: int = 1,
                       limit: int = 20) -> DataFrame:
    """One page of scored customers with filters, a whitelisted sort and contact e-mail."""
    limit = min(100, max(1, int(limit)))
    sort_by = sort_by if sort_by in SORTABLE else "revenue_at_risk"
    f = scores.where(_list_filter(search, risk_level, segment))
    key = F.col(sort_by).asc() if str(order).lower() == "asc" else F.col(sort_by).desc()
    rows = page_rows(f, [key, F.col("customer_id").asc()], page, limit)
    total = f.agg(F.count(F.lit(1))).scalar()
    if contacts is not None:
        emails = contacts.select(F.col("customer_id").cast("string").alias("customer_id"),
                                 F.col("contact_email").alias("email"))
        rows = rows.join(emails, "customer_id", "left")
    else:
        rows = rows.withColumn("email", F.lit(None).cast("string"))
    return rows.select("position", "customer_id", "churn_probability", "revenue_at_risk",
                       "predicted_future_value", "monetary", "recency", "frequency", "risk_level",
                       "segment_name", "email", total.alias("total"),
                       F.ceil(total / F.lit(float(limit))).cast("long").alias("total_pages"))


def customer_detail(scores: DataFrame, features: DataFrame, contacts: DataFrame | None) -> DataFrame:
    feats = features.drop("recency", "frequency", "monetary", "country", "churn_label")
    out = scores.join(feats, "customer_id", "left")
    if contacts is not None:
        c = contacts.select(F.col("customer_id").cast("string").alias("customer_id"),
                            "contact_email", "consent")
        out = out.join(c, "customer_id", "left")
    else:
        out = out.withColumn("contact_email", F.lit(None).cast("string")).withColumn(
            "consent", F.lit(None).cast("boolean"))
    first = ["customer_id", "churn_probability", "predicted_future_value", "revenue_at_risk",
             "risk_level", "segment_name", "recency", "frequency", "monetary", "average_order_value",
             "unique_products", "country", "contact_email", "consent"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def latest_customer_purchases(clean: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's n most recent lines.

    `row_number() <= n` lets Spark insert a per-partition group limit before
    the shuffle, so even a customer with a huge share of the lines sends at
    most n rows per map task.
    """
    order = [F.col("invoice_date").desc_nulls_last(), F.col("invoice").desc(),
             F.col("stock_code").asc(), F.col("quantity").asc(), F.col("price").asc(),
             F.col("description").asc_nulls_first(), F.col("country").asc()]
    w = Window.partitionBy("customer_id").orderBy(*order)
    return (clean.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("customer_id", "rank", "invoice", "stock_code", "description", "quantity",
                    "price", "revenue", "invoice_date", "is_cancelled"))


def segment_profile(scores: DataFrame) -> DataFrame:
    per = scores.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"),
                                             F.sum("monetary").alias("total_monetary"))
    for c in ("recency", "frequency", "monetary"):
        med = exact_percentiles(scores, c, [0.5], group=["segment_name"])
        per = per.join(med.withColumnRenamed("p_0", f"median_{c}"), "segment_name", "left")
    per = per.select("segment_name", "customers", "median_recency", "median_frequency", "median_monetary",
                     "total_monetary")
    n = scores.agg(F.count(F.lit(1))).scalar()
    total = scores.agg(F.sum("monetary")).scalar()
    return per.select("*", pct(F.col("customers"), n).alias("customers_pct"),
                      pct(F.col("total_monetary"), total).alias("revenue_pct"))


SEGMENT_PROFILE_SQL = with_scores("""
WITH per AS (SELECT segment_name, count(*) AS customers, quantile_cont(recency, 0.5) AS median_recency,
        quantile_cont(frequency, 0.5) AS median_frequency, quantile_cont(monetary, 0.5) AS median_monetary,
        sum(monetary) AS total_monetary FROM scores GROUP BY 1),
t AS (SELECT count(*) AS n, sum(monetary) AS m FROM scores)
SELECT per.*, customers * 100.0 / n AS customers_pct,
       CASE WHEN m <> 0 THEN total_monetary * 100.0 / m ELSE 0.0 END AS revenue_pct FROM per, t
""")

RECENCY_BINS = [("(-1,30]", -1, 30), ("(30,60]", 30, 60), ("(60,90]", 60, 90), ("(90,180]", 90, 180),
                ("(180,365]", 180, 365), ("(365,1000]", 365, 1000)]


def churn_by_recency_bin(features: DataFrame) -> DataFrame:
    label = F.lit(">1000")
    for name, lo, hi in reversed(RECENCY_BINS):
        label = F.when((F.col("recency") > lo) & (F.col("recency") <= hi), F.lit(name)).otherwise(label)
    per = features.groupBy(label.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churn_label").cast("long").alias("churned"))
    names = [b[0] for b in RECENCY_BINS] + [">1000"]
    spark = features.sparkSession
    bins = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "bin string, bin_order int")
    return (bins.join(per, "bin", "left")
            .select("bin", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
                    F.when(F.col("customers") > 0, F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "bin_order")
            .orderBy("bin_order").drop("bin_order"))


CHURN_BY_RECENCY_BIN_SQL = with_scores("""
WITH bins(bin, lo, hi) AS (VALUES ('(-1,30]', -1, 30), ('(30,60]', 30, 60), ('(60,90]', 60, 90),
        ('(90,180]', 90, 180), ('(180,365]', 180, 365), ('(365,1000]', 365, 1000)),
lab AS (SELECT coalesce((SELECT bin FROM bins WHERE recency > lo AND recency <= hi), '>1000') AS bin, churn_label
        FROM features),
per AS (SELECT bin, count(*) AS customers, sum(churn_label) AS churned FROM lab GROUP BY 1),
allb AS (SELECT bin FROM bins UNION ALL SELECT '>1000')
SELECT allb.bin, coalesce(customers, 0) AS customers, coalesce(churned, 0) AS churned,
       CASE WHEN customers > 0 THEN churned / customers END AS churn_rate
FROM allb LEFT JOIN per USING (bin)
""")


def repeat_buyer_split(features: DataFrame) -> DataFrame:
    buyers = features.where(F.col("frequency") >= 1)
    grp = F.when(F.col("frequency") == 1, "one_time").otherwise("repeat")
    per = buyers.groupBy(grp.alias("buyer_group")).agg(F.count(F.lit(1)).alias("customers"),
                                                         F.sum("monetary").alias("spend"))
    spark = features.sparkSession
    groups = spark.createDataFrame([("one_time",), ("repeat",)], "buyer_group string")
    n = buyers.agg(F.count(F.lit(1))).scalar()
    total = buyers.agg(F.sum("monetary")).scalar()
    out = groups.join(per, "buyer_group", "left").select(
        "buyer_group", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"))
    return out.select("buyer_group", "customers", pct(F.col("customers"), n).alias("customers_pct"),
                      "spend", pct(F.col("spend"), total).alias("spend_pct"))


REPEAT_BUYER_SPLIT_SQL = with_scores("""
WITH b AS (SELECT * FROM features WHERE frequency >= 1),
g(buyer_group) AS (VALUES ('one_time'), ('repeat')),
per AS (SELECT CASE WHEN frequency = 1 THEN 'one_time' ELSE 'repeat' END AS buyer_group, count(*) AS customers,
               sum(monetary) AS spend FROM b GROUP BY 1),
t AS (SELECT count(*) AS n, sum(monetary) AS m FROM b)
SELECT g.buyer_group, coalesce(customers, 0) AS customers,
       CASE WHEN n <> 0 THEN coalesce(customers, 0) * 100.0 / n ELSE 0.0 END AS customers_pct,
       coalesce(spend, 0.0) AS spend,
       CASE WHEN m <> 0 THEN coalesce(spend, 0.0) * 100.0 / m ELSE 0.0 END AS spend_pct
FROM g LEFT JOIN per USING (buyer_group), t
""")


LATEST_CUSTOMER_PURCHASES_SQL = with_scores("""
SELECT customer_id, CAST(rank AS INTEGER) AS rank, invoice, stock_code, description, quantity, price, revenue,
       invoice_date, is_cancelled
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC NULLS LAST, invoice DESC,
                 stock_code, quantity, price, description NULLS FIRST, country) AS rank FROM clean)
WHERE rank <= 10
""")


def _customer_list_page_sql() -> str:
    return with_scores(f"""
WITH contacts AS ({MERGE_CUSTOMER_CONTACTS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY revenue_at_risk DESC, customer_id) AS position FROM scores)
SELECT position, r.customer_id, churn_probability, revenue_at_risk, predicted_future_value, monetary, recency,
       frequency, risk_level, segment_name, c.contact_email AS email, (SELECT count(*) FROM scores) AS total,
       CAST(ceil((SELECT count(*) FROM scores) / 20.0) AS BIGINT) AS total_pages
FROM r LEFT JOIN contacts c ON CAST(c.customer_id AS VARCHAR) = r.customer_id
WHERE position <= 20
""")


CUSTOMER_LIST_PAGE_SQL = _customer_list_page_sql()
