"""Question-driven retrieval: tag assistant questions with an intent and
parameters, then answer expiry and customer questions for the whole question
log at once.

Answers use equi-joins only. Expiry questions look up position ranges in the
product table ordered by expiry date (a per-day calendar of cumulative counts
and values turns "products expiring before date d" into one lookup), and
customer questions read the global top-20 spenders, which is exactly the
answer prefix for any spend threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.operators.ordering import running_totals

MAX_ROWS = 25


def question_intent_tagging(questions: DataFrame) -> DataFrame:
    t = F.lower(F.trim("text"))
    day_n = F.regexp_extract(t, r"(\d+)\s*-?\s*days?", 1)
    cust = F.regexp_extract(t, r"customer\s*(?:id\s*)?[#:]?\s*(\d{4,})", 1)
    amount = F.regexp_extract(t, r"£?\s*(\d[\d,]*(?:\.\d+)?)", 1)
    expir = t.contains("expir")
    intent = (F.when(expir & (day_n != ""), "expiring_within")
              .when(expir & (t.contains("week") | t.contains("month")), "expiring_within")
              .when(t.contains("expired"), "expired")
              .when(cust != "", "customer_lookup")
              .when(t.contains("spen") & (amount != ""), "spend_threshold")
              .when(t.contains("top") & (t.contains("spender") | t.contains("customers")), "top_spenders")
              .when(t.contains("risk"), "high_risk")
              .otherwise("general"))
    days = (F.when(expir & (day_n != ""), day_n.try_cast("int"))
            .when(expir & t.contains("week"), F.lit(7)).when(expir & t.contains("month"), F.lit(30)))
    tagged = questions.select("question_id", "session_id", intent.alias("intent"), days.alias("_d"),
                              cust.alias("_c"), amount.alias("_a"))
    return tagged.select(
        "question_id", "session_id", "intent",
        F.when(F.col("intent") == "expiring_within", F.col("_d")).cast("int").alias("days"),
        F.when(F.col("intent") == "customer_lookup", F.col("_c").try_cast("long")).alias("customer_id"),
        F.when(F.col("intent") == "spend_threshold",
               F.regexp_replace(F.col("_a"), ",", "").try_cast("double")).alias("amount"))


QUESTION_INTENT_TAGGING_SQL = r"""
WITH t AS (SELECT question_id, session_id, lower(trim(text)) AS t FROM assistant_questions),
x AS (SELECT *, regexp_extract(t, '(\d+)\s*-?\s*days?', 1) AS day_n,
             regexp_extract(t, 'customer\s*(?:id\s*)?[#:]?\s*(\d{4,})', 1) AS cust,
             regexp_extract(t, '£?\s*(\d[\d,]*(?:\.\d+)?)', 1) AS amt,
             contains(t, 'expir') AS expir FROM t),
i AS (SELECT *, CASE WHEN expir AND day_n <> '' THEN 'expiring_within'
                     WHEN expir AND (contains(t, 'week') OR contains(t, 'month')) THEN 'expiring_within'
                     WHEN contains(t, 'expired') THEN 'expired'
                     WHEN cust <> '' THEN 'customer_lookup'
                     WHEN contains(t, 'spen') AND amt <> '' THEN 'spend_threshold'
                     WHEN contains(t, 'top') AND (contains(t, 'spender') OR contains(t, 'customers')) THEN 'top_spenders'
                     WHEN contains(t, 'risk') THEN 'high_risk' ELSE 'general' END AS intent FROM x)
SELECT question_id, session_id, intent,
       CASE WHEN intent = 'expiring_within' THEN
            CAST(CASE WHEN day_n <> '' THEN day_n WHEN contains(t, 'week') THEN '7' ELSE '30' END AS INTEGER) END AS days,
       CASE WHEN intent = 'customer_lookup' THEN TRY_CAST(cust AS BIGINT) END AS customer_id,
       CASE WHEN intent = 'spend_threshold' THEN TRY_CAST(replace(amt, ',', '') AS DOUBLE) END AS amount
FROM i
"""


def _calendar(products: DataFrame, order_col: str) -> DataFrame:
    """Per calendar day d: products (and their units, value) with expiry strictly before d."""
    per_day = products.groupBy(F.col(order_col).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("u"), F.sum("stock_value").alias("v"))
    span = per_day.agg(F.date_sub(F.min("d"), 1).alias("lo"), F.date_add(F.max("d"), 1).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day of the expiry span: the running sum is over a small table.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    full = days.join(per_day, days["day"] == per_day["d"], "left").fillna(0, ["n", "u", "v"])
    return full.select("day", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before_n"),
                       F.coalesce(F.sum("u").over(w), F.lit(0)).alias("before_u"),
                       F.coalesce(F.sum("v").over(w), F.lit(0.0)).alias("before_v"))


def retrieve_expiry_products(tagged: DataFrame, questions: DataFrame, stock: DataFrame,
                             prices: DataFrame) -> DataFrame:
    """Matching perishable products per expiry question, at most 25, with totals over all matches.

    `stock` is the merged current stock, `prices` the per-product unit price
    table; days are counted from each question's own date.
    """
    prod = (stock.where(F.col("expiry_date").isNotNull()).join(prices, "stock_code", "left")
            .select("stock_code", F.to_date("expiry_date").alias("exp"),
                    F.when(F.col("units_on_hand") > 0, F.col("units_on_hand")).otherwise(0).cast("int").alias("units"),
                    F.coalesce("unit_price", F.lit(1.5)).alias("unit_price")))
    prod = prod.withColumn("stock_value", F.col("units") * F.col("unit_price"))
    # Product positions in expiry order, from the first and from the last date; of a date, the highest value first.
    prod = prod.withColumn("day", F.unix_date("exp")).withColumn("less", -F.col("stock_value"))
    for name, descending in (("pos_asc", False), ("pos_desc", True)):
        prod = running_totals(prod, "day", ["less", "stock_code"], [], descending).withColumnRenamed("row_pos", name)
    prod = materialize(prod.drop("day", "less"))
    total = prod.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("units").alias("u"),
                              F.sum("stock_value").alias("v"))).scalar()
    cal = _calendar(prod, "exp")
    lo_hi = cal.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    q = (tagged.where(F.col("session_id").isNull() & F.col("intent").isin("expired", "expiring_within"))
         .join(questions.select("question_id", F.to_date("asked_at").alias("asked")), "question_id"))
    bounds = lo_hi.select(F.struct("lo", "hi")).scalar()

    def clamp_day(c):
        return F.least(F.greatest(c, bounds["lo"]), bounds["hi"])

    q = q.select("question_id", "intent", "days", clamp_day(F.col("asked")).alias("d0"),
                 clamp_day(F.date_add(F.col("asked"), F.coalesce(F.col("days"), F.lit(0)) + 1)).alias("d1"))
    c0 = cal.select(F.col("day").alias("d0"), F.col("before_n").alias("n0"), F.col("before_u").alias("u0"),
                    F.col("before_v").alias("v0"))
    c1 = cal.select(F.col("day").alias("d1"), F.col("before_n").alias("n1"), F.col("before_u").alias("u1"),
                    F.col("before_v").alias("v1"))
    q = q.join(c0, "d0").join(c1, "d1")
    expiring = F.col("intent") == "expiring_within"
    # expiring within N: products with asked <= exp <= asked + N; expired: exp < asked.
    first = F.when(expiring, F.col("n0") + 1).otherwise(total["n"] - F.col("n0") + 1)
    count = F.when(expiring, F.col("n1") - F.col("n0")).otherwise(F.col("n0"))
    tot_u = F.when(expiring, F.col("u1") - F.col("u0")).otherwise(F.col("u0"))
    tot_v = F.when(expiring, F.col("v1") - F.col("v0")).otherwise(F.col("v0"))
    q = q.select("question_id", "intent", first.alias("first"), count.alias("cnt"), tot_u.alias("total_units"),
                 tot_v.alias("total_value"))
    wanted = q.select("*", F.explode(F.sequence(F.lit(1), F.least(F.col("cnt"), F.lit(MAX_ROWS)))).alias("rank")) \
        .where(F.col("cnt") > 0)
    wanted = wanted.withColumn("pos", F.col("first") + F.col("rank") - 1)
    a = prod.select(F.col("pos_asc").alias("pos"), F.lit("expiring_within").alias("intent"), "stock_code", "exp",
                    "units", "stock_value")
    d = prod.select(F.col("pos_desc").alias("pos"), F.lit("expired").alias("intent"), "stock_code", "exp",
                    "units", "stock_value")
    j = wanted.join(a.unionByName(d), ["intent", "pos"])
    asked = questions.select("question_id", F.to_date("asked_at").alias("asked"))
    return j.join(asked, "question_id").select(
        "question_id", F.col("rank").cast("int"), "stock_code",
        F.datediff("exp", "asked").cast("int").alias("days_remaining"), "units", "stock_value",
        F.col("total_units").cast("long").alias("total_units"), F.col("total_value").cast("double").alias("total_value"))


def retrieve_customer_records(tagged: DataFrame, features: DataFrame, scores: DataFrame,
                              clean: DataFrame) -> DataFrame:
    """Customer lookups, spend thresholds (top 20) and top spenders (top 10) for main-data questions."""
    last = (clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled"))
            .groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase")))
    cust = (features.select("customer_id", "monetary", "frequency")
            .join(scores.select("customer_id", "churn_probability", "risk_level"), "customer_id", "left")
            .join(last, "customer_id", "left"))
    q = tagged.where(F.col("session_id").isNull())
    cols = ["customer_id", "monetary", "frequency", "churn_probability", "risk_level", "last_purchase"]
    lookup = (q.where(F.col("intent") == "customer_lookup")
              .select("question_id", F.col("customer_id").cast("string").alias("customer_id"))
              .join(cust, "customer_id").select("question_id", F.lit(1).alias("rank"), *cols))
    top = (cust.orderBy(F.desc("monetary"), F.asc("customer_id")).limit(20)
           .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("monetary"), F.asc("customer_id")))))
    spend_q = q.where(F.col("intent") == "spend_threshold").select(
        "question_id", "amount", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("rank"))
    spend = (spend_q.join(F.broadcast(top), "rank").where(F.col("monetary") >= F.col("amount"))
             .select("question_id", "rank", *cols))
    top_q = q.where(F.col("intent") == "top_spenders").select(
        "question_id", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("rank"))
    tops = top_q.join(F.broadcast(top), "rank").select("question_id", "rank", *cols)
    out = lookup.unionByName(spend).unionByName(tops)
    return out.select("question_id", F.col("rank").cast("int"), *cols)


def answer_upload_questions(tags: DataFrame, products: DataFrame, spenders: DataFrame, first_by_amount: int = 20,
                            first_by_rank: int = 10) -> DataFrame:
    """Answers to questions about an upload, from that upload alone.

    `tags` are tagged questions, `products` the expiry products and `spenders` the customers of all uploads. Lists of
    customers are cut, but matches and total_amount count everyone who fits the question.
    """
    days = F.col("days_remaining")
    expired = F.col("intent") == "expired"
    asked = tags.where(F.col("session_id").isNotNull()).withColumnsRenamed({"amount": "least", "customer_id": "wanted"})
    stock = products.select("session_id", F.col("stock_code").alias("item"), "days_remaining",
                            (F.col("units") * F.col("unit_price")).alias("amount"))
    expiring = asked.join(stock, "session_id").where(
        (expired & (days < 0)) | ((F.col("intent") == "expiring_within") & (days >= 0) & (days <= F.col("days"))))
    people = spenders.select("session_id", F.col("customer_id").alias("item"), F.lit(None).cast("int").alias("days_remaining"),
                             F.col("spend").alias("amount"))
    found = asked.join(people, "session_id").where(
        ((F.col("intent") == "customer_lookup") & (F.col("item") == F.col("wanted").cast("string")))
        | ((F.col("intent") == "spend_threshold") & (F.col("amount") >= F.col("least")))
        | (F.col("intent") == "top_spenders"))
    matches = expiring.unionByName(found)
    # Soonest first, but the latest first among what has expired; customers by spend.
    place = F.when(expired, -days).when(days.isNotNull(), days).otherwise(-F.col("amount"))
    question = Window.partitionBy("question_id")
    ranked = matches.select(
        "question_id", F.row_number().over(question.orderBy(place, "item")).alias("rank"), "session_id", "intent", "item",
        "days_remaining", "amount", F.count(F.lit(1)).over(question).alias("matches"),
        F.sum("amount").over(question).alias("total_amount"))
    cut = F.when(F.col("intent") == "spend_threshold", first_by_amount).when(F.col("intent") == "top_spenders", first_by_rank)
    return ranked.where(cut.isNull() | (F.col("rank") <= cut))
