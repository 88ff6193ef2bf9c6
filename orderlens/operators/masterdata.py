"""Current-state tables folded from change logs: stock per product, contact
per customer, and the unit price rule shared by stock, expiry and clearance.

Each fold is one group-by with `max_by` over a total ordering, so re-applying
the same log, or the log in another order, gives the same table, and a
product or customer with many log rows never needs a sort of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import norm_code, ntz_micros

STOCK_COLUMNS = ["stock_code", "description", "counted_at", "units_on_hand", "unit_cost",
                 "lead_time_days", "service_level", "expiry_date"]
MIN_UNIT_PRICE = 1.5


def merge_stock_counts(counts: DataFrame) -> DataFrame:
    """Latest count per product (ties: most units, nulls lowest); exact repeats count once."""
    rows = counts.withColumn("stock_code", norm_code("stock_code")).select(*STOCK_COLUMNS).distinct()
    # Total order: time, units, then every other value, so the pick never depends on arrival order.
    order = F.struct("counted_at", "units_on_hand", "unit_cost", "lead_time_days", "service_level",
                     "expiry_date", "description")
    picked = rows.groupBy("stock_code").agg(
        F.max_by(F.struct(*STOCK_COLUMNS[1:]), order).alias("r"),
        F.max_by(F.when(F.col("description").isNotNull(), F.col("description")),
                 F.when(F.col("description").isNotNull(), F.struct("counted_at", "description")))
        .alias("latest_description"),
        F.count(F.lit(1)).alias("counts_seen"))
    return picked.select(
        "stock_code", F.coalesce(F.col("r.description"), F.col("latest_description")).alias("description"),
        F.col("r.counted_at").alias("counted_at"), F.col("r.units_on_hand").alias("units_on_hand"),
        F.col("r.unit_cost").alias("unit_cost"), F.col("r.lead_time_days").alias("lead_time_days"),
        F.col("r.service_level").alias("service_level"), F.col("r.expiry_date").alias("expiry_date"),
        "counts_seen")


MERGE_STOCK_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT upper(trim(stock_code)) AS stock_code, description, counted_at, units_on_hand, unit_cost,
                  lead_time_days, service_level, expiry_date FROM stock_counts),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY counted_at DESC, units_on_hand DESC NULLS LAST,
                  unit_cost DESC NULLS LAST, lead_time_days DESC NULLS LAST, service_level DESC NULLS LAST,
                  expiry_date DESC NULLS LAST, description DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY stock_code) AS counts_seen FROM d),
ld AS (SELECT stock_code, arg_max(description, (counted_at, description)) AS ldesc FROM d
       WHERE description IS NOT NULL GROUP BY 1)
SELECT r.stock_code, coalesce(r.description, ld.ldesc) AS description, counted_at, units_on_hand, unit_cost,
       lead_time_days, service_level, expiry_date, counts_seen
FROM r LEFT JOIN ld USING (stock_code) WHERE rn = 1
"""


def upsert_current(existing: DataFrame | None, updates: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Merge `updates` into a stored current-state table: per key the row with the
    largest `order_cols` wins. Idempotent and order-independent."""
    rows = updates if existing is None else existing.unionByName(updates)
    rest = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(*order_cols, *rest)).alias("r"))
    return picked.select(key, *[F.col(f"r.{c}").alias(c) for c in rest])


def product_unit_prices(clean: DataFrame) -> DataFrame:
    """Per product: max(mean price of clean purchase lines, 1.5)."""
    purchases = clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled"))
    return (purchases.groupBy(norm_code("stock_code").alias("stock_code"))
            .agg(F.greatest(F.avg("price"), F.lit(MIN_UNIT_PRICE)).alias("unit_price")))


VALID_EMAIL = r"^[^@]+@[^@]+$"


def merge_customer_contacts(contacts: DataFrame, clean: DataFrame) -> DataFrame:
    """One current contact row per customer seen in the contact log or the clean lines."""
    rows = contacts.distinct()
    addr = F.lower(F.trim("email"))
    valid = addr.isNotNull() & (addr != "") & (F.size(F.split(addr, "@", -1)) == 2)
    per = rows.groupBy("customer_id").agg(
        F.min_by(F.when(valid, addr), F.when(valid, F.struct(-ntz_micros(F.col("updated_at")), addr)))
        .alias("email_picked"),
        F.max_by(F.col("consent"), F.when(F.col("consent").isNotNull(),
                                          F.struct("updated_at", "consent"))).alias("consent"),
        F.max("updated_at").alias("updated_at"),
        F.count(F.lit(1)).alias("rows_seen"),
        F.min_by(F.col("source"), F.struct(-ntz_micros(F.col("updated_at")), F.col("source")))
        .alias("contact_source"))
    buyers = clean.select(F.col("customer_id").cast("long").alias("customer_id")).distinct()
    ids = per.select("customer_id").unionByName(buyers).distinct()
    out = ids.join(per, "customer_id", "left")
    return out.select(
        "customer_id", F.col("email_picked").alias("email"),
        F.coalesce(F.col("email_picked"),
                   F.concat(F.lit("customer_"), F.col("customer_id").cast("string"), F.lit("@example.com")))
        .alias("contact_email"),
        "consent", "updated_at", F.coalesce("rows_seen", F.lit(0)).cast("long").alias("rows_seen"),
        F.coalesce("contact_source", F.lit("Synthetic / Demo")).alias("contact_source"))


MERGE_CUSTOMER_CONTACTS_SQL = """
WITH clean_ids AS (SELECT DISTINCT customer_id FROM retail_lines WHERE customer_id IS NOT NULL AND price > 0),
d AS (SELECT DISTINCT * FROM customer_contacts),
e AS (SELECT *, lower(trim(email)) AS addr FROM d),
v AS (SELECT *, addr IS NOT NULL AND addr <> '' AND len(string_split(addr, '@')) = 2 AS ok FROM e),
per AS (SELECT customer_id,
          arg_min(addr, (-epoch_us(updated_at), addr)) FILTER (WHERE ok) AS email,
          arg_max(consent, (updated_at, consent)) FILTER (WHERE consent IS NOT NULL) AS consent,
          max(updated_at) AS updated_at, count(*) AS rows_seen,
          arg_min(source, (-epoch_us(updated_at), source)) AS contact_source
        FROM v GROUP BY 1),
ids AS (SELECT customer_id FROM per UNION SELECT customer_id FROM clean_ids)
SELECT ids.customer_id, email, coalesce(email, 'customer_' || CAST(ids.customer_id AS VARCHAR) || '@example.com') AS contact_email,
       consent, updated_at, coalesce(rows_seen, 0) AS rows_seen, coalesce(contact_source, 'Synthetic / Demo') AS contact_source
FROM ids LEFT JOIN per USING (customer_id)
"""
