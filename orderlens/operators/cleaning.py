"""Cleaning of the raw order-line log into the `transactions` table.

Steps, in order: trim text and parse the invoice time; drop lines without a
customer; drop exact repeats of the trimmed, parsed line; keep strictly
positive prices; flag cancellations and compute line revenue. Cancelled lines
and non-positive quantities stay: later jobs need them (cancellation features,
write-offs in monthly revenue).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import parse_invoice_ts

CLEAN_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                 "price", "customer_id", "country", "is_cancelled", "revenue"]
# Distinct lines take about 250 bytes each in a task's memory.
LINES_PER_TASK = 400_000

# Same cleaning in DuckDB SQL over the raw `retail_lines` table; used by the
# tests as an independent statement of the result.
CLEAN_TRANSACTIONS_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       upper(invoice) LIKE 'C%' AS is_cancelled,
       quantity * price AS revenue
FROM (
  SELECT DISTINCT trim(invoice) AS invoice, trim(stock_code) AS stock_code,
         trim(description) AS description, CAST(quantity AS BIGINT) AS quantity,
         try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date, price,
         CAST(customer_id AS VARCHAR) AS customer_id, trim(country) AS country
  FROM retail_lines
  WHERE customer_id IS NOT NULL
) d
WHERE price > 0
"""


def with_clean(body: str) -> str:
    """Prefix a DuckDB query with the clean-lines CTE named `clean`."""
    text = body.strip()
    if text.upper().startswith("WITH "):
        return f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),\n{text[5:]}"
    return f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL})\n{text}"


def normalise_lines(raw: DataFrame) -> DataFrame:
    """Trim text columns, parse the invoice time and type the columns."""
    return raw.select(
        F.trim("invoice").alias("invoice"),
        F.trim("stock_code").alias("stock_code"),
        F.trim("description").alias("description"),
        F.col("quantity").cast("long").alias("quantity"),
        parse_invoice_ts("invoice_date").alias("invoice_date"),
        F.col("price").cast("double").alias("price"),
        F.col("customer_id").cast("long").alias("customer_id_num"),
        F.trim("country").alias("country"),
    )


def deduplicated_lines(raw: DataFrame, described: bool = True) -> DataFrame:
    """Lines with a customer, exact repeats removed.

    Lines are dealt out by invoice: repeats meet, the lines of an invoice stay together, which compresses
    well, and later groupings by invoice need no shuffle of their own. Because they compress well, Spark would join
    them into tasks whose distinct lines don't fit in memory; large inputs are therefore dealt out by their row count.
    Spark writes lines for up to `spark.shuffle.sort.bypassMergeThreshold` tasks straight to disk. For more tasks it
    would gather them in memory first and write them twice, so that is the most.

    Unless `described`, a 64-bit hash takes the place of the description. It tells lines apart that agree in all else,
    and takes less room.
    """
    lines = normalise_lines(raw).where(F.col("customer_id_num").isNotNull())
    if not described:
        lines = lines.withColumn("description", F.xxhash64("description"))
    context = raw.sparkSession.sparkContext
    tasks = math.ceil(raw.count() / LINES_PER_TASK)
    if tasks > context.defaultParallelism:
        most = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        return lines.repartition(min(tasks, max(most, context.defaultParallelism)), "invoice").dropDuplicates()
    return lines.repartition("invoice").dropDuplicates()


def finish_lines(lines: DataFrame) -> DataFrame:
    """Add the cancellation flag and revenue and give the output column order."""
    return lines.select(
        "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
        F.col("customer_id_num").cast("string").alias("customer_id"),
        "country",
        F.upper(F.col("invoice")).startswith("C").alias("is_cancelled"),
        (F.col("quantity") * F.col("price")).alias("revenue"),
    )


def clean_transactions(raw: DataFrame, described: bool = True) -> DataFrame:
    """Clean raw order lines (schema of `retail_lines`) into transactions, without descriptions unless `described`."""
    clean = finish_lines(deduplicated_lines(raw, described).where(F.col("price") > 0))
    return clean if described else clean.drop("description")


def check_clean(clean: DataFrame) -> dict[str, int]:
    """Post-conditions of the clean table, in one aggregate pass.

    Raises ValueError when a customer id is null, a price is not positive or
    the table is empty. Returns the counts.
    """
    row = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(~(F.col("price") > 0)).alias("bad_prices"),
    ).first()
    counts = row.asDict()
    if counts["rows"] == 0:
        raise ValueError("cleaning produced no rows: the input holds no valid line")
    if counts["null_customers"]:
        raise ValueError(f"{counts['null_customers']} clean rows have no customer")
    if counts["bad_prices"]:
        raise ValueError(f"{counts['bad_prices']} clean rows have price <= 0")
    return counts


def etl_funnel(raw: DataFrame) -> DataFrame:
    """Rows in, out and removed at each cleaning step, plus cancellations flagged.

    Two aggregate passes: one over the raw lines, one over the distinct lines
    (the de-duplication shuffle the cleaning itself needs).
    """
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("customer_id").isNotNull()).alias("with_customer"),
    )
    distinct = deduplicated_lines(raw)
    dist_counts = distinct.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("price") > 0).alias("priced_rows"),
        F.count_if((F.col("price") > 0) & F.upper("invoice").startswith("C")).alias("cancelled"),
    )
    raw_struct = raw_counts.select(F.struct("raw_rows", "with_customer")).scalar()
    c = dist_counts.select("*", raw_struct["raw_rows"].alias("raw_rows"),
                           raw_struct["with_customer"].alias("with_customer"))
    def step(name, order, rows_in, rows_out, flagged):
        return F.struct(F.lit(name).alias("step"), F.lit(order).alias("step_order"),
                        F.col(rows_in).alias("rows_in"), F.col(rows_out).alias("rows_out"),
                        flagged.cast("long").alias("flagged"))

    steps = F.array(
        step("raw", 1, "raw_rows", "raw_rows", F.lit(0)),
        step("customer_filter", 2, "raw_rows", "with_customer", F.lit(0)),
        step("dedup", 3, "with_customer", "distinct_rows", F.lit(0)),
        step("price_filter", 4, "distinct_rows", "priced_rows", F.lit(0)),
        step("cancel_flag", 5, "priced_rows", "priced_rows", F.col("cancelled")),
    )
    out = c.select(F.inline(steps))
    return out.select(
        "step", F.col("step_order").cast("int"), "rows_in", "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("removed"), "flagged")


ETL_FUNNEL_SQL = f"""
WITH d AS (
  SELECT DISTINCT trim(invoice) AS invoice, trim(stock_code) AS stock_code,
         trim(description) AS description, quantity,
         try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date, price,
         customer_id, trim(country) AS country
  FROM retail_lines WHERE customer_id IS NOT NULL),
r AS (SELECT count(*) AS raw_rows, count(customer_id) AS with_customer FROM retail_lines),
s AS (SELECT count(*) AS distinct_rows, count(*) FILTER (WHERE price > 0) AS priced_rows,
             count(*) FILTER (WHERE price > 0 AND upper(invoice) LIKE 'C%') AS cancelled FROM d)
SELECT * FROM (
  SELECT 'raw' AS step, 1 AS step_order, raw_rows AS rows_in, raw_rows AS rows_out, 0 AS removed, 0 AS flagged FROM r, s
  UNION ALL SELECT 'customer_filter', 2, raw_rows, with_customer, raw_rows - with_customer, 0 FROM r, s
  UNION ALL SELECT 'dedup', 3, with_customer, distinct_rows, with_customer - distinct_rows, 0 FROM r, s
  UNION ALL SELECT 'price_filter', 4, distinct_rows, priced_rows, distinct_rows - priced_rows, 0 FROM r, s
  UNION ALL SELECT 'cancel_flag', 5, priced_rows, priced_rows, 0, cancelled FROM r, s)
"""
