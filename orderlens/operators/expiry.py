"""Expiry tracking and clearance: per-product expiry status, the expiry
dashboard, the filtered product list, a deterministic stand-in stock table,
staff discount requests applied in time order, and shelf labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.functions.columns import norm_code
from orderlens.functions.lineage import materialize
from orderlens.operators.cleaning import with_clean
from orderlens.operators.listing import for_requests, with_positions
from orderlens.operators.masterdata import MIN_UNIT_PRICE, product_unit_prices
from orderlens.operators.ordering import running_totals

DEFAULT_AS_OF = dt.datetime(2024, 12, 10)


def product_expiry_status(stock: DataFrame, clean: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Perishable stocked products: days to expiry, status, discount, label and stock values.

    `stock` is the merged current stock (one row per product).
    """
    prices = product_unit_prices(clean)
    days = F.datediff(F.to_date("expiry_date"), F.lit(as_of.date()))
    p = (stock.where(F.col("expiry_date").isNotNull())
         .join(prices, "stock_code", "left")
         .select("stock_code", "description", "expiry_date", days.cast("int").alias("days_remaining"),
                 F.coalesce("unit_price", F.lit(MIN_UNIT_PRICE)).alias("unit_price"),
                 F.when(F.col("units_on_hand") > 0, F.col("units_on_hand")).otherwise(0).cast("int")
                 .alias("units")))
    d = F.col("days_remaining")
    p = p.select("*", rules.expiry_status(d).alias("status"),
                 rules.catalogue_discount(d).alias("recommended_discount"))
    clearance = F.col("unit_price") * (1 - F.col("recommended_discount") / 100.0)
    return p.select("stock_code", "description", "expiry_date", "days_remaining", "status",
                    "recommended_discount", "unit_price", "units",
                    (F.col("units") * F.col("unit_price")).alias("stock_value"),
                    clearance.alias("clearance_price"), (F.col("units") * clearance).alias("clearance_value"),
                    rules.days_label(d).alias("days_label"))


def _section(df: DataFrame, section: str, buckets: list[str], bucket_col, amount_col) -> DataFrame:
    spark = df.sparkSession
    names = spark.createDataFrame([(b, i) for i, b in enumerate(buckets)], "bucket string, _o int")
    per = df.groupBy(bucket_col.alias("bucket")).agg(F.count(F.lit(1)).alias("products"),
                                                     amount_col.alias("amount"))
    return (names.join(per, "bucket", "left")
            .select(F.lit(section).alias("section"), "bucket",
                    F.coalesce("products", F.lit(0)).cast("long").alias("products"),
                    F.coalesce("amount", F.lit(0.0)).alias("amount"), "_o"))


def expiry_dashboard(status: DataFrame) -> DataFrame:
    """Long table of (section, bucket): kpis, seven-bucket timeline, status shares, value by period."""
    d = F.col("days_remaining")
    at_risk = d <= 30
    kpi = status.agg(
        F.count(F.lit(1)).cast("double").alias("tracked"),
        F.count_if((d >= 0) & (d <= 30)).cast("double").alias("expiring_30d"),
        F.count_if(d < 0).cast("double").alias("expired"),
        F.coalesce(F.sum(F.when(at_risk, F.col("stock_value"))), F.lit(0.0)).alias("value_at_risk"),
        F.coalesce(F.sum(F.when(at_risk, F.col("clearance_value"))), F.lit(0.0)).alias("clearance_value"))
    names = ["tracked", "expiring_30d", "expired", "value_at_risk", "clearance_value"]
    kpis = kpi.select(F.inline(F.array(*[
        F.struct(F.lit("kpi").alias("section"), F.lit(n).alias("bucket"),
                 F.lit(None).cast("long").alias("products"), F.col(n).alias("amount"), F.lit(i).alias("_o"))
        for i, n in enumerate(names)])))
    timeline_b = ["Expired (<0d)", "0–7 Days", "8–14 Days", "15–30 Days", "31–60 Days", "61–90 Days", "90+ Days"]
    tl = (F.when(d < 0, timeline_b[0]).when(d <= 7, timeline_b[1]).when(d <= 14, timeline_b[2])
          .when(d <= 30, timeline_b[3]).when(d <= 60, timeline_b[4]).when(d <= 90, timeline_b[5])
          .otherwise(timeline_b[6]))
    timeline = _section(status, "timeline", timeline_b, tl, F.sum("stock_value"))
    total = status.agg(F.count(F.lit(1))).scalar()
    st = (status.groupBy(F.col("status").alias("bucket")).agg(F.count(F.lit(1)).alias("products"))
          .select(F.lit("status").alias("section"), "bucket", "products",
                  (F.col("products") * 100.0 / total).alias("amount"), F.lit(0).alias("_o")))
    period_b = ["Expired", "Within 7 Days", "8–30 Days", "31–60 Days", "60+ Days"]
    pr = (F.when(d < 0, period_b[0]).when(d <= 7, period_b[1]).when(d <= 30, period_b[2])
          .when(d <= 60, period_b[3]).otherwise(period_b[4]))
    period = _section(status, "period", period_b, pr, F.sum("stock_value"))
    return kpis.unionByName(timeline).unionByName(st).unionByName(period).drop("_o")


PERIODS = {"all": None, "expired": -1, "7": 7, "30": 30, "60": 60, "90": 90}


def _list_filter(period: str | None = None, status: str | None = None, search: str | None = None) -> Column:
    d = F.col("days_remaining")
    key = str(period).lower().replace(" days", "").replace("d", "") if period else "all"
    holds = F.lit(True)
    if key in ("expire", "expired"):
        holds &= d < 0
    elif PERIODS.get(key) is not None:
        holds &= (d >= 0) & (d <= PERIODS[key])
    if status:
        holds &= F.col("status") == status
    if search:
        s = search.lower()
        holds &= F.lower("stock_code").contains(s) | F.lower(F.coalesce("description", F.lit(""))).contains(s)
    return holds


def _sales(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Units and revenue of all lines of these products that are not cancelled; `codes` are few."""
    return (clean.where(~F.col("is_cancelled")).withColumn("stock_code", norm_code("stock_code"))
            .join(F.broadcast(codes), "stock_code", "left_semi")
            .groupBy("stock_code").agg(F.sum("quantity").alias("historical_units"),
                                       F.sum("revenue").alias("historical_revenue")))


# Lists that store staff ask for: by time left, by status, by name, and longer than the largest page.
LIST_REQUESTS = (
    {"period": "expired"}, {"period": "30"}, {"period": "90", "status": "Healthy"}, {"search": "candle"},
    {"status": "Expired", "search": "Tea Towel", "limit": 3}, {"period": "60", "search": "2"}, {"limit": 900},
)


def expiry_product_lists(status: DataFrame, clean: DataFrame, requests: Sequence[dict] = LIST_REQUESTS) -> DataFrame:
    """The lists of several requests, numbered from 1; each has the parameters of `expiry_product_list`."""
    filters = {n: _list_filter(*[r.get(name) for name in ("period", "status", "search")])
               for n, r in enumerate(requests, 1)}
    listed = with_positions(for_requests(status, filters), {n: F.col("days_remaining") for n in filters}, "stock_code")
    limit = F.coalesce(*[F.when(F.col("request") == n, F.lit(min(500, max(1, int(r.get("limit", 100))))))
                         for n, r in enumerate(requests, 1)])
    picked = materialize(listed.where(F.col("position") <= limit))
    # At most 500 products for each request.
    sales = _sales(clean, picked.select("stock_code").distinct())
    return picked.join(sales, "stock_code", "left").select(
        "request", F.col("position").cast("int").alias("position"), "stock_code", "description", "days_remaining", "status",
        "units", "unit_price", "stock_value", "recommended_discount",
        F.coalesce("historical_units", F.lit(0)).cast("long").alias("historical_units"),
        F.coalesce("historical_revenue", F.lit(0.0)).alias("historical_revenue"))


def expiry_product_list(status: DataFrame, clean: DataFrame, period: str = "all",
                        status_filter: str | None = None, search: str | None = None,
                        limit: int = 100) -> DataFrame:
    """Filtered expiring products, soonest first, with historical units and revenue."""
    limit = min(500, max(1, int(limit)))
    d = F.col("days_remaining")
    f = status.where(_list_filter(period, status_filter, search))
    picked = f.orderBy(d.asc(), F.col("stock_code").asc()).limit(limit)
    # At most `limit` (<= 500) products: broadcast them to filter the lines before aggregating.
    codes = picked.select("stock_code")
    hist = _sales(clean, codes)
    return (picked.join(hist, "stock_code", "left")
            .select("stock_code", "description", "days_remaining", "status", "units", "unit_price",
                    "stock_value", "recommended_discount",
                    F.coalesce("historical_units", F.lit(0)).cast("long").alias("historical_units"),
                    F.coalesce("historical_revenue", F.lit(0.0)).alias("historical_revenue")))


def build_product_stock(clean: DataFrame, seed: int = 42) -> DataFrame:
    """Stand-in stock and expiry per sold product, a pure function of code, rank and seed."""
    purchases = clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled")).withColumn(
        "stock_code", norm_code("stock_code"))
    per = purchases.groupBy("stock_code").agg(
        F.count_distinct("invoice").alias("orders"),
        F.greatest(F.avg("price"), F.lit(MIN_UNIT_PRICE)).alias("unit_price"))
    # Many products share an order count: the first bytes of the code, as a fraction, spread them over the buckets.
    start = F.conv(F.rpad(F.hex(F.substring(F.col("stock_code").cast("binary"), 1, 4)), 8, "0"), 16, 10)
    per = per.withColumn("place", F.col("orders") - F.coalesce(start.cast("double"), F.lit(0.0)) / 2**32)
    ranked = (running_totals(per, "place", ["stock_code"], [], descending=True)
              .withColumn("rank", (F.col("row_pos") - 1).cast("int")).drop("row_pos", "place"))
    h = F.pmod(F.xxhash64(F.col("stock_code"), F.lit(int(seed))), F.lit(1 << 30))
    r = F.col("rank")
    days = (F.when(r <= 24, F.lit(1) + F.pmod(h, F.lit(28)))
            .when(r <= 34, F.lit(-15) + F.pmod(h, F.lit(15)))
            .otherwise(F.lit(31) + F.pmod(h, F.lit(335)))).cast("int")
    units = F.greatest(F.lit(15), F.pmod(F.col("orders") * 7 + r * 13, F.lit(200)) + 15).cast("int")
    out = ranked.select("stock_code", "orders", "rank", days.alias("expiry_days_remaining"), "unit_price",
                        units.alias("units_available"))
    d = F.col("expiry_days_remaining")
    disc = rules.catalogue_discount(d)
    return out.select("*", (F.col("units_available") * F.col("unit_price")).alias("stock_value"),
                      rules.expiry_status(d).alias("expiry_status"), disc.alias("recommended_discount"),
                      (F.col("unit_price") * (1 - disc / 100.0)).alias("clearance_price"))


def _requests(requests: DataFrame) -> DataFrame:
    return requests.distinct().withColumn("stock_code", norm_code("stock_code"))


def _product_prices(stock: DataFrame, clean: DataFrame) -> DataFrame:
    return (stock.select("stock_code").join(product_unit_prices(clean), "stock_code", "left")
            .select("stock_code", F.coalesce("unit_price", F.lit(MIN_UNIT_PRICE)).alias("unit_price")))


def apply_clearance_discounts(requests: DataFrame, stock: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid requests applied per product in (requested_at, request_id) order with old -> new prices."""
    products = _product_prices(stock, clean)
    reqs = _requests(requests)
    valid = reqs.join(products, "stock_code", "inner").where(
        F.col("discount_pct").isNotNull() & (F.col("discount_pct") >= 0) & (F.col("discount_pct") <= 100))
    w = Window.partitionBy("stock_code").orderBy("requested_at", "request_id")
    old = F.coalesce(F.lag("discount_pct").over(w), F.lit(0.0))
    price = F.col("unit_price")
    return valid.select(
        "request_id", "stock_code", "unit_price", old.alias("old_discount"),
        F.col("discount_pct").alias("new_discount"),
        (price * (1 - old / 100.0)).alias("old_clearance_price"),
        (price * (1 - F.col("discount_pct") / 100.0)).alias("new_clearance_price"),
        "requested_at", "requested_by")


def quarantined_discount_requests(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Requests that cannot be applied, with the reason."""
    reqs = _requests(requests)
    known = stock.select("stock_code", F.lit(True).alias("_known"))
    j = reqs.join(known, "stock_code", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown product")
              .when(F.col("discount_pct").isNull(), "missing discount")
              .when((F.col("discount_pct") < 0) | (F.col("discount_pct") > 100), "discount outside 0-100"))
    return j.select(*reqs.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def current_clearance_prices(changes: DataFrame) -> DataFrame:
    """Final state per product after all applied changes."""
    last = changes.groupBy("stock_code").agg(
        F.max_by(F.struct("new_discount", "new_clearance_price", "unit_price", "requested_at"),
                 F.struct("requested_at", "request_id")).alias("s"))
    return last.select("stock_code", F.col("s.unit_price").alias("unit_price"),
                       F.col("s.new_discount").alias("discount"),
                       F.col("s.new_clearance_price").alias("clearance_price"),
                       F.col("s.requested_at").alias("price_updated_at"))


def clearance_labels(changes: DataFrame) -> DataFrame:
    """Shelf-label fields for every product whose final discount is above zero."""
    cur = current_clearance_prices(changes).where(F.col("discount") > 0)
    return cur.select("stock_code",
                      F.format_string("£%.2f", F.col("unit_price")).alias("was_price"),
                      F.format_string("£%.2f", F.col("clearance_price")).alias("now_price"),
                      F.format_string("%.0f%%", F.col("discount")).alias("saving_pct"),
                      (F.col("unit_price") - F.col("clearance_price")).alias("saving_amount"))


STOCK_CTE_SQL = """stock AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY counted_at DESC, units_on_hand DESC NULLS LAST,
              unit_cost DESC NULLS LAST, lead_time_days DESC NULLS LAST, service_level DESC NULLS LAST,
              expiry_date DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT upper(trim(stock_code)) AS stock_code, description, counted_at, units_on_hand, unit_cost,
                 lead_time_days, service_level, expiry_date FROM stock_counts)) WHERE rn = 1),
prices AS (SELECT upper(trim(stock_code)) AS stock_code, greatest(avg(price), 1.5) AS unit_price
           FROM clean WHERE quantity > 0 AND NOT is_cancelled GROUP BY 1)"""

EXPIRY_STATUS_CTE_SQL = STOCK_CTE_SQL + """,
status AS (
  SELECT stock_code, description, expiry_date, d, unit_price, units, discount,
         unit_price * (1 - discount / 100.0) AS clearance_price
  FROM (SELECT s.stock_code, s.description, s.expiry_date, CAST(date_diff('day', DATE '2024-12-10', CAST(expiry_date AS DATE)) AS INTEGER) AS d,
               coalesce(p.unit_price, 1.5) AS unit_price,
               CAST(CASE WHEN units_on_hand > 0 THEN units_on_hand ELSE 0 END AS INTEGER) AS units
        FROM stock s LEFT JOIN prices p USING (stock_code) WHERE expiry_date IS NOT NULL) x,
  LATERAL (SELECT CASE WHEN d >= 31 THEN 0.0 WHEN d >= 15 THEN 10.0 WHEN d >= 8 THEN 20.0 WHEN d >= 3 THEN 30.0
                       WHEN d >= 1 THEN 40.0 ELSE 50.0 END AS discount))"""


def _with(ctes: str, body: str) -> str:
    text = body.strip()
    if text.upper().startswith("WITH "):
        return with_clean(f"WITH {ctes},\n{text[5:]}")
    return with_clean(f"WITH {ctes}\n{text}")


PRODUCT_EXPIRY_STATUS_SQL = _with(EXPIRY_STATUS_CTE_SQL, """
SELECT stock_code, description, expiry_date, d AS days_remaining,
       CASE WHEN d < 0 THEN 'Expired' WHEN d <= 30 THEN 'Expiring Soon' ELSE 'Healthy' END AS status,
       discount AS recommended_discount, unit_price, units, units * unit_price AS stock_value,
       clearance_price, units * clearance_price AS clearance_value,
       CASE WHEN d < -1 THEN 'Expired ' || CAST(-d AS VARCHAR) || ' days ago' WHEN d = -1 THEN 'Expired yesterday'
            WHEN d = 0 THEN 'Expires today' WHEN d = 1 THEN 'Expires tomorrow'
            ELSE 'Expires in ' || CAST(d AS VARCHAR) || ' days' END AS days_label
FROM status
""")


APPLY_CLEARANCE_DISCOUNTS_SQL = _with(STOCK_CTE_SQL, """
WITH r AS (SELECT DISTINCT request_id, upper(trim(stock_code)) AS stock_code, discount_pct, requested_at, requested_by, note
           FROM discount_requests),
v AS (SELECT r.*, coalesce(p.unit_price, 1.5) AS unit_price FROM r JOIN stock s USING (stock_code)
      LEFT JOIN prices p USING (stock_code) WHERE discount_pct IS NOT NULL AND discount_pct BETWEEN 0 AND 100),
o AS (SELECT *, coalesce(lag(discount_pct) OVER (PARTITION BY stock_code ORDER BY requested_at, request_id), 0.0) AS old
      FROM v)
SELECT request_id, stock_code, unit_price, old AS old_discount, discount_pct AS new_discount,
       unit_price * (1 - old / 100.0) AS old_clearance_price, unit_price * (1 - discount_pct / 100.0) AS new_clearance_price,
       requested_at, requested_by
FROM o
""")

EXPIRY_PRODUCT_LIST_SQL = _with(EXPIRY_STATUS_CTE_SQL, """
WITH picked AS (SELECT * FROM status ORDER BY d, stock_code LIMIT 100),
h AS (SELECT upper(trim(stock_code)) AS stock_code, sum(quantity) AS u, sum(revenue) AS r FROM clean
      WHERE NOT is_cancelled GROUP BY 1)
SELECT p.stock_code, p.description, p.d AS days_remaining,
       CASE WHEN p.d < 0 THEN 'Expired' WHEN p.d <= 30 THEN 'Expiring Soon' ELSE 'Healthy' END AS status,
       p.units, p.unit_price, p.units * p.unit_price AS stock_value, p.discount AS recommended_discount,
       coalesce(h.u, 0) AS historical_units, coalesce(h.r, 0.0) AS historical_revenue
FROM picked p LEFT JOIN h USING (stock_code)
""")


EXPIRY_DASHBOARD_SQL = _with(EXPIRY_STATUS_CTE_SQL, """
WITH s AS (SELECT d, units * unit_price AS stock_value, units * clearance_price AS clearance_value,
                  CASE WHEN d < 0 THEN 'Expired' WHEN d <= 30 THEN 'Expiring Soon' ELSE 'Healthy' END AS st
           FROM status),
tl(bucket, lo, hi) AS (VALUES ('Expired (<0d)', -100000, -1), ('0–7 Days', 0, 7), ('8–14 Days', 8, 14),
                              ('15–30 Days', 15, 30), ('31–60 Days', 31, 60), ('61–90 Days', 61, 90),
                              ('90+ Days', 91, 100000)),
pr(bucket, lo, hi) AS (VALUES ('Expired', -100000, -1), ('Within 7 Days', 0, 7), ('8–30 Days', 8, 30),
                              ('31–60 Days', 31, 60), ('60+ Days', 61, 100000))
SELECT 'kpi' AS section, 'tracked' AS bucket, CAST(NULL AS BIGINT) AS products, CAST(count(*) AS DOUBLE) AS amount FROM s
UNION ALL SELECT 'kpi', 'expiring_30d', NULL, CAST(count(*) FILTER (WHERE d BETWEEN 0 AND 30) AS DOUBLE) FROM s
UNION ALL SELECT 'kpi', 'expired', NULL, CAST(count(*) FILTER (WHERE d < 0) AS DOUBLE) FROM s
UNION ALL SELECT 'kpi', 'value_at_risk', NULL, coalesce(sum(stock_value) FILTER (WHERE d <= 30), 0.0) FROM s
UNION ALL SELECT 'kpi', 'clearance_value', NULL, coalesce(sum(clearance_value) FILTER (WHERE d <= 30), 0.0) FROM s
UNION ALL SELECT 'timeline', tl.bucket, count(s.d), coalesce(sum(s.stock_value), 0.0)
          FROM tl LEFT JOIN s ON s.d BETWEEN tl.lo AND tl.hi GROUP BY tl.bucket
UNION ALL SELECT 'status', st, count(*), count(*) * 100.0 / (SELECT count(*) FROM s) FROM s GROUP BY st
UNION ALL SELECT 'period', pr.bucket, count(s.d), coalesce(sum(s.stock_value), 0.0)
          FROM pr LEFT JOIN s ON s.d BETWEEN pr.lo AND pr.hi GROUP BY pr.bucket
""")
