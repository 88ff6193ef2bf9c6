"""Profiling, audits and approximate aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from orderlens.plans import jobs
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_column_audit(spark, small_dir, con):
    rows = {r.column_name: r for r in jobs.data_quality_column_audit(spark, small_dir).collect()}
    assert set(rows) == {"invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                         "customer_id", "country"}
    n = con.execute("select count(*) from retail_lines").fetchone()[0]
    assert all(r.total == n and r.valid + r.missing == n for r in rows.values())
    miss_cust = con.execute("select count(*) from retail_lines where customer_id is null").fetchone()[0]
    assert rows["customer_id"].missing == miss_cust
    bad_dates = con.execute("select count(*) from retail_lines where try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') is null").fetchone()[0]
    assert rows["invoice_date"].missing == bad_dates
    assert rows["quantity"].data_type == "int"


def test_approx_within_bounds(spark, small_dir, con):
    clean = jobs.clean_lines(spark, small_dir)
    exact = {r.month: r.c for r in clean.where("not is_cancelled and invoice_date is not null")
             .selectExpr("date_format(invoice_date, 'yyyy-MM') as month", "customer_id")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("c")).collect()}
    est = {r.month: r.customers_est for r in jobs.approx_distinct_customers_monthly(spark, small_dir).collect()}
    assert set(est) == set(exact)
    ok = sum(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    assert ok >= 0.95 * len(exact)
    heavy = {r.stock_code: r.lines_est for r in jobs.approx_product_line_counts(spark, small_dir).collect()}
    assert "47130" in heavy
    qs = {r.q: r for r in jobs.approx_order_value_quantiles(spark, small_dir).collect()}
    assert set(qs) == {0.5, 0.9, 0.95, 0.99}
