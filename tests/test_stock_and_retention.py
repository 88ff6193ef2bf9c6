"""Stock and contact folds, expiry, clearance, retention and inventory."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import expiry, masterdata, retention
from orderlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,module", [
    ("merge_stock_counts", masterdata), ("merge_customer_contacts", masterdata),
    ("product_expiry_status", expiry),
    ("campaign_history", retention), ("campaign_audience_totals", retention),
])
def test_matches_sql(spark, small_dir, con, name, module):
    assert_same(getattr(jobs, name)(spark, small_dir), con, getattr(module, name.upper() + "_SQL"))


def test_stock_merge_is_order_independent(spark, small_dir):
    from orderlens.sources.tables import read_table
    counts = read_table(spark, small_dir, "stock_counts")
    a = masterdata.merge_stock_counts(counts)
    b = masterdata.merge_stock_counts(counts.unionByName(counts).orderBy(F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_expiry_dashboard_sections(spark, small_dir):
    rows = jobs.expiry_dashboard(spark, small_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    assert len(by["kpi"]) == 5 and len(by["timeline"]) == 7 and len(by["period"]) == 5
    status = jobs.product_expiry_status(spark, small_dir)
    n = status.count()
    assert sum(r.products for r in by["timeline"]) == n
    assert sum(r.amount for r in by["status"]) == pytest.approx(100.0)


def test_expiry_list_limit_and_order(spark, small_dir):
    status = jobs.product_expiry_status(spark, small_dir)
    out = expiry.expiry_product_list(status, jobs.clean_lines(spark, small_dir), period="30", limit=5).collect()
    assert len(out) <= 5
    assert all(0 <= r.days_remaining <= 30 for r in out)


def test_clearance_chain(spark, small_dir):
    changes = jobs.apply_clearance_discounts(spark, small_dir).collect()
    assert all(0 <= r.new_discount <= 100 for r in changes)
    by_code = {}
    for r in sorted(changes, key=lambda r: (r.requested_at, r.request_id)):
        prev = by_code.get(r.stock_code, 0.0)
        assert r.old_discount == pytest.approx(prev)
        by_code[r.stock_code] = r.new_discount
    labels = jobs.clearance_labels(spark, small_dir).collect()
    assert {r.stock_code for r in labels} == {c for c, d in by_code.items() if d > 0}
    for r in labels:
        assert r.was_price.startswith("£") and r.saving_pct.endswith("%")


def test_clearance_small(spark):
    # Made-up requests: a retried row, an out-of-range percentage, an unknown product.
    req = spark.createDataFrame([
        (1, "a1 ", 20.0, dt.datetime(2024, 1, 1), "ann", None),
        (1, "a1 ", 20.0, dt.datetime(2024, 1, 1), "ann", None),
        (2, "A1", 35.0, dt.datetime(2024, 1, 3), "bob", None),
        (3, "A1", 140.0, dt.datetime(2024, 1, 4), "bob", None),
        (4, "ZZ", 10.0, dt.datetime(2024, 1, 2), "cy", None),
    ], "request_id long, stock_code string, discount_pct double, requested_at timestamp_ntz, requested_by string, note string")
    stock = spark.createDataFrame([("A1",)], "stock_code string")
    clean = spark.createDataFrame([], "invoice string, stock_code string, quantity long, price double, is_cancelled boolean")
    out = {r.request_id: r for r in expiry.apply_clearance_discounts(req, stock, clean).collect()}
    assert set(out) == {1, 2}
    assert out[2].old_discount == 20.0 and out[2].new_clearance_price == pytest.approx(1.5 * 0.65)
    q = {r.request_id: r.reason for r in expiry.quarantined_discount_requests(req, stock).collect()}
    assert q == {3: "discount outside 0-100", 4: "unknown product"}


def test_retention_queries(spark, small_dir):
    s = jobs.retention_summary(spark, small_dir).first()
    camps = {r.campaign: r for r in jobs.recommended_campaigns(spark, small_dir).collect()}
    assert set(camps) == {"VIP at risk", "Expiring product buyers", "High risk"}
    assert camps["High risk"].customers == s.high_risk_customers
    assert camps["Expiring product buyers"].customers == s.expiring_buyers_at_risk
    buyers = jobs.expiring_product_buyers(spark, small_dir).collect()
    assert len(buyers) <= 50
    probs = [r.churn_probability for r in buyers]
    assert probs == sorted(probs, reverse=True)
    page = jobs.retention_customer_list(spark, small_dir).collect()
    assert [r.position for r in page] == list(range(1, len(page) + 1))
