"""Results per uploaded file: demand, orders, prices, drift, and the bundle of files."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F
from orderlens.plans import stored
from orderlens.sources import sinks
from orderlens.sources.tables import UPLOAD_ROWS, UPLOAD_SESSIONS, read_table
from orderlens.streaming.state import job_root

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country", "expiry"]


@pytest.fixture(scope="module")
def files(spark):
    """Made-up uploads: one sells a product daily for 90 days, one has three lines, one none, one lacks columns."""
    start = dt.datetime(2024, 1, 1, 9)
    long = [(i + 2, [str(i), " a1 ", "x", "6", f"{start + dt.timedelta(days=i):%Y-%m-%d %H:%M:%S}", "2", "7", "UK", ""])
            for i in range(90)]
    few = [(2, ["1", "A1", "x", "3", "2024-05-01 10:00:00", "2.5", "1", "UK", "4"]),
           (3, ["2", "a1", "x", "5", "2024-05-02 10:00:00", "2.5", "2", "UK", ""]),
           (4, ["3", "b", "y, \"z\"\nw", "1", "2024-05-02 10:00:00", "1", "2", "UK", ""]),
           (5, ["4", "b", "y", "1", "never", "1", "", "UK", ""])]
    at = dt.datetime(2024, 6, 1)
    sessions = spark.createDataFrame([(s, at, f"{s}.csv", "utf-8", HEADER if s != "bad" else HEADER[:3])
                                      for s in ("long", "Few é", "none", "bad")], UPLOAD_SESSIONS)
    rows = spark.createDataFrame([("long", *r) for r in long] + [("Few é", *r) for r in few] + [("bad", *few[0])],
                                 UPLOAD_ROWS)
    return sessions, rows


def test_bundle_of_all_uploads(spark, small_dir):
    got = stored.upload_result_bundle(spark, small_dir)
    assert got.where("rows_out IS NULL").count() == 0
    valid = stored.jobs.validate_upload(spark, small_dir).where("is_valid").count()
    assert got.count() == 9 * valid == 9 * got.select("session_id").distinct().count()
    folder = sinks.current_path(spark, job_root(spark, "uploads", small_dir), "results")
    session = got.where("result = 'revenue_risk_results'").orderBy(F.desc("rows_out")).first()
    files = spark.read.text(f"{folder}/revenue_risk_results/session_id={session.session_id}").inputFiles()
    risks = [float(r.revenue_at_risk) for f in sorted(files) for r in sinks.read_csv_list(spark, f).collect()]
    assert len(risks) == session.rows_out and risks == sorted(risks, reverse=True)
    plan = stored.upload_inventory_plan(spark, small_dir)
    assert plan.groupBy("session_id", "stock_code").count().where("count > 1").count() == 0
    counts = plan.groupBy("session_id").count().join(got.where("result = 'inventory_recommendations'"), "session_id")
    assert counts.where("count <> rows_out").count() == 0
