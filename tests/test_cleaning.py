"""Cleaning and the first exploration queries against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_clean_matches_sql(spark, small_dir, con):
    n = assert_same(jobs.clean_transactions(spark, small_dir), con, cleaning.CLEAN_TRANSACTIONS_SQL)
    assert n > 0


def test_clean_laws(spark, small_dir):
    clean = jobs.clean_transactions(spark, small_dir)
    counts = cleaning.check_clean(clean)
    assert counts["rows"] == clean.distinct().count()


def test_clean_rejects_empty(spark):
    raw = spark.createDataFrame([("1", "A", "x", 1, "2024-01-01 00:00:00", 0.0, 5, "UK")],
                                "invoice string, stock_code string, description string, quantity int, "
                                "invoice_date string, price double, customer_id long, country string")
    with pytest.raises(ValueError):
        cleaning.check_clean(cleaning.clean_transactions(raw))


def test_clean_small_rows(spark):
    # Made-up lines: a repeat that differs only by blanks, an unparsable date,
    # a guest line, a zero price and a lower-case cancellation.
    rows = [
        ("500001", "85123A", "HEART ", 6, "2024-01-02 10:00:00", 2.55, 17850, "United Kingdom"),
        ("500001 ", "85123A", "HEART", 6, "2024-01-02 10:00:00", 2.55, 17850, "United Kingdom "),
        ("500002", "22752", None, 2, "02/01/2024 10:00", 7.65, 17850, "France"),
        ("500003", "22752", "SET", 2, "2024-01-03 10:00:00", 7.65, None, "France"),
        ("500004", "22752", "SET", 2, "2024-01-03 10:00:00", 0.0, 13047, "France"),
        ("c500005", "22752", "SET", -2, "2024-01-04 10:00:00", 7.65, 13047, "France"),
    ]
    raw = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int, "
                                      "invoice_date string, price double, customer_id long, country string")
    out = {(r.invoice, r.customer_id): r for r in cleaning.clean_transactions(raw).collect()}
    assert len(out) == 3
    assert out[("500002", "17850")].invoice_date is None
    assert out[("500002", "17850")].description is None
    assert out[("c500005", "13047")].is_cancelled
    assert out[("c500005", "13047")].revenue == pytest.approx(-15.3)
    funnel = {r.step: r for r in cleaning.etl_funnel(raw).collect()}
    assert funnel["customer_filter"].removed == 1
    assert funnel["dedup"].removed == 1
    assert funnel["price_filter"].removed == 1
    assert funnel["cancel_flag"].flagged == 1


def test_etl_funnel(spark, small_dir, con):
    assert_same(jobs.etl_funnel(spark, small_dir), con, cleaning.ETL_FUNNEL_SQL)
    f = {r.step: r for r in jobs.etl_funnel(spark, small_dir).collect()}
    assert f["cancel_flag"].rows_out == jobs.clean_transactions(spark, small_dir).count()


def test_lines_of_an_invoice_need_one_shuffle(spark, small_dir):
    clean = jobs.clean_lines(spark, small_dir)
    plan = clean.groupBy("customer_id", "invoice").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_large_inputs_are_dealt_out_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    tasks = spark.sparkContext.defaultParallelism + 3
    raw = spark.range(tasks * 10).select(
        F.col("id").cast("string").alias("invoice"), F.lit("A").alias("stock_code"), F.lit("x").alias("description"),
        F.lit(1).alias("quantity"), F.lit("2024-01-02 10:00:00").alias("invoice_date"), F.lit(2.5).alias("price"),
        F.lit(5).alias("customer_id"), F.lit("France").alias("country"))
    lines = cleaning.deduplicated_lines(raw)
    assert lines.rdd.getNumPartitions() == tasks
    assert lines.count() == tasks * 10


def test_lines_are_written_once_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2)
    raw = spark.range(1000).select(
        (F.col("id") % 500).cast("string").alias("invoice"), F.lit("A").alias("stock_code"), F.lit("x").alias("description"),
        F.lit(1).alias("quantity"), F.lit("2024-01-02 10:00:00").alias("invoice_date"), F.lit(2.5).alias("price"),
        F.lit(5).alias("customer_id"), F.lit("France").alias("country"))
    lines = cleaning.deduplicated_lines(raw)
    assert lines.rdd.getNumPartitions() == 200  # beyond that, Spark sorts lines in memory and spills them
    assert lines.count() == 500


def test_lines_without_descriptions_are_told_apart_by_them(spark):
    texts = ["red mug", "red mug", "blue mug", "", None, None]
    raw = spark.createDataFrame([("1", "A", d, 1, "2024-01-02 10:00:00", 2.5, 5, "France") for d in texts],
                                "invoice string, stock_code string, description string, quantity int, invoice_date string, "
                                "price double, customer_id long, country string")
    clean = cleaning.clean_transactions(raw, described=False)
    assert clean.columns == [c for c in cleaning.CLEAN_COLUMNS if c != "description"]
    assert clean.count() == cleaning.clean_transactions(raw).count() == 4
