"""Upload validation, typing, per-session scoring, and question retrieval."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import retrieval
from orderlens.plans import jobs
from orderlens.sources.tables import ASSISTANT_QUESTIONS, UPLOAD_ROWS, UPLOAD_SESSIONS


def _upload(spark, header, lines):
    # Made-up upload: one file with the given header and data lines.
    sessions = spark.createDataFrame([("s1", dt.datetime(2024, 6, 1), "f.csv", "utf-8", header)], UPLOAD_SESSIONS)
    rows = spark.createDataFrame([("s1", i + 2, cells) for i, cells in enumerate(lines)], UPLOAD_ROWS)
    return sessions, rows


HEADER = ["InvoiceNo", " stock_code ", "Description", "QUANTITY", "invoicedate", "UnitPrice", "Customer ID",
          "country ", "customer_email", "expiry_days"]


def test_upload_jobs(spark, small_dir):
    val = jobs.validate_upload(spark, small_dir).collect()
    assert len(val) > 0
    scored = jobs.process_upload_session(spark, small_dir)
    assert scored.groupBy("session_id", "customer_id").count().where("count > 1").count() == 0
    assert scored.where("churn_probability < 0.05 or churn_probability > 0.95").count() == 0
    summ = jobs.upload_session_summary(spark, small_dir).collect()
    for r in summ:
        assert r.high_risk + r.needs_attention + r.low_risk == r.customers
    spend = jobs.upload_spend_lookup(spark, small_dir)
    assert spend.groupBy("session_id").agg(F.min("rank").alias("m")).where("m != 1").count() == 0
    exp = jobs.upload_expiry_products(spark, small_dir)
    assert exp.where("units < 10").count() == 0
    dash = jobs.upload_expiry_dashboard(spark, small_dir)
    assert dash.where("section = 'timeline'").groupBy("session_id").count().where("count != 3").count() == 0


@pytest.mark.parametrize("text,intent,days,cust,amount", [
    ("list items expiring this week", "expiring_within", 7, None, None),
    ("Which products expire within 30 days?", "expiring_within", 30, None, None),
    ("Show expired products", "expired", None, None, None),
    ("details for customer id 100180", "customer_lookup", None, 100180, None),
    ("Customers who spent over £10,000", "spend_threshold", None, None, 10000.0),
    ("Who are my top spenders?", "top_spenders", None, None, None),
    ("Which customers are high risk?", "high_risk", None, None, None),
    ("Produits qui expirent dans 7 jours ?", "general", None, None, None),
])
def test_intent(spark, text, intent, days, cust, amount):
    q = spark.createDataFrame([(1, None, dt.datetime(2024, 12, 1), text)], ASSISTANT_QUESTIONS)
    r = retrieval.question_intent_tagging(q).first()
    assert (r.intent, r.days, r.customer_id, r.amount) == (intent, days, cust, amount)


def test_expiry_retrieval_brute_force(spark, small_dir):
    out = jobs.retrieve_expiry_products(spark, small_dir).collect()
    questions = {r.question_id: r for r in jobs.question_intent_tagging(spark, small_dir).collect()}
    asked = {r.question_id: r.asked_at.date() for r in
             jobs.read_table(spark, small_dir, "assistant_questions").collect()}
    stock = jobs.current_stock(spark, small_dir).where("expiry_date is not null").collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r.question_id, []).append(r)
    for qid, rows in by_q.items():
        t = questions[qid]
        days = [(s.expiry_date.date() - asked[qid]).days for s in stock]
        if t.intent == "expired":
            match = [d for d in days if d < 0]
        else:
            match = [d for d in days if 0 <= d <= t.days]
        assert len(rows) == min(25, len(match))
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        for r in rows:
            assert (r.days_remaining < 0) if t.intent == "expired" else (0 <= r.days_remaining <= t.days)


def test_customer_retrieval(spark, small_dir):
    out = jobs.retrieve_customer_records(spark, small_dir).collect()
    tags = {r.question_id: r for r in jobs.question_intent_tagging(spark, small_dir).collect()}
    for r in out:
        t = tags[r.question_id]
        if t.intent == "spend_threshold":
            assert r.monetary >= t.amount and r.rank <= 20
        elif t.intent == "top_spenders":
            assert r.rank <= 10
        else:
            assert str(t.customer_id) == r.customer_id


def test_intent_matches_sql(spark, small_dir):
    from tests.oracle import assert_same, duck
    assert_same(jobs.question_intent_tagging(spark, small_dir), duck(small_dir),
                retrieval.QUESTION_INTENT_TAGGING_SQL)
