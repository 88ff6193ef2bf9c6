"""Score history, planning and page lists, upload breakdown and answers, each against a plainer computation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import (customers, expiry, features, masterdata, retrieval, score_history, scoring,
                                 )
from orderlens.plans import jobs, stored
from orderlens.sources.tables import read_table
from tests.oracle import assert_same, duck


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return jobs.shared_clean(spark, small_dir)


@pytest.fixture(scope="module")
def scores(clean):
    return jobs.materialize(scoring.customer_risk_scores(features.build_customer_features(clean)))


def test_history_equals_scores_of_each_cutoff(clean, scratch):
    months = [dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 9, 1)]
    names = ["customer_id", "recency", "frequency", "monetary", "churn_probability", "risk_level", "segment_name", "churn_label"]
    history = stored.materialize(score_history.score_history(clean, months))
    for month in months:
        alone = scoring.customer_risk_scores(features.build_customer_features(clean, month)).select(*names)
        part = history.where(F.col("cutoff") == F.lit(month).cast("timestamp_ntz")).select(*names)
        assert rounded(part.collect()) == rounded(alone.collect())
    levels, order = {}, score_history.RISK_ORDER
    for r in history.orderBy("cutoff").collect():
        before = levels.get(r.customer_id)
        step = order.index(r.risk_level) - order.index(before) if before else None
        assert r.previous_risk_level == before
        assert r.movement == ("new" if step is None else "up" if step > 0 else "down" if step < 0 else "same")
        levels[r.customer_id] = r.risk_level


def test_scoring_one_cutoff_again_replaces_only_that(spark, clean, scratch):
    months = [dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1)]
    root = f"{scratch}/history"
    first = rounded(score_history.store_score_history(clean, root, months).collect())
    fewer = clean.where("customer_id <> '10001'")
    second = score_history.store_score_history(fewer, root, months, only=months[1:])
    kept = [r for r in first if r[0] == months[0] or r[1] != "10001"]
    assert rounded(second.collect()) == kept != first
    again = score_history.store_score_history(clean, root, months, only=months[1:])
    assert rounded(again.collect()) == first


def test_customer_pages_equal_single_pages(spark, small_dir, scores, clean):
    contacts = jobs.materialize(masterdata.merge_customer_contacts(read_table(spark, small_dir, "customer_contacts"), clean))
    requests = customers.LIST_REQUESTS + ({"limit": 7, "page": 3, "sort_by": "recency"}, {"search": "1000", "limit": 5})
    pages = {}
    for r in customers.customer_list_pages(scores, contacts, requests).collect():
        pages.setdefault(r.request, []).append(r[1:])
    for number, request in enumerate(requests, 1):
        single = [tuple(r) for r in customers.customer_list_page(scores, contacts, **request).collect()]
        assert sorted(pages.get(number, [])) == sorted(single)
    assert {6, 7}.isdisjoint(pages) and {1, 8} <= set(pages)


def test_expiry_lists_equal_single_lists(spark, small_dir, clean):
    status = jobs.materialize(expiry.product_expiry_status(jobs.current_stock(spark, small_dir), clean))
    requests = expiry.LIST_REQUESTS + ({"search": "CAFÉ"}, {"limit": 4})
    lists = {}
    for r in expiry.expiry_product_lists(status, clean, requests).orderBy("request", "position").collect():
        lists.setdefault(r.request, []).append(r[2:])
    for number, request in enumerate(requests, 1):
        given = {("status_filter" if k == "status" else k): v for k, v in request.items()}
        single = expiry.expiry_product_list(status, clean, **given).orderBy("days_remaining", "stock_code").collect()
        assert rounded(lists.get(number, [])) == rounded(single)


def test_answers_come_from_the_session_alone(spark):
    # Questions, products and customers made up for this test.
    tags = spark.createDataFrame(
        [(1, "s", "expired", None, None, None), (2, "s", "expiring_within", 7, None, None), (3, "s", "customer_lookup", None, 12, None),
         (4, "s", "spend_threshold", None, None, 30.0), (5, "s", "top_spenders", None, None, None), (6, None, "top_spenders", None, None, None),
         (7, "other", "expired", None, None, None), (8, "s", "general", None, None, None), (9, "gone", "top_spenders", None, None, None)],
        "question_id long, session_id string, intent string, days int, customer_id long, amount double")
    products = spark.createDataFrame([("s", "B", -1, 2, 1.5), ("s", "A", -9, 1, 1.0), ("s", "C", 0, 1, 4.0), ("s", "D", 7, 1, 1.0),
                                      ("s", "E", 8, 1, 1.0), ("t", "F", -2, 1, 1.0)],
                                     "session_id string, stock_code string, days_remaining int, units long, unit_price double")
    spenders = spark.createDataFrame([("s", str(i), float(i)) for i in range(1, 61)] + [("t", "12", 99.0)],
                                     "session_id string, customer_id string, spend double")
    got = {}
    for r in retrieval.answer_upload_questions(tags, products, spenders).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append((r.rank, r.item, r.days_remaining, r.amount, r.matches, r.total_amount))
    assert got == {1: [(1, "B", -1, 3.0, 2, 4.0), (2, "A", -9, 1.0, 2, 4.0)], 2: [(1, "C", 0, 4.0, 2, 5.0), (2, "D", 7, 1.0, 2, 5.0)],
                   3: [(1, "12", None, 12.0, 1, 12.0)],
                   4: [(i, str(61 - i), None, 61.0 - i, 31, sum(range(30, 61))) for i in range(1, 21)],
                   5: [(i, str(61 - i), None, 61.0 - i, 60, sum(range(1, 61))) for i in range(1, 11)]}


def test_composition_and_future_spenders_match_sql(spark, small_dir, clean, scores):
    con = duck(small_dir)
    assert_same(customers.churn_composition(scores), con, customers.CHURN_COMPOSITION_SQL)
    assert_same(customers.top_future_spenders(features.build_customer_features(clean)), con, customers.TOP_FUTURE_SPENDERS_SQL)
    assert customers.churn_composition(scores.limit(0)).collect() == []
