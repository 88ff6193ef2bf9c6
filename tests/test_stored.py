"""What jobs leave behind: tables merged by key, logs, mailings, CSV lists and model reports."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from orderlens.operators import modelling, retention
from orderlens.plans import jobs, stored
from orderlens.sources import sinks
from orderlens.sources.tables import read_table
from orderlens.streaming.state import job_root


@pytest.fixture
def root(scratch):
    return f"{scratch}/stored-{uuid.uuid4().hex[:8]}"


def test_merged_tables_equal_their_folds(spark, small_dir):
    for job, fold in ((stored.merge_stock_counts, jobs.merge_stock_counts), (stored.inventory_policy, jobs.inventory_policy),
                      (stored.merge_customer_contacts, jobs.merge_customer_contacts)):
        want = sorted(map(str, fold(spark, small_dir).collect()))
        assert [sorted(map(str, job(spark, small_dir).collect())) for _ in range(2)] == [want, want]


def test_mailing_reasons_in_order(spark):
    # Campaigns and contacts made up for this test.
    campaigns = spark.createDataFrame(
        [(1, "a", "g", "Active", 12.5, "Hi \U0001f600\nthere", [1, 1, 2, 3, 4, 5, None]), (2, "b", "g", "Active", 20.0, "m", None),
         (3, "c", "g", "Draft", 5.0, "m", [1])],
        "campaign_id long, campaign_name string, target_group string, status string, discount_percent double, message string, audience array<long>")
    contacts = spark.createDataFrame([(1, True, "x@example.com"), (2, None, "y@example.com"), (3, True, None), (4, False, None)],
                                     "customer_id long, consent boolean, email string")
    mailing = retention.campaign_mailing(campaigns, contacts)
    got = {r.customer_id: (r.delivery, r.email, r.promo_code, r.message) for r in mailing.collect()}
    text = ("SAVE12", "Hi \U0001f600\nthere")
    assert got == {1: ("ready", "x@example.com", *text), 2: ("no consent", None, *text), 3: ("no address", None, *text),
                   4: ("no consent", None, *text), 5: ("unknown customer", None, *text)}
    assert {r.campaign_id: r.recipients for r in retention.mailing_log(campaigns, mailing).collect()} == {1: 1, 2: 0}


def test_mailing_run_twice_leaves_one_log_row_per_campaign(spark, small_dir):
    first = sorted(map(str, stored.campaign_mailing_run(spark, small_dir).collect()))
    folder = job_root(spark, "mailing", small_dir)
    log = sorted(map(str, sinks.read_parts(spark, folder, "log").collect()))
    assert sorted(map(str, stored.campaign_mailing_run(spark, small_dir).collect())) == first
    assert sorted(map(str, sinks.read_parts(spark, folder, "log").collect())) == log
    assert len(log) == read_table(spark, small_dir, "campaigns").where("status = 'Active'").count() > 0
    ready, held = (sinks.read_current_table(spark, folder, t) for t in ("mailing", "held_back"))
    assert sorted(map(str, ready.unionByName(held).collect())) == first
    assert ready.where("email is null").count() == 0 == held.where("email is not null").count()


def test_discount_changes_are_logged_once(spark, small_dir):
    for _ in range(2):
        changes = stored.apply_clearance_discounts(spark, small_dir)
        folder = job_root(spark, "clearance", small_dir)
        assert sorted(map(str, sinks.read_parts(spark, folder, "price_changes").collect())) == sorted(map(str, changes.collect()))
    prices = {r.stock_code for r in sinks.read_current_table(spark, folder, "current_prices").collect()}
    assert prices == {r.stock_code for r in changes.collect()}
    assert sinks.read_current_table(spark, folder, "quarantine").where("reason is null").count() == 0


def reports(spark, auc=0.7):
    # Metrics made up for this test.
    churn = [(m, .9, .8, .7, .6, auc if i == 1 else .5 + i / 100, None if i == 0 else .4, .1 * i, 1, 1, 1, 1, 4, i == 1)
             for i, m in enumerate(modelling.CHURN_MODELS)]
    spend = [(m, 10.0 - i, 5.0, -0.5 + i / 10, 4, i == 4) for i, m in enumerate(modelling.SPEND_MODELS)]
    return [spark.createDataFrame(r, modelling.REPORT_SCHEMAS[n]) for r, n in ((churn, "churn"), (spend, "spend"))]


def test_benchmark_ranks_reports(spark):
    rows = {(r.model, r.metric): r for r in modelling.model_benchmark(*reports(spark)).collect()}
    assert len(rows) == 43
    assert rows["logistic_regression", "roc_auc"].metric_rank == 1 and rows["dummy", "roc_auc"].metric_rank == 4
    assert rows["dummy", "brier"].metric_rank == 1 and rows["gradient_boosting", "mae"].metric_rank == 1
    assert rows["dummy", "pr_auc"].metric_rank is None and rows["random_forest", "pr_auc"].metric_rank == 1
    assert {(r.task, m) for (m, _), r in rows.items() if r.is_best} == {(modelling.TASKS["churn"], "logistic_regression"), (modelling.TASKS["spend"], "gradient_boosting")}
    used = {r.task: (r.best_model, r.value_1, r.value_2) for r in modelling.models_in_use(*reports(spark)).collect()}
    assert used == {"Churn Classification": ("logistic_regression", .7, .6),
                    "Customer Value Regression": ("gradient_boosting", pytest.approx(-.1), 6.0)}


def test_benchmark_reads_the_stored_reports(spark, small_dir):
    folder = job_root(spark, "models", small_dir)
    for auc in (0.7, 0.8):
        for report, name in zip(reports(spark, auc), ("churn", "spend")):
            sinks.publish(spark, folder, stored._report_name(spark, small_dir, name), lambda path: sinks.write_json(report, path))
        rows = stored.model_benchmark_table(spark, small_dir).where("model = 'logistic_regression' and metric = 'roc_auc'")
        assert [r.value for r in rows.collect()] == [auc]
    assert sinks.read_current_table(spark, folder, "model_metadata").count() == 2


def test_ablation_compares_nested_sets(spark, small_dir):
    multi = jobs.build_multi_cutoff_features(spark, small_dir)
    rows = modelling.churn_feature_ablation(multi, stored.features.DEFAULT_CUTOFFS, top=5,
                                            params={"maxIter": 2, "maxDepth": 2, "maxBins": 64}).collect()
    last = multi.where(F.col("cutoff") == F.lit(max(stored.features.DEFAULT_CUTOFFS)).cast("timestamp_ntz"))
    want = last.agg(F.count("*"), F.sum("churn_label")).first()
    assert [(r.feature_set, r.inputs) for r in rows] == [("A", 22), ("B", 27), ("C", 30)]
    assert {(r.test_rows, r.churners) for r in rows} == {tuple(want)}
    assert all(0 <= r[name] <= 1 for r in rows for name in ("roc_auc", "pr_auc", "f1", "brier", "top_precision", "top_recall"))
    assert all(r.top_recall == pytest.approx(r.top_precision * 5 / r.churners) for r in rows)
