"""Jobs that keep what they compute: tables, logs, reports and models under the job's own folder.

The folder belongs to one job over one data folder and lies under the session's shared checkpoint folder.
Tables are replaced as a whole or part by part, and logs only grow. A job that fails
leaves what was there before. Each job returns what it has stored.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize, store
from orderlens.operators import (cleaning, customers, demand, drift, expiry, exploration, features, inventory, masterdata,
                                 modelling, planning, pricing, retention, retrieval, score_history, scoring, upload_reports,
                                 uploads)
from orderlens.plans import batch, exports, jobs
from orderlens.sources import sinks
from orderlens.sources.tables import read_table
from orderlens.streaming.state import job_root


# ---- clean lines and features ----------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines as Parquet and CSV; fails on missing customers, prices of 0 or less and an empty result."""
    def write(path: str) -> None:
        sinks.write_parquet(jobs.clean_lines(spark, data_dir), f"{path}/parquet")
        stored = spark.read.parquet(f"{path}/parquet")
        cleaning.check_clean(stored)
        sinks.write_csv(stored, f"{path}/csv")

    return spark.read.parquet(f"{sinks.publish(spark, job_root(spark, 'clean', data_dir), 'transactions', write)}/parquet")


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as Parquet and CSV."""
    def write(path: str) -> None:
        sinks.write_parquet(features.build_customer_features(jobs.undescribed_lines(spark, data_dir)), f"{path}/parquet")
        sinks.write_csv(spark.read.parquet(f"{path}/parquet"), f"{path}/csv")

    folder = sinks.publish(spark, job_root(spark, "features", data_dir), "customer_features", write)
    return spark.read.parquet(f"{folder}/parquet")


def build_multi_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature table per cutoff."""
    root, name = job_root(spark, "features", data_dir), "features_by_cutoff"
    sinks.replace_parts(spark, jobs.build_multi_cutoff_features(spark, data_dir), root, name,
                        F.date_format("cutoff", "yyyyMMdd'T'HHmmss"),
                        [f"{c:%Y%m%dT%H%M%S}" for c in features.DEFAULT_CUTOFFS])
    return sinks.read_parts(spark, root, name)


def backfill_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers' scores as of every month start, kept in a table that is replaced cutoff by cutoff."""
    return score_history.store_score_history(jobs.undescribed_lines(spark, data_dir), job_root(spark, "score-history", data_dir))


# ---- current-state tables, merged by key -------------------------------------

def merge_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stock of every product, merged into the stored table; the newest count wins."""
    return exports.upsert_table(spark, jobs.current_stock(spark, data_dir), job_root(spark, "stock", data_dir), "current_stock",
                                "stock_code", ["counted_at", "units_on_hand", "counts_seen"])


def merge_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contact of every customer, merged into the stored table; the newest change wins."""
    return exports.upsert_table(spark, jobs.current_contacts(spark, data_dir), job_root(spark, "contacts", data_dir),
                                "contacts", "customer_id", ["updated_at", "rows_seen"])


def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations per product, merged into the stored table; those of this run win."""
    return exports.upsert_table(spark, jobs.inventory_policy(spark, data_dir), job_root(spark, "inventory", data_dir),
                                "recommendations", "stock_code", [])


def apply_clearance_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount changes: current prices are replaced, each change is logged once, invalid requests are set aside."""
    root = job_root(spark, "clearance", data_dir)
    changes = materialize(jobs.clearance_changes(spark, data_dir))
    sinks.replace_table(spark, expiry.current_clearance_prices(changes), root, "current_prices")
    sinks.append_new(spark, changes, root, "price_changes", "request_id")
    sinks.replace_table(spark, jobs.discount_request_quarantine(spark, data_dir), root, "quarantine")
    return changes


# ---- reports and models ---------------------------------------------------------

def _report(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Store a small report as JSON and return its rows."""
    kept = materialize(rows)
    sinks.publish(spark, job_root(spark, "reports", data_dir), name, lambda path: sinks.write_json(kept, path))
    return kept


def raw_data_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "raw_data_inspection", jobs.raw_data_inspection(spark, data_dir))


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "feature_importance", jobs.feature_importance_report(spark, data_dir))


def out_of_time_churn_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "out_of_time_churn", jobs.out_of_time_churn_evaluation(spark, data_dir))


def churn_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn models on growing feature sets, trained on earlier cutoffs and tested on the last one."""
    rows = modelling.churn_feature_ablation(jobs.build_multi_cutoff_features(spark, data_dir), features.DEFAULT_CUTOFFS)
    return _report(spark, data_dir, "churn_feature_ablation", rows)


def _train(spark: SparkSession, data_dir: str, name: str, fit: Callable) -> DataFrame:
    """Fit all candidates of a task; store the chosen model with its preprocessing, and the metrics as a JSON report.

    The report is named after the state of the input, so that readers know whether it still holds.
    """
    root = job_root(spark, "models", data_dir)
    metrics, best, models = fit(jobs.customer_features(spark, data_dir))
    if not isinstance(models[best], float):  # a constant needs no more than its report
        sinks.publish(spark, root, f"{name}_model", lambda path: models[best].write().save(path))
    sinks.publish(spark, root, _report_name(spark, data_dir, name), lambda path: sinks.write_json(metrics, path))
    return metrics


def _report_name(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{name}_report_{batch.input_fingerprint(spark, data_dir, ['retail_lines'])[:12]}"


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "churn", modelling.train_churn_model)


def train_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "spend", modelling.train_spend_model)


def model_benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates ranked per metric, from the stored reports; models are trained only if their report is missing."""
    root, reports = job_root(spark, "models", data_dir), {}
    for name, train in (("churn", train_churn_model), ("spend", train_spend_model)):
        report = _report_name(spark, data_dir, name)
        if sinks.current_path(spark, root, report) is None:
            train(spark, data_dir)
        reports[name] = spark.read.schema(modelling.REPORT_SCHEMAS[name]).json(sinks.current_path(spark, root, report))
    sinks.replace_table(spark, modelling.models_in_use(**reports), root, "model_metadata")
    return modelling.model_benchmark(**reports)


# ---- lists and mailings -----------------------------------------------------------

def campaign_mailing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mailing of every active campaign: ready entries, entries held back, and one log row per campaign."""
    root, campaigns = job_root(spark, "mailing", data_dir), read_table(spark, data_dir, "campaigns")
    mailing = materialize(retention.campaign_mailing(campaigns, jobs.current_contacts(spark, data_dir)))
    sinks.replace_table(spark, mailing.where("delivery = 'ready'"), root, "mailing")
    sinks.replace_table(spark, mailing.where("delivery <> 'ready'"), root, "held_back")
    sinks.append_new(spark, retention.mailing_log(campaigns, mailing), root, "log", "campaign_id")
    return mailing


def _planning_inputs(spark: SparkSession, data_dir: str):
    clean = jobs.shared_clean(spark, data_dir)
    series = store(demand.daily_demand_series(clean))
    sold = demand.product_demand_list(clean, series, demand.combined_forecast(demand.demand_lag_features(series), series),
                                      n=None)
    stock = jobs.current_stock(spark, data_dir)
    profile = materialize(pricing.price_profile(clean))
    return (exploration.product_aggregates(clean), sold,
            inventory.inventory_policy(stock, clean, expiry.product_expiry_status(stock, clean)), profile,
            pricing.price_elasticity(clean, profile))


def product_planning_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.product_planning_list(planning.product_findings(*_planning_inputs(spark, data_dir)))


def management_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six lists that management reads, by name."""
    products, sold, policy, profile, elasticity = _planning_inputs(spark, data_dir)
    names = products.select("stock_code", "display_name")
    estimates = elasticity.select("stock_code", *[c for c in elasticity.columns if c not in profile.columns])
    return {
        "demand_forecast": sold.join(names, "stock_code", "left"),
        "inventory_recommendations": policy.join(names, "stock_code", "left"),
        "price_elasticity": profile.join(estimates, "stock_code", "left").join(names, "stock_code", "left"),
        "monitoring_report": jobs.feature_drift(spark, data_dir),
        "model_insights": model_benchmark_table(spark, data_dir),
        "data_quality_audit": jobs.data_quality_column_audit(spark, data_dir),
    }


def export_list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the management lists as CSV files. All six appear at once; until then the last export stays in place."""
    lists = management_lists(spark, data_dir)
    folder = exports.export_lists(spark, lists, job_root(spark, "list-reports", data_dir))
    return exports.count_lists(spark, folder, list(lists))


def customer_list_page_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = store(jobs.undescribed_lines(spark, data_dir))
    contacts = masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"), clean)
    return customers.customer_list_pages(scoring.customer_risk_scores(jobs.feature_table(clean)), contacts)


def expiry_product_list_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = jobs.shared_clean(spark, data_dir)
    return expiry.expiry_product_lists(expiry.product_expiry_status(jobs.current_stock(spark, data_dir), clean), clean)


def drift_alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = jobs.shared_clean(spark, data_dir)
    feats = jobs.feature_table(clean)
    predictions = drift.feature_drift(scoring.customer_risk_scores(feats), ["churn_probability", "predicted_future_value"])
    return drift.drift_alert_list(drift.feature_drift(feats), predictions, drift.demand_drift(clean),
                                  drift.sku_demand_shift(clean))


def top_future_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_future_spenders(jobs.customer_features(spark, data_dir))


def churn_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_composition(jobs.customer_scores(spark, data_dir))


# ---- uploads ------------------------------------------------------------------------

def upload_risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_risk_breakdown(uploads.score_upload_customers(jobs.typed_uploads(spark, data_dir)))


def upload_inventory_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each uploader should reorder, also written as CSV to a folder per upload."""
    typed = materialize(jobs.typed_uploads(spark, data_dir))
    plan = materialize(upload_reports.upload_inventory_plan(typed, upload_reports.upload_demand(typed)))
    sinks.publish(spark, job_root(spark, "uploads", data_dir), "inventory_plan",
                  lambda path: exports.write_session_lists(plan, path, [F.desc("order_qty"), F.asc("stock_code")]))
    return plan


def upload_results(sessions: DataFrame, rows: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How to compute each of the nine results of the valid uploads; steps that several share run once."""
    typed = functools.cache(lambda: materialize(uploads.typed_upload_lines(sessions, rows)))
    scored = functools.cache(lambda: materialize(uploads.process_upload_session(typed())))
    expected = functools.cache(lambda: materialize(upload_reports.upload_demand(typed())))
    valid = uploads.resolve_headers(sessions).where("is_valid")
    return {
        "cleaned_transactions": typed,
        "customer_predictions": scored,
        "customer_segmentation": lambda: upload_reports.upload_segments(scored()),
        "revenue_risk_results": scored,
        "data_quality_report": lambda: upload_reports.upload_quality_report(sessions, rows, typed()),
        "demand_forecast": expected,
        "inventory_recommendations": lambda: upload_reports.upload_inventory_plan(typed(), expected()),
        "price_elasticity": lambda: upload_reports.upload_price_elasticity(typed()),
        "monitoring_report": lambda: upload_reports.upload_feature_drift(valid, typed()),
    }


def upload_result_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine results of every valid upload as CSV with a JSON summary; return the rows written of each."""
    sessions, rows = read_table(spark, data_dir, "upload_sessions"), read_table(spark, data_dir, "upload_rows")
    written = exports.export_session_results(
        uploads.resolve_headers(sessions).where("is_valid"), upload_results(sessions, rows),
        job_root(spark, "uploads", data_dir), "results",
        {"revenue_risk_results": [F.desc("revenue_at_risk"), F.asc("customer_id")]})
    return written.select("session_id", "result", "rows_out")


def answer_upload_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = materialize(jobs.typed_uploads(spark, data_dir))
    return retrieval.answer_upload_questions(jobs.question_intent_tagging(spark, data_dir),
                                             uploads.upload_expiry_products(typed), uploads.upload_spend_lookup(typed))
