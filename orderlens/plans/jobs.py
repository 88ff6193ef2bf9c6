"""One function per analysis job, each taking (spark, data_dir).

A job reads the raw tables it needs from `data_dir` (Parquet, one file or
folder per table) with their declared schemas, runs the operators and returns
the result DataFrame unevaluated, so the caller decides whether to collect,
write or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (approximate, cleaning, customers, evaluation, exploration, features,
                                  demand, drift, expiry, inventory, masterdata, modelling, pricing, profiling,
                                  retention,
                                  retrieval, scoring, uploads)
from orderlens.functions.lineage import materialize, store
from orderlens.plans import batch
from orderlens.sources.tables import read_table
from orderlens.streaming import customer_activity as activity_stream
from orderlens.streaming.state import job_root


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def undescribed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines without product descriptions, for jobs about customers: fewer bytes are shuffled to find repeats."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir), described=False)


def shared_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines written once to the checkpoint folder, for jobs that read them in several branches."""
    return store(clean_lines(spark, data_dir))


# ---- cleaning -------------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


def etl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.etl_funnel(raw_lines(spark, data_dir))


# ---- exploration ----------------------------------------------------------

def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.monthly_trends(clean_lines(spark, data_dir))


def monthly_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.monthly_revenue_calendar(clean_lines(spark, data_dir))


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.weekday_hour_revenue(clean_lines(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.order_value_distribution(clean_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.top_countries(clean_lines(spark, data_dir))


def product_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.product_aggregates(clean_lines(spark, data_dir))


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.product_monthly_sales(clean_lines(spark, data_dir))


# ---- customer features and scores ----------------------------------------

def feature_table(clean: DataFrame) -> DataFrame:
    """The feature table (one row per customer), stored because most jobs reuse it."""
    return store(features.build_customer_features(clean))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(undescribed_lines(spark, data_dir))


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(spark, data_dir)


def build_multi_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_multi_cutoff_features(undescribed_lines(spark, data_dir))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.customer_risk_scores(customer_features(spark, data_dir))


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_scores(spark, data_dir)


# ---- serving queries over scored customers -------------------------------

def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.executive_summary(customer_scores(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_summary(customer_scores(spark, data_dir))


def revenue_risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.revenue_risk_breakdown(customer_scores(spark, data_dir))


def priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.priority_matrix(customer_scores(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_profile(customer_scores(spark, data_dir))


def latest_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.latest_customer_purchases(clean_lines(spark, data_dir))


def churn_by_recency_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_by_recency_bin(customer_features(spark, data_dir))


def repeat_buyer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_buyer_split(customer_features(spark, data_dir))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classifier_metrics(customer_scores(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = customer_features(spark, data_dir)
    return evaluation.score_regression_metrics(scoring.customer_risk_scores(feats), feats)


def top_k_business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_k_business_metrics(customer_scores(spark, data_dir))


def misclassification_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.misclassification_by_frequency(customer_scores(spark, data_dir))


def spend_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.spend_lorenz_curve(customer_features(spark, data_dir))


def rfm_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rfm_percentile_ranks(customer_features(spark, data_dir))


def future_revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.future_revenue_distribution(build_multi_cutoff_features(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return evaluation.leakage_audit(features.build_multi_cutoff_features(clean), clean)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.feature_correlation_matrix(customer_features(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return evaluation.value_histograms(exploration.positive_lines(clean),
                                       feature_table(clean))


# ---- profiling and approximate aggregates ---------------------------------

def raw_data_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_data_inspection(raw_lines(spark, data_dir))


def data_quality_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.data_quality_column_audit(raw_lines(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(raw_lines(spark, data_dir))


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_totals(clean_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(clean_lines(spark, data_dir))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.product_coverage(clean_lines(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(clean_lines(spark, data_dir))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_monthly(clean_lines(spark, data_dir))


def approx_product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_product_line_counts(clean_lines(spark, data_dir))


# ---- stock, contacts, expiry, clearance -----------------------------------

def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return masterdata.merge_stock_counts(read_table(spark, data_dir, "stock_counts"))


def current_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"),
                                              clean_lines(spark, data_dir))


def merge_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_stock(spark, data_dir)


def merge_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_contacts(spark, data_dir)


def expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.product_expiry_status(current_stock(spark, data_dir), clean_lines(spark, data_dir))


def product_expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry_status(spark, data_dir)


def expiry_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.expiry_dashboard(expiry_status(spark, data_dir))


def expiry_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.expiry_product_list(expiry_status(spark, data_dir), clean_lines(spark, data_dir))


def build_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.build_product_stock(clean_lines(spark, data_dir))


def clearance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.apply_clearance_discounts(read_table(spark, data_dir, "discount_requests"),
                                            current_stock(spark, data_dir), clean_lines(spark, data_dir))


def apply_clearance_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clearance_changes(spark, data_dir)


def clearance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.clearance_labels(clearance_changes(spark, data_dir))


# ---- retention and campaigns -----------------------------------------------

def expiring_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    status = expiry.product_expiry_status(current_stock(spark, data_dir), clean)
    scores = scoring.customer_risk_scores(feature_table(clean))
    return retention.expiring_product_buyers(status, scores, clean)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    status = expiry.product_expiry_status(current_stock(spark, data_dir), clean)
    scores = scoring.customer_risk_scores(feature_table(clean))
    return retention.retention_summary(scores, status, clean)


def recommended_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    status = expiry.product_expiry_status(current_stock(spark, data_dir), clean)
    scores = scoring.customer_risk_scores(feature_table(clean))
    return retention.recommended_campaigns(scores, status, clean)


def retention_customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    scores = scoring.customer_risk_scores(feature_table(clean))
    contacts = masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"), clean)
    return retention.retention_customer_list(scores, clean, contacts)


def customer_list_page(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = store(undescribed_lines(spark, data_dir))
    scores = scoring.customer_risk_scores(feature_table(clean))
    contacts = masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"), clean)
    return customers.customer_list_page(scores, contacts)


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = store(undescribed_lines(spark, data_dir))
    feats = feature_table(clean)
    contacts = masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"), clean)
    return customers.customer_detail(scoring.customer_risk_scores(feats), feats, contacts)


def campaign_audience_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.campaign_audience_totals(read_table(spark, data_dir, "campaigns"),
                                              customer_scores(spark, data_dir))


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.campaign_history(read_table(spark, data_dir, "campaigns"))


# ---- inventory -------------------------------------------------------------

def _policy(spark: SparkSession, data_dir: str):
    clean = shared_clean(spark, data_dir)
    stock = current_stock(spark, data_dir)
    status = expiry.product_expiry_status(stock, clean)
    return inventory.inventory_policy(stock, clean, status), stock, clean, status


def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _policy(spark, data_dir)[0]


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    policy, stock, clean, _ = _policy(spark, data_dir)
    return inventory.inventory_summary(policy, stock, clean)


def legacy_inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stock, clean, status = _policy(spark, data_dir)
    return inventory.legacy_inventory_policy(clean, stock, status)


def inventory_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    policy, stock, clean, status = _policy(spark, data_dir)
    return inventory.inventory_what_if(policy, stock, clean, status=status)


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    policy, stock, clean, _ = _policy(spark, data_dir)
    return inventory.inventory_report(policy, stock, clean)


# ---- demand ----------------------------------------------------------------

def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_demand_series(clean_lines(spark, data_dir))


def daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_series(spark, data_dir)


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_lag_features(demand_series(spark, data_dir))


def demand_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_baseline_backtest(demand_lag_features(spark, data_dir))


def demand_forecast_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    series = store(demand_series(spark, data_dir))
    return demand.demand_forecast_30d(demand.demand_lag_features(series), series)


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.short_series_forecast(demand_series(spark, data_dir))


def demand_trend_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_trend_momentum(demand_series(spark, data_dir))


def _demand_inputs(spark: SparkSession, data_dir: str):
    clean = shared_clean(spark, data_dir)
    series = store(demand.daily_demand_series(clean))
    feats = demand.demand_lag_features(series)
    return clean, series, feats, materialize(demand.combined_forecast(feats, series))


def product_demand_list(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, series, _, fc = _demand_inputs(spark, data_dir)
    return demand.product_demand_list(clean, series, fc)


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, series, feats, fc = _demand_inputs(spark, data_dir)
    rows = demand.product_demand_list(clean, series, fc, n=None)
    return demand.demand_summary(rows, demand.demand_baseline_backtest(feats),
                                 demand.demand_forecast_30d(feats, series), feats)


def product_demand_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    _, series, _, fc = _demand_inputs(spark, data_dir)
    return demand.product_demand_detail(series, fc)


def forecast_driven_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, series, _, fc = _demand_inputs(spark, data_dir)
    rows = demand.product_demand_list(clean, series, fc, n=None)
    stock = current_stock(spark, data_dir)
    return inventory.forecast_driven_inventory(rows, stock, expiry.product_expiry_status(stock, clean))


# ---- pricing ---------------------------------------------------------------

def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_profile(clean_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return pricing.price_elasticity(clean, pricing.price_profile(clean))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    profile = pricing.price_profile(clean)
    return pricing.pricing_summary(profile, pricing.price_elasticity(clean, profile))


def _pricing_inputs(spark: SparkSession, data_dir: str):
    clean = shared_clean(spark, data_dir)
    profile = materialize(pricing.price_profile(clean))
    return (clean, profile, store(demand.daily_demand_series(clean)),
            materialize(pricing.price_elasticity(clean, profile)))


def price_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _, series, el = _pricing_inputs(spark, data_dir)
    return pricing.price_optimization(clean, series, el)


def price_sensitivity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _, series, el = _pricing_inputs(spark, data_dir)
    return pricing.price_sensitivity_curve(clean, series, el)


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _, series, el = _pricing_inputs(spark, data_dir)
    return pricing.price_scenarios(clean, series, el)


def pricing_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, profile, series, el = _pricing_inputs(spark, data_dir)
    return pricing.pricing_decision_report(profile, el, pricing.price_optimization(clean, series, el),
                                           pricing.price_sensitivity_curve(clean, series, el))


# ---- drift and monitoring --------------------------------------------------

def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feature_drift(customer_features(spark, data_dir))


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.demand_drift(clean_lines(spark, data_dir))


def sku_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.sku_demand_shift(clean_lines(spark, data_dir))


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return drift.monitoring_summary(clean, drift.feature_drift(feature_table(clean)),
                                    drift.demand_drift(clean))


# ---- uploads ---------------------------------------------------------------

def _upload_tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "upload_sessions"), read_table(spark, data_dir, "upload_rows")


def typed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.typed_upload_lines(*_upload_tables(spark, data_dir))


def validate_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.validate_upload(*_upload_tables(spark, data_dir))


def process_upload_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.process_upload_session(typed_uploads(spark, data_dir))


def upload_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_session_summary(process_upload_session(spark, data_dir))


def upload_spend_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_spend_lookup(typed_uploads(spark, data_dir))


def upload_expiry_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_expiry_products(typed_uploads(spark, data_dir))


def upload_expiry_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_expiry_dashboard(upload_expiry_products(spark, data_dir))


# ---- question retrieval ----------------------------------------------------

def question_intent_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.question_intent_tagging(read_table(spark, data_dir, "assistant_questions"))


def retrieve_expiry_products(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = read_table(spark, data_dir, "assistant_questions")
    return retrieval.retrieve_expiry_products(retrieval.question_intent_tagging(questions), questions,
                                              current_stock(spark, data_dir),
                                              masterdata.product_unit_prices(clean_lines(spark, data_dir)))


def retrieve_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = read_table(spark, data_dir, "assistant_questions")
    clean = shared_clean(spark, data_dir)
    feats = feature_table(clean)
    return retrieval.retrieve_customer_records(retrieval.question_intent_tagging(questions), feats,
                                               scoring.customer_risk_scores(feats), clean)


# ---- models ----------------------------------------------------------------

def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.segment_customers(customer_features(spark, data_dir))[0]


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.score_customers(customer_features(spark, data_dir).persist())


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.feature_importance_report(customer_features(spark, data_dir))


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.silhouette_sweep(customer_features(spark, data_dir))


def rfm_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = customer_features(spark, data_dir)
    return modelling.rfm_pca_projection(feats, scoring.customer_risk_scores(feats))


def _stored_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-cutoff features stored for several models, so that no shuffled order lines stay on disk during the fits."""
    return store(build_multi_cutoff_features(spark, data_dir))


def churn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.churn_grid_search(_stored_multi(spark, data_dir), features.DEFAULT_CUTOFFS)


def out_of_time_churn_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.out_of_time_churn_evaluation(_stored_multi(spark, data_dir),
                                                  features.DEFAULT_CUTOFFS)


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.churn_calibration(_stored_multi(spark, data_dir), features.DEFAULT_CUTOFFS)


def revenue_formulation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.revenue_formulation_audit(_stored_multi(spark, data_dir),
                                               features.DEFAULT_CUTOFFS)


# ---- serving tables and the nightly batch ---------------------------------

def load_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = store(undescribed_lines(spark, data_dir))
    feats = feature_table(clean)
    churn, best_c, cm = modelling.train_churn_model(feats)
    spend, best_s, sm = modelling.train_spend_model(feats)
    segs, _, _ = modelling.segment_customers(feats)
    scores = modelling.scores_from_models(feats, cm[best_c], sm[best_s], segs)
    contacts = masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"), clean)
    return batch.load_serving_tables(spark, job_root(spark, "serving", data_dir), scores, feats, batch.model_metadata(churn, spend),
                current_stock(spark, data_dir), contacts)


def nightly_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.nightly_batch_refresh(spark, data_dir, job_root(spark, "nightly", data_dir))


def customer_risk_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = customer_features(spark, data_dir)
    return scoring.customer_risk_explanation(feats, scoring.customer_risk_scores(feats))


# ---- further operational views ---------------------------------------------

def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.quarantined_upload_lines(*_upload_tables(spark, data_dir))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_preview(*_upload_tables(spark, data_dir))


def discount_request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.quarantined_discount_requests(read_table(spark, data_dir, "discount_requests"),
                                                current_stock(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_stream.customer_activity(clean_lines(spark, data_dir))
