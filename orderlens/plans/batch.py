"""The nightly batch: raw lines to serving tables as one restartable run.

Stages run in order and each writes its tables with `replace_table` (a new
version folder, then a pointer switch), so a failed run leaves the previous
tables readable. A stage records its completion together with a fingerprint
of the raw inputs (path, size and modification time of every input file);
a rerun with the same inputs skips completed stages and resumes at the first
unfinished one, reading earlier outputs back from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, customers, expiry, features, inventory, masterdata, modelling, pricing
from orderlens.sources.sinks import read_current_table, read_text_file, replace_table, write_text_file
from orderlens.sources.tables import read_table, table_path

STAGES = ["clean", "features", "models", "score", "stock", "inventory", "pricing", "serve"]
INPUTS = ["retail_lines", "stock_counts", "customer_contacts", "discount_requests"]


def input_fingerprint(spark: SparkSession, data_dir: str, names=INPUTS) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for n in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, n))
        fs = path.getFileSystem(conf)
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()


def _record(spark, root, stage, fingerprint):
    text = read_text_file(spark, f"{root}/_stages/{stage}.{fingerprint[:16]}.json")
    return json.loads(text) if text else None


def _mark(spark, root, stage, fingerprint, rows):
    write_text_file(spark, f"{root}/_stages/{stage}.{fingerprint[:16]}.json",
                    json.dumps({"fingerprint": fingerprint, "rows_out": int(rows)}))


def load_serving_tables(spark: SparkSession, root: str, scores: DataFrame, feats: DataFrame,
                        model_metrics: DataFrame, stock: DataFrame, contacts: DataFrame) -> DataFrame:
    """Replace the serving tables and report each table's row count after the write."""
    run_date = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    base = feats.select("customer_id", "country", "recency", "frequency", "monetary", "gross_revenue", "churn_label")
    cust = scores.join(base, "customer_id")
    tables = {
        "customers": cust,
        "predictions": cust.select("customer_id", "churn_label", "churn_probability", "predicted_future_value",
                                   "revenue_at_risk", "risk_level",
                                   F.lit(run_date).cast("timestamp_ntz").alias("prediction_date")),
        "segments": customers.segment_summary(cust),
        "model_metadata": model_metrics,
        "products": stock,
        "contacts": contacts.where(F.col("rows_seen") > 0),
    }
    counts = []
    for name, df in tables.items():
        replace_table(spark, df, root, name)
        counts.append((name, read_current_table(spark, root, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def model_metadata(churn: DataFrame, spend: DataFrame) -> DataFrame:
    c = churn.select(F.lit("churn").alias("model_type"), F.col("model").alias("model_name"),
                     F.lit("roc_auc").alias("metric_1_name"), F.col("roc_auc").alias("metric_1_val"),
                     F.lit("pr_auc").alias("metric_2_name"), F.col("pr_auc").alias("metric_2_val"),
                     F.when(F.col("is_best"), "active").otherwise("candidate").alias("status"))
    s = spend.select(F.lit("spend").alias("model_type"), F.col("model").alias("model_name"),
                     F.lit("r2").alias("metric_1_name"), F.col("r2").alias("metric_1_val"),
                     F.lit("mae").alias("metric_2_name"), F.col("mae").alias("metric_2_val"),
                     F.when(F.col("is_best"), "active").otherwise("candidate").alias("status"))
    return c.unionByName(s).withColumn("training_date", F.current_timestamp())


def nightly_batch_refresh(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run (or resume) the batch and return one row per stage."""
    fp = input_fingerprint(spark, data_dir)
    report = []

    def run(stage, fn):
        rec = _record(spark, root, stage, fp)
        if rec and rec["fingerprint"] == fp:
            report.append((stage, STAGES.index(stage) + 1, "skipped", rec["rows_out"]))
            return
        rows = fn()
        _mark(spark, root, stage, fp, rows)
        report.append((stage, STAGES.index(stage) + 1, "done", rows))

    def t(name):
        return read_current_table(spark, root, name)

    def clean_stage():
        clean = cleaning.clean_transactions(read_table(spark, data_dir, "retail_lines"))
        replace_table(spark, clean, root, "transactions")
        return cleaning.check_clean(t("transactions"))["rows"]

    def features_stage():
        replace_table(spark, features.build_customer_features(t("transactions")), root, "customer_features")
        return t("customer_features").count()

    def models_stage():
        feats = t("customer_features")
        churn, best_c, cm = modelling.train_churn_model(feats)
        spend, best_s, sm = modelling.train_spend_model(feats)
        segs, _, _ = modelling.segment_customers(feats)
        for name, model in (("churn_model", cm[best_c]), ("spend_model", sm[best_s])):
            if not isinstance(model, float):
                model.write().save(f"{root}/models/{name}/v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
        replace_table(spark, model_metadata(churn, spend), root, "model_metrics")
        replace_table(spark, modelling.scores_from_models(feats, cm[best_c], sm[best_s], segs), root, "model_scores")
        return t("model_metrics").count()

    def score_stage():
        replace_table(spark, t("model_scores"), root, "scores")
        return t("scores").count()

    def stock_stage():
        stock = masterdata.merge_stock_counts(read_table(spark, data_dir, "stock_counts"))
        replace_table(spark, stock, root, "current_stock")
        changes = expiry.apply_clearance_discounts(read_table(spark, data_dir, "discount_requests"),
                                                   t("current_stock"), t("transactions"))
        replace_table(spark, changes, root, "price_changes")
        return t("current_stock").count()

    def inventory_stage():
        status = expiry.product_expiry_status(t("current_stock"), t("transactions"))
        replace_table(spark, inventory.inventory_policy(t("current_stock"), t("transactions"), status), root,
                      "inventory_recommendations")
        return t("inventory_recommendations").count()

    def pricing_stage():
        clean = t("transactions")
        replace_table(spark, pricing.price_elasticity(clean, pricing.price_profile(clean)), root, "price_elasticity")
        return t("price_elasticity").count()

    def serve_stage():
        contacts = masterdata.merge_customer_contacts(read_table(spark, data_dir, "customer_contacts"),
                                                      t("transactions"))
        counts = load_serving_tables(spark, f"{root}/serving", t("scores"), t("customer_features"),
                                     t("model_metrics"), t("current_stock"), contacts)
        return counts.agg(F.sum("row_count")).first()[0]

    for stage, fn in zip(STAGES, [clean_stage, features_stage, models_stage, score_stage, stock_stage,
                                  inventory_stage, pricing_stage, serve_stage]):
        run(stage, fn)
    return spark.createDataFrame(report, "stage string, stage_order int, status string, rows_out long")
