"""Per-customer purchase activity kept current from a stream of raw order lines.

Each micro-batch: clean the new raw lines exactly as the batch cleaning does;
drop lines already seen (a line key is a SHA-256 of the whole cleaned line, so
a repeat that arrives days later counts once); turn the new lines into
per-customer deltas (min/max times, sums, counts) and new (customer, invoice)
purchase pairs; fold the deltas into the activity table. Late lines are
applied whenever they arrive: nothing is dropped by event time.

State lives in three tables under the job folder: the seen line keys and the
seen purchase invoices (append-only, one folder per committed epoch) and the
activity table (one version per epoch). Commit markers make a re-run epoch a
no-op once committed, and an unfinished attempt is simply never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import deduplicated_lines, finish_lines
from orderlens.sources.tables import RETAIL_LINES, table_path
from orderlens.functions.lineage import materialize
from orderlens.streaming.state import (attempt_path, commit_epoch, committed_epoch, epoch_paths, job_root,
                                       new_attempt, stream_source)

ACTIVITY_SCHEMA = ("customer_id string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, orders long, "
                   "gross_revenue double, cancelled_lines long, last_line_at timestamp_ntz")


def _clean(raw: DataFrame) -> DataFrame:
    lines = finish_lines(deduplicated_lines(raw).where(F.col("price") > 0))
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in lines.columns])), 256)
    return lines.withColumn("line_key", key)


def _deltas(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    purchase = (F.col("quantity") > 0) & ~F.col("is_cancelled")
    deltas = lines.groupBy("customer_id").agg(
        F.min(F.when(purchase, F.col("invoice_date"))).alias("first_purchase"),
        F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase"),
        F.coalesce(F.sum(F.when(purchase, F.col("revenue"))), F.lit(0.0)).alias("gross_revenue"),
        F.count_if(F.col("is_cancelled") | (F.col("quantity") < 0)).alias("cancelled_lines"),
        F.max("invoice_date").alias("last_line_at"))
    invoices = lines.where(purchase).select("customer_id", "invoice").distinct()
    return deltas, invoices


def customer_activity(clean: DataFrame) -> DataFrame:
    """Batch definition of the same table (used to check the stream)."""
    deltas, invoices = _deltas(clean)
    orders = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (deltas.join(orders, "customer_id", "left")
            .select("customer_id", "first_purchase", "last_purchase",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "gross_revenue",
                    "cancelled_lines", "last_line_at"))


def _merge(old: DataFrame, deltas: DataFrame, new_orders: DataFrame) -> DataFrame:
    d = deltas.join(new_orders, "customer_id", "left").fillna(0, ["new_orders"])
    o = old.alias("o")
    n = d.alias("n")
    j = o.join(n, F.col("o.customer_id") == F.col("n.customer_id"), "full_outer")

    def pick(fn, c):
        return fn(F.col(f"o.{c}"), F.col(f"n.{c}"))

    return j.select(
        F.coalesce("o.customer_id", "n.customer_id").alias("customer_id"),
        pick(lambda a, b: F.least(a, b), "first_purchase").alias("first_purchase"),
        pick(lambda a, b: F.greatest(a, b), "last_purchase").alias("last_purchase"),
        (F.coalesce("o.orders", F.lit(0)) + F.coalesce("n.new_orders", F.lit(0))).cast("long").alias("orders"),
        (F.coalesce("o.gross_revenue", F.lit(0.0)) + F.coalesce("n.gross_revenue", F.lit(0.0))).alias("gross_revenue"),
        (F.coalesce("o.cancelled_lines", F.lit(0)) + F.coalesce("n.cancelled_lines", F.lit(0))).cast("long")
        .alias("cancelled_lines"),
        pick(lambda a, b: F.greatest(a, b), "last_line_at").alias("last_line_at"))


def _read_union(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in paths])


def process_batch(spark: SparkSession, root: str, batch: DataFrame, epoch: int) -> None:
    done = committed_epoch(spark, root)
    if epoch <= done:
        return
    attempt = new_attempt()
    seen = _read_union(spark, epoch_paths(spark, root, "seen", done), "line_key string")
    known_inv = _read_union(spark, epoch_paths(spark, root, "invoices", done), "customer_id string, invoice string")
    lines = materialize(_clean(batch).join(seen, "line_key", "left_anti"))
    deltas, invoices = _deltas(lines)
    new_inv = materialize(invoices.join(known_inv, ["customer_id", "invoice"], "left_anti"))
    new_orders = new_inv.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_orders"))
    previous = epoch_paths(spark, root, "activity", done)
    old = (spark.read.parquet(previous[-1]) if done >= 0 and previous
           else spark.createDataFrame([], ACTIVITY_SCHEMA))
    merged = _merge(old, deltas, new_orders)
    merged.write.mode("errorifexists").parquet(attempt_path(root, "activity", epoch, attempt))
    lines.select("line_key").write.mode("errorifexists").parquet(attempt_path(root, "seen", epoch, attempt))
    new_inv.write.mode("errorifexists").parquet(attempt_path(root, "invoices", epoch, attempt))
    commit_epoch(spark, root, epoch, attempt)


def run_customer_activity_stream(spark: SparkSession, source_dir: str, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the raw-line source once (available-now trigger) and return the activity table."""
    stream = stream_source(spark, source_dir, RETAIL_LINES, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, epoch: process_batch(spark, root, df, epoch))
         .option("checkpointLocation", f"{root}/_stream").trigger(availableNow=True).start())
    q.awaitTermination()
    done = committed_epoch(spark, root)
    latest = epoch_paths(spark, root, "activity", done)
    if done < 0 or not latest:
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    return spark.read.parquet(latest[-1])


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_root(spark, "customer_activity", data_dir)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/_rdd")
    return run_customer_activity_stream(spark, table_path(data_dir, "retail_lines"), root)
