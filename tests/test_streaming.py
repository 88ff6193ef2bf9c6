"""Streaming jobs equal their batch definitions, across batches and restarts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.sources.tables import read_table
from orderlens.streaming import customer_activity
from orderlens.streaming.state import committed_epoch, job_root


def _split_files(spark, df, folder, parts=3):
    # Spread one table over several files, newest rows first, so batches arrive out of order.
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part={i}")
        os.rename(f"{folder}/part={i}", f"{folder}/p{parts - i}")


def test_activity_stream_equals_batch_with_restart(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "retail_lines")
    src = f"{scratch}/lines-{uuid.uuid4().hex[:8]}"
    os.makedirs(src)
    # Exact repeats of some rows arrive in a later file.
    _split_files(spark, raw.unionByName(raw.limit(50)), src)
    files = [f"{src}/{d}/{f}" for d in sorted(os.listdir(src)) for f in os.listdir(f"{src}/{d}") if f.endswith(".parquet")]
    flat = f"{src}-flat"
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, f"{flat}/f{i}.parquet")
    root = f"{scratch}/activity-{uuid.uuid4().hex[:8]}"
    first = customer_activity.run_customer_activity_stream(spark, flat, root, max_files_per_trigger=1)
    again = customer_activity.run_customer_activity_stream(spark, flat, root, max_files_per_trigger=1)
    batch = customer_activity.customer_activity(cleaning.clean_transactions(raw))

    def rounded(df):
        # Sums added in another order differ in the last bits.
        return df.withColumn("gross_revenue", F.round("gross_revenue", 6))

    assert rounded(first).exceptAll(rounded(batch)).count() == 0
    assert rounded(batch).exceptAll(rounded(first)).count() == 0
    assert rounded(again).exceptAll(rounded(first)).count() == 0


def test_activity_job_resumes_in_its_folder(spark, small_dir):
    root = job_root(spark, "customer_activity", small_dir)
    first = customer_activity.stream_customer_activity(spark, small_dir)
    done = committed_epoch(spark, root)
    again = customer_activity.stream_customer_activity(spark, small_dir)
    assert done >= 0 and committed_epoch(spark, root) == done
    assert first.exceptAll(again).isEmpty() and not again.isEmpty()
