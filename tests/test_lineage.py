"""Tables stored between the steps of a job."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from orderlens.functions.lineage import REMOVE_SHUFFLES, store


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(1000).withColumn("key", F.col("id") % 7).groupBy("key").count()
    stored = store(rows)
    end = time.time() + 10  # files are removed in the background
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 7
    assert spark.conf.get(REMOVE_SHUFFLES, "false") == "false"
