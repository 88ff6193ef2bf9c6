"""Materialisation points for tables that a job reads several times."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import checkpoint_root

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the session's checkpoint folder and continue from the written copy.

    Used for small, reused tables (one row per customer, product or score
    value): every later branch, total and subquery reads the stored rows
    instead of re-running the cleaning and aggregation that produced them, and
    a lost executor costs a re-read, not a recomputation from the raw lines.
    The folder is `spark.checkpoint.dir`, shared by all executors on a cluster.
    Without such a folder a job on a cluster fails at once.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a new folder under the checkpoint folder and continue from there.

    Used for tables with a row per order line, product and day, or invoice. Their columns take a fraction of the room
    that the rows of a checkpoint take, and each later branch reads only the columns it needs. The shuffle files
    that the table was made from are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of steps whose results are stored.

    Spark removes them when it finds that nothing refers to them any more, which it only does while collecting
    garbage. Between two steps that each fill much of the disks, that may come too late.
    """
    gc.collect()
    time.sleep(1)  # Python's references into the JVM are given up by a thread of their own
    spark.sparkContext._jvm.System.gc()
