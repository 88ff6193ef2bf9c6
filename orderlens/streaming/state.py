"""Shared folder handling and epoch commits for the streaming jobs.

Each micro-batch writes its outputs into new folders named by the batch
(epoch) id and a fresh attempt id, and only then adds a commit marker
`_commits/epoch=<N>` naming that attempt. A batch that is re-run after a stop
writes a new attempt; readers only follow committed attempts, so a restart
neither loses nor repeats work, and nothing already written is ever removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from orderlens.session import checkpoint_root
from orderlens.sources.sinks import list_names, path_exists, read_text_file, write_text_file


def job_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder where a job over `data_dir` keeps its state, under the session's shared checkpoint folder.

    The same job over the same input path gets the same folder, so that it resumes where it stopped.
    """
    return f"{checkpoint_root(spark)}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed epochs and the attempt each one committed."""
    out = {}
    for name in list_names(spark, f"{root}/_commits", "epoch="):
        out[int(name.split("=", 1)[1])] = read_text_file(spark, f"{root}/_commits/{name}").strip()
    return out


def committed_epoch(spark: SparkSession, root: str) -> int:
    done = committed_attempts(spark, root)
    return max(done) if done else -1


def commit_epoch(spark: SparkSession, root: str, epoch: int, attempt: str) -> None:
    write_text_file(spark, f"{root}/_commits/epoch={int(epoch)}", attempt)


def attempt_path(root: str, table: str, epoch: int, attempt: str) -> str:
    return f"{root}/{table}/epoch={int(epoch)}/attempt={attempt}"


def epoch_paths(spark: SparkSession, root: str, table: str, upto: int) -> list[str]:
    """Folders of `table` written by committed epochs up to `upto`."""
    paths = []
    for e, a in sorted(committed_attempts(spark, root).items()):
        p = attempt_path(root, table, e, a)
        if e <= upto and path_exists(spark, p):
            paths.append(p)
    return paths


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A file stream over a table that is either a folder of Parquet files or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
