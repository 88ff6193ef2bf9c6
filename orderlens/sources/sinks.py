"""Writers for job outputs: Parquet and CSV tables, JSON reports, and
versioned table replacement so readers never see a half-written table.

No writer removes existing data: plain writes refuse an existing path, and
replacing a table adds a new version folder plus a new pointer file.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).csv(path)


# Cells keep their quotes, line breaks and outer blanks.
CSV_LIST_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_list(df: DataFrame, path: str) -> None:
    """Write a list as one CSV file with one header line, as spreadsheets expect it."""
    df.repartition(1).write.mode("errorifexists").options(**CSV_LIST_OPTIONS).csv(path)


def read_csv_list(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read such a file back; without a schema all cells are text."""
    reader = spark.read.options(**CSV_LIST_OPTIONS, multiLine=True)
    return (reader.schema(schema) if schema else reader).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a (small) report DataFrame as JSON lines in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file through the Hadoop file system (never replaces one)."""
    jvm, fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    jvm, fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    _, fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                  if st.getPath().getName().startswith(prefix))


def publish(spark: SparkSession, root: str, name: str, write: Callable[[str], None]) -> str:
    """Replace what `name` under `root` stands for, without a moment in which it is missing or half written.

    `write` fills a fresh version folder; only after it has succeeded is a new pointer file
    `_CURRENT.<stamp>` added naming the folder. Readers follow the newest pointer. A failed run leaves
    the previous version readable, and nothing already written is removed. Returns the new path.
    """
    folder, stamp = f"{root.rstrip('/')}/{name}", _stamp()
    write(f"{folder}/v={stamp}")
    write_text_file(spark, f"{folder}/_CURRENT.{stamp}", f"v={stamp}")
    return f"{folder}/v={stamp}"


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder that was published last as `name`, if any."""
    folder = f"{root.rstrip('/')}/{name}"
    pointers = list_names(spark, folder, "_CURRENT.")
    return f"{folder}/{read_text_file(spark, f'{folder}/{pointers[-1]}').strip()}" if pointers else None


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Replace table `name` under `root`; see `publish`."""
    return publish(spark, root, name, df.write.mode("errorifexists").parquet)


def read_current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the version of `name` that the newest pointer names."""
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no current version under {root}")
    return spark.read.parquet(path)


def _current_parts(spark: SparkSession, folder: str) -> dict | None:
    """What the newest list of parts says: the schema of the table and the folder of each part."""
    lists = list_names(spark, folder, "_PARTS.")
    return json.loads(read_text_file(spark, f"{folder}/{lists[-1]}")) if lists else None


def replace_parts(spark: SparkSession, df: DataFrame, root: str, name: str, part: Column,
                  parts: Sequence[str] = ()) -> None:
    """Replace only those parts of table `name` that `df` has rows for; all other parts stay as they are.

    `part` gives the part of each row as text of letters, digits and `-`. Parts named in `parts` are
    replaced even if `df` has no rows for them. Rows go to a new folder; only then does a new list of parts
    name it. So a failed run changes nothing, and nothing already written is removed.
    """
    folder, stamp = f"{root.rstrip('/')}/{name}", _stamp()
    version = f"v={stamp}"
    df.withColumn("_part", part.cast("string")).write.mode("errorifexists").partitionBy("_part").parquet(
        f"{folder}/{version}")
    current = (_current_parts(spark, folder) or {"parts": {}})["parts"]
    kept = {key: path for key, path in current.items() if key not in parts}
    new = {leaf.split("=", 1)[1]: f"{version}/{leaf}" for leaf in list_names(spark, f"{folder}/{version}", "_part=")}
    write_text_file(spark, f"{folder}/_PARTS.{stamp}",
                    json.dumps({"schema": df.schema.jsonValue(), "parts": kept | new}))


def read_parts(spark: SparkSession, root: str, name: str, parts: Sequence[str] | None = None) -> DataFrame | None:
    """The current rows of a table written by `replace_parts`, of some parts or of all; None before its first run."""
    folder = f"{root.rstrip('/')}/{name}"
    current = _current_parts(spark, folder)
    if current is None:
        return None
    schema = StructType.fromJson(current["schema"])
    paths = [f"{folder}/{path}" for key, path in sorted(current["parts"].items()) if parts is None or key in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def append_new(spark: SparkSession, df: DataFrame, root: str, name: str, key: str) -> DataFrame:
    """Append those rows of `df` to log `name` whose key it doesn't have yet; return the whole log.

    Running again, also after a stop, thus leaves the same log as one run.
    """
    log = read_parts(spark, root, name)
    replace_parts(spark, df if log is None else df.join(log.select(key), key, "left_anti").select(*df.columns), root,
                  name, F.lit(_stamp()))
    return read_parts(spark, root, name)
