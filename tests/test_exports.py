"""Exports: clean table round trip, per-session folders and keyed upserts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from orderlens.plans import jobs


def test_raw_csv_round_trip(spark, small_dir, scratch):
    from orderlens.operators import cleaning
    from orderlens.sources.tables import RAW_CSV_COLUMNS, read_raw_csv, read_table
    raw = read_table(spark, small_dir, "retail_lines")
    back = {v: k for k, v in RAW_CSV_COLUMNS.items()}
    path = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    # Text cells keep their blanks; missing values are written as empty cells.
    (raw.select(*[F.col(c).alias(back[c]) for c in raw.columns])
     .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    again = read_raw_csv(spark, path)
    a = cleaning.clean_transactions(raw).where("description is not null and description != ''")
    b = cleaning.clean_transactions(again).where("description is not null and description != ''")
    assert a.count() == b.count()
