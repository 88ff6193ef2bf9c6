"""The nightly batch writes every stage and a rerun with the same inputs skips them all."""

from __future__ import annotations

import uuid

from orderlens.plans import batch
from orderlens.sources.sinks import read_current_table


def test_nightly_batch_resumes(spark, small_dir, scratch):
    root = f"{scratch}/nightly-{uuid.uuid4().hex[:8]}"
    first = {r.stage: r for r in batch.nightly_batch_refresh(spark, small_dir, root).collect()}
    assert [first[s].status for s in batch.STAGES] == ["done"] * len(batch.STAGES)
    again = {r.stage: r for r in batch.nightly_batch_refresh(spark, small_dir, root).collect()}
    assert [again[s].status for s in batch.STAGES] == ["skipped"] * len(batch.STAGES)
    serving = f"{root}/serving"
    scores = read_current_table(spark, root, "scores").count()
    assert read_current_table(spark, serving, "customers").count() == scores
    assert read_current_table(spark, serving, "predictions").count() == scores
