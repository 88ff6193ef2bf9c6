"""PSI, Kolmogorov-Smirnov and the drift reports."""

from __future__ import annotations

import numpy as np
import pytest
from orderlens.plans import jobs


def _long(spark, base, cur, feature="x"):
    rows = [(feature, float(v), False) for v in base] + [(feature, float(v), True) for v in cur]
    return spark.createDataFrame(rows, "feature string, value double, is_current boolean")


def _psi_numpy(b, c):
    edges = np.unique(np.percentile(b, np.arange(0, 101, 10)))
    if len(edges) < 2:
        return 0.0
    edges[0], edges[-1] = -np.inf, np.inf
    bc = np.histogram(b, edges)[0] / len(b)
    cc = np.histogram(c, edges)[0] / len(c)
    bc, cc = np.where(bc == 0, 1e-4, bc), np.where(cc == 0, 1e-4, cc)
    bc, cc = bc / bc.sum(), cc / cc.sum()
    return max(0.0, float(np.sum((cc - bc) * np.log(cc / bc))))


def test_demand_reports(spark, small_dir):
    d = jobs.demand_drift(spark, small_dir).first()
    assert d.status in {"Healthy", "Warning", "Alert"} and d.psi >= 0
    shift = jobs.sku_demand_shift(spark, small_dir).collect()
    for r in shift:
        assert (r.change_pct >= 40) if r.direction == "rising" else (r.change_pct <= -40)
    m = jobs.monitoring_summary(spark, small_dir).first()
    assert m.records > 0 and m.span_days >= 0
