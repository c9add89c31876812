"""Approximate figures stay within their stated error of the exact values."""

import os

import numpy as np
import pytest

from ferry.plans import changelog
from tests import models


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_are_within_one_percent_of_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    by = {}
    for r in models.usable(f"{path}/change_records.parquet"):
        if r["commit_ts"] is not None:
            by.setdefault(r["table_name"], []).append((r["timestamp"] - r["commit_ts"]).total_seconds() * 1000)
    got = {r["table_name"]: r for r in changelog.capture_latency_quantiles(spark, path).collect()}
    assert set(got) == set(by)
    for t, lat in by.items():
        lat, n = np.sort(np.array(lat)), len(lat)
        assert got[t]["records"] == n
        for q, v in ((0.5, got[t]["p50_ms"]), (0.95, got[t]["p95_ms"]), (0.99, got[t]["p99_ms"])):
            lo, hi = np.searchsorted(lat, v - 1e-6, "left"), np.searchsorted(lat, v + 1e-6, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact, positions = {}, {}
    for r in models.usable(f"{path}/change_records.parquet"):
        exact.setdefault(r["table_name"], set()).add(r["id"])
        positions[r["table_name"]] = positions.get(r["table_name"], 0) + 1
    for r in changelog.approx_distinct_keys(spark, path).collect():
        assert r["records"] == positions[r["table_name"]]
        assert abs(r["distinct_keys"] - len(exact[r["table_name"]])) <= 0.05 * len(exact[r["table_name"]])
