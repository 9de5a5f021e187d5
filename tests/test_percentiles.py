"""Exact percentiles by rank, for groups of any size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.operators.stats import group_percentiles

SHARES = {"low": 0.0, "p1": 0.01, "half": 0.5, "p99": 0.99, "high": 1.0}


def test_a_group_with_many_values_is_spread_over_tasks(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 1_000_003 / 7).alias("x"), F.lit("all").alias("name"))
    found = group_percentiles(rows, ["name"], "x", SHARES).first()
    values = np.array([r.x for r in rows.select("x").toLocalIterator()])
    assert found["rows"] == len(values)
    for name, share in SHARES.items():
        assert found[name] == pytest.approx(np.quantile(values, share), rel=1e-9)


def test_small_groups_ties_and_missing_values(spark):
    groups = {"one": [3.0], "ties": [1.0, 2.0, 2.0, 2.0, 9.0], "pair": [1.0, 4.0, None], None: [5.0, 6.0, 7.0], "none": [None]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "name string, x double")
    found = {r["name"]: r for r in group_percentiles(df, ["name"], "x", SHARES).collect()}
    assert found.keys() == groups.keys() - {"none"}
    for key, row in found.items():
        values = [v for v in groups[key] if v is not None]
        assert row["rows"] == len(values)
        assert [row[n] for n in SHARES] == pytest.approx([np.quantile(values, s) for s in SHARES.values()])
    assert group_percentiles(df.limit(0), ["name"], "x", SHARES).count() == 0
