"""Whitened components against numpy, with exact deviations and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelstats.llm import whitening

ODD = [None, [], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 0.0, 0.0], [1.0, 2.0]]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(60, 3)) @ np.array([[3.0, 0, 0], [1, 1, 0], [0, 0.5, 0.2]])).tolist()
    vectors += vectors[:9] + ODD
    rows = [(i if i % 20 else None, v, 0, 1.0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int, whitened double")


def test_components_match_the_covariance(table):
    usable = [row["embedding"] for row in table.collect()[:69]]
    x = np.floor(64 * np.array(usable)) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)

    found = whitening.whitened_components(table).collect()
    assert len(found) == 3 * 69 and {row["n"] for row in found} == {n}
    for component in (1, 2, 3):
        rows = [row for row in found if row["component"] == component]
        expected = (x - sums / n) @ axes[:, -component] / math.sqrt(values[-component])
        got = np.array([row["whitened"] for row in rows])
        assert min(np.abs(got - sign * expected).max() for sign in (1, -1)) < 1e-8
        assert rows[0]["explained"] == pytest.approx(values[-component] / np.trace(covariance))
        exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
        assert [int(row["deviation"]) for row in rows] == exact
    assert max(row["identity_error"] for row in found) < 1e-9


def test_large_entries_stay_exact(spark):
    """Squares beyond 64 bits are still added up exactly."""
    vectors = [[2.0**33 + k, -(2.0**33) * k] for k in range(5)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    x = [[int(64 * c) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    found = {row["vec_id"]: int(row["deviation"]) for row in whitening.whitened_components(table).collect()}
    assert found == {i: sum((5 * a - s) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}


def test_without_variance_there_are_no_components(spark, table):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (same, table.limit(0), table.where("embedding IS NULL")):
        assert whitening.whitened_components(rows).count() == 0
