"""Means of scores of any size, exact and the same however the rows are spread."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from panelstats.functions.labels import exact_change, exact_mean, exact_value, mean_double, mean_rounded, round_exact
from panelstats.plans import reports

GROUPS = {
    "scores": [5.4, 6.1, 0.1, 0.2, 0.3],
    "fifteen decimals": [5.123456789012345, 4.000000000000001, 1e-15],
    "halfway": [0.5, 0.501],
    "large": [1e30, 3e30, -1e30],
    "mixed": [1e30, 1e30, 1e9 + 0.5, 2.5, -1e30, -1e30],
    "beyond": [1e300, 1e300],
    "none": [None],
}


@pytest.mark.parametrize("parts", [1, 7])
def test_means_are_exact(spark, parts):
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    df = spark.createDataFrame(rows, "name string, x double").repartition(parts)
    found = {r.name: r for r in df.groupBy("name").agg(mean_double("x").alias("mean"), mean_rounded("x").alias("rounded")).collect()}
    for name, values in GROUPS.items():
        if values == [None]:
            assert found[name].mean is None and found[name].rounded is None
            continue
        exact = sum(Fraction(repr(value)) for value in values) / len(values)
        assert found[name].mean == pytest.approx(float(exact), rel=1e-15), name
    assert found["halfway"].rounded == 0.501 and found["scores"].mean == 2.42


def test_weights_and_changes(spark):
    df = spark.createDataFrame([(1.1, 3), (2.2, None), (4.4, 1)], "x double, n int")
    change = exact_change(exact_mean("x"), exact_value(F.max("x")))
    row = df.agg(mean_double("x", F.col("n")).alias("weighted"), round_exact(change, 4).alias("change")).first()
    assert row.weighted == 1.925 and row.change == 1.8333


def test_distribution_of_very_large_and_fine_scores(spark):
    """Group means keep more than eight decimals, and huge scores don't stop the report."""
    rows = [("a", 2021, 1e30), ("a", 2023, 3e30), ("b", 2021, 6.0005), ("b", 2023, 6.0005), ("b", 2019, 6.0005)]
    schema = "school_id string, year int, score double"
    df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "school_id AS school_name", "'SP' AS state_code", "school_id AS municipality", "'M' AS network", "score AS math_score", "score AS language_score"
    )
    found = {row.municipality: row.mean_score for row in reports.quality_distribution(df).collect()}
    assert found == {"a": 2e30, "b": 6.001}
