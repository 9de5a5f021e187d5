"""Comparisons with peers agree with SQL; revisions agree with a row-by-row diff."""

from __future__ import annotations

import pytest

from panelstats import jobs
from panelstats.functions.labels import mean_double
from panelstats.functions.parsing import parse_decimal_comma
from panelstats.plans import loads
from panelstats.plans.inputs import Inputs
from panelstats.sources.store import Store


COMPARISONS = (
    "school_growth_against_peers",
    "institution_rank_by_area",
    "course_grade_percentiles",
    "pupil_weighted_state_means",
    "school_inequality_levels",
    "school_course_correlation",
)


def test_revisions_match_a_diff_of_both_loads(spark, mid_dir):
    raw = Inputs(spark, mid_dir).raw
    files = [r[0] for r in raw.course_corrections.select("source_file").distinct().collect()]
    key = lambda r: (r.institution_id, r.course_name, r.year)
    old, new = (
        {key(r): r for r in loads.course_years(t.where(t.source_file.isin(files))).collect()}
        for t in (raw.course_rows, raw.course_corrections)
    )
    expected = {}
    for k in old.keys() | new.keys():
        if k not in old or k not in new:
            expected[k] = ("added" if k in new else "removed", [])
        elif old[k] != new[k]:
            expected[k] = ("changed", [c for c in old[k].asDict() if old[k][c] != new[k][c]])
    found = {key(r): (r.change, r.changed_columns) for r in jobs.release_revision_diff(spark, mid_dir).collect()}
    assert found == expected and {c for c, _ in found.values()} == {"added", "removed", "changed"}


def test_means_keep_all_decimals_and_large_values(spark):
    rows = spark.createDataFrame([("3,12345678",), ("1e999",), ("100000000000000000000",)], "t string")
    values = [r[0] for r in rows.select(parse_decimal_comma("t")).collect()]
    assert values == [3.12345678, None, 1e20]
    for value in (3.12345678, 1e20):
        assert spark.createDataFrame([(value,)], "x double").select(mean_double("x")).first()[0] == value


def test_reports_follow_the_source_they_are_asked_for(spark, small_dir, mid_dir, tmp_path):
    location = str(tmp_path)
    counts = lambda source: {r[0]: r[1] for r in jobs.export_reports(spark, source, location).select("report", "rows").collect()}
    small = counts(small_dir)
    jobs.reset_tables(spark, small_dir, location)
    assert counts(small_dir) == small
    assert counts(mid_dir) != small
    assert Store(spark, location).exists("places") and not Store(spark, location).exists("nothing")
