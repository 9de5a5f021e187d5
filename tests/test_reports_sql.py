"""Loads and reports agree with their reference SQL, rows and order."""

from __future__ import annotations

import pytest

from panelstats import jobs
from panelstats.plans import loads, reports
from panelstats.plans.inputs import Inputs
from tests.conftest import assert_same_rows

ORDERED = [
    ("state_ranking", reports.STATE_RANKING_SQL),
    ("top_courses", reports.TOP_COURSES_SQL),
    ("state_trend", reports.STATE_TREND_SQL),
    ("institution_mix", reports.INSTITUTION_MIX_SQL),
    ("quality_distribution", reports.QUALITY_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, source), source, sql, ordered=True)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_loads_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    i = Inputs(spark, source)
    assert_same_rows(i.school_years, source, loads.LOAD_SCHOOL_YEARS_SQL)
    assert_same_rows(i.course_years, source, loads.LOAD_COURSE_YEARS_SQL)
    assert_same_rows(i.places, source, loads.LOAD_PLACES_SQL)


def test_school_bands_match_sql(spark, mid_dir):
    assert_same_rows(jobs.school_quality_bands(spark, mid_dir), mid_dir, reports.SCHOOL_QUALITY_BANDS_SQL)
