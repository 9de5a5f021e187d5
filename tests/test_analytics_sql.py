"""Each analysis agrees with its reference SQL on small, mid-size and odd tables."""

from __future__ import annotations

import pytest

from panelstats import jobs
from panelstats.plans import analytics
from tests.conftest import assert_same_rows

UNORDERED = [
    "state_ranking_by_year",
    "network_comparison",
    "school_year_coverage",
    "test_score_by_band",
    "network_state_pivot",
    "school_rank_in_municipality",
    "school_attribute_changes",
    "municipality_trend",
    "school_score_volatility",
    "institution_scorecard",
    "institution_categories",
    "course_area_trend",
    "grade_band_distribution",
    "score_component_gap",
    "participation_rate",
    "area_participation",
    "weighted_course_means",
    "state_year_course_means",
    "area_category_pivot",
    "top_courses_by_state",
    "institution_concentration",
    "delivery_mode_comparison",
    "municipality_coverage",
    "state_education_profile",
    "area_grade_shift",
]
ORDERED = ["municipality_ranking", "school_improvement_leaders", "course_state_ranking", "course_state_trend"]


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_analysis_matches_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    sql = getattr(analytics, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, source), source, sql, ordered=name in ORDERED)
