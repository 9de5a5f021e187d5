"""Audits and quarantine reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from panelstats import jobs
from panelstats.plans import audits, warehouse
from tests.conftest import assert_same_rows

NAMES = [
    "strip_footer",
    "school_years_long",
    "school_duplicate_losers",
    "school_drop_reasons",
    "course_drop_reasons",
    "backfilled_school_years",
    "multi_campus_offerings",
    "truncated_area_collisions",
    "late_course_rows",
    "exact_repeat_lines",
    "typed_course_staging",
    "metric_parse_audit",
    "unknown_state_codes",
    "state_code_variants",
    "keys_lost_to_missing_place",
    "integrity_checks",
    "course_offerings_by_campus",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_audit_matches_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    sql = getattr(audits, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, source), source, sql)


def test_integrity_checks_store_only_keys_and_places(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(warehouse, "durable", lambda df: stored.append(set(df.columns)) or df)
    jobs.integrity_checks(spark, small_dir)
    place = {"state_code", "municipality"}
    assert stored == [{"school_code", "year"} | place, {"institution_id", "course_name", "year"} | place]


def test_integrity_checks_count_every_row_that_breaks_a_rule(spark):
    """Repeated keys, null parts and rows of one missing place count each; a place with a null part is no reference."""
    places = spark.createDataFrame([("SP", "Santos"), ("SP", "Santos"), ("RJ", "Niteroi"), (None, "Natal")], "state_code string, municipality string")
    schools = spark.createDataFrame(
        [("1", 2017, "SP", "Santos"), ("1", 2017, "SP", "Lost"), ("2", 2017, "SP", "Lost"), (None, 2017, "SP", "Lost"), ("3", 2017, None, "Natal"), ("4", 2017, "XX", None)],
        "school_id string, year int, state_code string, municipality string",
    )
    courses = spark.createDataFrame([], "institution_id string, course_name string, year int, state_code string, municipality string")
    found = {(r.table_name, r.check): r.violations for r in audits.integrity_checks(places, schools, courses).collect()}
    assert found == {
        ("places", "primary_key"): 3,
        ("places", "foreign_key"): 0,
        ("school_years", "primary_key"): 3,
        ("school_years", "foreign_key"): 3,
        ("course_years", "primary_key"): 0,
        ("course_years", "foreign_key"): 0,
    }
