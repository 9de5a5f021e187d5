"""Stored tables switch all at once, whatever stops the job that writes them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelstats import jobs
from panelstats.plans import loads, warehouse
from panelstats.plans.inputs import Inputs
from panelstats.sources.store import MissingTable, Store
from tests.conftest import assert_same_rows, rows_of_spark

SQL = {"places": loads.LOAD_PLACES_SQL, "school_years": loads.LOAD_SCHOOL_YEARS_SQL, "course_years": loads.LOAD_COURSE_YEARS_SQL}


class Stopped(Exception):
    """Raised by the test to stop a job."""


def contents(spark, location) -> dict[str, list]:
    store = Store(spark, location)
    return {name: sorted(rows_of_spark(warehouse.read_table(store, name)), key=str) for name in warehouse.TABLE_ORDER}


def test_stopped_rebuild_leaves_the_old_tables(spark, small_dir, mid_dir, tmp_path):
    location = str(tmp_path)
    first = jobs.rebuild_warehouse(spark, small_dir, location).collect()
    before = contents(spark, location)
    assert {row.table_name: row.rows for row in first} == {name: len(rows) for name, rows in before.items()}
    for last in ("school_years", "course_years", "places", "checked"):

        def stop(step: str, last: str = last) -> None:
            if step == last:
                raise Stopped

        with pytest.raises(Stopped):
            warehouse.rebuild_warehouse(spark, Inputs(spark, mid_dir), location, stop)
        assert contents(spark, location) == before
    assert len(Store(spark, location).unused_versions("school_years")) == 4

    jobs.restart_rebuild(spark, mid_dir, location)
    store = Store(spark, location)
    for name, sql in SQL.items():
        assert_same_rows(warehouse.read_table(store, name), mid_dir, sql)
    assert store.built_from(warehouse.TABLE_ORDER, mid_dir) and not store.built_from(warehouse.TABLE_ORDER, small_dir)


def test_broken_rules_leave_the_old_tables(spark, small_dir, tmp_path):
    location = str(tmp_path)
    jobs.rebuild_warehouse(spark, small_dir, location)
    before, inputs = contents(spark, location), Inputs(spark, small_dir)
    schools, courses = inputs.raw.school_rows, inputs.raw.course_rows
    # Made-up rows for the test: no schools, an unknown state and offerings without an institution.
    broken = {
        "no usable rows": {"school_rows": schools.limit(0)},
        "unknown or missing state codes": {"school_rows": schools.withColumn("state_code", F.lit("QQ"))},
        "keys with a NULL part": {"course_rows": courses.withColumn("institution_code", F.lit(None).cast("string"))},
    }
    for message, frames in broken.items():
        with pytest.raises(warehouse.LoadError, match=message):
            warehouse.rebuild_warehouse(spark, inputs.replacing(**frames), location)
        assert contents(spark, location) == before


def test_single_years_are_replaced(spark, tmp_path):
    """Also the rows without a year, and a year that loses all its rows."""
    schema = "name string, year int"
    store = Store(spark, str(tmp_path))
    store.write("course_years", spark.createDataFrame([("a", 2021), ("b", 2022), ("c", None)], schema))
    old = store.read("course_years")
    for rows, years, expected in (
        ([("d", 2022), ("e", None)], [2022, None], [("a", 2021), ("d", 2022), ("e", None)]),
        ([("f", 2022)], [2022, 2021], [("e", None), ("f", 2022)]),
    ):
        change = store.change()
        change.replace_years("course_years", spark.createDataFrame(rows, schema), years)
        changed = change.read("course_years").select("name", "year")
        change.commit()
        for found in (changed, store.read("course_years").select("name", "year")):
            assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    # A reader that started before the changes still sees what was stored then.
    assert {row.name for row in old.select("name").collect()} == {"a", "b", "c"}
    with pytest.raises(MissingTable):
        store.read("places")


def test_reset_and_refresh(spark, small_dir, tmp_path):
    location = str(tmp_path)
    found = {row.name: row.rows for row in jobs.refresh_all(spark, small_dir, location).collect()}
    assert found["state_ranking"] == 10 and found["school_years"] > 0
    assert {row.rows for row in jobs.reset_tables(spark, small_dir, location).collect()} == {0}
    assert contents(spark, location) == {name: [] for name in warehouse.TABLE_ORDER}
