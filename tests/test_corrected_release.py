"""Corrected deliveries against a load over the rows that count after them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelstats import jobs
from panelstats.plans import warehouse
from panelstats.plans.inputs import Inputs
from panelstats.sources.store import Store
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_corrections_match_sql_and_repeat(spark, request, which, tmp_path):
    source = request.getfixturevalue(which)
    merged = jobs.merge_corrected_release(spark, source, str(tmp_path))
    assert_same_rows(merged, source, warehouse.MERGE_CORRECTED_RELEASE_SQL)
    again = warehouse.merge_corrected_release(spark, Inputs(spark, source), str(tmp_path))
    assert_same_rows(again, source, warehouse.MERGE_CORRECTED_RELEASE_SQL)


def test_corrections_without_key_parts_fail(spark, small_dir, tmp_path):
    """A graded line without its institution's code stops the merge, and the stored rows stay."""
    before = rows_of_spark(jobs.load_course_years(spark, small_dir, str(tmp_path)))
    inputs = Inputs(spark, small_dir)
    # Made-up correction for the test: the codes are removed.
    broken = inputs.raw.course_corrections.withColumn("institution_code", F.lit(None).cast("string"))
    with pytest.raises(warehouse.LoadError):
        warehouse.merge_corrected_release(spark, inputs.replacing(course_corrections=broken), str(tmp_path))
    after = rows_of_spark(warehouse.read_table(Store(spark, str(tmp_path)), "course_years"))
    assert sorted(after, key=str) == sorted(before, key=str)


def test_year_withdrawn_as_a_whole(spark, small_dir, tmp_path):
    """A correction without graded rows removes its file's offerings."""
    jobs.load_course_years(spark, small_dir, str(tmp_path))
    inputs = Inputs(spark, small_dir)
    rows = inputs.raw.course_rows
    name = rows.agg(F.min("source_file")).first()[0]
    # Made-up correction for the test: every line of the file has lost its grade.
    emptied = rows.where(F.col("source_file") == name).withColumn("enade_band", F.lit("SC"))
    merged = warehouse.merge_corrected_release(spark, inputs.replacing(course_corrections=emptied), str(tmp_path))
    others = inputs.replacing(course_rows=rows.where(F.col("source_file") != name)).course_years
    assert sorted(rows_of_spark(merged), key=str) == sorted(rows_of_spark(others), key=str)
