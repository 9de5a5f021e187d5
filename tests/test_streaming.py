"""Streaming loads end equal to the batch loads, over several micro-batches
and across a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from panelstats.plans.inputs import Inputs
from panelstats.sources import csv_lines
from panelstats.streaming import loads as streams
from tests.conftest import rows_of_spark


def _split(spark, source_dir, table, order_col, parts, folder, first=0, last=None):
    """Write ``table`` into ``folder`` as ``parts`` files in ``order_col`` order."""
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(first, parts if last is None else last):
        chunk = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp", str(i)))
        (name,) = [f for f in os.listdir(os.path.join(folder, "_tmp", str(i))) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, "_tmp", str(i), name), os.path.join(folder, f"{table}_{i:03d}.parquet"))
        time.sleep(0.05)


def _same(a, b):
    assert sorted(rows_of_spark(a), key=str) == sorted(rows_of_spark(b), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_course_stream_equals_batch_across_restart(spark, request, which):
    source = request.getfixturevalue(which)
    folder, state = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-state-")
    inputs = Inputs(spark, source)
    _split(spark, source, "course_rows", "row_id", 5, folder, last=3)
    streams.stream_course_years(spark, folder, inputs.states, state, files_per_batch=1)
    _split(spark, source, "course_rows", "row_id", 5, folder, first=3)
    got = streams.stream_course_years(spark, folder, inputs.states, state, files_per_batch=1)
    _same(got, inputs.course_years)
    means = {r.state_code: (r.offerings, r.mean_score) for r in streams.state_course_means(spark, state).collect()}
    expected = (
        inputs.course_years.where(F.col("score").isNotNull())
        .groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("decimal(20,6)")).alias("m"))
        .collect()
    )
    assert means == {r.state_code: (r.n, round(float(r.m) + 1e-12, 3)) for r in expected}
    # A rerun over the same files changes nothing.
    _same(streams.stream_course_years(spark, folder, inputs.states, state), inputs.course_years)


def test_streams_of_part_files_in_reverse_order_equal_the_batch_load(spark, small_dir):
    """A table stored as a folder whose last rows arrive first keeps each key's first row."""
    inputs = Inputs(spark, small_dir)
    folder, state = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-state-")
    for table in ("course_rows", "school_rows"):
        parts = os.path.join(folder, f"{table}.parquet")
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        middle = rows.agg(F.avg("row_id")).first()[0]
        for chunk in (rows.where(F.col("row_id") > middle), rows.where(F.col("row_id") <= middle)):
            chunk.coalesce(1).write.mode("append").parquet(parts)
            time.sleep(1.1)
    courses = streams.stream_course_years(spark, folder, inputs.states, f"{state}/courses", files_per_batch=1)
    _same(courses, inputs.course_years)
    schools = streams.stream_school_years(spark, folder, inputs.raw.release_files, f"{state}/schools", files_per_batch=1)
    _same(schools, inputs.school_years.drop("progress_1", "progress_2", "progress_3", "progress_4"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_school_stream_holds_back_footers(spark, request, which):
    source = request.getfixturevalue(which)
    folder, state = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-state-")
    inputs = Inputs(spark, source)
    _split(spark, source, "school_rows", "row_id", 4, folder)
    got = streams.stream_school_years(spark, folder, inputs.raw.release_files, state, files_per_batch=1)
    _same(got, inputs.school_years.drop("progress_1", "progress_2", "progress_3", "progress_4"))


@pytest.mark.parametrize("backwards", [False, True])
def test_course_lines_stream_equals_batch_ingest(spark, odd_dir, backwards):
    """Also if the part with a file's header arrives last."""
    folder, state = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-state-")
    _split(spark, odd_dir, "course_lines", "line_id", 4, folder)
    if backwards:
        for age, name in enumerate(sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))):
            os.utime(os.path.join(folder, name), (time.time() - 60 * age,) * 2)
    got = streams.stream_course_lines(spark, folder, state, files_per_batch=1)
    batch = csv_lines.ingest(spark.read.parquet(f"{odd_dir}/course_lines.parquet")).drop("line_id")
    _same(got, batch)
    quarantined = spark.read.parquet(f"{state}/state/line_quarantine").count()
    counts = csv_lines.malformed_lines(spark.read.parquet(f"{odd_dir}/course_lines.parquet"))
    totals = counts.agg(F.sum("blank_lines"), F.sum("long_lines")).first()
    assert quarantined == totals[0] + totals[1]


def test_file_arrivals_processed_once(spark, small_dir):
    folder, state = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-state-")
    inputs = Inputs(spark, small_dir)
    _split(spark, small_dir, "release_files", "release_year", 2, folder, last=1)
    args = (inputs.raw.school_rows, inputs.raw.course_rows, inputs.raw.course_lines, state, 1)
    streams.stream_file_arrivals(spark, folder, *args)
    _split(spark, small_dir, "release_files", "release_year", 2, folder, first=1)
    got = streams.stream_file_arrivals(spark, folder, *args).collect()
    assert sorted(r.file_name for r in got) == sorted(r.file_name for r in inputs.raw.release_files.collect())
    school = [r for r in got if r.kind == "school_results"][0]
    assert school.lines == inputs.raw.school_rows.count() and school.data_lines == school.lines - 14


def test_a_batch_reads_only_the_folders_of_its_keys(spark, tmp_path):
    schema = streams.T.StructType().add("row_id", "long").add("school", "string").add("year", "integer")
    store = streams.FirstRows(streams.BatchTables(spark, str(tmp_path)), "first", schema, ["school", "year"])
    frame = lambda rows: spark.createDataFrame(rows, schema)
    schools = [f"s{i}" for i in range(200)] + [None]
    stored = frame([(i, school, year) for i, school in enumerate(schools) for year in (2017, 2019)])
    store.put(store.new(stored, 0), 0)
    batch = frame([(900, "s7", 2017), (901, "new", 2017), (902, None, 2019), (-1, "s9", 2019)])
    near = store.near(batch, 1)
    assert {"s7"} <= {r.school for r in near.where("year = 2017").collect()}
    assert near.count() < 100
    # Known keys stay out unless their row comes before the stored one.
    assert {r.school for r in store.new(batch, 1).collect()} == {"new", "s9"}
    store.put(store.new(batch, 1), 1)
    store.put(store.new(batch, 1), 1)
    assert store.read().count() == 404
    assert store.near(frame([]), 2).count() == 0


def test_the_first_batch_is_stored_without_matching_it_to_earlier_rows(spark, tmp_path, monkeypatch):
    """Later ones are matched; either way ``add`` returns what the batch stored, rows with a null key as well."""
    schema = streams.T.StructType().add("row_id", "long").add("school", "string").add("year", "integer")
    store = streams.FirstRows(streams.BatchTables(spark, str(tmp_path)), "first", schema, ["school", "year"])
    matched, match = [], streams.earlier_rows
    monkeypatch.setattr(streams, "earlier_rows", lambda *args: matched.append(1) or match(*args))
    stored = lambda rows, batch_id: sorted(rows_of_spark(store.add(spark.createDataFrame(rows, schema), batch_id).select("row_id", "school", "year")))
    assert stored([], 0) == []
    first = [(3, "a", 2017), (4, None, 2017), (5, "b", None)]
    assert stored(first, 1) == first and stored(first, 1) == first
    assert not matched
    assert stored([(1, "a", 2017), (6, None, 2017), (7, "b", None), (8, "c", 2019)], 2) == [(1, "a", 2017), (8, "c", 2019)]
    assert matched
    assert store.read().count() == 5


def test_only_stored_columns_of_course_rows_are_shuffled(spark, small_dir, tmp_path, monkeypatch):
    chosen, choose = [], streams.loads.course_winners
    monkeypatch.setattr(streams.loads, "course_winners", lambda rows: chosen.append(rows.columns) or choose(rows))
    streams.course_batch(streams.BatchTables(spark, str(tmp_path)), None)(spark.read.parquet(f"{small_dir}/course_rows.parquet"), 0)
    assert chosen == [streams.LEDGER_SCHEMA.fieldNames()]
