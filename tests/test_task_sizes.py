"""Steps that keep shuffles and tasks small on large tables."""

from pyspark.sql import functions as F

from panelstats.functions.parsing import parse_decimal_comma
from panelstats.plans import analytics, audits, loads, reports, warehouse
from panelstats.plans.inputs import Inputs
from panelstats.sources.tables import RAW_SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def school_rows(spark):
    rows = [
        (n, "a.csv", n, f"{n % 40:08}", f"School {n}", "Municipal", "SP", "Alfa", *["5,5"] * 16) for n in range(1, 61)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["school_rows"])


def test_years_of_a_school_share_a_task(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        kept = loads.school_winners(loads.school_candidates(loads.school_long(school_rows(spark))))
        tasks = kept.withColumn("task", F.spark_partition_id()).groupBy("school_code").agg(
            F.count("*").alias("years"), F.count_distinct("task").alias("tasks")
        )
        assert {(r["years"], r["tasks"]) for r in tasks.collect()} == {(4, 1)}
    finally:
        spark.conf.set(name, before)


def test_more_school_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(loads, "LINES_PER_TASK", 2)
    files = spark.createDataFrame([], RAW_SCHEMAS["release_files"])
    inputs = Inputs(spark, "").replacing(school_rows=school_rows(spark), release_files=files)
    assert inputs.school_winners.rdd.getNumPartitions() == 30
    assert inputs.school_winners.count() == 4 * 40


def test_school_bands_do_not_copy_rows_by_year(spark):
    years = spark.createDataFrame([], loads.SCHOOL_YEARS_SCHEMA)
    found = reports.school_quality_bands(years)._jdf.queryExecution().analyzed().toString()
    assert "count(distinct" not in found


def test_unchanged_schools_are_left_out_before_values_are_counted(spark):
    years = loads.school_years_from_winners(loads.school_candidates(loads.school_long(school_rows(spark))))
    found = plan(analytics.school_attribute_changes(years))
    assert found.index("Expand") < found.index("Window")


def test_school_quarantine_needs_no_join_of_line_years(spark):
    rows = school_rows(spark)
    files = spark.createDataFrame([("a.csv", "school_results", 2023, None, "ISO-8859-1", ",", 14)], RAW_SCHEMAS["release_files"])
    lines = loads.school_lines(rows, files)
    found = audits.school_drop_reasons(rows, files, loads.school_long(lines))
    joins = [line for line in plan(found).splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "row_id" in line]
    counts = {r["reason"]: r["rows"] for r in audits.count_reasons(found).collect()}
    assert counts == {"footer": 14, "duplicate_key": 4 * 6}


def test_course_quarantine_joins_without_the_required_columns(spark):
    rows = spark.createDataFrame([(1, "a.csv", 1, *["1"] * 17)], RAW_SCHEMAS["course_rows"])
    found = plan(audits.course_quarantine(rows, rows.select("row_id", F.col("course_municipality").alias("municipality"))).select("row_id", "reason"))
    assert "fg_raw" not in found[: found.index("Join ")]


def test_merges_read_only_the_folders_of_their_years(spark, tmp_path):
    rows = [(2021, 1), (2022, 2), (None, 3)]
    spark.createDataFrame(rows, "year int, n int").write.partitionBy("year").parquet(str(tmp_path / "t"))
    found = warehouse.of_years(spark.read.parquet(str(tmp_path / "t")), [2021, None])
    assert {r["n"] for r in found.collect()} == {1, 3}
    scan = found._jdf.queryExecution().sparkPlan().toString()
    assert "year" in scan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_a_number_is_parsed_once(spark):
    numbers = spark.createDataFrame([("5,4",), ("-1e999",), ("1e999",), ("-",), (None,)], "x string")
    parsed = numbers.select(parse_decimal_comma("x").alias("x"))
    assert [r["x"] for r in parsed.collect()] == [5.4, None, None, None, None]
    assert plan(numbers.repartition(2).select(parse_decimal_comma("x").alias("x"))).count("regexp_extract") == 1
