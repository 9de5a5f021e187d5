"""Load plans: raw release tables to the three stored tables.

* ``school_years`` – one row per school and assessment year
* ``course_years`` – one row per institution, assessed area and exam year
* ``places``       – the (state code, municipality) dimension both share

Each plan is lazy. The staged frames (``*_long``, ``*_candidates``,
``*_winners``) are exposed because audits and quarantine reports need the
rows the load removes, step by step.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.parsing import (
    MISSING_TOKENS,
    is_missing,
    parse_decimal_comma,
    parse_integer,
    truncate_text,
)
from panelstats.operators.joins import unknown_codes, with_state_name
from panelstats.operators.shape import (
    distinct_keys,
    drop_sentinel,
    keep_first,
    strip_footer,
    unpivot_periods,
)
from panelstats.sources.tables import SCHOOL_YEARS

# ---------------------------------------------------------------- schemas

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType(), False),
        T.StructField("state_name", T.StringType()),
        T.StructField("municipality", T.StringType(), False),
    ]
)

SCHOOL_YEARS_SCHEMA = T.StructType(
    [
        T.StructField("school_name", T.StringType()),
        T.StructField("school_id", T.StringType(), False),
        T.StructField("network", T.StringType()),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("progress_1", T.DoubleType()),
        T.StructField("progress_2", T.DoubleType()),
        T.StructField("progress_3", T.DoubleType()),
        T.StructField("progress_4", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("math_score", T.DoubleType()),
        T.StructField("language_score", T.DoubleType()),
        T.StructField("standard_score", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("municipality", T.StringType()),
    ]
)

COURSE_YEARS_SCHEMA = T.StructType(
    [
        T.StructField("institution_name", T.StringType()),
        T.StructField("institution_abbr", T.StringType()),
        T.StructField("institution_id", T.StringType(), False),
        T.StructField("course_name", T.StringType(), False),
        T.StructField("enrolled", T.IntegerType()),
        T.StructField("participants", T.IntegerType()),
        T.StructField("subject_raw", T.DoubleType()),
        T.StructField("subject_std", T.DoubleType()),
        T.StructField("general_raw", T.DoubleType()),
        T.StructField("general_std", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("state_code", T.StringType()),
        T.StructField("municipality", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "places": PLACES_SCHEMA,
    "school_years": SCHOOL_YEARS_SCHEMA,
    "course_years": COURSE_YEARS_SCHEMA,
}
TABLE_KEYS = {
    "places": ("state_code", "municipality"),
    "school_years": ("school_id", "year"),
    "course_years": ("institution_id", "course_name", "year"),
}
PLACE_KEYS = ("state_code", "municipality")

COURSE_NAME_LENGTH = 200
SCHOOL_KEY = ("school_code", "year")
COURSE_KEY = ("institution_id", "course_name", "year")
#: School file lines whose first rows are chosen in one task.
LINES_PER_TASK = 50_000
# Course columns that must hold a value for a row to be graded.
COURSE_REQUIRED = (
    "state_code",
    "fg_raw",
    "fg_std",
    "ce_raw",
    "ce_std",
    "enade_continuous",
    "enade_band",
    "institution_abbr",
)
NO_GRADE = "SC"


def project(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types (missing ones as NULL)."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


# ---------------------------------------------------------------- schools


def school_lines(school_rows: DataFrame, release_files: DataFrame) -> DataFrame:
    """School file lines without each file's footer."""
    return strip_footer(school_rows, release_files)


def school_long(lines: DataFrame, years=SCHOOL_YEARS) -> DataFrame:
    """One row per line and year with the four parsed metrics; nothing dropped."""
    measures = {
        "score": lambda y: parse_decimal_comma(F.col(f"score_{y}")),
        "math_score": lambda y: parse_decimal_comma(F.col(f"math_{y}")),
        "language_score": lambda y: parse_decimal_comma(F.col(f"language_{y}")),
        "standard_score": lambda y: parse_decimal_comma(F.col(f"standard_{y}")),
    }
    ids = [
        "row_id",
        "source_file",
        "line_no",
        "school_code",
        "school_name",
        "network",
        "state_code",
        "municipality",
    ]
    return unpivot_periods(lines, ids, years, measures)


METRIC_COLUMNS = ("score", "math_score", "language_score", "standard_score")


def school_has_metric() -> F.Column:
    out = None
    for m in METRIC_COLUMNS:
        c = F.col(m).isNotNull()
        out = c if out is None else out | c
    return out


def school_candidates(long: DataFrame) -> DataFrame:
    """Line-years with at least one metric and a school code."""
    return long.where(school_has_metric() & ~is_missing("school_code"))


def school_winners(candidates: DataFrame, key=SCHOOL_KEY, lines: int = 0) -> DataFrame:
    """First line-year per (school code, year) in file order.

    All years of a school come to one task, so that reports which group by school need
    neither another shuffle nor room for every school-year. Given the number of file
    ``lines`` that the candidates come from, there are more tasks for more lines, so that
    the memory of a task stays the same.
    """
    tasks = []
    if lines > LINES_PER_TASK:
        tasks = [max(ceil(lines / LINES_PER_TASK), candidates.sparkSession.sparkContext.defaultParallelism)]
    return keep_first(candidates.repartition(*tasks, "school_code"), key, ["row_id"])


def school_years_from_winners(winners: DataFrame) -> DataFrame:
    return project(
        winners.where(F.col("municipality").isNotNull()).withColumnRenamed("school_code", "school_id"),
        SCHOOL_YEARS_SCHEMA,
    )


def school_winners_from_raw(school_rows: DataFrame, release_files: DataFrame) -> DataFrame:
    return school_winners(school_candidates(school_long(school_lines(school_rows, release_files))))


def school_years(school_rows: DataFrame, release_files: DataFrame) -> DataFrame:
    """The stored school-year rows, as a lazy plan."""
    return school_years_from_winners(school_winners_from_raw(school_rows, release_files))


# ---------------------------------------------------------------- courses


def course_graded(course_rows: DataFrame) -> DataFrame:
    """Rows with a grade and every required value present."""
    present = None
    for c in COURSE_REQUIRED:
        cond = ~is_missing(c)
        present = cond if present is None else present & cond
    return drop_sentinel(course_rows, "enade_band", NO_GRADE).where(present)


def course_typed(rows: DataFrame, keep=("row_id", "source_file", "line_no", "delivery_mode")) -> DataFrame:
    """Parse course text into the stored types, keeping ordinals alongside."""
    extra = [c for c in keep if c in rows.columns]
    return rows.select(
        *extra,
        F.col("institution_name"),
        F.col("institution_abbr"),
        F.col("institution_code").alias("institution_id"),
        truncate_text("assessment_area", COURSE_NAME_LENGTH).alias("course_name"),
        parse_integer("enrolled_count").alias("enrolled"),
        parse_integer("participant_count").alias("participants"),
        parse_decimal_comma("ce_raw").alias("subject_raw"),
        parse_decimal_comma("ce_std").alias("subject_std"),
        parse_decimal_comma("fg_raw").alias("general_raw"),
        parse_decimal_comma("fg_std").alias("general_std"),
        parse_decimal_comma("enade_continuous").alias("score"),
        parse_integer("enade_band").alias("grade"),
        parse_integer("year").alias("year"),
        F.col("state_code"),
        F.col("course_municipality").alias("municipality"),
    )


def course_winners(typed: DataFrame, order=("row_id",)) -> DataFrame:
    """First graded row per (institution, course name, year)."""
    return keep_first(typed, COURSE_KEY, list(order))


def course_years_from_winners(winners: DataFrame) -> DataFrame:
    return project(winners.where(F.col("municipality").isNotNull()), COURSE_YEARS_SCHEMA)


def course_winners_from_raw(course_rows: DataFrame) -> DataFrame:
    return course_winners(course_typed(course_graded(course_rows)))


def course_winners_from_lines(aligned: DataFrame, release_files: DataFrame) -> DataFrame:
    """First graded row per offering, straight from aligned raw CSV lines.

    Lines are ordered by their file's release year, then file name, then
    line number; that order decides which row of a key is kept.
    """
    years = release_files.select("file_name", F.col("release_year").alias("_release_year"))
    rows = aligned.join(years, "file_name", "left")
    typed = course_typed(course_graded(rows), keep=("_release_year", "file_name", "line_no", "delivery_mode"))
    return course_winners(typed, order=("_release_year", "file_name", "line_no"))


def course_years_from_lines(aligned: DataFrame, release_files: DataFrame) -> DataFrame:
    """Course offerings loaded straight from aligned raw CSV lines."""
    return course_years_from_winners(course_winners_from_lines(aligned, release_files))


def course_years(course_rows: DataFrame) -> DataFrame:
    """The stored course offerings, as a lazy plan."""
    return course_years_from_winners(course_winners_from_raw(course_rows))


def corrected_course_rows(course_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """``course_rows`` with each file that was delivered again replaced by its correction.

    ``row_id`` becomes a pair that orders all rows: corrected lines stand where the
    replaced file began, and those of new files come last.
    """
    files = corrections.select("source_file").distinct()
    stay = course_rows.join(files, "source_file", "left_anti")
    began = course_rows.groupBy("source_file").agg(F.min("row_id").alias("_place"))
    place = F.coalesce("_place", F.lit(2**63 - 1))
    # One row per file: Spark copies it to the lines where it is small.
    placed = corrections.join(began.join(files, "source_file"), "source_file", "left").withColumn("_place", place)
    rows = stay.withColumn("_place", F.col("row_id")).unionByName(placed)
    return rows.withColumn("row_id", F.struct("_place", "row_id")).drop("_place")


def course_offerings_by_campus(course_rows: DataFrame) -> DataFrame:
    """Offerings keeping every campus: keep-first per key, state and town."""
    typed = course_typed(course_graded(course_rows)).where(F.col("municipality").isNotNull())
    first = keep_first(typed, COURSE_KEY + PLACE_KEYS, ["row_id"])
    return project(first, COURSE_YEARS_SCHEMA)


# ---------------------------------------------------------------- places


def place_pairs(school_win: DataFrame, course_win: DataFrame) -> DataFrame:
    """Distinct (state code, municipality) pairs of both facts after keep-first."""
    return distinct_keys(school_win, PLACE_KEYS).unionByName(distinct_keys(course_win, PLACE_KEYS)).distinct()


def places_from_pairs(pairs: DataFrame, states: DataFrame) -> DataFrame:
    named = with_state_name(pairs.where(F.col("municipality").isNotNull()), states)
    return project(named, PLACES_SCHEMA)


def places(school_win: DataFrame, course_win: DataFrame, states: DataFrame) -> DataFrame:
    """The place dimension: one row per pair with a municipality."""
    return places_from_pairs(place_pairs(school_win, course_win), states)


def bad_state_codes(winners: DataFrame, states: DataFrame) -> DataFrame:
    """Kept rows whose state code is NULL or unknown (the load must fail)."""
    return unknown_codes(winners.select("state_code"), states)


# ------------------------------------------------------- reference SQL (DuckDB)
#
# The same loads written as plain SQL over the raw tables registered as views
# under their names. Tests run it in DuckDB and compare with the Spark plans.


def sql_missing(x: str) -> str:
    """SQL: the raw text is NULL or a missing token."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"({x} IS NULL OR {x} IN ({tokens}))"


def _sql_number_text(x: str, comma: bool) -> str:
    text = f"replace({x}, ',', '.')" if comma else x
    trimmed = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN NOT {sql_missing(x)} AND regexp_full_match({trimmed}, "
        f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {trimmed} END"
    )


def sql_num(x: str) -> str:
    """SQL: decimal-comma number or NULL."""
    return f"TRY_CAST({_sql_number_text(x, True)} AS DOUBLE)"


def sql_int(x: str) -> str:
    """SQL: integer count, halves to even, or NULL."""
    return f"TRY_CAST(round_even(TRY_CAST({_sql_number_text(x, False)} AS DOUBLE), 0) AS INTEGER)"


def _sql_canon(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def _school_long_sql() -> str:
    parts = []
    for y in SCHOOL_YEARS:
        parts.append(
            f"SELECT row_id, source_file, line_no, school_code, school_name, network, state_code, "
            f"municipality, {y} AS year, {sql_num(f'score_{y}')} AS score, "
            f"{sql_num(f'math_{y}')} AS math_score, {sql_num(f'language_{y}')} AS language_score, "
            f"{sql_num(f'standard_{y}')} AS standard_score FROM school_lines"
        )
    return "\nUNION ALL\n".join(parts)


def _course_filter_sql() -> str:
    conds = ["enade_band IS DISTINCT FROM 'SC'"] + [f"NOT {sql_missing(c)}" for c in COURSE_REQUIRED]
    return " AND ".join(conds)


LOADS_SQL = f"""
WITH
school_footer AS (
    SELECT row_id FROM (
        SELECT s.row_id, s.line_no,
               max(s.line_no) OVER (PARTITION BY s.source_file) - COALESCE(r.footer_rows, 0) AS cut
        FROM school_rows s LEFT JOIN release_files r ON r.file_name = s.source_file
    ) WHERE line_no > cut
),
school_lines AS (
    SELECT * FROM school_rows WHERE row_id NOT IN (SELECT row_id FROM school_footer)
),
school_long AS (
{_school_long_sql()}
),
school_cand AS (
    SELECT * FROM school_long
    WHERE (score IS NOT NULL OR math_score IS NOT NULL OR language_score IS NOT NULL
           OR standard_score IS NOT NULL)
      AND NOT {sql_missing('school_code')}
),
school_win AS (
    SELECT * FROM school_cand
    QUALIFY row_number() OVER (PARTITION BY school_code, year ORDER BY row_id) = 1
),
school_years AS (
    SELECT school_name, school_code AS school_id, network, CAST(year AS INTEGER) AS year,
           CAST(NULL AS DOUBLE) AS progress_1, CAST(NULL AS DOUBLE) AS progress_2,
           CAST(NULL AS DOUBLE) AS progress_3, CAST(NULL AS DOUBLE) AS progress_4,
           score, math_score, language_score, standard_score, state_code, municipality
    FROM school_win WHERE municipality IS NOT NULL
),
course_typed AS (
    SELECT row_id, source_file, line_no, delivery_mode, institution_name, institution_abbr,
           institution_code AS institution_id, substr(assessment_area, 1, {COURSE_NAME_LENGTH}) AS course_name,
           {sql_int('enrolled_count')} AS enrolled, {sql_int('participant_count')} AS participants,
           {sql_num('ce_raw')} AS subject_raw, {sql_num('ce_std')} AS subject_std,
           {sql_num('fg_raw')} AS general_raw, {sql_num('fg_std')} AS general_std,
           {sql_num('enade_continuous')} AS score, {sql_int('enade_band')} AS grade,
           {sql_int('year')} AS year, state_code, course_municipality AS municipality
    FROM course_rows WHERE {_course_filter_sql()}
),
course_win AS (
    SELECT * FROM course_typed
    QUALIFY row_number() OVER (PARTITION BY institution_id, course_name, year ORDER BY row_id) = 1
),
course_years AS (
    SELECT institution_name, institution_abbr, institution_id, course_name, enrolled, participants,
           subject_raw, subject_std, general_raw, general_std, score, grade, year, state_code, municipality
    FROM course_win WHERE municipality IS NOT NULL
),
places AS (
    SELECT p.state_code, sc.state_name, p.municipality
    FROM (SELECT state_code, municipality FROM school_win
          UNION SELECT state_code, municipality FROM course_win) p
    LEFT JOIN state_codes sc ON sc.state_code = {_sql_canon('p.state_code')}
    WHERE p.municipality IS NOT NULL
)
"""

LOAD_SCHOOL_YEARS_SQL = LOADS_SQL + "SELECT * FROM school_years"
LOAD_COURSE_YEARS_SQL = LOADS_SQL + "SELECT * FROM course_years"
LOAD_PLACES_SQL = LOADS_SQL + "SELECT * FROM places"
