"""Audits of the raw release tables and of what the loads keep or drop.

Data teams use these to see why a row is missing from a stored table: the
quarantine reports attach the first rule that removed each row, and the
other audits count dirt (missing tokens, junk numbers, code spellings,
repeated lines, late rows) in the raw files. Matches between raw course rows
and the load's keep-first winners go through equi-joins on the unique
``row_id``, so no key group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.functions.parsing import (
    canonical_code,
    is_missing,
    parse_decimal_comma,
    parse_integer,
    truncate_text,
)
from panelstats.operators.checks import foreign_key_violations, primary_key_violations
from panelstats.operators.joins import checked_dictionary
from panelstats.operators.shape import mark_repeats
from panelstats.operators.shape import strip_footer as remove_footer
from panelstats.plans import loads
from panelstats.plans.loads import LOADS_SQL, sql_int, sql_missing, sql_num
from panelstats.sources.tables import SCHOOL_METRICS, SCHOOL_YEARS


def _count() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------------ schools


def strip_footer(school_lines: DataFrame) -> DataFrame:
    """Data lines of each school file, footer removed."""
    return school_lines.select("row_id", "source_file", "line_no")


def school_years_long(school_long: DataFrame) -> DataFrame:
    """Every data line and year with its four parsed metrics."""
    return school_long.select(
        "row_id", "school_code", "year", "score", "math_score", "language_score", "standard_score"
    )


def school_duplicate_losers(candidates: DataFrame) -> DataFrame:
    """Line-years discarded by keep-first, with the line that won over each.

    The winner per key is found with a grouped minimum over
    ``(row_id, score)`` structs, which is reduced within each partition before
    the shuffle, then joined back to the candidates.
    """
    keys = ["school_code", "year"]
    winners = candidates.groupBy(*keys).agg(F.min(F.struct("row_id", "score")).alias("_w"))
    return (
        candidates.join(winners, keys)
        .where(F.col("row_id") != F.col("_w.row_id"))
        .select(
            "school_code",
            "year",
            "row_id",
            F.col("_w.row_id").alias("kept_row_id"),
            "score",
            F.col("_w.score").alias("kept_score"),
        )
    )


def school_drop_reasons(school_rows: DataFrame, release_files: DataFrame, school_long: DataFrame) -> DataFrame:
    """Every school line-year that is not stored, with the first reason."""
    footer = remove_footer(school_rows, release_files, only_footer=True).select(
        "source_file", "row_id", F.lit(None).cast("int").alias("year"), F.lit("footer").alias("reason")
    )
    # Only what the reasons need goes through the shuffle.
    known = school_long.select(
        "source_file",
        "row_id",
        "year",
        "school_code",
        F.when(~loads.school_has_metric(), "no_metrics").when(is_missing("school_code"), "no_code").alias("_unfit"),
        F.when(F.col("municipality").isNull(), "no_municipality").alias("_no_place"),
    )
    marked = mark_repeats(known, loads.SCHOOL_KEY, ["row_id"], F.col("_unfit").isNull(), "_repeats")
    reason = F.coalesce("_unfit", F.when(F.col("_repeats"), "duplicate_key"), "_no_place")
    tagged = marked.select("source_file", "row_id", "year", reason.alias("reason"))
    return footer.unionByName(tagged.where(F.col("reason").isNotNull()))


def count_reasons(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("source_file", "reason").agg(_count().alias("rows"))


def backfilled_school_years(school_lines: DataFrame, school_winners: DataFrame) -> DataFrame:
    """Stored school-years whose values came from a later repeated line."""
    first = school_lines.groupBy("school_code").agg(F.min("row_id").alias("_first"))
    stored = school_winners.where(F.col("municipality").isNotNull())
    return (
        stored.join(first, "school_code", "left")
        .groupBy("year")
        .agg(
            _count().alias("rows"),
            F.count(F.when(~F.col("row_id").eqNullSafe(F.col("_first")), 1)).alias("from_later_line"),
        )
    )


# ------------------------------------------------------------------ courses


def course_quarantine(course_rows: DataFrame, course_winners: DataFrame) -> DataFrame:
    """Every course row the load does not store, with the first reason."""
    required_missing = None
    for c in loads.COURSE_REQUIRED:
        m = is_missing(c)
        required_missing = m if required_missing is None else required_missing | m
    win = course_winners.select("row_id", F.col("municipality").isNull().alias("_no_place"))
    no_grade = F.col("enade_band").eqNullSafe(F.lit(loads.NO_GRADE))
    # Told before the join, so that the columns it depends on need not go through the shuffle.
    unfit = F.when(no_grade, "no_grade").when(required_missing, "missing_required")
    not_stored = F.when(F.col("_no_place").isNull(), "duplicate_key").when(F.col("_no_place"), "no_municipality")
    tagged = course_rows.withColumn("_unfit", unfit).join(win, "row_id", "left")
    tagged = tagged.withColumn("reason", F.coalesce("_unfit", not_stored))
    return tagged.where(F.col("reason").isNotNull()).drop("_unfit", "_no_place")


def multi_campus_offerings(course_graded: DataFrame) -> DataFrame:
    """Course keys offered in several towns in one year."""
    name = truncate_text("assessment_area", loads.COURSE_NAME_LENGTH)
    return (
        course_graded.groupBy("institution_code", name.alias("course_name"), "year")
        .agg(
            _count().alias("rows"),
            F.count_distinct("course_municipality").alias("municipalities"),
            F.count_distinct("state_code").alias("states"),
            F.min("row_id").alias("kept_row_id"),
        )
        .where(F.col("rows") > 1)
    )


def truncated_area_collisions(course_rows: DataFrame) -> DataFrame:
    """Area names that become equal after the 200-character cut."""
    name = truncate_text("assessment_area", loads.COURSE_NAME_LENGTH)
    return (
        course_rows.where(F.col("assessment_area").isNotNull())
        .groupBy(name.alias("course_name"))
        .agg(F.count_distinct("assessment_area").alias("variants"), _count().alias("rows"))
        .where(F.col("variants") > 1)
    )


def late_course_rows(course_rows: DataFrame, release_files: DataFrame, course_winners: DataFrame) -> DataFrame:
    """Course rows whose exam year differs from their file's release year."""
    files = release_files.select(F.col("file_name").alias("source_file"), "release_year")
    late = course_rows.join(files, "source_file").where(
        F.col("year").isNull() | (F.col("year") != F.col("release_year").cast("string"))
    )
    stored = course_winners.where(F.col("municipality").isNotNull()).select(
        "row_id", F.lit(1).alias("_stored")
    )
    return (
        late.join(stored, "row_id", "left")
        .groupBy("source_file", "year")
        .agg(_count().alias("rows"), F.count("_stored").alias("stored"))
    )


CONTENT_COLUMNS = (
    "year",
    "institution_code",
    "institution_name",
    "institution_abbr",
    "course_code",
    "assessment_area",
    "course_municipality",
    "state_code",
    "enrolled_count",
    "participant_count",
    "fg_raw",
    "fg_std",
    "ce_raw",
    "ce_std",
    "enade_continuous",
    "enade_band",
    "delivery_mode",
)


def exact_repeat_lines(course_rows: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line of the same file, per file.

    Two aggregations: first per distinct content (reduced map-side, so a
    line repeated a million times costs one row per partition), then per
    file.
    """
    per_content = course_rows.groupBy("source_file", *CONTENT_COLUMNS).agg(_count().alias("_n"))
    return (
        per_content.groupBy("source_file")
        .agg(F.sum("_n").alias("lines"), _count().alias("distinct_lines"))
        .withColumn("repeats", F.col("lines") - F.col("distinct_lines"))
    )


def typed_course_staging(course_rows: DataFrame) -> DataFrame:
    """Every raw course row parsed to stored types; nothing dropped."""
    typed = loads.course_typed(course_rows)
    return typed.select(
        "row_id",
        "source_file",
        "year",
        "institution_id",
        "course_name",
        "enrolled",
        "participants",
        "general_raw",
        "general_std",
        "subject_raw",
        "subject_std",
        "score",
        "grade",
        "delivery_mode",
    )


# ------------------------------------------------------------------ both


SCHOOL_METRIC_COLUMNS = tuple(f"{m}_{y}" for y in SCHOOL_YEARS for m in SCHOOL_METRICS)
COURSE_DECIMAL_COLUMNS = ("fg_raw", "fg_std", "ce_raw", "ce_std", "enade_continuous")
COURSE_INTEGER_COLUMNS = ("enrolled_count", "participant_count", "enade_band")
PARSE_OUTCOMES = ("null_values", "missing_tokens", "parsed", "unparsable")


def _outcome_counts(df: DataFrame, table: str, columns: dict) -> DataFrame:
    """One aggregation pass, then the tiny result is unpivoted."""
    aggs = []
    for name, parser in columns.items():
        c = F.col(name)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}__null_values"),
            F.count(F.when(c.isNotNull() & is_missing(c), 1)).alias(f"{name}__missing_tokens"),
            F.count(F.when(parser(c).isNotNull(), 1)).alias(f"{name}__parsed"),
            F.count(F.when(~is_missing(c) & parser(c).isNull(), 1)).alias(f"{name}__unparsable"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(f"{name}__{o}").alias(o) for o in PARSE_OUTCOMES])
        for name in columns
    ]
    return wide.select(F.lit(table).alias("table_name"), F.inline(F.array(*rows)))


def metric_parse_audit(school_lines: DataFrame, course_rows: DataFrame) -> DataFrame:
    """Per numeric text column: NULLs, missing tokens, parsed numbers, junk."""
    school = _outcome_counts(school_lines, "school_rows", {c: parse_decimal_comma for c in SCHOOL_METRIC_COLUMNS})
    course_cols = {c: parse_integer for c in ("enrolled_count", "participant_count")}
    course_cols.update({c: parse_decimal_comma for c in COURSE_DECIMAL_COLUMNS})
    course_cols["enade_band"] = parse_integer
    course = _outcome_counts(course_rows, "course_rows", course_cols)
    return school.unionByName(course)


def unknown_state_codes(
    school_lines: DataFrame,
    course_rows: DataFrame,
    school_winners: DataFrame,
    course_winners: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Raw state codes that resolve to no state, and how many rows survive."""
    codes = checked_dictionary(states.select(F.col("state_code").alias("_canon")))

    def side(rows: DataFrame, winners: DataFrame, table: str) -> DataFrame:
        unknown = rows.select("row_id", "state_code").join(
            codes, canonical_code("state_code") == F.col("_canon"), "left_anti"
        )
        kept = (
            winners.join(codes, canonical_code("state_code") == F.col("_canon"), "left_anti")
            .select("row_id")
            .distinct()
            .withColumn("_kept", F.lit(1))
        )
        return (
            unknown.join(kept, "row_id", "left")
            .groupBy("state_code")
            .agg(_count().alias("rows"), F.count("_kept").alias("surviving"))
            .select(F.lit(table).alias("table_name"), "state_code", "rows", "surviving")
        )

    return side(school_lines, school_winners, "school_rows").unionByName(
        side(course_rows, course_winners, "course_rows")
    )


def state_code_variants(school_lines: DataFrame, course_rows: DataFrame, states: DataFrame) -> DataFrame:
    """Raw spellings of known state codes that differ from the canonical code."""
    codes = checked_dictionary(states.select(F.col("state_code").alias("canonical_code")))
    both = school_lines.select("state_code", F.lit(1).alias("_s"), F.lit(0).alias("_c")).unionByName(
        course_rows.select("state_code", F.lit(0).alias("_s"), F.lit(1).alias("_c"))
    )
    variants = both.where(F.col("state_code").isNotNull()).join(
        codes, canonical_code("state_code") == F.col("canonical_code")
    ).where(F.col("state_code") != F.col("canonical_code"))
    return variants.groupBy(F.col("state_code").alias("raw_code"), "canonical_code").agg(
        F.sum("_s").cast("bigint").alias("school_lines"), F.sum("_c").cast("bigint").alias("course_lines")
    )


def keys_lost_to_missing_place(school_candidates: DataFrame, course_typed: DataFrame) -> DataFrame:
    """Keys whose first row has no municipality, so they vanish from storage."""

    def lost(df: DataFrame, keys, table: str, entity: str, course_name) -> DataFrame:
        per_key = df.groupBy(*keys).agg(
            F.min(F.struct("row_id", "municipality")).alias("_first"),
            F.count("municipality").alias("_with_place"),
        )
        return per_key.where(F.col("_first.municipality").isNull()).select(
            F.lit(table).alias("table_name"),
            F.col(entity).alias("entity_id"),
            course_name.alias("course_name"),
            F.col("year").cast("int").alias("year"),
            F.col("_first.row_id").alias("kept_row_id"),
            F.col("_with_place").alias("later_with_place"),
        )

    schools = lost(
        school_candidates, ["school_code", "year"], "school_years", "school_code", F.lit(None).cast("string")
    )
    courses = lost(course_typed, list(loads.COURSE_KEY), "course_years", "institution_id", F.col("course_name"))
    return schools.unionByName(courses)


def integrity_checks(places: DataFrame, school_years: DataFrame, course_years: DataFrame) -> DataFrame:
    """Primary-key and foreign-key violation counts of the three tables."""
    out = []
    for name, df in (("places", places), ("school_years", school_years), ("course_years", course_years)):
        pk = primary_key_violations(df, loads.TABLE_KEYS[name])
        out.append(pk.agg(_count().alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("check"), "violations"
        ))
        if name == "places":
            fk = places.limit(0).agg(_count().alias("violations"))
        else:
            # Counted per place first, so that a place with many rows sends only a few counts.
            by_place = df.groupBy(*loads.PLACE_KEYS).agg(_count().alias("rows"))
            missing = foreign_key_violations(by_place, places, loads.PLACE_KEYS)
            fk = missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
        out.append(fk.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("check"), "violations"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


# ------------------------------------------------------- reference SQL (DuckDB)


def _q(body: str) -> str:
    return LOADS_SQL + body


_CANON = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

STRIP_FOOTER_SQL = _q("SELECT row_id, source_file, line_no FROM school_lines")

SCHOOL_YEARS_LONG_SQL = _q(
    "SELECT row_id, school_code, CAST(year AS INTEGER) AS year, score, math_score, language_score, standard_score "
    "FROM school_long"
)

SCHOOL_DUPLICATE_LOSERS_SQL = _q(
    """
SELECT c.school_code, CAST(c.year AS INTEGER) AS year, c.row_id, w.row_id AS kept_row_id, c.score, w.score AS kept_score
FROM school_cand c JOIN school_win w ON w.school_code = c.school_code AND w.year = c.year
WHERE c.row_id <> w.row_id
"""
)

SCHOOL_DROP_REASONS_SQL = _q(
    f"""
SELECT source_file, reason, count(*) AS rows FROM (
    SELECT source_file, 'footer' AS reason FROM school_rows WHERE row_id IN (SELECT row_id FROM school_footer)
    UNION ALL
    SELECT l.source_file,
           CASE WHEN l.score IS NULL AND l.math_score IS NULL AND l.language_score IS NULL
                     AND l.standard_score IS NULL THEN 'no_metrics'
                WHEN {sql_missing('l.school_code')} THEN 'no_code'
                WHEN w.row_id IS NULL THEN 'duplicate_key'
                WHEN w.municipality IS NULL THEN 'no_municipality' END AS reason
    FROM school_long l LEFT JOIN school_win w ON w.row_id = l.row_id AND w.year = l.year
) WHERE reason IS NOT NULL GROUP BY source_file, reason
"""
)

BACKFILLED_SCHOOL_YEARS_SQL = _q(
    """
SELECT CAST(w.year AS INTEGER) AS year, count(*) AS rows,
       count(CASE WHEN f.first_row IS DISTINCT FROM w.row_id THEN 1 END) AS from_later_line
FROM school_win w LEFT JOIN (SELECT school_code, min(row_id) AS first_row FROM school_lines GROUP BY school_code) f
  ON f.school_code = w.school_code
WHERE w.municipality IS NOT NULL GROUP BY w.year
"""
)

_REQUIRED_MISSING = " OR ".join(sql_missing(f"r.{c}") for c in loads.COURSE_REQUIRED)

COURSE_DROP_REASONS_SQL = _q(
    f"""
SELECT source_file, reason, count(*) AS rows FROM (
    SELECT r.source_file,
           CASE WHEN r.enade_band = 'SC' THEN 'no_grade'
                WHEN {_REQUIRED_MISSING} THEN 'missing_required'
                WHEN w.row_id IS NULL THEN 'duplicate_key'
                WHEN w.municipality IS NULL THEN 'no_municipality' END AS reason
    FROM course_rows r LEFT JOIN course_win w ON w.row_id = r.row_id
) WHERE reason IS NOT NULL GROUP BY source_file, reason
"""
)

MULTI_CAMPUS_OFFERINGS_SQL = _q(
    f"""
SELECT institution_code, substr(assessment_area, 1, 200) AS course_name, year, count(*) AS rows,
       count(DISTINCT course_municipality) AS municipalities, count(DISTINCT state_code) AS states,
       min(row_id) AS kept_row_id
FROM course_rows r WHERE r.enade_band IS DISTINCT FROM 'SC' AND NOT ({_REQUIRED_MISSING})
GROUP BY institution_code, substr(assessment_area, 1, 200), year HAVING count(*) > 1
"""
)

TRUNCATED_AREA_COLLISIONS_SQL = _q(
    """
SELECT substr(assessment_area, 1, 200) AS course_name, count(DISTINCT assessment_area) AS variants, count(*) AS rows
FROM course_rows WHERE assessment_area IS NOT NULL GROUP BY 1 HAVING count(DISTINCT assessment_area) > 1
"""
)

LATE_COURSE_ROWS_SQL = _q(
    """
SELECT r.source_file, r.year, count(*) AS rows,
       count(CASE WHEN w.row_id IS NOT NULL THEN 1 END) AS stored
FROM course_rows r JOIN release_files f ON f.file_name = r.source_file
LEFT JOIN (SELECT row_id FROM course_win WHERE municipality IS NOT NULL) w ON w.row_id = r.row_id
WHERE r.year IS NULL OR r.year <> CAST(f.release_year AS VARCHAR)
GROUP BY r.source_file, r.year
"""
)

EXACT_REPEAT_LINES_SQL = _q(
    f"""
SELECT source_file, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeats FROM (
    SELECT source_file, count(*) AS n FROM course_rows GROUP BY source_file, {", ".join(CONTENT_COLUMNS)}
) GROUP BY source_file
"""
)

TYPED_COURSE_STAGING_SQL = _q(
    f"""
SELECT row_id, source_file, {sql_int('year')} AS year, institution_code AS institution_id,
       substr(assessment_area, 1, 200) AS course_name, {sql_int('enrolled_count')} AS enrolled,
       {sql_int('participant_count')} AS participants, {sql_num('fg_raw')} AS general_raw,
       {sql_num('fg_std')} AS general_std, {sql_num('ce_raw')} AS subject_raw, {sql_num('ce_std')} AS subject_std,
       {sql_num('enade_continuous')} AS score, {sql_int('enade_band')} AS grade, delivery_mode
FROM course_rows
"""
)


def _sql_outcomes(table: str, source: str, columns: dict) -> str:
    parts = []
    for name, parser in columns.items():
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
            f"count(CASE WHEN {name} IS NULL THEN 1 END) AS null_values, "
            f"count(CASE WHEN {name} IS NOT NULL AND {sql_missing(name)} THEN 1 END) AS missing_tokens, "
            f"count({parser(name)}) AS parsed, "
            f"count(CASE WHEN NOT {sql_missing(name)} AND {parser(name)} IS NULL THEN 1 END) AS unparsable "
            f"FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


_COURSE_AUDIT = {"enrolled_count": sql_int, "participant_count": sql_int}
_COURSE_AUDIT.update({c: sql_num for c in COURSE_DECIMAL_COLUMNS})
_COURSE_AUDIT["enade_band"] = sql_int

METRIC_PARSE_AUDIT_SQL = _q(
    _sql_outcomes("school_rows", "school_lines", {c: sql_num for c in SCHOOL_METRIC_COLUMNS})
    + "\nUNION ALL\n"
    + _sql_outcomes("course_rows", "course_rows", _COURSE_AUDIT)
)

UNKNOWN_STATE_CODES_SQL = _q(
    f"""
SELECT 'school_rows' AS table_name, l.state_code, count(*) AS rows,
       count(CASE WHEN l.row_id IN (SELECT row_id FROM school_win) THEN 1 END) AS surviving
FROM school_lines l LEFT JOIN state_codes sc ON sc.state_code = {_CANON.format(c='l.state_code')}
WHERE sc.state_code IS NULL GROUP BY l.state_code
UNION ALL
SELECT 'course_rows' AS table_name, r.state_code, count(*) AS rows,
       count(CASE WHEN r.row_id IN (SELECT row_id FROM course_win) THEN 1 END) AS surviving
FROM course_rows r LEFT JOIN state_codes sc ON sc.state_code = {_CANON.format(c='r.state_code')}
WHERE sc.state_code IS NULL GROUP BY r.state_code
"""
)

STATE_CODE_VARIANTS_SQL = _q(
    f"""
SELECT b.state_code AS raw_code, sc.state_code AS canonical_code, CAST(sum(s) AS BIGINT) AS school_lines,
       CAST(sum(c) AS BIGINT) AS course_lines
FROM (SELECT state_code, 1 AS s, 0 AS c FROM school_lines UNION ALL SELECT state_code, 0, 1 FROM course_rows) b
JOIN state_codes sc ON sc.state_code = {_CANON.format(c='b.state_code')}
WHERE b.state_code IS NOT NULL AND b.state_code <> sc.state_code
GROUP BY b.state_code, sc.state_code
"""
)

KEYS_LOST_TO_MISSING_PLACE_SQL = _q(
    """
SELECT 'school_years' AS table_name, school_code AS entity_id, CAST(NULL AS VARCHAR) AS course_name,
       CAST(year AS INTEGER) AS year, min(row_id) AS kept_row_id, count(municipality) AS later_with_place
FROM school_cand GROUP BY school_code, year
HAVING arg_min(municipality IS NULL, row_id)
UNION ALL
SELECT 'course_years', institution_id, course_name, year, min(row_id), count(municipality)
FROM course_typed GROUP BY institution_id, course_name, year
HAVING arg_min(municipality IS NULL, row_id)
"""
)

INTEGRITY_CHECKS_SQL = _q(
    """,
pk_places AS (SELECT count(*) AS v FROM (
    SELECT *, count(*) OVER (PARTITION BY state_code, municipality) AS k FROM places)
    WHERE state_code IS NULL OR municipality IS NULL OR k > 1),
pk_school AS (SELECT count(*) AS v FROM (
    SELECT *, count(*) OVER (PARTITION BY school_id, year) AS k FROM school_years)
    WHERE school_id IS NULL OR year IS NULL OR k > 1),
pk_course AS (SELECT count(*) AS v FROM (
    SELECT *, count(*) OVER (PARTITION BY institution_id, course_name, year) AS k FROM course_years)
    WHERE institution_id IS NULL OR course_name IS NULL OR year IS NULL OR k > 1),
fk_school AS (SELECT count(*) AS v FROM school_years s WHERE s.state_code IS NOT NULL AND s.municipality IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM places p WHERE p.state_code = s.state_code AND p.municipality = s.municipality)),
fk_course AS (SELECT count(*) AS v FROM course_years s WHERE s.state_code IS NOT NULL AND s.municipality IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM places p WHERE p.state_code = s.state_code AND p.municipality = s.municipality))
SELECT 'places' AS table_name, 'primary_key' AS "check", v AS violations FROM pk_places
UNION ALL SELECT 'places', 'foreign_key', 0 FROM pk_places
UNION ALL SELECT 'school_years', 'primary_key', v FROM pk_school
UNION ALL SELECT 'school_years', 'foreign_key', v FROM fk_school
UNION ALL SELECT 'course_years', 'primary_key', v FROM pk_course
UNION ALL SELECT 'course_years', 'foreign_key', v FROM fk_course
"""
)

COURSE_OFFERINGS_BY_CAMPUS_SQL = _q(
    """
SELECT institution_name, institution_abbr, institution_id, course_name, enrolled, participants,
       subject_raw, subject_std, general_raw, general_std, score, grade, year, state_code, municipality
FROM course_typed WHERE municipality IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY institution_id, course_name, year, state_code, municipality
                           ORDER BY row_id) = 1
"""
)
