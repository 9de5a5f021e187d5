"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Every job reads
the raw release tables under ``source_dir`` and returns a DataFrame. Jobs
that store tables write them under ``location`` (by default a folder inside
the session's shared checkpoint folder, see :mod:`panelstats.session`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.plans import analytics, audits, comparisons, estimates, linking, models, reports, warehouse
from panelstats.plans.inputs import Inputs
from panelstats.session import default_location
from panelstats.sources import csv_lines
from panelstats.streaming import loads as streams
from panelstats.sources.store import Store


def _location(spark: SparkSession, location: str | None) -> str:
    return location or default_location(spark)


# ------------------------------------------------------------------ loads


def load_school_years(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Validate and store the school_years table; return the stored rows."""
    return _store_school_years(spark, Inputs(spark, source_dir), location)


def load_school_years_from_csv(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Read raw CSV school files, load school_years from them and store it."""
    lines = Inputs(spark, source_dir).raw.school_lines
    return _store_school_years(spark, Inputs.from_lines(spark, source_dir, school_lines=lines), location)


def _store_school_years(spark: SparkSession, inputs: Inputs, location: str | None) -> DataFrame:
    change = Store(spark, _location(spark, location)).change()
    table = warehouse.write_school_years(change, inputs)
    change.commit()
    return table


def load_course_years(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Validate and store the course_years table; return the stored rows."""
    return _store_course_years(spark, Inputs(spark, source_dir), location)


def _store_course_years(spark: SparkSession, inputs: Inputs, location: str | None) -> DataFrame:
    change = Store(spark, _location(spark, location)).change()
    table = warehouse.write_course_years(change, inputs)
    change.commit()
    return table


def merge_corrected_release(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store course_years as first delivered, then bring the corrected files into it."""
    loc = _location(spark, location)
    load_course_years(spark, source_dir, loc)
    return warehouse.merge_corrected_release(spark, Inputs(spark, source_dir), loc)


def load_places(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Validate and store the places dimension; return the stored rows."""
    inputs = Inputs(spark, source_dir)
    change = Store(spark, _location(spark, location)).change()
    places = warehouse.write_places_of(change, inputs)
    change.commit()
    return places


def rebuild_warehouse(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Full validated refresh of the three stored tables."""
    return warehouse.rebuild_warehouse(spark, Inputs(spark, source_dir), _location(spark, location))


def rebuild_from_csv_files(
    spark: SparkSession, source_dir: str, school_files: str, course_files: str, location: str | None = None
) -> DataFrame:
    """Full validated refresh of the three stored tables from delivered CSV files.

    ``school_files`` and ``course_files`` are folders or patterns; the list of
    releases and the state codes come from ``source_dir``.
    """
    inputs = Inputs.from_lines(
        spark, source_dir, csv_lines.read_lines(spark, school_files), csv_lines.read_lines(spark, course_files)
    )
    return warehouse.rebuild_warehouse(spark, inputs, _location(spark, location), source=f"{school_files} {course_files}")


def export_text_reports(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write the five reports of this source as one text file for people to read; return its lines."""
    i = Inputs(spark, source_dir)
    frames = warehouse.standard_reports(i.school_years, i.course_years, i.places)
    return warehouse.export_text(spark, frames, f"{_location(spark, location)}/reports/text")


def restart_rebuild(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Rerun a refresh that may have been stopped; ends as one clean run."""
    return warehouse.restart_rebuild(spark, Inputs(spark, source_dir), _location(spark, location))


def reset_tables(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Create the three stored tables empty with their declared schemas."""
    return warehouse.reset_tables(spark, _location(spark, location))


def export_reports(
    spark: SparkSession, source_dir: str, location: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Store the tables unless they hold this source already, then write the five reports.

    ``file_format`` is ``parquet``, or ``csv`` for text files with a header.
    """
    loc = _location(spark, location)
    store = Store(spark, loc)
    if not store.built_from(warehouse.TABLE_ORDER, source_dir):
        warehouse.rebuild_warehouse(spark, Inputs(spark, source_dir), loc)
    return warehouse.export_reports(spark, loc, file_format=file_format)


def refresh_all(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild the tables, then export the reports."""
    return warehouse.refresh_all(spark, Inputs(spark, source_dir), _location(spark, location))


# ------------------------------------------------------------------ reports


def state_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.state_ranking(i.school_years, i.states)


def top_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_courses(Inputs(spark, source_dir).course_years)


def state_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.state_trend(i.school_years, i.states)


def institution_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.institution_mix(i.course_years, i.states)


def quality_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quality_distribution(Inputs(spark, source_dir).school_years)


def school_quality_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    bands = reports.school_quality_bands(Inputs(spark, source_dir).school_years)
    return bands.drop("_mean")


# ------------------------------------------------------------------ analyses
# Each analysis runs on the loads planned from the raw tables of source_dir.


def state_ranking_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.state_ranking_by_year(Inputs(spark, source_dir).school_years)


def municipality_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.municipality_ranking(Inputs(spark, source_dir).school_years)


def network_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.network_comparison(Inputs(spark, source_dir).school_years)


def school_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.school_year_coverage(Inputs(spark, source_dir).school_years)


def school_improvement_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.school_improvement_leaders(Inputs(spark, source_dir).school_years)


def test_score_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.test_score_by_band(Inputs(spark, source_dir).school_years)


def network_state_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.network_state_pivot(Inputs(spark, source_dir).school_years)


def school_rank_in_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.school_rank_in_municipality(Inputs(spark, source_dir).school_years)


def school_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.school_attribute_changes(Inputs(spark, source_dir).school_years)


def municipality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.municipality_trend(Inputs(spark, source_dir).school_years)


def school_score_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.school_score_volatility(Inputs(spark, source_dir).school_years)


def institution_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.institution_scorecard(Inputs(spark, source_dir).course_years)


def institution_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.institution_categories(Inputs(spark, source_dir).course_years)


def course_area_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.course_area_trend(Inputs(spark, source_dir).course_years)


def grade_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.grade_band_distribution(Inputs(spark, source_dir).course_years)


def score_component_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.score_component_gap(Inputs(spark, source_dir).course_years)


def participation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.participation_rate(Inputs(spark, source_dir).course_years)


def area_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.area_participation(Inputs(spark, source_dir).course_years)


def weighted_course_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weighted_course_means(Inputs(spark, source_dir).course_years)


def state_year_course_means(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return analytics.state_year_course_means(i.course_years, i.states)


def area_grade_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.area_grade_shift(Inputs(spark, source_dir).course_years)


def course_state_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return analytics.course_state_trend(i.course_years, i.states)


def course_state_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return analytics.course_state_ranking(i.course_years, i.states)


def area_category_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.area_category_pivot(Inputs(spark, source_dir).course_years)


def top_courses_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_courses_by_state(Inputs(spark, source_dir).course_years)


def institution_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return analytics.institution_concentration(i.course_years, i.raw.course_rows)


def delivery_mode_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.delivery_mode_comparison(Inputs(spark, source_dir).course_winners)


def municipality_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return analytics.municipality_coverage(i.places, i.school_years, i.course_years)


def state_education_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return analytics.state_education_profile(i.places, i.school_years, i.course_years, i.states)


# ------------------------------------------------------------------ audits


def strip_footer(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.strip_footer(Inputs(spark, source_dir).school_lines)


def school_years_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.school_years_long(Inputs(spark, source_dir).school_long)


def school_duplicate_losers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.school_duplicate_losers(Inputs(spark, source_dir).school_candidates)


def school_drop_reasons(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store the school quarantine (line-years with their reason); count it."""
    i = Inputs(spark, source_dir)
    store = Store(spark, _location(spark, location))
    quarantine = audits.school_drop_reasons(i.raw.school_rows, i.raw.release_files, i.school_long)
    store.write("school_quarantine", quarantine)
    return audits.count_reasons(store.read("school_quarantine"))


def course_drop_reasons(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store the course quarantine (raw rows with their reason); count it."""
    i = Inputs(spark, source_dir)
    store = Store(spark, _location(spark, location))
    store.write("course_quarantine", audits.course_quarantine(i.raw.course_rows, i.course_winners))
    return audits.count_reasons(store.read("course_quarantine"))


def backfilled_school_years(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.backfilled_school_years(i.school_lines, i.school_winners)


def multi_campus_offerings(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.multi_campus_offerings(Inputs(spark, source_dir).course_graded)


def truncated_area_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.truncated_area_collisions(Inputs(spark, source_dir).raw.course_rows)


def late_course_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.late_course_rows(i.raw.course_rows, i.raw.release_files, i.course_winners)


def exact_repeat_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.exact_repeat_lines(Inputs(spark, source_dir).raw.course_rows)


def typed_course_staging(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store every raw course row parsed to stored types; return the table."""
    store = Store(spark, _location(spark, location))
    store.write("course_staging", audits.typed_course_staging(Inputs(spark, source_dir).raw.course_rows))
    return store.read("course_staging")


def metric_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.metric_parse_audit(i.school_lines, i.raw.course_rows)


def unknown_state_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.unknown_state_codes(i.school_lines, i.raw.course_rows, i.school_winners, i.course_winners, i.states)


def state_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.state_code_variants(i.school_lines, i.raw.course_rows, i.states)


def keys_lost_to_missing_place(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.keys_lost_to_missing_place(i.school_candidates, i.course_typed)


def integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key violations in the three tables, with the first rows of all keys built only once.

    Of those rows, only the keys and places are stored and shuffled.
    """
    i, loads = Inputs(spark, source_dir), warehouse.loads
    schools = warehouse.durable(i.school_winners.select(*loads.SCHOOL_KEY, *loads.PLACE_KEYS))
    courses = warehouse.durable(i.course_winners.select(*loads.COURSE_KEY, *loads.PLACE_KEYS))
    return audits.integrity_checks(
        loads.places(schools, courses, i.states),
        loads.school_years_from_winners(schools),
        loads.course_years_from_winners(courses),
    )


def course_offerings_by_campus(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store the campus-level offerings table; return it."""
    store = Store(spark, _location(spark, location))
    table = warehouse.loads.course_offerings_by_campus(Inputs(spark, source_dir).raw.course_rows)
    store.write("course_offerings_by_campus", table)
    return store.read("course_offerings_by_campus")


# ------------------------------------------------------------------ comparisons


def school_growth_against_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparisons.school_growth_against_peers(Inputs(spark, source_dir).school_years)


def institution_rank_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparisons.institution_rank_by_area(Inputs(spark, source_dir).course_years)


def course_grade_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact percentiles of the course grade per exam year, for the country and each state."""
    return comparisons.course_grade_percentiles(Inputs(spark, source_dir).course_years)


def pupil_weighted_state_means(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return comparisons.pupil_weighted_state_means(i.school_years, i.raw.school_census)


def school_inequality_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparisons.school_inequality_levels(Inputs(spark, source_dir).school_years)


def school_course_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return comparisons.school_course_correlation(i.school_years, i.course_years)


def release_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir).raw
    return comparisons.release_revision_diff(raw.course_rows, raw.course_corrections)


# ------------------------------------------------------------------ raw CSV


def conform_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return csv_lines.conform_headers(Inputs(spark, source_dir).raw.course_lines)


def ingest_course_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return csv_lines.ingest(Inputs(spark, source_dir).raw.course_lines).drop("line_id")


def read_course_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The aligned text table of the course CSV files at ``path``, as they were delivered."""
    return csv_lines.ingest(csv_lines.read_lines(spark, path))


def read_course_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The aligned text table of course CSV files whose values may hold line breaks.

    ``record_no`` is a record's place in its file; the header has 0, and skipped records count.
    """
    rows = read_course_csv(spark, path)
    number = F.col("line_no").cast("bigint").alias("record_no")
    return rows.select("file_name", number, *csv_lines.ALIGNED_COLUMNS)


def malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return csv_lines.malformed_lines(Inputs(spark, source_dir).raw.course_lines)


def load_course_years_from_csv(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Ingest raw CSV course files, load course_years from them and store it."""
    lines = Inputs(spark, source_dir).raw.course_lines
    return _store_course_years(spark, Inputs.from_lines(spark, source_dir, course_lines=lines), location)


# ------------------------------------------------------------------ streams


def _stream_location(spark: SparkSession, name: str, source_dir: str, location: str | None) -> str:
    """State and checkpoint folder of one stream over one source folder.

    Rerunning a stream over the same folder resumes from its checkpoint, so
    the result is stable and never holds duplicates.
    """
    import hashlib

    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return f"{_location(spark, location)}/streams/{name}/{tag}"


def stream_course_years(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Stream raw course rows into course_years with keep-first across batches."""
    i = Inputs(spark, source_dir)
    loc = _stream_location(spark, "course_years", source_dir, location)
    return streams.stream_course_years(spark, source_dir, i.states, loc)


def stream_state_course_means(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Running per-state offerings and mean grade of the streamed course load."""
    i = Inputs(spark, source_dir)
    loc = _stream_location(spark, "course_years", source_dir, location)
    streams.stream_course_years(spark, source_dir, i.states, loc)
    return streams.state_course_means(spark, loc)


def stream_school_years(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Stream school result lines into school_years, holding footers back."""
    i = Inputs(spark, source_dir)
    loc = _stream_location(spark, "school_years", source_dir, location)
    return streams.stream_school_years(spark, source_dir, i.raw.release_files, loc)


def stream_course_lines(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Stream raw course CSV lines into aligned text rows."""
    loc = _stream_location(spark, "course_lines", source_dir, location)
    return streams.stream_course_lines(spark, source_dir, loc)


def stream_file_arrivals(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Process delivered files once each, in arrival order, into a ledger."""
    i = Inputs(spark, source_dir)
    loc = _stream_location(spark, "file_arrivals", source_dir, location)
    return streams.stream_file_arrivals(
        spark, source_dir, i.raw.school_rows, i.raw.course_rows, i.raw.course_lines, loc
    )


# ------------------------------------------------------------------ estimates


def approx_state_median(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_state_median(Inputs(spark, source_dir).school_years)


def approx_area_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_area_quartiles(Inputs(spark, source_dir).course_years)


def approx_distinct_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return estimates.approx_distinct_schools(i.school_lines, i.raw.course_rows, i.states)


def approx_top_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_areas(Inputs(spark, source_dir).raw.course_rows)


def stratified_school_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.stratified_school_sample(Inputs(spark, source_dir).school_years)


def score_component_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.score_component_weights(Inputs(spark, source_dir).course_years)


# ------------------------------------------------------------------ merges


def merge_course_release(
    spark: SparkSession, source_dir: str, location: str | None = None, file_name: str | None = None
) -> DataFrame:
    """Merge a course release (by default the newest delivered) into stored tables.

    The stored tables must exist (a full refresh made them). Returns the
    stored course_years after the merge.
    """
    i = Inputs(spark, source_dir)
    name = file_name or warehouse.newest_release(i.raw.release_files)
    if name is None:
        raise warehouse.LoadError("no course release delivered")
    return warehouse.merge_course_release(spark, i, _location(spark, location), name)


def merge_school_editions(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store school_years from the first edition of the school result file, then merge each later one.

    Editions are the files of the raw school lines, in order of their names. The later
    ones are merged together. If one of them breaks a rule, they are merged one by one, so
    that those before it are stored and its own merge ends the job.
    """
    loc, lines = _location(spark, location), Inputs(spark, source_dir).raw.school_lines
    names = [row["file_name"] for row in lines.select("file_name").distinct().orderBy("file_name").collect()]

    def merge(of: Column, first: bool = False, editions: int = 1) -> None:
        found = Inputs.from_lines(spark, source_dir, school_lines=lines.where(of))
        warehouse.merge_school_edition(spark, found, loc, first, editions)

    file_name, later = F.col("file_name"), names[1:]
    if names:
        merge(file_name == names[0], first=True)
    if later:
        try:
            merge(file_name > names[0], editions=len(later))
        except (csv_lines.HeaderError, warehouse.LoadError):
            for name in later:
                merge(file_name == name)
    return warehouse.read_table(Store(spark, loc), "school_years")


# ------------------------------------------------------------------ linking


def institution_name_grouping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants of institution names per code, from rows and raw lines."""
    i = Inputs(spark, source_dir)
    return linking.institution_name_grouping(i.raw.course_rows, csv_lines.ingest(i.raw.course_lines))


def school_identity_linking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered school line with the identity of its school."""
    return linking.school_identity_linking(Inputs(spark, source_dir).school_lines)


# ------------------------------------------------------------------ models


def school_score_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-year score forecast per school from its earlier years."""
    return models.school_score_forecast(Inputs(spark, source_dir).school_years)


def grade_band_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted grade band per graded offering from its exam parts."""
    return models.grade_band_classifier(Inputs(spark, source_dir).course_years)


def school_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile (k-means cluster) of every scored school."""
    return models.school_profile_clusters(Inputs(spark, source_dir).school_years)
