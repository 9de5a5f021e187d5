"""Full and incremental refreshes of the stored tables, and report export.

The refresh is repeatable: every run writes new versions of all three tables, checks
them as they are stored, and only then lets them take the place of the old ones, all at
once. A run that is stopped at any point changes nothing, and a rerun ends identical to
one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelstats.operators.checks import any_missing, foreign_key_violations, repeated_keys
from panelstats.operators.joins import join_null_safe, with_state_name
from panelstats.operators.shape import keep_first
from panelstats.plans import loads, reports
from panelstats.plans.inputs import Inputs
from panelstats.session import durable
from panelstats.sources.store import Change, Store

TABLE_ORDER = ("places", "school_years", "course_years")
# Winning first row of every course key, with or without a municipality;
# incremental merges need it to know which keys are already taken.
COURSE_LEDGER = "course_first_rows"


class LoadError(ValueError):
    """Raised when raw data cannot be loaded without breaking a table rule."""


def _sample(df: DataFrame, cols, n: int = 5) -> list:
    return [tuple(r) for r in df.select(*cols).limit(n).collect()]


def check_places(fact: DataFrame, places: DataFrame, table: str) -> None:
    found = _sample(foreign_key_violations(fact, places, loads.PLACE_KEYS), loads.PLACE_KEYS)
    if found:
        raise LoadError(f"{table}: place missing from places, e.g. {found}")


class Watch:
    """Counts the rows of a table that break its rules while they are written.

    A separate scan is needed only to find repeated keys.
    """

    def __init__(self, what: str):
        self.what, self.seen = what, []

    def count(self, df: DataFrame, rule: str, broken, example) -> DataFrame:
        """``df``, which fails the check with ``rule`` if ``broken`` holds for a row of it."""
        self.seen.append((rule, Observation()))
        found = F.max(F.when(broken, F.coalesce(example.cast("string"), F.lit("NULL"))))
        return df.observe(self.seen[-1][1], F.count(F.lit(1)).alias("rows"), F.count_if(broken).alias("broken"), found.alias("example"))

    def states(self, winners: DataFrame, states: DataFrame) -> DataFrame:
        """Rows kept by a load, whose state codes must all be known."""
        named = with_state_name(winners, states, out_col="_state")
        rule = "unknown or missing state codes"
        return self.count(named, rule, F.col("_state").isNull(), F.col("state_code")).drop("_state")

    def keys(self, df: DataFrame, keys) -> DataFrame:
        """Rows whose keys must be complete."""
        return self.count(df, "keys with a NULL part", any_missing(keys), F.struct(*keys))

    def check(self, filled: bool = False) -> None:
        """Fail if a rule was broken, or if ``filled`` and there were no rows, once they are written."""
        for rule, observed in self.seen:
            found = observed.get
            if found.get("broken"):
                raise LoadError(f"{self.what}: {found['broken']} rows with {rule}, e.g. {found['example']}")
            if filled and not found.get("rows"):
                raise LoadError(f"{self.what}: no usable rows")


def check_repeats(table: DataFrame, name: str) -> None:
    found = _sample(repeated_keys(table, loads.TABLE_KEYS[name]), loads.TABLE_KEYS[name])
    if found:
        raise LoadError(f"{name}: repeated primary key, e.g. {found}")


def write_school_years(change: Change, inputs: Inputs) -> DataFrame:
    """Write a checked version of the school years, and read it from there."""
    watch = Watch("school_years")
    table = loads.school_years_from_winners(watch.states(inputs.school_winners, inputs.states))
    change.write("school_years", watch.keys(table, loads.TABLE_KEYS["school_years"]))
    watch.check(filled=True)
    stored = read_table(change, "school_years")
    check_repeats(stored, "school_years")
    return stored


def write_course_years(change: Change, inputs: Inputs) -> DataFrame:
    """Write a checked version of the course years and of their first rows, and read it from there."""
    watch = Watch("course_years")
    winners = watch.states(inputs.course_winners, inputs.states)
    change.write(COURSE_LEDGER, loads.project(winners, loads.COURSE_YEARS_SCHEMA))
    table = loads.course_years_from_winners(read_table(change, COURSE_LEDGER))
    change.write("course_years", watch.keys(table, loads.TABLE_KEYS["course_years"]))
    watch.check()
    stored = read_table(change, "course_years")
    check_repeats(stored, "course_years")
    return stored


def write_places(change: Change, pairs: DataFrame, states: DataFrame) -> DataFrame:
    """Write a checked version of the places of these (state code, municipality) pairs, and read it from there."""
    watch = Watch("places")
    change.write("places", watch.keys(loads.places_from_pairs(pairs, states), loads.TABLE_KEYS["places"]))
    watch.check()
    stored = read_table(change, "places")
    check_repeats(stored, "places")
    return stored


def write_places_of(change: Change, inputs: Inputs) -> DataFrame:
    """Write a checked version of the places of both facts, which must keep their own rules."""
    schools, courses = Watch("school_years"), Watch("course_years")
    kept = courses.states(inputs.course_winners, inputs.states).where("municipality IS NOT NULL")
    pairs = loads.place_pairs(
        schools.states(inputs.school_winners, inputs.states), courses.keys(kept, loads.TABLE_KEYS["course_years"])
    )
    places = write_places(change, pairs, inputs.states)
    schools.check(filled=True)
    courses.check()
    return places


def table_counts(store: Store, tables=TABLE_ORDER) -> DataFrame:
    """One row per stored table with its row count, read from storage."""
    frames = [
        read_table(store, t)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.col("rows").cast("bigint"))
        for t in tables
    ]
    return reduce(DataFrame.unionByName, frames)


def read_table(store: Store | Change, table: str) -> DataFrame:
    schema = loads.TABLE_SCHEMAS.get(table, loads.COURSE_YEARS_SCHEMA)
    return store.read(table, schema)


def rebuild_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    location: str,
    on_step: Callable[[str], None] | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write new versions of places, school_years and course_years, check them and switch to them.

    ``source`` names what the tables are built from, by default the folder of ``inputs``.

    ``on_step`` is called with the name of each written table and then with ``checked``,
    before the switch, for progress reporting. Returns the stored row count per table.
    """
    store = Store(spark, location)
    change = store.change()
    done = on_step or (lambda step: None)
    schools = write_school_years(change, inputs)
    done("school_years")
    courses = write_course_years(change, inputs)
    done("course_years")
    places = write_places(change, loads.place_pairs(schools, courses), inputs.states)
    done("places")
    check_places(schools, places, "school_years")
    check_places(courses, places, "course_years")
    done("checked")
    change.commit(source or inputs.raw.source_dir)
    return table_counts(store)


def restart_rebuild(spark: SparkSession, inputs: Inputs, location: str) -> DataFrame:
    """Finish a refresh that may have been stopped at any point.

    Whatever the stopped run wrote is in versions that never count.
    """
    return rebuild_warehouse(spark, inputs, location)


def reset_tables(spark: SparkSession, location: str) -> DataFrame:
    """Replace the three tables with empty ones of the declared schemas, all at once."""
    store = Store(spark, location)
    change = store.change()
    for name in TABLE_ORDER:
        change.write(name, spark.createDataFrame([], loads.TABLE_SCHEMAS[name]))
    change.commit()
    rows = [(name, len(loads.TABLE_SCHEMAS[name].fields)) for name in TABLE_ORDER]
    shape = spark.createDataFrame(rows, "table_name string, columns int")
    return shape.join(table_counts(store), "table_name").select("table_name", "columns", "rows")


# ------------------------------------------------------------------ reports

REPORTS = ("state_ranking", "top_courses", "state_trend", "institution_mix", "quality_distribution")


def standard_reports(school_years: DataFrame, course_years: DataFrame, places: DataFrame) -> dict:
    return {
        "state_ranking": reports.state_ranking(school_years, places),
        "top_courses": reports.top_courses(course_years),
        "state_trend": reports.state_trend(school_years, places),
        "institution_mix": reports.institution_mix(course_years, places),
        "quality_distribution": reports.quality_distribution(school_years),
    }


def export_reports(
    spark: SparkSession, location: str, output: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Compute the five reports from stored tables and replace their results.

    Reports are sorted by ranges, so the part files of a long one are written by many
    tasks and hold its rows in order, by name of the file; Spark joins small ranges, and
    a short report is one file. Files of the format ``csv`` are UTF-8 text with a
    header, in folders of their own.
    """
    store = Store(spark, location)
    output = (output or f"{store.location}/reports").rstrip("/")
    frames = standard_reports(
        read_table(store, "school_years"), read_table(store, "course_years"), read_table(store, "places")
    )
    counts = []
    for name, df in frames.items():
        path = f"{output}/{name}" if file_format == "parquet" else f"{output}/{file_format}/{name}"
        df.write.mode("overwrite").option("header", True).format(file_format).save(path)
        counts.append(
            spark.read.format(file_format).option("header", True).load(path)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("report"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Titles of the reports in the text file.
REPORT_TITLES = {
    "state_ranking": "1. RANKING DE ESTADOS POR PERFORMANCE IDEB",
    "top_courses": "2. TOP CURSOS POR NOTA ENADE",
    "state_trend": "3. EVOLUÇÃO TEMPORAL DO IDEB POR ESTADO",
    "institution_mix": "4. ANÁLISE COMPARATIVA DAS CATEGORIAS DE IES",
    "quality_distribution": "5. DISTRIBUIÇÃO GEOGRÁFICA DAS ESCOLAS POR QUALIDADE (POR MUNICÍPIO)",
}


def export_text(spark: SparkSession, frames: dict[str, DataFrame], path: str) -> DataFrame:
    """Write reports to one UTF-8 text file under ``path``, replacing the one before.

    Each report has its title, its column names and one line for each row, in its own
    order. Returns ``report``, ``line_no`` and ``line``. NULLs are written as ``-``.
    """
    parts = []
    for place, (name, df) in enumerate(frames.items()):
        heads = [(place, name, 0, REPORT_TITLES[name]), (place, name, 1, " | ".join(df.columns))]
        parts.append(spark.createDataFrame(heads, "place int, report string, line_no int, line string"))
        line = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in df.columns])
        # One file has one writer, so its rows are numbered in one task as well.
        number = (F.monotonically_increasing_id() + 2).cast("int")
        parts.append(df.coalesce(1).select(F.lit(place).alias("place"), F.lit(name).alias("report"), number.alias("line_no"), line.alias("line")))
    lines = durable(reduce(DataFrame.unionByName, parts))
    one = lines.repartition(1).sortWithinPartitions("place", "line_no")
    one.select("line").write.mode("overwrite").text(path)
    return lines.select("report", "line_no", "line")


def refresh_all(spark: SparkSession, inputs: Inputs, location: str) -> DataFrame:
    """Rebuild the tables, then export the reports only if that succeeded."""
    tables = rebuild_warehouse(spark, inputs, location)
    exported = export_reports(spark, location)
    return tables.select(
        F.col("table_name").alias("name"), F.lit("table").alias("kind"), "rows"
    ).unionByName(exported.select(F.col("report").alias("name"), F.lit("report").alias("kind"), "rows"))


# ------------------------------------------------------------ incremental merge

COURSE_RESULTS = "course_results"


def newest_release(release_files: DataFrame, kind: str = COURSE_RESULTS) -> str | None:
    """Name of the file of ``kind`` received last (ties by file name)."""
    row = (
        release_files.where(F.col("kind") == kind)
        .orderBy(F.desc_nulls_last("received_at"), F.desc("file_name"))
        .select("file_name")
        .first()
    )
    return row["file_name"] if row else None


MERGE_CORRECTED_RELEASE_SQL = loads.LOAD_COURSE_YEARS_SQL.replace(
    "FROM course_rows",
    """FROM (
        SELECT * REPLACE (row_number() OVER (ORDER BY place, row_id) AS row_id)
        FROM (
            SELECT *, row_id AS place FROM course_rows r
            WHERE NOT EXISTS (SELECT 1 FROM course_corrections c WHERE c.source_file = r.source_file)
            UNION ALL BY NAME
            SELECT *, coalesce(
                (SELECT min(r.row_id) FROM course_rows r WHERE r.source_file = c.source_file), 9223372036854775807
            ) AS place
            FROM course_corrections c
        )
    ) AS course_rows""",
)


def of_years(df: DataFrame, years: list[int | None]) -> DataFrame:
    """Rows of these years, NULL included. Spark skips the stored folders of all others."""
    return df.where(reduce(Column.__or__, [F.col("year").eqNullSafe(F.lit(year)) for year in years], F.lit(False)))


def merge_corrected_release(spark: SparkSession, inputs: Inputs, location: str) -> DataFrame:
    """Replace what earlier deliveries of the corrected course files gave to the stored tables.

    Only the years that a replaced file or its correction has rows of are computed
    again, from all files, since another file's row may take over a withdrawn key.
    Merging the same corrections again changes nothing.
    """
    store = Store(spark, location)
    change = store.change()
    stored = read_table(change, COURSE_LEDGER)
    first, corrections = inputs.raw.course_rows, inputs.raw.course_corrections
    replaced = first.join(corrections.select("source_file").distinct(), "source_file", "left_semi")
    touched = loads.course_typed(loads.course_graded(replaced.unionByName(corrections)))
    years = [row["year"] for row in touched.select("year").distinct().collect()]

    rows = loads.course_typed(loads.course_graded(loads.corrected_course_rows(first, corrections)))
    winners = loads.course_winners(of_years(rows, years))
    known = read_table(change, "places") if store.exists("places") else None
    replace_course_years(change, winners, years, inputs.states)
    pairs = loads.place_pairs(stored, read_table(change, COURSE_LEDGER))
    pairs = pairs if known is None else pairs.unionByName(known.select(*loads.PLACE_KEYS)).distinct()
    write_places(change, pairs, inputs.states)
    change.commit()
    return read_table(store, "course_years")


def replace_course_years(change: Change, winners: DataFrame, years: list[int | None], states: DataFrame) -> None:
    """Write checked first rows and offerings of single years in place of those stored."""
    watch = Watch("course_years")
    first_rows = loads.project(watch.states(winners, states), loads.COURSE_YEARS_SCHEMA)
    change.replace_years(COURSE_LEDGER, first_rows, years)
    new = of_years(read_table(change, COURSE_LEDGER), years)
    table = loads.course_years_from_winners(new)
    change.replace_years("course_years", watch.keys(table, loads.TABLE_KEYS["course_years"]), years)
    watch.check()
    check_repeats(read_table(change, "course_years"), "course_years")


def merge_school_edition(
    spark: SparkSession, inputs: Inputs, location: str, first: bool = False, editions: int = 1
) -> DataFrame:
    """Bring the school rows of ``inputs``, one edition of the result file, into the stored school_years.

    A row of the edition replaces the stored one of its school and year as a whole; all
    others stay. Only the years that the edition has are written again, and places gains
    its new pairs. The ``first`` edition takes the place of all stored rows. Merging an
    edition again changes nothing, and one that breaks a rule changes nothing either.

    ``inputs`` may hold several ``editions``. Each is loaded on its own, and the result is
    that of merging them in order of their file names, but the stored rows are written once.
    """
    store = Store(spark, location)
    change = store.change()
    keys, schema = list(loads.TABLE_KEYS["school_years"]), loads.SCHOOL_YEARS_SCHEMA
    watch = Watch("school_years")
    of_edition = ("source_file", *loads.SCHOOL_KEY)
    first_rows = loads.school_winners(inputs.school_candidates, of_edition, inputs.school_lines.count())
    winners = watch.states(first_rows, inputs.states).where("municipality IS NOT NULL").drop("row_id", "line_no")
    given = durable(watch.keys(winners, loads.SCHOOL_KEY))
    watch.check(filled=True)
    if editions > 1 and given.select("source_file").distinct().count() < editions:
        raise LoadError("school_years: an edition without usable rows")
    pairs = loads.distinct_keys(given, loads.PLACE_KEYS)
    if store.exists("places"):
        pairs = pairs.unionByName(read_table(change, "places").select(*loads.PLACE_KEYS)).distinct()
    write_places(change, pairs, inputs.states)
    last = given if editions == 1 else keep_first(given, loads.SCHOOL_KEY, [F.desc("source_file")])
    edition = loads.school_years_from_winners(last)
    if first:
        change.write("school_years", edition)
    else:
        years = [row["year"] for row in given.select("year").distinct().collect()]
        stored = of_years(read_table(change, "school_years"), years)
        kept = stored.join(given.withColumnRenamed("school_code", "school_id").select(*keys), keys, "left_anti")
        change.replace_years("school_years", loads.project(kept, schema).unionByName(edition), years)
    check_repeats(read_table(change, "school_years"), "school_years")
    change.commit()
    return read_table(store, "school_years")


def merge_course_release(spark: SparkSession, inputs: Inputs, location: str, file_name: str) -> DataFrame:
    """Upsert one delivered course file into the stored tables.

    The stored ledger holds the first row of every course key, including
    keys whose first row had no municipality and so never reached
    course_years. A key already in the ledger keeps its row; a new key takes
    the file's first qualifying row, exactly as a full load over all files
    would. Only the year partitions the file touches are rewritten, and
    places gains the new (state, municipality) pairs.

    All tables switch at once. Running the merge again changes nothing.
    """
    store = Store(spark, location)
    change = store.change()
    keys = list(loads.COURSE_KEY)
    ledger, places = read_table(change, COURSE_LEDGER), read_table(change, "places")

    rows = inputs.raw.course_rows.where(F.col("source_file") == F.lit(file_name))
    winners = durable(loads.project(loads.course_winners_from_raw(rows), loads.COURSE_YEARS_SCHEMA))
    fresh = join_null_safe(winners, ledger.select(*keys), keys, "left_anti")
    years = [row["year"] for row in winners.select("year").distinct().collect()]
    kept = of_years(ledger, years).unionByName(fresh)
    replace_course_years(change, kept, years, inputs.states)

    pairs = places.select(*loads.PLACE_KEYS).unionByName(loads.distinct_keys(winners, loads.PLACE_KEYS)).distinct()
    places = write_places(change, pairs, inputs.states)
    check_places(read_table(change, "course_years"), places, "course_years")
    change.commit()
    return read_table(store, "course_years")
