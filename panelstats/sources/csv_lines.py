"""Tolerant ingestion of raw CSV lines with drifting headers.

Course result files are delivered as raw ISO-8859-1 bytes, one row per
physical line. Each file has its own header: column order, case, spacing
and separators drift between releases, and some lines are blank, too long
or too short. Spark's CSV reader cannot be used directly: it aligns columns
by position across files and its malformed-row handling depends on the
columns selected. Instead the lines are decoded and split with built-in
expressions, each file's header is matched to the standard names on its
own, and every data line is aligned through its file's column positions.
All of it stays in JVM expressions and joins; nothing is collected except
the widest header (one number) and the list of unmatched required headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelstats.functions.parsing import header_key, header_key_text, null_if_missing
from panelstats.operators.shape import is_short
from panelstats.operators.stats import with_totals_before
from panelstats.session import durable
from panelstats.sources.tables import SCHOOL_YEARS

CHARSET = "ISO-8859-1"

# Standard course headers as published, in file order, with the column
# name each one takes in the aligned table.
COURSE_HEADERS = (
    ("Ano", "year"),
    ("Código da IES", "institution_code"),
    ("Nome da IES", "institution_name"),
    ("Sigla da IES", "institution_abbr"),
    ("Código do Curso", "course_code"),
    ("Área de Avaliação", "assessment_area"),
    ("Município do Curso", "course_municipality"),
    ("Sigla da UF", "state_code"),
    ("Nº de Concluintes Inscritos", "enrolled_count"),
    ("Nº de Concluintes Participantes", "participant_count"),
    ("Nota Bruta - FG", "fg_raw"),
    ("Nota Padronizada - FG", "fg_std"),
    ("Nota Bruta - CE", "ce_raw"),
    ("Nota Padronizada - CE", "ce_std"),
    ("Conceito Enade (Contínuo)", "enade_continuous"),
    ("Conceito Enade (Faixa)", "enade_band"),
    ("Modalidade de Ensino", "delivery_mode"),
)
# Columns the course load cannot do without; the other two may be absent.
OPTIONAL_COLUMNS = ("course_code", "delivery_mode")
ALIGNED_COLUMNS = tuple(name for _, name in COURSE_HEADERS)

# School result headers: who and where, matched like those of courses.
SCHOOL_HEADERS = (
    ("Código da Escola", "school_code"),
    ("Nome da Escola", "school_name"),
    ("Rede", "network"),
    ("Sigla da UF", "state_code"),
    ("Nome do Município", "municipality"),
)
# The metrics of each year; these headers are matched exactly, but for white space around them.
SCHOOL_METRIC_HEADERS = tuple(
    (header.format(year), f"{metric}_{year}")
    for year in SCHOOL_YEARS
    for header, metric in (
        ("Nota_ideb_{}", "score"),
        ("Nota_SAEB_{}_Mat", "math"),
        ("Nota_SAEB_{}_Port", "language"),
        ("Nota_padronizada_SAEB_{}", "standard"),
    )
)
SCHOOL_METRIC_COLUMNS = tuple(name for _, name in SCHOOL_METRIC_HEADERS)
# Notes and sources at the end of every school file.
SCHOOL_FOOTER = 14


def physical_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the files at ``path``: ``file_name``, ``line_no`` from 0 and ``raw`` bytes.

    Large files are read in blocks by many tasks. A line's number is its place in its
    block plus the lines of the blocks before. Lines end at a line feed only. File
    names must be unique.
    """
    scanned = durable(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").cast("binary").alias("raw"),
        )
    )
    blocks = scanned.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")
    shifts = blocks.select("file_name", "_block", shift.alias("_shift"))
    if is_short(blocks):
        shifts = F.broadcast(shifts)
    return scanned.join(shifts, ["file_name", "_block"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "raw"
    )


def quotes_in(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, '"', ""))


def joined_records(lines: DataFrame) -> DataFrame:
    """CSV records in place of physical lines, numbered from 0 in ``line_no``.

    A line feed ends a record only where an even number of quotes comes before it in the
    file; others belong to a value. The number of quotes before a line is carried from
    block to block, so a file is never read by one task, and only records with line
    breaks are put together across tasks. Files whose lines all have an even number of
    quotes have one record per line and are passed on as they are. A quote that is
    never closed makes the rest of its file one record.
    """
    counted = lines.select("file_name", "line_no", "raw", quotes_in(F.decode("raw", CHARSET)).alias("_quotes"))
    broken = counted.where("_quotes % 2 = 1").select("file_name").distinct()
    lines = lines.select("file_name", "line_no", "raw")
    if broken.isEmpty():
        return lines
    if is_short(broken):
        broken = F.broadcast(broken)

    rest = counted.join(broken, "file_name", "left_semi")
    rest = with_totals_before(rest, ["file_name"], "line_no", {"_before": F.col("_quotes")})
    starts_inside, ends = F.col("_before") % 2 == 1, (F.col("_before") + F.col("_quotes")) % 2 == 0
    rest = rest.select("file_name", "line_no", "raw", starts_inside.alias("_inside"), ends.alias("_ends"))
    rest = with_totals_before(rest, ["file_name"], "line_no", {"_record": F.col("_ends").cast("int")})
    single = rest.where("_ends AND NOT _inside").select("file_name", F.col("_record").cast("int").alias("line_no"), "raw")
    pieces = F.sort_array(F.collect_list(F.struct("line_no", F.decode("raw", CHARSET).alias("text"))))
    several = (
        rest.where("_inside OR NOT _ends")
        .groupBy("file_name", F.col("_record").cast("int").alias("_no"))
        .agg(F.array_join(F.transform(pieces, lambda piece: piece["text"]), "\n").alias("_text"))
        .select("file_name", F.col("_no").alias("line_no"), F.encode("_text", CHARSET).alias("raw"))
    )
    return lines.join(broken, "file_name", "left_anti").unionByName(durable(single.unionByName(several)))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every record of the CSV files at ``path``: ``file_name``, ``line_no`` from 0 and ``raw`` bytes.

    Quoted values may hold line breaks. A carriage return at the end of a record is
    part of its line break.
    """
    records = joined_records(physical_lines(spark, path))
    returned = F.endswith("raw", F.lit(b"\r"))
    return records.withColumn("raw", F.when(returned, F.substring("raw", F.lit(1), F.length("raw") - 1)).otherwise(F.col("raw")))


def decoded(lines: DataFrame, raw_col: str = "raw", charset: str = CHARSET) -> DataFrame:
    """Add the line decoded to text."""
    return lines.withColumn("text", F.decode(F.col(raw_col), charset))


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quotes."""
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def split_fields(text: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as an array (short lines pad with NULL).

    ``"`` quotes a field and a doubled quote stands for one quote inside it.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(
        text, schema, {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}
    )
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def widest_header(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no") -> int:
    """Largest header field count over all files (a single number)."""
    headers = decoded(lines.where(F.col(line_col) == 0))
    value = headers.agg(F.max(field_count(F.col("text")))).first()[0]
    return int(value or 0)


def conform_headers(
    lines: DataFrame, width: int | None = None, headers=COURSE_HEADERS, exact_headers=()
) -> DataFrame:
    """Where each standard column sits in each file's header.

    One row per file and standard column: ``position`` is the 0-based index
    of the first header field that matches after trimming, lower-casing and
    removing spaces, ``_`` and ``-`` (accents still matter); ``raw_header`` is
    that field as written. Unmatched columns get NULLs. ``exact_headers`` must
    match as they are, but for white space around them.
    """
    width = width or widest_header(lines)
    fields = decoded(lines.where(F.col("line_no") == 0)).select(
        "file_name", F.posexplode(split_fields(F.col("text"), width)).alias("position", "raw_header")
    ).where(F.col("raw_header").isNotNull())
    exact = F.concat(F.lit("="), F.regexp_replace("raw_header", r"^\s+|\s+$", ""))
    keyed = fields.withColumn("_key", F.explode(F.array(header_key(F.col("raw_header")), exact)))
    keys = [(name, header_key_text(h)) for h, name in headers] + [(name, f"={h}") for h, name in exact_headers]
    standard = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(key).alias("_key")) for name, key in keys])
    wanted = fields.select("file_name").distinct().select("file_name", F.inline(standard))
    first = keyed.groupBy("file_name", "_key").agg(F.min(F.struct("position", "raw_header")).alias("_m"))
    return wanted.join(first, ["file_name", "_key"], "left").select(
        "file_name",
        "column_name",
        F.col("_m.position").cast("int").alias("position"),
        F.col("_m.raw_header").alias("raw_header"),
    )


class HeaderError(ValueError):
    """A raw file lacks a header that the load requires."""


def require_headers(conformed: DataFrame, optional=OPTIONAL_COLUMNS) -> None:
    """Fail if a file lacks the header of a column that is not optional."""
    missing = conformed.where(F.col("position").isNull() & ~F.col("column_name").isin(*optional))
    shown = [tuple(row) for row in missing.select("file_name", "column_name").orderBy("file_name", "column_name").limit(20).collect()]
    if shown:
        raise HeaderError(f"{missing.count()} required headers are missing, e.g. (file, column) {shown}")


def classify_lines(lines: DataFrame, conformed: DataFrame, width: int) -> DataFrame:
    """Data lines with their field array and a status.

    ``status`` is ``blank``, ``long`` (more fields than the file's header,
    dropped), ``short`` (fewer, padded) or ``ok``.
    """
    header_width = (
        decoded(lines.where(F.col("line_no") == 0))
        .select("file_name", field_count(F.col("text")).alias("_header_fields"))
    )
    # One row per file: copied to the lines, so that a large file stays spread out.
    if is_short(lines.where(F.col("line_no") == 0).select("file_name")):
        header_width = F.broadcast(header_width)
    data = decoded(lines.where(F.col("line_no") > 0)).join(header_width, "file_name", "left")
    n = field_count(F.col("text"))
    status = (
        F.when(is_blank(F.col("text")), "blank")
        .when(n > F.col("_header_fields"), "long")
        .when(n < F.col("_header_fields"), "short")
        .otherwise("ok")
    )
    return data.withColumn("status", status)


def positions_per_file(conformed: DataFrame, columns=ALIGNED_COLUMNS) -> DataFrame:
    """One row per file with the position of every standard column."""
    return (
        conformed.groupBy("file_name")
        .pivot("column_name", list(columns))
        .agg(F.first("position"))
        .select("file_name", *[F.col(c).alias(f"_pos_{c}") for c in columns])
    )


def align(classified: DataFrame, conformed: DataFrame, width: int, columns=ALIGNED_COLUMNS) -> DataFrame:
    """Kept data lines as one aligned text row each, MISSING values as NULL."""
    kept = classified.where(F.col("status").isin("ok", "short"))
    fields = split_fields(F.col("text"), width)
    with_fields = kept.select("file_name", "line_no", *[c for c in ("line_id",) if c in kept.columns], fields.alias("_f"))
    positions = positions_per_file(conformed, columns)
    if is_short(conformed.select("file_name").distinct()):
        positions = F.broadcast(positions)
    joined = with_fields.join(positions, "file_name", "left")
    return joined.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[c for c in ("line_id",) if c in kept.columns],
        *[null_if_missing(F.get(F.col("_f"), F.col(f"_pos_{c}"))).alias(c) for c in columns],
    )


def ingest(lines: DataFrame, check: bool = True) -> DataFrame:
    """Read raw course CSV lines into one aligned text table."""
    width = widest_header(lines)
    conformed = conform_headers(lines, width)
    if check:
        require_headers(conformed)
    return align(classify_lines(lines, conformed, width), conformed, width)


def without_last_lines(data: DataFrame, count: int) -> DataFrame:
    """Drop the last ``count`` of the lines that each file still has; line numbers may have gaps.

    Each task passes on ``count`` line numbers per file at most.
    """
    latest = Window.partitionBy("file_name").orderBy(F.desc("line_no"))
    last = data.select("file_name", "line_no").withColumn("_rank", F.row_number().over(latest))
    cut = last.where(F.col("_rank") <= count).groupBy("file_name").agg(F.min("line_no").alias("_cut"))
    if is_short(data.select("file_name").distinct()):
        cut = F.broadcast(cut)
    return data.join(cut, "file_name").where("line_no < _cut").drop("_cut")


def ingest_schools(lines: DataFrame) -> DataFrame:
    """Read raw school CSV lines into one aligned text table, without the files' footers.

    ``row_id`` orders the lines by file name, then line number. A year whose four
    metrics are not all in a file's header is NULL for that file.
    """
    width = widest_header(lines)
    conformed = conform_headers(lines, width, SCHOOL_HEADERS, SCHOOL_METRIC_HEADERS)
    require_headers(conformed, SCHOOL_METRIC_COLUMNS)
    year = F.when(F.col("column_name").isin(*SCHOOL_METRIC_COLUMNS), F.substring_index("column_name", "_", -1))
    of_year = Window.partitionBy("file_name", year)
    whole = F.count("position").over(of_year) == F.count(F.lit(1)).over(of_year)
    conformed = conformed.withColumn("position", F.when(whole, F.col("position")))
    classified = classify_lines(lines, conformed, width).where(F.col("status").isin("ok", "short"))
    columns = [name for _, name in SCHOOL_HEADERS] + list(SCHOOL_METRIC_COLUMNS)
    data = align(without_last_lines(classified, SCHOOL_FOOTER), conformed, width, columns)
    return data.select(F.struct("file_name", "line_no").alias("row_id"), F.col("file_name").alias("source_file"), "line_no", *columns)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Per file: blank, over-long and short lines, and how many are kept."""
    width = widest_header(lines)
    conformed = conform_headers(lines, width)
    c = classify_lines(lines, conformed, width)
    counts = c.groupBy("file_name").agg(
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("status") == "long", 1)).alias("long_lines"),
        F.count(F.when(F.col("status") == "short", 1)).alias("short_lines"),
        F.count(F.when(F.col("status").isin("ok", "short"), 1)).alias("kept_lines"),
    )
    # A file with nothing but a header has a row of zeros.
    return lines.select("file_name").distinct().join(counts, "file_name", "left").na.fill(0)
