"""Structured Streaming versions of the loads and ingest.

Raw rows arrive as files in a folder (one Parquet file per delivery or
part). Each job is a ``readStream`` over that folder with ``foreachBatch``
doing the work of the batch load on the micro-batch. Exactly-once results
across restarts come from two rules:

* every table a batch writes is partitioned by ``batch_id`` and written with
  dynamic partition overwrite, so a batch replayed after a failure replaces
  its own output instead of adding to it;
* state carried between batches (the first row of every key, held-back
  footer lines, running totals) is read only from earlier batches'
  partitions.

Rows arrive in ``row_id`` order, as files are delivered. A key's first row
is therefore the first row in the earliest batch holding the key; later
batches only add keys they have not seen before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.labels import mean_rounded
from panelstats.plans import loads
from panelstats.plans.audits import course_quarantine
from panelstats.session import durable
from panelstats.sources import csv_lines
from panelstats.sources.store import is_missing
from panelstats.sources.tables import RAW_SCHEMAS

BATCH = "batch_id"
#: Files that one micro-batch takes at most. Few large batches read earlier rows less often.
FILES_PER_BATCH = 1000
#: Folders that the first rows of one year are dealt to by a hash of their key. Stored tables
#: keep the number they began with, so a change needs a new state folder.
KEY_BUCKETS = 16


def _with_batch(schema):
    """A copy of ``schema`` (a StructType or DDL text) with the batch column."""
    if isinstance(schema, str):
        return schema if BATCH in schema else f"{schema}, {BATCH} bigint"
    if BATCH in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


class BatchTables:
    """Tables partitioned by micro-batch under one state folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def put(self, name: str, df: DataFrame, batch_id: int, parts: Sequence[str] = ()) -> None:
        """Write this batch's rows of a table, replacing a replayed batch.

        ``parts`` names columns that later batches choose their rows by.
        """
        if parts:
            # Rows of one folder come together, so that a batch writes few files.
            df = df.hint("rebalance", *parts)
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *parts)
            .parquet(self.path(name))
        )

    def before(self, name: str, batch_id: int, schema) -> DataFrame:
        """Rows written by batches before ``batch_id`` (empty if none)."""
        return self._of_batches(name, F.col(BATCH) < batch_id, schema)

    def written(self, name: str, batch_id: int, schema) -> DataFrame:
        """Rows written by the batch itself (empty if none)."""
        return self._of_batches(name, F.col(BATCH) == batch_id, schema)

    def _of_batches(self, name: str, batches: Column, schema) -> DataFrame:
        full = _with_batch(schema)
        try:
            df = self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], full).drop(BATCH)
        return df.where(batches).drop(BATCH)

    def latest_before(self, name: str, batch_id: int, schema) -> DataFrame:
        """The snapshot written by the last batch before ``batch_id``."""
        full = _with_batch(schema)
        try:
            df = self.spark.read.schema(full).parquet(self.path(name)).where(F.col(BATCH) < batch_id)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], full).drop(BATCH)
        last = df.agg(F.max(BATCH)).first()[0]
        if last is None:
            return df.limit(0).drop(BATCH)
        return df.where(F.col(BATCH) == last).drop(BATCH)

    def read(self, name: str, schema) -> DataFrame:
        full = _with_batch(schema)
        try:
            return self.spark.read.schema(full).parquet(self.path(name)).drop(BATCH)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], _with_batch(schema)).drop(BATCH)


def stream_source(spark: SparkSession, folder: str, table: str, files_per_batch: int) -> DataFrame:
    """Rows of ``<table>*.parquet`` as a stream, single files and folders of part files alike."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{table}*.parquet")
    )


def run_available(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source makes."""
    query = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ courses

LEDGER_SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), *loads.COURSE_YEARS_SCHEMA.fields])
COURSE_KEY = list(loads.COURSE_KEY)


class FirstRows:
    """The first row of every key over all batches, in folders by year and a hash of the key.

    A batch reads the folders that its own keys can be in, and no others. ``keys`` hold
    ``year``; ``schema`` has the keys and ``row_id``.
    """

    PARTS = ("year", "key_bucket")

    def __init__(self, tables: BatchTables, name: str, schema: T.StructType, keys: Sequence[str]):
        self.tables, self.name, self.schema, self.keys = tables, name, schema, list(keys)
        self.stored_schema = T.StructType([*schema.fields, T.StructField("key_bucket", T.IntegerType())])

    def bucketed(self, rows: DataFrame) -> DataFrame:
        key = F.xxhash64(*[F.col(k).cast("string") for k in self.keys if k != "year"])
        return rows.withColumn("key_bucket", F.pmod(key, F.lit(KEY_BUCKETS)).cast("int"))

    def near(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stored rows of earlier batches in the folders of the keys in ``rows``."""
        stored = self.tables.before(self.name, batch_id, self.stored_schema)
        # One row per year, with at most KEY_BUCKETS numbers.
        folders = self.bucketed(rows).groupBy("year").agg(F.collect_set("key_bucket").alias("buckets")).collect()
        chosen = [F.col("year").eqNullSafe(F.lit(r["year"])) & F.col("key_bucket").isin(r["buckets"]) for r in folders]
        return stored.where(reduce(Column.__or__, chosen, F.lit(False))).drop("key_bucket")

    def new(self, winners: DataFrame, batch_id: int) -> DataFrame:
        """The batch's first row per key, unless an earlier batch stored one that comes before it."""
        return earlier_rows(winners, self.near(winners, batch_id), self.keys)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        self.tables.put(self.name, self.bucketed(rows.select(*self.schema.fieldNames())), batch_id, self.PARTS)

    def add(self, winners: DataFrame, batch_id: int) -> DataFrame:
        """Store what is :meth:`new` of the batch's first rows, and return it as stored.

        Without rows of earlier batches all are new, so they go to their folders unmatched.
        """
        if self.tables.before(self.name, batch_id, self.stored_schema).isEmpty():
            self.put(winners, batch_id)
        else:
            winners = winners.cache()
            self.put(self.new(winners, batch_id), batch_id)
            winners.unpersist()
        return self.tables.written(self.name, batch_id, self.stored_schema).drop("key_bucket")

    def read(self) -> DataFrame:
        """All stored rows: a key has several if its first row arrived late."""
        return self.tables.read(self.name, self.stored_schema).drop("key_bucket")


def course_first_rows(tables: BatchTables) -> FirstRows:
    return FirstRows(tables, "course_first_rows", LEDGER_SCHEMA, COURSE_KEY)


def school_first_rows(tables: BatchTables) -> FirstRows:
    return FirstRows(tables, "school_first_rows", FIRST_SCHOOL_SCHEMA, loads.SCHOOL_KEY)


def earlier_rows(winners: DataFrame, ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch's first row per key, unless the ledger has one with a smaller ``row_id``.

    Files need not arrive in row order, so a later batch can hold a key's first row.
    """
    seen = ledger.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min("row_id").alias("_seen"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    new = winners.join(seen, same, "left").where(F.col("_seen").isNull() | (F.col("row_id") < F.col("_seen")))
    return new.drop("_seen", *[f"_{k}" for k in keys])


def current_course_years(tables: BatchTables) -> DataFrame:
    """The stored offerings: the first row of each key over all batches so far."""
    return loads.course_years_from_winners(loads.course_winners(course_first_rows(tables).read()))


def course_batch(tables: BatchTables, states: DataFrame) -> Callable[[DataFrame, int], None]:
    """The per-batch work of the streaming course load."""

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = loads.course_typed(loads.course_graded(batch))
        # Only stored columns, so that no others are shuffled or kept for a second use.
        winners = loads.course_winners(loads.project(typed, LEDGER_SCHEMA))
        new = course_first_rows(tables).add(winners, batch_id)
        # Rows of keys already stored by an earlier batch count as duplicates.
        dropped = course_quarantine(batch, new.select("row_id", "municipality")).select(
            "row_id", "source_file", "reason"
        )
        tables.put("course_quarantine", dropped, batch_id)

    return process


def stream_course_years(spark: SparkSession, folder: str, states: DataFrame, location: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep course_years current from a stream of raw course rows."""
    tables = BatchTables(spark, f"{location}/state")
    run_available(stream_source(spark, folder, "course_rows", files_per_batch), course_batch(tables, states), f"{location}/checkpoint")
    return current_course_years(tables)


def state_course_means(spark: SparkSession, location: str) -> DataFrame:
    """Offerings and mean grade per state code over all batches so far."""
    stored = current_course_years(BatchTables(spark, f"{location}/state")).where(F.col("score").isNotNull())
    return stored.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("offerings"), mean_rounded("score").alias("mean_score")
    )


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# ------------------------------------------------------------------ schools

SCHOOL_LINE_SCHEMA = RAW_SCHEMAS["school_rows"]
PROGRESS_SCHEMA = "source_file string, last_line int"


def school_batch(tables: BatchTables, release_files: DataFrame) -> Callable[[DataFrame, int], None]:
    """The per-batch work of the streaming school load.

    A line is released once a line at least ``footer_rows`` further down
    its file has arrived, so footer lines are held back and never loaded.
    """
    footers = release_files.select(
        F.col("file_name").alias("source_file"), F.coalesce("footer_rows", F.lit(0)).alias("_footer")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = tables.latest_before("school_held", batch_id, SCHOOL_LINE_SCHEMA)
        progress = tables.latest_before("school_progress", batch_id, _schema(spark, PROGRESS_SCHEMA))
        lines = held.unionByName(batch.select(*SCHOOL_LINE_SCHEMA.fieldNames()))
        last = (
            progress.unionByName(batch.groupBy("source_file").agg(F.max("line_no").alias("last_line")))
            .groupBy("source_file")
            .agg(F.max("last_line").alias("last_line"))
        ).cache()
        marked = lines.join(last, "source_file", "left").join(footers, "source_file", "left").withColumn(
            "_safe", F.col("line_no") <= F.col("last_line") - F.coalesce("_footer", F.lit(0))
        )
        released = marked.where("_safe").select(*SCHOOL_LINE_SCHEMA.fieldNames())
        tables.put("school_held", marked.where(~F.col("_safe")).select(*SCHOOL_LINE_SCHEMA.fieldNames()), batch_id)
        tables.put("school_progress", last, batch_id)
        winners = loads.school_winners(loads.school_candidates(loads.school_long(released)))
        school_first_rows(tables).add(winners, batch_id)
        last.unpersist()

    return process


PROGRESS_COLUMNS = ("progress_1", "progress_2", "progress_3", "progress_4")
FIRST_SCHOOL_SCHEMA = (
    T.StructType()
    .add("row_id", "long")
    .add("school_code", "string")
    .add("school_name", "string")
    .add("network", "string")
    .add("state_code", "string")
    .add("municipality", "string")
    .add("year", "integer")
    .add("score", "double")
    .add("math_score", "double")
    .add("language_score", "double")
    .add("standard_score", "double")
)

def stream_school_years(spark: SparkSession, folder: str, release_files: DataFrame, location: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load school result lines as they arrive into school_years."""
    tables = BatchTables(spark, f"{location}/state")
    run_available(
        stream_source(spark, folder, "school_rows", files_per_batch), school_batch(tables, release_files), f"{location}/checkpoint"
    )
    first = loads.school_winners(school_first_rows(tables).read())
    return loads.school_years_from_winners(first).drop(*PROGRESS_COLUMNS)


# ------------------------------------------------------------------ raw CSV

LINE_SCHEMA = RAW_SCHEMAS["course_lines"]
ALIGNED_SCHEMA = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in csv_lines.ALIGNED_COLUMNS)


def lines_batch(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """The per-batch work of the streaming CSV ingest.

    Lines that arrive before their file's header wait for it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_SCHEMA.fieldNames()).cache()
        new_headers, data = lines.where("line_no = 0"), lines.where("line_no > 0")
        # Kept apart from the table of headers, which changes below.
        headers = durable(tables.before("headers", batch_id, LINE_SCHEMA).unionByName(new_headers))
        width = csv_lines.widest_header(headers)
        tables.put("headers", new_headers, batch_id)
        tables.put("waiting_lines", data.join(headers.select("file_name"), "file_name", "left_anti"), batch_id)
        if width > 0:
            conformed = csv_lines.conform_headers(headers, width)
            csv_lines.require_headers(conformed)
            # A file's header comes once, and its waiting lines go on with it.
            waited = tables.before("waiting_lines", batch_id, LINE_SCHEMA)
            ready = data.join(headers.select("file_name"), "file_name", "left_semi").unionByName(
                waited.join(new_headers.select("file_name"), "file_name", "left_semi")
            )
            classified = csv_lines.classify_lines(headers.unionByName(ready), conformed, width).cache()
            set_aside = classified.where(F.col("status").isin("blank", "long")).select("file_name", "line_no", "status")
            tables.put("line_quarantine", set_aside, batch_id)
            tables.put("aligned", csv_lines.align(classified, conformed, width).drop("line_id"), batch_id)
            classified.unpersist()
        lines.unpersist()

    return process


def stream_course_lines(spark: SparkSession, folder: str, location: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest raw course CSV lines as they arrive."""
    tables = BatchTables(spark, f"{location}/state")
    run_available(stream_source(spark, folder, "course_lines", files_per_batch), lines_batch(tables), f"{location}/checkpoint")
    return tables.read("aligned", _schema(spark, ALIGNED_SCHEMA))


# ------------------------------------------------------------------ files

ARRIVAL_SCHEMA = (
    "file_name string, kind string, received_at timestamp_ntz, lines bigint, footer_rows int, data_lines bigint"
)


def arrivals_batch(
    tables: BatchTables, school_rows: DataFrame, course_rows: DataFrame, course_lines: DataFrame
) -> Callable[[DataFrame, int], None]:
    """Process each delivered file once: count its lines into the ledger."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = tables.before("processed_files", batch_id, _schema(spark, ARRIVAL_SCHEMA)).select("file_name")
        files = (
            batch.where(F.col("kind").isin("school_results", "course_results", "course_raw"))
            .dropDuplicates(["file_name"])
            .join(done, "file_name", "left_anti")
        )
        counts = (
            school_rows.select(F.col("source_file").alias("file_name"))
            .unionByName(course_rows.select(F.col("source_file").alias("file_name")))
            .join(files.select("file_name"), "file_name", "left_semi")
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        raw_counts = (
            course_lines.join(files.select("file_name"), "file_name", "left_semi")
            .groupBy("file_name")
            .agg((F.count(F.lit(1)) - 1).alias("_lines"))
        )
        ledger = (
            files.join(counts, "file_name", "left")
            .join(raw_counts, "file_name", "left")
            .select(
                "file_name",
                "kind",
                "received_at",
                F.when(F.col("kind") == "course_raw", F.coalesce("_lines", F.lit(0)))
                .otherwise(F.coalesce("_rows", F.lit(0)))
                .cast("bigint")
                .alias("lines"),
                F.when(F.col("kind") == "course_raw", F.lit(0))
                .otherwise(F.coalesce("footer_rows", F.lit(0)))
                .cast("int")
                .alias("footer_rows"),
            )
            .withColumn("data_lines", (F.col("lines") - F.col("footer_rows")).cast("bigint"))
        )
        tables.put("processed_files", ledger, batch_id)

    return process


def stream_file_arrivals(
    spark: SparkSession,
    folder: str,
    school_rows: DataFrame,
    course_rows: DataFrame,
    course_lines: DataFrame,
    location: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process delivered files in arrival order, each once, into a ledger."""
    tables = BatchTables(spark, f"{location}/state")
    run_available(
        stream_source(spark, folder, "release_files", files_per_batch),
        arrivals_batch(tables, school_rows, course_rows, course_lines),
        f"{location}/checkpoint",
    )
    return tables.read("processed_files", _schema(spark, ARRIVAL_SCHEMA))
