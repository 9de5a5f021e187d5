"""Stored tables: versions of Parquet folders, and a log that says which ones count.

A table is written to a new folder of its own, ``<table>/version=<name>``, and never
changed there. Adding one line to the log switches all tables that were written
together. Readers follow the last line, so a job that stops while writing leaves the
stored tables as they were. Fact tables are partitioned by ``year``: a change can
replace single years, and the other years stay in the folders they are in.

One job at a time may change the tables of a location. Folders that no longer count are
not removed; :meth:`Store.unused_versions` lists them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = {
    "school_years": ("year",),
    "course_years": ("year",),
    "course_first_rows": ("year",),
}
LOG = "log"
LOG_SCHEMA = "number long, tables array<struct<table string, version string, source string, one_year boolean, year int>>"


def is_missing(error: AnalysisException) -> bool:
    """Whether a table could not be read because nothing has been written there."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class Part:
    """Where a table's rows are: all of them, or those of one year."""

    version: str
    source: str | None = None
    one_year: bool = False
    year: int | None = None

    @property
    def run(self) -> str:
        """The change that wrote it."""
        return self.version.partition("-")[0]


class Store:
    """The tables below one folder, as the last line of its log has them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def last_entry(self) -> tuple[int, dict[str, list[Part]]]:
        """The number of the log's last line, and the parts of each table."""
        try:
            row = self.spark.read.schema(LOG_SCHEMA).json(self.path(LOG)).orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            row = None
        tables: dict[str, list[Part]] = {}
        for entry in row["tables"] if row else []:
            tables.setdefault(entry["table"], []).append(
                Part(entry["version"], entry["source"], bool(entry["one_year"]), entry["year"])
            )
        return (row["number"] if row else 0), tables

    def exists(self, table: str) -> bool:
        return table in self.last_entry()[1]

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Scan a stored table, columns in declared order when a schema is given."""
        return self.change().read(table, schema)

    def change(self) -> Change:
        return Change(self)

    def write(self, table: str, df: DataFrame) -> None:
        """Replace one stored table."""
        change = self.change()
        change.write(table, df)
        change.commit()

    def built_from(self, tables: tuple[str, ...], source: str) -> bool:
        """Whether all ``tables`` were written together from ``source`` and are unchanged since."""
        stored = self.last_entry()[1]
        parts = [part for table in tables for part in stored.get(table, [Part("")])]
        return len({(part.run, part.source) for part in parts}) == 1 and parts[0].source == source

    def unused_versions(self, table: str) -> list[str]:
        """Folders of a table that no longer count, such as replaced or half-written ones.

        They may be removed once no job reads or changes the table.
        """
        used = {part.version for part in self.last_entry()[1].get(table, [])}
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.path(table))
        version = F.regexp_extract(F.col("path"), "/version=([^/]+)/", 1)
        rows = found.select(version.alias("version")).distinct().collect()
        return sorted(f"{self.path(table)}/version={row['version']}" for row in rows if row["version"] not in used)


class Change:
    """New versions of tables that count only once the change is committed."""

    def __init__(self, store: Store):
        self.store = store
        self.number, self.tables = store.last_entry()
        self.run, self.written = f"v{uuid.uuid4().hex}", 0

    def save(self, table: str, df: DataFrame) -> str:
        self.written += 1
        version = f"{self.run}-{self.written}"
        df.write.partitionBy(*PARTITION_COLUMNS.get(table, ())).parquet(f"{self.store.path(table)}/version={version}")
        return version

    def write(self, table: str, df: DataFrame) -> None:
        """Replace a whole table."""
        self.tables[table] = [Part(self.save(table, df))]

    def replace_years(self, table: str, df: DataFrame, years: list[int | None]) -> None:
        """Replace the rows of ``years`` by those of ``df``, if any; other years stay."""
        version = self.save(table, df)
        stay = [part for part in self.tables[table] if not (part.one_year and part.year in years)]
        self.tables[table] = stay + [Part(version, None, True, year) for year in years]

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as this change has it so far."""
        path = self.store.path(table)
        if table not in self.tables:
            raise MissingTable(f"no table {table} is stored below {self.store.location}")
        parts = self.tables[table]
        reader = self.store.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
        found = reader.parquet(*sorted({f"{path}/version={part.version}" for part in parts}))
        if any(part.one_year for part in parts):
            found = found.where(self.counts(parts))
        if schema is None:
            return found.drop("version")
        # Partition folders carry their column; keep its declared type and place.
        return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    @staticmethod
    def counts(parts: list[Part]) -> Column:
        """Which years of which version count; Spark skips the folders of all others."""
        version, year = F.col("version"), F.col("year")
        of_year = [(version == part.version) & year.eqNullSafe(F.lit(part.year)) for part in parts if part.one_year]
        replaced = reduce(Column.__or__, [year.eqNullSafe(F.lit(part.year)) for part in parts if part.one_year])
        whole = [(version == part.version) & ~replaced for part in parts if not part.one_year]
        return reduce(Column.__or__, of_year + whole)

    def commit(self, source: str | None = None) -> None:
        """Switch all written tables at once by adding one line to the log.

        ``source`` names what the tables were built from, if this change built them anew.
        """
        rows = [
            (table, part.version, source if part.run == self.run else part.source, part.one_year, part.year)
            for table, parts in self.tables.items()
            for part in parts
        ]
        line = self.store.spark.createDataFrame([(self.number + 1, rows)], LOG_SCHEMA)
        line.coalesce(1).write.mode("append").json(self.store.path(LOG))


class MissingTable(LookupError):
    """Raised when a table is read or changed that was never stored."""
