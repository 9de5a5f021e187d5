"""Readers for the raw release tables and the state dictionary.

Raw releases arrive as Parquet tables whose columns are all text (except
ordinals), one table per kind of file:

* ``school_rows``   – wide school result lines, one row per file line
* ``course_rows``   – yearly graduate-exam course lines
* ``course_lines``  – the same course files as raw ISO-8859-1 bytes per line
* ``school_lines``  – school files in the same form
* ``release_files`` – manifest of delivered files (kind, year, footer size)
* ``state_codes``   – the 27 state codes and names

Readers only build lazy scans; column pruning and filters reach the Parquet
reader through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHOOL_YEARS = (2017, 2019, 2021, 2023)
SCHOOL_METRICS = ("score", "math", "language", "standard")

RAW_TABLES = ("school_rows", "course_rows", "course_lines", "school_lines", "release_files", "state_codes", "course_corrections", "school_census")


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


# Declared schemas of the raw tables: reading with them skips schema
# inference on the driver and fixes the types whatever the files say.
RAW_SCHEMAS = {
    "school_rows": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            *_text("school_code", "school_name", "network", "state_code", "municipality"),
            *_text(*[f"{m}_{y}" for y in SCHOOL_YEARS for m in SCHOOL_METRICS]),
        ]
    ),
    "course_rows": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            *_text(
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
            ),
        ]
    ),
    "course_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("raw", T.BinaryType()),
        ]
    ),
    "release_files": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("release_year", T.IntegerType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("encoding", T.StringType()),
            T.StructField("separator", T.StringType()),
            T.StructField("footer_rows", T.IntegerType()),
        ]
    ),
    "state_codes": T.StructType(_text("state_code", "state_name")),
}

RAW_SCHEMAS["school_lines"] = RAW_SCHEMAS["course_lines"]
# A corrected delivery has the columns of the first one.
RAW_SCHEMAS["course_corrections"] = RAW_SCHEMAS["course_rows"]
RAW_SCHEMAS["school_census"] = T.StructType(
    [*_text("school_code"), *[T.StructField(f"pupils_{y}", T.IntegerType()) for y in SCHOOL_YEARS]]
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazy scan of one raw table under ``source_dir`` with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


class Sources:
    """The raw tables of one delivery folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._scans: dict[str, DataFrame] = {}

    def replacing(self, **frames: DataFrame) -> "Sources":
        """The same folder with some raw tables replaced by the given frames."""
        out = Sources(self.spark, self.source_dir)
        out._scans.update(self._scans)
        out._scans.update(frames)
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            if name not in self._scans:
                self._scans[name] = read_raw(self.spark, self.source_dir, name)
            return self._scans[name]
        raise AttributeError(name)
