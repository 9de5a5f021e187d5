"""Shared helpers of the corpus operators: Arrow batches, words and folds."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelstats.session import shared_dir

#: White space that separates words: the space and the control characters 9 to 13.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The identifier and the text only, with a missing text as an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list | None]], schema: str
) -> DataFrame:
    """Apply a per-batch function that returns one list per column of ``schema``.

    ``make`` is called once in each task, so that models load there once.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            columns = work(batch)
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow
                )

    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it from there.

    Like a checkpoint it cuts the lineage and outlives executors, but it is
    compressed, and later steps read only the columns that they need.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, stored with the column ``row_key``, which is unique also where identifiers are not."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number for each document; a missing identifier gets fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def fold_of(doc_id: int | None, folds: int) -> int:
    """The same fold number, inside a task."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
