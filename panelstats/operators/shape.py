"""Row-level reshaping operators: footers, unpivots, filters and keep-first.

All operators are plain ``DataFrame -> DataFrame`` functions built from
Spark's own relational operators, so they compose with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A list of files up to this length, about 10 MB, may be copied to every executor.
FILE_LIST_LIMIT = 100_000


def is_short(files: DataFrame, limit: int = FILE_LIST_LIMIT) -> bool:
    """Whether a list of files is short enough to broadcast; reads ``limit + 1`` rows at most."""
    return files.limit(limit + 1).count() <= limit


def strip_footer(
    lines: DataFrame,
    footers: DataFrame,
    file_col: str = "source_file",
    line_col: str = "line_no",
    footer_file_col: str = "file_name",
    footer_rows_col: str = "footer_rows",
    only_footer: bool = False,
) -> DataFrame:
    """Drop, per file, the ``footer_rows`` lines with the highest line number.

    With ``only_footer`` those lines are returned instead of the others.

    ``footers`` lists files with their footer size; unlisted files keep every
    line. A file's footer starts after its highest line number minus the
    footer size (line numbers are unique within a file). The highest line
    per file comes from a grouped maximum, reduced in every partition before
    the shuffle. The result has at most one row per listed file and is
    broadcast when the list is short enough, so the lines of a large file
    stay where they are read.
    """
    sizes = footers.where(F.col(footer_rows_col) > 0).select(
        F.col(footer_file_col).alias("_file"), F.col(footer_rows_col).alias("_footer")
    )
    last = lines.groupBy(F.col(file_col).alias("_file")).agg(F.max(line_col).alias("_last"))
    cut = last.join(sizes, "_file").select("_file", (F.col("_last") - F.col("_footer")).alias("_cut"))
    if is_short(sizes):
        cut = F.broadcast(cut)
    in_footer = F.coalesce(F.col(line_col) > F.col("_cut"), F.lit(False))
    return (
        lines.join(cut, F.col(file_col) == F.col("_file"), "left")
        .where(in_footer if only_footer else ~in_footer)
        .drop("_file", "_cut")
    )


def unpivot_periods(
    df: DataFrame,
    ids: Sequence[str],
    periods: Sequence[int],
    measures: Mapping[str, Callable[[int], Column]],
    period_col: str = "year",
) -> DataFrame:
    """Wide to long: one output row per input row and period.

    ``measures`` maps an output name to a function giving that period's
    value expression. All periods come out of one scan through a single
    ``Generate`` node.
    """
    structs = [
        F.struct(
            F.lit(p).cast("int").alias(period_col),
            *[fn(p).alias(name) for name, fn in measures.items()],
        )
        for p in periods
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where every listed column is NULL."""
    return df.na.drop(how="all", subset=list(columns))


def drop_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    return df.na.drop(how="any", subset=list(columns))


def drop_sentinel(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows whose column equals ``value`` exactly; NULL passes."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first whole row per key in the given order.

    NULL key parts compare equal. Spark plans ``row_number() = 1`` as a
    group limit on both sides of the shuffle, so a hot key sends at most one
    row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def mark_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], among: Column, column: str) -> DataFrame:
    """Add whether a row comes after another one of its key, of the rows for which ``among`` holds.

    Where :func:`keep_first` drops rows, this tells which. Other rows get false and
    need a unique ``order``: each of them is a group of its own, however many there are.
    """
    of_key = [F.when(among, F.col(k)).alias(f"_key_{k}") for k in keys]
    alone = [F.when(~among, o).alias(f"_alone_{i}") for i, o in enumerate(F.col(o) if isinstance(o, str) else o for o in order)]
    w = Window.partitionBy(*of_key, *alone).orderBy(*order)
    return df.withColumn(column, among & (F.row_number().over(w) > 1))


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the listed columns."""
    return df.select(*columns).distinct()


def union_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union of frames with the same columns."""
    return union_by_name(frames, allow_missing=False).distinct()
