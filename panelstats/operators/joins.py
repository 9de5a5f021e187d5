"""Lookups and key matching between facts and dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.functions.parsing import canonical_code

# The state dictionary has one row per federative unit (27); anything much
# larger is not a dictionary and must not be broadcast blindly.
STATE_TABLE_LIMIT = 1000


def checked_dictionary(mapping: DataFrame, limit: int = STATE_TABLE_LIMIT) -> DataFrame:
    """Mark a dictionary for broadcast once its size is proven small.

    The count reads at most ``limit + 1`` rows. A larger mapping is returned
    without the hint, so the join that uses it shuffles both sides on the
    key instead of copying an unbounded table to every executor.
    """
    if mapping.limit(limit + 1).count() > limit:
        return mapping
    return F.broadcast(mapping)


def keep_matching(fact: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows whose key exists in the dimension (a semi-join)."""
    return fact.join(dim.select(*keys), list(keys), "left_semi")


def with_state_name(
    df: DataFrame,
    states: DataFrame,
    code_col: str = "state_code",
    out_col: str = "state_name",
) -> DataFrame:
    """Add the state name of the trimmed, upper-cased code.

    The stored code keeps its raw text; an unknown or NULL code gives NULL.
    ``states`` is the fixed state dictionary, broadcast after a size check.
    """
    names = checked_dictionary(
        states.select(F.col("state_code").alias("_canon"), F.col("state_name").alias(out_col))
    )
    return df.join(names, canonical_code(F.col(code_col)) == F.col("_canon"), "left").drop("_canon")


def unknown_codes(df: DataFrame, states: DataFrame, code_col: str = "state_code") -> DataFrame:
    """Rows whose code is NULL or does not resolve to a known state."""
    names = checked_dictionary(states.select(F.col("state_code").alias("_canon")))
    return df.join(names, canonical_code(F.col(code_col)) == F.col("_canon"), "left_anti")


def lookup_label(
    df: DataFrame, dim: DataFrame, key: str, label: str, out_col: str | None = None
) -> DataFrame:
    """Attach one label per key from a dimension with many rows per key.

    The dimension is first reduced to one row per key, so the join never
    multiplies rows; an unmatched key gets NULL. Spark's adaptive planner
    broadcasts the reduced side when its measured size allows.
    """
    out_col = out_col or label
    one = dim.groupBy(F.col(key).alias("_key")).agg(F.min(label).alias(out_col))
    return df.join(one, df[key].eqNullSafe(one["_key"]), "left").drop("_key")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
