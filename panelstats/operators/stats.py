"""Grouped statistics, conditional pivots and ordered limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.labels import exact_mean
from panelstats.operators.joins import join_null_safe
from panelstats.session import durable


def exact_median(c: Column | str) -> Column:
    """Exact median, interpolating between the two middle values.

    Spark's ``percentile`` keeps a count per distinct value of the group and
    merges partial buffers across partitions, so its memory follows the
    number of distinct values (a few hundred for scores with one or four
    decimals), not the number of rows. ``group_percentiles`` has no such limit.
    """
    return F.percentile(c, F.lit(0.5))


def group_percentiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """Exact percentiles of groups of any size: ``rows`` and one column per name in ``shares``.

    Distinct values are counted and dealt out in ranges of neighbouring values. Running
    totals over the ranges tell which of them hold the wanted ranks, and only those are
    counted through. So neither memory nor a task grows with the distinct values of a group.

    A percentile between two values is interpolated. NULL values are left out, groups
    without any other value have no row, and NULL keys form a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    # Stored, because a repeated task could otherwise see other ranges.
    counts = durable(counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counts.groupBy(*keys, "_range")
        .agg(F.sum("_n").alias("_size"))
        .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .withColumn("rows", F.sum("_size").over(whole))
    )
    places = {name: F.lit(float(share)) * (F.col("rows") - 1) for name, share in shares.items()}
    ranks = [rank for place in places.values() for rank in (F.floor(place), F.ceil(place))]
    holds = [(rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_size")) for rank in ranks]
    wanted = ranges.where(reduce(Column.__or__, holds))
    up_to = Window.partitionBy(*keys, "_range").orderBy(value)
    counted = join_null_safe(counts, wanted, [*keys, "_range"]).withColumn(
        "_last", F.col("_before") + F.sum("_n").over(up_to) - 1
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_n")), F.col(value)))

    found = {f"_{i}": value_at(rank) for i, rank in enumerate(ranks)}
    values = counted.groupBy(*keys, "rows").agg(*[c.alias(name) for name, c in found.items()])
    out = []
    for i, (name, place) in enumerate(places.items()):
        low, high, part = F.col(f"_{2 * i}"), F.col(f"_{2 * i + 1}"), place - F.floor(place)
        out.append(F.when(low == high, low).otherwise(low * (1 - part) + high * part).alias(name))
    return values.select(*keys, "rows", *out)


def pivot_mean(
    column: str, values: Sequence, measure: str, names: Sequence[str]
) -> list[Column]:
    """Conditional means, one output column per listed value (NULL if none)."""
    out = []
    for v, name in zip(values, names):
        cell = F.when(F.col(column) == F.lit(v), F.col(measure))
        out.append(exact_mean(cell).alias(name))
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order (a ``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Top ``k`` rows per group, numbered from 1, ties broken by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


#: Neighbouring rows that are added up together.
BLOCK_ROWS = 10_000


def with_totals_before(df: DataFrame, group: Sequence[str], order: str, sums: Mapping[str, Column]) -> DataFrame:
    """Add running sums over the rows of the same group that come before each row.

    ``order`` is a whole number that numbers the rows of a group. They are dealt out in
    blocks of neighbouring rows, and one row per block carries the sums on, so that a
    large group is spread over many tasks.
    """
    block = [*group, "_block"]
    blocked = df.withColumn("_block", F.floor(F.col(order) / BLOCK_ROWS))
    rows_before = Window.partitionBy(*block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(*block).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    carried = totals.select(*block, *[F.sum(f"_{name}").over(blocks_before).alias(f"_{name}") for name in sums])
    within = blocked.withColumns({name: F.sum(c).over(rows_before) for name, c in sums.items()}).join(carried, block)
    zero = F.lit(0)
    return within.withColumns(
        {name: F.coalesce(F.col(name), zero) + F.coalesce(F.col(f"_{name}"), zero) for name in sums}
    ).drop("_block", *[f"_{name}" for name in sums])
