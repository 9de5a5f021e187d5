"""Whitened principal components of embeddings, from exact variances.

Covariances come by polarisation: the variance of the sum of two dimensions, less the
variances of both, is twice their covariance. Spark adds up exact squares of centred
integers for every dimension and every sum of two; only these totals, whose number
depends on the dimensions and not on the rows, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import map_batches, stored

#: Entries are rounded down to 1 / SCALE and moved by OFFSET, so that vectors are whole numbers.
SCALE, OFFSET = 64, 1_000_000
#: Larger entries count as infinite, since sums of their squares have no exact type.
LARGEST = 2.0**40
COMPONENTS = 16
#: Components with a smaller share of the variance than rounding leaves are no components.
LEAST_SHARE = 1e-12


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries, at least one."""
    all_finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)


def matrix_of(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    """The vectors of a batch as one column each."""
    column = batch.column(name)
    return column.flatten().to_numpy().reshape(len(column), -1).T


def exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` as 64-bit integers if sums of their squares over ``rows`` fit, else as unbounded ones."""
    largest = int(np.abs(values).max(initial=0))
    return values if 4 * largest * largest * max(rows, 1) < 2**63 else values.astype(object)


def column_sums(vectors: DataFrame, width: int, centre: list[int] | None = None) -> dict[tuple[int, int], int]:
    """Exact sums over all rows of ``x``: of each dimension, or of squares around ``centre``.

    With a centre the keys are (i, i) for the squares of a dimension and (i, j) for
    those of the sum of two. Each task passes on one number for each key.
    """
    schema = "i int, j int, total decimal(38,0)"

    def work(batches):
        totals = np.zeros((width, width), object)
        for batch in batches:
            x = matrix_of(batch)
            if centre is None:
                totals[0] += exact(x, x.shape[1]).sum(axis=1)
                continue
            z = exact(x - np.array(centre)[:, None], x.shape[1])
            for i in range(width):
                pairs = z[i:] + z[i]
                pairs[0] = z[i]
                totals[i, i:] += (pairs * pairs).sum(axis=1)
        keys = [(i, j) for i in range(width if centre else 1) for j in range(i if centre else 0, width)]
        columns = [[i for i, _ in keys], [j for _, j in keys], [Decimal(int(totals[key])) for key in keys]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.decimal128(38, 0)))], names=["i", "j", "total"]
        )

    sums = vectors.select("x").mapInArrow(work, schema).groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(row["i"], row["j"]): int(row["total"]) for row in sums.collect()}


@dataclass
class Whitening:
    """Mean and components of ``n`` distinct vectors; ``explained`` is each component's share of the variance."""

    n: int
    sums: list[int]
    centre: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
        """Components of the stored, distinct vectors ``x``, by falling variance."""
        n = vectors.count()
        first = column_sums(vectors, width)
        sums = [first[0, i] for i in range(width)]
        centre = [(2 * total + n) // (2 * n) for total in sums]
        squares = column_sums(vectors, width, centre)
        rest = [total - n * c for total, c in zip(sums, centre)]

        # Variances times n * n are whole numbers, so nothing is lost before the division.
        single = [n * squares[i, i] - rest[i] ** 2 for i in range(width)]
        covariance = np.empty((width, width))
        for i in range(width):
            covariance[i, i] = single[i] / n**2
            for j in range(i + 1, width):
                both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
                covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
        values, axes = np.linalg.eigh(covariance)
        order = np.argsort(-values)[:components]
        trace = sum(single) / n**2
        order = order[values[order] > LEAST_SHARE * trace]
        return cls(n, sums, centre, axes[:, order], values[order], values[order] / trace if trace else values[order])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """One row of component values for each column of ``x``."""
        mean = np.array([(total - self.n * c) / self.n for total, c in zip(self.sums, self.centre)])
        centred = (x - np.array(self.centre)[:, None]) - mean[:, None]
        return centred.T @ self.vectors / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of (n * x - S) ** 2 over the dimensions, exact."""
        z = x - np.array(self.centre)[:, None]
        rest = [total - self.n * c for total, c in zip(self.sums, self.centre)]
        fits = self.n * (int(np.abs(z).max(initial=0)) + 1) < 2**62
        scaled = (z if fits else z.astype(object)) * self.n - np.array(rest, None if fits else object)[:, None]
        scaled = exact(scaled, len(scaled))
        return (scaled * scaled).sum(axis=0)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened fit vectors and the identity, measured on all of them."""
    size = len(model.variances)

    def work(batches):
        total, products, rows = np.zeros(size), np.zeros((size, size)), 0
        for batch in batches:
            white = model.whiten(matrix_of(batch))
            total, products, rows = total + white.sum(axis=0), products + white.T @ white, rows + len(white)
        yield pa.RecordBatch.from_arrays([pa.array([[*total, *products.ravel()]], pa.list_(pa.float64()))], names=["sums"])

    parts = vectors.select("x").mapInArrow(work, "sums array<double>").select(F.posexplode("sums"))
    sums = {row["pos"]: row["total"] for row in parts.groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    mean = np.array([sums[k] for k in range(size)]) / model.n
    products = np.array([sums[size + k] for k in range(size * size)]).reshape(size, size) / model.n
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whitened_components(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Every vector's place along the main components, one row for each component.

    Equal vectors count once when the components are fitted; each row is returned.
    Vectors that are null, empty or hold null or non-finite entries take no part, nor
    do those of another length than most. Components without variance are left out, so
    a table with fewer than two distinct vectors gives no rows, as an empty one does.

    Returns ``vec_id``, ``component`` from 1, ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean in units of 1 / n, exact), ``whitened``,
    ``explained`` and ``identity_error``.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usable = embeddings.where(is_finite(F.col(vector_col)))
    rows = usable.select(F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = lengths["width"]
    rows = rows.where(F.size("x") == width)
    distinct = stored(rows.select("x").distinct())
    model = Whitening.fit(distinct, width, components)
    if not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, model)

    def make():
        def work(batch: pa.RecordBatch) -> list:
            x = matrix_of(batch)
            white = pa.array(model.whiten(x).ravel())
            ends = np.arange(0, len(white) + 1, len(model.variances), dtype=np.int32)
            deviation = pa.array([Decimal(int(d)) for d in model.deviation(x)], pa.decimal128(38, 0))
            return [batch.column("vec_id"), deviation, pa.ListArray.from_arrays(ends, white)]

        return work

    placed = map_batches(rows, make, "vec_id long, deviation decimal(38,0), places array<double>")
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    return placed.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main components of every stored embedding."""
    found = whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
