"""Exact nearest vectors by inner product with a Voronoi join.

Vectors belong to the cell of their nearest pivot. For a query q and a vector
x in the cell of pivot p, q.x is at most q.p + |q| * radius and at least
q.p - |q| * radius. A query is first solved in its most promising cell. Its
lowest score found there then rules out all cells whose upper bound is lower,
and only the rest get a copy of the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelstats.session import durable

#: Vectors in one block of a cell, the unit that a task searches.
BLOCK = 4096
#: Pivots are drawn from at most so many vectors.
SAMPLE = 20_000


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` and rounded down, as doubles.

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    finite = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
    )


def choose_pivots(rows: DataFrame, pivots: int) -> np.ndarray:
    """Spread vectors from a bounded sample: each is far from those chosen before it."""
    sample = rows.orderBy(F.xxhash64("vec_id", "v")).limit(SAMPLE).select("v").toPandas()["v"]
    if not len(sample):
        return np.zeros((0, 0))
    points = np.stack(sample.to_numpy())
    chosen = [0]
    gaps = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(pivots, len(points)) and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def nearest_vectors(
    data: DataFrame,
    queries: DataFrame,
    k: int = 20,
    pivots: int = 64,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of ``data`` with the highest inner product for each query.

    Components are compared as whole numbers, ``floor(scale * x)``. A query never
    finds a row with its own identifier. Ties go to the smaller identifier; a
    query with fewer than ``k`` candidates gets them all. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Vectors without finite components
    take no part. All vectors must have the same length. Queries that repeat an
    identifier count once; repeated data rows are candidates each.
    """
    spark = data.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    rows = scaled(data, id_col, vector_col, scale)
    asked = scaled(queries, id_col, vector_col, scale).dropDuplicates(["vec_id"])
    centres = choose_pivots(rows, pivots)
    if not centres.size:
        return spark.createDataFrame([], schema)
    half_norms = (centres**2).sum(1) / 2

    @F.pandas_udf("struct<cell int, distance double>")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"cell": pd.Series([], dtype="int32"), "distance": pd.Series([], dtype="float64")})
                continue
            points = np.stack(batch.to_numpy())
            cells = (points @ centres.T - half_norms).argmax(1)
            yield pd.DataFrame({"cell": cells.astype("int32"), "distance": np.sqrt(((points - centres[cells]) ** 2).sum(1))})

    placed = durable(rows.withColumn("near", cell_of("v")).select("vec_id", "v", "near.*"))
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    # One row per pivot. Large cells are searched in blocks, dealt by a hash of the row.
    cells = summary["cell"].to_numpy()
    blocks = np.maximum(1, -(-summary["n"].to_numpy() // BLOCK))
    radius = summary["radius"].to_numpy() * (1 + 1e-9) + 1e-6
    block_counts = F.create_map(*[F.lit(int(x)) for pair in zip(cells, blocks) for x in pair])
    stored = placed.select(
        "cell", F.pmod(F.xxhash64("vec_id", "v"), block_counts[F.col("cell")]).cast("int").alias("block"), "vec_id", "v"
    )

    @F.pandas_udf("array<struct<cell int, block int>>")
    def cells_to_search(v: pd.Series, lowest: pd.Series, first: pd.Series) -> pd.Series:
        """The first cell if no lowest score is known yet, else all others that can reach it."""
        found = []
        for q, least, done in zip(v, lowest, first):
            middle = centres[cells] @ q
            reach = middle + np.sqrt(q @ q) * radius
            if done < 0:
                wanted = [int(reach.argmax())]
            else:
                wanted = [i for i in np.flatnonzero(~(reach < least)) if cells[i] != done]
            found.append([{"cell": int(cells[i]), "block": b} for i in wanted for b in range(blocks[i])])
        return pd.Series(found)

    def search(key: tuple, data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(data) and len(asked):
            data = data.sort_values("vec_id")
            ids, points = data["vec_id"].to_numpy(), np.stack(data["v"].to_numpy()).T
            for at in range(0, len(asked), 512):
                part = asked.iloc[at : at + 512]
                scores = np.stack(part["v"].to_numpy()) @ points
                for query, least, row in zip(part["query_id"], part["lowest"], scores):
                    use = np.flatnonzero((ids != query) & ~(row < least))
                    if len(use) > k:
                        edge = np.partition(row[use], len(use) - k)[len(use) - k]
                        use = use[row[use] >= edge]
                        use = use[np.argsort(-row[use], kind="stable")][:k]
                    out["query_id"] += [query] * len(use)
                    out["vec_id"] += ids[use].tolist()
                    out["score"] += row[use].astype("int64").tolist()
        return pd.DataFrame(out).astype("int64")

    def solve(asked: DataFrame) -> DataFrame:
        sent = asked.withColumn("to", F.explode(cells_to_search("v", "lowest", "first"))).select(
            "query_id", "v", "lowest", "to.*"
        )
        return (
            stored.groupBy("cell", "block")
            .cogroup(sent.groupBy("cell", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long")
        )

    asked = asked.select(F.col("vec_id").alias("query_id"), "v")
    first = durable(solve(asked.select("*", F.lit(None).cast("double").alias("lowest"), F.lit(-1).alias("first"))))
    # With k scores known, the lowest of the best k is a floor for all others.
    best = first.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list("score"), False), 1, k).alias("best"))
    lowest = best.select("query_id", F.when(F.size("best") == k, F.col("best")[k - 1]).cast("double").alias("lowest"))

    @F.pandas_udf("int")
    def first_cell(v: pd.Series) -> pd.Series:
        return pd.Series([int(cells[(centres[cells] @ q + np.sqrt(q @ q) * radius).argmax()]) for q in v])

    rest = solve(asked.join(lowest, "query_id", "left").withColumn("first", first_cell("v")))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(rest).withColumn("rank", order).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors for every 20th row of the embeddings table."""
    data = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(data, data.where("vec_id % 20 = 0"))
