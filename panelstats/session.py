"""Where durable intermediate data lives.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep stored
tables under the shared folder that the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local
session without it gets a private scratch folder, which is what tests use.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="panelstats-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def default_location(spark: SparkSession, name: str = "warehouse") -> str:
    """A folder for stored tables inside the shared checkpoint folder.

    A session may set ``spark.panelstats.location`` to keep tables elsewhere.
    """
    configured = spark.conf.get("spark.panelstats.location", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/panelstats/{name}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint this survives the loss of an executor, because
    the blocks live on shared storage rather than on the executor's disk.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
