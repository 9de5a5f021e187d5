"""A corpus made ready for training, stage by stage.

Toxic documents go, then exact copies and near duplicates. The sources that are
left are mixed towards even weights, and similar documents are packed into
training sequences. Each stage is written and read again before the next, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelstats.llm.curve_packing import packed_along_curve
from panelstats.llm.exact_dedup import without_exact_duplicates
from panelstats.llm.near_duplicates import without_near_duplicates
from panelstats.llm.source_mixing import mixed
from panelstats.llm.toxicity import fit_toxicity, with_toxicity
from panelstats.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, learned from the ``labels`` table."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = with_toxicity(docs, fit_toxicity(docs, labels))
    return scored.where("toxicity < 0.7").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 0.8 of its five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with those of small sources read up to twice."""
    return mixed(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 token ids, as pieces of documents."""
    return packed_along_curve(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
