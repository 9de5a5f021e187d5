"""Exact deduplication with keyed streaming state.

A stream of text digests is grouped in a disk-backed state store that never
expires. Each digest keeps the identifier and length of the best text, the
locator of its content and the number of texts. Rows that share a digest are
then compared with the kept text character by character.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import with_row_keys
from panelstats.session import durable, shared_dir

#: Characters that do not count when texts are compared: the space and 9 to 13.
IGNORED = " \t\n\x0b\x0c\r"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKS_DB,
    # Each partition has a small store: without this, space reserved for logs outgrows the data.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: The same result over a table of documents with unique identifiers.
EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       sha256(content) AS text_sha256
FROM rows
WINDOW best AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def content_of(text: Column) -> Column:
    """The text without white space."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def digest_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored digests below ``folder`` as a stream with keyed state.

    Each digest keeps its number of texts and the best row: most characters,
    then smallest identifier, a missing one last. The state lives in RocksDB on
    the executors' disks, backed up below ``folder``.
    """
    digests = f"{folder}/digests"
    stream = spark.readStream.schema(spark.read.parquet(digests).schema).parquet(digests)
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    state = stream.groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("texts"))
    written = []

    def store(groups: DataFrame, batch_id: int) -> None:
        groups.write.mode("overwrite").parquet(f"{folder}/groups-{batch_id}")
        written.append(f"{folder}/groups-{batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(store)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    if written:
        return spark.read.parquet(written[-1])
    empty = spark.read.parquet(digests).groupBy("digest")
    return empty.agg(F.min(rank).alias("best"), F.count("*").alias("texts"))


def exact_duplicates(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are identical without white space; a null text is
    an empty one. Of equal texts the one with most characters stays, then the
    smallest identifier. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``. Exactly one row of a group is kept, also among
    repeated rows. An empty table gives an empty result.

    ``row_col`` names a stored column that is unique for each row. It is returned
    as ``row``, since identifiers can be missing or repeated.

    Should two different texts share a digest, they are told apart by content.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/exact-dedup-{uuid.uuid4().hex}"
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("chars"),
        content_of(F.col(text_col)).alias("content"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
    ).withColumn("digest", digest(F.col("content")))
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest", *(["row"] if row_col else [])]
    rows = texts.drop("content")
    rows.write.parquet(f"{folder}/digests")
    rows, groups = spark.read.parquet(f"{folder}/digests"), digest_groups(spark, folder)

    repeated = groups.where("texts > 1").select("digest", "best")
    kept_texts = durable(
        texts.join(repeated, "digest")
        .where(F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("chars") == -F.col("best.shorter")))
        .select("digest", F.col("content").alias("kept_content"))
        .dropDuplicates(["digest"])
    )
    clashes = durable(
        texts.join(kept_texts, "digest").where("content != kept_content").select("digest").distinct()
    )
    judged = {
        "keep_id": F.col("best.doc_id"),
        "group_size": F.col("texts"),
        "kept": F.col("row") == F.col("best.row"),
    }
    found = rows.join(groups, "digest").withColumns(judged).select(columns)
    if clashes.isEmpty():
        return found
    by_content = durable(texts.join(clashes, "digest", "left_semi"))
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    apart = by_content.groupBy("digest", "content").agg(F.min(rank).alias("best"), F.count("*").alias("texts"))
    return found.join(clashes, "digest", "left_anti").select(columns).unionByName(
        by_content.join(apart, ["digest", "content"]).withColumns(judged).select(columns)
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, whatever identifiers the rows have."""
    rows = with_row_keys(docs)
    kept = exact_duplicates(rows, row_col="row_key").where("kept").select(F.col("row").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus with the copy that stays."""
    found = exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumnRenamed("digest", "text_sha256")
