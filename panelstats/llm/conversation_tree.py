"""Prefix tree of conversations, built by collapsing whole sequences.

Identical conversations become one weighted sequence with a list of those that end
there. Sequences that are proper prefixes of others are no leaves. The weighted
prefixes of the distinct sequences are then added up into the nodes of the tree.

A prefix is known by its length and by sums over its turns, where each turn gives 128
bits of a digest of its place and content. A prefix's parent thus needs no second search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelstats.llm.texts import stored

WORDS = ("w0", "w1", "w2", "w3")
#: Turns of one conversation, and identifiers of one list, that are worked on together.
PIECE = 1024
#: A conversation starts with up to FIRST_TURNS - 1 turns of the first one of its GROUP.
GROUP, FIRST_TURNS = 5, 9


def running_sums(rows: DataFrame, group: str, order: str, columns: Sequence[str], first: int = 0) -> DataFrame:
    """Replace ``columns`` by their sums over the rows of ``group`` up to each row.

    ``order`` is a whole number, unique in its group and not below ``first``. A group is
    dealt out in pieces, and only the pieces' totals are added up together.
    """
    rows = rows.withColumn("_piece", F.floor((F.col(order) - first) / PIECE))
    until = Window.partitionBy(group, "_piece").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_piece").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = totals.select(group, "_piece", *[F.sum(c).over(before).alias(f"_{c}") for c in columns]).where("_piece > 0")
    sums = {c: F.sum(c).over(until) for c in columns}
    found = rows.withColumns(sums).join(earlier, [group, "_piece"], "left")
    return found.withColumns({c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in columns}).drop(
        "_piece", *[f"_{c}" for c in columns]
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns by their place from 0, with a digest of role and text and the text's bytes.

    Turns are in order of their number, null first, then of role and text. Null roles
    and texts are empty. Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.struct(role.alias("role"), F.substring(text, 1, 64).alias("start")).alias("tie"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    # A long conversation is numbered in pieces; turns without a number come first.
    turns = turns.withColumn("_piece", F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(2**62))))
    place = F.row_number().over(Window.partitionBy("conv_id", "_piece").orderBy(F.asc_nulls_first("turn"), "tie", "content"))
    before = Window.partitionBy("conv_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "_piece").agg(F.count("*").alias("_n"))
    earlier = sizes.select("conv_id", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return turns.withColumn("place", place).join(earlier, ["conv_id", "_piece"]).select(
        "conv_id", (F.col("place") - 1 + F.col("_before")).alias("place"), "content", "bytes"
    )


def rebuilt_turns(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with the first turns of their group's first one in place of their own.

    Returns all conversations (``conv_id``), also those left without a turn, and the
    turns with their ``depth`` from 1.
    """
    sizes = numbered.groupBy("conv_id").agg(F.count("*").alias("turns"))
    group = F.col("conv_id") - F.col("conv_id") % GROUP
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % FIRST_TURNS
    firsts = sizes.select(F.col("conv_id").alias("source"), F.col("turns").alias("source_turns"))
    found = F.least("taken", F.coalesce("source_turns", F.lit(0)))
    convs = stored(
        sizes.select("conv_id", group.alias("source"), taken.alias("taken"))
        .join(firsts, "source", "left")
        .select("conv_id", "source", "taken", found.alias("found"))
    )
    heads = numbered.where(F.col("place") < FIRST_TURNS - 1).withColumnRenamed("conv_id", "source")
    heads = heads.join(convs, "source").where("place < taken").select("conv_id", (F.col("place") + 1).alias("depth"), "content", "bytes")
    own = numbered.join(convs, "conv_id").where("place >= taken")
    own = own.select("conv_id", (F.col("place") - F.col("taken") + F.col("found") + 1).alias("depth"), "content", "bytes")
    return convs.select("conv_id"), heads.unionByName(own)


def prefix_sums(turns: DataFrame) -> DataFrame:
    """Each turn's ``node``, the prefix that it ends, and that prefix's ``parent``."""
    digest = F.sha2(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("content")), 256)
    own = {w: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k, w in enumerate(WORDS)}
    steps = turns.withColumn("digest", digest).withColumns(own).drop("digest", "content")
    steps = steps.withColumns({f"own_{w}": F.col(w) for w in WORDS})
    sums = running_sums(steps, "conv_id", "depth", WORDS, first=1)
    parent = F.struct((F.col("depth") - 1).alias("depth"), *[(F.col(w) - F.col(f"own_{w}")).alias(w) for w in WORDS])
    return sums.select("conv_id", "bytes", F.struct("depth", *WORDS).alias("node"), parent.alias("parent"))


def root_node() -> Column:
    return F.struct(*[F.lit(0).cast("long").alias(name) for name in ("depth", *WORDS)])


def list_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's comma-joined ``ids``, whose pieces are read one after another."""

    def work(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sequence == current:
                    digest.update(f",{ids}".encode())
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = sequence, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["sequence", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["sequence", "ends_sha256"])

    whole = pieces.where("pieces = 1").select("sequence", F.sha2("ids", 256).alias("ends_sha256"))
    parts = pieces.where("pieces > 1").repartition("sequence").sortWithinPartitions("sequence", "piece")
    return whole.unionByName(parts.select("sequence", "ids").mapInArrow(work, "sequence long, ends_sha256 string"))


def distinct_sequences(convs: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Identical conversations as one row each, and the lists of their identifiers in pieces.

    A sequence (``node``, ``sequence``, ``weight``) is named after its smallest conversation.
    """
    last = paths.groupBy("conv_id").agg(F.max("node").alias("node"))
    ends = convs.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root_node()).alias("node"))
    ids = F.sort_array(F.collect_list("conv_id"))
    lists = ends.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(ids.alias("ids"))
    of_node = Window.partitionBy("node")
    pieces = stored(
        lists.select(
            "node",
            "piece",
            F.size("ids").alias("size"),
            F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
            F.count("*").over(of_node).alias("pieces"),
            F.min(F.get("ids", F.lit(0))).over(of_node).alias("sequence"),
        )
    )
    sequences = pieces.groupBy("node", "sequence").agg(F.sum("size").alias("weight"))
    return stored(sequences), pieces


def prefix_tree(convs: DataFrame, turns: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id``, ``depth``, ``content``, ``bytes``).

    ``convs`` lists all conversations, also those without a turn, which end at the root.
    A node is named by its smallest conversation and its depth. Returns ``conv_id``,
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below it or itself), ``saved_bytes`` (text that its subtree would hold again
    without sharing) and ``ends_sha256`` (digest of the list of conversations that end
    there). Without conversations there are no nodes.
    """
    paths = stored(prefix_sums(turns))
    sequences, pieces = distinct_sequences(convs, paths)

    # Every prefix of every distinct sequence, the root among them.
    own = sequences.select(F.col("sequence").alias("conv_id"), "weight")
    steps = paths.join(own, "conv_id").select("conv_id", "weight", "node", "parent", "bytes")
    roots = own.select("conv_id", "weight", root_node().alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("bytes"))
    prefixes = stored(steps.unionByName(roots))

    inner = prefixes.where("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select(F.col("sequence").alias("conv_id"), F.lit(1).alias("leaf"))
    nodes = stored(
        prefixes.groupBy("node")
        .agg(F.sum("weight").alias("n_convs"), F.min("conv_id").alias("name"), F.max("bytes").alias("bytes"), F.max("parent").alias("parent"))
        .select("node", "parent", "n_convs", F.col("name").alias("conv_id"), F.col("node.depth").alias("depth"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    )

    # The nodes named after one conversation are the end of its path. Below a node lie the
    # whole ends of all sequences through it, less what its own path has above it.
    saved = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"))
    shares = own.select("conv_id").join(saved, "conv_id", "left").join(leaves, "conv_id", "left")
    below = prefixes.select("conv_id", "node").join(shares, "conv_id").groupBy("node")
    below = below.agg(F.coalesce(F.sum("saved"), F.lit(0)).alias("all_saved"), F.count("leaf").alias("n_leaves"))
    above = running_sums(nodes.withColumn("until", F.col("saved")), "conv_id", "depth", ["until"])
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = sequences.join(list_digests(pieces), "sequence").select("node", "ends_sha256")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = above.join(below, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("all_saved") - F.col("until") + F.col("saved")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of all stored conversations, rebuilt so that those of a group share their first turns."""
    numbered = stored(numbered_turns(spark.read.parquet(f"{sf_dir}/conversations.parquet")))
    return prefix_tree(*rebuilt_turns(numbered)).withColumnRenamed("saved_bytes", "saved_tokens")
