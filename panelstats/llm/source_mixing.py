"""Mixing sources towards target weights by temperature.

Each source's share of all words is raised to a common exponent and
normalised. The exponent is found by bisection, so that the weights reach a
target entropy or no source repeats more often than a limit. The weights then
become budgets, filled with whole blocks from permutations of each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.session import durable

#: Cuts of the exponent's interval that one pass over the sources tries.
CUTS = 15
PASSES = 8
#: Up to so many sources their plan is broadcast, about 10 MB; beyond, it is joined by shuffle.
MOST_BROADCAST_SOURCES = 100_000


def words_in(text: Column) -> Column:
    """The number of words between white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def entropy_of(share: Column, exponent: float) -> tuple[Column, Column]:
    """Two sums from which the entropy of the tempered shares follows."""
    power = F.pow(share, F.lit(exponent))
    return F.sum(power), F.sum(power * F.log(share))


def exponent_for_entropy(shares: DataFrame, target: float) -> float:
    """The exponent from 0 to 1 at which the tempered ``share`` column has this entropy in nats.

    Entropy falls as the exponent rises. A target out of reach gives the nearer end.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        cuts = [low + (high - low) * i / (CUTS + 1) for i in range(CUTS + 2)]
        sums = [s for cut in cuts for s in entropy_of(F.col("share"), cut)]
        row = shares.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        if row[0] is None:
            return 1.0
        entropies = [math.log(row[2 * i]) - cut * row[2 * i + 1] / row[2 * i] for i, cut in enumerate(cuts)]
        above = sum(1 for e in entropies if e >= target)
        if above in (0, len(cuts)):
            return cuts[0] if above == 0 else cuts[-1]
        low, high = cuts[above - 1], cuts[above]
    return (low + high) / 2


def exponent_for_repeats(shares: DataFrame, limit: float) -> float:
    """The smallest exponent from 0 to 1 at which no source repeats more than ``limit`` times.

    The most frequent source is read once, and a source with share s then
    (s / largest) ** (exponent - 1) times.
    """
    row = shares.agg(F.min("share"), F.max("share")).first()
    if row[0] is None:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        if (row[0] / row[1]) ** (middle - 1) > limit:
            low = middle
        else:
            high = middle
    return high


def source_weights(
    docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, source_col: str = "source"
) -> DataFrame:
    """Per source: ``words``, its ``share``, its ``weight`` in the mix and ``epochs``.

    ``epochs`` is how often the source is read when the source with the largest
    share is read once; it is never below 1. Sources without words keep one epoch.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(words_in(F.col("text"))).alias("words"))
    counts = durable(counts)
    total = counts.agg(F.sum("words")).first()[0] or 0
    shares = counts.withColumn("share", F.col("words") / F.lit(max(total, 1)))
    filled = shares.where("words > 0")
    exponent = exponent_for_entropy(filled, entropy) if entropy is not None else 0.0
    if max_repeats is not None:
        exponent = max(exponent, exponent_for_repeats(filled, max_repeats))
    power = F.when(F.col("words") > 0, F.pow("share", F.lit(exponent))).otherwise(F.lit(0.0))
    sums = filled.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    largest = sums[1] or 1.0
    return shares.select(
        "source",
        "words",
        "share",
        (power / F.lit(sums[0] or 1.0)).alias("weight"),
        F.when(F.col("words") > 0, F.pow(F.col("share") / F.lit(largest), F.lit(exponent - 1)))
        .otherwise(F.lit(1.0))
        .alias("epochs"),
    )


def mixed(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    blocks: int = 1024,
    seed: int = 17,
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with rows repeated so that the sources reach their weights.

    Every row occurs at least once. A source's budget is ``epochs`` times its
    words: full permutations first, then the first blocks of one more, up to the
    last block that still fits. A source has ``blocks`` blocks of documents, so it
    misses its budget by less than one block. Each epoch has its own order of blocks. Adds ``epoch``, from 0, and
    ``mix_order``, by which sorted rows interleave the sources evenly; columns of
    those names are replaced. Rows without a source form a source of their own.
    A repeated row or identifier is a document like any other.
    """
    kept = [c for c in docs.columns if c not in ("epoch", "mix_order")]
    source = F.col(source_col)
    weights = source_weights(docs, max_repeats, entropy, source_col)
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), F.lit(blocks))
    sizes = docs.groupBy(source.alias("source"), block.alias("block")).agg(
        F.sum(words_in(F.col("text"))).alias("block_words")
    )
    # At most `blocks` numbers per source: how many words the blocks up to each one hold.
    steps = F.sort_array(F.collect_list(F.struct("block", "block_words")))
    budget = (F.col("epochs") - F.floor("epochs")) * F.col("words")
    filled = F.aggregate(
        "steps",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("blocks")),
        lambda done, step: F.when(
            (F.col("budget") > 0) & (done["words"] + step["block_words"] <= F.col("budget")),
            F.struct(
                (done["words"] + step["block_words"]).alias("words"), (step["block"] + 1).alias("blocks")
            ),
        ).otherwise(F.struct((F.col("budget") + 1).cast("long").alias("words"), done["blocks"].alias("blocks"))),
    )
    plan = (
        sizes.groupBy(F.col("source").alias("mix_source"))
        .agg(steps.alias("steps"))
        .join(weights, F.col("mix_source").eqNullSafe(F.col("source")))
        .withColumn("budget", budget)
        .select("mix_source", "epochs", filled["blocks"].alias("mix_blocks"))
    )
    copies = F.floor("epochs").cast("int") + (F.col("mix_block") < F.col("mix_blocks")).cast("int")

    def drawn(*columns: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "epoch", *columns), F.lit(2**24))

    # The documents of a block stay together: its own place comes first, then theirs within it.
    place = (drawn("mix_block") + drawn("doc_id") / F.lit(2.0**24)) / F.lit(2.0**24)
    # An epoch of some blocks only is as much shorter.
    length = F.when(F.col("epoch") < F.floor("epochs"), F.lit(1.0)).otherwise(F.col("mix_blocks") / F.lit(blocks))
    plan = durable(plan)
    if plan.count() <= MOST_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return (
        docs.select(*kept, block.alias("mix_block"))
        .join(plan, source.eqNullSafe(F.col("mix_source")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
        .withColumn("mix_order", (F.col("epoch") + place * length) / F.col("epochs"))
        .select(*kept, "epoch", "mix_order")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus as often as the mix reads it, without the texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mixed(docs).select("doc_id", "source", "epoch", "mix_order")
