"""Groups of near-duplicate documents by an exact Jaccard join of word shingles.

Every text becomes a set of hashed shingles. Shingles are hashed into groups,
and the group counts of a set are a point. The overlap of two sets is at most
the sum of the smaller counts of each group, so points in an R-tree rule out
most pairs by that sum. The pairs that are left are verified on the sets.

Only sets that share a key can be similar enough: of a set with n shingles, the
first n - ceil(threshold * n) + 1 in a common order are its keys, and frequent
shingles come last. Within a key all sets are first compared with one of them.
Sets that are connected by then need no more comparisons with each other, so a
large group of copies costs no more than its size.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import map_batches, stored, texts_of, with_row_keys

#: Groups that shingles are hashed into: the dimensions of a point.
GROUPS = 256
#: Shingles in this share of the documents are frequent and come last among the keys.
#: There are 20,000 times the mean set size at most: 48 MB for sets of 300.
FREQUENT_SHARE = 1 / 20_000
FREQUENT_LEAST = 20
#: Random orders; the first set of a key in one of them is compared with all others of the key.
HUBS = 6
#: Sets of one key in a block, and how much larger the blocks of very frequent keys are at most.
#: Two blocks are searched together, so larger ones mean fewer copies of each set.
BLOCK = 1000
BLOCK_GROWTH = 8
#: Pairs that a task gathers before it passes them on.
MOST_PAIRS = 100_000
#: Points in a leaf of the R-tree.
LEAF = 16
#: Least keys of a set that travel with each of its points, to skip pairs met under a lesser key.
LEAST_KEYS = 3
#: Up to so many documents are looked up by a broadcast of their identifiers, 16 MB; beyond, by shuffle.
MOST_BROADCAST = 1_000_000
#: Words whose hashes a task keeps before it starts afresh.
CACHED = 500_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class Shingler(dict):
    """Hashed word shingles of texts; as a dict, it maps a word to its hash."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size
        self.factors = np.array([pow(int(FACTORS[i % 4]), i // 4 + 1, 2**64) for i in range(size)], np.uint64)

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: str) -> np.ndarray:
        """The distinct shingles, sorted. A text with too few words is one shingle."""
        words = text.encode().lower().split()
        if len(self) > CACHED:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if not len(hashes):
            return hashes
        count = max(1, len(hashes) - self.size + 1)
        mixed = np.full(count, min(len(hashes), self.size), np.uint64)
        for i, factor in enumerate(self.factors[: len(hashes)]):
            mixed += hashes[i : i + count] * factor
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def digest(shingles: np.ndarray) -> bytes | None:
    """Names a set of shingles; the empty set has no name."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def point(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each group, packed; 255 stands for any larger count."""
    counts = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    # Small counts are frequent, so a code for single bytes halves them.
    packer = zlib.compressobj(6, zlib.DEFLATED, -9, 9, zlib.Z_HUFFMAN_ONLY)
    return packer.compress(np.minimum(counts, 255).astype(np.uint8).tobytes()) + packer.flush()


def unpacked(points: list[bytes]) -> np.ndarray:
    """One row of counts for each packed point."""
    return np.frombuffer(b"".join(zlib.decompress(p, -9) for p in points), np.uint8).reshape(-1, GROUPS)


def overlap_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of the smaller counts, or no bound where both counts are cut off."""
    least = np.minimum(a, b)
    return np.where((least == 255).any(-1), 2**40, least.sum(-1, dtype=np.int64))


class CountTree:
    """An R-tree over count vectors: leaves of near points below the maxima of their boxes."""

    def __init__(self, sizes: np.ndarray, points: np.ndarray):
        self.order = np.lexsort((points[:, 0], sizes // 8))
        self.sizes, self.points = sizes[self.order], points[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.tops = np.maximum.reduceat(self.points, starts)
        self.least = np.minimum.reduceat(self.sizes, starts)

    def reachable(self, size: int, counts: np.ndarray, percent: int) -> np.ndarray:
        """Places of all points whose bound on the overlap allows the similarity."""
        enough = (100 + percent) * overlap_bound(self.tops, counts) >= percent * (self.least + size)
        places = (np.flatnonzero(enough)[:, None] * LEAF + np.arange(LEAF)).ravel()
        places = places[places < len(self.sizes)]
        bound = overlap_bound(self.points[places], counts)
        return self.order[places[(100 + percent) * bound >= percent * (self.sizes[places] + size)]]


def frequent_shingles(rows: DataFrame, size: int) -> np.ndarray:
    """Shingles in a large share of the documents; the share bounds their number."""

    def make():
        shingler = Shingler(size)

        def work(batch):
            sets = [shingler.shingles(text) for text in batch.column(0).to_pylist()]
            found, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            # Leaves out most rare shingles. The counts only order the keys, so they need not be exact.
            often = counts >= max(2, FREQUENT_SHARE * len(sets))
            return [found[often].astype(np.int64), counts[often]]

        return work

    counts = map_batches(rows.select("text"), make, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(FREQUENT_LEAST, FREQUENT_SHARE * rows.count())
    return np.sort(counts.where(F.col("n") >= least).toPandas()["shingle"].to_numpy(np.int64).astype(np.uint64))


def shingle_sets(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, its set's ``name``, ``n`` shingles, ``point`` and ``keys``."""
    frequent = rows.sparkSession.sparkContext.broadcast(frequent_shingles(rows, size))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def make():
        shingler, often = Shingler(size), frequent.value

        def keys(shingles: np.ndarray) -> np.ndarray:
            ranks = shingles >> np.uint64(1)
            if len(often):
                places = np.minimum(np.searchsorted(often, shingles), len(often) - 1)
                ranks |= (often[places] == shingles).astype(np.uint64) << np.uint64(63)
            n = len(shingles)
            return np.sort(ranks)[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64)

        def work(batch):
            sets = [shingler.shingles(text) for text in batch.column(1).to_pylist()]
            return [batch.column(0), [digest(s) for s in sets], [len(s) for s in sets], [point(s) for s in sets], [keys(s) for s in sets]]

        return work

    return map_batches(rows, make, f"doc_id {kind}, name binary, n long, point binary, keys array<long>")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for all but the roots.

    Alternates two steps: larger neighbours move to a node's least neighbour, then
    smaller ones do. Neither makes more rows than there are links.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    before = mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def bounded(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose count vectors allow the similarity."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.struct("n", "point").alias(f"{name}_"))

    def make():
        def work(batch):
            a, b = batch.column(2), batch.column(3)
            counts = [unpacked(x.field(1).to_pylist()) for x in (a, b)]
            sizes = a.field(0).to_numpy() + b.field(0).to_numpy()
            use = (100 + percent) * overlap_bound(*counts) >= percent * sizes
            return [[x for x, u in zip(batch.column(i).to_pylist(), use) if u] for i in (0, 1)]

        return work

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_", "b_")
    return map_batches(joined, make, "a long, b long")


def verified(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, from the sets themselves."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(nodes.select("node", "name", "doc_id").join(wanted, "node", "left_semi"))
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)

    def make():
        shingler = Shingler(size)

        def work(batch):
            nodes, names, texts = (column.to_pylist() for column in batch.columns)
            sets = map(shingler.shingles, texts)
            # Rows that share an identifier can hold other texts.
            fits = [(node, s.tobytes()) for node, name, s in zip(nodes, names, sets) if digest(s) == name]
            return [[node for node, _ in fits], [s for _, s in fits]]

        return work

    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["doc_id"])).select("node", "name", "text")
    sets = map_batches(texts, make, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))

    def compare():
        def work(batch):
            use = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                use.append(100 * both >= percent * (len(a) + len(b) - both))
            return [[x for x, u in zip(batch.column(i).to_pylist(), use) if u] for i in (0, 1)]

        return work

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_", "b_")
    return map_batches(joined, compare, "a long, b long")


def star_pairs(keyed: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node with one node of the same key, if their sizes allow the similarity.

    That is the first in one of ``HUBS`` random orders, so large groups of copies
    meet few such nodes, whatever the number of keys they share.
    """
    order = F.xxhash64("node", F.pmod("key", F.lit(HUBS)))
    hubs = keyed.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node", "n")).alias("hub"))
    pairs = keyed.join(hubs, "key").where(
        f"node != hub.node and 100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)"
    )
    return pairs.select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct()


def with_bands(keyed: DataFrame, percent: int) -> DataFrame:
    """``keyed`` with each key split by set size; sets of similar sizes still share a key.

    A band spans four times the largest ratio of sizes that allows the similarity, on a
    log scale. A set also joins the next band if a larger partner can lie there.
    """
    reach = math.log(100 / percent) + 1e-6
    bands = [F.floor((F.log("n") + more) / (4 * reach)) for more in (0.0, reach)]
    split = keyed.withColumn("band", F.explode(F.array_distinct(F.array(*bands))))
    return split.select(F.xxhash64("key", "band").alias("key"), "node")


def blocks_for(sets: Column) -> Column:
    """How many blocks so many sets of a key are dealt to."""
    return F.ceil(sets / F.greatest(F.lit(BLOCK), F.least(F.lit(BLOCK_GROWTH * BLOCK), sets / BLOCK_GROWTH))).cast("int")


def search_groups(keyed: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of blocks to search, ``low`` and ``high``, with the ``sets`` of both.

    Within a key and a band of sizes, the nodes outside its largest component ask: they
    are compared with all others of the key. Both kinds are dealt to blocks, and each
    block of asking nodes meets every block once. A small key is one block.
    """
    placed = with_bands(keyed, percent).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    asking = F.col("sets") - F.col("top.n")
    hubs = (
        placed.groupBy("key", "root").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.sum("n").alias("sets"), F.max(F.struct("n", "root")).alias("top"))
        .where(asking > 0)
        .select(
            "key", F.col("top.root").alias("hub"),
            F.when(F.col("sets") <= BLOCK, 1).otherwise(blocks_for(asking)).alias("asking"),
            F.when(F.col("sets") <= BLOCK, 0).otherwise(blocks_for(F.col("top.n"))).alias("others"),
        )
    )
    # Points travel once per node, with the keys that are left for it.
    members = (
        placed.join(hubs, "key")
        .groupBy("node")
        .agg(F.first("root").alias("root"), F.collect_list(F.struct("key", "asking", "others", "hub")).alias("left"))
        .join(nodes.select("node", "n", "point"), "node")
        .select(
            "node", "root", "n", "point",
            F.slice(F.sort_array("left.key"), 1, LEAST_KEYS).alias("keys"), F.inline("left"),
        )
    )
    asks = F.col("root") != F.col("hub")
    part = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), blocks)).cast("int")
    apart = ~asks & (F.col("others") > 0)
    own = F.when(apart, F.col("asking") + part(F.col("others"))).otherwise(part(F.col("asking")))
    met = F.col("asking") + F.when(asks, F.col("others")).otherwise(0)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    return (
        dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("key", "low", "high", F.struct("node", "root", "n", "point", asks.alias("asks"), (F.col("own") == F.col("high")).alias("in_high"), "keys").alias("set"))
        .groupBy("key", "low", "high")
        .agg(F.collect_list("set").alias("sets"))
    )


def unconnected_pairs(keyed: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs under a common key that are not connected yet and may be similar enough.

    ``keyed`` has the keys of three nodes or more; a pair that is alone under a key
    has been compared before. A pair is found under its least common key; most of its
    other keys are skipped by the few least keys that each set carries.

    The sets of a key are searched by pairs of bounded blocks, one of them an R-tree.
    """
    groups = search_groups(keyed, roots, nodes, percent)

    def search(key, same, parts):
        names, roots = parts.field(0).to_pylist(), parts.field(1).to_pylist()
        sizes = parts.field(2).to_numpy()
        points = unpacked(parts.field(3).to_pylist())
        asks, in_high = (np.array(parts.field(i).to_pylist()) for i in (4, 5))
        here = np.flatnonzero(in_high)
        if not len(here):
            return
        keys = [set(k) for k in parts.field(6).to_pylist()]
        tree = CountTree(sizes[here], points[here])
        for i in np.flatnonzero(asks if same else ~in_high):
            for j in here[tree.reachable(sizes[i], points[i], percent)]:
                # When both ask within one block, the pair is found twice: once is enough.
                if roots[i] == roots[j] or same and asks[j] and names[i] > names[j]:
                    continue
                if min(keys[i] & keys[j], default=key) >= key:
                    yield names[i], names[j]

    def run(batches):
        batch_of = lambda pairs: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])
        found = []
        for batch in batches:
            for key, same, sets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for pair in search(key, same, sets.values):
                    found.append(pair)
                    if len(found) == MOST_PAIRS:
                        yield batch_of(found)
                        found = []
        if found:
            yield batch_of(found)

    return groups.select("key", F.expr("low = high"), "sets").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its shingle count and its component of near duplicates.

    Words end at white space, with A to Z in lower case. Two documents are linked when
    the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``percent`` in a hundred. ``component_id`` is the smallest identifier reachable by
    links. A text with fewer words is one shingle. A text without words, or a null
    one, has none and is linked with nothing. Repeated rows are linked like copies.
    Other columns are not read. An empty table gives an empty result.
    """
    rows = texts_of(docs, id_col, text_col)
    sets = stored(shingle_sets(rows, size, percent))
    nodes = stored(
        sets.where("name is not null")
        .groupBy("name")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("point").alias("point"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    keys = nodes.select("node", "n", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    keyed = stored(keys.join(shared, "key"))
    stars = stored(bounded(star_pairs(keyed, percent), nodes, percent))
    links = stored(verified(stars, nodes, rows, size, percent))
    roots = connected(links)
    rest = stored(unconnected_pairs(keyed.where("sets > 2"), roots, nodes, percent))
    if not rest.isEmpty():
        roots = connected(links.unionByName(verified(rest, nodes, rows, size, percent)))
    placed = nodes.select("node", "name", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = placed.join(least, "root").select("name", "component_id")
    return sets.join(components, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: the smallest identifier stays, a missing one last."""
    rows = with_row_keys(docs)
    found = near_duplicates(rows, id_col="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    best = found.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(rank).alias("best"))
    return rows.join(best.select("best.row_key"), "row_key", "left_semi").select(docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents: four-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)
