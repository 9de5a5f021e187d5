"""Training sequences packed along a space-filling curve of similar documents.

Each text becomes a vector of hashed character triples, projected to three
dimensions. Documents are range-sorted by the Hilbert key of that point, so
neighbours on the curve, which tend to be alike, share sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import map_batches, texts_of
from panelstats.llm.tokenization import Encoder

BUCKETS = 4096
DIMENSIONS = 3
BITS = 16
#: Copies of one document that go to sequences of their own.
PASSES = 8


def hashed_points(texts: pa.Array) -> np.ndarray:
    """One row of ``DIMENSIONS`` integers below 2**BITS for each text."""
    projection = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    points = np.zeros((len(texts), DIMENSIONS))
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_py()) else np.zeros(0, np.uint8)
        if len(data) < 3:
            continue
        triples = data[:-2] * np.uint32(31 * 31) + data[1:-1] * np.uint32(31) + data[2:]
        counts = np.sqrt(np.bincount(triples % BUCKETS, minlength=BUCKETS))
        points[i] = counts @ projection / np.sqrt(len(triples))
    # The counts have length one, so the coordinates are standard normal at most.
    return np.clip((points + 4) * (2**BITS / 8), 0, 2**BITS - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point on the Hilbert curve through a grid of 2**bits cells a side."""
    axes = points.astype(np.int64).T.copy()
    last = len(axes) - 1
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(last + 1):
            high = (axes[i] & q) > 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(high, low, swap)
            if i:
                axes[i] ^= swap
        q >>= 1
    for i in range(1, last + 1):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(axes[last] & q, q - 1, 0)
        q >>= 1
    axes ^= flip
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def with_curve_key(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the Hilbert key of each text."""
    kind = rows.schema["doc_id"].dataType.simpleString()

    def make():
        return lambda batch: [batch.column(0), batch.column(1), hilbert_keys(hashed_points(batch.column(1)))]

    return map_batches(rows, make, f"doc_id {kind}, text string, curve_key long")


def packed_along_curve(
    docs: DataFrame, length: int = 1024, end_id: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids, neighbours on the curve together.

    Each whole text is encoded and followed by ``end_id``. Sequences are filled
    to the brim and documents cut where one ends, so only the last sequence of
    each partition can need padding. Per piece: ``doc_id``, ``start`` among the
    document's ids, ``length``, ``ids_crc32`` over little-endian unsigned 32-bit
    ids, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``.

    A null or empty text is only its end id. Other columns are not read. Equal texts
    have equal keys, so a hash of the row breaks ties and lets large groups of copies
    spread over partitions. Repeated rows, such as those of sources that are read more
    than once, are packed in passes: the second copies of all documents follow, by
    ``sequence_id``, after all sequences of first ones. From the ninth copy on, passes
    are shared.
    """
    rows = with_curve_key(texts_of(docs))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tie = F.xxhash64("doc_id")
    ordered = rows.repartitionByRange("curve_key", tie).sortWithinPartitions("curve_key", tie, "doc_id", F.xxhash64("text"))

    def make():
        encoder, end = Encoder(tokenizer_dir, special_names=True), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 33
        # The open sequence of each pass and how many ids it has.
        opened = [[number << 60 | first, 0] for number in range(PASSES)]
        last, copy = None, 0

        def work(batch):
            nonlocal last, copy
            out: list[list] = [[] for _ in range(8)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                copy = copy + 1 if (doc, text) == last else 0
                last = doc, text
                sequence, filled = opened[copy % PASSES]
                ids = encoder.encode(text) + end
                total, start = len(ids) // 4, 0
                while start < total:
                    size = min(length - filled, total - start)
                    part = ids[4 * start : 4 * (start + size)]
                    row = (doc, start, size, zlib.crc32(part), total, sequence, filled, part)
                    for column, value in zip(out, row):
                        column.append(value)
                    start, filled = start + size, filled + size
                    if filled == length:
                        sequence, filled = sequence + 1, 0
                opened[copy % PASSES] = [sequence, filled]
            return out

        return work

    return map_batches(
        ordered.select("doc_id", "text"),
        make,
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, ids binary",
    )


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 ids."""
    return packed_along_curve(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("ids")
