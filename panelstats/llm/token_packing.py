"""Packed training sequences of token ids in binary columns.

Documents become ids and fill sequences of a fixed length by best-fit
decreasing. A segment tree over the free capacities finds the fullest open
sequence that still has room. A document longer than a sequence is cut into
full sequences and a rest, and no id is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelstats.llm.texts import texts_of
from panelstats.llm.tokenization import Encoder

#: Ids gathered in a task before they are packed and given out, 4 bytes each.
BUFFERED_IDS = 4_000_000


class OpenSequences:
    """Open sequences by free capacity, under a segment tree of which capacities are there."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.tree = bytearray(2 * self.size)
        self.open: dict[int, list[int]] = {}

    def add(self, free: int, sequence: int) -> None:
        if not free:
            return
        self.open.setdefault(free, []).append(sequence)
        node = self.size + free
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least free capacity that is enough."""
        tree, node = self.tree, self.size + needed
        if not tree[node]:
            # Climb until larger capacities beside the path hold an open sequence.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        free = node - self.size
        sequence = self.open[free].pop()
        if not self.open[free]:
            tree[node] = 0
            node >>= 1
            while node and not (tree[2 * node] or tree[2 * node + 1]):
                tree[node] = 0
                node >>= 1
        return free, sequence


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Indexes of ``lengths``, none over ``length``, grouped into sequences."""
    open_, sequences = OpenSequences(length), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_.take(lengths[i])
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        sequences[found[1]].append(i)
        open_.add(found[0] - lengths[i], found[1])
    return sequences


def packed_token_ids(
    docs: DataFrame, length: int = 2048, end_id: int = 50256, tokenizer_dir: str | None = None
) -> DataFrame:
    """Packed sequences, one row each, from every whole text followed by ``end_id``.

    - shard, row_index: the task and the place of the sequence in its output;
    - ids: little-endian unsigned 16-bit ids, padded to ``length`` with ``end_id``;
    - positions: as many 16-bit positions, from 0 again in each piece and in the padding;
    - cu_seqlens: cumulative piece lengths, from 0 to the ids in use;
    - doc_ids, starts: each piece's document and its place among that document's ids.

    A null or empty text is only its end id. Repeated rows are packed each. Other
    columns are not read. Tasks pack what they read in bounded buffers, so nothing is shuffled.
    """
    if not 1 <= length <= 65536:
        raise ValueError("length must lie between 1 and 65536")
    rows = texts_of(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        "shard int, row_index long, ids binary, positions binary, cu_seqlens array<int>, "
        f"doc_ids array<{kind}>, starts array<long>"
    )

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, done = Encoder(tokenizer_dir), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u2")
        counting = np.arange(length, dtype="<u2")

        def packed(pieces: list) -> Iterator[pa.RecordBatch]:
            nonlocal done
            sequences = best_fit([len(ids) for _, _, ids in pieces], length)
            for at in range(0, len(sequences), 2000):
                columns: list[list] = [[] for _ in arrow]
                for members in sequences[at : at + 2000]:
                    parts = [pieces[i] for i in members]
                    ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
                    rest = length - int(ends[-1])
                    for column, value in zip(
                        columns,
                        (
                            shard,
                            done,
                            b"".join(ids.tobytes() for _, _, ids in parts) + end.tobytes() * rest,
                            b"".join(counting[: len(ids)].tobytes() for _, _, ids in parts)
                            + counting[:rest].tobytes(),
                            ends.tolist(),
                            [doc for doc, _, _ in parts],
                            [start for _, start, _ in parts],
                        ),
                    ):
                        column.append(value)
                    done += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow
                )

        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(encoder.encode(text), "<u4").astype("<u2")
                ids = np.concatenate([ids, end])
                pieces += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= BUFFERED_IDS:
                    yield from packed(pieces)
                    pieces, held = [], 0
        yield from packed(pieces)

    return rows.mapInArrow(run, schema)


def write_packed(docs: DataFrame, path: str, **options) -> None:
    """Write the packed sequences of ``docs`` as Parquet files with binary columns."""
    packed_token_ids(docs, **options).write.parquet(path)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus in packed sequences of 2048 ids."""
    return packed_token_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"))
