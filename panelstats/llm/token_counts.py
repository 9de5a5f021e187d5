"""Token counts under a unigram model, with shared prefixes scored once.

A text is cut into pre-tokens: a word with the space before it, or a single
other white-space character. The distinct pre-tokens of a batch form a trie.
It is walked depth first in sorted order, so the best forward score of each
shared prefix is computed once, and only the current path is held. The number
of pieces of the best segmentation is stored for each pre-token at its end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from panelstats.llm.texts import map_batches, texts_of
from panelstats.llm.tokenization import read_ranks

PRE_TOKEN = re.compile(r" ?\S+|\s")
#: Pre-tokens whose counts a task keeps before it starts afresh.
CACHED = 1_000_000


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Natural log probabilities that fall with the rank of a piece, as Zipf's law has it."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def count_pieces(
    words: Iterable[bytes], scores: dict[bytes, float], longest: int
) -> dict[bytes, tuple[int, float]]:
    """For each word, the piece count and log score of its best segmentation.

    Ties go to the segmentation with fewer pieces. Every single byte must have a score.
    """
    found, path, last = {}, [(0.0, 0)], b""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best = (-math.inf, 0)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    before, pieces = path[start]
                    # Fewer pieces win a tie: their negative count is larger.
                    best = max(best, (before + score, pieces - 1))
            path.append(best)
        found[word] = (-path[-1][1], path[-1][0])
        last = word
    return found


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of the best segmentation, pre-tokens and log probability.

    Every row gives one row, repeated rows and identifiers included. A null or
    empty text has no tokens and log probability 0. Other columns of ``docs``
    are not read. The work needs no shuffle.
    """

    def make():
        scores = rank_scores(read_ranks(tokenizer_dir))
        longest = max(map(len, scores))
        counts: dict[str, int] = {}
        logs: dict[str, float] = {}

        def work(batch):
            if len(counts) > CACHED:
                counts.clear()
                logs.clear()
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            split = [PRE_TOKEN.findall(text) for text in texts]
            new = set().union(*split).difference(counts)
            for word, (pieces, score) in count_pieces((w.encode() for w in new), scores, longest).items():
                text = word.decode()
                counts[text], logs[text] = pieces, score
            return [
                ids,
                [sum(map(counts.__getitem__, words)) for words in split],
                [len(words) for words in split],
                [math.fsum(map(logs.__getitem__, words)) for words in split],
            ]

        return work

    rows = texts_of(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, make, f"doc_id {kind}, n_tokens long, n_pretokens long, log_prob double")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document of the corpus."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
