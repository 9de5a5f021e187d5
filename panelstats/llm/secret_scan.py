"""Secrets in texts: fixed patterns, and strong passwords by their guess cost.

Fixed patterns find assigned credentials, access keys and long hexadecimal
runs. A value beside any other credential word is judged by the number of
guesses an attacker needs. Dynamic programming cuts it into words, dates,
repeats, keyboard walks and brute-force spans so that the cost is lowest.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import map_batches, texts_of
from panelstats.llm.tokenization import read_ranks

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words before a value that make it a credential, beyond those of the fixed pattern.
CONTEXT = re.compile(
    r"""(?ai:password|passwd|passphrase|pwd|secret|token|api[_-]?key|private[_-]?key|access[_-]?key|credentials?|bearer)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>]{8,})"""
)
#: Cheap test before CONTEXT and ASSIGN, which look for these words in any case.
HINTS = ("pass", "pwd", "secret", "token", "api", "key", "credential", "bearer")
KINDS = ("assign", "access", "hex", "strong")
#: Rows of a keyboard; a walk follows one of them in either direction.
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(0?[1-9]|1[0-2])(?:[-/.]?(0?[1-9]|[12]\d|3[01]))?)?", re.ASCII)
#: Copies at the start and at the end of a long repeat after which a span may end. Between
#: them, going on with the repeat costs less than any other span.
COPIES = 25


def word_costs(ranks: dict[bytes, int]) -> dict[str, float]:
    """Log10 of the guesses for each common word: its rank in a public vocabulary."""
    costs: dict[str, float] = {}
    for piece, rank in ranks.items():
        word = piece.decode(errors="ignore").strip().lower()
        if len(word) >= 3 and word.isascii() and word.isalpha():
            costs[word] = min(costs.get(word, math.inf), math.log10(rank + 2))
    return costs


def brute_force(value: str) -> float:
    """Log10 of the guesses for one character, by the kinds of characters in ``value``."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    size = sum(n for test, n in kinds if any(map(test, value)))
    return math.log10(max(10, size + 33 * any(not c.isalnum() for c in value)))


def repeat_lengths(value: str, size: int) -> list[int]:
    """For each start, how many characters equal the one ``size`` places later, without a gap."""
    lengths = [0] * (len(value) + 1)
    for i in range(len(value) - size - 1, -1, -1):
        lengths[i] = lengths[i + 1] + 1 if value[i] == value[i + size] else 0
    return lengths


def guess_cost(value: str, words: dict[str, float]) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` takes."""
    lower, each = value.lower(), brute_force(value)
    best = [0.0] + [math.inf] * len(value)
    repeats = {size: repeat_lengths(value, size) for size in (1, 2, 3, 4)}
    for start in range(len(value)):
        now = best[start]
        spans = [(start + 1, each)]
        for end in range(start + 3, min(len(value), start + 20) + 1):
            part = lower[start:end]
            if part in words:
                # Capital letters double the guesses for a word.
                spans.append((end, words[part] + (0.3 if value[start:end] != part else 0)))
            if any(part in row or part[::-1] in row for row in KEYBOARD_ROWS):
                spans.append((end, math.log10(100 * len(part))))
        for size, lengths in repeats.items():
            copies = 1 + lengths[start] // size
            for n in range(2, copies + 1) if copies <= 2 * COPIES else (*range(2, COPIES), *range(copies - COPIES, copies + 1)):
                if n * size >= 3:
                    spans.append((start + n * size, size * each + math.log10(n)))
        if date := DATE.match(value, start):
            # Years of two centuries, with a month and a day if the date has them.
            guesses = 200 * (12 if date[1] else 1) * (31 if date[2] else 1)
            spans.append((date.end(), math.log10(guesses)))
        for end, cost in spans:
            best[end] = min(best[end], now + cost)
    return best[-1]


def find_secrets(text: str, words: dict[str, float], strong: float = 10.0) -> list[tuple[int, int, int, float | None]]:
    """Spans as (start, kind, end, guess cost), in order; kind is a place in ``KINDS``.

    A strong value takes at least 10 ** ``strong`` guesses, is not all letters, as
    prose would be, and does not overlap a span of the fixed patterns.
    """
    found = [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        for m in ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                found.append((m.start(), 0, m.end(), guess_cost(m[1], words)))
        taken = [(start, end) for start, _, end, _ in found]
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)")
            start, end = m.start(), m.start(1) + len(value)
            if len(value) >= 8 and not value.isalpha() and not any(a < end and start < b for a, b in taken):
                cost = guess_cost(value, words)
                if cost >= strong:
                    found.append((start, 3, end, cost))
    return sorted(found, key=lambda span: span[:3])


def joined(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, *_ in spans)


def secret_spans(docs: DataFrame, strong: float = 10.0, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, all secrets as ``spans``: kind, start, end and log10 of the guesses.

    Places count code points, and the end is exclusive. Whole texts are read, and a
    null text is an empty one. Every row gives one row, repeated rows included. Other
    columns are not read. The work needs no shuffle.
    """

    def make():
        words = word_costs(read_ranks(tokenizer_dir))

        def work(batch):
            spans = [find_secrets(text, words, strong) for text in batch.column(1).to_pylist()]
            return [
                batch.column(0),
                [
                    [{"kind": KINDS[kind], "start": a, "end": b, "log10_guesses": cost} for a, kind, b, cost in found]
                    for found in spans
                ],
                [joined(found) for found in spans],
                [joined([s for s in found if s[1] < 3]) for found in spans],
            ]

        return work

    rows = texts_of(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    span = "struct<kind: string, start: int, end: int, log10_guesses: double>"
    return map_batches(rows, make, f"doc_id {kind}, spans array<{span}>, listed string, fixed string")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2("fixed", 256).alias("base_sha256"),
        F.col("listed").alias("spans"),
    )
