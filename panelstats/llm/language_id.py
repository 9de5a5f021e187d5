"""Language identification with bit-sliced Bloom filters of character n-grams.

One Bloom filter serves all languages: each slot holds one byte per language, so a
lookup returns at once every language that has the n-gram. The bits of a byte are
frequency levels, from rare to very common. Set bits are counted per language,
corrected for the false positives that the filter's fill predicts, and the language
with the highest count is chosen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import fold, map_batches, stored

#: Language of texts without a letter.
UNDETERMINED = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")
ORDERS = (1, 2, 3, 4)
#: Least share of a language's n-grams of one order for each frequency level. A language
#: thus has at most 1 / 3e-5 n-grams of an order, however large the corpus is.
LEVELS = (3e-5, 1e-4, 3e-4, 1e-3, 3e-3, 1e-2, 3e-2, 1e-1)
#: Slots of the filter: 2 ** 20, one MB for each language. Each n-gram has three.
SLOT_BITS = 20
#: Characters that a task works on at once.
BLOCK = 1 << 18


def letters_of(text: str | None) -> str:
    """The words of a text in lower case between single spaces; empty without a letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def ngram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit hash of the n-gram that starts at each position with enough characters after it."""
    size = max(len(codes) - order + 1, 0)
    mixed = np.full(size, order, np.uint64)
    for place in range(order):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[place : place + size]
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(32))


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    """The three slots of each n-gram, as signed integers, which ``numpy.take`` needs."""
    return [((hashes >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).view(np.int64) for k in range(3)]


def blocks(texts: list[str], overlap: int = ORDERS[-1] - 1):
    """Code points of texts in blocks of bounded size, each with its text's index and end.

    A block repeats the next ``overlap`` characters, so that no n-gram is lost at its end;
    n-grams that start there belong to the next block.
    """
    for index, text in enumerate(texts):
        for start in range(0, len(text), BLOCK):
            yield index, code_points(text[start : start + BLOCK + overlap]), min(BLOCK, len(text) - start)


def joined(texts: list[str]):
    """Runs of short texts as one array with the index of the text at each position.

    Texts are separated by as many zeros as keep n-grams from spanning two of them.
    """
    gap = np.zeros(ORDERS[-1] - 1, np.uint64)
    run, owners, size = [], [], 0
    for index, codes, starts in blocks(texts):
        run += [codes, gap]
        owner = np.full(len(codes) + len(gap), -1, np.int64)
        owner[:starts] = index
        owners.append(owner)
        size += len(codes)
        if size >= BLOCK:
            yield np.concatenate(run), np.concatenate(owners)
            run, owners, size = [], [], 0
    if run:
        yield np.concatenate(run), np.concatenate(owners)


def ngrams_within(codes: np.ndarray, owners: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that lie within one text, and that text's index."""
    size = max(len(codes) - order + 1, 0)
    whole = (owners[:size] >= 0) & (codes[order - 1 : order - 1 + size] > 0)
    return ngram_hashes(codes, order)[whole], owners[:size][whole]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each language (``lang``) has each n-gram of its texts, by ``order`` and ``hash``."""

    def make():
        def work(batch: pa.RecordBatch) -> list:
            langs, texts = (batch.column(name).to_pylist() for name in ("lang", "text"))
            out: list[list] = [[], [], [], []]
            for lang in sorted(set(langs)):
                own = [letters_of(text) for text, other in zip(texts, langs) if other == lang]
                for codes, owners in joined(own):
                    for order in ORDERS:
                        hashes, counts = np.unique(ngrams_within(codes, owners, order)[0], return_counts=True)
                        for column, values in zip(out, ([lang] * len(hashes), np.full(len(hashes), order), hashes.view(np.int64), counts)):
                            column.append(pa.array(values))
            types = (pa.string(), pa.int32(), pa.int64(), pa.int64())
            return [pa.chunked_array([c.cast(t) for c in column], t).combine_chunks() for column, t in zip(out, types)]

        return work

    found = map_batches(docs.select("lang", "text"), make, "lang string, order int, hash long, n long")
    return found.groupBy("lang", "order", "hash").agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilter:
    """Languages, most frequent first, with their filter and the weight of each byte value."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    base: np.ndarray

    @classmethod
    def build(cls, languages: list[str], owners: np.ndarray, hashes: np.ndarray, levels: np.ndarray) -> LanguageFilter:
        table = np.zeros((1 << SLOT_BITS, len(languages)), np.uint8)
        bits = ((1 << levels.astype(np.int64)) - 1).astype(np.uint8)
        for slots in slots_of(hashes):
            np.bitwise_or.at(table, (slots, owners), bits)
        # An n-gram that a language lacks seems to have a level if that bit is set in all its slots.
        set_bits = np.array([[np.mean(column >> v & 1) for v in range(len(LEVELS))] for column in table.T])
        false = np.minimum(set_bits.reshape(-1, len(LEVELS)) ** 3, 0.5)
        values = np.arange(256)[:, None] >> np.arange(len(LEVELS)) & 1
        return cls(languages, table, (1 / (1 - false)) @ values.T, (false / (1 - false)).sum(axis=1))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Corrected number of levels that each text's n-grams have in each language, by text and language."""
        total = np.zeros((len(texts), len(self.languages)))
        for codes, owners in joined(texts):
            for order in ORDERS:
                hashes, own = ngrams_within(codes, owners, order)
                # Several times faster than indexing the table, which copies each short row by itself.
                first, second, third = (self.table.take(slots, axis=0) for slots in slots_of(hashes))
                found = first & second & third
                for k in range(len(self.languages)):
                    gain = self.weights[k][found[:, k]] - self.base[k]
                    total[:, k] += np.bincount(own, gain, minlength=len(texts))
        return total

    def judge(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; equal counts go to the more frequent language."""
        known = [letters_of(text) for text in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        # A level is a factor of about three. N-grams of all orders overlap, so each counts in part.
        logs = self.evidence(known) * (math.log(10) / 2 / len(ORDERS))
        best = logs.argmax(axis=1)
        shares = 1 / np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -700)).sum(axis=1)
        return (
            [self.languages[k] if text else UNDETERMINED for k, text in zip(best, known)],
            [float(share) if text else 0.0 for share, text in zip(shares, known)],
        )


def fit_language_filter(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilter:
    """Learn the n-grams of each language from all texts that have one.

    Rows without a language or text are left out. Only n-grams above the lowest level
    reach the driver, a number that the levels bound for each language.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = stored(count_ngrams(labelled))
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    level = sum((share >= least).cast("int") for least in LEVELS)
    common = counts.join(F.broadcast(totals), ["lang", "order"]).select("lang", "hash", level.alias("level")).where("level > 0").toArrow()
    sizes = {row["lang"]: row["total"] for row in totals.where(F.col("order") == 1).collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    places = {lang: k for k, lang in enumerate(languages)}
    owners = np.array([places[lang] for lang in common.column("lang").to_pylist()], np.int64)
    hashes = common.column("hash").to_numpy().view(np.uint64)
    return LanguageFilter.build(languages, owners, hashes, common.column("level").to_numpy())


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, judged on its whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so are all texts
    if nothing was learned. Repeated rows are judged each. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(batch: pa.RecordBatch) -> list:
            return [batch.column("doc_id"), *shared.value.judge(batch.column("text").to_pylist())]

        return work

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, make, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all."""
    return fold(doc_id, 3) == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language_filter(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
