"""Toxicity scores from a learned lexicon, misspellings and context.

Labelled documents give the lexicon: whole words, and stems that many words
continue, that are far more frequent in toxic documents. A Levenshtein
automaton for one typing error is intersected with the trie of the lexicon.
Each match is weighed in its window: close to other matches it counts more. Terms
inside a quotation count like others, unless labelled quotations show that they
weigh less or more. A logistic model turns this into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import fold, map_batches, texts_of
from panelstats.session import durable

WORD = re.compile(r"\w+(?:[*@$]+\w+)*")
#: Labelled documents that a model is fitted on at most.
FIT_ROWS = 20_000
#: A term occurs in this share of the toxic documents at least, so a lexicon has a bounded size.
LEAST_SHARE = 0.005
LEAST_DOCUMENTS = 3
#: How much more frequent a term is in toxic documents than in others.
LEAST_RATIO = 20
#: Next letters that a stem has at least.
LEAST_BRANCHES = 4
#: Shortest word that may hold one typing error.
MISSPELLED_LENGTH = 5
#: A term whose near misses are in a larger share of the clean documents allows no error.
MOST_NEAR_SHARE = 0.003
#: Words, before and after a match, that make up its context.
WINDOW = 12
#: A quotation, from its opening mark to the closing one.
QUOTATION = re.compile('"[^"]*"|“[^“”]*”|«[^«»]*»|„[^„“”]*[“”]')
#: Words whose result a task keeps before it starts afresh.
CACHED = 1_000_000


class TermAutomaton:
    """Matches words against a trie of terms with up to one error, as a DFA built on demand.

    A state is a set of (trie node, errors so far). Stems match any word that
    starts with them; longer ones may hold an error before their last letter.
    Terms in ``strict`` match without an error only.
    Results: 0 for no match, 1 for a match with an error and 2 for an exact one.
    """

    def __init__(self, words: list[str], stems: list[str], strict: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        self.terms: dict[int, str] = {}
        for terms, ends in ((words, self.ends), (stems, self.stems)):
            for term in terms:
                node = self.insert(term)
                ends[node] = 1 if term in strict else len(term)
                self.terms[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}
        self.start = self.number({(0, 0)})

    def insert(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def number(self, state: set[tuple[int, int]]) -> int:
        # A letter missing in the text: go down the trie without reading.
        state |= {(child, 1) for node, errors in state if not errors for child in self.children[node].values()}
        key = frozenset(s for s in state if not (s[1] and (s[0], 0) in state))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key]

    def step(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self.states[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], errors))
            if not errors:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        return self.number(reached)

    def stem_read(self, state: int, letter: str) -> int:
        """The result for a stem whose last letter is read now, or 0."""
        read = ((self.stems.get(self.children[node].get(letter), 0), errors) for node, errors in self.states[state])
        return max((2 - errors for size, errors in read if size >= (MISSPELLED_LENGTH if errors else 1)), default=0)

    def match(self, word: str) -> int:
        state, near = self.start, 0
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self.step(state, letter), self.stem_read(state, letter)
            state, stem = after
            if stem == 2:
                return 2
            near = near or stem
            if not self.states[state]:
                return near
        ends: dict[int, int] = {}
        for node, errors in self.states[state]:
            ends[errors] = max(ends.get(errors, 0), self.ends.get(node, 0))
        return 2 if ends.get(0) else max(near, int(ends.get(1, 0) >= MISSPELLED_LENGTH))

    def near_terms(self, word: str) -> list[str]:
        """The terms that ``word`` matches with an error."""
        state, found = self.states[self.start], set()
        for letter in word:
            read = {self.children[node].get(letter) for node, errors in state if errors}
            found |= {node for node in read if self.stems.get(node, 0) >= MISSPELLED_LENGTH}
            state = self.states[self.step(self.numbers[state], letter)]
        found |= {node for node, errors in state if errors and self.ends.get(node, 0) >= MISSPELLED_LENGTH}
        return sorted(self.terms[node] for node in found)


@dataclass
class ToxicityModel:
    """Terms and weights.

    ``strict``: terms that allow no error. ``harmless``: near misses that clean documents use.
    """

    words: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    strict: frozenset[str] = frozenset()
    harmless: set[str] = field(default_factory=set)
    weights: list[float] = field(default_factory=lambda: [-4.0, 2.0, 1.0, 0.0, 0.5, 0.0])

    def scanner(self) -> Scanner:
        return Scanner(self)


class Scanner:
    """Finds the terms of a model in texts, with the results for known words kept."""

    def __init__(self, model: ToxicityModel):
        self.model, self.automaton = model, TermAutomaton(model.words, model.stems, model.strict)
        self.seen: set[str] = set()
        self.hits: dict[str, int] = {}

    def features(self, text: str) -> list[float]:
        """Exact and misspelled matches, those in quotations, the densest window and the text's words, on a log scale.

        All are 0 for a text without a match.
        """
        text = text.lower()
        words = set(WORD.findall(text))
        if len(self.seen) > CACHED:
            self.seen, self.hits = set(), {}
        for word in words - self.seen:
            if word not in self.model.harmless and (kind := self.automaton.match(word)):
                self.hits[word] = kind
        self.seen |= words
        if self.hits.keys().isdisjoint(words):
            return [0.0] * 5
        found, exact, near, quoted = [], 0, 0, 0
        quotations = QUOTATION.finditer(text)
        quotation = next(quotations, None)
        for place, match in enumerate(WORD.finditer(text)):
            if kind := self.hits.get(match[0]):
                while quotation and quotation.end() <= match.start():
                    quotation = next(quotations, None)
                exact, near = exact + (kind == 2), near + (kind == 1)
                quoted += quotation is not None and quotation.start() < match.start()
                found.append(place)
        densest = first = 0
        for last, place in enumerate(found):
            while place - found[first] > WINDOW:
                first += 1
            densest = max(densest, last - first)
        return [math.log1p(x) for x in (exact, near, quoted, densest, place)]

    def score(self, text: str) -> float:
        bias, *weights = self.model.weights
        total = bias + sum(w * x for w, x in zip(weights, self.features(text)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def learned_terms(counts: DataFrame, toxic: int, clean: int) -> tuple[list[str], list[str]]:
    """Words and stems of the lexicon from document counts per word."""
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    telling = (F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO)
    words = [row[0] for row in counts.where(telling & (F.length("word") >= 3)).select("word").collect()]
    starts = counts.where("length(word) > 3").select(
        F.explode(F.sequence(F.lit(3), F.least(F.length("word") - 1, F.lit(10)))).alias("size"), "*"
    )
    stems = (
        starts.groupBy(F.expr("left(word, size)").alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.collect_set(F.expr("substring(word, size + 1, 1)")).alias("next"))
        .where(telling & (F.size("next") >= LEAST_BRANCHES))
    )
    kept: list[str] = []
    for stem in sorted((row[0] for row in stems.select("stem").collect()), key=len):
        if not any(stem.startswith(shorter) for shorter in kept):
            kept.append(stem)
    # Words that a stem starts stay too: they allow an error in any letter.
    return sorted(words), sorted(kept)


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> list[float]:
    """Bias and weights by Newton's method, with a small penalty on large weights."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        curve = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights.tolist()


def term_weights(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Bias and weights; that of misspelled terms lies between 0 and that of exact ones.

    Few toxic texts hold misspelled terms, while clean ones hold many words close to a
    term. So each toxic text also counts as if all its terms were misspelled, and the
    weight that explains all of these best is taken.
    """
    exact, near, *context = features.T
    bias, *weights = logistic_weights(np.column_stack([exact, *context]), labels)
    known = bias + np.column_stack([exact, *context]) @ weights
    toxic = labels == 1
    misspelled = np.log1p(np.expm1(exact) + np.expm1(near))[toxic]
    known = np.concatenate([known, (known - weights[0] * exact)[toxic]])
    near = np.concatenate([near, misspelled])
    sign = np.where(np.concatenate([toxic, toxic[toxic]]), 1, -1)
    tried = np.linspace(0, max(weights[0], 0), 101)
    losses = [np.logaddexp(0, -sign * (known + weight * near)).sum() for weight in tried]
    return [bias, weights[0], float(tried[np.argmin(losses)]), *weights[1:]]


def shingle_sketch(words: list[str]) -> int:
    """A number that near copies of a text mostly share."""
    return min((hash_of(" ".join(words[i : i + 4])) for i in range(max(1, len(words) - 3))), default=0)


def hash_of(text: str) -> int:
    return zlib.crc32(text.encode())


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn a model from ``labels`` (``doc_id``, ``toxic``) and the texts they belong to.

    At most ``rows`` labelled documents are used, chosen by a hash. Half of them give
    the lexicon and half the weights, and near copies count once. Null labels are
    ignored. Without a toxic document the model has no terms, and scores are low.
    Near misses that a clean document uses never count.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    # Bounded by `rows`, so that the texts stay where they are.
    rows_ = texts_of(docs).join(F.broadcast(chosen), "doc_id")

    def split_words():
        def work(batch):
            texts = [WORD.findall(text.lower()) for text in batch.column(1).to_pylist()]
            return [
                [shingle_sketch(words) for words in texts],
                batch.column(2),
                [hash_of(str(i)) // 16 % 2 for i in batch.column(0).to_pylist()],
                batch.column(1),
            ]

        return work

    sample = map_batches(
        rows_.select("doc_id", "text", "toxic"), split_words, "sketch long, toxic int, half int, text string"
    ).dropDuplicates(["sketch", "toxic"])
    sample = durable(sample)
    sizes = {(r.half, r.toxic): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}

    def count_words():
        def work(batch):
            toxic, clean = Counter(), Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(set(WORD.findall(text.lower())))
            words = list(toxic.keys() | clean.keys())
            return [words, [toxic[w] for w in words], [clean[w] for w in words]]

        return work

    counts = (
        map_batches(sample.where("half = 0").select("toxic", "text"), count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    counts = durable(counts)
    words, stems = learned_terms(counts, sizes.get((0, 1), 0), sizes.get((0, 0), 0))
    model = ToxicityModel(words, stems)

    def near_misses():
        automaton = TermAutomaton(words, stems)

        def work(batch):
            pairs = [(w, t) for w in batch.column(0).to_pylist() if automaton.match(w) == 1 for t in automaton.near_terms(w)]
            return [[word for word, _ in pairs], [term for _, term in pairs]]

        return work

    used = counts.where("clean > 0").select("word", "clean")
    near = durable(map_batches(used.select("word"), near_misses, "word string, term string"))
    common = near.join(used, "word").groupBy("term").agg(F.sum("clean").alias("clean"))
    most = max(1, MOST_NEAR_SHARE * sizes.get((0, 0), 0))
    model.strict = frozenset(row[0] for row in common.where(F.col("clean") > most).select("term").collect())
    model.harmless = {row[0] for row in near.where(~F.col("term").isin(*model.strict)).select("word").distinct().collect()}

    def measure():
        scanner = model.scanner()
        return lambda batch: [batch.column(0), [scanner.features(t) for t in batch.column(1).to_pylist()]]

    fitted = map_batches(
        sample.where("half = 1").select("toxic", "text"), measure, "toxic int, features array<double>"
    ).toPandas()
    if fitted["toxic"].nunique() > 1:
        model.weights = term_weights(np.stack(fitted["features"].to_numpy()), fitted["toxic"].to_numpy())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity``, from 0 to 1, over whole texts.

    A null text counts as an empty one. All rows and columns stay; a column
    ``toxicity`` that is already there is replaced. The work needs no shuffle.
    """
    rows = docs.drop("toxicity")
    schema = rows.select("*", F.lit(0.0).alias("toxicity")).schema
    place = rows.columns.index(text_col)

    def run(batches):
        scanner = model.scanner()
        for batch in batches:
            scores = [scanner.score(text or "") for text in batch.column(place).to_pylist()]
            yield batch.append_column("toxicity", pa.array(scores, pa.float64()))

    return rows.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no toxicity label is learned from."""
    return fold(doc_id, 3) == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = with_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
