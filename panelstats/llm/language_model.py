"""A hidden Markov language model over the words of a corpus.

Frequent words are symbols of their own. All other words fall into classes by
their last letters, and within a class a word's probability follows its count.
Baum-Welch counts from every training document are summed over all partitions
to train the latent states. The scaled forward recursion then gives the exact
probability of each text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.texts import fold, map_batches, texts_of
from panelstats.session import durable

#: A word with this share of all training words has a symbol of its own: 50,000 at most.
SYMBOL_SHARE = 2e-5
#: A word with this share has its count sent to every task: 1,000,000 words at most.
KNOWN_SHARE = 1e-6
#: Classes of the other words.
CLASSES = 2048
STATES = 8
#: Documents for the first, rough training of the states, with a passage of so many characters each.
SEED_ROWS = 1_000
SEED_CHARS = 4_000
SEED_PASSES = 8
#: Baum-Welch passes over all training documents.
PASSES = 2
#: Training texts are cut into runs of so many words, which bounds a task's memory.
RUN = 1024


def words_of(text: str) -> list[bytes]:
    """Words between white space, with A to Z in lower case."""
    return text.encode().lower().split()


def class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


@dataclass
class Vocabulary:
    """Counts that every task needs; their size is bounded by the shares above.

    Symbols: first the classes, then the end of a text, then the frequent words.
    """

    symbols: dict[bytes, int]
    known: dict[bytes, int]
    class_totals: np.ndarray
    total: int
    distinct: int
    texts: int

    @property
    def size(self) -> int:
        return CLASSES + 1 + len(self.symbols)


class Reader(dict):
    """Maps words to codes: known words first, then the classes of all others."""

    def __init__(self, vocabulary: Vocabulary):
        known = vocabulary.known
        super().__init__(zip(known, range(len(known))))
        self.known, self.most = len(known), len(known) + 500_000
        own = (vocabulary.symbols.get(word) for word in known)
        #: For each code, its symbol and log10 of the count plus one.
        self.symbol_of = np.array(
            [class_of(w) if s is None else s for w, s in zip(known, own)] + list(range(CLASSES)), np.int32
        )
        self.log_of = np.log10(np.array([*known.values(), *[0] * CLASSES]) + 1.0)

    def __missing__(self, word: bytes) -> int:
        code = self.known + class_of(word)
        if len(self) < self.most:
            self[word] = code
        return code

    def codes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """The symbols of a text, with its end."""
        return np.append(self.symbol_of[self.codes(words)], np.int32(CLASSES))


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state and of each state's symbols."""

    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray  # one row per symbol

    def lanes(self, texts: list[np.ndarray]):
        """Texts side by side, longest first: their order, start places and how many last to each step."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        flat = np.concatenate([texts[i] for i in order])
        starts = np.cumsum(lengths) - lengths
        alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        return order, flat, starts, alive

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each text, by the scaled forward recursion."""
        if not texts:
            return np.zeros(0)
        order, flat, starts, alive = self.lanes(texts)
        logs, state = np.zeros(len(texts)), np.tile(self.first, (len(texts), 1))
        for step, n in enumerate(alive):
            state = (state[:n] @ self.moves if step else state[:n]) * self.symbols[flat[starts[:n] + step]]
            scale = state.sum(1)
            logs[:n] += np.log(scale)
            state /= scale[:, None]
        out = np.empty(len(texts))
        out[order] = logs
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, moves and symbols of the texts, by forward and backward recursion."""
        _, flat, starts, alive = self.lanes(texts)
        forward, scales = np.empty((len(flat), len(self.first)), np.float32), np.empty(len(flat))
        state = np.tile(self.first, (len(texts), 1))
        for step, n in enumerate(alive):
            at = starts[:n] + step
            state = (state[:n] @ self.moves if step else state[:n]) * self.symbols[flat[at]]
            scales[at] = state.sum(1)
            state /= scales[at][:, None]
            forward[at] = state
        backward = np.ones((len(texts), len(self.first)))
        moves = np.zeros_like(self.moves)
        for step in range(len(alive) - 1, -1, -1):
            n, at = alive[step], starts[: alive[step]] + step
            if step + 1 < len(alive) and (m := alive[step + 1]):
                after = at[:m] + 1
                ahead = self.symbols[flat[after]] * backward[:m] / scales[after][:, None]
                moves += forward[at[:m]].T @ ahead
                backward[:m] = ahead @ self.moves.T
            forward[at] *= backward[:n]
        first = forward[starts].sum(0)
        counts = np.stack(
            [np.bincount(flat, forward[:, k], len(self.symbols)) for k in range(len(self.first))], 1
        )
        return first, moves * self.moves, counts

    @staticmethod
    def from_counts(first: np.ndarray, moves: np.ndarray, symbols: np.ndarray, share: np.ndarray) -> HiddenMarkovModel:
        """Normalised counts. ``share``: how frequent each symbol is, mixed in so that none has probability 0."""
        symbols = symbols + 0.5 * len(share) * share[:, None]
        return HiddenMarkovModel(
            (first + 0.1) / (first + 0.1).sum(),
            (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True),
            symbols / symbols.sum(0),
        )


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, counted in the tasks before they are shuffled."""

    def make():
        def work(batch):
            counts = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
            return [list(counts.keys()), list(counts.values())]

        return work

    return map_batches(texts.select("text"), make, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The bounded part of the word counts, and the totals of all."""
    row = counts.agg(F.sum("n"), F.count("*")).first()
    # The end of a text is a token too, with one occurrence per text.
    total, distinct = (row[0] or 0) + texts, row[1] + bool(texts)
    known = counts.where(F.col("n") >= max(2, KNOWN_SHARE * total)).toPandas()
    known = {bytes(word): int(n) for word, n in zip(known["word"], known["n"])}
    frequent = sorted(word for word, n in known.items() if n >= max(5, SYMBOL_SHARE * total))
    symbols = {word: CLASSES + 1 + i for i, word in enumerate(frequent)}
    last = F.when(F.length("word") > 2, F.expr("substring(word, -2)")).otherwise(F.col("word"))
    classes = counts.groupBy((F.crc32(last) % CLASSES).alias("class")).agg(F.sum(F.col("n") + 1).alias("n")).collect()
    # One more in each class, for a word that training has not seen.
    totals = np.ones(CLASSES)
    for row in classes:
        totals[row[0]] += row[1]
    for word in frequent:
        totals[class_of(word)] -= known[word] + 1
    return Vocabulary(symbols, known, totals, total, distinct, texts)


def symbol_shares(vocabulary: Vocabulary) -> np.ndarray:
    counts = np.concatenate(
        [vocabulary.class_totals, [vocabulary.texts + 1], [vocabulary.known[w] for w in vocabulary.symbols]]
    )
    return counts / counts.sum()


def train(texts: DataFrame, vocabulary: Vocabulary, seed: int = 3) -> HiddenMarkovModel:
    """Latent states from all ``texts``.

    A rough model comes from passages of ``SEED_ROWS`` texts, anywhere in them. Each pass then takes the expected
    counts of every text, summed over all partitions, as the next model.
    """
    share, random = symbol_shares(vocabulary), np.random.default_rng(seed)
    reader = Reader(vocabulary)
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SEED_CHARS, F.lit(0)) + 1) + 1
    passage = F.substring("text", place.cast("int"), F.lit(SEED_CHARS))
    rows = texts.orderBy(F.xxhash64("doc_id", "text")).select(passage).limit(SEED_ROWS).collect()
    sample = [reader.symbols(words_of(row[0])) for row in rows]
    size = (vocabulary.size, STATES)
    model = HiddenMarkovModel.from_counts(
        np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES), random.random(size) * share[:, None] * 1e6, share
    )
    for _ in range(SEED_PASSES if sample else 0):
        model = HiddenMarkovModel.from_counts(*model.expected_counts(sample), share)
    for _ in range(PASSES if sample else 0):
        model = HiddenMarkovModel.from_counts(*summed_counts(texts, vocabulary, model), share)
    return model


def summed_counts(
    texts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts over all texts. Their size is that of the model, not of the corpus."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

    def make():
        vocabulary, model = shared.value
        reader = Reader(vocabulary)

        def work(batch):
            runs: list[np.ndarray] = []
            for text in batch.column(0).to_pylist():
                symbols = reader.symbols(words_of(text))
                runs += [symbols[i : i + RUN] for i in range(0, len(symbols), RUN)]
            first, moves, counts = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.symbols)
            for at in range(0, len(runs), 2000):
                for total, part in zip((first, moves, counts), model.expected_counts(runs[at : at + 2000])):
                    total += part
            used = np.flatnonzero(counts.sum(1))
            places = [*used.tolist(), *range(-1 - STATES, 0)]
            return [places, [*counts[used].tolist(), first.tolist(), *moves.tolist()]]

        return work

    parts = map_batches(texts.select("text"), make, "place int, counts array<double>")
    sums = parts.groupBy("place").agg(*[F.sum(F.col("counts")[k]).alias(f"k{k}") for k in range(STATES)]).toPandas()
    shared.unpersist()
    table = np.zeros((vocabulary.size + 1 + STATES, STATES))
    table[sums["place"].to_numpy()] = sums.drop(columns="place").to_numpy()
    return table[-1 - STATES], table[-STATES:], table[: vocabulary.size]


def score_texts(texts: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel, counts: DataFrame) -> DataFrame:
    """Scores of ``texts`` (``doc_id``, ``text``), one row each.

    Tasks know the counts of all but the rare words. Only those are shuffled, to
    meet their counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def make():
        vocabulary, model = shared.value
        reader = Reader(vocabulary)
        row = TaskContext.get().partitionId() << 33
        base_total = math.log10(vocabulary.total + vocabulary.distinct + 1)
        end_log = math.log10(vocabulary.texts + 1)
        class_logs = np.log10(vocabulary.class_totals)

        def work(batch):
            nonlocal row
            out: list[list] = [[] for _ in range(7)]
            texts = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                codes = reader.codes(words)
                symbols, logs = reader.symbol_of[codes], reader.log_of[codes]
                rare = np.flatnonzero(codes >= reader.known)
                in_class = symbols < CLASSES
                texts.append(np.append(symbols, np.int32(CLASSES)))
                for column, value in zip(
                    out,
                    (
                        row,
                        doc,
                        len(words) + 1,
                        len(words) - len(rare) + bool(vocabulary.texts),
                        float(logs.sum()) + end_log - base_total * (len(words) + 1),
                        # Within its class, a word has (count + 1) / total of the class.
                        float(logs[in_class].sum() - class_logs[symbols[in_class]].sum()),
                        [words[i] for i in rare],
                    ),
                ):
                    column.append(value)
                row += 1
            chances = np.concatenate(
                [model.log_probability(texts[at : at + 2000]) for at in range(0, len(texts), 2000)] or [[]]
            )
            out[5] = (np.array(out[5]) + chances / math.log(10)).tolist()
            return out

        return work

    scored = durable(
        map_batches(
            texts.select("doc_id", "text"),
            make,
            f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, "
            "rare array<binary>",
        )
    )
    found = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def language_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under a model of the ``training`` rows.

    Words are lower-cased (A to Z) and end at white space; the end of the text is one
    more token. ``score`` is that of the hidden Markov model, ``base_score`` that of
    independent words with one added to each count. ``n_known`` counts the tokens
    seen in training, ``train_tokens`` all tokens there.

    A null text is an empty one: only its end is scored. Repeated rows are scored
    and counted each. Other columns are not read. Without training rows, all
    words are unknown.
    """
    rows = docs.select("*", training.alias("in_training"))
    train_on = texts_of(rows.where("in_training"), id_col, text_col)
    counts = durable(count_words(train_on))
    vocabulary = read_vocabulary(counts, train_on.count())
    return score_texts(texts_of(docs, id_col, text_col), vocabulary, train(train_on, vocabulary), counts)


def held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that the model does not learn from."""
    return fold(doc_id, 7) == 2


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scores = language_scores(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
