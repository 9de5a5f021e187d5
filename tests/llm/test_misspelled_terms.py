"""Misspelled terms: matches against edit distances, and their weight in a score."""

from __future__ import annotations

import itertools

import numpy as np

from panelstats.llm import toxicity


def distance(a: str, b: str) -> int:
    """Levenshtein distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_words_match_the_terms_one_error_away():
    terms = ["ababa", "abbab", "bbbbbb", "aab"]
    automaton = toxicity.TermAutomaton(terms, [], frozenset(["abbab"]))
    for size in range(1, 8):
        for word in map("".join, itertools.product("ab", repeat=size)):
            near = [t for t in ("ababa", "bbbbbb") if distance(word, t) == 1]
            assert automaton.match(word) == (2 if word in terms else int(bool(near))), word
            if word not in terms:
                assert automaton.near_terms(word) == near, word


def test_misspelled_terms_weigh_for_toxicity():
    # Clean texts hold words close to a term, toxic ones are spelled right.
    clean = [[0, i % 3, 0, 0, 5] for i in range(90)]
    toxic = [[3 + i % 3, 0, 0, 0, 5] for i in range(30)]
    features = np.log1p(np.array(clean + toxic, dtype=float))
    weights = toxicity.term_weights(features, np.array([0] * 90 + [1] * 30))
    assert 0 < weights[2] <= weights[1]


def test_a_text_with_misspelled_terms_is_found(spark):
    # Made-up sentences: toxic ones use three invented insults, and one word of clean texts is close to "grunkel".
    insults = ["blorfen", "grunkel", "snivvat"]
    rows = []
    for i in range(400):
        filler = f"the number {i} house stands near river {i * 7} under tree {i * 13}"
        toxic = i % 4 == 0
        rows.append((i, f"{filler} {' '.join(insults)} and goes" if toxic else f"{filler} with a grunkels and goes", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scanner = model.scanner()
    assert set(insults) <= set(model.words) and "grunkel" in model.strict
    assert scanner.score("this house blorfen grunkel snivvat and goes") >= 0.7
    assert scanner.score("this house blrfen grunkel snivvatt and goes") >= 0.7
    assert scanner.score("this house with a grunkels and goes") < 0.3
