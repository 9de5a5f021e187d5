"""Language identification on held-out texts, odd rows and long texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelstats.llm import language_id
from panelstats.llm.language_id import UNDETERMINED

SYLLABLES = {"north": ["ka", "to", "mir", "sel"], "south": ["bou", "ka", "lén", "dro"], "east": ["шу", "ка", "рен", "то"]}


def text_of(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, text_of(lang, rng.randint(3, 60), rng), lang, 1.0) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "north", 0.0), (901, "", "south", 0.0), (902, "12 + 3 = 15 ½", None, 0.0), (903, "漢字", None, 0.0)]
    rows += [(None, "ka to mir sel mir to", None, 0.0)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_texts_get_their_language(docs):
    seen = docs.where("doc_id % 4 != 1 OR doc_id >= 900")
    model = language_id.fit_language_filter(seen)
    found = language_id.identify_languages(docs, model).collect()
    assert len(found) == docs.count()
    langs = {row["doc_id"]: row["lang"] for row in docs.collect()}
    rest = [row for row in found if row["doc_id"] is not None and row["doc_id"] < 900 and row["doc_id"] % 4 == 1]
    assert len(rest) == 45 and all(row["lang_pred"] == langs[row["doc_id"]] for row in rest)
    assert all(0 <= row["score"] <= 1 for row in found)
    by_id = {row["doc_id"]: row["lang_pred"] for row in found}
    assert by_id[900] == by_id[901] == by_id[902] == UNDETERMINED
    assert by_id[903] in SYLLABLES and by_id[None] == "north"


def test_nothing_learned_and_no_rows(spark, docs):
    model = language_id.fit_language_filter(docs.where("lang IS NULL"))
    assert {row["lang_pred"] for row in language_id.identify_languages(docs, model).collect()} == {UNDETERMINED}
    assert language_id.identify_languages(docs.limit(0), model).count() == 0


def test_blocks_lose_no_ngram(monkeypatch):
    """A text cut into blocks has the n-grams of the whole text."""
    texts = [language_id.letters_of(text_of("south", n, random.Random(n))) for n in (200, 0, 1, 40)]
    whole = [(i, h) for i, text in enumerate(texts) for n in language_id.ORDERS for h in language_id.ngram_hashes(language_id.code_points(text), n)]
    monkeypatch.setattr(language_id, "BLOCK", 16)
    cut = []
    for codes, owners in language_id.joined(texts):
        for order in language_id.ORDERS:
            hashes, own = language_id.ngrams_within(codes, owners, order)
            cut += list(zip(own, hashes))
    assert sorted(cut) == sorted(whole)


def test_lookup_returns_all_languages_of_an_ngram():
    """A full filter finds each n-gram with its level; false positives are corrected on average."""
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 60_000).astype(np.uint64)
    owners = np.arange(len(hashes)) % 2
    model = language_id.LanguageFilter.build(["a", "b"], owners, hashes, np.full(len(hashes), 3))
    slots = language_id.slots_of(hashes)
    masks = model.table[slots[0]] & model.table[slots[1]] & model.table[slots[2]]
    assert (masks[np.arange(len(hashes)), owners] == 0b111).all()
    other = rng.integers(0, 2**63, 200_000).astype(np.uint64)
    slots = language_id.slots_of(other)
    masks = model.table[slots[0]] & model.table[slots[1]] & model.table[slots[2]]
    assert abs(np.mean(model.weights[0][masks[:, 0]] - model.base[0])) < 0.01


def test_evidence_equals_the_sum_over_single_ngrams():
    """Also for texts without a letter, beside others in one run."""
    rng = random.Random(5)
    texts = [language_id.letters_of(text) for text in (text_of("north", 30, rng), None, "12", text_of("east", 9, rng), "ka")]
    hashes = np.random.default_rng(2).integers(0, 2**63, 500_000).astype(np.uint64)
    known = np.concatenate([language_id.ngram_hashes(language_id.code_points(texts[0]), n) for n in language_id.ORDERS])
    hashes = np.concatenate([hashes, known])
    model = language_id.LanguageFilter.build(["a", "b"], np.arange(len(hashes)) % 2, hashes, np.arange(len(hashes)) % 8 + 1)
    expected = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        for n in language_id.ORDERS:
            for ngram in language_id.ngram_hashes(language_id.code_points(text), n):
                slots = language_id.slots_of(np.array([ngram]))
                assert all(np.can_cast(slot.dtype, np.intp) for slot in slots)
                found = np.bitwise_and.reduce([model.table[slot[0]] for slot in slots])
                expected[row] += [model.weights[k][found[k]] - model.base[k] for k in range(2)]
    assert np.allclose(model.evidence(texts), expected, atol=1e-9) and expected[0].any()
