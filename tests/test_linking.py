"""Name grouping and school identities agree with a plain Python version."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from panelstats import jobs
from panelstats.functions.parsing import MISSING_TOKENS
from panelstats.plans.linking import QUOTES, institution_name_grouping, school_identity_linking


def fold(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    plain = "".join(c for c in plain if c not in QUOTES)
    return re.sub(r"\s+", " ", plain).strip().upper()


def code_of(code):
    if code is None or code in MISSING_TOKENS:
        return None
    t = code.strip()
    if t == "":
        return None
    return re.sub(r"^0+(?=.)", "", t)


def expected_groups(pairs):
    rows = [(code_of(c), n, fold(n)) for c, n in pairs if n is not None and n not in MISSING_TOKENS]
    codes_by_key = defaultdict(set)
    for c, _, k in rows:
        if c is not None:
            codes_by_key[k].add(c)
    spell = defaultdict(Counter)
    linked = Counter()
    for c, n, k in rows:
        if c is None:
            owners = codes_by_key.get(k, set())
            c = min(owners) if len(owners) == 1 else None
            linked[(c, k)] += 1
        spell[(c, k)][n] += 1
    out = {}
    for (c, k), counts in spell.items():
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        out[(c, k)] = (best, len(counts), sum(counts.values()), linked[(c, k)])
    return out


def test_name_grouping_folds_spellings(spark):
    # Made-up institution names with case, accent, quote and spacing variants.
    pairs = [
        ("001", "Universidade Federal de Três Rios"),
        ("1", "UNIVERSIDADE FEDERAL DE TRES RIOS"),
        ("1", "UNIVERSIDADE  FEDERAL DE TRÊS RIOS"),
        ("1", "UNIVERSIDADE FEDERAL DE TRÊS RIOS"),
        ("1", "UNIVERSIDADE FEDERAL DE TRÊS RIOS"),
        (None, "universidade federal de tres rios"),
        ("2", "FACULDADE 'SÃO JOÃO'"),
        ("3", "FACULDADE SAO JOAO"),
        (None, "Faculdade São João"),
        ("", "CENTRO UNIVERSITÁRIO ÚNICO"),
        ("4", None),
        ("5", "NA"),
    ]
    df = spark.createDataFrame(pairs, "institution_code string, institution_name string")
    got = {
        (r["institution_code"], r["name_key"]): (r["canonical_name"], r["spellings"], r["rows"], r["linked_rows"])
        for r in institution_name_grouping(df).collect()
    }
    assert got == expected_groups(pairs)
    assert got[("1", "UNIVERSIDADE FEDERAL DE TRES RIOS")] == ("UNIVERSIDADE FEDERAL DE TRÊS RIOS", 5, 6, 1)
    # Two codes share the folded name, so the uncoded row stays unlinked.
    assert got[(None, "FACULDADE SAO JOAO")][3] == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_name_grouping_on_course_rows(spark, request, which):
    source = request.getfixturevalue(which)
    rows = [tuple(r) for r in jobs.Inputs(spark, source).raw.course_rows.select("institution_code", "institution_name").collect()]
    got = {
        (r["institution_code"], r["name_key"]): (r["canonical_name"], r["spellings"], r["rows"], r["linked_rows"])
        for r in institution_name_grouping(jobs.Inputs(spark, source).raw.course_rows).collect()
    }
    assert got == expected_groups(rows)


def expected_identities(lines):
    def present(v):
        return v is not None and v not in MISSING_TOKENS

    def profile(r):
        if present(r["school_name"]) and present(r["state_code"]) and present(r["municipality"]):
            return (fold(r["school_name"]), r["state_code"].strip().upper(), fold(r["municipality"]))
        return None

    owners = defaultdict(set)
    for r in lines:
        c = code_of(r["school_code"]) if present(r["school_code"]) else None
        if c is not None and profile(r) is not None:
            owners[profile(r)].add(c)
    out = {}
    for r in lines:
        c = code_of(r["school_code"]) if present(r["school_code"]) else None
        if c is not None:
            out[r["row_id"]] = (c, "code")
        else:
            o = owners.get(profile(r), set())
            out[r["row_id"]] = (min(o), "profile") if len(o) == 1 else (None, None)
    return out


SCHOOL_COLUMNS = "row_id bigint, source_file string, line_no int, school_code string, school_name string, " \
    "network string, state_code string, municipality string"


def test_school_identities_follow_codes_and_unique_profiles(spark):
    # Made-up school lines: a renamed school, a moved school, and uncoded lines
    # whose profile is unique, shared by two codes, or incomplete.
    lines = [
        (1, "f", 1, "0042", "Escola Alfa", "Municipal", "SP", "Campinas"),
        (2, "f", 2, "42", "ESCOLA ALFA NOVA", "Estadual", "sp", "Campinas"),
        (3, "f", 3, None, "escola alfa", "Municipal", " SP ", "CAMPINAS"),
        (4, "f", 4, "7", "Escola Beta", "Municipal", "RJ", "Niterói"),
        (5, "f", 5, "8", "Escola Beta", "Estadual", "RJ", "Niteroi"),
        (6, "f", 6, "", "ESCOLA BETA", "Municipal", "RJ", "Niterói"),
        (7, "f", 7, "NA", "Escola Gama", "Federal", None, "Natal"),
        (8, "f", 8, "9", "Escola Gama", "Federal", "RN", "Natal"),
        (9, "f", 9, "9", "Escola Gama", "Federal", "RN", "Parnamirim"),
    ]
    df = spark.createDataFrame(lines, SCHOOL_COLUMNS)
    got = {r["row_id"]: r for r in school_identity_linking(df).collect()}
    want = expected_identities([r.asDict() for r in df.collect()])
    assert {k: (r["identity"], r["linked_by"]) for k, r in got.items()} == want
    assert want[3] == ("42", "profile") and want[6] == (None, None) and want[7] == (None, None)
    assert got[1]["identity_lines"] == 3 and got[1]["identity_networks"] == 2
    assert got[8]["identity_places"] == 2


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_school_identities_on_school_lines(spark, request, which):
    source = request.getfixturevalue(which)
    lines = jobs.Inputs(spark, source).school_lines
    got = jobs.school_identity_linking(spark, source).collect()
    assert len(got) == lines.count()
    want = expected_identities([r.asDict() for r in lines.collect()])
    assert {r["row_id"]: (r["identity"], r["linked_by"]) for r in got} == want
