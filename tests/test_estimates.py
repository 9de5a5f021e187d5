"""Approximate summaries stay within their error bounds of exact answers.

Exact answers come from the reference load SQL run in DuckDB; the least
squares fit is compared with numpy's solver on the same rows.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelstats import jobs
from panelstats.plans.loads import LOADS_SQL
from tests.conftest import duck

DIRS = ["small_dir", "odd_dir", "mid_dir"]


def _frame(source: str, sql: str) -> list[tuple]:
    return duck(source).execute(sql).fetchall()


def _check_quartiles(got, exact, keys):
    lists: dict = {}
    for *key, score in exact:
        lists.setdefault(tuple(key), []).append(score)
    groups = {k: np.array(v) for k, v in lists.items()}
    assert len(got) == len(groups)
    for r in got:
        values = np.sort(groups[tuple(r[k] for k in keys)])
        n = len(values)
        assert r["rows"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = r[name]
            assert v in values
            lo = int(np.searchsorted(values, v, "left")) + 1
            hi = int(np.searchsorted(values, v, "right"))
            target = math.ceil(p * n)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (r, name, lo, hi, target)


@pytest.mark.parametrize("which", DIRS)
def test_state_quartiles_are_ranked_scores(spark, request, which):
    source = request.getfixturevalue(which)
    exact = _frame(source, LOADS_SQL + "SELECT state_code, year, score FROM school_years WHERE score IS NOT NULL")
    got = jobs.approx_state_median(spark, source).collect()
    _check_quartiles(got, exact, ["state_code", "year"])


@pytest.mark.parametrize("which", DIRS)
def test_area_quartiles_are_ranked_scores(spark, request, which):
    source = request.getfixturevalue(which)
    exact = _frame(source, LOADS_SQL + "SELECT course_name, score FROM course_years WHERE score IS NOT NULL")
    got = jobs.approx_area_quartiles(spark, source).collect()
    _check_quartiles(got, exact, ["course_name"])


DISTINCT_SQL = LOADS_SQL + """
, s AS (
    SELECT upper(trim(state_code)) AS code, count(DISTINCT school_code) AS schools
    FROM school_lines WHERE school_code IS NOT NULL GROUP BY 1
), c AS (
    SELECT upper(trim(state_code)) AS code, count(DISTINCT institution_code) AS institutions
    FROM course_rows WHERE institution_code IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.code, c.code) AS state_code, coalesce(schools, 0) AS schools,
       coalesce(institutions, 0) AS institutions
FROM s FULL JOIN c ON s.code = c.code
WHERE coalesce(s.code, c.code) IN (SELECT state_code FROM state_codes)
"""


@pytest.mark.parametrize("which", DIRS)
def test_distinct_counts_within_five_percent(spark, request, which):
    source = request.getfixturevalue(which)
    exact = {r[0]: (r[1], r[2]) for r in duck(source).execute(DISTINCT_SQL).fetchall()}
    got = {r["state_code"]: (r["schools"], r["institutions"]) for r in jobs.approx_distinct_schools(spark, source).collect()}
    assert set(got) == set(exact)
    for code, (s, i) in exact.items():
        gs, gi = got[code]
        assert abs(gs - s) <= 0.05 * s and abs(gi - i) <= 0.05 * i, (code, got[code], exact[code])


@pytest.mark.parametrize("which", DIRS)
def test_top_areas_bounds(spark, request, which):
    source = request.getfixturevalue(which)
    con = duck(source)
    total = con.execute("SELECT count(*) FROM course_rows").fetchone()[0]
    exact = dict(
        con.execute(
            "SELECT assessment_area, count(*) FROM course_rows WHERE assessment_area IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = jobs.approx_top_areas(spark, source).collect()
    assert [r["rank"] for r in got] == list(range(1, min(20, len(exact)) + 1))
    margin = 0.001 * total
    for r in got:
        assert exact[r["assessment_area"]] <= r["rows"] <= exact[r["assessment_area"]] + margin
    ordered = sorted(exact.values(), reverse=True)
    if len(ordered) >= 20:
        twentieth = ordered[19]
        names = {r["assessment_area"] for r in got}
        assert all(a in names for a, n in exact.items() if n > twentieth + margin)
    keys = [(-r["rows"], r["assessment_area"]) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("which", DIRS)
def test_sample_is_stratified_and_repeatable(spark, request, which):
    source = request.getfixturevalue(which)
    exact = dict(
        duck(source)
        .execute(LOADS_SQL + "SELECT state_code, count(DISTINCT school_id) FROM school_years GROUP BY 1")
        .fetchall()
    )
    def order(t):
        return tuple((x is None, x if x is not None else "") for x in t)

    first = sorted((tuple(r) for r in jobs.stratified_school_sample(spark, source).collect()), key=order)
    again = sorted((tuple(r) for r in jobs.stratified_school_sample(spark, source).collect()), key=order)
    assert first == again
    assert len(set((s, i) for s, i, _ in first)) == len(first)
    picked: dict = {}
    for state, _, n in first:
        assert n == exact[state]
        picked[state] = picked.get(state, 0) + 1
    assert set(picked) == set(exact)
    for state, n in exact.items():
        mean = 0.01 * n
        sd = math.sqrt(n * 0.01 * 0.99)
        assert mean - 3 * sd <= picked[state] <= max(1, mean + 3 * sd), (state, picked[state], n)


def _fit(rows):
    x = np.array([[r[0], r[1], 1.0] for r in rows])
    y = np.array([r[2] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    r2 = 1 - float(resid @ resid) / float(((y - y.mean()) ** 2).sum())
    return coef, r2


@pytest.mark.parametrize("which", DIRS)
def test_component_weights_match_least_squares(spark, request, which):
    source = request.getfixturevalue(which)
    rows = (
        duck(source)
        .execute(
            LOADS_SQL + "SELECT general_std, subject_std, score FROM course_years "
            "WHERE general_std IS NOT NULL AND subject_std IS NOT NULL AND score IS NOT NULL"
        )
        .fetchall()
    )
    (wg, ws, b), r2 = _fit(rows)
    got = jobs.score_component_weights(spark, source).collect()
    assert len(got) == 1
    g = got[0]
    assert g["rows"] == len(rows)
    for a, e in ((g["w_general"], wg), (g["w_subject"], ws), (g["intercept"], b), (g["r2"], r2)):
        assert math.isclose(a, e, rel_tol=1e-6, abs_tol=1e-8), (g, (wg, ws, b, r2))
