"""Learned models: held-out accuracy against plain baselines, and k-means
assignments checked against their own centres by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from panelstats import jobs


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_forecast_beats_baselines_on_held_out_schools(spark, mid_dir):
    rows = _rows(jobs.school_score_forecast(spark, mid_dir))
    ids = [r["school_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all(r["last_earlier_score"] is not None and r["forecast_score"] is not None for r in rows)
    assert all((r["actual_score"] is None) == (r["split"] == "unscored") for r in rows)
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    assert train and test
    actual = np.array([r["actual_score"] for r in test])
    forecast = np.array([r["forecast_score"] for r in test])
    last = np.array([r["last_earlier_score"] for r in test])
    mean = np.mean([r["actual_score"] for r in train])
    rmse = np.sqrt(np.mean((forecast - actual) ** 2))
    assert rmse < np.sqrt(np.mean((mean - actual) ** 2))
    assert rmse <= np.sqrt(np.mean((last - actual) ** 2))


def test_forecast_split_is_repeatable(spark, small_dir):
    a = {r["school_id"]: r["split"] for r in _rows(jobs.school_score_forecast(spark, small_dir))}
    b = {r["school_id"]: r["split"] for r in _rows(jobs.school_score_forecast(spark, small_dir))}
    assert a == b


def test_classifier_beats_majority_band_on_held_out_offerings(spark, mid_dir):
    rows = _rows(jobs.grade_band_classifier(spark, mid_dir))
    keys = [(r["institution_id"], r["course_name"], r["year"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    train = [r["grade"] for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    majority = max(set(train), key=train.count)
    accuracy = np.mean([r["predicted_grade"] == r["grade"] for r in test])
    baseline = np.mean([majority == r["grade"] for r in test])
    assert accuracy > baseline


@pytest.mark.parametrize("source", ["small_dir", "odd_dir", "mid_dir"])
def test_profiles_are_nearest_centres(spark, source, request):
    rows = _rows(jobs.school_profile_clusters(spark, request.getfixturevalue(source)))
    ids = [r["school_id"] for r in rows]
    assert len(ids) == len(set(ids))
    points = np.array([r["features"] for r in rows])
    labels = np.array([r["profile"] for r in rows])
    centres = {k: points[labels == k].mean(axis=0) for k in set(labels.tolist())}
    order = sorted(centres)
    dist = np.stack([((points - centres[k]) ** 2).sum(axis=1) for k in order], axis=1)
    own = dist[np.arange(len(rows)), [order.index(k) for k in labels]]
    assert np.all(own <= dist.min(axis=1) + 1e-6)


@pytest.mark.parametrize("name", ["school_score_forecast", "grade_band_classifier"])
def test_models_run_on_odd_rows(spark, odd_dir, name):
    rows = _rows(getattr(jobs, name)(spark, odd_dir))
    assert all(r["split"] in ("train", "test", "unscored") for r in rows)
