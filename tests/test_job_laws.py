"""Laws of the jobs whose results have no exact reference: trained models, searches, restarts."""

import os

import numpy as np
import pytest

from encore.operators import model as als
from encore.plans import  training


def test_trained_model_metrics_obey_their_bounds(spark, small_root, scratch):
    metrics = {r["metric"]: r["value"] for r in training.evaluate_trained_model(spark, small_root, bundle=f"{scratch}/b").collect()}
    assert set(metrics) == {"map", "precision_at_500", "ndcg_at_500", "users"}
    for m in ("map", "precision_at_500", "ndcg_at_500"):
        assert 0.0 <= metrics[m] <= 1.0
    again = {r["metric"]: r["value"] for r in training.evaluate_trained_model(spark, small_root, bundle=f"{scratch}/b").collect()}
    assert again == metrics


def test_export_and_saved_scores_match_the_model(spark, small_root, scratch):
    path = f"{scratch}/bundle"
    exported = {(r["side"], r["id"]): r["features"] for r in training.export_factors(spark, small_root, bundle=path).collect()}
    loaded = als.load_bundle(spark, path)
    table = {(r["side"], r["id"]): r["features"] for r in loaded.factor_table().collect()}
    assert exported == table
    scored = training.score_with_saved_model(spark, small_root, bundle=path).collect()
    for r in scored:
        u, t = np.array(exported[("user", r["user_id"])]), np.array(exported[("track", r["track_id"])])
        assert r["prediction"] == pytest.approx(float(u @ t), rel=1e-4, abs=1e-5)


def test_count_strategies_transform_rows(spark):
    rows = [("u", 3, "a"), ("u", 1, "b"), ("u", 0, "c"), ("u", -1, "d"), ("u", None, "e"), (None, 5, "a")]
    plays = spark.createDataFrame(rows, "user_id string, count bigint, track_id string")
    log = {r["track_id"]: r["count"] for r in training.transform_counts(plays, "log").collect()}
    assert log == {"a": pytest.approx(np.log(4)), "b": pytest.approx(np.log(2)), "c": 0.0}
    dropped = {r["track_id"] for r in training.transform_counts(plays, "drop_below_2").collect()}
    assert dropped == {"a"}
