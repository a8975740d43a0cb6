import numpy as np
import pytest

from encore.operators.ann import approximate_top_k
from encore.operators.topk import top_k
from encore.plans.inputs import stand_in
from encore.plans.search import fold_in_users, recommend_folded_in_users


def test_approximate_search_recall_and_pruning(spark):
    rng = np.random.default_rng(5)
    users = spark.createDataFrame(
        [(f"u{i}", (rng.integers(-16, 17, 4) / 16).tolist()) for i in range(60)], "user_id string, features array<double>"
    )
    items = spark.createDataFrame(
        [(f"t{j:04d}", (rng.integers(-16, 17, 4) / 16).tolist()) for j in range(1500)], "track_id string, features array<double>"
    )
    k = 50
    approx, scored = approximate_top_k(users, items, k)
    exact = top_k(users, items, k)
    a = {}
    for r in approx.collect():
        a.setdefault(r["user_id"], []).append((r["position"], r["track_id"], r["score"]))
    e = {}
    for r in exact.collect():
        e.setdefault(r["user_id"], []).append(r["score"])
    recalls = []
    truth = {r["track_id"]: np.array(r["features"]) for r in items.collect()}
    qv = {r["user_id"]: np.array(r["features"]) for r in users.collect()}
    for u, rows in a.items():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert len({t for _, t, _ in rows}) == len(rows)
        assert all(s == float(qv[u] @ truth[t]) for _, t, s in rows)
        cut = min(e[u])
        recalls.append(sum(1 for _, _, s in rows if s >= cut) / len(e[u]))
    assert np.mean(recalls) >= 0.9
    share = scored.agg({"scored": "sum"}).first()[0] / (60 * 1500)
    assert share < 1


def test_folded_in_lists_rank_by_folded_factors(spark, small_root):
    lists = recommend_folded_in_users(spark, small_root).collect()
    factors = {r["user_id"]: np.array(r["features"]) for r in fold_in_users(spark, small_root).collect()}
    tracks = {r["track_id"]: np.array(r["features"]) for r in stand_in(spark, small_root).tracks.collect()}
    assert {r["user_id"] for r in lists} == set(factors)
    for r in lists:
        assert r["score"] == pytest.approx(float(factors[r["user_id"]] @ tracks[r["track_id"]]))
    for u, x in factors.items():
        best = sorted(tracks, key=lambda t: (-float(x @ tracks[t]), t))[:10]
        got = [r["track_id"] for r in sorted((r for r in lists if r["user_id"] == u), key=lambda r: r["position"])]
        scores_best = [float(x @ tracks[t]) for t in best]
        scores_got = [float(x @ tracks[t]) for t in got]
        assert scores_got == pytest.approx(scores_best)
