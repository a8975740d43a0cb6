import numpy as np
import pyarrow as pa
import pytest

from encore.operators.topk import Catalogue, explode_recommendations, lists_as_arrays, query_groups, select_top, top_k


def brute(q, y, item_ids, k, metric="dot", exclude=None):
    out = {}
    for qi, qv in q.items():
        rows = []
        for key, yv in zip(item_ids, y):
            if exclude is not None and key == qi:
                continue
            d = float(np.dot(qv, yv))
            if metric == "cosine":
                n = float(np.dot(yv, yv))
                if n == 0:
                    continue
                rows.append((-(d * abs(d) / n), key))
            else:
                rows.append((-d, key))
        rows.sort()
        out[qi] = [key for _, key in rows[:k]]
    return out


def lists_of(df, qk, ik):
    got = {}
    for r in df.orderBy(qk, "position").collect():
        got.setdefault(r[qk], []).append(r[ik])
    return got


@pytest.mark.parametrize("max_block_bytes", [1 << 28, 600])
def test_top_k_matches_brute_force_with_ties(spark, max_block_bytes):
    rng = np.random.default_rng(7)
    q = {f"u{i}": rng.integers(-2, 3, size=3).astype(float) for i in range(40)}
    item_ids = [f"t{j}" for j in range(60)]
    y = rng.integers(-2, 3, size=(60, 3)).astype(float)
    queries = spark.createDataFrame([(k, v.tolist()) for k, v in q.items()], "user_id string, features array<double>")
    items = spark.createDataFrame([(k, v.tolist()) for k, v in zip(item_ids, y)], "track_id string, features array<double>")
    got = lists_of(top_k(queries, items, 7, max_block_bytes=max_block_bytes), "user_id", "track_id")
    assert got == brute(q, y, item_ids, 7)


def test_per_query_limits_and_short_catalogue(spark):
    queries = spark.createDataFrame([("a", [1.0], 2), ("b", [1.0], 10)], "user_id string, features array<double>, k long")
    items = spark.createDataFrame([("x", [3.0]), ("y", [1.0]), ("z", [2.0])], "track_id string, features array<double>")
    got = lists_of(top_k(queries, items, 1, k_col="k"), "user_id", "track_id")
    assert got == {"a": ["x", "z"], "b": ["x", "z", "y"]}


def test_without_queries_or_items(spark):
    some = spark.createDataFrame([("a", [1.0])], "user_id string, features array<double>")
    items = some.withColumnRenamed("user_id", "track_id")
    assert top_k(some.where("user_id = 'b'"), items, 3).collect() == []
    assert top_k(some, items.where("track_id = 'b'"), 3).collect() == []


def test_cosine_excludes_self_and_zero_vectors(spark):
    rng = np.random.default_rng(3)
    ids = [f"t{j:02d}" for j in range(30)]
    y = rng.integers(-3, 4, size=(30, 4)).astype(float) / 16
    y[5] = 0
    vecs = spark.createDataFrame([(k, v.tolist()) for k, v in zip(ids, y)], "track_id string, features array<double>")
    nonzero = vecs.where("exists(features, v -> v != 0)")
    items = nonzero.withColumnRenamed("track_id", "neighbour_id")
    got = lists_of(
        top_k(nonzero, items, 5, metric="cosine", exclude_self=True, query_key="track_id", item_key="neighbour_id"),
        "track_id",
        "neighbour_id",
    )
    q = {k: v for k, v in zip(ids, y) if np.any(v != 0)}
    assert got == brute(q, y, ids, 5, metric="cosine", exclude=True)
    assert all("t05" not in v for v in got.values())


def test_select_top_never_returns_excluded_columns():
    keys = np.array([[1.0, -np.inf, 3.0, 3.0], [-np.inf, -np.inf, -np.inf, 0.0]])
    picks = select_top(keys, np.array([3, 3]))
    assert picks[0].tolist() == [2, 3, 0]
    assert picks[1].tolist() == [3]


def test_list_adapters_round_trip(spark):
    recs = spark.createDataFrame(
        [(1, [(5, 0.9), (2, 0.5)]), (2, [(7, 0.1)])], "user int, recommendations array<struct<item:int, rating:float>>"
    )
    rows = explode_recommendations(recs)
    assert sorted((r["user"], r["position"], r["item"]) for r in rows.collect()) == [(1, 1, 5), (1, 2, 2), (2, 1, 7)]
    arrays = {r["user"]: r["items"] for r in lists_as_arrays(rows, "user", "item").collect()}
    assert arrays == {1: [5, 2], 2: [7]}


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_near_cells_give_the_exact_list_for_few_scores(metric):
    rng = np.random.default_rng(1)
    y = rng.integers(-16, 17, size=(30_000, 4)) / 16
    catalogue = Catalogue(pa.array([f"t{i:05d}" for i in range(len(y))]), y, metric)
    norms = (y * y).sum(axis=1)
    for query in rng.integers(-16, 17, size=(20, 4)) / 16:
        dots = y @ query
        with np.errstate(invalid="ignore", divide="ignore"):
            keys = np.where(norms > 0, dots * np.abs(dots) / norms, -np.inf) if metric == "cosine" else dots
        rows, _, _, scored = catalogue.best(query, catalogue.bounds(query[None])[0], 50)
        assert rows.tolist() == np.lexsort((np.arange(len(y)), -keys))[:50].tolist()
        assert scored < len(y) / 2


def test_the_catalogue_is_not_read_once_more_for_each_few_queries():
    few, many = (query_groups(n, 600_000, n * 500, 12) for n in (20_000, 200_000))
    assert few == many == 12


def test_a_score_of_zero_has_no_sign():
    catalogue = Catalogue(pa.array(["a", "b"]), np.array([[0.0, 0.0], [1.0, 0.0]]), "dot")
    query = np.array([-1.0, -1.0])
    _, scores, _, _ = catalogue.best(query, catalogue.bounds(query[None])[0], 2)
    assert [str(x) for x in scores.tolist()] == ["0.0", "-1.0"]
