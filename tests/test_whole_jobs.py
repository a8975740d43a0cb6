"""Searches by ranking quality, the whole workflow and the comparisons of models, on small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import model as als
from encore.plans import training
from encore.sources.plays import read_split


@pytest.fixture
def few_settings(monkeypatch):
    monkeypatch.setattr(training, "MAP_GRID", ([2, 4], [0.1], [1.0, 20.0]))


def mean_average_precision(trained, truth, k):
    """MAP of the k best tracks per user; the average runs over the user's relevant tracks."""
    users = {r["id"]: np.array(r["features"]) for r in trained.model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in trained.model.itemFactors.collect()}
    ids = np.array(sorted(items))
    vectors = np.array([items[i] for i in ids])
    values = []
    for user, relevant in truth.items():
        found, total = 0, 0.0
        if user in users:
            for place, item in enumerate(ids[np.argsort(-(vectors @ users[user]), kind="stable")][:k], 1):
                if item in relevant:
                    found += 1
                    total += found / place
        values.append(total / len(relevant))
    return float(np.mean(values))


def test_searches_resume(spark, small_root, scratch, few_settings, monkeypatch):
    monkeypatch.setattr(training, "RMSE_GRID", ([2], [0.1], [1.0, 20.0]))
    first = training.cross_validate(spark, small_root, f"{scratch}/log", f"{scratch}/best").collect()

    def fail(*args):
        raise AssertionError("a logged trial ran again")

    monkeypatch.setattr(training, "_fold_rmse", fail)
    again = training.cross_validate(spark, small_root, f"{scratch}/log", f"{scratch}/best").collect()
    assert sorted(first) == sorted(again)


def test_workflow_ends_with_a_model_of_all_plays(spark, small_root, scratch, few_settings):
    rows = {(r["stage"], r["metric"]): r["value"] for r in training.run_full_workflow(spark, small_root, scratch).collect()}
    assert rows["chosen", "rank"] in (2, 4) and rows["chosen", "alpha"] in (1, 20) and 0 <= rows["test", "map"] <= 1
    final = als.load_bundle(spark, f"{scratch}/final_bundle")
    plays = read_split(spark, small_root, "train").where("user_id is not null and track_id is not null and count is not null")
    for key, factors in (("user_id", final.user_factors()), ("track_id", final.item_factors())):
        assert {r[0] for r in factors.select(key).collect()} == {r[0] for r in plays.select(key).distinct().collect()}


def test_count_strategies_share_one_truth(spark, small_root):
    params = als.AlsParams(rank=3)
    rows = training.compare_count_strategies(spark, small_root, params).collect()
    found = {(r["strategy"], r["metric"]): r["value"] for r in rows}
    assert len(found) == len(rows) == 12
    log = read_split(spark, small_root, "train").where("count >= 0").withColumn("count", F.expr("ln(1 + count)"))
    alone = training.evaluate_model(als.train(log, params), read_split(spark, small_root, "test")).collect()
    for r in alone:
        assert found["log", r["metric"]] == pytest.approx(r["value"], rel=0.02)
