"""Searches over settings, and the search index on a large catalogue."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.ann import approximate_top_k
from encore.operators.topk import top_k
from encore.plans import streams, training
from encore.plans.search import approximate_search_report
from encore.sources.plays import PLAY_SCHEMA


@pytest.fixture
def few_settings(monkeypatch):
    monkeypatch.setattr(training, "RMSE_GRID", ([2, 3], [0.1], [1.0, 20.0]))


@pytest.mark.parametrize("job", [training.tune_by_rmse, training.cross_validate])
def test_search_by_error(spark, small_root, few_settings, job):
    trials = sorted(job(spark, small_root).collect(), key=lambda r: r["trial"])
    assert [(r["rank"], r["alpha"]) for r in trials] == [(2, 1.0), (2, 20.0), (3, 1.0), (3, 20.0)]
    best = [r for r in trials if r["best"]]
    assert len(best) == 1 and best[0]["value"] == min(r["value"] for r in trials if r["value"] is not None)


def test_large_catalogue_keeps_its_best_items(spark):
    rng = np.random.default_rng(3)
    items = spark.range(58_000).select(
        F.format_string("t%06d", "id").alias("track_id"), F.array(*[(F.pmod(F.xxhash64("id", F.lit(j)), F.lit(33)) - 16) / 16 for j in range(4)]).alias("features")
    )
    users = spark.createDataFrame([(f"u{i}", (rng.integers(-16, 17, 4) / 16).tolist()) for i in range(40)], "user_id string, features array<double>")
    for block in (1 << 28, 1 << 21):
        lists, scored = approximate_top_k(users, items, 500, max_block_bytes=block)
        assert lists.exceptAll(top_k(users, items, 500)).isEmpty() and lists.count() == 40 * 500
        assert scored.agg(F.sum("scored")).first()[0] < 0.5 * 40 * 58_000


def test_search_report(spark, small_root):
    report = {r["metric"]: r["value"] for r in approximate_search_report(spark, small_root, k=20).collect()}
    assert report["recall"] == 1 and 0 < report["scored_share"] < 1


def test_streams_continue_and_notice_changed_files(spark, scratch):
    # Made-up plays: a second file arrives, then the first ones are replaced.
    def write(plays, mode):
        spark.createDataFrame(plays, PLAY_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{scratch}/cf_train.parquet")

    def totals():
        return {tuple(r) for r in streams.stream_play_count_totals(spark, f"{scratch}").collect()}

    write([("a", 1, "x"), ("a", 2, "x")], "overwrite")
    assert totals() == totals() == {("a", "x", 3, 2)}
    write([("a", 4, "x"), ("b", 1, "y")], "append")
    assert totals() == {("a", "x", 7, 3), ("b", "y", 1, 1)}
    write([("c", 5, "z")], "overwrite")
    assert totals() == {("c", "z", 5, 1)}
