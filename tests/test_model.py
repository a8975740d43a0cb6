import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.functions.hashing import md5_prefix
from encore.operators import model as als
from encore.operators.topk import top_k
from encore.sources.plays import PLAY_SCHEMA


def planted(spark):
    """Users 0..199 and items 0..99 in four clusters (u % 4 == i % 4); ids are made up for the test."""
    rows = [(f"u{u}", 1 + (u + i) % 5, f"i{i}") for u in range(200) for i in range(100) if u % 4 == i % 4]
    df = spark.createDataFrame(rows, PLAY_SCHEMA)
    h = F.pmod(md5_prefix(F.concat(F.lit("plant:"), F.col("user_id"), F.lit(":"), F.col("track_id"))), F.lit(100))
    return df.where(h < 60)


def test_implicit_als_learns_planted_clusters(spark):
    trained = als.train(planted(spark), als.AlsParams(rank=4, seed=42))
    users = trained.user_factors().drop("idx")
    items = trained.item_factors().drop("idx")
    lists = top_k(users, items, 25).collect()
    same = sum(1 for r in lists if int(r["user_id"][1:]) % 4 == int(r["track_id"][1:]) % 4)
    assert same / len(lists) >= 0.95


def test_factors_are_finite_and_satisfy_training_laws(spark):
    trained = als.train(planted(spark), als.AlsParams(rank=4, seed=42))
    table = trained.factor_table().collect()
    assert all(len(r["features"]) == 4 and all(math.isfinite(x) for x in r["features"]) for r in table)
    assert len({(r["side"], r["id"]) for r in table}) == len(table)
    again = {(r["side"], r["id"]): r["features"] for r in als.train(planted(spark), als.AlsParams(rank=4, seed=42)).factor_table().collect()}
    assert all(np.allclose(again[(r["side"], r["id"])], r["features"], atol=1e-5) for r in table)


def test_bundle_round_trip_keeps_scores_and_refuses_overwrite(spark, scratch):
    trained = als.train(planted(spark), als.AlsParams(rank=4, seed=42))
    path = f"{scratch}/bundle"
    als.save_bundle(spark, path, trained)
    with pytest.raises(als.BundleExists):
        als.save_bundle(spark, path, trained)
    loaded = als.load_bundle(spark, path)
    assert loaded.params.rank == 4 and loaded.params.seed == 42
    before = {r["track_id"]: r["features"] for r in trained.item_factors().collect()}
    after = {r["track_id"]: r["features"] for r in loaded.item_factors().collect()}
    assert before.keys() == after.keys()
    assert all(np.allclose(before[k], after[k]) for k in before)
    als.save_bundle(spark, path, trained, overwrite=True)
    assert als.load_bundle(spark, path).model.rank == 4


def test_bundle_with_mismatched_parts_is_rejected(spark, scratch):
    trained = als.train(planted(spark), als.AlsParams(rank=4, seed=42))
    smaller = als.TrainedModel(trained.model, als.IdIndex(trained.index.users.limit(3), trained.index.items), trained.params)
    path = f"{scratch}/bundle"
    als.save_bundle(spark, path, smaller)
    with pytest.raises(als.BundleMismatch):
        als.load_bundle(spark, path)


def test_factors_are_not_sent_to_more_blocks_as_ratings_grow():
    assert als.auto_blocks(400_000) == (2, 2)
    assert als.auto_blocks(7_000_000) == als.auto_blocks(70_000_000) == (12, 4)
