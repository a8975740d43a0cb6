"""Differential checks against MLlib's own indexer, evaluators and recommender."""

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from encore.operators import model as als
from encore.operators.indexing import fit_index
from encore.operators.topk import top_k
from encore.sources.plays import read_split


def test_dictionaries_equal_string_indexer(spark, odd_root):
    train = read_split(spark, odd_root, "train")
    index = fit_index(train)
    for col, ours in (("user_id", index.users), ("track_id", index.items)):
        model = StringIndexer(inputCol=col, outputCol="x", handleInvalid="skip").fit(train)
        theirs = {label: i for i, label in enumerate(model.labels)}
        assert {r["label"]: r["idx"] for r in ours.collect()} == theirs


def test_top_k_agrees_with_als_model(spark, small_root):
    trained = als.train(read_split(spark, small_root, "train"))
    users = trained.model.userFactors.withColumnRenamed("id", "user")
    items = trained.model.itemFactors.withColumnRenamed("id", "item")
    ours = {}
    for r in top_k(users, items, 10, query_key="user", item_key="item").collect():
        ours.setdefault(r["user"], {})[r["item"]] = r["score"]
    theirs = trained.model.recommendForAllUsers(10).collect()
    assert len(theirs) == len(ours)
    for r in theirs:
        mine = ours[r["user"]]
        their_scores = sorted((x["rating"] for x in r["recommendations"]), reverse=True)
        assert sorted(mine.values(), reverse=True) == pytest.approx(their_scores, rel=1e-4, abs=1e-5)
