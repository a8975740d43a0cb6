import pytest

from encore.operators.indexing import apply_id_index, encode_ids, fit_index
from encore.operators.topk import top_k

from hand_tables import frames


def as_dict(df):
    return {r["label"]: r["idx"] for r in df.collect()}


def test_dictionaries_number_by_row_frequency_then_binary_order(spark):
    train, _, _ = frames(spark)
    index = fit_index(train)
    assert as_dict(index.users) == {"ua": 0, "ub": 1, "uc": 2, "ud": 3, "ue": 4}
    assert as_dict(index.items) == {"t1": 0, "t2": 1, "t10": 2, "t3": 3}
    freq = {r["label"]: r["freq"] for r in index.items.collect()}
    assert freq == {"t1": 3, "t2": 3, "t10": 2, "t3": 2}


def test_encoding_drops_null_and_unknown_ids(spark):
    train, validation, _ = frames(spark)
    encoded = apply_id_index(validation, fit_index(train))
    got = sorted((r["user"], r["item"], r["count"]) for r in encoded.collect())
    assert got == [(0, 3, 4), (1, 0, 2), (1, 2, 6)]


def test_encode_ids_fits_items_after_users(spark):
    train, _, _ = frames(spark)
    encoded, index = encode_ids(train)
    assert encoded.count() == 9
    assert as_dict(index.items) == {"t2": 0, "t1": 1, "t10": 2, "t3": 3}


def _factor_tables(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "user int, features array<double>")
    items = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.5, 0.5]), (3, [2.0, -1.0])], "item int, features array<double>"
    )
    return users, items


def test_top_two_breaks_ties_by_item(spark):
    users, items = _factor_tables(spark)
    lists = top_k(users, items, 2, query_key="user", item_key="item")
    got = {}
    for r in lists.orderBy("user", "position").collect():
        got.setdefault(r["user"], []).append(r["item"])
    assert got == {0: [3, 0], 1: [0, 1]}
