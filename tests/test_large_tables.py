"""Plans and settings that keep the work of a task small when tables or single users grow."""

import contextlib
import io

import pytest

from encore.operators import aggregates, lookup
from encore.operators.indexing import IdIndex, apply_id_index
from encore.plans import prep
from encore.sources.tables import VersionedTable
from hand_tables import frames, write_root


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture
def large_lookups(monkeypatch):
    monkeypatch.setattr(lookup, "FEW", 0)


def test_ids_are_encoded_without_sorting_plays(spark, large_lookups):
    train, _, _ = frames(spark)
    users = spark.createDataFrame([("ua", 0), ("ub", 1)], "label string, idx int")
    items = spark.createDataFrame([("t2", 0), ("t3", 1)], "label string, idx int")
    encoded = apply_id_index(train, IdIndex(users, items))
    assert plan_of(encoded).count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan_of(encoded)
    assert sorted(tuple(r) for r in encoded.select("user", "item", "count").collect()) == [(0, 0, 1), (1, 0, 3), (1, 1, 2)]


def test_splits_are_merged_by_plain_hashing(spark):
    train, validation, test = frames(spark)
    merged = aggregates.merge_splits({"train": train, "validation": validation, "test": test})
    assert "ObjectHashAggregate" not in plan_of(merged)
    found = {(r["user_id"], r["track_id"]): (r["count"], r["splits"]) for r in merged.collect()}
    assert found["ua", "t3"] == (4, ["validation"]) and found["uc", "t1"] == (1, ["train"]) and len(found) == 17


def test_partitioned_tables_are_written_without_sorting(spark, scratch):
    df = spark.range(1000).selectExpr("id", "case when id % 2 = 0 then 'a' else 'b' end as part").coalesce(1)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table = VersionedTable(spark, f"{scratch}/table")
    table.commit(df, partition_by=["part"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [plan for plan in plans if f"{scratch}/table" in plan and "WriteFiles" in plan]
    assert len(written) == 1 and "Sort" not in written[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert {(r["part"], r["count"]) for r in table.read().groupBy("part").count().collect()} == {("a", 500), ("b", 500)}


def test_play_counts_are_updated_in_one_pass(spark, scratch, monkeypatch):
    root, plans = write_root(spark, scratch), []
    commit = VersionedTable.commit
    monkeypatch.setattr(VersionedTable, "commit", lambda self, df, *a, **b: plans.append(plan_of(df)) or commit(self, df, *a, **b))
    first = {tuple(r) for r in prep.upsert_play_counts(spark, root, f"{scratch}/counts").collect()}
    again = {tuple(r) for r in prep.upsert_play_counts(spark, root, f"{scratch}/counts").collect()}
    assert first == again and ("uc", "t3", 2, "batch") in first and ("uc", "t1", 1, "target") in first and len(first) == 12
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
