"""Tables that are updated by key, and commits by several writers.  All rows are made up."""

import pytest

from encore.plans.prep import upsert_play_counts
from encore.sources.tables import VersionedTable, VersionTaken
from hand_tables import write_root

def test_corrections_of_play_counts(spark, scratch):
    root = write_root(spark, scratch)
    first = upsert_play_counts(spark, root, f"{scratch}/counts").collect()
    again = upsert_play_counts(spark, root, f"{scratch}/counts").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    sources = {(r["user_id"], r["track_id"]): (r["count"], r["source"]) for r in first}
    assert sources["ub", "t8"] == (5, "batch") and sources["ua", "t1"] == (5, "target") and len(sources) == len(first) == 12


def test_only_one_writer_commits_a_version(spark, scratch):
    table, rows = VersionedTable(spark, f"{scratch}/t"), spark.range(3)
    first = table.commit(rows, version=0)
    with pytest.raises(VersionTaken):
        table.commit(spark.range(5), version=0)
    assert table.latest()["folder"] == first and table.read().count() == 3
    table.commit(spark.range(5))
    assert [c["version"] for c in table.commits()] == [0, 1] and table.read().count() == 5
    assert table.has_version(1) and not table.has_version(2)
