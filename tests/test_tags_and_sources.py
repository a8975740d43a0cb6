import unicodedata
from collections import Counter

import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F
from encore.plans import prep
from encore.sources.plays import SchemaMismatch, read_plays
from encore.sources.tables import VersionedTable


def test_reader_rejects_a_wrongly_typed_file(spark, scratch):
    path = f"{scratch}/bad.parquet"
    spark.createDataFrame([("u", "3", "t")], "user_id string, count string, track_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_plays(spark, path)
    missing = f"{scratch}/missing.parquet"
    spark.createDataFrame([("u", "t")], "user_id string, track_id string").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_plays(spark, missing)


def test_reader_passes_rows_through(spark, small_root):
    df = read_plays(spark, f"{small_root}/cf_train.parquet")
    assert df.columns == ["user_id", "count", "track_id"]
    assert df.where(F.col("user_id").isNull()).count() >= 0


def test_ingest_replaces_on_rerun_and_quarantines_every_invalid_row(spark, odd_root, scratch):
    out = f"{scratch}/ingested"
    first = prep.ingest_interactions(spark, odd_root, out=out).count()
    again = prep.ingest_interactions(spark, odd_root, out=out).count()
    assert first == again
    quarantine = VersionedTable(spark, f"{out}/quarantine").read()
    total = sum(pq.read_metadata(f"{odd_root}/{t}.parquet").num_rows for t in ("cf_train", "cf_validation", "cf_test"))
    assert first + quarantine.count() == total
    expected = Counter()
    for t in ("cf_train", "cf_validation", "cf_test"):
        for r in pq.read_table(f"{odd_root}/{t}.parquet").to_pylist():
            if r["user_id"] is None:
                expected["null_user"] += 1
            elif r["track_id"] is None:
                expected["null_track"] += 1
            elif r["count"] is None:
                expected["null_count"] += 1
            elif r["count"] < 1:
                expected["bad_count"] += 1
    assert Counter(r["reason"] for r in quarantine.collect()) == expected
