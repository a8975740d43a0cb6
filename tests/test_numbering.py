import pytest
from pyspark.sql import functions as F

from encore.operators.numbering import TooManyRows, number_rows, running_total


@pytest.fixture
def many_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def test_number_rows_is_dense_and_ordered_across_partitions(spark, many_partitions):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), (F.col("id") % 3).alias("g"))
    got = number_rows(df, [F.desc("g"), F.asc("v")], name="n", start=1).collect()
    ordered = sorted(got, key=lambda r: r["n"])
    assert [r["n"] for r in ordered] == list(range(1, 1001))
    assert [(r["g"], r["v"]) for r in ordered] == sorted(((r["g"], r["v"]) for r in got), key=lambda t: (-t[0], t[1]))
    with pytest.raises(TooManyRows):
        number_rows(df, [F.asc("v")], max_value=10)


def test_running_total_counts_everything_before(spark, many_partitions):
    df = spark.range(500).select((F.col("id") % 50).alias("e"), F.lit(1).alias("m"))
    by_value = df.groupBy("e").agg(F.sum("m").alias("m"))
    got = {r["e"]: r["before"] for r in running_total(by_value, [F.asc("e")], "m").collect()}
    assert got == {e: 10 * e for e in range(50)}
