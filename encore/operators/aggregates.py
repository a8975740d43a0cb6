"""Keyed aggregations of play tables: collapsing and merging pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "track_id"]
#: Parts into which the plays of one id are dealt, so that a heavy user or a hit fills no task.
PARTS_OF_ID = 8


def with_ids(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())


def total_pairs(plays: DataFrame, one: str, other: str, *totals: Column) -> DataFrame:
    """``(one, other, *totals)``: a row per pair of two id columns, null ids included.

    Most pairs occur once, so adding them up in each task before the shuffle would hold
    nearly all plays in memory and save little.  The plays are dealt out first instead, by
    ``one`` and a part of the values of ``other``; each task then has whole pairs.
    """
    part = F.pmod(F.xxhash64(other), F.lit(PARTS_OF_ID))
    dealt = plays.withColumn("_part", part).repartition(one, "_part")
    return dealt.groupBy(one, "_part", other).agg(*totals).drop("_part")


def collapse_pairs(plays: DataFrame) -> DataFrame:
    """One row per (user_id, track_id): summed non-null counts (null if none) and row count.

    Rows with a null id drop.
    """
    return total_pairs(with_ids(plays), *PAIR, F.sum("count").alias("count"), F.count(F.lit(1)).alias("rows"))


def merge_splits(named: dict[str, DataFrame]) -> DataFrame:
    """One row per pair over several named splits: summed count and sorted split names.

    A bit stands for each split until pairs are merged: numbers are added up in place,
    while sets of names would have to be sorted by pair first.
    """
    names, bag = sorted(named), None
    for place, name in enumerate(names):
        part = with_ids(named[name]).select(*PAIR, "count", F.lit(1 << place).cast("long").alias("split"))
        bag = part if bag is None else bag.unionByName(part)
    merged = bag.groupBy(*PAIR).agg(F.sum("count").alias("count"), F.bit_or("split").alias("_in"))
    held = [F.when(F.col("_in").bitwiseAND(F.lit(1 << place)) != 0, F.lit(name)) for place, name in enumerate(names)]
    return merged.select(*PAIR, "count", F.array_compact(F.array(*held)).alias("splits"))
