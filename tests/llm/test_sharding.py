"""Shards of nearly equal size against an exhaustive search.  All texts are made up."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from encore.llm import sharding
from encore.llm.sharding import even_cuts, shard_documents


def smallest_largest(sizes, shards):
    """Least possible size of the largest part, by trying every last cut."""
    sums = [0, *accumulate(sizes)]
    best = [*sums]
    for _ in range(shards - 1):
        best = [min(max(best[i], sums[j] - sums[i]) for i in range(j + 1)) for j in range(len(sums))]
    return best[-1]


@pytest.mark.parametrize("seed, cells, heavy", [(1, 16, 1), (2, 40, 500), (3, 1 << 14, 30)])
def test_largest_part_is_as_small_as_possible(spark, monkeypatch, seed, cells, heavy):
    monkeypatch.setattr(sharding, "CELLS", cells)
    pick = random.Random(seed)
    sizes = [pick.randint(1, 60) for _ in range(90)]
    sizes[pick.randrange(90)] *= heavy
    ends = [*accumulate(sizes)]
    cuts = even_cuts(spark.createDataFrame([(e,) for e in ends], "end long"), ends[-1], 4)
    assert set(cuts) <= set(ends)
    parts = [b - a for a, b in zip([0, *cuts], cuts)]
    assert max(parts) == smallest_largest(sizes, 4)
    assert min(parts) > 0


def test_documents(table):
    pick = random.Random(5)
    texts = ["ä" * pick.randint(1, 40) + str(i) for i in range(150)] + ["hot " * 4] * 120 + ["long " * 2000, "", None, None, ""]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(7, "again", "y"), (None, "nameless", "z"), (3, texts[3], "x")]
    found = shard_documents(table(rows, "doc_id long, text string, shard string"), 5).collect()
    size = lambda text: len((text or "").encode()) + 1
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == sorted((str(i), size(t), zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots, where, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        where[r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    light = sorted(sizes.values())[:-1]
    assert len(sizes) == 5 and max(light) < 1.5 * min(light)


def test_fewer_texts_than_shards(table):
    few = shard_documents(table([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string"), 8).collect()
    assert {r["doc_id"]: r["shard"] for r in few} in ({1: 0, 3: 0, 2: 1}, {1: 1, 3: 1, 2: 0})
    assert shard_documents(table([(1, "a")], "doc_id long, text string").where(F.lit(False)), 8).collect() == []
