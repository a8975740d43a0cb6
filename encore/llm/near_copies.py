"""Group documents whose texts are nearly the same, with an LSH forest.

Each document has a signature of minimum hashes over its shingles.  The forest
sorts the signatures in several orders, each of which starts at another place
of the signature.  Documents that agree in the first values of an order are
neighbours there.  Documents of crowded regions are sorted anew, in more orders
in which neighbours agree in more values.  Only neighbours are compared, on
their full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrays import LOWER, Words, mix, pieces, shingles, signed, text_bytes
from encore.llm.components import components
from encore.sources.plays import read_table

#: Orders, and values of an order that neighbours share.
ORDERS, DEPTH = 16, 4
#: The same for documents of crowded regions.  Of pairs with four fifths of their
#: shingles in common, either forest misses about 1 in 5000 or fewer.
MORE_ORDERS, DEEPER = 32, 6
#: Documents of a region that are compared in one task.
CROWD = 1000

_random = np.random.default_rng(40009)
_FLIPS = _random.integers(0, 2**64, MORE_ORDERS * DEEPER, dtype=np.uint64)
_FACTORS = _random.integers(0, 2**63, MORE_ORDERS * DEEPER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for piece in pieces(batches):
        data, offsets = text_bytes(piece.column("text"))
        yield piece, *shingles(Words(LOWER[data], offsets), size)


def signatures(docs: DataFrame, size: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, print, near, deep)`` for each text.

    ``print`` identifies the set; ``near`` and ``deep`` have a number for each
    order of the two forests, equal where the values of the order are.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, hashes, bounds in _shingled(batches, size):
            count = np.diff(bounds)
            full = np.flatnonzero(count)
            values = np.zeros((len(_FLIPS), len(count)), np.uint64)
            prints = np.zeros((2, len(count)), np.uint64)
            if len(full):
                for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
                    values[i, full] = np.minimum.reduceat((hashes ^ flip) * factor, bounds[full])
                prints[0, full] = np.add.reduceat(mix(hashes), bounds[full])
                prints[1, full] = np.add.reduceat(mix(hashes ^ _FLIPS[0]), bounds[full])

            def lists(orders: int, depth: int) -> pa.ListArray:
                keys = np.repeat(np.arange(orders, dtype=np.uint64)[:, None], len(count), 1)
                for place in range(depth):
                    keys = mix(keys * np.uint64(31) + values[place : orders * depth : depth])
                return pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1, dtype=np.int32) * orders), signed(np.ascontiguousarray(keys.T).ravel()))

            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(count), signed(prints[0]), signed(prints[1]), lists(ORDERS, DEPTH), lists(MORE_ORDERS, DEEPER)],
                names=["doc_id", "n_shingles", "print", "print2", "near", "deep"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print long, print2 long, near array<long>, deep array<long>"
    )


def neighbourhoods(signed_docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(region, doc_id)``: groups of at most about ``crowd`` documents to compare with each other.

    The documents of larger regions meet in the deeper forest instead.  What is
    still crowded there is dealt into blocks, and every two blocks are a group,
    so that no pair in it is left out.
    """
    cells = signed_docs.select("doc_id", F.explode("near").alias("near"))
    sizes = cells.groupBy("near").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    cells = cells.join(sizes, "near").checkpoint()
    calm = cells.where(F.col("size") <= crowd).select(F.col("near").alias("region"), "doc_id")

    crowded = cells.where(F.col("size") > crowd).select("doc_id").distinct()
    busy = signed_docs.join(crowded, "doc_id", "left_semi").select(F.explode("deep").alias("deep"), "doc_id").checkpoint()
    sizes = busy.groupBy("deep").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") * 2 / crowd).cast("int")
    dealt = busy.join(sizes, "deep").withColumn("blocks", F.when(F.col("size") > crowd, blocks).otherwise(1))
    dealt = dealt.select(
        "deep", "doc_id", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    busy = dealt.select(F.xxhash64("deep", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "doc_id")

    groups = calm.unionByName(busy)
    # The same documents mostly meet in several orders; one of these groups is enough.
    alike = groups.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("s"))
    once = alike.where("n > 1").groupBy("n", "s").agg(F.min("region").alias("region")).select("region")
    return groups.join(once, "region", "left_semi")


def links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``(a, b)``: enough of the links within each group to connect what is connected in it."""

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, hashes, bounds in _shingled(batches, size):
            packed = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "shingles"])

    wanted = groups.select("doc_id").distinct()
    sets = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(list_sets, "doc_id long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, held = None, [], []
        for batch in pieces(batches, "shingles", 1 << 20):
            keys = batch.column("region").to_numpy()
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for a, b in zip(edges, np.append(edges[1:], len(keys))):
                if keys[a] != region and ids:
                    yield _linked(ids, held, percent)
                    ids, held = [], []
                region = keys[a]
                ids += batch.column("doc_id")[a:b].to_pylist()
                held += [np.frombuffer(x, np.uint64) for x in batch.column("shingles")[a:b].to_pylist()]
        if ids:
            yield _linked(ids, held, percent)

    return groups.join(sets, "doc_id").repartition("region").sortWithinPartitions("region").mapInArrow(compare, "a long, b long")


def _linked(ids: list[int], sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """Links of each document to the smallest one that it is connected with in this group."""
    size = np.array([len(s) for s in sets])
    bounds = np.cumsum(size) - size
    values, every = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.arange(len(ids))
    for i in range(len(ids) - 1):
        if (root == root[0]).all():
            break
        mine = np.zeros(len(values), np.int32)
        mine[every[bounds[i] : bounds[i] + size[i]]] = 1
        shared = np.add.reduceat(mine[every[bounds[i] :]], bounds[i:] - bounds[i])
        linked = i + np.flatnonzero(100 * shared >= percent * (size[i] + size[i:] - shared))
        root[np.isin(root, root[linked])] = root[linked].min()
    ids = np.array(ids)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    a, b = ids, least[root]
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def near_copies(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """For each document, the group of near copies that it belongs to.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are left
    out.  Texts are lower-cased (A-Z) and cut into words at ASCII white space;
    a document's set has its distinct runs of ``size`` words, or with fewer
    words the whole text as one.  Documents are linked when their sets have
    ``percent`` of their union in common.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (whether
    that is the document itself).  A null text or one without words is linked
    with nothing.  Rows that repeat a doc_id count as one document where links
    are concerned; rows without doc_id are linked with nothing and kept.
    """
    prints = signatures(docs, size).checkpoint()
    full = prints.where("n_shingles > 0 and doc_id is not null")
    key = ["n_shingles", "print", "print2"]
    sets = full.groupBy(*key).agg(F.min("doc_id").alias("first"))
    alone = full.join(sets.select(F.col("first").alias("doc_id"), *key), ["doc_id", *key], "left_semi").dropDuplicates(["doc_id", *key])
    groups = neighbourhoods(alone).checkpoint()
    copies = full.join(sets, key).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(links(docs, groups, size, percent).unionByName(copies))
    both = prints.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return both.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents in a folder, and which of each stays."""
    return near_copies(read_table(spark, folder, "documents"))
