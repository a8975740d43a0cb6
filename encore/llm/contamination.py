"""Find test items inside the documents of a corpus.

An item counts as contained when most of its shingles occur in a document.
Each item is represented by its lowest shingle hashes (its MinHash sketch), and
items are partitioned by size, since a longer item may miss more shingles and
needs a deeper sketch.  A sketch has one hash more than an item of its size may
miss, so a document that contains the item holds at least one of them: no
contained item is overlooked.  Documents that hold one are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.arrays import NOT_LETTERS, Words, folded, pieces, shingles, text_bytes
from encore.sources.plays import read_table

FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("n_found", T.LongType())]))
#: Shingles of test items that are compared with the documents in one pass, 8 bytes each.
BLOCK_SHINGLES = 2_000_000


def _shingled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for piece in pieces(batches):
        data, offsets = text_bytes(piece.column("text"))
        yield piece, *shingles(Words(folded(data), offsets, NOT_LETTERS), size)


class Items:
    """A block of test items, ready to be looked up."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.sets = ids, sets
        size = np.array([len(s) for s in sets])
        # Items of one partition differ in size by less than a factor of two.
        partition = np.array([int(n).bit_length() for n in size])
        longest = {p: size[partition == p].max() for p in np.unique(partition)}
        depth = np.array([(100 - percent) * longest[p] // 100 + 1 for p in partition])
        sketches = [s[:d] for s, d in zip(sets, depth)]  # sets are sorted by hash
        hashes, owner = np.concatenate(sketches), np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def inside(self, hashes: np.ndarray, percent: int, bounds: np.ndarray) -> list[list[dict]]:
        """Items contained in each of several documents, whose shingles lie in a row."""
        found: list[list[dict]] = [[] for _ in bounds[1:]]
        place = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        first = np.searchsorted(self.hashes, hashes[place])
        last = np.searchsorted(self.hashes, hashes[place], side="right")
        place, first, n = place[last > first], first[last > first], (last - first)[last > first]
        owner = self.owner[np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        doc = np.searchsorted(bounds, np.repeat(place, n), side="right") - 1
        for d, i in np.unique(np.stack([doc, owner], 1), axis=0):
            own, item = hashes[bounds[d] : bounds[d + 1]], self.sets[i]
            at = np.minimum(np.searchsorted(own, item), len(own) - 1)
            shared = int((own[at] == item).sum())
            if 100 * shared >= percent * len(item):
                found[d].append({"item_id": int(self.ids[i]), "n_shingles": len(item), "n_found": shared})
        return found


def item_blocks(items: DataFrame, size: int, percent: int, limit: int = BLOCK_SHINGLES) -> Iterator[Items]:
    """The test items in blocks of about ``limit`` shingles, one at a time on the driver."""

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, hashes, bounds in _shingled(batches, size):
            packed = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("item_id"), pa.array(packed, pa.binary())], names=["item_id", "shingles"])

    sets = items.select("item_id", "text").where("item_id is not null").mapInArrow(list_sets, "item_id long, shingles binary")
    sets = sets.where(F.length("shingles") > 0).checkpoint()
    total = sets.agg(F.sum(F.length("shingles"))).first()[0] or 0
    blocks = -(-total // (8 * limit))
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        if rows.num_rows:
            yield Items(rows.column("item_id").to_numpy(), [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()], percent)


def mark_contained(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80, column: str = "contained") -> DataFrame:
    """``docs`` with an array column of the test items that each document contains.

    ``docs`` has a ``text``, ``items`` an integer ``item_id`` and a ``text``.
    Words are runs of letters and digits in lower case, shingles are runs of
    ``size`` of them.  An item is contained when at least ``percent`` of its
    distinct shingles occur in the document.  An item with fewer words is one
    shingle and only found in a document of just these words.  Null texts and
    those without words contain nothing and are contained in nothing.  The
    corpus is read once for each block of items and never shuffled.
    """
    marked = docs.withColumn(column, F.array().cast(FOUND))
    for block in item_blocks(items, size, percent):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for piece, hashes, bounds in _shingled(batches, size):
                found = shared.value.inside(hashes, percent, bounds)
                columns, at = piece.columns, piece.schema.get_field_index(column)
                if any(found):
                    known = columns[at].to_pylist()
                    columns[at] = pa.array([a + b for a, b in zip(known, found)], columns[at].type)
                yield pa.RecordBatch.from_arrays(columns, names=piece.schema.names)

        marked = marked.mapInArrow(search, marked.schema)
    return marked


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_found)``: every test item that a document contains."""
    found = mark_contained(docs.select("doc_id", "text"), items, size, percent)
    return found.select("doc_id", F.inline("contained"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item of a folder that is contained in one of its documents."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
