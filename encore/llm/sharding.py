"""Put documents into a fixed number of shards of nearly equal size, keeping equal texts together.

Groups of equal texts are laid out in a row, and the row is cut.  The smallest
size that no shard has to exceed is found by binary search: a size will do if
shards that are filled up to it, one after the other, take everything.  The groups
stay in Spark; the search works on a coarse picture of where they end, and asks for
a finer one around the cuts until its answer is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.numbering import number_rows, running_total
from encore.sources.plays import read_table

#: Stretches that one look at the groups tells apart; bounds what reaches Spark's driver.
CELLS = 1 << 14


class Row:
    """Where groups end in a row of given length, as far as known.

    ``marks`` are ends of groups, from 0 to the end of the row.  Between mark k
    and the next one there may be more ends if ``vague[k]``.
    """

    def __init__(self, total: int):
        self.marks, self.vague = [0, total], [True, False]

    def last_end(self, at: int, hopeful: bool = False) -> int:
        """The last end up to ``at``; if that is not known, the last mark, or ``at`` itself if ``hopeful``."""
        k = bisect_right(self.marks, at) - 1
        return at if hopeful and self.vague[k] else self.marks[k]

    def cuts(self, size: int, shards: int, hopeful: bool = False, start: int = 0) -> list[int]:
        """Ends of shards that are filled up to ``size`` one after the other."""
        ends = [start]
        for _ in range(shards):
            ends.append(self.last_end(min(ends[-1] + size, self.marks[-1]), hopeful))
        return ends[1:]

    def smallest(self, shards: int, hopeful: bool = False) -> int:
        """The smallest size with which ``shards`` take the whole row."""
        low, high = -(-self.marks[-1] // shards), self.marks[-1]
        while low < high:
            size = (low + high) // 2
            if self.cuts(size, shards, hopeful)[-1] == self.marks[-1]:
                high = size
            else:
                low = size + 1
        return low

    def refine(self, ends: DataFrame, stretches: list[int]) -> None:
        """Look at the groups in the vague stretches that begin at these marks."""
        cells = CELLS // len(stretches)
        bounds = [(self.marks[k], self.marks[k + 1], max(1, -(-(self.marks[k + 1] - self.marks[k]) // cells))) for k in stretches]
        place = F.coalesce(
            *(F.when(F.col("end").between(a + 1, b - 1), F.struct(F.lit(a).cast("long").alias("a"), F.expr(f"(end - {a}) div {width}").alias("cell"))) for a, b, width in bounds)
        )
        seen = (
            ends.select("end", place.alias("place")).where("place is not null")
            .groupBy("place").agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count(F.lit(1)).alias("n")).collect()
        )
        vague = dict(zip(self.marks, self.vague)) | {self.marks[k]: False for k in stretches}
        for cell in seen:
            vague |= {cell["last"]: False} | {cell["first"]: cell["n"] > 2}
        self.marks = sorted(vague)
        self.vague = [vague[mark] for mark in self.marks]


def even_cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """Where to cut a row of groups so that the largest of ``shards`` parts is as small as possible.

    ``ends`` has the ``end`` of each group, counted in bytes from the start of the
    row; groups are not empty.  Within that size the parts are kept even, so that
    one heavy group does not leave parts empty.  Returns the end of each part.
    """
    if not total:
        return [0] * shards
    row = Row(total)
    while True:
        low, size = row.smallest(shards, hopeful=True), row.smallest(shards)
        if low == size:
            break
        reach = zip(row.cuts(low, shards), row.cuts(size, shards, hopeful=True))
        row.refine(ends, sorted({k for a, b in reach for k in range(bisect_right(row.marks, a) - 1, bisect_right(row.marks, b)) if row.vague[k]}))
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        start = cuts[-1]
        # No part stays empty while there are groups, and those still to come must be able to take the rest.
        first = bisect_right(row.marks, min(start, total - 1))
        last = bisect_right(row.marks, start + size) - 1
        first += bisect_left(range(first, last), True, key=lambda k: row.cuts(size, left, start=row.marks[k])[-1] == total)
        even = start + (total - start) / (left + 1)
        cuts.append(min(row.marks[first : last + 1], key=lambda end: (abs(end - even), end)))
    return [*cuts[1:], total]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard of each document, and its slot there.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are left out.
    A document's size is that of its text in UTF-8 plus one byte, and shards are as
    even in size as equal texts, which stay together, allow.  Null counts as empty.
    Groups that weigh over a thousandth of a shard come first, heaviest first, so
    that cuts fall between light ones; the others keep the order of their smallest
    doc_id.  Returns a row for each input row: doc_id, size, text_crc32, shard
    (from 0) and slot (from 0 in each shard, by doc_id, null last).  With fewer
    different texts than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.sha2(text, 256).alias("_text")
    ).checkpoint()
    groups = facts.groupBy("_text").agg(F.sum("size").alias("bytes"), F.min("doc_id").alias("first"))
    total = facts.agg(F.sum("size")).first()[0] or 0
    heavy = F.lit(total // (1000 * shards))
    order = [F.greatest("bytes", heavy).desc(), F.col("first").asc_nulls_last(), F.col("_text")]
    laid = running_total(groups, order, "bytes").select("_text", (F.col("before") + F.col("bytes")).alias("end")).checkpoint()
    cuts = even_cuts(laid.select("end"), total, shards)
    shard = sum(((F.col("end") > cut).cast("int") for cut in cuts[:-1]), F.lit(0))
    placed = number_rows(facts.join(laid.select("_text", shard.alias("shard")), "_text").drop("_text"), [F.col("shard"), F.col("doc_id").asc_nulls_last(), F.col("text_crc32"), F.col("size")], "_row")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size for the documents of a folder."""
    return shard_documents(read_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
