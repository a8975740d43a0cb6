"""Strings of a given length that occur more than once in a corpus, found level by level.

A position-by-position comparison would shuffle a row for each word or byte.
Instead, every window of ``length`` symbols is represented by its *anchor*: the
part of ``part`` symbols with the lowest hash in it.  Equal windows have equal
anchors at the same place, and neighbouring windows mostly share one, so a *run*
of windows with one anchor is a single row.  Then

* a run whose anchor occurs nowhere else holds no repeated window;
* runs that are equal as a whole (their *context*) are settled together;
* only runs that share an anchor but differ around it stay open, one of each
  kind, and go on to the next level with parts of twice the length.

At the last level the part is the window itself and nothing stays open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrays import Sums, Words, _SYMBOLS, listed, marked, pieces, signed, text_bytes
from encore.operators.numbering import number_rows

RUNS = "doc_id long, start int, n int, anchor long, context long"
#: Symbols of a piece of texts, with the offset of each text.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(data, offsets)
    return words.hashes(), words.bounds


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _SYMBOLS[data], offsets


def lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest of each ``width`` neighbouring keys, the first of equals."""
    least, at, span = keys, np.arange(len(keys), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    return at


def window_runs(symbols: np.ndarray, bounds: np.ndarray, length: int, part: int, within: np.ndarray | None = None):
    """Runs of neighbouring windows with one anchor: place of the first window, number of windows, anchor, context."""
    none = np.zeros(0, np.int64)
    if len(symbols) < length:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(symbols) - length + 1]
    valid = np.arange(length, len(symbols) + 1) <= ends
    if within is not None:
        valid &= within[: len(valid)]
    keys = Sums(symbols).windows(part)
    at = lowest(keys, length - part + 1)
    place = np.flatnonzero(valid)
    if not len(place):
        return none, none, none.view(np.uint64), none.view(np.uint64)
    at = at[place]
    opens = np.ones(len(place), bool)
    opens[1:] = (at[1:] != at[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(place)))
    start = place[first]
    return start, count, keys[at[first]], Sums(symbols, 1).ranges(start, start + count - 1 + length)


def runs_of(texts: DataFrame, units: Units, length: int, part: int) -> DataFrame:
    """Runs of every text; with columns ``starts`` and ``counts``, only of the windows in those ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            symbols, bounds = units(*text_bytes(piece.column("text")))
            within = None
            if "starts" in piece.schema.names:
                starts, row = listed(piece.column("starts"))
                counts, _ = listed(piece.column("counts"))
                within = marked(len(symbols), starts + bounds[row], counts)
            start, n, anchor, context = window_runs(symbols, bounds, length, part, within)
            doc = np.searchsorted(bounds, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(doc)), pa.array((start - bounds[doc]).astype(np.int32)), pa.array(n.astype(np.int32)), signed(anchor), signed(context)],
                names=["doc_id", "start", "n", "anchor", "context"],
            )

    return texts.mapInArrow(run, RUNS)


def shared_anchors(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once, written to the shared folder.

    The anchors are written first: Spark can only split what a frequent one
    gathers in the join when both of its inputs come straight from a shuffle.
    """
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1").select("anchor").checkpoint()
    return runs.join(often, "anchor", "left_semi").checkpoint()


def kinds(runs: DataFrame) -> DataFrame:
    """One row for each anchor and context: its first run, and how often it occurs."""
    return runs.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"), F.count(F.lit(1)).alias("times"))


def still_open(kind: DataFrame) -> DataFrame:
    """First runs of the kinds that share their anchor with another kind."""
    several = kind.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds")).where("_kinds > 1").select("anchor")
    return kind.join(several, "anchor", "left_semi").select("first.*", "anchor")


def with_ranges(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts that have any of the runs, with their ranges of windows."""
    ranges = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("r"))
    return texts.join(ranges.select("doc_id", F.col("r.start").alias("starts"), F.col("r.n").alias("counts")), "doc_id")


def with_removed(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id and text of all ``docs`` with the ``starts`` and ``sizes`` of their ranges in ``spans``.

    The texts with an id are selected just as for :func:`with_ranges`, so that
    Spark shuffles them once for both.
    """
    ranges = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("r"))
    ranges = ranges.select("doc_id", F.col("r.start").alias("starts"), F.col("r.size").alias("sizes"))
    nameless = docs.where("doc_id is null").select("doc_id", "text", *(F.lit(None).cast("array<int>").alias(c) for c in ("starts", "sizes")))
    return identified(docs).join(ranges, "doc_id", "left").unionByName(nameless)


def one_by_one(docs: DataFrame, remove: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``remove(docs)``; rows that share a doc_id are documents of their own, in the order of their texts' hashes."""
    known = identified(docs)
    if known.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return remove(docs)
    numbered = number_rows(known, [F.col("doc_id"), F.xxhash64("text")], "_row")
    rows = numbered.select(F.col("_row").alias("doc_id"), "text").unionByName(docs.where("doc_id is null").select("doc_id", "text"))
    found = remove(rows)
    ids = numbered.select(F.col("_row").alias("doc_id"), F.col("doc_id").alias("_id"))
    return found.join(ids, "doc_id", "left").select(F.col("_id").alias("doc_id"), *found.columns[1:])


def identified(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select("doc_id", "text")
