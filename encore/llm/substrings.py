"""Remove byte strings that occur anywhere else in a corpus.

Sorting every suffix of a large corpus would move many times its size, though
most of it repeats nothing.  So :mod:`encore.llm.repeats` first sets aside what
cannot repeat and what is equal as a whole.  The remaining stretches, which
agree in part only, are brought together by the string that they share, their
suffixes are sorted by a difference cover, and neighbours in that order are
compared.  Strings shared by very many different stretches, such as a licence
line in every document, go to a further level instead, which compares windows
one by one through an aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrays import listed, marked, pieces, text_bytes
from encore.llm.repeats import byte_units, identified, kinds, one_by_one, runs_of, shared_anchors, still_open, with_ranges, with_removed
from encore.llm.suffixes import repeated_windows
from encore.sources.plays import read_table

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
STRETCHES = "anchor long, doc_id long, start int, n int, bytes binary"
#: Stretches are sorted together in portions of about this size; an anchor's stay in one portion.
PORTION_BYTES = 1 << 19


def repeated_strings(docs: DataFrame, length: int = 200, together: int = 1000) -> DataFrame:
    """``(doc_id, start, size)``: ranges of bytes in strings of ``length`` bytes that occur more than once.

    An anchor that more than ``together`` different stretches share is left to
    the aggregation of single windows, so that no task sorts them all.
    """
    texts = identified(docs)
    part = -(-length // 2)
    runs = shared_anchors(runs_of(texts, byte_units, length, part))
    whole = kinds(runs).checkpoint()
    rest = still_open(whole)
    sizes = rest.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds"))
    rest = rest.join(sizes, "anchor").checkpoint()

    stretches = cut_out(texts, rest.where(F.col("_kinds") <= together), length)
    sorted_out = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _sort_portions(batches, length), "doc_id long, start int, size int"
    )
    windows = runs_of(with_ranges(texts, rest.where(F.col("_kinds") > together)), byte_units, length, length)
    return (
        _repeated_runs(runs, whole, length)
        .unionByName(sorted_out)
        .unionByName(_repeated_runs(windows, kinds(windows), length))
    )


def _repeated_runs(runs: DataFrame, kind: DataFrame, length: int) -> DataFrame:
    often = kind.where("times > 1").select("anchor", "context")
    return runs.join(often, ["anchor", "context"], "left_semi").select("doc_id", "start", (F.col("n") + length - 1).alias("size"))


def cut_out(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that the windows of each run cover."""
    ranges = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("r"))
    both = texts.join(ranges.select("doc_id", *(F.col(f"r.{c}").alias(c) for c in ("start", "n", "anchor"))), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            start, row = listed(piece.column("start"))
            n, _ = listed(piece.column("n"))
            anchor, _ = listed(piece.column("anchor"))
            begin = offsets[row] + start
            parts = [data[a:b].tobytes() for a, b in zip(begin, begin + n + length - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), piece.column("doc_id").take(pa.array(row)), pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(parts, pa.binary())],
                names=["anchor", "doc_id", "start", "n", "bytes"],
            )

    return both.mapInArrow(cut, STRETCHES)


def _sort_portions(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for portion in _portions(batches):
        data, offsets = text_bytes(portion.column("bytes"))
        n = portion.column("n").to_numpy()
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        again = repeated_windows(data, offsets[row] + place, length)
        row, place = row[again], place[again]
        opens = np.ones(len(row), bool)
        opens[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(opens)
        size = np.diff(np.append(first, len(row))) + length - 1
        row, place = row[first], place[first]
        yield pa.RecordBatch.from_arrays(
            [portion.column("doc_id").take(pa.array(row)), pa.array((portion.column("start").to_numpy()[row] + place).astype(np.int32)), pa.array(size.astype(np.int32))],
            names=["doc_id", "start", "size"],
        )


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, in portions that never part those of one anchor."""
    held: list[pa.RecordBatch] = []
    size = 0

    def joined(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(rows).combine_chunks().to_batches()[0]

    for piece in pieces(batches, "bytes", PORTION_BYTES // 4):
        anchors = piece.column("anchor").to_numpy()
        if size >= PORTION_BYTES:
            last = held[-1].column("anchor")[-1].as_py()
            cut = int(np.argmax(anchors != last)) if (anchors != last).any() else len(anchors)
            if cut < len(anchors):
                yield joined([*held, piece.slice(0, cut)])
                held, size, piece = [], 0, piece.slice(cut)
        held.append(piece)
        size += len(text_bytes(piece.column("bytes"))[0])
    if held:
        yield joined(held)


def remove_repeated_strings(docs: DataFrame, length: int = 200, keep_bytes: bool = True) -> DataFrame:
    """Every document without the bytes that :func:`repeated_strings` finds.

    ``docs`` has an integer ``doc_id`` and a ``text``, read as UTF-8; other
    columns are left out.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and kept (the remaining bytes, which may cut a
    character; null unless ``keep_bytes``).  All places of a repeated string
    lose it, its first one too.  A null text is empty.  Rows that share a
    doc_id are documents of their own; rows without doc_id are compared with
    nothing and kept whole.
    """
    return one_by_one(docs, lambda rows: _without_strings(rows, length, keep_bytes))


def _without_strings(docs: DataFrame, length: int, keep_bytes: bool) -> DataFrame:
    both = with_removed(docs, repeated_strings(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            starts, row = listed(piece.column("starts"))
            sizes, _ = listed(piece.column("sizes"))
            begin = np.minimum(starts + offsets[row], offsets[row + 1])
            gone = marked(len(data), begin, np.minimum(sizes, offsets[row + 1] - begin))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            opens[inner] = gone[inner]
            count = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
            kept, kept_offsets = data[~gone], np.append(0, np.cumsum(~gone))[offsets]
            parts = [kept[a:b] for a, b in zip(kept_offsets[:-1], kept_offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(count(gone)),
                    pa.array(count(opens)),
                    pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string()),
                    pa.array([x.tobytes() for x in parts], pa.binary()) if keep_bytes else pa.nulls(len(parts), pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return both.mapInArrow(cut, RESULT)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 200 bytes takes from each document of a folder."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_strings(docs, 200, keep_bytes=False).drop("kept")
