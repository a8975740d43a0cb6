"""Remove passages that repeat earlier ones, word by word, across a whole corpus.

Windows are compared level by level: those that repeat at one length are
extended to twice that length until none is left undecided (see
:mod:`encore.llm.repeats`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrays import SPACES, Words, listed, marked, pieces, text_bytes
from encore.llm.repeats import identified, kinds, one_by_one, runs_of, shared_anchors, still_open, with_ranges, with_removed, word_units
from encore.sources.plays import read_table

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``(doc_id, start, size)``: ranges of words that repeat an earlier passage.

    A range lies in windows of ``length`` words that also start earlier: in a
    document of smaller ``doc_id``, or further up in the same one.  Ranges of a
    document may overlap.
    """
    texts = identified(docs)
    part, found, left = -(-length // 2), None, texts
    while True:
        runs = runs_of(left, word_units, length, part)
        if part < length:
            runs = shared_anchors(runs)
        kind = kinds(runs)
        again = runs.join(kind.where("times > 1").select("anchor", "context", "first"), ["anchor", "context"])
        spans = again.where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")).select(
            "doc_id", "start", (F.col("n") + length - 1).alias("size")
        )
        found = spans if found is None else found.unionByName(spans)
        if part == length:
            return found
        left, part = with_ranges(texts, still_open(kind)), min(2 * part, length)


def remove_repeated_passages(docs: DataFrame, length: int = 20, keep_text: bool = True) -> DataFrame:
    """Every document without the words that :func:`repeated_passages` finds.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are left
    out.  Words are runs of anything but ASCII white space.  Returns doc_id,
    n_words, n_removed, kept_sha256 and kept_text (the kept words joined by one
    blank; null unless ``keep_text``).  A null or empty text has no words and
    keeps an empty text.  Rows that share a doc_id are documents of their own, one
    after the other in a fixed order; rows without doc_id are compared with nothing
    and kept whole.
    """
    return one_by_one(docs, lambda rows: _without_passages(rows, length, keep_text))


def _without_passages(docs: DataFrame, length: int, keep_text: bool) -> DataFrame:
    both = with_removed(docs, repeated_passages(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            words = Words(data, offsets)
            starts, row = listed(piece.column("starts"))
            sizes, _ = listed(piece.column("sizes"))
            begin = np.minimum(starts + words.bounds[row], words.bounds[row + 1])
            gone = marked(len(words.start), begin, np.minimum(sizes, words.bounds[row + 1] - begin))
            before = np.append(0, np.cumsum(gone))
            removed = np.diff(before[words.bounds])
            kept, kept_offsets = joined_words(words, offsets, ~gone)
            parts = [kept[a:b] for a, b in zip(kept_offsets[:-1], kept_offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(np.diff(words.bounds)),
                    pa.array(removed),
                    pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string()),
                    pa.array([x.tobytes().decode() for x in parts], pa.string()) if keep_text else pa.nulls(len(parts), pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return both.mapInArrow(cut, RESULT)


def joined_words(words: Words, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of each text, with one blank between them, and the offsets of the texts."""
    start, end = words.start[keep], words.end[keep]
    text = np.searchsorted(offsets, start, side="right") - 1
    follows = np.zeros(len(start), bool)
    follows[1:] = text[1:] == text[:-1]
    data = np.where(SPACES[words.data], np.uint8(0x20), words.data)
    # A kept word that follows another takes the white space before it along.
    taken = marked(len(data), start - follows, end - start + follows)
    return data[taken], np.append(0, np.cumsum(taken))[offsets]


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 20 words takes from each document of a folder."""
    docs = read_table(spark, folder, "documents")
    return remove_repeated_passages(docs, 20, keep_text=False).drop("kept_text")
