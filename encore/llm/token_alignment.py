"""Line up the tokens of two tokenizers over the same texts, and count which tokens meet.

Both tokenizers cut the same bytes, so a text is two rising lists of token ends.
Most of the time the two agree token by token, with their places in the lists
apart by a constant shift.  Such stretches are jumped in steps that double while
both lists agree at the current shift; only where they part are ends compared one
by one, until they meet again at a new shift.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrays import pieces
from encore.session import fresh_path
from encore.sources.plays import read_table

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
#: Pairs with more than this share of all links are sent to every task: there are fewer than its inverse.
COMMON_SHARE = 2.0**-18

TEXTS = (
    "_row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
    "pairs array<struct<pair: long, n: long>>"
)
PAIR = pa.struct([("pair", pa.int64()), ("n", pa.int64())])


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE vocabulary from a ``tokenizer.json``; special tokens in a text are plain text."""

    def __init__(self, model: bytes):
        import tiktoken

        byte, described = byte_level_alphabet(), json.loads(model)
        special = {t["content"] for t in described["added_tokens"] if t["special"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = self._model.id_to_piece
        self.bytes = [
            bytes([int(piece(i)[1:-1], 16)]) if self._model.is_byte(i) else piece(i).replace(SPACE_MARK, " ").encode()
            for i in range(self._model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Align two rising lists of token ends that close at the same byte.

    Returns three flat lists: the stretches in which tokens match one to one, as
    first place in a, first place in b and length; the last tokens of the groups
    between them, as places in a and b; and likewise the tokens that overlap
    within those groups.
    """
    stretches, lasts, links = [], [], []
    i, j, n = 0, 0, len(a)
    while i < n:
        if a[i] == b[j]:
            start, step = i, 1
            while i < n and a[i : i + step] == b[j : j + step]:
                i += step
                j += step
                step += step
            if i >= n:
                stretches += start, start + j - i, n - start
                break
            while step > 1:
                step >>= 1
                if a[i : i + step] == b[j : j + step]:
                    i += step
                    j += step
            stretches += start, start + j - i, i - start
        end, other = a[i], b[j]
        links += i, j
        while end != other:
            if end < other:
                i += 1
                end = a[i]
            else:
                j += 1
                other = b[j]
            links += i, j
        lasts += i, j
        i += 1
        j += 1
    return stretches, lasts, links


class Aligner:
    """Aligns texts under two tokenizers; built once for each task."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_model), PieceTokens(piece_model)
        self.sizes = [np.array([len(t) for t in x.bytes]) for x in (self.a, self.b)]
        most = max(map(len, self.sizes))
        #: Each id as decimal digits, padded with zero bytes, and a place for the sign that follows it.
        digits = np.array([str(i) for i in range(most)], f"S{len(str(most)) + 1}")
        self.digits = digits.view(np.uint8).reshape(most, -1)

    def batch(self, texts: list[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """For all texts (n_a, n_b, n_groups, n_links), the groups as text, and the distinct pairs of each: text, pair, count."""
        texts = [text or "" for text in texts]
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        for k, text in enumerate(texts):
            # Tokens made of bytes always give back the text; pieces may stand for other characters.
            if not text or b"".join(map(self.b.bytes.__getitem__, ids_b[k])) != b" " + text.encode():
                ids_a[k] = ids_b[k] = []
        bounds = [np.append(0, np.cumsum([len(x) for x in ids])) for ids in (ids_a, ids_b)]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n[-1]) for ids, n in zip((ids_a, ids_b), bounds))
        # All texts form one sequence: both tokenizers end a token where a text ends.
        found = align(np.cumsum(self.sizes[0][a]).tolist(), np.cumsum(self.sizes[1][b]).tolist())
        stretches, lasts, links = (np.array(x, np.int64).reshape(-1, width) for x, width in zip(found, (3, 2, 2)))
        i, j, n = stretches.T
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        single = np.stack([np.repeat(i, n) + within, np.repeat(j, n) + within], 1)
        links, lasts = np.concatenate([single, links]), np.concatenate([single, lasts])

        text = np.searchsorted(bounds[0], links[:, 0], side="right") - 1
        width = len(self.sizes[0]) * len(self.sizes[1])
        pairs, counts = np.unique(text * width + a[links[:, 0]] * len(self.sizes[1]) + b[links[:, 1]], return_counts=True)
        groups = np.bincount(np.searchsorted(bounds[0], lasts[:, 0], side="right") - 1, minlength=len(texts))
        numbers = np.stack([np.diff(bounds[0]), np.diff(bounds[1]), groups, np.bincount(text, minlength=len(texts))])
        return numbers, self.written(a, b, lasts, bounds), pairs // width, pairs % width, counts

    def written(self, a: np.ndarray, b: np.ndarray, lasts: np.ndarray, bounds: list[np.ndarray]) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for each text: token ids of both sides, group by group."""
        ends = [np.sort(lasts[:, 0]) + 1, np.sort(lasts[:, 1]) + 1]
        # A token of a follows the tokens of b in all groups before its own; one of b also follows those of a in its own.
        group_a, group_b = (np.searchsorted(e, np.arange(len(x)), side="right") for e, x in zip(ends, (a, b)))
        place_a = np.arange(len(a)) + np.append(0, ends[1])[group_a]
        place_b = np.arange(len(b)) + ends[0][group_b]
        rows = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        rows[place_a, :-1], rows[place_b, :-1] = self.digits[a], self.digits[b]
        rows[:, -1] = ord(",")
        rows[place_a[ends[0] - 1], -1] = ord("|")
        rows[place_b[ends[1] - 1], -1] = ord(";")
        shown = rows != 0
        offsets = np.append(0, np.cumsum(shown.sum(1)))[bounds[0] + bounds[1]]
        flat = rows[shown].tobytes()
        return [flat[x : max(x, y - 1)] for x, y in zip(offsets[:-1], offsets[1:])]


def aligned_texts(docs: DataFrame, byte_model: bytes, piece_model: bytes, keep_groups: bool) -> DataFrame:
    """Each row of ``docs`` with its alignment and its distinct pairs of linked tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_model, piece_model)
        for piece in pieces(batches):
            numbers, groups, text, pairs, counts = aligner.batch(piece.column("text").to_pylist())
            offsets = np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32)
            flat = pa.StructArray.from_arrays([pa.array(pairs), pa.array(counts)], fields=list(PAIR))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("_row"),
                    piece.column("doc_id"),
                    *map(pa.array, numbers),
                    pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()),
                    pa.array([g.decode() for g in groups], pa.string()) if keep_groups else pa.nulls(len(groups), pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets), flat),
                ],
                names=["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "pairs"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, TEXTS)


def pair_counts(pairs: DataFrame, width: int) -> DataFrame:
    """``(pair, count, best)`` of each linked pair; ``best`` if none with the same second token is more frequent."""
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("_b", F.col("pair") % width).checkpoint()
    # One row for each token of the second vocabulary at most.
    highest = counts.groupBy("_b").agg(F.max("count").alias("_highest"))
    return counts.join(F.broadcast(highest), "_b").select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_model: bytes, piece_model: bytes, keep_groups: bool = True) -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a sentencepiece model (b) meet in each text.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are left
    out.  The models are the contents of a ``tokenizer.json`` and a ``.model``
    file.  Tokens form groups between the byte offsets at which both tokenizers
    end a token, and two tokens are linked where their bytes overlap.  Returns a
    row for each input row: doc_id, n_a, n_b, n_groups, n_links, n_best (links
    to the token of a that meets the token of b most often in all texts),
    count_sum (how often each link's pair meets in all texts, added up),
    groups_sha256 and groups (``a1,a2|b1;a3|b2,b3``; null unless
    ``keep_groups``).  Null and empty texts, and texts that a tokenizer changes,
    have no tokens: zeros and an empty digest.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "token-alignment")
    aligned_texts(docs, byte_model, piece_model, keep_groups).write.parquet(path)
    texts = spark.read.parquet(path)
    pairs = texts.select("_row", F.explode("pairs").alias("p")).select("_row", "p.pair", "p.n")
    counts = pair_counts(pairs, len(PieceTokens(piece_model).bytes)).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    # A few pairs make up most links and would gather in a few tasks, so they are looked up in place.
    common = F.broadcast(counts.where(F.col("count") > total * COMMON_SHARE))
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    near = pairs.join(common, "pair").groupBy("_row").agg(*sums)
    far = pairs.join(common.select("pair"), "pair", "left_anti").join(counts, "pair").groupBy("_row").agg(*sums)
    both = near.unionByName(far).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(both, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256", "groups",
    )


def tokenizers_over_documents(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Alignment of two public tokenizers over the documents of a folder.

    ``models`` is the folder with both models, by default the one that the
    environment variable TOKENIZER_DIR names; only Spark's driver reads it.
    """
    models = models or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(models, name), "rb") as file:
            contents.append(file.read())
    return align_tokenizers(read_table(spark, folder, "documents"), *contents, keep_groups=False).drop("groups")
