"""Tell the language of texts with character language models.

For each language, an interpolated Kneser-Ney model gives the probability of a
letter after the three before it.  The n-grams lie in sorted arrays, where a
whole portion of text is looked up at once.  They come in blocks, as many as
the corpus needs, and each block scores its share of a text's n-grams.  A text
gets the language whose
model needs the fewest bits per character.  It is rejected when even that model
needs far more than it does for its own training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.arrays import Counts, lookup, pieces, signed, text_bytes
from encore.sources.plays import read_table

ORDER = 4
#: n-grams of all languages in a block, about.  More of them make more blocks.
MOST_NGRAMS = 3_000_000
#: A prime that deals pairs of letters out to blocks.
SPREAD = 999_983
PIECE = 1 << 20
UNKNOWN = "und"

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """For each character, 16 bits for its lower-case letter, or a blank if it is no letter.

    Letters beyond 16 bits share the private area, which holds none itself.  There
    are no letters beyond 18 bits.
    """
    global _letters
    if _letters is None:
        table = np.full(1 << 18, 0x20, np.uint64)
        for code in range(1 << 18):
            char = chr(code)
            if char.isalpha():
                lower = ord(char.lower()) if len(char.lower()) == 1 else code
                table[code] = lower if lower < 1 << 16 else 0xE000 + lower % 0x1900
        _letters = table
    return _letters


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four characters of each text, 16 bits each, and the offsets of the texts.

    Whatever is no letter counts as a blank, several blanks as one, and each
    text begins and ends with one.  A text with a single letter begins with three.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    places = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    codes = letters()[np.where(codes < 1 << 18, codes, 0x20)]
    n = len(places) - 1
    text = np.repeat(np.arange(n), np.diff(places))
    ends = np.arange(n)
    codes = np.concatenate([np.full(n, 0x20, np.uint64), codes, np.full(n, 0x20, np.uint64)])
    order = np.argsort(np.concatenate([ends, text, ends]), kind="stable")
    codes, text = codes[order], np.concatenate([ends, text, ends])[order]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0x20) | (codes[:-1] != 0x20) | (text[1:] != text[:-1])
    codes, text = codes[keep], text[keep]
    single = np.repeat(np.searchsorted(text, np.flatnonzero(np.bincount(text, minlength=n) == 3)), 2)
    codes, text = np.insert(codes, single, 0x20), np.insert(text, single, text[single])
    if len(codes) < ORDER:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    packed = codes[: len(codes) - ORDER + 1].copy()
    for i in range(1, ORDER):
        packed = (packed << np.uint64(16)) | codes[i : len(codes) - ORDER + 1 + i]
    whole = text[: len(packed)] == text[ORDER - 1 :]
    return packed[whole], np.searchsorted(text[: len(packed)][whole], np.arange(n + 1))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, ngram, n)`` over all texts of ``docs`` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counts] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang, counts in totals.items():
                keys, n = counts.settle()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), signed(keys), pa.array(n[:, 0])], names=["lang", "ngram", "n"])
            totals.clear()

        for piece in pieces(batches, limit=PIECE):
            packed, bounds = ngrams(*text_bytes(piece.column("text")))
            langs = piece.column("lang").dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                found = pc.value_counts(pa.array(packed[owner == i]))
                totals.setdefault(lang, Counts()).add(found.field(0).to_numpy(), found.field(1).to_numpy())
            if sum(len(x.keys) for x in totals.values()) > 4_000_000:
                yield from emptied()
        yield from emptied()

    return docs.select("text", "lang").mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def block_of(packed: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each n-gram, by its two middle letters: all that its probability needs is there, but for pairs of letters."""
    return (packed >> np.uint64(16) & np.uint64(0xFFFFFFFF)) % np.uint64(SPREAD) % np.uint64(blocks)


def suffixes(keys: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order`` letters of distinct n-grams, and in how many contexts each was seen."""
    return np.unique(keys & np.uint64((1 << 16 * order) - 1), return_counts=True)


def discount(once: int, twice: int) -> float:
    return once / (once + 2 * twice) if once and twice else 0.5


class Model:
    """Interpolated Kneser-Ney model of one language, for the n-grams of one block.

    ``packed`` and ``counts`` are those of the block, ``pairs`` all pairs of
    letters with the number of their contexts, ``discounts`` those of orders 4 and 3.
    """

    def __init__(self, packed: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], discounts: tuple[float, float]):
        # Lower orders count in how many contexts an n-gram was seen.
        single = suffixes(pairs[0], 1)
        lower = [discount((n == 1).sum(), (n == 2).sum()) for _, n in (pairs, single)]
        self.levels = []
        for (keys, n), less in zip(((packed, counts), suffixes(packed, 3), pairs, single), (*discounts, *lower)):
            weight, context = n.astype(np.float64), keys >> np.uint64(16)  # keys are sorted, so contexts are
            first = np.flatnonzero(np.append(True, context[1:] != context[:-1])[: len(keys)])
            total, kinds = np.add.reduceat(weight, first) if len(keys) else weight, np.diff(np.append(first, len(keys)))
            share = (weight - less) / np.repeat(total, kinds)
            self.levels.append((keys, share, context[first], less * kinds / total))
        self.letters = len(single[0]) + 1

    def cost(self, packed: np.ndarray) -> np.ndarray:
        """Nats for the last letter of each n-gram after those before it."""
        chance = np.full(len(packed), 1 / self.letters)
        for order, (keys, share, contexts, rest) in zip(range(1, ORDER + 1), reversed(self.levels)):
            own = packed & np.uint64((1 << 16 * order) - 1)
            at, known = lookup(contexts, own >> np.uint64(16))
            chance *= np.where(known, rest[at], 1.0)
            at, known = lookup(keys, own)
            chance += np.where(known, share[at], 0.0)
        return -np.log(chance)


@dataclass
class Models:
    """Models of all languages: their names, mean and spread of the cost of a letter, and blocks with a :class:`Model` for each."""

    names: list[str]
    mean: np.ndarray
    spread: np.ndarray
    blocks: list[Broadcast]


def train(docs: DataFrame) -> Models:
    """A model for each language in ``docs`` (text, lang), from all of their texts.

    Rows without text or lang teach nothing.  The models go to all executors, in
    blocks of about :data:`MOST_NGRAMS`, of which a task holds one at a time.
    """
    counts = count_ngrams(docs.where("text is not null and lang is not null")).checkpoint()
    triples = counts.groupBy("lang", F.col("ngram").bitwiseAND((1 << 48) - 1).alias("ngram")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    pairs = triples.groupBy("lang", F.col("ngram").bitwiseAND((1 << 32) - 1).alias("ngram")).agg(F.count(F.lit(1)).alias("n"))
    pairs = _by_language(pairs)
    rare = [{r["lang"]: r for r in t.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()} for t in (counts, triples)]
    names = sorted(pairs)
    discounts = {lang: tuple(discount(r[lang]["once"], r[lang]["twice"]) for r in rare) for lang in names}

    blocks, none = [], (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    number = max(1, -(-counts.count() // MOST_NGRAMS))
    middle = F.shiftrightunsigned("ngram", 16).bitwiseAND(0xFFFFFFFF)
    sums = np.zeros((3, len(names)))
    for block in range(number):
        own = _by_language(counts.where(middle % SPREAD % number == block))
        models = [Model(*own.get(lang, none), pairs[lang], discounts[lang]) for lang in names]
        for i, (lang, model) in enumerate(zip(names, models)):
            keys, n = own.get(lang, none)
            cost = model.cost(keys)
            sums[:, i] += n.sum(), n @ cost, n @ cost**2
        blocks.append(docs.sparkSession.sparkContext.broadcast(models))
    mean = sums[1] / sums[0]
    return Models(names, mean, np.sqrt(np.maximum(sums[2] / sums[0] - mean**2, 0)), blocks)


def _by_language(table: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and their numbers in ``table`` (lang, ngram, n), by language."""
    rows = table.select("lang", "ngram", "n").toArrow()
    langs = rows.column("lang").combine_chunks().dictionary_encode()
    owner, keys, n = langs.indices.to_numpy(), rows.column("ngram").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.lexsort((keys, owner))
    bounds = np.searchsorted(owner[order], np.arange(len(langs.dictionary) + 1))
    return {lang: (keys[order[a:b]], n[order[a:b]]) for lang, a, b in zip(langs.dictionary.to_pylist(), bounds[:-1], bounds[1:])}


def _costs(texts: pa.Array, models: list[Model], block: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """What the n-grams of a block cost each text in each language, and the number of all n-grams of each text."""
    packed, bounds = ngrams(*text_bytes(texts))
    count = np.diff(bounds)
    full = np.flatnonzero(count)
    costs = np.zeros((len(models), len(count)))
    if len(full) and models:
        seen = pa.array(packed).dictionary_encode()
        kinds, at = seen.dictionary.to_numpy(), seen.indices.to_numpy()
        mine = block_of(kinds, blocks) == block
        for i, model in enumerate(models):
            cost = np.zeros(len(kinds))
            cost[mine] = model.cost(kinds[mine])
            costs[i, full] = np.add.reduceat(cost[at], bounds[full])
    return costs, count


def identify(docs: DataFrame, models: Models | None) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_accepted for each text.

    Columns of these names are replaced; all others pass through.  Texts that
    are null or have no letter get ``und``, score 0 and are not accepted, and so
    does every text if there is no model.  Ties go to the first language in
    order.  The score is the chance of the language among the known ones, with
    up to 50 characters counted as evidence.  With several blocks of n-grams the
    texts are read once for each.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    models = models or Models([], np.zeros(0), np.zeros(0), [docs.sparkSession.sparkContext.broadcast([])])
    names, mean, spread, blocks = [*models.names, UNKNOWN], models.mean, models.spread, len(models.blocks)
    schema = T.StructType([*docs.schema]).add("lang_pred", "string").add("lang_score", "double").add("lang_accepted", "boolean")

    def judged(piece: pa.RecordBatch, costs: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        full = np.flatnonzero(count)
        best, chance, fits = np.full(len(count), len(mean)), np.zeros(len(count)), np.zeros(len(count), bool)
        if len(full) and len(mean):
            bits = costs[:, full] / count[full]
            best[full] = bits.argmin(0)
            least = bits.min(0)
            chance[full] = 1 / np.exp((least - bits) * np.minimum(count[full], 50)).sum(0)
            fits[full] = least <= mean[best[full]] + spread[best[full]] * (1 + 5 / np.sqrt(count[full]))
        added = [pa.array(names, pa.string()).take(pa.array(best)), pa.array(chance), pa.array(fits)]
        return pa.RecordBatch.from_arrays([*piece.columns[: len(schema) - 3], *added], names=schema.names)

    if blocks == 1:
        shared = models.blocks[0]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, limit=PIECE):
                yield judged(piece, *_costs(piece.column("text"), shared.value, 0, 1))

        return docs.mapInArrow(score, schema)

    # Tasks of different blocks run apart, so none holds two of them.
    placed = docs.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    parts = None
    for block, shared in enumerate(models.blocks):

        def add_up(batches: Iterator[pa.RecordBatch], block=block, shared=shared) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, limit=PIECE):
                costs, count = _costs(piece.column("text"), shared.value, block, blocks)
                flat = pa.array(np.vstack([costs, count]).T.ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1, dtype=np.int32) * (len(costs) + 1)), flat)
                yield pa.RecordBatch.from_arrays([piece.column("_place"), pa.array(np.full(len(count), block)), lists], names=["_place", "block", "costs"])

        part = placed.select("_place", "text").mapInArrow(add_up, "_place long, block long, costs array<double>")
        parts = part if parts is None else parts.unionByName(part)
    # In the order of blocks, sums are the same in each run.
    lists = parts.groupBy("_place").agg(F.flatten(F.array_sort(F.collect_list(F.struct("block", "costs")))["costs"]).alias("_costs"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE):
            costs = piece.column("_costs").flatten().to_numpy().reshape(piece.num_rows, blocks, len(names)).sum(1).T
            yield judged(piece, costs[:-1], costs[-1] / blocks)

    return placed.join(lists, "_place").select(*docs.columns, "_costs").mapInArrow(decide, schema)


def fold(key: Column, folds: int) -> Column:
    """Fixed fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document of a folder, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    models = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )
