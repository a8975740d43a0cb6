"""Tag toxic spans and score whole texts with a linear-chain conditional random field.

Only whole documents carry labels.  Their words and the beginnings of words are
counted over all labelled documents, and a word of a toxic document that clearly
goes with the label is a toxic token.  A field with two states is fitted to
tokens labelled so.  Its forward-backward marginals give the chance of each
word to be toxic; high runs of them are spans, and their sum and peak make the
score of a document, calibrated on the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.arrays import NOT_LETTERS, Counts, Words, byte_sums, distinct, folded, lookup, mix, pieces, signed, text_bytes
from encore.llm.languages import fold
from encore.sources.plays import read_table

#: A token is described by the whole word and by its first 4, 5 and 6 bytes.
PARTS = (None, 4, 5, 6)
#: The field reads a text in chains of so many words.
CHAIN = 64
#: Cues that a model keeps at most, the strongest first: 12 bytes each on every executor.
MOST_CUES = 500_000
#: Labelled documents that the field and the calibration are fitted to at most,
#: and their longest text: together they bound what the driver holds.
SAMPLE, LONGEST = 5_000, 50_000
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("chance", T.DoubleType())]))


def features(words: Words) -> list[np.ndarray]:
    """Hashes of the parts of each word."""
    sums = byte_sums(words.data)
    return [mix(sums.ranges(words.start, words.end if part is None else np.minimum(words.end, words.start + part)) + np.uint64(i)) for i, part in enumerate(PARTS)]


def _words(piece: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    data, offsets = text_bytes(piece.column("text"))
    return Words(folded(data), offsets, NOT_LETTERS), offsets


def cue_counts(labelled: DataFrame) -> DataFrame:
    """``(cue, n, n_toxic)``: documents that each part of a word occurs in, over all of ``labelled`` (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(2)

        def emptied() -> pa.RecordBatch:
            keys, n = counts.settle()
            return pa.RecordBatch.from_arrays([signed(keys), pa.array(n[:, 0]), pa.array(n[:, 1])], names=["cue", "n", "n_toxic"])

        for piece in pieces(batches):
            words, _ = _words(piece)
            text = np.repeat(np.arange(piece.num_rows), np.diff(words.bounds))
            toxic = piece.column("toxic").to_numpy()
            for hashes in features(words):
                owner, cues = distinct(text, hashes)
                counts.add(cues, np.stack([np.ones(len(owner), np.int64), toxic[owner]], 1))
            if len(counts.keys) > 3_000_000:
                yield emptied()
                counts = Counts(2)
        yield emptied()

    counted = labelled.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(count, "cue long, n long, n_toxic long")
    return counted.groupBy("cue").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


@dataclass
class Field:
    """Weights of the two-state field, and what turns marginals into a score."""

    cues: np.ndarray
    strength: np.ndarray
    emission: np.ndarray  # weights of the parts' strengths, then a constant
    transition: np.ndarray  # 2 x 2, from the state of a word to that of the next
    scale: np.ndarray  # of the score: constant, expected toxic words, peak

    def evidence(self, words: Words) -> np.ndarray:
        """Strength of each part of each word; 0 where it is no cue."""
        found = np.zeros((len(words.start), len(PARTS) + 1), np.float32)
        for i, hashes in enumerate(features(words)):
            at, known = lookup(self.cues, hashes)
            if len(self.cues):
                found[:, i] = np.where(known, self.strength[at], 0.0)
        found[:, -1] = 1
        return found

    def marginals(self, evidence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance of each word to be toxic, by a forward and a backward pass."""
        place, shape = chains(bounds)
        lift = np.zeros(shape)
        lift[place] = evidence @ self.emission.astype(np.float32)
        inside = np.zeros(shape, bool)
        inside[place] = True
        chance = np.empty(shape)
        chance[place] = forward_backward(lift, inside, self.transition)[0][place]
        return chance[place]


def chains(bounds: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[int, int]]:
    """Row and column of each word when texts are laid out in rows of at most :data:`CHAIN` words."""
    count = np.diff(bounds)
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], count)
    rows = -(-count // CHAIN)
    row = np.repeat(np.cumsum(rows) - rows, count) + within // CHAIN
    return (row, within % CHAIN), (int(rows.sum()), CHAIN)


def forward_backward(lift: np.ndarray, inside: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic state, and expected transitions, over rows of ``lift``.

    ``lift`` is the log weight of the toxic state over the other.  States are
    carried as the chance of the toxic one, so nothing over- or underflows.
    """
    n, length = lift.shape
    step, up = np.exp(transition - transition.max()), np.exp(np.clip(lift, -30, 30))
    forward, backward = np.empty((length, n)), np.ones((length, n)) / 2
    state = None
    for i in range(length):
        one = up[:, i] if state is None else up[:, i] * ((1 - state) * step[0, 1] + state * step[1, 1])
        zero = 1.0 if state is None else (1 - state) * step[0, 0] + state * step[1, 0]
        forward[i] = state = one / (one + zero)
    for i in range(length - 2, -1, -1):
        later, rise = backward[i + 1], up[:, i + 1]
        one = step[1, 0] * (1 - later) + step[1, 1] * rise * later
        zero = step[0, 0] * (1 - later) + step[0, 1] * rise * later
        backward[i] = np.where(inside[:, i + 1], one / (one + zero), 0.5)
    both = forward * backward
    chance = both / (both + (1 - forward) * (1 - backward))
    pairs = np.empty((2, 2))
    used = inside[:, 1:].T
    ahead = backward[1:] * up[:, 1:].T
    cells = [[(1 - forward[:-1]) * step[0, 0] * (1 - backward[1:]), (1 - forward[:-1]) * step[0, 1] * ahead], [forward[:-1] * step[1, 0] * (1 - backward[1:]), forward[:-1] * step[1, 1] * ahead]]
    total = cells[0][0] + cells[0][1] + cells[1][0] + cells[1][1]
    for a in (0, 1):
        for b in (0, 1):
            pairs[a, b] = (cells[a][b] / total)[used].sum()
    return chance.T, pairs


def fit_field(cues: np.ndarray, strength: np.ndarray, sample: pa.Table, steps: int = 60) -> Field:
    """Fit the field to the tokens of ``sample`` (text, toxic), then the score to its documents."""
    field = Field(cues, strength, np.append(np.full(len(PARTS), 0.5), -4.0), np.array([[0.0, 0.0], [0.0, 0.5]]), np.array([-2.0, 1.0, 1.0]))
    evidence, truth, texts, toxic = [], [], [], []
    for piece in pieces(sample.to_batches()):
        words, _ = _words(piece)
        found, label = field.evidence(words), piece.column("toxic").to_numpy() > 0
        owner = np.repeat(label, np.diff(words.bounds))
        evidence.append(found)
        truth.append(owner & (found[:, :-1].max(1, initial=0) > 0))
        texts.append(np.diff(words.bounds))
        toxic.append(label)
    if not evidence:
        return field
    evidence, truth, toxic = np.concatenate(evidence), np.concatenate(truth), np.concatenate(toxic)
    bounds = np.append(0, np.cumsum(np.concatenate(texts)))
    place, shape = chains(bounds)
    # Chains without any cue teach only that words are mostly clean; a part of them is enough.
    rows = np.zeros(shape[0], bool)
    np.logical_or.at(rows, place[0], (evidence[:, :-1] != 0).any(1))
    rows |= np.arange(shape[0]) % 20 == 0
    inside, state = np.zeros(shape, bool), np.zeros(shape, np.int8)
    inside[place], state[place] = True, truth
    chosen = rows[place[0]]
    features_used, at = evidence[chosen], (np.cumsum(rows)[place[0][chosen]] - 1, place[1][chosen])
    inside, state = inside[rows], state[rows]
    used = inside[:, 1:]
    seen = np.array([[((state[:, :-1] == a) & (state[:, 1:] == b) & used).sum() for b in (0, 1)] for a in (0, 1)])
    moment, size = [np.zeros(len(field.emission)), np.zeros((2, 2))], [np.zeros(len(field.emission)), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        lift = np.zeros(inside.shape)
        lift[at] = features_used @ field.emission.astype(np.float32)
        chance, pairs = forward_backward(lift, inside, field.transition)
        slopes = [features_used.T @ (truth[chosen] - chance[at]).astype(np.float32) / max(1, len(features_used)) - 1e-4 * field.emission, (seen - pairs) / max(1, used.sum()) - 1e-4 * field.transition]
        for i, (weights, slope) in enumerate(zip((field.emission, field.transition), slopes)):  # Adam
            moment[i] = 0.8 * moment[i] + 0.2 * slope
            size[i] = 0.95 * size[i] + 0.05 * slope**2
            weights += 0.2 * (moment[i] / (1 - 0.8**step)) / (np.sqrt(size[i] / (1 - 0.95**step)) + 1e-9)
    field.scale = fit_score(summary(field.marginals(evidence, bounds), bounds), toxic.astype(float))
    return field


def summary(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What the score of each text is made of: a constant, the expected number of toxic words, the highest chance."""
    count = np.diff(bounds)
    full = np.flatnonzero(count)
    out = np.zeros((len(count), 3))
    out[:, 0] = 1
    if len(full):
        # Single low chances do not add up over long texts.
        out[full, 1] = np.log1p(np.add.reduceat(np.where(chance > 0.2, chance, 0.0), bounds[full]))
        out[full, 2] = np.maximum.reduceat(chance, bounds[full])
    return out


def fit_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly drawn towards 0."""
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [1e-1] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Field:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Cues come from all labelled documents, weights from at most ``sample`` of
    them with up to :data:`LONGEST` characters, picked by a hash of their
    doc_id.  Rows without a label teach nothing; a null text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    # A merge join whatever the number of labels, so that a larger corpus runs
    # the plan that was seen to work on a smaller one.
    counts = cue_counts(docs.join(labels.hint("merge"), "doc_id")).checkpoint()
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi").checkpoint()
    docs_count, toxic = labels.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    clean = docs_count - toxic
    if not toxic or not clean:
        return fit_field(np.zeros(0, np.uint64), np.zeros(0), docs.limit(0).toArrow())
    # How much likelier a toxic document has the cue than another, in nats.
    hits, misses, share = F.col("n_toxic"), F.col("n") - F.col("n_toxic"), toxic / docs_count
    strength = F.log((hits + 0.5) / (toxic + 1)) - F.log((misses + 0.5) / (clean + 1))
    # A cue has to make a document more likely toxic than not.
    even = float(np.log(clean / toxic))
    # Among so many parts of words, some go with the label by chance: a cue's
    # likelihood ratio must be beyond the highest that chance would bring.
    surprise = lambda n, part: F.when(n > 0, n * F.log(n / (F.col("n") * part))).otherwise(0.0)
    ratio = 2 * (surprise(hits, share) + surprise(misses, 1 - share))
    chance = 2 * float(np.log(max(counts.count(), 2)))
    cues = counts.select("cue", strength.alias("strength"), ratio.alias("ratio")).where((F.col("strength") > even) & (F.col("ratio") > chance))
    cues = cues.orderBy(F.desc("ratio"), "cue").limit(MOST_CUES).toArrow()
    keys = cues.column("cue").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # At most ``sample`` ids: small enough to send to every task.
    picked = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.where(F.length("text") <= LONGEST).join(picked, "doc_id")
    return fit_field(keys[order], cues.column("strength").to_numpy()[order], rows.select("text", "toxic").toArrow())


def score_toxicity(docs: DataFrame, field: Field, spans: bool = True) -> DataFrame:
    """``(doc_id, score, spans)`` for each text.

    A span has its first and last byte in the UTF-8 text, end exclusive, and
    the highest chance of a word in it; spans are null unless asked for.  Texts
    that are null or have no word get the score of a text without any sign.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for piece in pieces(batches):
            words, offsets = _words(piece)
            chance = field.marginals(field.evidence(words), words.bounds) if len(words.start) else np.zeros(0)
            p = 1 / (1 + np.exp(-summary(chance, words.bounds) @ field.scale))
            found = [[] for _ in p] if spans else [None] * len(p)
            if spans:
                for i in np.flatnonzero(chance > 0.5):
                    doc = int(np.searchsorted(words.bounds, i, side="right") - 1)
                    start, end = int(words.start[i] - offsets[doc]), int(words.end[i] - offsets[doc])
                    if found[doc] and i and chance[i - 1] > 0.5:
                        start = found[doc][-1]["start"]
                        last = found[doc].pop()["chance"]
                    else:
                        last = 0.0
                    found[doc].append({"start": start, "end": end, "chance": max(last, float(chance[i]))})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(p), pa.array(found, kind)], names=["doc_id", "score", "spans"])

    schema = T.StructType([docs.schema["doc_id"]]).add("score", "double").add("spans", SPANS)
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document of a folder, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    field = train(docs.where(~held_out), labels)
    scored = score_toxicity(docs, field, spans=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
