"""Mix the sources of a corpus to target weights, word by word exact.

Targets follow from the weights, up to a number of repeats.  They are filled
with blocks of equal size, which go to sources, and within a source to its
shards, by highest quotients (the Sainte-Lague method).  Each shard lays its
documents out in a seeded order and takes its blocks from the start, as many
times over as the quota asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.exact_copies import same
from encore.sources.plays import read_table

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``sizes`` (source, source_size, ...) with the target of each source.

    The targets sum to ``share`` of all sizes, in proportion to ``weights``,
    which repeat over the sources in code point order with null last.  None is
    above ``repeats`` times its source's size; the excess goes to the others by
    weight.  The table has a row for each source, so one task can order it.
    """
    everything = Window.partitionBy()
    position = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (position + 1).cast("int"))
    most = F.col("source_size") * float(repeats)
    filled = sizes.withColumn("weight", weight).withColumn("full_at", most / F.col("weight"))
    # Sources reach their limit in the order of full_at.  The level is what a
    # weight of 1 gets once those before this row are full.
    order = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * float(share)
    level = (budget - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    levels = filled.withColumn("_level", level).withColumn("_fits", F.col("_level") <= F.col("full_at"))
    final = F.min(F.when(F.col("_fits"), F.struct("full_at", F.col("source").isNull(), "source", "_level"))).over(everything)["_level"]
    return levels.withColumn("target", F.coalesce(F.least(most, final * F.col("weight")), most)).select(
        *sizes.columns, "target"
    )


def apportion(claims: DataFrame, within: Sequence[str], key: str, weight: str, seats: str) -> DataFrame:
    """``claims`` with ``quota``: the ``seats`` of each group dealt to its rows by highest quotients.

    The n-th seat of a row costs ``weight / (2n - 1)``.  All but a few seats of
    each row are certain from its share; only the others are ranked, at most
    about four for each row of a group.
    """
    group = Window.partitionBy(*within)
    share = F.col(weight) / F.sum(weight).over(group)
    rows = F.count(F.lit(1)).over(group)
    sure = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - rows / 2) - 0.5) - 1)
    most = F.floor(share * (F.col(seats) + rows / 2) + 0.5) + 1
    bounds = claims.where(F.col(weight) > 0).withColumn("_sure", sure.cast("long")).withColumn("_most", most.cast("long"))
    bounds = bounds.withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    offers = bounds.select(*within, key, weight, "_sure", "_open", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))).alias("_seat"))
    rank = F.row_number().over(group.orderBy(F.desc(F.col(weight) / (2 * F.col("_seat") - 1)), F.col(key).asc_nulls_last(), "_seat"))
    won = offers.withColumn("_rank", rank).groupBy(*within, key).agg(
        (F.first("_sure") + F.count(F.when(F.col("_rank") <= F.col("_open"), 1))).alias("quota")
    )
    return claims.join(won, same(claims, won, *within, key), "left").select(claims["*"], F.coalesce("quota", F.lit(0)).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 10,
    shard_words: int = 5_000_000,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mixture takes.

    ``docs`` has doc_id, text and source; other columns are left out.  Returns
    doc_id, size (words; 0 for null), source_size, target (of the source) and
    taken (words, counting repeats).  A document is taken whole as often as its
    shard is, and the one at the edge of the last block in part.  None exceeds
    ``repeats`` times its size.  A shard holds about ``shard_words`` words, where
    each document counts one more, so that empty ones are spread as well.  Runs
    over the same rows agree.  Rows without doc_id are mixed like others; rows
    that repeat one are so too.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    sources = targets(totals, weights, share, repeats)
    sources = sources.withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = apportion(sources.withColumn("_all", F.lit(0)), ["_all"], "source", "target", "_blocks").select(
        "source", "source_size", "target", F.col("quota").alias("source_quota"), F.ceil((F.col("source_size") + F.col("_docs")) / shard_words).alias("_shards")
    ).checkpoint()

    place = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.join(sources, same(sized, sources, "source")).select(
        "doc_id", sized["source"], "size", "source_size", "target", "source_quota", F.pmod(place, "_shards").alias("shard"), F.xxhash64(place).alias("_order")
    )
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    shards = apportion(shards, ["source"], "shard", "shard_size", "source_quota").select(
        "source", "shard", "shard_size", (F.col("quota") * block_words).alias("_take")
    )
    laid = Window.partitionBy("source", "shard").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.withColumn("_before", F.coalesce(F.sum("size").over(laid), F.lit(0)))
    both = before.join(shards, same(before, shards, "source", "shard"))
    times = F.expr("_take div shard_size")
    rest = F.col("_take") - times * F.col("shard_size")
    taken = times * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return both.select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.least(taken, F.col("size") * repeats), F.lit(0)).cast("long").alias("taken")
    )


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture of a folder's documents by source, half as large again as the corpus."""
    return mix_sources(read_table(spark, folder, "documents"))
