"""Find documents with the same text, white space aside, without trusting hashes.

Texts are cut into blocks of a fixed size.  The distinct blocks are sorted and
numbered; then the distinct pairs of neighbouring numbers are, and so on, until
each text has one number.  Equal numbers mean equal texts, with no chance of a
collision.  A digest only picks the texts worth naming: one that is alone with
its digest has no copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.plays import read_table

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_spaces(text: Column) -> Column:
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Join condition on ``keys`` under which null equals null."""
    condition = F.lit(True)
    for key in keys:
        condition &= left[key].eqNullSafe(right[key])
    return condition


def integer_names(values: DataFrame) -> DataFrame:
    """Distinct rows of ``values``, sorted within partitions by hash, with an integer ``name`` each."""
    distinct = values.distinct()
    # One global order would take a sample of whole blocks to the driver, and names need none.
    # Equal rows share a partition, and sorting it lets a repeated task give the same names.
    return distinct.sortWithinPartitions(*distinct.columns).withColumn("name", F.monotonically_increasing_id()).checkpoint()


def name_texts(texts: DataFrame, block: int = 4096) -> DataFrame:
    """``(doc_id, digest, rounds, name)``: equal ``rounds`` and ``name`` mean equal texts.

    ``texts`` has doc_id, digest and text; rows that agree in both keys have the
    same text.
    """
    keys = ["doc_id", "digest"]
    blocks = texts.select(
        *keys, F.posexplode_outer(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))).alias("place", "block")
    ).select(*keys, F.coalesce("place", F.lit(0)).alias("place"), F.coalesce("block", F.lit("")).alias("block")).checkpoint()
    named = blocks.join(integer_names(blocks.select("block")), "block").select(*keys, "place", "name").distinct().checkpoint()
    rounds, done = 0, None
    while True:
        longer = named.where("place > 0").select(*keys).distinct()
        ended = named.join(longer, same(named, longer, *keys), "left_anti").select(*keys, F.lit(rounds).alias("rounds"), "name")
        done = ended if done is None else done.unionByName(ended)
        if longer.isEmpty():
            return done
        pairs = (
            named.join(longer, same(named, longer, *keys), "left_semi")
            .groupBy(*keys, F.expr("place div 2").cast("int").alias("place"))
            .agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        named = pairs.join(integer_names(pairs.select("left", "right")), ["left", "right"]).select(*keys, "place", "name").checkpoint()
        rounds += 1


def exact_copies(docs: DataFrame, block: int = 4096) -> DataFrame:
    """For each document, which one of those with the same text stays.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are left
    out.  Texts are equal when they are after deleting ASCII white space; null
    counts as empty.  Of equal texts the longest as written stays, then the
    smallest doc_id (null last).  Returns a row for each input row: doc_id,
    keep_id, group_size, kept and text_sha256 (of the text without white
    space).  Rows that repeat a doc_id and text share their answers and count
    one by one.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", F.length(text).alias("n_chars"), F.sha2(without_spaces(text), 256).alias("digest")).checkpoint()
    shared = facts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    suspects = facts.join(shared, "digest", "left_semi").select("doc_id", "digest").distinct().checkpoint()

    ids = suspects.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(ids, same(docs, ids, "doc_id"), "left_semi").select("doc_id", without_spaces(text).alias("text"))
    named = name_texts(texts.withColumn("digest", F.sha2("text", 256)), block)
    copies = facts.join(named, same(facts, named, "doc_id", "digest")).select(facts["*"], "rounds", "name")
    best = copies.groupBy("rounds", "name").agg(
        F.max(F.struct("n_chars", -F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = copies.join(best, ["rounds", "name"]).select("doc_id", (-F.col("best.col2")).alias("keep_id"), "group_size", "digest")
    alone = facts.join(suspects, same(facts, suspects, "doc_id", "digest"), "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text in a folder, and which of each stays."""
    return exact_copies(read_table(spark, folder, "documents"))
