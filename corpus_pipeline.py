"""Prepare a corpus for training: from a folder of documents to a mixture.

Each stage takes the documents that the one before it kept.  The first one
numbers the rows, and all later ones decide by that number, since a doc_id may
be null or stand in several rows.  Between stages
the documents are written as Parquet below the session's shared folder, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import contamination, exact_copies, languages, mixture, near_copies
from encore.operators.numbering import number_rows
from encore.session import fresh_path
from encore.sources.plays import read_table

#: Column with the number of each row, from the first stage to the last.  The one name that documents must not have.
ROW = "_corpus_row"


def number_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with :data:`ROW`, in the order of doc_id (null last) and the same in each run over the same rows."""
    # Equal rows may swap numbers; their places only keep them from meeting in one task.
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64(*docs.columns), F.col("_place")]
    return number_rows(placed, order, ROW).drop("_place")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus itself names, with their numbers.

    Null texts and those without letters go.  If no document names a language, all stay.
    """
    docs = number_documents(docs)
    models = languages.train(docs)
    if not models.names:
        return docs
    return _selected(docs, lambda rows: languages.identify(rows, models).where("lang_accepted"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text; null counts as empty."""
    return _kept(docs, exact_copies.exact_copies(_by_row(docs)))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share at least four fifths of their five-word shingles."""
    return _kept(docs, near_copies.near_copies(_by_row(docs), percent=80))


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    items = read_table(spark, folder, "benchmark")
    return _selected(docs, lambda rows: contamination.mark_contained(rows, items, column="contained").where(F.size("contained") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mixture of sources takes, with the number of their words (``size``) and how many it takes.

    These two columns replace any of the same name.
    """
    taken = mixture.mix_sources(_by_row(docs)).where("taken > 0").select(F.col("doc_id").alias(ROW), "size", "taken")
    return docs.drop("size", "taken").join(taken, ROW).drop(ROW)


def _selected(docs: DataFrame, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``select`` keeps; columns that it adds meet none of theirs, whatever their names."""
    aside = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    return select(docs.toDF(*aside)).select(*(F.col(new).alias(old) for new, old in zip(aside, docs.columns)))


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row as its doc_id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return docs.join(decisions.where("kept").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(*docs.columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_exact_copy),
    ("near deduplication", keep_one_near_copy),
    ("benchmark decontamination", drop_test_items),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mixture."""
    docs, target = read_table(spark, folder, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
