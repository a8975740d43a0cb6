"""Inputs shared by the jobs: splits, the stand-in model and relevant sets."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.factors import distinct_ids, stand_in_model
from encore.session import work_path
from encore.sources.plays import SPLIT_TABLES, read_split, table_path
from encore.sources.tables import VersionedTable


def splits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train, validation and test plays of ``root``."""
    return read_split(spark, root, "train"), read_split(spark, root, "validation"), read_split(spark, root, "test")


@dataclass
class FactorModel:
    """Training plays with factor tables of their ids, stand-in or learned."""

    train: DataFrame
    users: DataFrame  # (user_id, features)
    tracks: DataFrame  # (track_id, features): the catalogue


def stand_in(spark: SparkSession, root: str) -> FactorModel:
    """Training plays and their stand-in factor tables.

    The factor tables are materialised once: every job reads them several
    times, and a filter on a factor must not be pushed below the distinct
    into the scan, where it would hash every play row instead of every id.
    """
    train = read_split(spark, root, "train")
    users, tracks = stand_in_model(train)
    return FactorModel(train, users.checkpoint(eager=True), tracks.checkpoint(eager=True))


def known_pairs(held_out: DataFrame, train: DataFrame | FactorModel) -> DataFrame:
    """Rows of ``held_out`` whose user_id and track_id both occur in the training plays.

    Given a :class:`FactorModel`, its materialised id tables are used instead of
    scanning the training plays again.
    """
    if isinstance(train, FactorModel):
        users, tracks = train.users.select("user_id"), train.tracks.select("track_id")
    else:
        users, tracks = distinct_ids(train, "user_id"), distinct_ids(train, "track_id")
    return held_out.join(users, "user_id", "left_semi").join(tracks, "track_id", "left_semi")


def relevant_pairs(held_out: DataFrame, train: DataFrame | FactorModel) -> DataFrame:
    """Distinct ``(user_id, track_id)`` of held-out rows whose ids both occur in the training plays."""
    return known_pairs(held_out, train).select("user_id", "track_id").distinct()


def query_users(users: DataFrame, user_factors: DataFrame, key: str = "user_id") -> DataFrame:
    """Factor rows of the distinct non-null users listed in ``users``."""
    wanted = users.where(F.col(key).isNotNull()).select(key).distinct()
    return user_factors.join(wanted, key, "left_semi")


def kept_path(spark: SparkSession, root: str, name: str, splits: tuple[str, ...] = ("train",), **params: object) -> str:
    """Where a result derived from the splits of ``root`` is kept for later jobs.

    The path follows from the folder, the files of the splits (place, size and
    time of change) and the parameters, so changed data never meets an old
    result and a rerun over the same data finds its own.
    """
    key = [root.rstrip("/"), *(f"{k}={v}" for k, v in sorted(params.items()))]
    for split in splits:
        files = split_files(spark, root, split)
        mark = F.xxhash64(*files.columns).cast("decimal(38,0)")
        key.append(f"{split}: {files.agg(F.count(F.lit(1)), F.sum(mark)).first()}")
    return _kept(spark, key, name)


def split_files(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Place, size and time of change of each file of a split, without opening any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[!._]*")
    return files.load(table_path(root, SPLIT_TABLES[split])).select(
        F.col("path").alias("file_path"), F.col("length").alias("file_size"), F.col("modificationTime").alias("file_modification_time")
    )


def _kept(spark: SparkSession, key: list[str], name: str) -> str:
    return work_path(spark, "kept", hashlib.sha1("\n".join(key).encode()).hexdigest()[:16], name)


def stream_state_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a stream over the training plays of ``root`` keeps its progress and output.

    Later runs continue there and read only the files that have arrived since.
    When a file that was there before has changed or gone, the stream gets a
    new path and starts afresh.
    """
    files = split_files(spark, root, "train")
    seen = VersionedTable(spark, _kept(spark, [root.rstrip("/")], name))
    last = seen.latest()
    same = last is not None and seen.read(last).subtract(files).isEmpty()
    state = last["note"] if same else uuid.uuid4().hex[:12]
    seen.commit(files, note=state)
    return f"{seen.path}/{state}"


def default_bundle(spark: SparkSession, root: str, **params: object) -> str:
    """The model bundle kept for the training plays of a folder, shared by the jobs that train and reuse it."""
    return kept_path(spark, root, "bundle", **params)
