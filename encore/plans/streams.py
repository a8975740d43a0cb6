"""Streaming jobs over the training play files, run until every present file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.inputs import stream_state_path
from encore.sources.plays import table_path
from encore.streaming.jobs import read_ingested, read_totals, start_ingest, start_totals


def stream_source(path: str) -> str:
    """A file-stream source for one table path, whether it is a folder of files or a single file.

    The file source accepts folders and globs; writing the last character as
    a one-letter character class turns the exact path into a glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_interactions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Ingest the training play files as a stream; returns the clean table once all have arrived.

    A later run on the same folder reads only the files that are new since.
    """
    base = base or stream_state_path(spark, root, "stream_ingest")
    _run(start_ingest(spark, stream_source(table_path(root, "cf_train")), f"{base}/out", f"{base}/checkpoint"))
    return read_ingested(spark, f"{base}/out", "clean").select("user_id", "count", "track_id")


def _totals(spark: SparkSession, root: str, base: str | None, rollup: str, name: str) -> DataFrame:
    base = base or stream_state_path(spark, root, name)
    source = stream_source(table_path(root, "cf_train"))
    _run(start_totals(spark, source, f"{base}/out", f"{base}/checkpoint", rollup))
    return read_totals(spark, f"{base}/out", rollup)


def stream_play_count_totals(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running (user, track) play and row totals over the streamed training plays."""
    return _totals(spark, root, base, "pair", "stream_play_count_totals").select("user_id", "track_id", "count", "rows")


def stream_user_activity(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running per-user rows, plays and exact distinct tracks over the streamed training plays."""
    df = _totals(spark, root, base, "user", "stream_user_activity")
    return df.select("user_id", F.col("rows").cast("long"), F.col("plays").cast("long"), F.col("tracks").cast("long"))


def stream_track_listeners(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running per-track exact distinct listeners, rows and plays over the streamed training plays."""
    df = _totals(spark, root, base, "track", "stream_track_listeners")
    return df.select("track_id", F.col("listeners").cast("long"), F.col("rows").cast("long"), F.col("plays").cast("long"))


STREAM_INGEST_INTERACTIONS_SQL = """
SELECT user_id, count, track_id FROM cf_train
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL AND count >= 1
"""

STREAM_PLAY_COUNT_TOTALS_SQL = """
SELECT user_id, track_id, sum(count)::BIGINT AS count, count(*)::BIGINT AS rows
FROM cf_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY user_id, track_id
"""

STREAM_USER_ACTIVITY_SQL = """
SELECT user_id, count(*)::BIGINT AS rows, sum(count)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS tracks
FROM cf_train WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_TRACK_LISTENERS_SQL = """
SELECT track_id, count(DISTINCT user_id)::BIGINT AS listeners, count(*)::BIGINT AS rows, sum(count)::BIGINT AS plays
FROM cf_train WHERE track_id IS NOT NULL GROUP BY track_id
"""
