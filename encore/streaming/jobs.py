"""Streaming ingestion and running totals of play counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.plays import PLAY_SCHEMA
from encore.sources.tables import VersionedTable

PAIR = ["user_id", "track_id"]

#: Totals have a state entry for each pair of ids, too many for the heap, where Spark keeps state by default.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def play_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving play files under ``source`` (a folder or a glob) with the declared schema."""
    reader = spark.readStream.schema(PLAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("track_id").isNull(), "null_track")
        .when(F.col("count").isNull(), "null_count")
        .when(F.col("count") < 1, "bad_count")
    )


def start_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate arriving rows; valid ones go to ``out``'s clean table, invalid ones to its quarantine.

    Each micro-batch is written to one version folder (``clean`` and
    ``quarantine`` inside it) and committed under its batch id.
    """
    log = VersionedTable(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has_version(batch_id):
            return
        folder = log.new_folder(batch_id)
        checked = batch.withColumn("reason", _reason())
        base = log.folder_path(folder)
        checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{base}/quarantine")
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{base}/clean")
        log.record(batch_id, folder, note="batch")

    return _start(play_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def read_ingested(spark: SparkSession, out: str, part: str = "clean") -> DataFrame | None:
    """Union of one part ('clean' or 'quarantine') over every committed batch."""
    log = VersionedTable(spark, out)
    latest: dict[int, dict] = {}
    for c in log.commits():
        latest.setdefault(c["version"], c)
    if not latest:
        return None
    paths = [f"{log.folder_path(c['folder'])}/{part}" for _, c in sorted(latest.items())]
    return spark.read.parquet(*paths)


class StreamGroup:
    """Several streaming queries of one job, awaited and checked together."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def exception(self):
        for q in self.queries:
            if q.exception() is not None:
                return q.exception()
        return None

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


#: Roll-up key, the column counted distinctly per key, and that count's name.
ROLLUPS = {
    "pair": (PAIR, None, None),
    "user": (["user_id"], "track_id", "tracks"),
    "track": (["track_id"], "user_id", "listeners"),
}


def _changelog_sink(spark: SparkSession, path: str):
    """foreachBatch handler appending a micro-batch's rows as one committed change set.

    The rows get the batch id as ``_batch``; a replayed batch finds its own
    commit and writes nothing.
    """
    log = VersionedTable(spark, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has_version(batch_id):
            return
        folder = log.new_folder(batch_id)
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(log.folder_path(folder))
        log.record(batch_id, folder, note="changes")

    return handle


def _read_changes(spark: SparkSession, path: str) -> DataFrame | None:
    """The compacted base (if any) plus every change set committed after it."""
    log = VersionedTable(spark, path)
    base = VersionedTable(spark, f"{path}-base").latest()
    after = -1 if base is None else int(base["note"])
    folders = {}
    for c in log.commits():
        if c["version"] > after:
            folders.setdefault(c["version"], c["folder"])
    paths = [log.folder_path(f) for _, f in sorted(folders.items())]
    if base is not None:
        paths.insert(0, VersionedTable(spark, f"{path}-base").folder_path(base["folder"]))
    if not paths:
        return None
    return spark.read.parquet(*paths)


def compact_totals(spark: SparkSession, out: str, rollup: str = "pair") -> None:
    """Fold the change logs of a totals stream into a new base, so reads stop growing with batches.

    Safe while the stream runs: the base records the last batch it covers and
    readers take only later change sets on top of it.
    """
    keys, other, distinct_name = ROLLUPS[rollup]
    for part in ("totals", "distinct") if other is not None else ("totals",):
        path = f"{out}/{part}"
        last = VersionedTable(spark, path).latest()
        changes = _read_changes(spark, path)
        if last is None or changes is None:
            continue
        covered = changes.where(F.col("_batch") <= last["version"])
        if part == "totals":
            merged = covered.groupBy(*keys).agg(F.max_by(F.struct("count", "rows", "_batch"), "_batch").alias("t")).select(
                *keys, "t.count", "t.rows", "t._batch"
            )
        else:
            merged = covered.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("_batch").alias("_batch"))
        VersionedTable(spark, f"{path}-base").commit(merged, note=str(last["version"]))


def start_totals(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    rollup: str = "pair",
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamGroup:
    """Running totals per (user, track) pair, per user or per track.

    The running state lives in Spark's RocksDB state store, on disk (checkpointed
    with the query; one that was begun with another store goes on with that): a stateful aggregation keeps rows and plays per key and emits,
    each micro-batch, the current totals of the keys it touched.  For
    per-user and per-track totals a second query keeps the distinct
    (user, track) pairs seen (streaming de-duplication, exact) and emits each
    pair once, when it first appears; per batch it records how many new pairs
    each key gained.  Both outputs are change logs: a micro-batch writes only
    the keys it touched, never the whole table, and :func:`read_totals`
    merges them into the keyed table (latest totals win, distinct counts add up).
    """
    keys, other, _ = ROLLUPS[rollup]
    stream = play_stream(spark, source, max_files_per_trigger).where(
        F.col(keys[0]).isNotNull() & (F.col(keys[1]).isNotNull() if len(keys) > 1 else F.lit(True))
    )
    totals = stream.groupBy(*keys).agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("rows"))
    queries = [
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(_changelog_sink(spark, f"{out}/totals"))
    ]
    if other is not None:
        firsts = (
            play_stream(spark, source, max_files_per_trigger)
            .where(F.col(keys[0]).isNotNull() & F.col(other).isNotNull())
            .select(*PAIR)
            .dropDuplicates(PAIR)
        )
        sink = _changelog_sink(spark, f"{out}/distinct")

        def count_new(batch: DataFrame, batch_id: int) -> None:
            sink(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), batch_id)

        queries.append(
            firsts.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/distinct").foreachBatch(count_new)
        )
    before = spark.conf.get(STATE_STORE, None)
    started = []
    try:
        spark.conf.set(STATE_STORE, ROCKS_DB)
        for writer in queries:
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
            started.append(writer.start())
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    return StreamGroup(started)


def read_totals(spark: SparkSession, out: str, rollup: str = "pair") -> DataFrame | None:
    """The current keyed table of a totals stream, merged from its change logs.

    Pairs: ``(user_id, track_id, count, rows)``.  Users: ``(user_id, rows,
    plays, tracks)``.  Tracks: ``(track_id, rows, plays, listeners)``.
    """
    keys, other, distinct_name = ROLLUPS[rollup]
    changes = _read_changes(spark, f"{out}/totals")
    if changes is None:
        return None
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct("count", "rows"), "_batch").alias("t"))
    current = latest.select(*keys, F.col("t.count").alias("count"), F.col("t.rows").alias("rows"))
    if other is None:
        return current
    current = current.withColumnRenamed("count", "plays")
    distinct = _read_changes(spark, f"{out}/distinct")
    if distinct is None:
        return current.withColumn(distinct_name, F.lit(0).cast("long"))
    counts = distinct.groupBy(*keys).agg(F.sum("n").alias(distinct_name))
    return current.join(counts, keys, "left").select(
        *keys, "rows", "plays", F.coalesce(F.col(distinct_name), F.lit(0)).cast("long").alias(distinct_name)
    )
