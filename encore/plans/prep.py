"""Preparing play tables: reading, validating, cleaning, sampling and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import aggregates as agg
from encore.operators import sampling
from encore.operators.indexing import encode_ids
from encore.session import fresh_path
from encore.sources.plays import PLAY_SCHEMA, SPLIT_TABLES, check_schema, read_split, table_path
from encore.sources.tables import VersionedTable
from encore.plans.inputs import known_pairs, splits


def scan_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The training plays read under the declared schema, every row exactly as stored.

    A file that lacks a declared column or stores another type is rejected
    with :class:`encore.sources.plays.SchemaMismatch`.
    """
    return read_split(spark, root, "train")


SCAN_INTERACTIONS_SQL = "SELECT user_id, count, track_id FROM cf_train"


def dedupe_interactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user_id, track_id) of the training plays with summed count and row count."""
    return agg.collapse_pairs(read_split(spark, root, "train")).select("user_id", "track_id", "count", "rows")


DEDUPE_INTERACTIONS_SQL = """
SELECT user_id, track_id, sum(count)::BIGINT AS count, count(*)::BIGINT AS rows
FROM cf_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL
GROUP BY user_id, track_id
"""


def merge_all_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All three splits merged into one row per (user_id, track_id), written as Parquet.

    ``count`` sums the pair's non-null counts over every split; ``splits``
    lists the split names holding the pair.
    """
    train, validation, test = splits(spark, root)
    merged = agg.merge_splits({"train": train, "validation": validation, "test": test})
    table = VersionedTable(spark, out or fresh_path(spark, "merged_plays"))
    table.commit(merged)
    return table.read()


MERGE_ALL_SPLITS_SQL = """
WITH bag AS (
  SELECT user_id, track_id, count, 'train' AS split FROM cf_train
  UNION ALL SELECT user_id, track_id, count, 'validation' FROM cf_validation
  UNION ALL SELECT user_id, track_id, count, 'test' FROM cf_test
)
SELECT user_id, track_id, sum(count)::BIGINT AS count, list(DISTINCT split ORDER BY split) AS splits
FROM bag WHERE user_id IS NOT NULL AND track_id IS NOT NULL
GROUP BY user_id, track_id
"""


def upsert_play_counts(spark: SparkSession, root: str, table_path_: str | None = None) -> DataFrame:
    """Apply the collapsed test plays as corrections to the keyed, collapsed training plays.

    The table lives at ``table_path_`` (created from the training plays when it does
    not exist yet).  Pairs of the batch take its count (source 'batch'), the others
    keep theirs (source 'target').  Batch pairs whose counts are all null are ignored.
    Table and batch are added up by pair in one pass, which makes the table's next
    version, so applying the same batch again changes nothing.
    """
    table = VersionedTable(spark, table_path_ or fresh_path(spark, "play_counts"))
    version = table.next_version()
    if table.exists():
        old = table.read().withColumn("_batch", F.col("source") == "batch")
    else:
        old = agg.with_ids(read_split(spark, root, "train")).withColumn("_batch", F.lit(False))
    new = agg.with_ids(read_split(spark, root, "test")).where(F.col("count").isNotNull())
    none = F.lit(None).cast("long")
    both = old.select(*agg.PAIR, "count", none.alias("_new"), "_batch").unionByName(
        new.select(*agg.PAIR, none.alias("count"), F.col("count").alias("_new"), F.lit(True).alias("_batch"))
    )
    now = both.groupBy(*agg.PAIR).agg(F.coalesce(F.sum("_new"), F.sum("count")).alias("count"), F.max("_batch").alias("_batch"))
    table.commit(now.select(*agg.PAIR, "count", F.when(F.col("_batch"), "batch").otherwise("target").alias("source")), version=version)
    return table.read()


UPSERT_PLAY_COUNTS_SQL = """
WITH target AS (
  SELECT user_id, track_id, sum(count)::BIGINT AS count FROM cf_train
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY 1, 2
), batch AS (
  SELECT user_id, track_id, sum(count)::BIGINT AS count FROM cf_test
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY 1, 2 HAVING count(count) > 0
)
SELECT user_id, track_id, count, 'batch' AS source FROM batch
UNION ALL
SELECT t.user_id, t.track_id, t.count, 'target' FROM target t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_id = t.user_id AND b.track_id = t.track_id)
"""


def drop_unknown_ids(spark: SparkSession, root: str) -> DataFrame:
    """Test plays whose user_id and track_id both occur in the training plays."""
    train, _, test = splits(spark, root)
    return known_pairs(test, train).select("user_id", "count", "track_id")


DROP_UNKNOWN_IDS_SQL = """
SELECT user_id, count, track_id FROM cf_test
WHERE user_id IN (SELECT user_id FROM cf_train WHERE user_id IS NOT NULL)
  AND track_id IN (SELECT track_id FROM cf_train WHERE track_id IS NOT NULL)
"""


def keep_eval_users(spark: SparkSession, root: str) -> DataFrame:
    """Training plays of users who appear in the validation or test split, each row once."""
    train, validation, test = splits(spark, root)
    return sampling.keep_users(train, sampling.evaluation_users(validation, test))


_EVAL_USERS = "(SELECT user_id FROM cf_validation WHERE user_id IS NOT NULL UNION SELECT user_id FROM cf_test WHERE user_id IS NOT NULL)"

KEEP_EVAL_USERS_SQL = f"SELECT user_id, count, track_id FROM cf_train WHERE user_id IN {_EVAL_USERS}"


def exclude_eval_users(spark: SparkSession, root: str) -> DataFrame:
    """Training plays of users in neither held-out split, null users included."""
    train, validation, test = splits(spark, root)
    return sampling.drop_users(train, sampling.evaluation_users(validation, test))


EXCLUDE_EVAL_USERS_SQL = f"""
SELECT user_id, count, track_id FROM cf_train
WHERE user_id IS NULL OR user_id NOT IN {_EVAL_USERS}
"""


def log_compress_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training plays plus ``weight = ln(1 + count)`` (null for null or negative counts)."""
    train = read_split(spark, root, "train")
    return train.withColumn("weight", F.when(F.col("count") >= 0, F.log1p(F.col("count").cast("double"))))


LOG_COMPRESS_COUNTS_SQL = """
SELECT user_id, count, track_id, CASE WHEN count >= 0 THEN ln(1 + count) END AS weight FROM cf_train
"""


def drop_low_counts(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Training plays whose own count is non-null and at least ``min_count``."""
    return read_split(spark, root, "train").where(F.col("count") >= min_count)


DROP_LOW_COUNTS_SQL = "SELECT user_id, count, track_id FROM cf_train WHERE count >= 2"


def sample_rows(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Seeded Bernoulli sample of the training plays at ``fraction``."""
    return sampling.sample_rows(read_split(spark, root, "train"), fraction, seed)


def split_histories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-split all plays by user and row hashes and write the result partitioned by split."""
    train, validation, test = splits(spark, root)
    bag = train.unionByName(validation).unionByName(test)
    table = VersionedTable(spark, out or fresh_path(spark, "split_histories"))
    table.commit(sampling.split_histories(bag), partition_by=["split"])
    return table.read().select("user_id", "count", "track_id", "split")


_UB = "('0x' || substr(md5('user:' || user_id), 1, 8))::BIGINT % 100"
_RB = "('0x' || substr(md5('row:' || user_id || ':' || track_id), 1, 8))::BIGINT % 100"

SPLIT_HISTORIES_SQL = f"""
WITH bag AS (
  SELECT * FROM cf_train UNION ALL SELECT * FROM cf_validation UNION ALL SELECT * FROM cf_test
)
SELECT user_id, count, track_id,
  CASE WHEN user_id IS NULL OR track_id IS NULL THEN 'train'
       WHEN {_UB} < 10 AND {_RB} < 50 THEN 'validation'
       WHEN {_UB} < 30 AND {_RB} < 50 THEN 'test'
       ELSE 'train' END AS split
FROM bag
"""


def hold_out_items(
    spark: SparkSession, root: str, out: str | None = None, share: float = 0.1, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Flag a seeded random tenth of training tracks as cold; write warm and cold rows apart."""
    flagged = sampling.mark_cold_items(read_split(spark, root, "train"), share, seed)
    base = out or fresh_path(spark, "hold_out_items")
    VersionedTable(spark, f"{base}/warm").commit(flagged.where(~F.col("cold")).drop("cold"))
    VersionedTable(spark, f"{base}/cold").commit(flagged.where(F.col("cold")).drop("cold"))
    return flagged


def downsample_training(
    spark: SparkSession, root: str, out: str | None = None, fraction: float = 0.05, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Every training row of evaluation users plus a seeded 5% of the others, written as Parquet."""
    train, validation, test = splits(spark, root)
    table = VersionedTable(spark, out or fresh_path(spark, "downsampled_train"))
    table.commit(sampling.downsample(train, validation, test, fraction, seed))
    return table.read()


def prepare_sample(
    spark: SparkSession, root: str, out: str | None = None, fraction: float = 0.01, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """A 1% row sample of the training plays with ids numbered on the sample, for prototyping.

    Writes the encoded sample and, beside it, the user and track dictionaries
    ``(label, idx, freq)``.
    """
    kept = sampling.sample_rows(read_split(spark, root, "train"), fraction, seed).checkpoint(eager=True)
    encoded, index = encode_ids(kept)
    base = out or fresh_path(spark, "prepared_sample")
    VersionedTable(spark, f"{base}/user_index").commit(index.users)
    VersionedTable(spark, f"{base}/item_index").commit(index.items)
    table = VersionedTable(spark, f"{base}/sample")
    table.commit(encoded)
    return table.read()


REJECT_REASONS = ("null_user", "null_track", "null_count", "bad_count")


def _reason() -> F.Column:
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("track_id").isNull(), "null_track")
        .when(F.col("count").isNull(), "null_count")
        .when(F.col("count") < 1, "bad_count")
    )


def validate_plays(plays: DataFrame) -> DataFrame:
    """Plays plus ``reason``: the first failing check, or null for a valid row."""
    return plays.withColumn("reason", _reason())


def ingest_interactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the three splits, quarantine invalid rows and write clean tables by split.

    Each split file must have exactly the declared columns and types.  Valid
    rows (ids and count present, count at least 1) are written partitioned
    by split; each invalid row goes to the quarantine with its split and first
    failing reason.  A rerun commits a new version that replaces the old one.
    Returns the clean rows.
    """
    frames = []
    for split, table in SPLIT_TABLES.items():
        path = table_path(root, table)
        check_schema(spark.read.parquet(path).schema, PLAY_SCHEMA, exact=True, where=path)
        frames.append(spark.read.schema(PLAY_SCHEMA).parquet(path).withColumn("split", F.lit(split)))
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    checked = validate_plays(rows)
    base = out or fresh_path(spark, "ingested")
    clean = VersionedTable(spark, f"{base}/clean")
    quarantine = VersionedTable(spark, f"{base}/quarantine")
    quarantine.commit(checked.where(F.col("reason").isNotNull()).select("split", "user_id", "count", "track_id", "reason"))
    clean.commit(checked.where(F.col("reason").isNull()).select("split", "user_id", "count", "track_id"), partition_by=["split"])
    return clean.read().select("split", "user_id", "count", "track_id")


INGEST_INTERACTIONS_SQL = """
WITH bag AS (
  SELECT 'train' AS split, * FROM cf_train UNION ALL
  SELECT 'validation', * FROM cf_validation UNION ALL
  SELECT 'test', * FROM cf_test
)
SELECT split, user_id, count, track_id FROM bag
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL AND count >= 1
"""
