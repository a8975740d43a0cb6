"""Implicit-feedback matrix factorisation (MLlib ALS) and model bundles.

Training input is one row per (user, item) pair with the summed play count of
that pair, so repeated rows of one pair count as a single observation with a
larger count (confidence ``1 + alpha * |r|``).  Summing first also shrinks
skewed accounts that log one row per play before ALS shuffles anything.

A bundle keeps the model together with the two dictionaries that give its
integer ids meaning.  It is a versioned folder: the model and dictionaries
are written to a fresh version folder and the manifest -- rank, lambda,
alpha, seed and the sizes of every part -- is appended last, so a bundle is
either complete or invisible.  Loading checks that the parts belong together.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.aggregates import total_pairs
from encore.operators.indexing import IdIndex, apply_id_index, fit_index
from encore.sources.tables import VersionedTable, VersionTaken

DEFAULT_SEED = 42


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    reg_param: float = 0.1
    alpha: float = 1.0
    max_iter: int = 10
    seed: int = DEFAULT_SEED


def training_ratings(encoded: DataFrame, *, rating: str = "count") -> DataFrame:
    """``(user, item, rating)``: summed non-null counts per encoded pair."""
    return (
        encoded.where(F.col(rating).isNotNull())
        .groupBy("user", "item")
        .agg(F.sum(rating).cast("double").alias("rating"))
    )


RATINGS_PER_BLOCK = 200_000
#: More blocks than these are only made where a block would outgrow a task.
USER_BLOCKS, ITEM_BLOCKS, MOST_RATINGS_PER_BLOCK = 12, 4, 20_000_000


def auto_blocks(n_ratings: int) -> tuple[int, int]:
    """ALS blocks of users and of items.

    In each iteration a user's factors are sent to every item block in which the user
    has a rating, and the other way round.  So what is sent grows with the number of
    blocks, up to one copy for each rating; as there are far more users than items, items
    get the fewest blocks.  The numbers don't depend on the cores, and so neither do the factors.
    """
    wanted, needed = (max(1, math.ceil(n_ratings / size)) for size in (RATINGS_PER_BLOCK, MOST_RATINGS_PER_BLOCK))
    return max(needed, min(wanted, USER_BLOCKS)), max(needed, min(wanted, ITEM_BLOCKS))


def fit_als(ratings: DataFrame, params: AlsParams, *, blocks: tuple[int, int] | None = None) -> ALSModel:
    """Fit implicit ALS on ``(user, item, rating)`` rows."""
    spark = ratings.sparkSession
    user_blocks, item_blocks = blocks or auto_blocks(ratings.count())
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=True,
        rank=int(params.rank),
        regParam=float(params.reg_param),
        alpha=float(params.alpha),
        maxIter=int(params.max_iter),
        seed=int(params.seed),
        numUserBlocks=user_blocks,
        numItemBlocks=item_blocks,
        coldStartStrategy="drop",
        # With each checkpoint, Spark drops the user factors sent in that iteration.
        checkpointInterval=1,
    )
    return als.fit(ratings)


@dataclass
class TrainedModel:
    model: ALSModel
    index: IdIndex
    params: AlsParams

    def user_factors(self, key: str = "user_id") -> DataFrame:
        """``(key, idx, features)`` with the original user ids."""
        f = self.model.userFactors.select(F.col("id").alias("idx"), "features")
        return f.join(self.index.users.select(F.col("label").alias(key), "idx"), "idx").select(key, "idx", "features")

    def item_factors(self, key: str = "track_id") -> DataFrame:
        """``(key, idx, features)`` with the original track ids."""
        f = self.model.itemFactors.select(F.col("id").alias("idx"), "features")
        return f.join(self.index.items.select(F.col("label").alias(key), "idx"), "idx").select(key, "idx", "features")

    def factor_table(self) -> DataFrame:
        """``(side, id, idx, features)`` for every id that has a factor."""
        users = self.user_factors("id").select(F.lit("user").alias("side"), "id", "idx", "features")
        items = self.item_factors("id").select(F.lit("track").alias("side"), "id", "idx", "features")
        return users.unionByName(items)


def numbered_ratings(plays: DataFrame, index: IdIndex, rating: str = "count") -> DataFrame:
    """``(user, item, rating)``: summed non-null ratings per pair of known ids.

    The plays are numbered first and then summed, since pairs of numbers are far smaller
    to move and to hold than pairs of strings.
    """
    known = plays.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col(rating).isNotNull())
    numbered = apply_id_index(known.select("user_id", "track_id", rating), index).select("user", "item", rating)
    return total_pairs(numbered, "user", "item", F.sum(rating).cast("double").alias("rating"))


def train(
    plays: DataFrame, params: AlsParams = AlsParams(), *, index: IdIndex | None = None, rating: str = "count"
) -> TrainedModel:
    """Fit dictionaries on all of ``plays`` (unless given) and train on rows with a rating.

    Only the numbered ratings are checkpointed: that fixes their partitioning (and so
    the factors) and cuts the lineage ALS iterates over.
    """
    index = index or fit_index(plays)
    ratings = numbered_ratings(plays, index, rating).checkpoint(eager=True)
    return TrainedModel(fit_als(ratings, params), index, params)


def model_from_factors(users: DataFrame, items: DataFrame, rank: int) -> ALSModel:
    """An ALS model with the given factor tables ``(id int, features array<float>)``."""
    jvm = users.sparkSession.sparkContext._jvm
    name = f"ALS_{uuid.uuid4().hex[:12]}"
    model = ALSModel(jvm.org.apache.spark.ml.recommendation.ALSModel(name, rank, users._jdf, items._jdf))
    return model.setUserCol("user").setItemCol("item").setColdStartStrategy("drop")


class BundleExists(FileExistsError):
    pass


class BundleMismatch(ValueError):
    pass


def save_bundle(spark: SparkSession, path: str, trained: TrainedModel, *, overwrite: bool = False) -> str:
    """Save model and dictionaries as one versioned bundle; the manifest goes last.

    Refuses to replace an existing bundle unless ``overwrite`` is set; even then
    the old version stays on disk and only stops being current.
    """
    table = VersionedTable(spark, path)
    if table.exists() and not overwrite:
        raise BundleExists(f"a model bundle already exists at {path}")
    version = table.next_version()
    folder = table.new_folder(version)
    base = table.folder_path(folder)
    trained.index.users.write.mode("errorifexists").parquet(f"{base}/users")
    trained.index.items.write.mode("errorifexists").parquet(f"{base}/items")
    trained.model.save(f"{base}/model")
    manifest = {
        "rank": trained.model.rank,
        "reg_param": trained.params.reg_param,
        "alpha": trained.params.alpha,
        "max_iter": trained.params.max_iter,
        "seed": trained.params.seed,
        "n_users": spark.read.parquet(f"{base}/users").count(),
        "n_items": spark.read.parquet(f"{base}/items").count(),
        "n_user_factors": trained.model.userFactors.count(),
        "n_item_factors": trained.model.itemFactors.count(),
    }
    note = json.dumps(manifest, sort_keys=True)
    if overwrite:
        table.record_next(folder, note)
        return base
    try:
        table.record(version, folder, note)
    except VersionTaken as error:
        raise BundleExists(f"another job has saved a model bundle at {path}") from error
    return base


def bundle_exists(spark: SparkSession, path: str) -> bool:
    return VersionedTable(spark, path).exists()


def load_bundle(spark: SparkSession, path: str) -> TrainedModel:
    """Reload the current bundle, checking manifest, dictionaries and factors agree."""
    table = VersionedTable(spark, path)
    commit = table.latest()
    if commit is None:
        raise FileNotFoundError(f"no model bundle at {path}")
    manifest = json.loads(commit["note"])
    base = table.folder_path(commit["folder"])
    users = spark.read.parquet(f"{base}/users")
    items = spark.read.parquet(f"{base}/items")
    model = ALSModel.load(f"{base}/model")
    problems = []
    if model.rank != manifest["rank"]:
        problems.append(f"model rank {model.rank} != manifest rank {manifest['rank']}")
    for name, df, key in (("user dictionary", users, "n_users"), ("item dictionary", items, "n_items")):
        n = df.count()
        if n != manifest[key]:
            problems.append(f"{name} has {n} labels, manifest says {manifest[key]}")
    for name, factors, n_key, f_key in (
        ("user", model.userFactors, "n_users", "n_user_factors"),
        ("item", model.itemFactors, "n_items", "n_item_factors"),
    ):
        stats = factors.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
        if stats["n"] != manifest[f_key]:
            problems.append(f"{name} factors: {stats['n']} rows, manifest says {manifest[f_key]}")
        if stats["top"] is not None and stats["top"] >= manifest[n_key]:
            problems.append(f"{name} factor id {stats['top']} is outside the dictionary")
    if problems:
        raise BundleMismatch(f"bundle {path}: " + "; ".join(problems))
    params = AlsParams(
        rank=manifest["rank"],
        reg_param=manifest["reg_param"],
        alpha=manifest["alpha"],
        max_iter=manifest["max_iter"],
        seed=manifest["seed"],
    )
    return TrainedModel(model, IdIndex(users, items), params)
