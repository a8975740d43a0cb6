"""Fast search and serving jobs: approximate top-k, its quality report, and user fold-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ann import approximate_top_k as ann_top_k
from encore.operators.foldin import fold_in
from encore.operators.topk import top_k
from encore.plans.inputs import query_users, stand_in
from encore.sources.plays import read_split


def approximate_top_k(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """Each test user's 500 best tracks found by the inverted-file search, with exact scores."""
    s = stand_in(spark, root)
    lists, _ = ann_top_k(query_users(read_split(spark, root, "test"), s.users), s.tracks, k)
    return lists


def approximate_search_report(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """Recall of the approximate search against exact top-k, and the share of pairs it scored.

    A returned track counts as found when its score reaches the exact list's
    last score, so ties at the cut do not count as misses.
    """
    s = stand_in(spark, root)
    users = query_users(read_split(spark, root, "test"), s.users).checkpoint(eager=True)
    approx, scored = ann_top_k(users, s.tracks, k)
    exact = top_k(users, s.tracks, k)
    cut = exact.groupBy("user_id").agg(F.min("score").alias("cut"), F.count(F.lit(1)).alias("e")).checkpoint(eager=True)
    found = approx.join(cut, "user_id").groupBy("user_id", "e").agg(F.count_if(F.col("score") >= F.col("cut")).alias("hit"))
    per_user = cut.join(found.drop("e"), "user_id", "left").select(
        "user_id", (F.coalesce("hit", F.lit(0)) / F.col("e")).alias("recall")
    )
    n_items = s.tracks.count()
    totals = per_user.agg(F.avg("recall").alias("recall"), F.count(F.lit(1)).alias("users")).first()
    n_scored = scored.agg(F.sum("scored")).first()[0] or 0
    n_users = totals["users"] or 0
    rows = [
        ("recall", totals["recall"]),
        ("scored_share", (n_scored / (n_users * n_items)) if n_users and n_items else None),
        ("users", float(n_users)),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def fold_in_users(spark: SparkSession, root: str, reg_param: float = 0.1, alpha: float = 1.0) -> DataFrame:
    """Factors for the test users from their test plays against the fixed stand-in track factors."""
    s = stand_in(spark, root)
    return fold_in(read_split(spark, root, "test"), s.tracks, reg_param=reg_param, alpha=alpha)


def recommend_folded_in_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Serve users unseen at training time: fold their test plays into factors, then rank the catalogue.

    Each test user's factors come from :func:`fold_in_users` (fixed stand-in
    track factors, no retraining); its ``k`` best catalogue tracks follow by
    the exact top-k search.  Returns ``(user_id, position, track_id, score)``.
    """
    s = stand_in(spark, root)
    users = fold_in(read_split(spark, root, "test"), s.tracks).checkpoint(eager=True)
    return top_k(users, s.tracks, k)
