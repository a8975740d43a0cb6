"""Stand-in factor model and pair scoring.

The stand-in model gives every id a fixed factor vector derived from a hash
of the id: ``f_j(id) = (md5_prefix('f' || j || ':' || id) mod 33 - 16) / 16``.
All components are multiples of 1/16, so every inner product is exact in
binary floating point and rankings built on it are exactly reproducible.
It lets scoring, top-k search and the metrics be checked end to end
without a trained model; a trained model's factor tables have the same shape
``(id, features array)`` and go through the same operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import md5_prefix
from encore.functions.vectors import dot

STAND_IN_RANK = 4


def stand_in_vector(id_col: Column, rank: int = STAND_IN_RANK) -> Column:
    """The fixed vector of an id: array<double> of length ``rank``."""
    comps = [
        (F.pmod(md5_prefix(F.concat(F.lit(f"f{j}:"), id_col)), F.lit(33)) - F.lit(16)).cast("double") / F.lit(16.0)
        for j in range(rank)
    ]
    return F.array(*comps)


def distinct_ids(plays: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of one id column (exact strings)."""
    return plays.where(F.col(column).isNotNull()).select(F.col(column).alias(alias or column)).distinct()


def stand_in_factors(ids: DataFrame, id_col: str, rank: int = STAND_IN_RANK) -> DataFrame:
    """``(id_col, features)`` for every row of a table of distinct ids."""
    return ids.select(id_col, stand_in_vector(F.col(id_col), rank).alias("features"))


def stand_in_model(train: DataFrame, rank: int = STAND_IN_RANK) -> tuple[DataFrame, DataFrame]:
    """User and track factor tables for the distinct non-null ids of ``train``."""
    users = stand_in_factors(distinct_ids(train, "user_id"), "user_id", rank)
    tracks = stand_in_factors(distinct_ids(train, "track_id"), "track_id", rank)
    return users, tracks


def score_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    *,
    user_col: str = "user_id",
    item_col: str = "track_id",
    prediction: str = "prediction",
) -> DataFrame:
    """Attach ``prediction = user factor . item factor`` to each pair row.

    Rows whose user or item has no factor (or is null) drop; all other columns
    and repeated rows pass through.  Both lookups are equi-joins on the id;
    adaptive execution broadcasts a factor table when it is small and splits
    skewed ids otherwise.
    """
    uf = user_factors.select(F.col(user_col), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col(item_col), F.col("features").alias("_if"))
    joined = pairs.join(uf, user_col, "inner").join(itf, item_col, "inner")
    cols = [c for c in pairs.columns]
    return joined.select(*cols, dot(F.col("_uf"), F.col("_if")).alias(prediction))
