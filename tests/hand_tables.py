"""Small hand-made play tables with ties, nulls, unknown ids and a user in both held-out splits.

All ids are made up for the tests.
"""

from encore.sources.plays import PLAY_SCHEMA

TRAIN = [
    ("ua", 5, "t1"), ("ua", 1, "t2"), ("ua", 2, "t10"), ("ub", 3, "t2"), ("ub", 2, "t3"), ("uc", 1, "t1"),
    ("uc", 4, "t2"), ("ud", 7, "t3"), ("ud", 1, "t10"), (None, 1, "t1"), ("ue", 2, None),
]
VALIDATION = [("ua", 4, "t3"), ("ub", 2, "t1"), ("ub", 6, "t10"), ("ub", 1, "t9"), ("uz", 3, "t1")]
TEST = [("ub", 5, "t8"), ("uc", 2, "t3"), ("uc", 2, "t10")]


def frames(spark):
    return tuple(spark.createDataFrame(rows, PLAY_SCHEMA) for rows in (TRAIN, VALIDATION, TEST))


def write_root(spark, folder):
    """Write the three splits as a folder of play tables."""
    for name, df in zip(("cf_train", "cf_validation", "cf_test"), frames(spark)):
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
