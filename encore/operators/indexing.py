"""Id dictionaries: dense integer numbers for string ids.

A dictionary numbers the distinct non-null values of one column 0..n-1 by
how many rows hold them (descending), ties by the value in binary order --
the numbering MLlib's ``StringIndexer`` uses by default.  Unlike
``StringIndexer`` the dictionary stays a distributed table
``(label, idx, freq)``: nothing is gathered on the driver, so it scales to
hundreds of millions of ids.  Rows are encoded by equi-joins against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.lookup import as_lookup
from encore.operators.numbering import TooManyRows, number_rows

MAX_INDEX = 2**31 - 1  # ALS ids are 32-bit integers


class DictionaryTooLarge(ValueError):
    pass


def fit_id_index(plays: DataFrame, column: str) -> DataFrame:
    """Dictionary ``(label string, idx int, freq bigint)`` of one id column.

    freq counts rows (identical rows each time).  Numbering is a distributed
    sort on ``(freq desc, label asc)`` (see :mod:`encore.operators.numbering`).
    """
    counts = (
        plays.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    try:
        numbered = number_rows(counts, [F.desc("freq"), F.asc("label")], name="_idx", max_value=MAX_INDEX)
    except TooManyRows as exc:
        raise DictionaryTooLarge(f"{column}: distinct ids exceed the 32-bit id range of ALS ({exc})") from exc
    return numbered.select("label", F.col("_idx").cast("int").alias("idx"), "freq")


def extend_id_index(index: DataFrame, plays: DataFrame, column: str) -> DataFrame:
    """``index`` with the ids of ``plays`` that it lacks, numbered after those it has.

    Old numbers, and so the factors that go by them, stay valid.  New ids are
    ordered as in :func:`fit_id_index`, by their rows in ``plays``.
    """
    new = plays.join(index.select(F.col("label").alias(column)), column, "left_anti")
    counts = new.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("freq"))
    top = index.agg(F.max("idx")).first()[0]
    start = 0 if top is None else top + 1
    try:
        numbered = number_rows(counts, [F.desc("freq"), F.asc("label")], name="_idx", start=start, max_value=MAX_INDEX)
    except TooManyRows as exc:
        raise DictionaryTooLarge(f"{column}: old and new ids exceed the 32-bit id range of ALS ({exc})") from exc
    return index.select("label", "idx", "freq").unionByName(numbered.select("label", F.col("_idx").cast("int").alias("idx"), "freq"))


@dataclass
class IdIndex:
    """The user and track dictionaries fitted together."""

    users: DataFrame
    items: DataFrame


def number_dictionaries(counts: DataFrame, user_col: str = "user_id", item_col: str = "track_id") -> IdIndex:
    """Both dictionaries from ``(column, label, freq)`` counts with one distributed sort.

    Labels are numbered globally in ``(column, freq desc, label)`` order and
    each column's first number is then subtracted, so the two dictionaries
    share one sort and one materialisation.
    """
    numbered = number_rows(counts, [F.asc("column"), F.desc("freq"), F.asc("label")], name="_g")
    spans = {
        r["column"]: (r["start"], r["n"])
        for r in numbered.groupBy("column").agg(F.min("_g").alias("start"), F.count(F.lit(1)).alias("n")).collect()
    }
    for column, (_, n) in spans.items():
        if n - 1 > MAX_INDEX:
            raise DictionaryTooLarge(f"{column}: {n} distinct ids exceed the 32-bit id range of ALS")

    def one(column: str) -> DataFrame:
        start = spans.get(column, (0, 0))[0]
        return numbered.where(F.col("column") == column).select(
            "label", (F.col("_g") - F.lit(start)).cast("int").alias("idx"), "freq"
        )

    return IdIndex(one(user_col), one(item_col))


def fit_index(plays: DataFrame, user_col: str = "user_id", item_col: str = "track_id") -> IdIndex:
    """Both dictionaries, each fitted on all rows of ``plays`` (one scan, one sort)."""
    stacked = plays.select(
        F.explode(
            F.array(
                F.struct(F.lit(user_col).alias("column"), F.col(user_col).alias("label")),
                F.struct(F.lit(item_col).alias("column"), F.col(item_col).alias("label")),
            )
        ).alias("e")
    ).select("e.column", "e.label")
    counts = stacked.where(F.col("label").isNotNull()).groupBy("column", "label").agg(F.count(F.lit(1)).alias("freq"))
    return number_dictionaries(counts, user_col, item_col)


def apply_id_index(
    plays: DataFrame,
    index: IdIndex,
    *,
    user_col: str = "user_id",
    item_col: str = "track_id",
    user_out: str = "user",
    item_out: str = "item",
) -> DataFrame:
    """Append dictionary numbers; rows with a null or unknown id drop.

    Equi-joins on the raw ids; repeated rows pass through as often as they occur.
    """
    users = index.users.select(F.col("label").alias(user_col), F.col("idx").alias(user_out))
    items = index.items.select(F.col("label").alias(item_col), F.col("idx").alias(item_out))
    cols = plays.columns
    return plays.join(as_lookup(users), user_col, "inner").join(as_lookup(items), item_col, "inner").select(*cols, user_out, item_out)


def encode_ids(plays: DataFrame, user_col: str = "user_id", item_col: str = "track_id") -> tuple[DataFrame, IdIndex]:
    """Fit the user stage, then the item stage on the rows the user stage kept, and encode.

    Returns the encoded rows (both ids non-null) and the two dictionaries.
    """
    kept = plays.where(F.col(user_col).isNotNull())
    users = fit_id_index(kept, user_col)
    items = fit_id_index(kept.where(F.col(item_col).isNotNull()), item_col)
    index = IdIndex(users, items)
    return apply_id_index(plays, index, user_col=user_col, item_col=item_col), index


def dictionary_table(index: IdIndex, user_col: str = "user_id", item_col: str = "track_id") -> DataFrame:
    """Both dictionaries as one table ``(column, label, idx, freq)``."""
    return index.users.select(F.lit(user_col).alias("column"), "label", "idx", "freq").unionByName(
        index.items.select(F.lit(item_col).alias("column"), "label", "idx", "freq")
    )
