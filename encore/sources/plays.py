"""Reading and writing play-count tables under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.session import shared_dir

#: The play-count triple every split shares.
PLAY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("track_id", T.StringType(), True),
    ]
)

#: Split names and the table each one is stored in.
SPLIT_TABLES = {"train": "cf_train", "validation": "cf_validation", "test": "cf_test"}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, *, exact: bool = False, where: str = "") -> None:
    """Raise :class:`SchemaMismatch` when ``actual`` lacks a declared column or types differ.

    With ``exact=True`` extra columns are rejected too.
    """
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name!r}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if exact:
        extra = sorted(set(found) - {f.name for f in declared.fields})
        problems.extend(f"unexpected column {name!r}" for name in extra)
    if problems:
        raise SchemaMismatch(f"{where or 'table'}: " + "; ".join(problems))


def read_plays(spark: SparkSession, path: str, *, exact: bool = False) -> DataFrame:
    """Read a play-count table, checking its stored schema against :data:`PLAY_SCHEMA`.

    The check reads only Parquet footers.  The data is then read with the
    declared schema, so rows pass through exactly as stored.  Jobs on the rows
    may cut lineage, so the session's shared folder is settled first.
    """
    shared_dir(spark)
    check_schema(spark.read.parquet(path).schema, PLAY_SCHEMA, exact=exact, where=path)
    return spark.read.schema(PLAY_SCHEMA).parquet(path)


def read_split(spark: SparkSession, root: str, split: str) -> DataFrame:
    """One of the three play-count splits in ``root`` ('train', 'validation', 'test')."""
    return read_plays(spark, table_path(root, SPLIT_TABLES[split]))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any other table of ``root``, with its stored schema."""
    shared_dir(spark)
    return spark.read.parquet(table_path(root, name))
