"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links`` (a, b): the smallest id that it is linked to, directly or not.

    In each round every id passes its smallest neighbour on to its other
    neighbours, which turns chains into stars in few rounds.  No neighbourhood
    is gathered in one place: a round is an aggregation and a join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = larger.unionByName(least.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        # Then every id sends its smaller neighbours to the smallest of them.
        lowest = stars.groupBy("a").agg(F.min("b").alias("root"))
        links = (
            stars.join(lowest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(lowest.select("a", F.col("root").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        state = now
