"""Top-k search by inner product with an inverted-file index, which scores only part of the items.

Items are clustered with MLlib k-means.  For a query u and a cluster with
centre c and radius r (largest distance of a member from c), no member can
score more than ``u.c + |u| r``.  Each query visits clusters in decreasing
order of that bound and stops when the bound falls below its k-th best score,
so the lists stay complete however large the catalogue is.

Items and queries meet like those of the exact search: in tasks that hold a block of
the items, laid out cluster by cluster, and answer the queries as they stream in.  Only
centres and radii pass through Spark's driver.  With several blocks the per-block lists
are merged by a window limited to ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.topk import DEFAULT_MAX_BLOCK_BYTES, list_batches, prepare_items, query_groups, serve, vectors_of


def _search(
    query: np.ndarray, bounds: np.ndarray, y: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Places in ``y`` of the ``k`` best items and all that tie with the last, their scores, and how many were scored."""
    order = np.argsort(-bounds, kind="stable")
    upto = np.cumsum((ends - starts)[order])
    rows, scores = np.empty(0, np.int64), np.empty(0)
    worst, scored, at = -np.inf, 0, 0
    while at < len(order) and bounds[order[at]] >= worst:
        # A few clusters at a time: enough for one matrix product, few enough to stop early.
        stop = np.searchsorted(upto, (upto[at - 1] if at else 0) + k // 4 + 1) + 1
        clusters = order[at:stop]
        places = np.concatenate([np.arange(starts[c], ends[c]) for c in clusters[bounds[clusters] >= worst]])
        rows, scores = np.append(rows, places), np.append(scores, y[places] @ query)
        scored += len(places)
        if len(scores) >= k:
            worst = np.partition(scores, -k)[-k]
            rows, scores = rows[scores >= worst], scores[scores >= worst]
        at = stop
    return rows, scores, scored


def approximate_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    query_key: str = "user_id",
    item_key: str = "track_id",
    n_lists: int | None = None,
    seed: int = 42,
    max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Best ``k`` items per query by inner product, without scoring every pair.

    Returns ``(lists, scored)``: the lists ``(query_key, position, item_key,
    score)`` with exact scores, ordered by score then item key, and one row
    per query with the number of items it scored (``scored``).  A catalogue of
    at most ``k`` items is scored whole.
    """
    spark = queries.sparkSession
    vec = items.select(item_key, "features", array_to_vector(F.col("features")).alias("_v")).checkpoint(eager=True)
    n_items = vec.count()
    rank = len(vec.select("features").first()["features"]) if n_items else 1
    n_lists = max(1, min(n_lists or max(8, round(2 * math.sqrt(n_items))), n_items))
    km = KMeans(k=n_lists, seed=seed, maxIter=10, featuresCol="_v", predictionCol="cluster").fit(vec)
    centres = np.array([np.asarray(c, dtype=np.float64) for c in km.clusterCenters()])
    n_lists = len(centres)
    assigned = km.transform(vec).select(item_key, "features", F.col("cluster").cast("int").alias("cluster")).checkpoint(eager=True)
    centre_table = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    diff = F.zip_with("features", "centre", lambda a, b: (a.cast("double") - b) * (a.cast("double") - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    reach = assigned.join(F.broadcast(centre_table), "cluster").groupBy("cluster").agg(F.max(distance).alias("radius"))
    radii = np.zeros(n_lists)
    for r in reach.collect():
        radii[r["cluster"]] = r["radius"]
    # Rounding must not push a bound below a score that a member reaches.
    radii += 1e-9 * (1 + radii + np.linalg.norm(centres, axis=1))
    # The cluster travels as the first part of an item's vector.
    clustered = assigned.select(item_key, F.concat(F.array(F.col("cluster").cast("double")), F.col("features").cast("array<double>")).alias("features"))
    blocks = prepare_items(clustered, item_key, max_block_bytes)
    n_blocks = blocks.n_blocks
    schema = (
        T.StructType().add(query_key, queries.schema[query_key].dataType).add("position", "integer")
        .add(item_key, blocks.key_type).add("score", "double").add("_scored", "long")
    )

    def answer(ids: pa.Array, vectors: np.ndarray) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        by_id = pc.sort_indices(ids)
        ids, vectors = ids.take(by_id), vectors[by_id.to_numpy()]
        order = np.argsort(vectors[:, 0], kind="stable")
        clusters, y = vectors[order, 0], np.ascontiguousarray(vectors[order, 1:])
        starts, ends = (np.searchsorted(clusters, np.arange(n_lists), side=side) for side in ("left", "right"))

        def lists(asked: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            for query in vectors_of(asked.column("features")):
                rows, scores, scored = _search(query, centres @ query + np.linalg.norm(query) * radii, y, starts, ends, k)
                best = np.lexsort((order[rows], -scores))[:k]
                # The first row of a list carries the count, so that a sum counts it once.
                yield order[rows[best]], scores[best], np.append(scored, np.zeros(len(best), np.int64))[: len(best)]

        return lambda asked: list_batches(asked.column(query_key), lists(asked), ids, schema.names)

    q = queries.select(query_key, F.col("features").cast("array<double>").alias("features"))
    n_queries = q.count()
    groups = query_groups(n_queries, n_items, n_queries * min(k, n_items), spark.sparkContext.defaultParallelism)
    found = serve(q, blocks, groups, answer, schema)
    scored = found.groupBy(query_key).agg(F.sum("_scored").alias("scored"))
    if n_blocks > 1:
        w = Window.partitionBy(query_key).orderBy(F.desc("score"), F.asc(item_key))
        found = found.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return found.select(query_key, F.col("position").cast("int"), item_key, "score"), scored
