"""Exact top-k search of items for many queries by inner product or cosine.

* Items are packed into pages of bounded size, rows with the ids and vectors of a few
  thousand items.  Pages are dealt over blocks that a task can hold.
* Queries are dealt into groups.  Every group meets every block in a task of its own,
  which first reads the block's pages and then answers the queries as they stream in,
  so that neither a group nor its lists are ever held whole.  Both sides come to it
  through a shuffle: neither passes through Spark's driver.
* A task lays its items out in cells of near vectors.  No item of a cell can score more
  than the best corner of the box around the cell, so a query only scores cells whose
  bound reaches its k-th best score so far.  The lists stay exact.
* With several blocks the lists are merged by a window limited to ``k`` rows per query.

Ties are broken by item id ascending: items are numbered in id order and the
selection keeps, among items tied with the k-th score, the ones that come first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest item block held by a task (ids and float64 factors).
DEFAULT_MAX_BLOCK_BYTES = 256 * 1024 * 1024
#: Items in a page, and in a cell of near ones.
PAGE_ITEMS = 1 << 14
CELL_ITEMS = 128
#: Pairs of a query and an item that a task meets, and list rows that it returns, about.
PAIRS_PER_TASK = 1 << 36
ROWS_PER_TASK = 1 << 24
#: List rows that a task returns at once.
ROWS_PER_BATCH = 1 << 16


def select_top(keys: np.ndarray, k: np.ndarray) -> list[np.ndarray]:
    """For each row of ``keys`` the column indices of its ``k[row]`` largest values.

    Larger keys first; equal keys by smaller column index.  ``-inf`` marks
    columns that must never be returned.
    """
    m, n = keys.shape
    out: list[np.ndarray] = []
    if m == 0:
        return out
    kmax = int(min(n, max(int(k.max()), 0)))
    if kmax == 0:
        return [np.empty(0, dtype=np.int64) for _ in range(m)]
    if kmax >= n:
        cols = np.argsort(-keys, axis=1, kind="stable")
    else:
        part = np.argpartition(-keys, kmax - 1, axis=1)[:, :kmax]
        thr = np.take_along_axis(keys, part, axis=1).min(axis=1)[:, None]
        greater = keys > thr
        equal = keys == thr
        need = kmax - greater.sum(axis=1, keepdims=True)
        mask = greater | (equal & (np.cumsum(equal, axis=1) <= need))
        _, picked = np.nonzero(mask)
        cols = picked.reshape(m, kmax)
        vals = np.take_along_axis(keys, cols, axis=1)
        cols = np.take_along_axis(cols, np.argsort(-vals, axis=1, kind="stable"), axis=1)
    vals = np.take_along_axis(keys, cols, axis=1)
    for i in range(m):
        row_k = int(min(k[i], kmax))
        row = cols[i, :row_k]
        row_vals = vals[i, :row_k]
        out.append(row[row_vals != -np.inf])
    return out


def near_order(vectors: np.ndarray, cell: int) -> np.ndarray:
    """An order of the rows in which each run of ``cell`` rows lies close together."""
    order, parts = np.arange(len(vectors)), [(0, len(vectors))]
    while parts:
        start, end = parts.pop()
        if end - start <= cell:
            continue
        rows = order[start:end]
        values = vectors[rows]
        middle = max(1, round((end - start) / cell / 2)) * cell
        widest = values[:, np.argmax(values.max(axis=0) - values.min(axis=0))]
        order[start:end] = rows[np.argpartition(widest, middle - 1)]
        parts += [(start, start + middle), (start + middle, end)]
    return order


class Catalogue:
    """The items of a block, laid out so that a query scores only those near its best ones."""

    def __init__(self, ids: pa.Array, vectors: np.ndarray, metric: str):
        by_id = pc.sort_indices(ids)
        self.ids, vectors = ids.take(by_id), vectors[by_id.to_numpy()]
        self.cosine, norms = metric == "cosine", (vectors * vectors).sum(axis=1)
        rows = np.flatnonzero(norms > 0) if self.cosine else np.arange(len(vectors))
        compared = vectors[rows] / np.sqrt(norms[rows])[:, None] if self.cosine else vectors
        order = near_order(compared, CELL_ITEMS)
        rows, compared = rows[order], compared[order]
        starts = np.arange(0, len(rows), CELL_ITEMS)
        self.high, self.low = (edge.reduceat(compared, starts).T if len(rows) else np.zeros((vectors.shape[1], 0)) for edge in (np.maximum, np.minimum))
        self.longest = np.sqrt((compared * compared).sum(axis=1).max(initial=0.0))
        # Cells of equal size: the last one is filled up with rows that no list takes.
        padded = np.append(rows, np.full(-len(rows) % CELL_ITEMS, -1))
        self.rows = padded.reshape(-1, CELL_ITEMS)
        self.vectors = np.ascontiguousarray(vectors[self.rows].transpose(0, 2, 1)) if len(rows) else np.zeros((0, vectors.shape[1], CELL_ITEMS))
        self.norms = norms

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, what no item of the cell exceeds; a little more, for rounding."""
        most = np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        return most + 1e-9 * self.longest * np.sqrt((queries * queries).sum(axis=1))[:, None]

    def score(self, query: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the cells' items and their inner products, summed in the same order for each item."""
        vectors = self.vectors[cells]
        scores = np.zeros((len(cells), CELL_ITEMS))
        for part in range(len(query)):
            scores += vectors[:, part] * query[part]
        rows, scores = self.rows[cells].ravel(), scores.ravel()
        return (rows[rows >= 0], scores[rows >= 0]) if cells.max() == len(self.rows) - 1 else (rows, scores)

    def best(self, query: np.ndarray, bounds: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """The rows of the ``k`` best items in order, their scores and sort keys, and how many items were scored."""
        rows, scores, keys = np.empty(0, np.int64), np.empty(0), np.empty(0)
        worst, scored, size = -np.inf, 0, 2 * math.ceil(k / CELL_ITEMS) + 2
        left = np.arange(len(bounds))
        while k > 0 and len(left):
            # The most promising cells first, then twice as many each time, as long as any may matter.
            cells = left if len(left) <= size else left[np.argpartition(-bounds[left], size - 1)]
            cells, left = cells[:size], cells[size:]
            found, dots = self.score(query, cells)
            scored += len(found)
            key = dots * np.abs(dots) / self.norms[found] if self.cosine else dots
            if without >= 0:
                found, dots, key = (x[found != without] for x in (found, dots, key))
            good = key >= worst
            rows, scores, keys = np.append(rows, found[good]), np.append(scores, dots[good]), np.append(keys, key[good])
            if len(keys) >= k:
                worst = np.partition(keys, len(keys) - k)[len(keys) - k]
                good = keys >= worst
                rows, scores, keys = rows[good], scores[good], keys[good]
                left = left[bounds[left] >= (np.sign(worst) * np.sqrt(np.abs(worst)) if self.cosine else worst)]
            size = min(2 * size, 2048)
        by_id = np.argsort(rows)
        picked = by_id[select_top(keys[None, by_id], np.array([k]))[0]] if len(rows) else by_id
        return rows[picked], scores[picked], keys[picked], scored


def vectors_of(lists: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


@dataclass
class ItemBlocks:
    """An item factor table packed into blocks, reusable across top-k calls."""

    item_key: str
    key_type: T.DataType
    #: ``(_block, ids, vectors)``: pages with the ids of items and their vectors, one after the other.
    rows: DataFrame
    n_blocks: int
    n_items: int


def block_ids(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def prepare_items(items: DataFrame, item_key: str = "track_id", max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES) -> ItemBlocks:
    """Pack ``items`` into blocks of about ``max_block_bytes`` at most; their number grows with the catalogue."""
    items = items.select(item_key, F.col("features").cast("array<double>").alias("features")).checkpoint(eager=True)
    size = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("rank")).first()
    key_type = items.schema[item_key].dataType
    bytes_per_item = 8 * (size["rank"] or 1) + (32 if isinstance(key_type, T.StringType) else 8)
    n_blocks = max(1, math.ceil(size["n"] * bytes_per_item / max_block_bytes))
    pages = n_blocks * max(1, math.ceil(size["n"] / n_blocks / PAGE_ITEMS))
    page = block_ids(item_key, pages)
    packed = items.groupBy(page.alias("_page")).agg(F.collect_list(F.struct(F.col(item_key).alias("id"), "features")).alias("items"))
    rows = packed.select((F.col("_page") % n_blocks).alias("_block"), F.col("items.id").alias("ids"), F.flatten("items.features").alias("vectors"))
    return ItemBlocks(item_key, key_type, rows.checkpoint(eager=True), n_blocks, size["n"])


def query_groups(queries: int, items: int, lists: int, parallelism: int) -> int:
    """Groups into which queries are dealt, by their work and the rows they return, not by their bytes.

    Each group reads the catalogue once, so there are no more than it takes to use all cores
    and to keep tasks short.
    """
    work = max(queries * items / PAIRS_PER_TASK, lists / ROWS_PER_TASK)
    return max(1, min(queries, max(math.ceil(work), parallelism if work > 1 / 512 else 1)))


def serve(queries: DataFrame, blocks: ItemBlocks, groups: int, answer: Callable[[pa.Array, np.ndarray], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]], schema: T.StructType) -> DataFrame:
    """Bring every query to every block of items, and return what ``answer`` makes of them.

    ``answer`` takes the ids and vectors of a block and returns a function from a batch of
    queries to batches of rows.  ``queries`` are dealt by their first column.
    """
    n_blocks, columns = blocks.n_blocks, queries.columns

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pages, search = None, [], None
        for batch in batches:
            cells = batch.column("_cell").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if cells[start] != now:
                    now, pages, search = cells[start], [], None
                page = rows.filter(pc.is_valid(rows.column("ids")))
                if page.num_rows:
                    pages.append((page.column("ids").flatten(), page.column("vectors").flatten().to_numpy(zero_copy_only=False)))
                asked = rows.slice(page.num_rows).select(columns)
                if asked.num_rows and pages:
                    ids = pa.concat_arrays([i for i, _ in pages])
                    search = answer(ids, np.concatenate([v for _, v in pages]).reshape(len(ids), -1))
                    pages = []
                if asked.num_rows and search:
                    yield from search(asked)

    left = queries.withColumn("_group", block_ids(columns[0], groups)).withColumn("_block", every(n_blocks))
    right = blocks.rows.withColumn("_group", every(groups))
    cell = (F.col("_group") * n_blocks + F.col("_block")).alias("_cell")
    both = left.select(*columns, cell).unionByName(right.select("ids", "vectors", cell), allowMissingColumns=True)
    dealt = both.repartitionById(groups * n_blocks, F.col("_cell")).sortWithinPartitions("_cell", F.col("ids").isNull())
    return dealt.mapInArrow(meet, schema)


def list_batches(asked: pa.Array, found: Iterator[tuple[np.ndarray, ...]], ids: pa.Array, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Lists as rows, many lists at a time: query key, position, item key and the other columns found.

    ``found`` has for each query the rows of its items in ``ids``, and arrays of the other columns.
    """
    lists, first, rows = [], 0, 0
    for i, one in enumerate(found, 1):
        lists.append(one)
        rows += len(one[0])
        if rows >= ROWS_PER_BATCH or i == len(asked):
            lengths = [len(x[0]) for x in lists]
            position = np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in lengths])
            items, *others = (np.concatenate(x) for x in zip(*lists))
            keys = asked.take(pa.array(np.repeat(np.arange(first, i), lengths)))
            yield pa.RecordBatch.from_arrays([keys, pa.array(position), ids.take(pa.array(items)), *map(pa.array, others)], names)
            lists, first, rows = [], i, 0


def top_k(
    queries: DataFrame,
    items: DataFrame | ItemBlocks,
    k: int,
    *,
    query_key: str = "user_id",
    item_key: str = "track_id",
    metric: str = "dot",
    k_col: str | None = None,
    exclude_self: bool = False,
    max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES,
) -> DataFrame:
    """Best ``k`` items per query: ``(query_key, position, item_key, score)``.

    ``queries`` and ``items`` hold one row per key with a numeric ``features``
    array of one common length (``items`` may also be prepared once with
    :func:`prepare_items`).  ``metric='dot'`` ranks by inner product;
    ``metric='cosine'`` by cosine similarity, comparing exactly when factors
    are small multiples of a power of two.  ``k_col`` names a per-query limit
    used instead of ``k``.  ``exclude_self`` drops the item whose key equals
    the query key.  Items with a zero vector never appear under cosine.
    """
    blocks = items if isinstance(items, ItemBlocks) else prepare_items(items, item_key, max_block_bytes)
    item_key, n_blocks = blocks.item_key, blocks.n_blocks
    schema = (
        T.StructType().add(query_key, queries.schema[query_key].dataType).add("position", "integer")
        .add(item_key, blocks.key_type).add("score", "double").add("_key", "double")
    )
    limit = F.col(k_col) if k_col else F.lit(k)
    q = queries.select(query_key, F.col("features").cast("array<double>").alias("features"), limit.cast("long").alias("_k"))
    # Counting re-runs the query table's light lineage; writing it out first costs more.
    size = q.agg(F.count(F.lit(1)).alias("n"), F.sum(F.least("_k", F.lit(blocks.n_items))).alias("rows")).first()
    groups = query_groups(size["n"], blocks.n_items, size["rows"] or 0, queries.sparkSession.sparkContext.defaultParallelism)

    def answer(ids: pa.Array, vectors: np.ndarray) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        catalogue = Catalogue(ids, vectors, metric)

        def lists(asked: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            own = np.full(asked.num_rows, -1)
            if exclude_self:
                own = pc.fill_null(pc.index_in(asked.column(query_key), catalogue.ids), -1).to_numpy()
            ks = asked.column("_k").to_numpy()
            vectors = vectors_of(asked.column("features"))
            for start in range(0, len(vectors), 256):
                some = vectors[start : start + 256]
                for i, (query, bounds) in enumerate(zip(some, catalogue.bounds(some)), start):
                    rows, scores, keys, _ = catalogue.best(query, bounds, int(ks[i]), int(own[i]))
                    if catalogue.cosine:
                        scores = scores / np.sqrt((query * query).sum() * catalogue.norms[rows])
                    yield rows, scores, keys

        return lambda asked: list_batches(asked.column(query_key), lists(asked), catalogue.ids, schema.names)

    result = serve(q, blocks, groups, answer, schema)
    if n_blocks > 1:
        w = Window.partitionBy(query_key).orderBy(F.desc("_key"), F.asc(item_key))
        result = result.withColumn("position", F.row_number().over(w))
        if k_col:
            result = result.join(queries.select(query_key, k_col), query_key)
        result = result.where(F.col("position") <= (F.col(k_col) if k_col else F.lit(k)))
    return result.select(query_key, F.col("position").cast("int"), item_key, "score")


def explode_recommendations(recs: DataFrame, user_col: str = "user", recs_col: str = "recommendations") -> DataFrame:
    """Rows ``(user_col, position, item, score)`` from MLlib's ``array<struct<item, rating>>`` lists.

    Adapts ``ALSModel.recommendForUserSubset`` output to the list rows the
    metrics and reports take; positions follow the array order.
    """
    return recs.select(user_col, F.posexplode(recs_col).alias("_p", "_r")).select(
        user_col,
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_r.item").alias("item"),
        F.col("_r.rating").cast("double").alias("score"),
    )


def lists_as_arrays(lists: DataFrame, query_key: str = "user_id", item_key: str = "track_id") -> DataFrame:
    """``(query_key, items)``: each list's item ids as one ordered array, for serving.

    Each group holds at most ``k`` rows, so the array is bounded by the list length.
    """
    entry = F.struct(F.col("position").alias("p"), F.col(item_key).alias("i"))
    return lists.groupBy(query_key).agg(F.array_sort(F.collect_list(entry)).alias("_l")).select(
        query_key, F.transform("_l", lambda e: e["i"]).alias("items")
    )
