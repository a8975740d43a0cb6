"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

Every distinct beginning of a conversation is a node, below the beginning that is
one turn shorter.  Totals over whole subtrees come from contracting the tree: each
round splices out the chains of nodes with one child, then takes off all leaves, so
that the rounds needed grow with the logarithm of the tree's size and not with its
depth.  Afterwards the chains are put back, last one first, with their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.numbering import number_rows
from encore.session import fresh_path

#: Turns of a conversation whose hashes are combined in one window.
BLOCK = 4096
#: Ids that are written as one string before they are hashed.
IDS_TOGETHER = 65_536


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, counting from 0 in each conversation, whatever the length of any.

    Turns are ordered by ``turn`` (null first); those that share it by role and text.
    Null roles and texts become empty.
    """
    shown = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    # The beginning of a text suffices to order different ones; its digest parts the few that begin alike.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64), F.xxhash64("text")]
    numbered = number_rows(shown, order, "_row")
    first = numbered.groupBy("conv_id").agg(F.min("_row").alias("_first"))
    return numbered.join(first, "conv_id").withColumn("place", F.col("_row") - F.col("_first")).drop("_row", "_first")


def beginnings(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, above, length)``: the beginning of its conversation that each turn ends.

    Equal ``node`` means equal roles and texts up to there.  A node is the
    exclusive or of 128-bit digests of all its turns, each taken together with its
    place, so that no conversation has to be read from its start in one task.
    """
    said = F.sha2(F.concat_ws(":", F.col("place"), F.length("role"), F.concat("role", "text")), 256)
    halves = [F.xxhash64(F.substring(said, at, 32)).alias(name) for at, name in ((1, "_x"), (33, "_y"))]
    hashed = (
        number_turns(turns)
        .select("conv_id", (F.col("place") + 1).alias("depth"), F.expr(f"place div {BLOCK}").alias("_block"), F.length("text").alias("length"), *halves)
        .checkpoint()
    )
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "_block").agg(*(F.bit_xor(c).alias(c) for c in ("_x", "_y")))
    carried = blocks.select("conv_id", "_block", *(F.bit_xor(c).over(before).alias(f"{c}0") for c in ("_x", "_y"))).where("_block > 0")
    within = Window.partitionBy("conv_id", "_block").orderBy("depth")
    to_here = hashed.select("*", *(F.bit_xor(c).over(within).alias(f"{c}1") for c in ("_x", "_y"))).join(
        carried, ["conv_id", "_block"], "left"
    )
    here = [F.col(f"{c}1").bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))) for c in ("_x", "_y")]
    return to_here.select(
        "conv_id",
        "depth",
        F.struct(here[0].alias("x"), here[1].alias("y")).alias("node"),
        F.struct(here[0].bitwiseXOR(F.col("_x")).alias("x"), here[1].bitwiseXOR(F.col("_y")).alias("y")).alias("above"),
        "length",
    )


def digest_ids(ids: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ``conv_id`` of each ``node`` in rising order, joined by commas.

    Ids are first joined into strings of bounded length in parallel; only those
    strings of a node meet in one task, and are hashed as they stream by.
    """
    strings = ids.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("_part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, done = [], []
            for now, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if now != node:
                    if digest:
                        nodes.append(node)
                        done.append(digest.hexdigest())
                    node, digest = now, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(done, pa.string())], names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return strings.repartition("node").sortWithinPartitions("node", "_part").select("node", "ids").mapInArrow(run, "node long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(id, *values)``: each value summed over the node itself and all nodes below it.

    ``nodes`` is a forest: unique long ``id``, ``parent`` (null at a root) and long
    ``values``.
    """
    spark, path = nodes.sparkSession, fresh_path(nodes.sparkSession, "subtree-totals")
    step = count()

    def kept(df: DataFrame) -> DataFrame:
        # Written tables, since a checkpoint hands on all that Spark has deduced about its columns, which piles up round by round.
        table = f"{path}/{next(step)}"
        df.write.parquet(table)
        return spark.read.schema(df.schema).parquet(table)

    def plus(value: str, more: str) -> Column:
        return F.col(value) + F.coalesce(more, F.lit(0))

    # ``up_`` is what nodes spliced out above a node add on the way to its parent.
    ups = [f"up_{v}" for v in values]
    left = kept(nodes.select("id", "parent", *values, *(F.lit(0).cast("long").alias(u) for u in ups)))
    leaves, chains = [], []
    while not left.isEmpty():
        only = left.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("next"))
        child = left.select(F.col("id").alias("next"), *(F.col(u).alias(f"_{v}") for u, v in zip(ups, values)))
        # Nodes with one child add up what lies between them and the end of their chain, in steps that double.
        chain = left.join(only.where("n = 1").drop("n"), "id").join(child, "next").select(
            "id", "parent", "next", *(plus(v, f"_{v}").alias(v) for v in values), *ups
        )
        jumped = True
        while jumped:
            chain = kept(chain)
            further = chain.select(F.col("id").alias("next"), F.col("next").alias("beyond"), *(F.col(v).alias(f"_{v}") for v in values))
            jumped = not chain.join(further, "next", "left_semi").isEmpty()
            if jumped:
                chain = chain.join(further, "next", "left").select(
                    "id", "parent", F.coalesce("beyond", "next").alias("next"), *(plus(v, f"_{v}").alias(v) for v in values), *ups
                )
        chains.append(chain.select("id", "next", *values))
        # The first node of a chain hands its parent to the node at the end.
        tops = chain.join(chain.select(F.col("id").alias("parent")), "parent", "left_anti").select(
            F.col("next").alias("id"), F.struct("parent").alias("moved"), *((F.col(v) + F.col(u)).alias(f"_{v}") for v, u in zip(values, ups))
        )
        left = kept(
            left.join(chain.select("id"), "id", "left_anti").join(tops, "id", "left").select(
                "id", F.when(F.col("moved").isNull(), F.col("parent")).otherwise(F.col("moved.parent")).alias("parent"),
                *values, *(F.coalesce(f"_{v}", u).alias(u) for v, u in zip(values, ups)),
            )
        )
        # Leaves are complete; what they hand to their parents is added there.
        handed = left.select(F.col("parent").alias("id"), F.lit(1).alias("inner")).where("id is not null").distinct()
        marked = kept(left.join(handed, "id", "left"))
        bare = marked.where("inner is null")
        leaves.append(bare.select("id", *values))
        sums = bare.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(*(F.sum(F.col(v) + F.col(u)).alias(f"_{v}") for v, u in zip(values, ups)))
        left = kept(marked.where("inner = 1").join(sums, "id", "left").select("id", "parent", *(plus(v, f"_{v}").alias(v) for v in values), *ups))
    totals = reduce(DataFrame.unionByName, leaves, left.select("id", *values))
    # A chain's end was taken off in the same round or later, so its total is known when the chain is put back.
    for chain in reversed(chains):
        below = totals.select(F.col("id").alias("next"), *(F.col(v).alias(f"_{v}") for v in values))
        totals = totals.unionByName(kept(chain.join(below, "next").select("id", *(plus(v, f"_{v}").alias(v) for v in values))))
    return totals


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are left out, and so are rows without conv_id.  :func:`number_turns`
    says how turns are ordered.  ``conversations`` may name further ids, of
    conversations without turns.  A node is named by the smallest ``conv_id`` that
    begins with it and its ``depth`` in turns; all conversations begin with the root
    at depth 0.  Further columns: parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (nodes without children from here down), saved_tokens
    (characters that sharing saves from here down) and ends_sha256 (SHA-256 of the
    ids that end here, rising and joined by commas).  Without conversations there
    are no nodes.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    ids = ids.where("conv_id is not null").distinct()
    paths = beginnings(turns)
    origin = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    rows = paths.unionByName(
        ids.select("conv_id", F.lit(0).cast("long").alias("depth"), origin.alias("node"), F.lit(None).cast(paths.schema["above"].dataType).alias("above"), F.lit(0).alias("length"))
    ).checkpoint()
    nodes = (
        rows.groupBy("depth", "node")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("length"), F.max("above").alias("above"))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(parents, ["depth", "above"], "left").drop("above").checkpoint()
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    placed = placed.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")).checkpoint()
    totals = subtree_totals(
        placed.select(
            "id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens")
        ),
        ["n_leaves", "saved_tokens"],
    )
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.*")
    ends = ends.join(placed.select("depth", "node", F.col("id").alias("_id")), ["depth", "node"]).select(F.col("_id").alias("node"), "conv_id")
    digests = digest_ids(ends).withColumnRenamed("node", "id")
    return placed.join(totals, "id").join(digests, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
