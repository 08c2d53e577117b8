"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a leaf digest. The leaves of a group stand in order, and each run
of ``fanout`` neighbours has a parent, whose digest covers theirs. This goes on
until one node is left, the group's root; the roots of all groups make up a tree
of their own, whose root stands for the dataset. A row's proof lists the siblings
on its way up. With it, anyone who knows the root can check that row alone.

Parents are made by a pivot: an aggregate per parent spreads its children into one
column per slot. Their concatenation is hashed, and what is left without a child's
own slot column is that child's siblings. Several levels are climbed within one
partitioning of the rows, since a parent and all its descendants share a block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castdesk.llm.staging import stage

#: A block holds at most about this many leaves. Its levels are climbed in one task.
BLOCK_LEAVES = 256
_STEP = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the values: ``-`` for null, else byte count, ``:`` and value."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v),
                                        F.lit("-")) for v in values]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``path`` lead to."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(
        F.concat(step["before"], own, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of ``path`` in one string, from leaf to root and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def dataset_manifest(rows: DataFrame, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Prove each of ``rows``, which have a ``leaf`` digest.

    A tree covers each value of ``group``, its leaves sorted by ``order`` (nulls
    first) and then by digest. The groups' roots, sorted by value (null first), are the
    leaves of the top tree. Returns ``row`` (a struct of all columns of ``rows``),
    ``subroot``, ``root`` and ``path``: for each level the siblings ``before``
    and ``after``. A level at which a tree has one node left adds nothing, so the
    path of the only row of the only group is empty. Repeated rows are leaves of
    their own. No rows give an empty result.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    own = rows.select(F.col(group).alias("tree"), F.struct(*order).alias("key"),
                      F.col("leaf").alias("hash"), F.struct(*rows.columns).alias("row"))
    trees = _prove(own, fanout, "rows")
    tops = trees.filter("first").select(F.lit(0).alias("tree"), F.struct("tree").alias("key"),
                                        F.col("root").alias("hash"), F.struct("tree").alias("row"))
    tops = _prove(tops, fanout, "groups").select(F.col("row.tree").alias("group"),
                                                 F.col("root").alias("top"),
                                                 F.col("path").alias("onward"))
    return (trees.join(tops, F.col("tree").eqNullSafe(F.col("group")))
            .select("row", F.col("root").alias("subroot"), F.col("top").alias("root"),
                    F.concat("path", "onward").alias("path")))


def _prove(leaves: DataFrame, fanout: int, label: str) -> DataFrame:
    """``tree``, ``row``, ``root``, ``path`` and ``first`` (a tree's first leaf) of all leaves."""
    nodes = _numbered(leaves, label).withColumn("row", F.struct("row", (F.col("place") == 0)
                                                                .alias("first")))
    climbs: list[DataFrame] = []
    while not climbs or not nodes.filter(F.col("nodes") > 1).isEmpty():
        climbs.append(stage(_climb(nodes, fanout), f"manifest-{label}"))
        nodes = climbs[-1].select("tree", "place", "nodes", "hash", F.lit(None).alias("row"))
    paths = climbs.pop().select("tree", F.col("hash").alias("root"), F.explode("below").alias("b"))
    while climbs:
        above = paths.select(F.col("tree").alias("_tree"), F.col("b.place").alias("_place"),
                             "root", F.col("b.path").alias("_onward"))
        lower = climbs.pop()
        same = lower["tree"].eqNullSafe(above["_tree"]) & (lower["place"] == above["_place"])
        paths = (lower.join(above, same)
                 .select("tree", "root", "_onward", F.explode("below").alias("b"))
                 .withColumn("b", F.col("b").withField("path", F.concat("b.path", "_onward"))))
    return paths.select("tree", "b.row.row", "root", "b.path", "b.row.first")


def _numbered(leaves: DataFrame, label: str) -> DataFrame:
    """Leaves with their ``place`` in the tree, from 0, and its number of ``nodes``.

    All trees are sorted together, in parallel. A row's number in its partition is
    made into its place by the counts of each tree in the partitions before.
    """
    leaves = stage(leaves, f"leaves-{label}")
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "key", "hash"]
    placed = stage(leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("number", F.monotonically_increasing_id()), f"ordered-{label}")
    part = F.shiftright("number", 33)
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("tree", part.alias("part"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("least"))
              .select(F.col("tree").alias("_tree"), F.col("part").alias("_part"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("least"))
                      .alias("shift"),
                      F.sum("n").over(Window.partitionBy("tree")).alias("nodes")))
    return (placed.join(starts, F.col("tree").eqNullSafe(F.col("_tree"))
                        & (part == F.col("_part")))
            .select("tree", "hash", "row", "nodes",
                    (F.col("number") + F.col("shift")).alias("place")))


def _climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """The nodes some levels up, with the ``path`` of each node ``below`` to them."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    start = F.struct("place", "row", F.array().cast(_STEP).alias("path"))
    rows = (nodes.withColumn("block", F.floor(F.col("place") / fanout ** levels))
            .withColumn("below", F.array(start)).drop("row").repartition("tree", "block"))
    slots = range(fanout)
    for _ in range(levels):
        slot = F.pmod("place", F.lit(fanout))
        spread = rows.groupBy("tree", "block", "nodes",
                              F.floor(F.col("place") / fanout).alias("place")).agg(
            *[F.max(F.when(slot == i, F.col("hash"))).alias(f"hash{i}") for i in slots],
            *[F.first(F.when(slot == i, F.col("below")), ignorenulls=True).alias(f"below{i}")
              for i in slots])
        rows = spread.select(
            "tree", "block", "place", F.ceil(F.col("nodes") / fanout).alias("nodes"),
            F.when(F.col("nodes") == 1, F.col("hash0")).otherwise(
                F.sha2(F.concat_ws("", *[f"hash{i}" for i in slots]), 256)).alias("hash"),
            F.when(F.col("nodes") == 1, F.col("below0")).otherwise(
                reduce(F.concat, [_with_siblings(i, fanout) for i in slots])).alias("below"))
    return rows.drop("block")


def _with_siblings(slot: int, fanout: int) -> Column:
    """What lies below a slot, its paths led on by the hashes of the other slots."""
    step = F.struct(F.concat_ws("", *[f"hash{i}" for i in range(slot)]).alias("before"),
                    F.concat_ws("", *[f"hash{i}" for i in range(slot + 1, fanout)]).alias("after"))
    below = F.transform(f"below{slot}", lambda b: b.withField(
        "path", F.array_append(b["path"], step)))
    return F.coalesce(below, F.slice("below0", 1, 0))
