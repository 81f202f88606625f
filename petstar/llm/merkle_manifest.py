"""A Merkle manifest of a dataset, of which only every second level is stored.

Rows are leaves. Within each group (a source, say) they follow each other by id, and every
16 neighbours are hashed into one node, level by level, until one is left; the groups'
roots are hashed into the root of the dataset in the same way. Whoever knows the root can
check any row by its proof: the siblings on its way up.

Stored are the leaves and every second level above them, in blocks of 256 neighbours. The
16 nodes between a block and its parent are worked out again when proofs are taken: each
block then gets its parent's path, puts its own siblings in front, and forgets the nodes.
So no task holds more than a block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.storage import settled

FAN_OUT = 16
BLOCK = FAN_OUT * FAN_OUT
_PARTITION_BITS = 33  # where monotonically_increasing_id keeps the partition


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of a row's fields. Each is written with its length in bytes, and null as a
    dash, so that different rows never read alike."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_hash(path: Column) -> Column:
    """SHA-256 of a proof's siblings, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place`` (from 0) and ``size`` within each ``tree``. Nodes are sorted over all
    tasks, and each task's part of a tree starts after those of the tasks before it."""
    in_order = settled(nodes.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()))
    in_order = in_order.withColumn("_part", F.shiftright("_at", _PARTITION_BITS))
    parts = in_order.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(Window.partitionBy("tree")).alias("size")
    )
    return in_order.join(parts, ["tree", "_part"]).select(*nodes.columns, (F.col("_at") + F.col("_shift")).alias("place"), "size")


def _run_hashes(hashes: Column) -> Column:
    """The nodes above up to ``BLOCK`` neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / FAN_OUT).cast("int"))
    return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(hashes, r * FAN_OUT + 1, F.lit(FAN_OUT)), ""), 256))


def _stored_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, from the leaves up, and ``tree`` and ``root``."""
    single = F.col("size") == 1
    roots = [nodes.where(single).select("tree", F.col("hash").alias("root"))]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while largest > 1:
        carried = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "size", "place")])
        blocks = nodes.where(~single).groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
        levels.append(settled(blocks.agg(F.sort_array(F.collect_list(carried)).alias("nodes"))))
        above = levels[-1].withColumn("runs", _run_hashes(F.col("nodes.hash")))
        two_levels = F.col("size") > FAN_OUT
        hashed = F.when(two_levels, F.sha2(F.array_join("runs", ""), 256)).otherwise(F.col("runs")[0])
        size = F.when(two_levels, F.ceil(F.col("size") / BLOCK)).otherwise(1).cast("long")
        nodes = settled(above.select("tree", F.col("block").alias("place"), size.alias("size"), hashed.alias("hash")))
        roots.append(nodes.where(single).select("tree", F.col("hash").alias("root")))
        largest = -(-largest // BLOCK)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, found


def _below(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks that know their parent's ``path``, each with its own."""
    known = blocks.withColumn("hashes", F.col("nodes.hash"))
    known = known.withColumn("runs", _run_hashes(F.col("hashes")))

    def step(siblings: Column, first: Column, at: Column) -> Column:
        """What stands left and right of place ``at`` in the run that starts at ``first``."""
        left, right = F.slice(siblings, first + 1, at - first), F.slice(siblings, at + 2, first + FAN_OUT - 1 - at)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    def with_path(node: Column, at: Column) -> Column:
        run = F.floor(at / FAN_OUT).cast("int")
        lower = F.array(step(F.col("hashes"), run * FAN_OUT, at))
        upper = F.when(F.col("size") > FAN_OUT, F.array(step(F.col("runs"), F.lit(0), run))).otherwise(F.array())
        return F.struct(node.alias("node"), F.concat(lower, upper, F.col("path")).alias("path"))

    found = known.select("tree", "tree_root", F.explode(F.transform("nodes", with_path)).alias("_f"))
    return found.select("tree", "tree_root", "_f.node.*", "_f.path")


def _paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with their ``path``; ``tops`` has the ``tree_root`` and the ``path``
    above it for every ``tree``."""
    above = None
    for level, blocks in reversed(list(enumerate(levels))):
        last = F.col("size") <= BLOCK  # the block's parent is the root of its tree
        known = blocks.where(last).join(tops, "tree")
        if above is not None:
            parents = above.select("tree", "tree_root", F.col("place").alias("block"), "path")
            known = known.unionByName(blocks.where(~last).join(parents, ["tree", "block"]), allowMissingColumns=True)
        above = _below(known)
        if level:
            above = settled(above)
    alone = nodes.where("size = 1").drop("size").join(tops, "tree")
    return alone if above is None else alone.unionByName(above)


def row_proofs(rows: DataFrame, id_col: str = "id", group_col: str = "group", leaf_col: str = "leaf") -> DataFrame:
    """All columns of ``rows`` with ``subroot`` (its group's root), ``root`` and ``path``: an
    array of ``left`` and ``right`` siblings, each joined to one text.

    Pass narrow rows: an id, a group, a leaf hash, and what else has to travel along. Groups
    follow each other by code point, the null group first; rows of one group by id and,
    where these repeat, by leaf. A lone row is its group's root, and a lone group the
    dataset's. No rows give no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"), F.struct(*rows.columns).alias("row"))
    leaves = _numbered(settled(leaves), "id", "hash")
    levels, roots = _stored_levels(leaves)
    roots = settled(roots)
    groups = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("hash")), "group")
    group_levels, root = _stored_levels(groups)
    root = root.first()
    start = F.array().cast("array<struct<left: string, right: string>>")
    top = rows.sparkSession.createDataFrame([("", root["root"] if root else "")], "tree string, tree_root string").withColumn("path", start)
    tops = _paths(groups, group_levels, top).select(F.col("group").alias("tree"), F.col("hash").alias("tree_root"), "path")
    found = _paths(leaves, levels, settled(tops))
    return found.select("row.*", F.col("tree_root").alias("subroot"), F.lit(root["root"] if root else None).cast("string").alias("root"), "path")
