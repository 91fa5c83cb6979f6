"""Places documents in shards by descending a weighted hash tree.

A tree has regions, racks and shards. At each level every child draws a number
from a hash of the document's key and the child's name, and the child whose draw
divided by its weight is least takes the document. A draw depends on nothing but
key and child, so when a weight changes, documents move only into or out of the
subtree it belongs to, and the others stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtide.llm.storage import stored

SLOT_BUCKETS = 512


@dataclass(frozen=True)
class Node:
    """``name`` seeds the draws; a leaf has a shard number, others have children."""

    name: str
    weight: float
    shard: int | None = None
    children: tuple[Node, ...] = ()


def _group(name: str, children: list[Node]) -> Node:
    return Node(name, sum(c.weight for c in children), None, tuple(children))


def shard_tree(shards: int, racks: int = 3, per_rack: int = 4, planned: int = 24) -> Node:
    """A tree of equally weighted shards in regions of ``racks`` racks each.

    Shards beyond the ``planned`` ones are added one by one, each as by
    :func:`with_new_shard`, so every further shard only takes documents into itself.
    """
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    if shards > planned:
        return with_new_shard(shard_tree(shards - 1, racks, per_rack, planned))
    leaves = [Node(f"shard-{i}", 1.0, i) for i in range(shards)]
    rows = [_group(f"rack-{i}", leaves[i:i + per_rack]) for i in range(0, shards, per_rack)]
    return _group("root", [_group(f"region-{i}", rows[i:i + racks]) for i in range(0, len(rows), racks)])


def with_new_shard(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own: no other region's
    weight changes, so the new shard takes documents and no other shard does."""
    shard = 1 + max(_shards(tree))
    region = _group(f"region-of-{shard}", [_group(f"rack-of-{shard}", [Node(f"shard-{shard}", weight, shard)])])
    return _group(tree.name, [*tree.children, region])


def _shards(node: Node) -> list[int]:
    return [node.shard] if not node.children else [s for c in node.children for s in _shards(c)]


def with_shard(docs: DataFrame, key: Column, tree: Node, name: str) -> DataFrame:
    """``docs`` with the shard in which a key's descent from the root ends."""
    level, place = [tree], F.lit(1)
    while level[0].children:
        below = [c for node in level for c in node.children]
        number = iter(range(1, len(below) + 1))
        # Per node of this level its children: name, weight and number in the next level.
        children = F.array(*(F.array(*(F.struct(F.lit(c.name).alias("name"), F.lit(float(c.weight)).alias("weight"),
                                                F.lit(next(number)).alias("number")) for c in node.children))
                             for node in level))

        def draw(child: Column) -> Column:
            unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / 2.0**53
            return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["number"].alias("number"))

        docs = docs.withColumn(name, F.array_min(F.transform(F.element_at(children, place), draw))["number"])
        level, place = below, F.col(name)
    return docs.withColumn(name, F.element_at(F.array(*(F.lit(node.shard) for node in level)), place))


def place_documents(docs: DataFrame, tree: Node, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``grown_shard``, the shard after one more is added.

    The key alone decides: equal keys share a shard, and null keys share one.
    Existing columns with these names are replaced.
    """
    name = F.col(f"`{key}`").cast("string")
    return with_shard(with_shard(docs, name, tree, "shard"), name, with_new_shard(tree), "grown_shard")


def with_slots(placed: DataFrame, order: list[str], group: str = "shard") -> DataFrame:
    """Numbers the rows of each shard from 0 without gaps, as ``slot``.

    Rows are numbered within buckets of a shard, and buckets start where the rows
    before them end, so no task sorts a whole shard.
    """
    rows = stored(placed.withColumn("slot_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int")))
    before = Window.partitionBy(group).orderBy("slot_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "slot_bucket").agg(F.count("*").alias("rows"))
              .withColumn("slot_start", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))
    number = F.row_number().over(Window.partitionBy(group, "slot_bucket").orderBy(*order)) - 1
    return (rows.join(starts, [group, "slot_bucket"]).withColumn("slot", F.col("slot_start") + number)
            .drop("slot_bucket", "slot_start"))
