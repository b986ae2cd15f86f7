"""A hash-tree manifest of a dataset, with a proof of membership for each record.

Records are the leaves of one hash tree per part of the dataset, such as a
language; the parts' roots are the leaves of a last tree, whose root stands for
the whole dataset.  ``fanout`` consecutive nodes become the hash of their
concatenated hashes; the last run of a level may be shorter.

Trees are built by a slot pivot: one aggregation spreads the descendants of a
node over several levels into columns, one for each slot.  Concatenating the
columns of a run hashes it; leaving out a node's own slot gives its siblings.
So a tree of a billion leaves takes ten aggregations, most of whose work is
done before their shuffle, since neighbours are stored together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.ranking import row_number_within
from tarn.session import checkpoint_root

#: Most slots that one aggregation spreads into columns.
SLOTS = 8
STEP = "struct<before:string,after:string>"


def joined_hash(*parts: Column) -> Column:
    """SHA-256, in lower-case hexadecimal, of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_hash(*fields: Column) -> Column:
    """The hash of a record: each field as its UTF-8 length, a colon and its
    text, or ``-`` where it is null, so that no two records read the same."""
    texts = [f.cast("string") for f in fields]
    return joined_hash(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda h, step: joined_hash(step["before"], h, step["after"]))


def proof_text(proof: Column) -> Column:
    """All sibling hashes of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


class Band(NamedTuple):
    """Several levels of all trees: ``tree, size, place`` and the nodes of the
    lowest level in the columns ``level0_0`` to ``level0_<width - 1>``.

    ``size`` is the number of nodes that the lowest level of the tree has.
    Expressions over the slots are SQL text, one for each column.
    """

    rows: DataFrame
    fanout: int
    levels: int

    @property
    def width(self) -> int:
        return self.fanout**self.levels

    def grows(self, level: int) -> str:
        """Whether the tree has a level above ``level``: more than one node is left."""
        return f"size > {self.fanout**level}"

    def joined(self, level: int, nodes: range) -> str:
        """The hashes of some nodes in a row; missing ones add nothing."""
        return f"concat('', {', '.join(f"coalesce({hash_column(level, i)}, '')" for i in nodes) or "''"})"

    def steps(self, slot: int) -> str:
        """The siblings of a lowest node and of its ancestors within the band."""
        found = []
        for level in range(self.levels):
            node = slot // self.fanout**level
            first = node - node % self.fanout
            found.append(f"struct({self.joined(level, range(first, node))} AS before, "
                         f"{self.joined(level, range(node + 1, first + self.fanout))} AS after)")
        applied = " + ".join(f"int({self.grows(level)})" for level in range(self.levels))
        return f"slice(array({', '.join(found)}), 1, {applied})"


def hash_column(level: int, node: int) -> str:
    return f"level{level}_{node}" if level else f"level0_{node}.hash"


def pivot_band(nodes: DataFrame, fanout: int) -> Band:
    """Spread the nodes below each ancestor into slots and hash them upwards.

    ``nodes`` has ``tree, size, place`` and ``node``, a struct with a ``hash``.
    """
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    band = Band(nodes, fanout, levels)
    rows = nodes.groupBy("tree", "size", F.expr(f"place div {band.width}").alias("place")).agg(
        *[F.expr(f"max(CASE WHEN place % {band.width} = {i} THEN node END) AS level0_{i}") for i in range(band.width)])
    for level in range(levels):
        rows = rows.selectExpr("*", *[
            f"CASE WHEN {band.grows(level)} AND {hash_column(level, r * fanout)} IS NOT NULL"
            f" THEN sha2({band.joined(level, range(r * fanout, (r + 1) * fanout))}, 256)"
            f" ELSE {hash_column(level, r * fanout)} END AS level{level + 1}_{r}"
            for r in range(fanout ** (levels - level - 1))])
    return band._replace(rows=rows.checkpoint())


def climb(nodes: DataFrame, fanout: int) -> tuple[list[Band], DataFrame]:
    """Build all trees; returns their bands from the leaves up, and ``tree, hash``
    with each tree's root."""
    most = nodes.agg(F.max("size")).first()[0] or 1
    bands = []
    while not bands or most > 1:
        band = pivot_band(nodes, fanout)
        bands.append(band)
        most = -(-most // band.width)
        nodes = band.rows.select("tree", F.ceil(F.col("size") / band.width).cast("bigint").alias("size"), "place",
                                 F.struct(F.col(f"level{band.levels}_0").alias("hash")).alias("node"))
    return bands, nodes.select("tree", "node.hash")


def descend(bands: list[Band], above: DataFrame) -> DataFrame:
    """Every leaf as ``tree, node``, with the steps to its root before those of
    ``above``, which has ``tree, proof`` and other columns to hand down."""
    found = above.withColumn("place", F.lit(0).cast("bigint"))
    handed = [c for c in above.columns if c not in ("tree", "proof")]
    for band in reversed(bands):
        children = F.expr("array({})".format(", ".join(
            f"struct({i} AS slot, level0_{i} AS node, {band.steps(i)} AS steps)" for i in range(band.width))))
        found = (band.rows.join(found, ["tree", "place"])
                 .select("tree", "place", "proof", *handed, F.explode(children).alias("child")).where("child.node is not null")
                 .select("tree", (F.col("place") * band.width + F.col("child.slot")).alias("place"), *handed,
                         F.concat("child.steps", "proof").alias("proof"), "child.node"))
    return found.drop("place")


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``tree, size, place, node`` of leaves that have ``tree``, ``node`` and the columns of ``order``."""
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    return (row_number_within(leaves, "tree", order, "place").join(sizes, "tree")
            .select("tree", "size", (F.col("place") - 1).alias("place"), "node"))


def dataset_manifest(docs: DataFrame, leaf: Column, part: str = "lang", key: str = "doc_id", fanout: int = 2,
                     item: Column | None = None) -> DataFrame:
    """The proof that each record belongs to the dataset.

    ``leaf`` is the record's hash, as by ``record_hash``.  Returns one row per
    record: ``key``, ``item`` (any expression over the record, null by default),
    ``leaf``, ``subroot`` (its part's root), ``root`` and ``proof``, the steps
    from the leaf to the root, each with the siblings before and after.

    A part's records are in the order of ``key``, null first; equal keys follow
    by hash, so equal records may trade places but change no root.  Parts are in
    the order of their UTF-8 bytes; records without one are a part of their own,
    the first.  An empty table has no rows.
    """
    checkpoint_root(docs.sparkSession)
    part_name = F.when(F.col(part).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(part).cast("string")))
    leaves = docs.select(
        part_name.alias("tree"), F.col(key).alias("key"), leaf.alias("hash"),
        (F.lit(None).cast("string") if item is None else item).alias("item")).checkpoint()
    leaves = leaves.withColumn("node", F.struct("hash", "key", "item"))
    bands, roots = climb(numbered(leaves, ["key", "hash"]), fanout)
    parts = roots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.struct("hash", F.col("tree").alias("part")).alias("node")).checkpoint()
    top_bands, top = climb(numbered(parts, ["part"]), fanout)
    top = top.select("tree", F.col("hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof"))
    above = descend(top_bands, top).select(
        F.col("node.part").alias("tree"), F.col("node.hash").alias("subroot"), "root", "proof")
    return descend(bands, above).select(
        F.col("node.key").alias(key), F.col("node.item").alias("item"), F.col("node.hash").alias("leaf"), "subroot", "root", "proof")
