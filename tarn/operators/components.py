"""Components of a graph given as pairs of nodes: what links join at all, and
what can reach each other along them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``): the smallest
    node that a chain of links joins it to.

    In every round each node points to its smallest neighbour, if that is
    smaller than itself.  Following the pointers to their ends, in steps that
    double, leaves one node for each group that points to it, less than half of
    all.  These are the nodes of the next round, with the links between groups.
    Nodes may be of any type that has an order; a link from a node to itself
    makes it a component of its own.
    """
    both = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    ends = stored(links.select(F.explode(both).alias("e")).select("e.x", "e.y"), "links")
    found = ends.select(F.col("x").alias("node")).distinct().withColumn("component", F.col("node"))
    edges = ends.where("x != y")
    while not edges.isEmpty():
        moved = stored(edges.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("to")), "pointers")
        further = True
        while further:
            jumped = stored(moved.join(moved.toDF("to", "next"), "to").select("x", "to", "next"), "pointers")
            further = not jumped.where("to != next").isEmpty()
            moved = jumped.select("x", F.col("next").alias("to"))
        found = stored(found.join(moved.toDF("component", "to"), "component", "left")
                       .select("node", F.coalesce("to", "component").alias("component")))
        edges = stored(edges.join(moved, "x").select("y", F.col("to").alias("x"))
                       .join(moved.toDF("y", "to"), "y").select("x", F.col("to").alias("y"))
                       .where("x != y").distinct(), "links")
    return found


def _drawn(node: str) -> Column:
    """A node with a hash before it: an order that no numbering of the nodes can spoil."""
    return F.struct(F.xxhash64(node).alias("draw"), F.col(node).alias("node"))


def _least_reaching(arcs: DataFrame) -> DataFrame:
    """``way, node, least``: the least node from which the arcs of one way
    (``way, a, b``) lead to ``node``, itself included.

    Nodes pass their least on to those that they link to.  What reaches a
    node's least reaches the node too, so each also takes over the least of its
    least, and long chains need few rounds.
    """
    nodes = arcs.select("way", F.explode(F.array("a", "b")).alias("node")).distinct()
    reach = stored(nodes.select("way", "node", _drawn("node").alias("least")), "reach")
    unknown = F.lit(None).cast(reach.schema["least"].dataType).alias("old")
    moving = True
    while moving:
        sent = arcs.join(reach.withColumnRenamed("node", "a"), ["way", "a"]).select("way", F.col("b").alias("node"), "least", unknown)
        # Only nodes that know a lesser one can lend it.
        lesser = reach.where("least.node != node")
        lent = (lesser.select("way", "node", F.col("least.node").alias("via"))
                .join(lesser.select("way", F.col("node").alias("via"), "least"), ["way", "via"]).select("way", "node", "least", unknown))
        reach = stored(reach.select("way", "node", "least", F.col("least").alias("old")).unionByName(sent).unionByName(lent)
                       .groupBy("way", "node").agg(F.min("least").alias("least"), F.max("old").alias("old")), "reach")
        moving = not reach.where("least != old").isEmpty()
        reach = reach.drop("old")
    return reach


def _both_ways(edges: DataFrame) -> DataFrame:
    """``way, a, b``: every link along (true) and against (false) its direction."""
    ways = F.array(F.struct(F.lit(True).alias("way"), "a", "b"), F.struct(F.lit(False).alias("way"), F.col("b").alias("a"), F.col("a").alias("b")))
    return stored(edges.select(F.explode(ways).alias("e")).select("e.*"), "links")


def _without_ends(edges: DataFrame) -> DataFrame:
    """The links without most of those that lie on no cycle, because no link
    leads to their start or on from their end.

    Dropping them bares others, so this goes on while it drops a quarter.
    """
    before, left = None, edges.count()
    while before is None or 4 * left < 3 * before:
        edges = stored(edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                       .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"), "links")
        before, left = left, edges.count()
    return edges


def _around_hubs(edges: DataFrame, components: DataFrame) -> DataFrame:
    """``node, hub`` of nodes that reach the hub of their component and are
    reached by it, the hub included.

    The hub is a node with many links both to and from it.  The search goes out
    from all hubs at once, each link being followed once, and ends when a step
    adds less than a quarter.  So it may miss nodes at the end of long paths,
    but those that it finds do belong together.
    """
    arcs = _both_ways(edges)
    degrees = arcs.groupBy(F.col("a").alias("node")).agg(F.least(F.count_if("way"), F.count_if(~F.col("way"))).alias("links"))
    hubs = stored(degrees.join(components, "node").groupBy("component").agg(F.max_by("node", F.struct("links", "node")).alias("hub")), "hubs")
    new = seen = stored(hubs.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("way"), F.col("hub").alias("node")), "reach")
    added = total = seen.count()
    while added and 4 * added >= total:
        new = stored(arcs.join(new.withColumnRenamed("node", "a"), ["way", "a"]).select("way", F.col("b").alias("node")).distinct()
                     .join(seen, ["way", "node"], "left_anti"), "reach")
        seen = seen.unionByName(new)
        added = new.count()
        total += added
    both = seen.groupBy("node").agg(F.count(F.lit(1)).alias("ways")).where("ways = 2")
    return stored(both.join(components, "node").join(hubs, "component").select("node", "hub"), "hubs")


def strong_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """``node, core`` of every node in ``links`` (``a, b``): the smallest node
    that it can reach along the links and that can reach it.

    ``components`` are the ``connected_components`` of the links.  What lies on
    cycles with the hub of a component, often most of it, becomes one node, and
    the rest is searched as follows.  A node whose least ancestor is also its
    least descendant belongs with it.  All others can only belong together if
    they have the same ancestor and the same descendant, so links between
    different ones are dropped, and the rest is searched again.
    """
    edges = _without_ends(links.where("a != b").select("a", "b").distinct())
    merged = _around_hubs(edges, components)
    edges = stored(edges.join(merged.toDF("a", "from"), "a", "left").join(merged.toDF("b", "to"), "b", "left")
                   .select(F.coalesce("from", "a").alias("a"), F.coalesce("to", "b").alias("b")).where("a != b").distinct(), "links")
    settled = merged.select(F.col("node"), F.col("hub").alias("root")).limit(0)
    while not (edges := _without_ends(edges)).isEmpty():
        reach = _least_reaching(_both_ways(edges))
        ends = stored(reach.groupBy("node").agg(F.max(F.when(F.col("way"), F.col("least"))).alias("above"),
                                                F.max(F.when(~F.col("way"), F.col("least"))).alias("below")))
        settled = settled.unionByName(ends.where("above = below").select("node", F.col("above.node").alias("root")))
        rest = ends.where("above != below").select("node", F.struct("above", "below").alias("part"))
        edges = stored(edges.join(rest.toDF("a", "part"), "a").join(rest.toDF("b", "other"), "b").where("part = other").select("a", "b"), "links")
    rooted = stored(components.select("node").join(merged, "node", "left").withColumn("hub", F.coalesce("hub", "node"))
                    .join(settled.toDF("hub", "root"), "hub", "left").select("node", F.coalesce("root", "hub").alias("root")))
    return rooted.join(rooted.groupBy("root").agg(F.min("node").alias("core")), "root").select("node", "core")


def component_report(links: DataFrame) -> DataFrame:
    """``node, component, component_size, core, core_size`` of every node in
    ``links`` (``a, b``); links with a missing end are ignored."""
    links = stored(links.where("a is not null and b is not null").select("a", "b").distinct(), "links")
    components = connected_components(links)
    found = stored(components.join(strong_components(links, components), "node"))
    for kind in ("component", "core"):
        found = found.join(found.groupBy(kind).agg(F.count(F.lit(1)).alias(f"{kind}_size")), kind)
    return found.select("node", "component", "component_size", "core", "core_size")
