"""Link-graph operators: distinct links, degrees and PageRank.

Links are text node ids ``src, dst``.  Repeated links collapse to one;
self-loops stay.  Hubs receive many links, so every per-destination sum is a
partial aggregation; the per-source degree is a grouped count joined back,
never an array of neighbours held in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.session import checkpoint_root


def distinct_links(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").distinct()


def out_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def link_buckets(limit: int) -> Column:
    """How many buckets of about ``limit`` links a source's links fill."""
    return F.ceil(F.col("out_degree") / F.lit(limit)).cast("int")


def links_with_degrees(links: DataFrame, degrees: DataFrame, limit: int) -> DataFrame:
    """``src, salt, dst, out_degree`` of every distinct link, with any other
    columns that ``links`` has.

    A source with more than ``limit`` links would meet its degree in one task.
    So its links are dealt to buckets, ``salt``, by a hash of the destination,
    and its degree is repeated for each.  The broadcast table has a row for
    each such source, fewer than one in ``limit`` links.
    """
    heavy = degrees.where(F.col("out_degree") > limit).select("src", link_buckets(limit).alias("buckets"))
    salt = F.pmod(F.xxhash64("dst"), F.coalesce("buckets", F.lit(1))).cast("int")
    others = [c for c in links.columns if c != "src"]
    dealt = links.join(F.broadcast(heavy), "src", "left").select("src", salt.alias("salt"), *others)
    repeated = degrees.select("src", "out_degree", F.explode(F.sequence(F.lit(0), link_buckets(limit) - 1)).alias("salt"))
    return dealt.join(repeated, ["src", "salt"]).select("src", "salt", *others, "out_degree")


def out_links(edges: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Distinct links with the out-degree of their source; the links of sources
    with more than ``limit`` are spread over several tasks."""
    links = distinct_links(edges).where("src is not null")
    return links_with_degrees(links, out_degrees(links), limit).select("src", "dst", "out_degree")


def node_degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree over distinct links of every node that occurs."""
    links = distinct_links(edges)
    outs = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    ins = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (outs.join(ins, "node", "full")
            .select("node", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def link_clustering(edges: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """How tightly knit the graph is around each node: ``node, neighbors,
    triangles, clustering``.

    Direction, repeats and self-loops are ignored.  Each link is directed from
    the end with fewer neighbours to the one with more, so a hub, however many
    links it has, starts few pairs: no node starts more links than the square
    root of twice their number.  Each triangle is then found once, at the
    corner where two of its links start.
    """
    ends = (edges.where("src is not null and dst is not null")
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")))
    pairs, loops = distinct_links(ends.where("src < dst")), distinct_links(ends.where("src = dst"))
    # The last condition always holds; joins ask for it, and so all uses share one count.
    degrees = out_degrees(pairs.select(F.explode(F.array("src", "dst")).alias("src")).where("src is not null"))
    # A pair meets the degree of one end, m, and then that of the other, n.
    half = links_with_degrees(pairs, degrees, limit).select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("out_degree").alias("m"))
    whole = links_with_degrees(half, degrees, limit).select(F.col("dst").alias("a"), F.col("src").alias("b"), "m", F.col("out_degree").alias("n"))
    rising = F.col("m") <= F.col("n")
    directed = whole.select(F.when(rising, F.col("a")).otherwise(F.col("b")).alias("low"),
                            F.when(rising, F.col("b")).otherwise(F.col("a")).alias("high"))
    corners = (directed.withColumnRenamed("high", "src").join(directed.withColumnRenamed("high", "dst"), "low").where("src < dst")
               .join(pairs, ["src", "dst"]))
    triangles = (corners.select(F.explode(F.array("low", "src", "dst")).alias("node"))
                 .groupBy("node").agg(F.count(F.lit(1)).alias("triangles")))
    none, near, found = F.lit(0).cast("bigint"), F.col("neighbors"), F.col("triangles")
    return (degrees.select(F.col("src").alias("node"), F.col("out_degree").alias("neighbors"), none.alias("triangles"))
            .unionByName(loops.select(F.col("src").alias("node"), none.alias("neighbors"), none.alias("triangles")))
            .unionByName(triangles.select("node", none.alias("neighbors"), "triangles"))
            .groupBy("node").agg(F.sum("neighbors").alias("neighbors"), F.sum("triangles").alias("triangles"))
            .withColumn("clustering", F.when(near > 1, 2.0 * found / (near * (near - 1.0))).otherwise(0.0)))


def node_report(edges: DataFrame, iterations: int = 50, damping: float = 0.85) -> DataFrame:
    """``node, out_degree, in_degree, rank`` of every node; nodes that no link
    enters have no rank."""
    return node_degrees(edges).join(pagerank(edges, iterations, damping), "node", "left")


class _Graph:
    """Distinct links with the out-degree of their source, persisted once
    for all rounds and keyed by ``(src, salt)``.

    Links of ordinary sources have salt 0 and sit hash-partitioned by their
    key, so each round joins them to the ranks without moving them again.  A
    source with more than ``limit`` links (``1 / (2 * partitions)`` of all)
    would make one task do a large share of every round: its links are
    spread over ``ceil(out_degree / limit)`` salt buckets by a hash of the
    destination, and its rank row is repeated once per bucket.  At most
    ``2 * partitions`` sources are heavy, which bounds the broadcast table of
    bucket counts.  Each round reads the previous ranks exactly once, so the
    plan grows linearly between checkpoints.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        checkpoint_root(spark)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        links = distinct_links(edges)
        degrees = out_degrees(links).persist(StorageLevel.MEMORY_AND_DISK)
        total = degrees.agg(F.sum("out_degree")).first()[0] or 0
        limit = max(1, total // (2 * parts))
        self.heavy = (degrees.where(F.col("out_degree") > limit)
                      .select("src", link_buckets(limit).alias("buckets"))
                      .persist(StorageLevel.MEMORY_AND_DISK))
        self.links = (links_with_degrees(links, degrees, limit)
                      .repartition(parts, "src", "salt")
                      .persist(StorageLevel.MEMORY_AND_DISK))
        self.degrees = degrees

    def finish(self, ranks: DataFrame) -> DataFrame:
        """The ranks as stored rows that no longer need the cached links."""
        stored = ranks.checkpoint(eager=True)
        for cached in (self.links, self.heavy, self.degrees):
            cached.unpersist()
        return stored

    def start(self) -> DataFrame:
        """Every source node starts with rank 1.0."""
        return self.degrees.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))

    def step(self, ranks: DataFrame, damping: float) -> DataFrame:
        """One round: a node's new rank is ``(1 - damping) + damping * received``.
        Nodes that receive nothing drop out."""
        return self.received(ranks).select(
            "node", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))

    def received(self, ranks: DataFrame) -> DataFrame:
        """``node, received``: ranked sources share their rank over their links."""
        salted = (ranks.select(F.col("node").alias("src"), "rank")
                  .join(F.broadcast(self.heavy), "src", "left")
                  .select("src", "rank", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)).alias("salt")))
        sent = self.links.join(salted, ["src", "salt"]).select(
            "dst", (F.col("rank") / F.col("out_degree")).alias("share"))
        return sent.groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("received"))


def pagerank(edges: DataFrame, iterations: int = 50, damping: float = 0.85,
             checkpoint_every: int = 5) -> DataFrame:
    """Unnormalised PageRank after ``iterations`` rounds.

    The round plans are chained lazily; every ``checkpoint_every`` rounds the
    ranks are checkpointed to the session's checkpoint folder, which keeps
    the plan short and lets a lost executor recompute only the last rounds.
    """
    graph = _Graph(edges)
    ranks = graph.start()
    for i in range(1, iterations + 1):
        ranks = graph.step(ranks, damping)
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)
    return graph.finish(ranks)


def personalised_pagerank(edges: DataFrame, restarts: Sequence[str], iterations: int = 50, damping: float = 0.85,
                          checkpoint_every: int = 5) -> DataFrame:
    """PageRank seen from the ``restarts``: only they start with a rank, and
    only they get ``1 - damping`` in every round.

    Restart nodes without any link are ignored, the others keep a rank.  Has a
    row for them and for every node that ``iterations`` links can reach.
    """
    graph = _Graph(edges)
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).where(F.col("node").isin(*restarts)).distinct()
    nodes = nodes.checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1.0))
    for i in range(1, iterations + 1):
        moved = graph.received(ranks).select("node", (F.lit(damping) * F.col("received")).alias("rank"))
        ranks = moved.unionByName(nodes.withColumn("rank", F.lit(1.0 - damping))).groupBy("node").agg(F.sum("rank").alias("rank"))
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint()
    return graph.finish(ranks)


def pagerank_until_converged(edges: DataFrame, max_rounds: int = 200, tol: float = 1e-6,
                             damping: float = 0.85, checkpoint_every: int = 5) -> DataFrame:
    """PageRank until a round leaves the set of ranked nodes unchanged and
    moves no rank by ``tol`` or more, or ``max_rounds`` rounds.  Adds
    ``rounds``, the number of rounds run.

    Each round's ranks are materialised once (persisted, and checkpointed
    every few rounds); the convergence test is one distributed full-outer
    match that returns a single flag to the driver.
    """
    graph = _Graph(edges)
    ranks = graph.start().persist(StorageLevel.MEMORY_AND_DISK)
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new = graph.step(ranks, damping)
        if checkpoint_every and rounds % checkpoint_every == 0:
            new = new.checkpoint(eager=True)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        old = ranks.select("node", F.col("rank").alias("old_rank"))
        changed = (new.join(old, "node", "full")
                   .where(F.col("rank").isNull() | F.col("old_rank").isNull()
                          | (F.abs(F.col("rank") - F.col("old_rank")) >= tol)))
        done = changed.isEmpty()
        ranks.unpersist()
        ranks = new
        if done:
            break
    stored = graph.finish(ranks)
    ranks.unpersist()
    return stored.withColumn("rounds", F.lit(rounds).cast("int"))


def top_ranked_nodes(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks, ties by node id text."""
    top = ranks.orderBy(F.desc("rank"), F.asc("node")).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc("node"))
    return top.select(F.row_number().over(order).cast("int").alias("rank_position"),
                      "node", "rank")
