"""Density clusters: dense regions of the plane, of any shape, and the noise
between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.components import connected_components
from tarn.operators.spatial import cell_keys, cell_side_within, position_neighbor_counts, weighted_positions
from tarn.session import stored


def _visited(side: int, r: int, half: bool) -> list[tuple[int, int]]:
    """Steps to the cells that can hold a point within ``r`` of one in this
    cell; with ``half``, one of each two opposite ones and not the cell itself."""
    reach, steps = -(-r // side), []
    for dx in range(-reach, reach + 1):
        for dy in range(-reach, reach + 1):
            gap_x, gap_y = (max(0, (abs(d) - 1) * side + 1) if d else 0 for d in (dx, dy))
            if gap_x**2 + gap_y**2 <= r * r and not (half and (dx, dy) <= (0, 0)):
                steps.append((dx, dy))
    return steps


def _each(steps: list[tuple[int, int]]) -> Column:
    """A row for each step, as columns ``dx`` and ``dy``."""
    return F.inline(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in steps]))


def linked_cells(core: DataFrame, side: int, r: int) -> DataFrame:
    """Pairs ``a, b`` of cells that hold core positions within ``r`` of each other.

    ``core`` has ``x, y, cx, cy``.  For a cell further right only the rightmost
    core position of each row can be the closest, and there the leftmost one;
    straight above it is the topmost of each column.  So two cells compare at
    most as many pairs as a cell has positions, however dense they are.
    """
    cell = lambda x, y: F.struct(F.col(x).alias("cx"), F.col(y).alias("cy"))
    pairs = None
    for line, across, steps in (("y", "x", [s for s in _visited(side, r, True) if s[0] > 0]),
                                ("x", "y", [s for s in _visited(side, r, True) if s[0] == 0])):
        ends = core.groupBy("cx", "cy", line).agg(F.max(across).alias("last"), F.min(across).alias("first"))
        one = (ends.select("cx", "cy", F.col(line).alias("p"), F.col("last").alias("q"), _each(steps))
               .select(cell("cx", "cy").alias("a"), "p", "q", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")))
        other = ends.select("cx", "cy", F.col(line).alias("s"), F.col("first").alias("t"))
        near = (F.col("p") - F.col("s")) * (F.col("p") - F.col("s")) + (F.col("q") - F.col("t")) * (F.col("q") - F.col("t")) <= r * r
        found = one.join(other, ["cx", "cy"]).where(near).select("a", cell("cx", "cy").alias("b")).distinct()
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def density_clusters(points: DataFrame, r: int = 40, k: int = 50) -> DataFrame:
    """The cluster of every distinct position, or none for noise.

    A position is core when its points have at least ``k`` others within
    distance ``r``, those at the same position included.  Core positions within
    ``r`` of each other share a cluster, and so do those that a chain of such
    steps joins.  Any other position joins the nearest core position within
    ``r``, the one with the smaller x, then y, of two.  Returns ``x, y,
    num_points, core, cluster_x, cluster_y``; a cluster is known by its core
    position with the smallest x, then y.

    All core positions of a small cell are within ``r`` of each other, so
    clusters are components of a graph of cells, which no dense region makes
    larger than the area it covers.
    """
    side = cell_side_within(r)
    counted = stored(position_neighbor_counts(weighted_positions(points), r).select(
        "x", "y", F.col("weight").alias("num_points"), (F.col("neighbors") >= k).alias("core"), *cell_keys(side)), "positions")
    core = counted.where("core").select("x", "y", "cx", "cy")
    cells = core.select(F.struct("cx", "cy").alias("a")).distinct().select("a", F.col("a").alias("b"))
    parts = connected_components(cells.unionByName(linked_cells(core, side, r)))
    placed = core.join(parts.select("node.cx", "node.cy", "component"), ["cx", "cy"])
    names = placed.groupBy("component").agg(F.min(F.struct("x", "y")).alias("cluster"))
    clustered = stored(placed.join(names, "component").select("x", "y", "cx", "cy", "cluster"), "core-positions")

    # The other positions look for core ones in the cells around them.
    dx, dy = F.col("x") - F.col("ox"), F.col("y") - F.col("oy")
    reached = (counted.where("not core").select("x", "y", "cx", "cy", _each(_visited(side, r, False)))
               .select("x", "y", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"))
               .join(clustered.select("cx", "cy", F.col("x").alias("ox"), F.col("y").alias("oy"), "cluster"), ["cx", "cy"])
               .withColumn("far", dx * dx + dy * dy).where(F.col("far") <= r * r)
               .groupBy("x", "y").agg(F.min(F.struct("far", "ox", "oy", "cluster")).alias("nearest"))
               .select("x", "y", "nearest.cluster"))
    found = clustered.select("x", "y", "cluster").unionByName(reached)
    return (counted.join(found, ["x", "y"], "left")
            .select("x", "y", "num_points", "core", F.col("cluster.x").alias("cluster_x"), F.col("cluster.y").alias("cluster_y")))
