"""Spatial operators on integer points (``x, y``) and axis-parallel
rectangles (``rect_id, x, y, h, w``: bottom-left corner, height, width).

Range conditions become equi-joins on grid keys computed with integer
arithmetic, so Spark plans hash or sort-merge joins instead of nested loops:

* rectangle-contains-point joins tile the plane; a rectangle is exploded to
  the tiles it touches and each point has exactly one tile, so every pair is
  found once;
* distance joins use cells of the radius and a 3 x 3 neighbourhood;
* the outlier test first rules out crowded cells by counts alone and probes
  only the points of sparse cells.

Repeated positions are collapsed to ``(x, y, weight)`` before any join, so a
position that repeats millions of times is one row in every shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECT_COLUMNS = ["rect_id", "x", "y", "w", "h"]


def _floor_div(col: Column, d: int) -> Column:
    return F.floor(col / F.lit(d)).cast("bigint")


def valid_points(points: DataFrame) -> DataFrame:
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y")


def weighted_positions(points: DataFrame) -> DataFrame:
    """Distinct non-null positions with the number of point rows at each."""
    return (valid_points(points).groupBy("x", "y")
            .agg(F.count(F.lit(1)).alias("weight")))


def valid_rectangles(rects: DataFrame) -> DataFrame:
    """Rectangles without nulls; negative sizes contain nothing and drop out."""
    ok = F.lit(True)
    for c in ["rect_id", "x", "y", "h", "w"]:
        ok = ok & F.col(c).isNotNull()
    return rects.where(ok & (F.col("w") >= 0) & (F.col("h") >= 0))


def spatial_join_windows(points: DataFrame, rects: DataFrame, windows: DataFrame) -> DataFrame:
    """``window_id`` with the rectangle and position columns of the spatial
    join, for every window that holds the position.

    ``windows`` has ``window_id`` and two corners, ``x1, y1, x2, y2``, borders
    included; a window with a null corner or corners the wrong way round holds
    nothing.  Windows are joined like rectangles, and only the positions that
    some window holds look for rectangles.
    """
    boxes = windows.select(F.col("window_id").alias("rect_id"), F.col("x1").alias("x"), F.col("y1").alias("y"),
                           (F.col("y2") - F.col("y1")).alias("h"), (F.col("x2") - F.col("x1")).alias("w"))
    inside = spatial_join(points, boxes).select(F.col("rect_id").alias("window_id"), "px", "py")
    held = inside.select(F.col("px").alias("x"), F.col("py").alias("y"))
    return spatial_join(held, rects).join(inside, ["px", "py"]).select("window_id", *RECT_COLUMNS, "px", "py")


def expand_by_weight(df: DataFrame, weight_col: str = "weight", chunk: int = 100_000) -> DataFrame:
    """Turn each row into ``weight`` identical rows (without the weight).

    Heavy rows are first cut into chunks of at most ``chunk`` copies and the
    chunks are hash-distributed, so one position repeated a billion times is
    expanded by many tasks, not one.
    """
    keep = [c for c in df.columns if c != weight_col]
    w = F.col(weight_col)
    last = F.floor((w - 1) / chunk).cast("bigint")
    chunks = (df.select(*keep, w, F.explode(F.sequence(F.lit(0).cast("bigint"), last))
                        .alias("_chunk"))
              .select(*keep, F.least(F.lit(chunk), w - F.col("_chunk") * chunk).alias("_n"),
                      "_chunk"))
    spread = chunks.repartition(*[F.col(c) for c in keep], F.col("_chunk"))
    copies = F.sequence(F.lit(1).cast("bigint"), F.col("_n").cast("bigint"))
    return (spread.select(*keep, F.explode(copies).alias("_i"))
            .drop("_i"))


# --- rectangles containing points ------------------------------------------------

def _rect_tiles(rects: DataFrame, tile: int) -> DataFrame:
    tx = F.sequence(_floor_div(F.col("x"), tile), _floor_div(F.col("x") + F.col("w"), tile))
    ty = F.sequence(_floor_div(F.col("y"), tile), _floor_div(F.col("y") + F.col("h"), tile))
    return (rects.select(*RECT_COLUMNS, F.explode(tx).alias("tx"), ty.alias("_ty"))
            .select(*RECT_COLUMNS, "tx", F.explode("_ty").alias("ty")))


def _contains(px: Column, py: Column) -> Column:
    return (px.between(F.col("x"), F.col("x") + F.col("w"))
            & py.between(F.col("y"), F.col("y") + F.col("h")))


def rectangle_point_pairs(positions: DataFrame, rects: DataFrame, tile: int = 32) -> DataFrame:
    """Pairs of valid rectangles and the positions ``px, py`` (plus any other
    position columns) they contain, borders included."""
    pts = positions.withColumn("tx", _floor_div(F.col("px"), tile)) \
                   .withColumn("ty", _floor_div(F.col("py"), tile))
    tiles = _rect_tiles(valid_rectangles(rects), tile)
    return tiles.join(pts, ["tx", "ty"]).where(_contains(F.col("px"), F.col("py"))).drop("tx", "ty")


def spatial_join(points: DataFrame, rects: DataFrame, tile: int = 32) -> DataFrame:
    """Every rectangle paired with every distinct point position it contains."""
    positions = valid_points(points).select(F.col("x").alias("px"), F.col("y").alias("py")).distinct()
    return rectangle_point_pairs(positions, rects, tile).select(*RECT_COLUMNS, "px", "py")


def points_in_window(points: DataFrame, x1: int, y1: int, x2: int, y2: int) -> DataFrame:
    """Points inside the closed box ``[x1, x2] x [y1, y2]``."""
    return points.where(F.col("x").between(x1, x2) & F.col("y").between(y1, y2))


def spatial_join_window(points: DataFrame, rects: DataFrame, window: tuple[int, int, int, int],
                        tile: int = 32) -> DataFrame:
    """The spatial join for points inside ``window = (x1, y1, x2, y2)``.

    Rectangles that cannot reach the window are dropped before tiling; the
    rest may stick out of it.
    """
    x1, y1, x2, y2 = window
    near = rects.where((F.col("x") <= x2) & (F.col("x") + F.col("w") >= x1)
                       & (F.col("y") <= y2) & (F.col("y") + F.col("h") >= y1))
    return spatial_join(points_in_window(points, x1, y1, x2, y2), near, tile)


def points_per_rectangle(points: DataFrame, rects: DataFrame, tile: int = 32) -> DataFrame:
    """Number of point rows inside each rectangle, 0 when none."""
    positions = weighted_positions(points).select(
        F.col("x").alias("px"), F.col("y").alias("py"), "weight")
    counts = (rectangle_point_pairs(positions, rects, tile)
              .groupBy("rect_id").agg(F.sum("weight").alias("num_points")))
    return (rects.select("rect_id").join(counts, "rect_id", "left")
            .select("rect_id", F.coalesce("num_points", F.lit(0)).cast("bigint").alias("num_points")))


# --- grid density ----------------------------------------------------------------

def grid_cell_counts(points: DataFrame, side: int = 20, cells: int = 500) -> DataFrame:
    """Point rows per occupied cell of a ``cells x cells`` grid of ``side``
    units over ``1 .. side * cells``; points off the grid are left out."""
    extent = side * cells
    on_grid = valid_points(points).where(F.col("x").between(1, extent) & F.col("y").between(1, extent))
    cell_id = (_floor_div(F.col("y") - 1, side) * cells + _floor_div(F.col("x") - 1, side) + 1)
    return on_grid.groupBy(cell_id.alias("cell_id")).agg(F.count(F.lit(1)).alias("count"))


_OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)]


def _neighbor_ids(cell_id: Column, cells: int) -> Column:
    """Array of the ids of the cells sharing an edge or corner, on the grid."""
    row = F.floor((cell_id - 1) / cells)
    col = F.pmod(cell_id - 1, F.lit(cells))
    ids = []
    for dr, dc in _OFFSETS:
        r, c = row + dr, col + dc
        inside = (r >= 0) & (r < cells) & (c >= 0) & (c < cells)
        ids.append(F.when(inside, (r * cells + c + 1).cast("bigint")))
    return F.filter(F.array(*ids), lambda v: v.isNotNull())


def _neighbor_number(cell_id: Column, cells: int) -> Column:
    row = F.floor((cell_id - 1) / cells)
    col = F.pmod(cell_id - 1, F.lit(cells))
    rows = 1 + F.when(row > 0, 1).otherwise(0) + F.when(row < cells - 1, 1).otherwise(0)
    cols = 1 + F.when(col > 0, 1).otherwise(0) + F.when(col < cells - 1, 1).otherwise(0)
    return rows * cols - 1


def relative_density(points: DataFrame, side: int = 20, cells: int = 500) -> DataFrame:
    """Each occupied cell's count divided by the mean count of its grid
    neighbours (empty ones count 0); 0 when all neighbours are empty.

    Every occupied cell sends its count to its neighbours; the sums are a
    partial aggregation, then one join brings them to the occupied cells.
    """
    counts = grid_cell_counts(points, side, cells)
    sent = (counts.select(F.explode(_neighbor_ids(F.col("cell_id"), cells)).alias("cell_id"),
                          F.col("count").alias("sent"))
            .groupBy("cell_id").agg(F.sum("sent").alias("neighbor_sum")))
    nn = _neighbor_number(F.col("cell_id"), cells)
    total = F.coalesce(F.col("neighbor_sum"), F.lit(0))
    density = F.when(total > 0, F.col("count") / (total / nn)).otherwise(F.lit(0.0))
    return (counts.join(sent, "cell_id", "left")
            .select("cell_id", "count", density.cast("double").alias("density")))


def top_dense_cells(density: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` cells with the highest density, ties to the smaller id."""
    top = density.orderBy(F.desc("density"), F.asc("cell_id")).limit(k)
    order = Window.orderBy(F.desc("density"), F.asc("cell_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "cell_id", "density")


def top_cell_neighbors(density: DataFrame, k: int = 50, cells: int = 500) -> DataFrame:
    """Density of every grid neighbour of the ``k`` densest cells (0 when
    empty).  Only the at most ``8 k`` neighbour ids meet the density table,
    as a broadcast lookup."""
    top = top_dense_cells(density, k)
    nbrs = top.select("cell_id", F.explode(_neighbor_ids(F.col("cell_id"), cells)).alias("neighbor_id"))
    known = (density.select(F.col("cell_id").alias("neighbor_id"), F.col("density").alias("nd"))
             .join(F.broadcast(nbrs.select("neighbor_id").distinct()), "neighbor_id"))
    return (nbrs.join(known, "neighbor_id", "left")
            .select("cell_id", "neighbor_id",
                    F.coalesce("nd", F.lit(0.0)).alias("neighbor_density")))


# --- distance neighbours and outliers ---------------------------------------------

def cell_keys(side: int) -> list[Column]:
    return [_floor_div(F.col("x"), side).alias("cx"), _floor_div(F.col("y"), side).alias("cy")]


def radius_neighbor_counts(points: DataFrame, r: int = 25) -> DataFrame:
    """One row per point row: ``x, y, neighbors`` within distance ``r``.

    The work per position follows the circle's edge at every radius."""
    counted = position_neighbor_counts(weighted_positions(points), r)
    return expand_by_weight(counted.select("x", "y", "neighbors", "weight"))


def cell_side_within(r: int) -> int:
    """Largest cell side whose integer points are all within ``r`` of each
    other: ``2 (s - 1)^2 <= r^2``."""
    s = int(math.floor(r / math.sqrt(2))) + 1
    while 2 * (s - 1) ** 2 > r * r:
        s -= 1
    while 2 * s ** 2 <= r * r:
        s += 1
    return max(s, 1)


def _within_counts(probes: DataFrame, keyed: DataFrame, cell_counts: DataFrame,
                   r: int, side: int) -> DataFrame:
    """``x, y, within`` for the positions in ``probes`` (which carry their
    cell ``cx, cy``): the number of point rows of ``keyed`` within ``r``,
    the probing position's own rows included.

    Each probe visits the cells that can hold a neighbour.  A cell entirely
    within ``r`` of the probe adds its row count; only cells cut by the
    circle are checked point by point.
    """
    reach = -(-r // side)
    rr = int(r) * int(r)
    offsets = []
    for dx in range(-reach, reach + 1):
        for dy in range(-reach, reach + 1):
            gx = 0 if dx == 0 else (abs(dx) - 1) * side + 1
            gy = 0 if dy == 0 else (abs(dy) - 1) * side + 1
            if gx * gx + gy * gy <= rr:
                offsets.append(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")))
    visits = (probes.select("x", "y", "cx", "cy", F.explode(F.array(*offsets)).alias("o"))
              .select("x", "y", (F.col("cx") + F.col("o.dx")).alias("px"),
                      (F.col("cy") + F.col("o.dy")).alias("py")))
    # Farthest and nearest point of the visited cell's box from (x, y).
    lo_x, lo_y = F.col("px") * side, F.col("py") * side
    hi_x, hi_y = lo_x + (side - 1), lo_y + (side - 1)
    far_x = F.greatest(F.abs(F.col("x") - lo_x), F.abs(F.col("x") - hi_x))
    far_y = F.greatest(F.abs(F.col("y") - lo_y), F.abs(F.col("y") - hi_y))
    near_x = F.greatest(lo_x - F.col("x"), F.col("x") - hi_x, F.lit(0))
    near_y = F.greatest(lo_y - F.col("y"), F.col("y") - hi_y, F.lit(0))
    classified = visits.select(
        "x", "y", "px", "py",
        F.when(far_x * far_x + far_y * far_y <= rr, "full")
         .when(near_x * near_x + near_y * near_y > rr, "none")
         .otherwise("partial").alias("cover"))
    counts = cell_counts.select(F.col("cx").alias("px"), F.col("cy").alias("py"), "cell_rows")
    full = (classified.where(F.col("cover") == "full").join(counts, ["px", "py"])
            .select("x", "y", F.col("cell_rows").alias("n")))
    others = keyed.select(F.col("x").alias("ox"), F.col("y").alias("oy"),
                          F.col("weight").alias("ow"), F.col("cx").alias("px"),
                          F.col("cy").alias("py"))
    close = ((F.col("x") - F.col("ox")) * (F.col("x") - F.col("ox"))
             + (F.col("y") - F.col("oy")) * (F.col("y") - F.col("oy"))) <= F.lit(rr)
    partial = (classified.where(F.col("cover") == "partial").join(others, ["px", "py"])
               .where(close).select("x", "y", F.col("ow").alias("n")))
    return full.unionByName(partial).groupBy("x", "y").agg(F.sum("n").alias("within"))


def _keyed_cells(positions: DataFrame, side: int) -> tuple[DataFrame, DataFrame]:
    keyed = positions.select("x", "y", "weight", *cell_keys(side))
    cell_counts = keyed.groupBy("cx", "cy").agg(F.sum("weight").alias("cell_rows"))
    return keyed, cell_counts


def position_neighbor_counts_by_cover(positions: DataFrame, r: int) -> DataFrame:
    """For weighted positions, the number of other point rows within
    Euclidean distance ``r`` of each row there.

    Cells are chosen so that their points are all within ``r`` of each other.
    Whole cells inside the circle count by their row count, so the work per
    position follows the circle's boundary, not its area."""
    if r <= 0:
        return positions.select("x", "y", "weight", (F.col("weight") - 1).alias("neighbors"))
    side = cell_side_within(r)
    keyed, cell_counts = _keyed_cells(positions, side)
    within = _within_counts(keyed, keyed, cell_counts, r, side)
    return (positions.join(within, ["x", "y"])
            .select("x", "y", "weight", (F.col("within") - 1).alias("neighbors")))


def position_neighbor_counts_by_tile(positions: DataFrame, r: int, side: int = 1000) -> DataFrame:
    """The same counts for a small ``r``, with little more than one row shuffled
    for each position.

    Every position goes to its own tile and to the others within ``r`` of it.
    There the positions are sorted row by row, and each row of a circle is a
    range of them, whose weight is the difference of two running sums.  A tile
    holds at most ``(side + 2 r)^2`` positions, however dense the points are.
    """
    def count(tile: pd.DataFrame) -> pd.DataFrame:
        width = tile["x"].max() - tile["x"].min() + 2 * r + 1
        tile = tile.assign(at=(tile["y"] - tile["y"].min()) * width + tile["x"] - tile["x"].min() + r).sort_values("at")
        at, total = tile["at"].to_numpy(), np.concatenate([[0], tile["weight"].to_numpy().cumsum()])
        home = tile[tile["home"]]
        within = np.zeros(len(home), dtype="int64")
        for dy in range(-r, r + 1):
            half, middle = math.isqrt(r * r - dy * dy), home["at"].to_numpy() + dy * width
            within += total[np.searchsorted(at, middle + half, "right")] - total[np.searchsorted(at, middle - half, "left")]
        return home[["x", "y", "weight"]].assign(neighbors=within - 1)

    near = {c: F.sequence(_floor_div(F.col(c) - r, side), _floor_div(F.col(c) + r, side)) for c in ("x", "y")}
    spread = (positions.select("x", "y", "weight", F.explode(near["x"]).alias("tx"), near["y"].alias("_ty"))
              .select("x", "y", "weight", "tx", F.explode("_ty").alias("ty"))
              .withColumn("home", (F.col("tx") == _floor_div(F.col("x"), side)) & (F.col("ty") == _floor_div(F.col("y"), side))))
    return spread.groupBy("tx", "ty").applyInPandas(count, "x bigint, y bigint, weight bigint, neighbors bigint")


def position_neighbor_counts(positions: DataFrame, r: int) -> DataFrame:
    """``x, y, weight, neighbors`` of weighted positions: the other point rows
    within distance ``r``, by tiles while these stay small."""
    by = position_neighbor_counts_by_tile if 0 < r <= 100 else position_neighbor_counts_by_cover
    return by(positions, r)


def outlier_positions(positions: DataFrame, r: int, k: int) -> DataFrame:
    """Weighted positions whose rows have fewer than ``k`` other rows within
    distance ``r``.

    Cells are chosen so that all points of a cell are within ``r`` of each
    other; a cell holding more than ``k`` rows has no outlier and is never
    probed point by point.  Only positions of sparse cells probe their
    surroundings (whole cells inside the circle by count, cells cut by it
    point by point).
    """
    if r <= 0:
        return positions.where(F.col("weight") - 1 < k)
    side = cell_side_within(r)
    keyed, cell_counts = _keyed_cells(positions, side)
    sparse = (keyed.join(cell_counts.where(F.col("cell_rows") <= k), ["cx", "cy"])
              .select("x", "y", "weight", "cx", "cy"))
    within = _within_counts(sparse, keyed, cell_counts, r, side)
    return (sparse.select("x", "y", "weight").join(within, ["x", "y"], "left")
            .where(F.coalesce(F.col("within"), F.lit(0)) - 1 < k)
            .select("x", "y", "weight"))


def distance_outliers(points: DataFrame, r: int = 6000, k: int = 50) -> DataFrame:
    """Point rows with fewer than ``k`` other point rows within distance ``r``."""
    return expand_by_weight(outlier_positions(weighted_positions(points), r, k))
