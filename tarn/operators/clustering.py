"""Lloyd's k-means from given start centroids.

Points are collapsed to weighted positions and persisted once.  Each round
is one scan of them: the nearest centroid is a single expression over the
``k`` current centroids (inlined as literals, so it runs inside whole-stage
code generation with no join and no shuffle of points), followed by a
partial aggregation to ``k`` rows of integer sums.  Only those ``k`` rows
reach the driver, which decides whether to run another round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.spatial import valid_points, weighted_positions


def _load_centroids(centroids: DataFrame) -> list[tuple[int, float, float]]:
    """The start centroids as ``(centroid_id, x, y)``: the model itself, which
    the driver holds whatever the number of points."""
    rows = centroids.select("centroid_id", "x", "y").collect()
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


def nearest_centroid(cs: list[tuple[int, float, float]], x: Column, y: Column) -> Column:
    """Struct ``(d, id)``: squared distance to and id of the nearest
    centroid; on equal distance the smaller id wins (struct order)."""
    xd, yd = x.cast("double"), y.cast("double")
    cands = [F.struct(((xd - F.lit(cx)) * (xd - F.lit(cx)) + (yd - F.lit(cy)) * (yd - F.lit(cy)))
                      .alias("d"), F.lit(cid).cast("bigint").alias("id"))
             for cid, cx, cy in cs]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign_nearest(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every non-null point row with the id of its nearest centroid."""
    cs = _load_centroids(centroids)
    pts = valid_points(points)
    return pts.select("x", "y", nearest_centroid(cs, F.col("x"), F.col("y"))["id"].alias("centroid_id"))


def _round_stats(positions: DataFrame, cs: list[tuple[int, float, float]]):
    """Per centroid: sums of x and y, row count and summed squared distance."""
    near = nearest_centroid(cs, F.col("x"), F.col("y"))
    w = F.col("weight")
    rows = (positions.select(near.alias("n"), "x", "y", "weight")
            .groupBy(F.col("n.id").alias("id"))
            .agg(F.sum(F.col("x") * w).alias("sx"), F.sum(F.col("y") * w).alias("sy"),
                 F.sum(w).alias("size"), F.sum(F.col("n.d") * w).alias("cost"))
            .collect())
    return {int(r.id): (int(r.sx), int(r.sy), int(r.size), float(r.cost)) for r in rows}


def _updated(cs, stats):
    out = []
    for cid, cx, cy in cs:
        if cid in stats and stats[cid][2] > 0:
            sx, sy, n, _ = stats[cid]
            out.append((cid, sx / n, sy / n, n))
        else:
            out.append((cid, cx, cy, 0))
    return out


@dataclass
class KMeansRun:
    """Centroids of every round (round 0 = start) and the cost of each."""
    rounds: list[list[tuple[int, float, float, int, bool]]] = field(default_factory=list)
    costs: list[tuple[int, float, int]] = field(default_factory=list)
    final: list[tuple[int, float, float]] = field(default_factory=list)


def run_kmeans(points: DataFrame, seeds: DataFrame, max_iter: int = 6, tol: float = 0.0,
               with_costs: bool = False) -> KMeansRun:
    """Run Lloyd's rounds until no centroid moves by more than ``tol`` or
    ``max_iter`` rounds have run."""
    positions = weighted_positions(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cs = _load_centroids(seeds)
        run = KMeansRun()
        any_moved = True
        for it in range(1, max_iter + 1):
            stats = _round_stats(positions, cs)
            if with_costs:
                run.costs.append((it - 1, sum(s[3] for s in stats.values()),
                                  sum(1 for s in stats.values() if s[2] > 0)))
            new = _updated(cs, stats)
            rows, any_moved = [], False
            for (cid, ox, oy), (_, nx, ny, n) in zip(cs, new):
                shift2 = (nx - ox) ** 2 + (ny - oy) ** 2
                moved = shift2 > tol * tol if tol > 0 else (nx != ox or ny != oy)
                any_moved = any_moved or moved
                rows.append((cid, nx, ny, n, moved))
            run.rounds.append(rows)
            cs = [(cid, nx, ny) for cid, nx, ny, _, _ in rows]
            if not any_moved:
                break
        if with_costs:
            last = len(run.rounds)
            if any_moved:
                stats = _round_stats(positions, cs)
                run.costs.append((last, sum(s[3] for s in stats.values()),
                                  sum(1 for s in stats.values() if s[2] > 0)))
            else:
                run.costs.append((last, run.costs[-1][1], run.costs[-1][2]))
        run.final = cs
        return run
    finally:
        positions.unpersist()


def update_centroids(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """One assignment round: the mean position of each centroid's points;
    a centroid without points keeps its position with size 0."""
    spark = points.sparkSession
    cs = _load_centroids(centroids)
    rows = _updated(cs, _round_stats(weighted_positions(points), cs))
    return spark.createDataFrame(rows, "centroid_id bigint, x double, y double, size bigint")


def kmeans(points: DataFrame, seeds: DataFrame, max_iter: int = 6, tol: float = 0.0) -> DataFrame:
    """Every round's centroids: ``iteration, centroid_id, x, y, size, moved``."""
    run = run_kmeans(points, seeds, max_iter, tol)
    rows = [(i, cid, x, y, n, moved) for i, r in enumerate(run.rounds, start=1)
            for cid, x, y, n, moved in r]
    return points.sparkSession.createDataFrame(
        rows, "iteration int, centroid_id bigint, x double, y double, size bigint, moved boolean")


def kmeans_cost(points: DataFrame, seeds: DataFrame, max_iter: int = 6, tol: float = 0.0) -> DataFrame:
    """Within-cluster sum of squared distances for round 0 (the seeds) to
    the last round, with the number of non-empty clusters."""
    run = run_kmeans(points, seeds, max_iter, tol, with_costs=True)
    return points.sparkSession.createDataFrame(run.costs, "iteration int, cost double, clusters int")


def final_assignment(points: DataFrame, seeds: DataFrame, max_iter: int = 6,
                     tol: float = 0.0) -> DataFrame:
    """Every point row labelled with its nearest final centroid."""
    run = run_kmeans(points, seeds, max_iter, tol)
    spark: SparkSession = points.sparkSession
    final = spark.createDataFrame([(c, x, y) for c, x, y in run.final],
                                  "centroid_id bigint, x double, y double")
    return assign_nearest(points, final)
