import random

import numpy as np
import pytest

from tarn.operators import clustering as ops
from tarn.plans import clustering
from tests.compare import assert_matches_sql, assert_same_rows

ORACLES = [
    (clustering.assign_nearest, clustering.ASSIGN_NEAREST_SQL),
    (clustering.update_centroids, clustering.UPDATE_CENTROIDS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def _brute(points, seeds, max_iter):
    pts = np.array([(x, y) for x, y in points if x is not None and y is not None], dtype=float)
    ids = [s[0] for s in seeds]
    cur = np.array([(s[1], s[2]) for s in seeds], dtype=float)
    rounds, costs = [], []
    for it in range(1, max_iter + 1):
        d = ((pts[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        costs.append((it - 1, float(d.min(axis=1).sum()), len(set(near))))
        new = cur.copy()
        rows = []
        for j, cid in enumerate(ids):
            mask = near == j
            if mask.any():
                new[j] = pts[mask].mean(axis=0)
            rows.append((it, cid, new[j][0], new[j][1], int(mask.sum()),
                         bool((new[j] != cur[j]).any())))
        rounds += rows
        moved = any(r[5] for r in rows)
        cur = new
        if not moved:
            break
    d = ((pts[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2)
    costs.append((len(rounds) // len(ids), float(d.min(axis=1).sum()), len(set(d.argmin(axis=1)))))
    final = [(x, y, ids[j]) for (x, y), j in zip(pts.astype(int).tolist(), d.argmin(axis=1))]
    return rounds, costs, final


@pytest.mark.parametrize("max_iter", [1, 6, 40])
def test_kmeans_equals_brute_force(spark, max_iter):
    rng = random.Random(max_iter)
    points = [(rng.randint(1, 200), rng.randint(1, 200)) for _ in range(400)]
    points += [(5, 5)] * 30 + [(None, 4)]
    # the last seed lies far away and keeps an empty cluster
    seeds = [(1, 10.0, 10.0), (2, 150.0, 40.0), (3, 100.0, 180.0), (4, 90000.0, 90000.0)]
    pdf = spark.createDataFrame(points, "x long, y long")
    sdf = spark.createDataFrame(seeds, "centroid_id long, x double, y double")
    rounds, costs, final = _brute(points, seeds, max_iter)
    assert_same_rows(ops.kmeans(pdf, sdf, max_iter).collect(), rounds)
    got_costs = ops.kmeans_cost(pdf, sdf, max_iter).collect()
    assert_same_rows(got_costs, costs)
    assert all(a.cost >= b.cost - 1e-6 for a, b in zip(got_costs, got_costs[1:]))
    assert_same_rows(ops.final_assignment(pdf, sdf, max_iter).collect(), final)


def test_equal_distance_goes_to_smaller_id(spark):
    pdf = spark.createDataFrame([(5, 0)], "x long, y long")
    sdf = spark.createDataFrame([(2, 0.0, 0.0), (1, 10.0, 0.0)], "centroid_id long, x double, y double")
    assert ops.assign_nearest(pdf, sdf).first().centroid_id == 1


def test_converged_seeds_stop_after_one_round(spark):
    pdf = spark.createDataFrame([(0, 0), (2, 0), (10, 10), (12, 10)], "x long, y long")
    sdf = spark.createDataFrame([(1, 1.0, 0.0), (2, 11.0, 10.0)], "centroid_id long, x double, y double")
    rounds = ops.kmeans(pdf, sdf, 6).collect()
    assert len(rounds) == 2 and not any(r.moved for r in rounds)
    costs = ops.kmeans_cost(pdf, sdf, 6).collect()
    assert [(r.iteration, r.cost, r.clusters) for r in costs] == [(0, 4.0, 2), (1, 4.0, 2)]


def test_tolerance_stops_early(spark):
    rng = random.Random(11)
    points = [(rng.randint(1, 500), rng.randint(1, 500)) for _ in range(300)]
    pdf = spark.createDataFrame(points, "x long, y long")
    sdf = spark.createDataFrame([(1, 1.0, 1.0), (2, 500.0, 500.0), (3, 250.0, 1.0)],
                                "centroid_id long, x double, y double")
    exact = ops.kmeans(pdf, sdf, 40).collect()
    loose = ops.kmeans(pdf, sdf, 40, tol=50.0).collect()
    last = max(r.iteration for r in loose)
    assert last <= max(r.iteration for r in exact)
    assert not any(r.moved for r in loose if r.iteration == last)
    assert all(r.moved for r in loose if r.iteration == 1)
