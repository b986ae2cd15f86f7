import random

import pytest

from tarn.operators import spatial as ops
from tarn.plans import spatial
from tests.compare import assert_matches_sql, assert_same_rows

ORACLES = [
    (spatial.spatial_join, spatial.SPATIAL_JOIN_SQL),
    (spatial.spatial_join_window, spatial.SPATIAL_JOIN_WINDOW_SQL),
    (spatial.points_per_rectangle, spatial.POINTS_PER_RECTANGLE_SQL),
    (spatial.grid_cell_counts, spatial.GRID_CELL_COUNTS_SQL),
    (spatial.relative_density, spatial.RELATIVE_DENSITY_SQL),
    (spatial.top_dense_cells, spatial.TOP_DENSE_CELLS_SQL),
    (spatial.top_cell_neighbors, spatial.TOP_CELL_NEIGHBORS_SQL),
    (spatial.radius_neighbor_counts, spatial.RADIUS_NEIGHBOR_COUNTS_SQL),
    (spatial.distance_outliers, spatial.DISTANCE_OUTLIERS_SQL),
    (spatial.spatial_join_windows, spatial.SPATIAL_JOIN_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def _brute_pairs(points, rects):
    pos = {(x, y) for x, y in points if x is not None and y is not None}
    out = []
    for rid, x, y, h, w in rects:
        if None in (rid, x, y, h, w):
            continue
        for px, py in pos:
            if x <= px <= x + w and y <= py <= y + h:
                out.append((rid, x, y, w, h, px, py))
    return out


@pytest.mark.parametrize("tile", [1, 3, 32, 1000])
def test_tiled_join_equals_brute_force(spark, tile):
    rng = random.Random(tile)
    points = [(rng.randint(-5, 60), rng.randint(-5, 60)) for _ in range(300)]
    points += [(10, 10)] * 5 + [(None, 3), (4, None)]
    rects = [(i, rng.randint(-3, 50), rng.randint(-3, 50), rng.randint(0, 12), rng.randint(-1, 9))
             for i in range(1, 80)]
    rects += [(200, 10, 10, 0, 0), (201, 10, 10, None, 1), (202, 0, 0, 3, 40)]
    pdf = spark.createDataFrame(points, "x long, y long")
    rdf = spark.createDataFrame(rects, "rect_id long, x long, y long, h long, w long")
    assert_same_rows(ops.spatial_join(pdf, rdf, tile).collect(), _brute_pairs(points, rects))
    counts = {r.rect_id: r.num_points for r in ops.points_per_rectangle(pdf, rdf, tile).collect()}
    for rid, x, y, h, w in rects:
        want = 0 if None in (x, y, h, w) else sum(
            1 for px, py in points if px is not None and py is not None
            and x <= px <= x + w and y <= py <= y + h)
        assert counts[rid] == want


def _brute_neighbors(points, r):
    pts = [(x, y) for x, y in points if x is not None and y is not None]
    return [(x, y, sum(1 for a, b in pts if (a - x) ** 2 + (b - y) ** 2 <= r * r) - 1)
            for x, y in pts]


@pytest.mark.parametrize("r,k", [(0, 1), (1, 1), (5, 2), (7, 3), (25, 4), (60, 10)])
def test_outliers_equal_brute_force(spark, r, k):
    rng = random.Random(r * 31 + k)
    points = [(rng.randint(1, 100), rng.randint(1, 100)) for _ in range(150)]
    points += [(1, 1), (4, 5), (100, 100), (100, 100), (50, 50), (50, 50), (50, 50),
               (5000, 5000), (None, 1)]
    pdf = spark.createDataFrame(points, "x long, y long")
    brute = _brute_neighbors(points, r)
    assert_same_rows(ops.radius_neighbor_counts(pdf, r).collect(), brute)
    want = [(x, y) for x, y, n in brute if n < k]
    assert_same_rows(ops.distance_outliers(pdf, r, k).collect(), want)


def test_density_corner_and_edge_neighbours(spark):
    pts = [(1, 1), (21, 1), (1, 21), (9990, 9990), (25, 25), (41, 41)] + [(30, 30)] * 3
    pdf = spark.createDataFrame(pts, "x long, y long")
    got = {r.cell_id: r for r in ops.relative_density(pdf).collect()}
    # cell 1 is a corner with 3 neighbours holding 1 + 1 + 4 points
    assert got[1].density == pytest.approx(1 / (6 / 3))
    assert got[250000].density == 0.0


def test_weight_expansion_splits_heavy_rows(spark):
    df = spark.createDataFrame([(1, 7), (2, 1)], "x long, weight long")
    got = sorted(r.x for r in ops.expand_by_weight(df, chunk=3).collect())
    assert got == [1] * 7 + [2]


def test_top_cells_ties_and_few_cells(spark):
    # two isolated single points: both have density 0, ties go to the smaller id
    pdf = spark.createDataFrame([(5000, 5000), (100, 100), (20, 1), (21, 1)], "x long, y long")
    dens = ops.relative_density(pdf)
    top = [tuple(r) for r in ops.top_dense_cells(dens, 50).collect()]
    ids = [r[1] for r in top]
    assert len(top) == 4 and [r[0] for r in top] == [1, 2, 3, 4]
    # cells 1 (corner, 3 neighbours) and 2 (edge, 5) hold x = 20 and x = 21 and
    # see each other: densities 1 / (1 / 3) and 1 / (1 / 5)
    assert ids[:2] == [2, 1] and top[0][2] == 5.0 and top[1][2] == 3.0
    assert ids[2:] == sorted(ids[2:])
    nbrs = ops.top_cell_neighbors(dens, 2).collect()
    assert {r.cell_id for r in nbrs} == {1, 2} and len(nbrs) == 3 + 5


def test_circles_across_tiles(spark):
    # Made-up points around the origin, many of them at one position.
    rng = random.Random(8)
    points = [(rng.randint(-30, 30), rng.randint(-30, 30)) for _ in range(300)] + [(0, 0)] * 20 + [(None, 1)]
    kept = [p for p in points if None not in p]
    positions = ops.weighted_positions(spark.createDataFrame(points, "x long, y long"))
    for r in (1, 7):
        found = ops.position_neighbor_counts_by_tile(positions, r, side=10).collect()
        assert {(f["x"], f["y"]): (f["weight"], f["neighbors"]) for f in found} == {
            (x, y): (kept.count((x, y)), sum((x - a) ** 2 + (y - b) ** 2 <= r * r for a, b in kept) - 1) for x, y in kept}
        assert len(found) == len(set(kept))


def test_small_circles_send_no_position_to_every_cell(spark, capsys):
    ops.radius_neighbor_counts(spark.createDataFrame([(1, 1), (2, 2)], "x long, y long")).explain()
    assert "Join" not in capsys.readouterr().out
