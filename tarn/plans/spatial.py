"""Spatial jobs over the ``points`` (``x, y``) and ``rectangles``
(``rect_id, x, y, h, w``) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import density, spatial as ops
from tarn.sources.sinks import write_delimited
from tarn.sources.tables import read_table

WINDOW = (100, 100, 120, 120)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _rects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rectangles")


_VALID_CTE = """
WITH p AS (SELECT DISTINCT x AS px, y AS py FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT rect_id, x, y, w, h FROM rectangles
      WHERE rect_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
        AND h IS NOT NULL AND w IS NOT NULL)
"""


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangles paired with the distinct point positions they contain."""
    return ops.spatial_join(_points(spark, data_dir), _rects(spark, data_dir))


SPATIAL_JOIN_SQL = _VALID_CTE + """
SELECT r.rect_id, r.x, r.y, r.w, r.h, p.px, p.py
FROM r JOIN p ON p.px BETWEEN r.x AND r.x + r.w AND p.py BETWEEN r.y AND r.y + r.h
"""


def spatial_join_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spatial join for points in the window (100,100)-(120,120)."""
    return ops.spatial_join_window(_points(spark, data_dir), _rects(spark, data_dir), WINDOW)


SPATIAL_JOIN_WINDOW_SQL = _VALID_CTE + """
SELECT r.rect_id, r.x, r.y, r.w, r.h, p.px, p.py
FROM r JOIN p ON p.px BETWEEN r.x AND r.x + r.w AND p.py BETWEEN r.y AND r.y + r.h
WHERE p.px BETWEEN 100 AND 120 AND p.py BETWEEN 100 AND 120
"""


def spatial_join_window_job(spark: SparkSession, points_dir: str, rects_dir: str,
                            out_dir: str, window: tuple[int, int, int, int] = WINDOW) -> None:
    """The whole windowed join: Parquet files in, tab-separated pairs out."""
    pairs = ops.spatial_join_window(spark.read.parquet(points_dir),
                                    spark.read.parquet(rects_dir), window)
    write_delimited(pairs, out_dir, order_by=["rect_id", "px", "py"])


def points_per_rectangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows inside every rectangle."""
    return ops.points_per_rectangle(_points(spark, data_dir), _rects(spark, data_dir))


POINTS_PER_RECTANGLE_SQL = """
WITH p AS (SELECT x AS px, y AS py FROM points WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT r.rect_id, count(p.px) AS num_points
FROM rectangles r LEFT JOIN p
  ON p.px BETWEEN r.x AND r.x + r.w AND p.py BETWEEN r.y AND r.y + r.h
GROUP BY r.rect_id
"""


def grid_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows per occupied cell of the 500 x 500 grid of 20-unit cells."""
    return ops.grid_cell_counts(_points(spark, data_dir))


_CELLS_CTE = """
WITH g AS (
  SELECT CAST(floor((y - 1) / 20) * 500 + floor((x - 1) / 20) + 1 AS BIGINT) AS cell_id
  FROM points WHERE x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000),
c AS (SELECT cell_id, count(*) AS count FROM g GROUP BY cell_id)
"""

GRID_CELL_COUNTS_SQL = _CELLS_CTE + "SELECT cell_id, count FROM c"

_DENSITY_CTE = _CELLS_CTE + """,
rc AS (SELECT cell_id, count, (cell_id - 1) // 500 AS r, (cell_id - 1) % 500 AS q FROM c),
nb AS (
  SELECT a.cell_id, a.count,
         (CASE WHEN a.r > 0 THEN 1 ELSE 0 END + 1 + CASE WHEN a.r < 499 THEN 1 ELSE 0 END)
       * (CASE WHEN a.q > 0 THEN 1 ELSE 0 END + 1 + CASE WHEN a.q < 499 THEN 1 ELSE 0 END) - 1 AS nn,
         coalesce(sum(b.count), 0) AS nsum
  FROM rc a LEFT JOIN rc b
    ON abs(a.r - b.r) <= 1 AND abs(a.q - b.q) <= 1 AND a.cell_id <> b.cell_id
  GROUP BY a.cell_id, a.count, a.r, a.q),
d AS (
  SELECT cell_id, count,
         CASE WHEN nsum > 0 THEN count / (nsum / nn) ELSE 0.0 END::DOUBLE AS density
  FROM nb)
"""


def relative_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density index of every occupied cell."""
    return ops.relative_density(_points(spark, data_dir))


RELATIVE_DENSITY_SQL = _DENSITY_CTE + "SELECT cell_id, count, density FROM d"


def top_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 cells with the highest density index."""
    return ops.top_dense_cells(ops.relative_density(_points(spark, data_dir)), 50)


TOP_DENSE_CELLS_SQL = _DENSITY_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY density DESC, cell_id ASC) AS INTEGER) AS rank,
         cell_id, density FROM d)
WHERE rank <= 50
"""


def top_cell_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density index of every neighbour of the 50 densest cells."""
    return ops.top_cell_neighbors(ops.relative_density(_points(spark, data_dir)), 50)


TOP_CELL_NEIGHBORS_SQL = _DENSITY_CTE + """,
t AS (SELECT cell_id FROM d ORDER BY density DESC, cell_id ASC LIMIT 50),
n AS (
  SELECT t.cell_id, ((t.cell_id - 1) // 500 + dr) * 500 + ((t.cell_id - 1) % 500 + dq) + 1 AS neighbor_id,
         (t.cell_id - 1) // 500 + dr AS r, (t.cell_id - 1) % 500 + dq AS q
  FROM t, (SELECT unnest([-1, 0, 1]) AS dr), (SELECT unnest([-1, 0, 1]) AS dq)
  WHERE NOT (dr = 0 AND dq = 0))
SELECT n.cell_id, CAST(n.neighbor_id AS BIGINT) AS neighbor_id,
       coalesce(d.density, 0.0) AS neighbor_density
FROM n LEFT JOIN d ON d.cell_id = n.neighbor_id
WHERE n.r BETWEEN 0 AND 499 AND n.q BETWEEN 0 AND 499
"""


def density_report(spark: SparkSession, data_dir: str, top_dir: str, neighbors_dir: str) -> None:
    """The density job's outputs: the top 50 cells with their index and the
    index of each of their neighbours."""
    density = ops.relative_density(_points(spark, data_dir))
    write_delimited(ops.top_dense_cells(density, 50), top_dir, order_by=["rank"])
    write_delimited(ops.top_cell_neighbors(density, 50), neighbors_dir,
                    order_by=["cell_id", "neighbor_id"])


def radius_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each point row, the other point rows within distance 25."""
    return ops.radius_neighbor_counts(_points(spark, data_dir), 25)


def _pairs_within_sql(r: int) -> str:
    return f"""
WITH p AS (SELECT row_number() OVER () AS rid, x, y FROM points
           WHERE x IS NOT NULL AND y IS NOT NULL),
n AS (
  SELECT a.rid, a.x, a.y, count(*) - 1 AS neighbors
  FROM p a JOIN p b
    ON b.x BETWEEN a.x - {r} AND a.x + {r}
   AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {r * r}
  GROUP BY a.rid, a.x, a.y)
"""


RADIUS_NEIGHBOR_COUNTS_SQL = _pairs_within_sql(25) + "SELECT x, y, neighbors FROM n"


def distance_outliers(spark: SparkSession, data_dir: str, r: int = 6000, k: int = 50) -> DataFrame:
    """Point rows with fewer than k = 50 other rows within r = 6000."""
    return ops.distance_outliers(_points(spark, data_dir), r, k)


DISTANCE_OUTLIERS_SQL = _pairs_within_sql(6000) + "SELECT x, y FROM n WHERE neighbors < 50"


def distance_outliers_job(spark: SparkSession, points_dir: str, out_dir: str,
                          r: int = 6000, k: int = 50) -> None:
    """The outlier job: read points, write the outliers, replacing any
    earlier output in ``out_dir``."""
    outliers = ops.distance_outliers(spark.read.parquet(points_dir), r, k)
    write_delimited(outliers, out_dir, sep=",", mode="overwrite")


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense cluster of every position, or none for noise (r = 40, k = 50)."""
    return density.density_clusters(_points(spark, data_dir), r=40, k=50)


def spatial_join_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed spatial join for all query windows at once."""
    return ops.spatial_join_windows(_points(spark, data_dir), _rects(spark, data_dir), read_table(spark, data_dir, "query_windows"))


SPATIAL_JOIN_WINDOWS_SQL = _VALID_CTE + """
SELECT q.window_id, r.rect_id, r.x, r.y, r.w, r.h, p.px, p.py
FROM query_windows q JOIN p ON p.px BETWEEN q.x1 AND q.x2 AND p.py BETWEEN q.y1 AND q.y2
JOIN r ON p.px BETWEEN r.x AND r.x + r.w AND p.py BETWEEN r.y AND r.y + r.h
"""
