"""K-means jobs over the ``points`` and ``start_centroids`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import clustering as ops
from tarn.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "start_centroids")


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point row with its nearest start centroid."""
    return ops.assign_nearest(_points(spark, data_dir), _seeds(spark, data_dir))


_ASSIGN_CTE = """
WITH p AS (SELECT row_number() OVER () AS rid, x, y FROM points
           WHERE x IS NOT NULL AND y IS NOT NULL),
a AS (
  SELECT p.rid, p.x, p.y,
         min({'d': (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y),
              'id': c.centroid_id}) AS m
  FROM p, start_centroids c GROUP BY p.rid, p.x, p.y)
"""

ASSIGN_NEAREST_SQL = _ASSIGN_CTE + "SELECT x, y, m.id AS centroid_id FROM a"


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid positions after one assignment round."""
    return ops.update_centroids(_points(spark, data_dir), _seeds(spark, data_dir))


UPDATE_CENTROIDS_SQL = _ASSIGN_CTE + """
SELECT c.centroid_id,
       CASE WHEN count(a.x) > 0 THEN sum(a.x)::DOUBLE / count(a.x) ELSE c.x END AS x,
       CASE WHEN count(a.y) > 0 THEN sum(a.y)::DOUBLE / count(a.y) ELSE c.y END AS y,
       count(a.x) AS size
FROM start_centroids c LEFT JOIN a ON a.m.id = c.centroid_id
GROUP BY c.centroid_id, c.x, c.y
"""


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round's centroids of Lloyd's k-means, at most 6 rounds."""
    return ops.kmeans(_points(spark, data_dir), _seeds(spark, data_dir), 6, 0.0)


def kmeans_job(spark: SparkSession, points_dir: str, seeds_dir: str, out_prefix: str,
               max_iter: int = 6) -> None:
    """The clustering job: write each round's centroids to
    ``<out_prefix>/iteration=<n>``."""
    rounds = ops.kmeans(spark.read.parquet(points_dir), spark.read.parquet(seeds_dir), max_iter)
    rounds.write.partitionBy("iteration").mode("errorifexists").parquet(out_prefix)


def kmeans_final_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point row with its cluster under the final centroids."""
    return ops.final_assignment(_points(spark, data_dir), _seeds(spark, data_dir), 6, 0.0)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares after every round."""
    return ops.kmeans_cost(_points(spark, data_dir), _seeds(spark, data_dir), 6, 0.0)
