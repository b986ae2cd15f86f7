"""Seeded synthetic points and rectangles on an integer plane.

Rows come from ``spark.range`` and a hash of ``(seed, row id, column)``, so
the same seed gives the same rows however many partitions generate them,
and the generation runs on the executors in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, salt: int, lo: int, hi: int) -> Column:
    """An integer in ``[lo, hi]`` from a hash of the seed, the row id and a
    per-column salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("bigint")


def generate_points(spark: SparkSession, n: int, extent: int = 10000, seed: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """``n`` points ``x, y`` uniform on ``1 .. extent``; repeats are possible."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(_uniform(seed, 1, 1, extent).alias("x"), _uniform(seed, 2, 1, extent).alias("y"))


def generate_rectangles(spark: SparkSession, n: int, extent: int = 10000, max_h: int = 20,
                        max_w: int = 5, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` rectangles ``rect_id, x, y, h, w``: bottom-left corner uniform on
    ``1 .. extent``, height ``1 .. max_h`` and width ``1 .. max_w``; they may
    overhang the extent."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select((F.col("id") + 1).alias("rect_id"), _uniform(seed, 3, 1, extent).alias("x"),
                      _uniform(seed, 4, 1, extent).alias("y"), _uniform(seed, 5, 1, max_h).alias("h"),
                      _uniform(seed, 6, 1, max_w).alias("w"))


def generate_centroids(spark: SparkSession, k: int = 30, extent: int = 10000,
                       seed: int = 1) -> DataFrame:
    """``k`` start centroids ``centroid_id, x, y`` (ids 1..k) at integral
    positions uniform on ``1 .. extent``, as k-means seeds."""
    return spark.range(0, k).select((F.col("id") + 1).alias("centroid_id"),
                                   _uniform(seed, 1, 1, extent).cast("double").alias("x"),
                                   _uniform(seed, 2, 1, extent).cast("double").alias("y"))
