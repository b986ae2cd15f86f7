"""Segments of similar buyers, by how often they buy and how much they spend each time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.clustering import nearest_centroid
from tarn.session import stored


def buyer_habits(tx: DataFrame) -> DataFrame:
    """``id, num_transactions, total_sum, often, much`` of every buyer whose
    totals sum to more than 0: the logarithms of the number of purchases and of
    the mean spent on one."""
    buyers = (tx.where("cust_id is not null").groupBy(F.col("cust_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("num_transactions"), F.sum("trans_total").alias("total_sum")).where("total_sum > 0"))
    return buyers.withColumns({"often": F.ln("num_transactions"), "much": F.ln(F.col("total_sum") / F.col("num_transactions"))})


def place_buyers(habits: DataFrame, segments: DataFrame) -> DataFrame:
    """``id, num_transactions, total_sum, segment``: each buyer's nearest segment.

    ``segments`` is the small table that ``find_segments`` returns; buyers who
    came after it was made are placed by the same centres and scales.
    """
    known = segments.collect()
    if not known:
        return habits.select("id", "num_transactions", "total_sum", F.lit(None).cast("int").alias("segment"))
    (scale,) = {(r["often_mean"], r["often_scale"], r["much_mean"], r["much_scale"]) for r in known}
    x, y = (F.col("often") - scale[0]) * scale[1], (F.col("much") - scale[2]) * scale[3]
    nearest = nearest_centroid([(r["segment"], r["often"], r["much"]) for r in known], x, y)
    return habits.select("id", "num_transactions", "total_sum", nearest["id"].cast("int").alias("segment"))


def find_segments(habits: DataFrame, k: int = 6, starts: int = 6) -> DataFrame:
    """One row for each of ``k`` segments, the best spenders first: ``segment``,
    its centre ``often, much``, and the mean and scale of both coordinates.

    Buyers are points whose coordinates are brought to mean 0 and variance 1.
    Those with the same habits are one weighted point.  k-means runs from
    ``starts`` random beginnings, and the split with the lowest cost is kept.  With
    at most ``k`` different points each is a segment.
    """
    spark = habits.sparkSession
    schema = "segment int, often double, much double, often_mean double, often_scale double, much_mean double, much_scale double"
    m = habits.agg(F.avg("often"), F.stddev_pop("often"), F.avg("much"), F.stddev_pop("much")).first()
    if m[0] is None:
        return spark.createDataFrame([], schema)
    scale = (m[0], 1 / m[1] if m[1] > 1e-12 else 0.0, m[2], 1 / m[3] if m[3] > 1e-12 else 0.0)
    points = stored(habits.select(((F.col("often") - scale[0]) * scale[1]).alias("x"), ((F.col("much") - scale[2]) * scale[3]).alias("y"))
                    .groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("weight")), "habits")
    few = points.limit(k + 1).collect()
    if len(few) <= k:
        centres = [(r["x"], r["y"]) for r in few]
    else:
        vectors = points.select(array_to_vector(F.array("x", "y")).alias("features"), "weight").persist()
        models = [KMeans(k=k, seed=seed, maxIter=60, tol=1e-4, weightCol="weight").fit(vectors) for seed in range(starts)]
        vectors.unpersist()
        centres = [tuple(map(float, c)) for c in min(models, key=lambda model: model.summary.trainingCost).clusterCenters()]
    unordered = spark.createDataFrame([(i, *c, *scale) for i, c in enumerate(centres)], schema)
    spent = place_buyers(habits, unordered).groupBy("segment").agg(F.avg("total_sum").alias("mean")).collect()
    order = [r["segment"] for r in sorted(spent, key=lambda r: (-r["mean"], r["segment"]))]
    return spark.createDataFrame([(n, *centres[i], *scale) for n, i in enumerate(order, 1)], schema)
