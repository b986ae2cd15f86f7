"""Values that often occur together in one array."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(docs: DataFrame, column: str, at_least: int = 5, percent: int = 1) -> DataFrame:
    """``items, docs, share``: every set of values of the text array ``column``
    that at least ``at_least`` rows and ``percent`` % of the rows hold.

    Nulls and repeats within a row are ignored; rows without a value don't count.
    The items of a set are in ascending order.
    """
    held = docs.select(F.array_distinct(F.array_compact(column)).alias("items")).where("size(items) > 0")
    n = held.count()
    fewest = max(at_least, -(-n * percent // 100), 1)
    if n < fewest:
        return docs.sparkSession.createDataFrame([], "items array<string>, docs bigint, share double")
    # Half a row below the limit, so that rounding the share cannot move it.
    found = FPGrowth(itemsCol="items", minSupport=(fewest - 0.5) / n).fit(held).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("docs"), (F.col("freq") / F.lit(n)).alias("share"))
