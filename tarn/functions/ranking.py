"""Row numbers within groups that may be very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.session import checkpoint_root


def row_number_within(df: DataFrame, group: str, order: Sequence[str], out: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``group``
    in ``order`` (which must be unique within a group).

    A window partitioned by the group would rank a group holding a third of
    all rows in one task.  Here the rows are range-partitioned on
    ``(group, *order)``, so a large group spans many partitions; each
    partition numbers its sorted rows, and a table with one row per
    (partition, group) pair gives every group's offset in each partition.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [group, *order]
    checkpoint_root(df.sparkSession)
    # Partition ids and positions must be computed exactly once: both uses
    # below read the same materialised rows (adaptive execution could group
    # partitions differently in two evaluations).
    local = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    spans = (local.groupBy("_pid", group)
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_pid", group, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_pid", group])
            .withColumn(out, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_first", "_offset"))
