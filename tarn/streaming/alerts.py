"""Alerts on purchases far above what the same buyer spent before, from a stream.

The state is a log of sums per buyer.  The folder of batch ``n`` (from 1) holds
the sums over as many batches, up to ``n``, as the lowest set bit of ``n`` says.
Any number of first batches is then covered by a few folders, none is ever
changed by a later batch, and all of them hold each purchase a few times at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.streaming import io

ALERTS = "trans_id bigint, cust_id bigint, trans_total double, num_earlier bigint, avg_earlier double"
SUMS = "cust_id bigint, purchases bigint, spent decimal(34,6), last_id bigint"


def _folders(last: int, first: int = 0) -> list[int]:
    """The folders that together cover the batches after ``first`` up to ``last``."""
    found = []
    while last > first:
        found.append(last)
        last &= last - 1
    return found


def _sums(spark: SparkSession, state_dir: str, folders: list[int]) -> DataFrame:
    paths = [f"{state_dir}/upto={n}" for n in folders]
    return spark.read.schema(SUMS).parquet(*paths) if paths else spark.createDataFrame([], SUMS)


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("cust_id").agg(F.sum("purchases").alias("purchases"), F.sum("spent").cast("decimal(34,6)").alias("spent"),
                                       F.max("last_id").alias("last_id"))


def new_purchases(tx: DataFrame, known: DataFrame) -> DataFrame:
    """The purchases of a batch that no earlier batch held, each once, with the
    buyer's sums ``purchases`` and ``spent`` from those batches.

    Purchases arrive by ascending id, so a repeated one has an id not above the
    buyer's last.  Purchases without a buyer or a finite total are ignored.
    """
    amount = F.col("trans_total").try_cast("decimal(24,6)")
    rows = tx.select("trans_id", "cust_id", "trans_total").where(F.col("trans_id").isNotNull() & F.col("cust_id").isNotNull() & amount.isNotNull())
    # The amount, wider than the total that it comes from, is added once the rows have moved.
    return (rows.dropDuplicates(["trans_id"]).join(known, "cust_id", "left").where("last_id is null or trans_id > last_id").drop("last_id")
            .withColumn("amount", amount)
            .fillna({"purchases": 0}).withColumn("spent", F.coalesce("spent", F.lit(0).cast("decimal(34,6)"))))


def _sums_before(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds the earlier purchases with the same ``keys`` to ``purchases`` and ``spent``."""
    earlier = Window.partitionBy(*keys).orderBy("trans_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns({"purchases": F.col("purchases") + F.count(F.lit(1)).over(earlier),
                             "spent": (F.col("spent") + F.coalesce(F.sum("amount").over(earlier), F.lit(0))).cast("decimal(34,6)")})


def _sums_before_by_stretch(rows: DataFrame, stretch: int) -> DataFrame:
    """The same sums per buyer, taken within stretches of ``stretch`` ids and then
    over the stretches, so that the purchases of one buyer fill many tasks."""
    rows = rows.withColumn("stretch", F.floor(F.col("trans_id") / F.lit(stretch)))
    totals = rows.groupBy("cust_id", "stretch").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    before = Window.partitionBy("cust_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("cust_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
                            F.coalesce(F.sum("total").over(before), F.lit(0)).alias("total"))
    moved = rows.join(offsets, ["cust_id", "stretch"]).withColumns(
        {"purchases": F.col("purchases") + F.col("n"), "spent": (F.col("spent") + F.col("total")).cast("decimal(34,6)")})
    return _sums_before(moved, "cust_id", "stretch").drop("stretch", "n", "total")


def purchase_alerts(purchases: DataFrame, at_least: int, factor: int, stretch: int = 10_000) -> DataFrame:
    """Purchases above ``factor`` times the mean of at least ``at_least`` earlier ones.

    ``purchases`` lie together by buyer, so running sums need no further exchange.
    Only the purchases of buyers with more than ``stretch`` of them are dealt out
    again.  Such buyers are fewer than one in ``stretch`` purchases, a safe broadcast.
    Amounts are added as decimals: no order of adding changes a sum.
    """
    busy = F.broadcast(purchases.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > stretch).select("cust_id"))
    summed = (_sums_before(purchases.join(busy, "cust_id", "left_anti"), "cust_id")
              .unionByName(_sums_before_by_stretch(purchases.join(busy, "cust_id", "left_semi"), stretch)))
    judged = summed.where((F.col("purchases") >= at_least) & (F.col("amount") * F.col("purchases").cast("decimal(12,0)")
                                                              > F.col("spent") * F.lit(factor).cast("decimal(3,0)")))
    return judged.select("trans_id", "cust_id", "trans_total", F.col("purchases").alias("num_earlier"),
                         (F.col("spent").cast("double") / F.col("purchases")).alias("avg_earlier"))


def purchase_alerts_stream(tx: DataFrame, out_dir: str, state_dir: str, checkpoint_dir: str,
                           at_least: int = 5, factor: int = 10) -> None:
    """Append the alerts of every batch to ``out_dir``.

    ``tx`` must bring the purchases by ascending ``trans_id``.  A batch that runs
    again after a failure reads the same state and rewrites only its own folders,
    so a restart neither loses nor repeats an alert.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, batch_id + 1
        purchases = new_purchases(batch, _added(_sums(spark, state_dir, _folders(n - 1)))).persist()
        try:
            purchase_alerts(purchases, at_least, factor).hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
            own = purchases.select("cust_id", F.lit(1).cast("bigint").alias("purchases"), F.col("amount").cast("decimal(34,6)").alias("spent"),
                                   F.col("trans_id").alias("last_id"))
            recent = _sums(spark, state_dir, _folders(n - 1, n & (n - 1)))
            _added(own.unionByName(recent)).write.mode("overwrite").parquet(f"{state_dir}/upto={n}")
        finally:
            purchases.unpersist()

    io.run_until_drained(tx.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/alerts"))


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(out_dir).select("trans_id", "cust_id", "trans_total", "num_earlier", "avg_earlier")
