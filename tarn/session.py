"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def scaled_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings that keep tasks near ``partition_bytes`` for an input of
    ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (at least two waves of the cores), and adaptive execution coalesces
    them where a stage turns out smaller, so each reducer's share fits in
    memory and spills seldom.  Skewed partitions above five times the
    median and above ``4 * partition_bytes`` are split.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }


def build_session(app_name: str = "tarn", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and intermediate tables below it.  If
    the setting is missing, a local session (tests, a laptop) gets a fresh
    temporary folder; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tarn-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tarn-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """The rows of ``df``, computed once and read back from the checkpoint root.

    Like a checkpoint, this cuts the plan and survives lost executors.  Unlike
    one, it also forgets the estimated size, which a join multiplies: in a loop
    of joins that estimate would soon have millions of digits.  Spark then
    knows the true size and can send small tables to all tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
