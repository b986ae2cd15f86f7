"""Stream sources and sinks.

Sources: a message topic (Kafka, from the earliest offset with a cap per
batch) or a folder of files (one or more files per batch).  Sinks:

* the native file sinks (JSON, Parquet), which are exactly-once through
  their commit log, for append-only results;
* a per-batch *changelog* for stateful results (running counts): each
  micro-batch writes its output rows to ``<out>/batch_id=<n>``.  A batch
  that is run again after a failure rewrites its own folder with the same
  rows, so a restart neither loses nor doubles anything.  The current table
  is the latest row per key (update mode) or the last batch (complete mode).

Every query runs with ``trigger(availableNow=True)``: it drains what the
source holds (respecting the per-batch cap) and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Stream the files of a folder; ``file_glob`` limits which file names
    are read, ``max_files_per_trigger`` caps the files per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)


def read_table_stream(spark: SparkSession, data_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one Parquet table of a data folder: a single file or a folder of
    part files."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    rows = spark.read.parquet(path)
    first = rows.select("_metadata.file_name").first()
    if first and first[0] != f"{table}.parquet":
        return read_file_stream(spark, path, rows.schema, "parquet", max_files_per_trigger)
    return read_file_stream(spark, data_dir, rows.schema, "parquet", max_files_per_trigger,
                            f"{table}.parquet")


def write_ordered_segments(rows: DataFrame, order: str, per_file: int, path: str, per_task: int = 10_000) -> int:
    """Write ``rows`` as files of at most ``per_file`` rows for ``read_file_stream``
    to read in ascending ``order``; returns the number of files.

    A file stream takes the oldest file first, and tasks finish in any order.
    So the files get modification times one second apart, in the order of their
    rows.  A task writes about ``per_task`` rows or one file, whichever is more,
    and only its last file is not full.
    """
    spark = rows.sparkSession
    parts = max(1, -(-rows.count() // max(per_file, per_task)))
    (rows.repartitionByRange(parts, order).sortWithinPartitions(order)
     .write.option("maxRecordsPerFile", per_file).parquet(path))
    files = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min(order).alias("first"), F.max(order).alias("last")).orderBy("first", "last").collect())
    hadoop = spark._jvm.org.apache.hadoop.fs
    store = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for i, row in enumerate(files):
        store.setTimes(hadoop.Path(spark._jvm.java.net.URI(row["file"])), 1_000_000_000_000 + 1000 * i, -1)
    return len(files)


def read_in_order(rows: DataFrame, order: str, per_file: int, path: str, batches: int | None = None) -> DataFrame:
    """Stream ``rows`` in ascending ``order``, staged as files below ``path``.

    A batch takes one file of at most ``per_file`` rows.  With ``batches`` it
    takes as many files as drain them all in at most that many batches: each
    batch also reads and writes state, which costs the same for few rows as for
    many, so a long backlog must not mean many batches.
    """
    files = write_ordered_segments(rows, order, per_file, path)
    return read_file_stream(rows.sparkSession, path, rows.schema, "parquet", -(-files // batches) or 1 if batches else 1)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_per_batch: int = 20, group: str | None = None) -> DataFrame:
    """Subscribe to a topic from the earliest offset, at most
    ``max_per_batch`` messages per micro-batch, in the layout of the feed
    table (``msg_offset, msg_shard, msg_ts, msg_key, payload``).  Needs the
    Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("maxOffsetsPerTrigger", max_per_batch))
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select(F.col("offset").alias("msg_offset"),
                                F.col("partition").alias("msg_shard"),
                                F.col("timestamp").alias("msg_ts"),
                                F.col("key").alias("msg_key"), F.col("value").alias("payload"))


#: Spark's setting for the way in which streams write their logs.
LOG_FILES = "spark.sql.streaming.checkpointFileManagerClass"


@contextmanager
def quick_local_logs(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Let streams that run meanwhile write their logs without starting processes.

    Each batch adds small files to the logs in its checkpoint and output folder.
    On a local disk Spark's default way starts several processes for each file,
    which takes longer than the work of a small batch.  Where one of ``paths`` is
    in another store, or the session names a way itself, nothing changes.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    local = all(hadoop.Path(p).getFileSystem(conf).getUri().getScheme() == "file" for p in paths)
    if not local or spark.conf.get(LOG_FILES, None):
        yield
        return
    spark.conf.set(LOG_FILES, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        spark.conf.unset(LOG_FILES)


def run_until_drained(*writers: DataStreamWriter) -> list[StreamingQuery]:
    """Start each query with an available-now trigger and wait for all; if one
    fails, the others stop."""
    queries: list[StreamingQuery] = []
    try:
        for w in writers:
            queries.append(w.trigger(availableNow=True).start())
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()
    return queries


def file_sink(stream: DataFrame, fmt: str, path: str, checkpoint: str,
              options: dict[str, str] | None = None) -> DataStreamWriter:
    """An exactly-once append sink writing ``fmt`` files under ``path``."""
    return (stream.writeStream.format(fmt).outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .options(**(options or {})))


def _changelog_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def changelog_sink(stream: DataFrame, path: str, checkpoint: str,
                   mode: str = "update") -> DataStreamWriter:
    """A sink that writes every micro-batch's result rows to their own
    ``batch_id`` folder."""
    return (stream.writeStream.outputMode(mode).foreachBatch(_changelog_batch(path))
            .option("checkpointLocation", checkpoint))


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """The current table of an update-mode changelog: for each key, the
    values written by the latest batch that touched it."""
    log = spark.read.parquet(path)
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def last_batch(spark: SparkSession, path: str) -> DataFrame:
    """The current table of a complete-mode changelog: the last batch."""
    log = spark.read.parquet(path)
    top = log.agg(F.max("batch_id").alias("_last"))
    return log.join(F.broadcast(top), log["batch_id"] == top["_last"]).drop("_last", "batch_id")
