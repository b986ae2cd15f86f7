"""Access to the Parquet tables of a data folder, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters push
    down to the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
