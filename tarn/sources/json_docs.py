"""JSON documents: export, import and message values.

Timestamps are written as ISO-8601 UTC text with microseconds, so a round
trip keeps every instant exactly.  Null fields are omitted on write and come
back as NULL on read with the declared schema; empty arrays are written as
``[]`` and stay empty, so missing and empty stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC"}


def write_json_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line (JSON Lines), one file per partition."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = None,
                        multi_line: bool = False) -> DataFrame:
    """Read JSON documents with a declared schema, or with one inferred in an
    extra pass over the files.

    JSON Lines files (one object per line, also a one-line top-level array)
    are read with ``multi_line=False``.  Files that each hold one document
    or one top-level array spread over many lines need ``multi_line=True``;
    each file is then parsed whole by one task, files in parallel.
    """
    reader = spark.read.options(**JSON_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    if multi_line:
        reader = reader.option("multiLine", True)
    return reader.json(path)


def document_messages(docs: DataFrame, key: str = "id",
                      fields: tuple[str, ...] = ("name", "title", "birth", "death",
                                                 "contribs", "awards")) -> DataFrame:
    """``key, value``: each document's fields as UTF-8 JSON text, null fields
    omitted, empty arrays kept."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_OPTIONS)
    return docs.select(key, value.alias("value"))


def publish_records(messages: DataFrame, fmt: str = "text", path: str | None = None,
                    options: dict[str, str] | None = None) -> None:
    """Send ``value`` rows as keyless messages.

    ``fmt="kafka"`` writes to a topic (``options`` carry the broker and
    topic; the Kafka connector must be on the classpath).  ``fmt="text"``
    writes one message per line to files under ``path`` for consumers that
    read a folder.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        values.write.format("kafka").options(**(options or {})).save()
    elif fmt == "text":
        values.write.mode("errorifexists").options(**(options or {})).text(path)
    else:
        raise ValueError(f"unknown message sink {fmt!r}")
