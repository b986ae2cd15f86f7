"""Parsing of raw text lines: headerless CSV uploads and edge-list files.

Lines arrive as rows (``file_name, line_no, line`` for uploads, ``line_no,
line`` for edge lists), as ``spark.read.text`` with ``_metadata.file_name``
or a landing table gives them.  Parsing is column arithmetic only: split,
unquote, trim and checked casts, all inside whole-stage code generation.
Bad lines never fail a job; they get a ``reason`` and are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.common import parse_decimal, parse_integer, strip_space

# Field layouts of the uploaded CSV files, in field order: (column, type).
CUSTOMER_FIELDS = [("id", "bigint"), ("name", "string"), ("age", "int"),
                   ("gender", "string"), ("country_code", "int"), ("salary", "double")]
TRANSACTION_FIELDS = [("trans_id", "bigint"), ("cust_id", "bigint"),
                      ("trans_total", "double"), ("trans_num_items", "int"),
                      ("trans_desc", "string")]
POINT_FIELDS = [("x", "bigint"), ("y", "bigint")]


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``file_name, value`` rows, one per line."""
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_name").alias("file_name"), "value"))


def read_typed_csv(spark: SparkSession, paths: str | Sequence[str], schema: str) -> DataFrame:
    """Read headerless positional CSV with a declared schema; values may be
    quoted, text keeps its spaces, and a value that does not fit its type
    fails the job."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(paths))


def read_inferred_csv(spark: SparkSession, paths: str | Sequence[str],
                      names: Sequence[str]) -> DataFrame:
    """Read headerless CSV, inferring column types (an extra pass over the
    files), and name the columns by position."""
    return spark.read.option("inferSchema", True).csv(paths).toDF(*names)


def read_tagged_lines(spark: SparkSession, paths: Sequence[str],
                      tags: dict[str, str]) -> DataFrame:
    """Read several inputs in one scan as ``tag, file_name, value``.

    ``tags`` maps a substring of the file name to a tag; a line gets the tag
    of the first substring its file name contains, and lines of files that
    match none are dropped.
    """
    lines = read_lines(spark, list(paths))
    tag = None
    for part, name in tags.items():
        cond = F.col("file_name").contains(part)
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return lines.select(tag.alias("tag"), "file_name", "value").where(F.col("tag").isNotNull())


def select_files(lines: DataFrame, name_part: str, suffix: str = ".csv") -> DataFrame:
    """Keep the lines of files whose name contains ``name_part`` and ends in
    ``suffix``; other files are ignored."""
    name = F.col("file_name")
    return lines.where(name.contains(name_part) & name.endswith(suffix))


def _unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Comma-separated fields of a line.  Trailing empty fields do not count
    and each field loses one pair of enclosing double quotes."""
    kept = F.regexp_replace(line, ",+$", "")
    return F.transform(F.split(kept, ",", -1), _unquote)


def _typed(field: Column, type_name: str) -> Column:
    if type_name == "string":
        return field
    if type_name == "double":
        return parse_decimal(field)
    return parse_integer(field, type_name)


def parse_csv_lines(lines: DataFrame, fields: Sequence[tuple[str, str]],
                    min_fields: int, max_fields: int | None,
                    line_col: str = "line") -> DataFrame:
    """Parse each line into typed columns and give invalid lines a reason.

    A line is valid when its field count lies in ``[min_fields, max_fields]``
    (``None``: no upper bound) and every numeric field of ``fields`` holds a
    number of its type after trimming white space.  Text fields are kept
    exactly.  The result keeps all input columns and adds the typed columns
    and ``reason`` (NULL for a valid line).
    """
    parts = csv_fields(F.col(line_col))
    with_parts = lines.withColumn("_fields", parts).withColumn("_n", F.size("_fields"))
    typed = [_typed(F.get(F.col("_fields"), i), t).alias(name)
             for i, (name, t) in enumerate(fields)]
    parsed = with_parts.select("*", *typed)
    too_many = F.col("_n") > F.lit(max_fields) if max_fields is not None else F.lit(False)
    reason = F.when(F.trim(F.col(line_col)) == "", F.lit("blank line"))
    reason = reason.when((F.col("_n") < min_fields) | too_many,
                         F.concat(F.lit("field count "), F.col("_n").cast("string")))
    for name, t in fields:
        if t != "string":
            reason = reason.when(F.col(name).isNull(), F.lit(f"bad {name}"))
    return parsed.withColumn("reason", reason).drop("_fields", "_n")


def split_valid(parsed: DataFrame, keys: Sequence[str], fields: Sequence[tuple[str, str]],
                line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Valid typed rows and the quarantine (keys, line, reason)."""
    valid = parsed.where(F.col("reason").isNull()).select(*keys, *[n for n, _ in fields])
    bad = parsed.where(F.col("reason").isNotNull()).select(*keys, line_col, "reason")
    return valid, bad


# --- edge lists ---------------------------------------------------------------

def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify edge-list lines and take the first two fields.

    Each line is trimmed; blank lines, ``#`` comments and lines with fewer
    than two fields (separated by runs of spaces or tabs) are skipped.
    Returns all input columns plus ``src``, ``dst`` (text as written) and
    ``kind``: ``edge``, ``blank``, ``comment`` or ``one field``.
    """
    text = strip_space(F.col(line_col))
    fields = F.split(text, "[ \t]+", -1)
    kind = (F.when(text == "", "blank")
            .when(text.startswith("#"), "comment")
            .when(F.size(fields) < 2, "one field")
            .otherwise("edge"))
    return lines.select("*", F.get(fields, 0).alias("src"), F.get(fields, 1).alias("dst"),
                        kind.alias("kind"))


def read_edge_list(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``src, dst`` of every edge line in text files; repeats and self-loops kept."""
    return (parse_edge_lines(read_lines(spark, paths), "value").where(F.col("kind") == "edge")
            .select("src", "dst"))


def clean_edge_list(lines: DataFrame) -> DataFrame:
    """``line_no, src, dst`` of every edge line; repeats and self-loops kept."""
    return (parse_edge_lines(lines).where(F.col("kind") == "edge")
            .select("line_no", "src", "dst"))
