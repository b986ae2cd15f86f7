"""The fields that JSON documents really hold, when no schema came with them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"allowSingleQuotes": "true"}


class Field(NamedTuple):
    """A path in the documents: its merged type, and ``any_value``, which turns a
    test of one value into one of all values that a document has there."""

    path: str
    kind: T.DataType
    any_value: Callable[[Callable[[Column], Column]], Column]


def merged_type(texts: DataFrame) -> T.DataType:
    """The type that covers all documents of the column ``text``, found in one
    pass whose tasks each send one type."""
    found = texts.agg(F.schema_of_variant_agg(F.from_json("text", "variant", OPTIONS))).first()[0]
    # Names in backticks are kept apart from the type's own words.
    quoted = (found or "OBJECT<>").split("`")
    return T.DataType.fromDDL("`".join(part if i % 2 else part.replace("OBJECT<", "STRUCT<") for i, part in enumerate(quoted)))


def fields_of(kind: T.DataType, path: str, any_value: Callable) -> Iterator[Field]:
    """All fields below a place, each after the one that holds it."""
    if isinstance(kind, T.StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType,
                  lambda test, name=f.name: any_value(lambda v: test(v.getField(name)))) for f in kind.fields]
    elif isinstance(kind, T.ArrayType):
        inner = [(f"{path}[]", kind.elementType, lambda test: any_value(lambda v: F.coalesce(F.exists(v, test), F.lit(False))))]
    else:
        inner = []
    for field in inner:
        yield Field(*field)
        yield from fields_of(field[1], field[0], field[2])


def as_written(kind: T.DataType) -> T.DataType:
    """The same layout with every plain value as its text."""
    if isinstance(kind, T.StructType) and kind.fields:
        return T.StructType([T.StructField(f.name, as_written(f.dataType)) for f in kind.fields])
    return T.ArrayType(as_written(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()


def type_name(kind: T.DataType, fractions: int) -> str | None:
    """The report's name of a merged type; ``fractions`` counts the documents
    that write a number there with a fraction or exponent."""
    if isinstance(kind, (T.DecimalType, T.DoubleType, T.LongType)):
        return "number" if fractions else "integer"
    names = {T.StructType: "object", T.ArrayType: "array", T.BooleanType: "boolean", T.NullType: None}
    return names.get(type(kind), "string")


def field_report(texts: DataFrame) -> DataFrame:
    """``path, type, messages`` for every field of the documents in ``text``.

    A path joins field names with a dot; ``[]`` stands for an array's elements.
    The type covers all values there that are not null: object, array, string,
    boolean, integer or number; string for any other mixture, below which no
    paths are listed; null if there are only nulls.  ``messages`` is the number
    of documents with a value there.

    Two passes over the documents and no shuffle of their content.  The driver
    holds one row for each path, so names should be field names and not data.
    """
    spark = texts.sparkSession
    kind = merged_type(texts)
    found = list(fields_of(kind, "", lambda test: test(F.col("doc"))))
    columns = "path string, type string, messages bigint"
    if not found:
        return spark.createDataFrame([], columns)
    documents = texts.select(F.from_json("text", as_written(kind), OPTIONS).alias("doc"))
    whole = r"^-?[0-9]+$"
    measures = []
    for i, field in enumerate(found):
        number = isinstance(field.kind, (T.DecimalType, T.DoubleType, T.LongType))
        measures += [F.count_if(field.any_value(lambda v: v.isNotNull())).alias(f"n{i}"),
                     (F.count_if(field.any_value(lambda v: v.isNotNull() & ~v.rlike(whole))) if number else F.lit(0)).alias(f"f{i}"),
                     F.count_if(field.any_value(lambda v: F.lit(True))).alias(f"e{i}")]
    counts = documents.agg(*measures).first()
    # Elements of arrays that are always empty were never there.
    rows = [(f.path, type_name(f.kind, counts[f"f{i}"]), counts[f"n{i}"]) for i, f in enumerate(found) if counts[f"e{i}"]]
    return spark.createDataFrame(rows, columns)
