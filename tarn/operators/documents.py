"""Queries and updates over a collection of biography documents.

A document is one row with nested columns::

    id        STRUCT<kind INT, num BIGINT, oid STRING>  (kind 1: number, 2: object id)
    name      STRUCT<aka STRING, first STRING, last STRING>
    title     STRING
    birth     TIMESTAMP
    death     TIMESTAMP
    contribs  ARRAY<STRING>
    awards    ARRAY<STRUCT<award STRING, by STRING, year STRING>>
    comments  ARRAY<STRING>

A missing (NULL) array and an empty one mean different things and are kept
apart everywhere.  Ids order as structs: by kind, then num, then oid, so
numeric ids come before object ids.  An update that touches "one" document
picks the matching document with the lowest id; updates return a new
DataFrame, which a job writes as a new version of the collection.

Everything is array higher-order functions and explode/aggregate, so each
query is a scan plus at most one shuffle; single-document targets are found
with a one-row aggregate that is broadcast back to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarn.functions.common import parse_integer, utc_year

ID_TYPE = "struct<kind:int,num:bigint,oid:string>"
NAME_TYPE = "struct<aka:string,first:string,last:string>"
AWARD_TYPE = "struct<award:string,by:string,year:string>"
BIO_DDL = (f"id {ID_TYPE}, name {NAME_TYPE}, title string, birth timestamp, death timestamp, "
           f"contribs array<string>, awards array<{AWARD_TYPE}>, comments array<string>")
_S = T.StringType()
BIO_SCHEMA = T.StructType([
    T.StructField("id", T.StructType([T.StructField("kind", T.IntegerType()),
                                      T.StructField("num", T.LongType()),
                                      T.StructField("oid", _S)])),
    T.StructField("name", T.StructType([T.StructField("aka", _S), T.StructField("first", _S),
                                        T.StructField("last", _S)])),
    T.StructField("title", _S),
    T.StructField("birth", T.TimestampType()),
    T.StructField("death", T.TimestampType()),
    T.StructField("contribs", T.ArrayType(_S)),
    T.StructField("awards", T.ArrayType(T.StructType([
        T.StructField("award", _S), T.StructField("by", _S), T.StructField("year", _S)]))),
    T.StructField("comments", T.ArrayType(_S)),
])
BIO_COLUMNS = ["id", "name", "title", "birth", "death", "contribs", "awards", "comments"]


def award_year(year_text: Column) -> Column:
    """The year of an award: its text without surrounding white space, when
    that is a decimal integer; otherwise NULL."""
    return parse_integer(year_text, "int")


def name_is(first: str, last: str) -> Column:
    """The whole embedded name equals ``{first, last}``: both equal exactly
    and no ``aka`` is present."""
    return ((F.col("name.first") == F.lit(first)) & (F.col("name.last") == F.lit(last))
            & F.col("name.aka").isNull())


# --- selections ----------------------------------------------------------------

def few_awards_or_contrib(docs: DataFrame, n: int = 3, contrib: str = "Lai Li") -> DataFrame:
    """Documents with a present awards array of fewer than ``n`` elements,
    or whose contributions include ``contrib``."""
    few = F.col("awards").isNotNull() & (F.size("awards") < n)
    has = F.coalesce(F.array_contains("contribs", F.lit(contrib)), F.lit(False))
    return docs.where(few | has)


def find_by_name(docs: DataFrame, first: str, last: str) -> DataFrame:
    return docs.where(name_is(first, last))


def matches_key(column: str, value: dict | object, fields: Sequence[str] | None = None) -> Column:
    """Equality with a whole value: for a struct column and a dict, every
    named field must equal (NULL-safe) and every unnamed field must be NULL,
    so ``{first, last}`` does not match a name that also has an ``aka``."""
    if isinstance(value, dict):
        cond = F.lit(True)
        for f in fields or value.keys():
            v = value.get(f)
            cond = cond & F.col(f"{column}.{f}").eqNullSafe(F.lit(v))
        return cond
    return F.col(column).eqNullSafe(F.lit(value))


def find_by_key(docs: DataFrame, column: str, value) -> DataFrame:
    """Documents whose ``column`` equals ``value`` as a whole."""
    fields = None
    if isinstance(value, dict):
        fields = [f.name for f in docs.schema[column].dataType.fields]
    return docs.where(matches_key(column, value, fields))


def doc_with_extreme_id(docs: DataFrame, largest: bool = True) -> DataFrame:
    """The whole document with the largest (or smallest) id."""
    order = F.col("id").desc() if largest else F.col("id").asc()
    return docs.orderBy(order).limit(1)


def doc_with_largest_id(docs: DataFrame) -> DataFrame:
    return doc_with_extreme_id(docs, largest=True)


def first_doc_awarded_by(docs: DataFrame, giver: str) -> DataFrame:
    """The lowest-id document holding an award given by exactly ``giver``."""
    hit = F.exists("awards", lambda a: a["by"] == F.lit(giver))
    return docs.where(F.coalesce(hit, F.lit(False))).orderBy("id").limit(1)


def id_extremes(docs: DataFrame) -> DataFrame:
    return docs.agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"))


# --- aggregations --------------------------------------------------------------

def award_rows(docs: DataFrame) -> DataFrame:
    """One row per award element: ``id, pos`` (1-based), ``award, award_by,
    year_text, year``."""
    return (docs.select("id", F.posexplode("awards").alias("p", "a"))
            .select("id", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("a.award").alias("award"), F.col("a.by").alias("award_by"),
                    F.col("a.year").alias("year_text"), award_year(F.col("a.year")).alias("year")))


def flatten_awards(docs: DataFrame) -> DataFrame:
    return award_rows(docs)


def award_counts(docs: DataFrame) -> DataFrame:
    return (docs.select(F.explode("awards").alias("a"))
            .groupBy(F.col("a.award").alias("award")).agg(F.count(F.lit(1)).alias("count")))


def distinct_award_givers(docs: DataFrame) -> DataFrame:
    return (docs.select(F.explode("awards.by").alias("award_by"))
            .where(F.col("award_by").isNotNull()).distinct())


def ids_by_birth_year(docs: DataFrame) -> DataFrame:
    """Ids grouped by UTC calendar year of birth (NULL year for no birth)."""
    return (docs.groupBy(utc_year(F.col("birth")).alias("birth_year"))
            .agg(F.sort_array(F.collect_list("id")).alias("ids")))


def multi_award_winners(docs: DataFrame, year: int = 2001, at_least: int = 2) -> DataFrame:
    """Names (first, last) with at least ``at_least`` awards in ``year``,
    summed over namesakes."""
    in_year = F.size(F.filter(F.coalesce("awards", F.array().cast(f"array<{AWARD_TYPE}>")),
                              lambda a: F.coalesce(award_year(a["year"]) == year, F.lit(False))))
    return (docs.select(F.col("name.first").alias("first"), F.col("name.last").alias("last"),
                        in_year.alias("n"))
            .groupBy("first", "last").agg(F.sum("n").cast("bigint").alias("awards"))
            .where(F.col("awards") >= at_least))


def shared_contributions(docs: DataFrame, first: str, last: str) -> DataFrame:
    """For each distinct contribution of the lowest-id document named
    ``first last``, the names of all documents listing it, once per
    occurrence, sorted by first, last and aka (nulls first)."""
    target = docs.where(name_is(first, last)).agg(F.min("id").alias("_tid"))
    person = docs.join(F.broadcast(target), docs["id"] == target["_tid"])
    wanted = person.select(F.explode("contribs").alias("contrib")).distinct()
    listed = docs.select(F.explode("contribs").alias("contrib"),
                         F.struct(F.col("name.first").alias("first"), F.col("name.last").alias("last"),
                                  F.col("name.aka").alias("aka")).alias("k"))
    grouped = (listed.join(F.broadcast(wanted), "contrib")
               .groupBy("contrib").agg(F.sort_array(F.collect_list("k")).alias("ks")))
    people = F.transform("ks", lambda k: F.struct(k["aka"].alias("aka"), k["first"].alias("first"),
                                                  k["last"].alias("last")))
    return grouped.select("contrib", people.alias("people"))


# --- updates ---------------------------------------------------------------------

def _with_target(docs: DataFrame, match: Column) -> tuple[DataFrame, Column]:
    """Join the lowest id among matching documents back to every document;
    the returned column is true on that one document."""
    target = docs.where(match).agg(F.min("id").alias("_tid"))
    joined = docs.join(F.broadcast(target), docs["id"] == target["_tid"], "left")
    return joined, F.col("_tid").isNotNull()


def push_to_array(docs: DataFrame, match: Column, column: str, value) -> DataFrame:
    """Append ``value`` to ``column`` of the lowest-id matching document; a
    missing array becomes a one-element array, duplicates are kept."""
    joined, hit = _with_target(docs, match)
    elem = docs.schema[column].dataType.elementType.simpleString()
    grown = F.array_append(F.coalesce(F.col(column), F.array().cast(f"array<{elem}>")), F.lit(value))
    return joined.withColumn(column, F.when(hit, grown).otherwise(F.col(column))).select(*docs.columns)


def set_field(docs: DataFrame, match: Column, column: str, value: Column) -> DataFrame:
    """Set ``column`` (added when missing) on the lowest-id matching document."""
    if column not in docs.columns:
        value_type = docs.limit(0).select(value.alias("_v")).schema["_v"].dataType
        docs = docs.withColumn(column, F.lit(None).cast(value_type))
    joined, hit = _with_target(docs, match)
    return joined.withColumn(column, F.when(hit, value).otherwise(F.col(column))).select(*docs.columns)


def set_comments(docs: DataFrame, first: str, last: str, comments: Sequence[str]) -> DataFrame:
    value = F.array(*[F.lit(c) for c in comments]).cast("array<string>")
    return set_field(docs, name_is(first, last), "comments", value)


def push_contrib(docs: DataFrame, first: str, last: str, contrib: str) -> DataFrame:
    return push_to_array(docs, name_is(first, last), "contribs", contrib)


def update_ones(docs: DataFrame, updates: Sequence[tuple[Column, str, object]]) -> DataFrame:
    """Apply several update-one steps in one pass.

    ``updates`` holds ``(match, column, change)`` where ``change`` maps the
    column's current value to its new one; each step touches the lowest-id
    document matching its ``match``.  The matches must not read columns the
    steps change, so all targets can be found at once: one aggregation
    finds every step's target id, the (at most one per step) targets are
    broadcast, and one scan applies the changes in order.
    """
    if not updates:
        return docs
    mins = docs.agg(*[F.min(F.when(m, F.col("id"))).alias(f"_t{i}")
                      for i, (m, _, _) in enumerate(updates)])
    targets = (mins.select(F.explode(F.array(*[
                   F.struct(F.col(f"_t{i}").alias("_tid"), F.lit(i).alias("_step"))
                   for i in range(len(updates))])).alias("t"))
               .select("t._tid", "t._step").where(F.col("_tid").isNotNull())
               .groupBy("_tid").agg(F.collect_set("_step").alias("_steps")))
    out = docs.join(F.broadcast(targets), docs["id"] == targets["_tid"], "left")
    for i, (_, column, change) in enumerate(updates):
        hit = F.coalesce(F.array_contains("_steps", F.lit(i)), F.lit(False))
        out = out.withColumn(column, F.when(hit, change(F.col(column))).otherwise(F.col(column)))
    return out.select(*docs.columns)


def appended(value, element_type: str = "string"):
    """A change for :func:`update_ones`: append ``value`` to an array, a
    missing array becoming a one-element array."""
    return lambda c: F.array_append(F.coalesce(c, F.array().cast(f"array<{element_type}>")), F.lit(value))


def replaced(value: Column):
    """A change for :func:`update_ones`: replace the value."""
    return lambda c: value


def pull_awards_of_year(docs: DataFrame, year: int = 2011) -> DataFrame:
    """Remove awards of ``year`` (number or text) from every document; a
    missing array stays missing, an emptied one stays empty."""
    keep = F.filter("awards", lambda a: ~F.coalesce(award_year(a["year"]) == year, F.lit(False)))
    return docs.withColumn("awards", keep)


def insert_docs(docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Append documents whose fields may differ; ids must stay unique.

    Raises ``ValueError`` if an id would occur twice, before anything is
    written.  The check is one aggregation over the ids.
    """
    combined = docs.unionByName(new_docs, allowMissingColumns=True)
    repeated = combined.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"duplicate document id {repeated[0]['id']}")
    return combined


# --- profile -----------------------------------------------------------------------

def award_years(awards: Column) -> Column:
    """Array of the award years present (NULLs dropped)."""
    return F.filter(F.transform(F.coalesce(awards, F.array().cast(f"array<{AWARD_TYPE}>")),
                                lambda a: award_year(a["year"])),
                    lambda y: y.isNotNull())


def profile_columns(birth_year: Column, death_year: Column, as_of_year: int,
                    contribs: Column, years: Column) -> list[Column]:
    """``age``, ``num_contribs`` and ``min_max`` of one document."""
    age = (F.coalesce(death_year, F.lit(as_of_year)) - birth_year).cast("int")
    num = F.when(contribs.isNull(), F.lit(0)).otherwise(F.size(contribs)).cast("int")
    min_max = F.when(F.size(years) > 0, F.array(F.array_min(years), F.array_max(years))) \
               .otherwise(F.array().cast("array<int>"))
    return [age.alias("age"), num.alias("num_contribs"), min_max.alias("min_max")]


def bio_profile(docs: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Per document: age at death or at ``as_of`` (a difference of UTC
    calendar years), number of contributions, first and last award year."""
    as_of_year = int(as_of[:4])
    cols = profile_columns(utc_year(F.col("birth")), utc_year(F.col("death")), as_of_year,
                           F.col("contribs"), award_years(F.col("awards")))
    return docs.select("id", "name", *cols)
