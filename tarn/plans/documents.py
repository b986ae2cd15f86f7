"""Biography collection jobs over the ``bios`` table (and ``bio_feed`` for
inserts).  The person, giver and year constants are those of the
collection's own exercises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import documents as ops
from tarn.operators import messages as msg
from tarn.operators.itemsets import frequent_sets
from tarn.operators.json_fields import field_report
from tarn.session import scratch_path
from tarn.sources import json_docs
from tarn.sources.sinks import write_parquet
from tarn.sources.tables import read_table

# The people, contribution, giver and comments the exercises ask about.
PERSON = ("Stithuch", "Krimoudo")
COMMENTED = ("Veasou", "Krimoudo")
CONTRIB = "Lai Li"
NEW_CONTRIB = "OOP"
GIVER = "Bereash Shaikeach Shitai Society"
COMMENTS = ["taught at three schools", "moved west", "wrote two books"]
PULL_YEAR = 2011
WIN_YEAR = 2001
AS_OF = "2024-12-31"


def _bios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bios")


# DuckDB spellings of the shared rules: exact name match, the award year and
# the id order (kind, num, oid).
def _name_sql(first: str, last: str, col: str = "name") -> str:
    return (f"struct_extract({col}, 'first') = '{first}' AND struct_extract({col}, 'last') = '{last}'"
            f" AND struct_extract({col}, 'aka') IS NULL")


_YEAR = ("CASE WHEN regexp_full_match(regexp_replace({t}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g'),"
         " '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace({t}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')"
         " AS INTEGER) END")


def _year_sql(text: str) -> str:
    return _YEAR.format(t=text)


def _id_order(col: str = "id", desc: bool = False) -> str:
    d = " DESC" if desc else ""
    return ", ".join(f"struct_extract({col}, '{f}'){d} NULLS FIRST" for f in ("kind", "num", "oid"))


_COLS = "id, name, title, birth, death, contribs, awards, comments"


def few_awards_or_contrib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with fewer than 3 awards (present array) or contributing 'Lai Li'."""
    return ops.few_awards_or_contrib(_bios(spark, data_dir), 3, CONTRIB)


FEW_AWARDS_OR_CONTRIB_SQL = f"""
SELECT * FROM bios
WHERE (awards IS NOT NULL AND len(awards) < 3) OR coalesce(list_contains(contribs, '{CONTRIB}'), false)
"""


def find_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose whole name is {first: 'Stithuch', last: 'Krimoudo'}."""
    return ops.find_by_name(_bios(spark, data_dir), *PERSON)


FIND_BY_NAME_SQL = f"SELECT * FROM bios WHERE {_name_sql(*PERSON)}"


def push_contrib(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection with 'OOP' appended to one Stithuch Krimoudo document."""
    return ops.push_contrib(_bios(spark, data_dir), *PERSON, NEW_CONTRIB)


def _push_sql(src: str) -> str:
    return f"""
SELECT b.id, b.name, b.title, b.birth, b.death,
       CASE WHEN b.id IN (SELECT id FROM {src} WHERE {_name_sql(*PERSON)}
                          ORDER BY {_id_order()} LIMIT 1)
            THEN list_append(coalesce(b.contribs, []::VARCHAR[]), '{NEW_CONTRIB}')
            ELSE b.contribs END AS contribs,
       b.awards, b.comments
FROM {src} b"""


def _set_sql(src: str) -> str:
    comments = ", ".join(f"'{c}'" for c in COMMENTS)
    return f"""
SELECT b.id, b.name, b.title, b.birth, b.death, b.contribs, b.awards,
       CASE WHEN b.id IN (SELECT id FROM {src} WHERE {_name_sql(*COMMENTED)}
                          ORDER BY {_id_order()} LIMIT 1)
            THEN [{comments}] ELSE b.comments END AS comments
FROM {src} b"""


def _pull_sql(src: str) -> str:
    return f"""
SELECT id, name, title, birth, death, contribs,
       list_filter(awards, lambda a: NOT coalesce({_year_sql("struct_extract(a, 'year')")} = {PULL_YEAR}, false))
         AS awards,
       comments
FROM {src}"""


PUSH_CONTRIB_SQL = _push_sql("bios")


def set_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection with comments set on one Veasou Krimoudo document."""
    return ops.set_comments(_bios(spark, data_dir), *COMMENTED, COMMENTS)


SET_COMMENTS_SQL = _set_sql("bios")


def pull_awards_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection without any award of 2011."""
    return ops.pull_awards_of_year(_bios(spark, data_dir), PULL_YEAR)


PULL_AWARDS_OF_YEAR_SQL = _pull_sql("bios")


def pull_awards_of_year_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the collection without 2011 awards as a new version."""
    write_parquet(pull_awards_of_year(spark, data_dir), out_dir)


def bio_collection_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update script in order: push, set comments, pull 2011 awards.

    The push and the comment both pick their document by name, which
    neither changes, so their targets are found in one aggregation and both
    changes are applied in one scan before the pull.
    """
    comments = F.array(*[F.lit(c) for c in COMMENTS]).cast("array<string>")
    docs = ops.update_ones(_bios(spark, data_dir), [
        (ops.name_is(*PERSON), "contribs", ops.appended(NEW_CONTRIB)),
        (ops.name_is(*COMMENTED), "comments", ops.replaced(comments)),
    ])
    return ops.pull_awards_of_year(docs, PULL_YEAR)


BIO_COLLECTION_UPDATES_SQL = f"""
WITH pushed AS ({_push_sql("bios")}),
commented AS ({_set_sql("pushed")})
{_pull_sql("commented")}
"""


def bio_collection_updates_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the updated collection as a new version; the input is untouched."""
    write_parquet(bio_collection_updates(spark, data_dir), out_dir)


def shared_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contribution of Stithuch Krimoudo, everyone who has it."""
    return ops.shared_contributions(_bios(spark, data_dir), *PERSON)


SHARED_CONTRIBUTIONS_SQL = f"""
WITH t AS (SELECT id FROM bios WHERE {_name_sql(*PERSON)} ORDER BY {_id_order()} LIMIT 1),
x AS (SELECT DISTINCT unnest(b.contribs) AS contrib FROM bios b WHERE b.id IN (SELECT id FROM t)),
l AS (SELECT unnest(contribs) AS contrib, name FROM bios)
SELECT l.contrib,
       list(l.name ORDER BY struct_extract(l.name, 'first') NULLS FIRST,
                            struct_extract(l.name, 'last') NULLS FIRST,
                            struct_extract(l.name, 'aka') NULLS FIRST) AS people
FROM l JOIN x ON l.contrib = x.contrib
GROUP BY l.contrib
"""


def distinct_award_givers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct award givers, exactly as stored."""
    return ops.distinct_award_givers(_bios(spark, data_dir))


DISTINCT_AWARD_GIVERS_SQL = """
SELECT DISTINCT struct_extract(a, 'by') AS award_by
FROM (SELECT unnest(awards) AS a FROM bios)
WHERE struct_extract(a, 'by') IS NOT NULL
"""


def multi_award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with at least two awards in 2001, namesakes merged."""
    return ops.multi_award_winners(_bios(spark, data_dir), WIN_YEAR, 2)


MULTI_AWARD_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT struct_extract(name, 'first') AS "first", struct_extract(name, 'last') AS "last",
         CAST(sum(coalesce(len(list_filter(awards,
              lambda a: coalesce({_year_sql("struct_extract(a, 'year')")} = {WIN_YEAR}, false))), 0))
              AS BIGINT) AS awards
  FROM bios GROUP BY 1, 2)
WHERE awards >= 2
"""


def doc_with_largest_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document with the largest id."""
    return ops.doc_with_largest_id(_bios(spark, data_dir))


DOC_WITH_LARGEST_ID_SQL = f"SELECT * FROM bios ORDER BY {_id_order(desc=True)} LIMIT 1"


def first_doc_awarded_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-id document with an award given by the named society."""
    return ops.first_doc_awarded_by(_bios(spark, data_dir), GIVER)


FIRST_DOC_AWARDED_BY_SQL = f"""
SELECT * FROM bios
WHERE len(list_filter(awards, lambda a: struct_extract(a, 'by') = '{GIVER}')) > 0
ORDER BY {_id_order()} LIMIT 1
"""


def award_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every award name."""
    return ops.award_counts(_bios(spark, data_dir))


AWARD_COUNTS_SQL = """
SELECT struct_extract(a, 'award') AS award, count(*) AS count
FROM (SELECT unnest(awards) AS a FROM bios) GROUP BY 1
"""


def ids_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids per UTC birth year."""
    return ops.ids_by_birth_year(_bios(spark, data_dir))


IDS_BY_BIRTH_YEAR_SQL = f"""
SELECT CAST(year(birth AT TIME ZONE 'UTC') AS INTEGER) AS birth_year,
       list(id ORDER BY {_id_order()}) AS ids
FROM bios GROUP BY 1
"""


def id_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest and largest document id."""
    return ops.id_extremes(_bios(spark, data_dir))


ID_EXTREMES_SQL = f"""
SELECT (SELECT id FROM bios ORDER BY {_id_order()} LIMIT 1) AS min_id,
       (SELECT id FROM bios ORDER BY {_id_order(desc=True)} LIMIT 1) AS max_id
"""


def flatten_bio_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per award with an integer year."""
    return ops.flatten_awards(_bios(spark, data_dir))


FLATTEN_BIO_AWARDS_SQL = f"""
SELECT id, CAST(pos AS INTEGER) AS pos, struct_extract(a, 'award') AS award,
       struct_extract(a, 'by') AS award_by, struct_extract(a, 'year') AS year_text,
       {_year_sql("struct_extract(a, 'year')")} AS year
FROM (SELECT id, unnest(awards) AS a, unnest(generate_series(1, len(awards))) AS pos
      FROM bios WHERE len(awards) > 0)
"""


def flatten_bio_awards_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_parquet(flatten_bio_awards(spark, data_dir), out_dir)


def bio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, number of contributions and award-year range per document."""
    return ops.bio_profile(_bios(spark, data_dir), AS_OF)


BIO_PROFILE_SQL = f"""
SELECT id, name,
       CAST(coalesce(year(death AT TIME ZONE 'UTC'), {AS_OF[:4]}) - year(birth AT TIME ZONE 'UTC')
            AS INTEGER) AS age,
       CAST(coalesce(len(contribs), 0) AS INTEGER) AS num_contribs,
       CASE WHEN coalesce(len(ys), 0) > 0 THEN [list_min(ys), list_max(ys)] ELSE []::INTEGER[] END
         AS min_max
FROM (SELECT *, list_filter(list_transform(awards, lambda a: {_year_sql("struct_extract(a, 'year')")}),
                            lambda y: y IS NOT NULL) AS ys
      FROM bios)
"""


def insert_feed_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection plus one new document per valid feed message."""
    new = msg.messages_as_documents(read_table(spark, data_dir, "bio_feed"))
    return ops.insert_docs(_bios(spark, data_dir), new).select(*ops.BIO_COLUMNS)


def insert_feed_bios_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the enlarged collection as a new version (nothing is written if
    an id would repeat)."""
    write_parquet(insert_feed_bios(spark, data_dir), out_dir)


def parse_bio_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nested rows of the valid feed messages."""
    return msg.parse_bio_messages(read_table(spark, data_dir, "bio_feed"))


def bio_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages whose payload is not one JSON document, with a reason."""
    return msg.invalid_messages(read_table(spark, data_dir, "bio_feed"))


def parse_bio_messages_job(spark: SparkSession, data_dir: str, out_dir: str,
                           quarantine_dir: str) -> None:
    """Write the parsed messages and, apart, the invalid ones with offsets."""
    feed = read_table(spark, data_dir, "bio_feed")
    write_parquet(msg.parse_bio_messages(feed), out_dir)
    write_parquet(msg.invalid_messages(feed), quarantine_dir)


def bio_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON Lines below the checkpoint folder and
    read it back with the collection schema."""
    folder = scratch_path(spark, "bios-json")
    json_docs.write_json_documents(_bios(spark, data_dir), folder)
    return json_docs.read_json_documents(spark, folder, ops.BIO_SCHEMA)


BIO_JSONL_ROUNDTRIP_SQL = f"SELECT {_COLS} FROM bios"


def publish_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, value``: each document as one keyless UTF-8 JSON message."""
    return json_docs.document_messages(_bios(spark, data_dir))


def publish_bios_job(spark: SparkSession, data_dir: str, fmt: str = "text",
                     path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Send every biography as one keyless message: to a Kafka topic
    (``fmt="kafka"``, broker and topic in ``options``) or, where no broker
    exists, as lines of text files under ``path``."""
    json_docs.publish_records(publish_bios(spark, data_dir), fmt, path, options)


def feed_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field found in the valid messages of the feed, with type and frequency."""
    text = F.col("payload").cast("string")
    return field_report(read_table(spark, data_dir, "bio_feed").where(msg.is_one_object(text)).select(text.alias("text")))


def json_lines_field_report(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The same report for JSON Lines files without a schema; lines that are not one object are skipped."""
    lines = spark.read.text(paths)
    return field_report(lines.where(msg.is_one_object(F.col("value"))).select(F.col("value").alias("text")))


def contribution_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions that at least 5 documents and 1% of them hold together."""
    return frequent_sets(_bios(spark, data_dir), "contribs")
