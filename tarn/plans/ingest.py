"""Ingest jobs: typed rows from uploaded headerless CSV lines.

The ``landing_lines`` table holds the raw lines of every uploaded file
(``file_name, line_no, line``).  Each job picks the files of one kind by
name, parses them and sets bad lines aside with a reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.sources import lines as L
from tarn.sources.sinks import write_delimited, write_parquet
from tarn.sources.tables import read_table

KEYS = ["file_name", "line_no"]

# kind: (file name part, field layout, fewest fields, most fields)
LAYOUTS = {
    "customers": ("customers", L.CUSTOMER_FIELDS, 6, 6),
    "transactions": ("transactions", L.TRANSACTION_FIELDS, 5, 5),
    "points": ("points", L.POINT_FIELDS, 2, None),
}


def parse_landing(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Lines of one kind of file, parsed, with a ``reason`` for bad lines."""
    part, fields, lo, hi = LAYOUTS[kind]
    selected = L.select_files(read_table(spark, data_dir, "landing_lines"), part, ".csv")
    return L.parse_csv_lines(selected, fields, lo, hi)


def _valid(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    valid, _ = L.split_valid(parse_landing(spark, data_dir, kind), KEYS, LAYOUTS[kind][1])
    return valid


def ingest_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows from lines with exactly six valid fields."""
    return _valid(spark, data_dir, "customers")


def ingest_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions from lines with exactly five valid fields."""
    return _valid(spark, data_dir, "transactions")


def ingest_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer positions from lines whose first two fields are integers."""
    return _valid(spark, data_dir, "points")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line of the customer, transaction and point files with
    its file, line number and reason."""
    frames = []
    for kind, (_, fields, _, _) in LAYOUTS.items():
        _, bad = L.split_valid(parse_landing(spark, data_dir, kind), KEYS, fields)
        frames.append(bad.withColumn("kind", F.lit(kind)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("kind", *KEYS, "line", "reason")


def ingest_job(spark: SparkSession, data_dir: str, kind: str, out_dir: str,
               quarantine_dir: str) -> None:
    """Write the typed rows of one kind of file and, separately, the bad
    lines with file name, line number and reason.  The parsed lines are
    persisted once and feed both writes."""
    parsed = parse_landing(spark, data_dir, kind).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, bad = L.split_valid(parsed, KEYS, LAYOUTS[kind][1])
        write_parquet(valid, out_dir)
        write_parquet(bad, quarantine_dir)
    finally:
        parsed.unpersist()


def summarise_uploads(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """``id, name, salary, num_transactions, total_sum, min_items`` per id among
    uploaded customers and buyers.

    Both inputs hold valid lines.  The last customer line of an id counts: the
    one in the last file by name, and there the last line.
    """
    last = F.max_by(F.struct("name", "salary"), F.struct("file_name", "line_no")).alias("customer")
    spent = transactions.groupBy(F.col("cust_id").alias("id")).agg(
        F.count(F.lit(1)).alias("num_transactions"), F.sum("trans_total").alias("total_sum"), F.min("trans_num_items").alias("min_items"))
    return (customers.groupBy("id").agg(last).join(spent, "id", "full")
            .select("id", "customer.name", "customer.salary", F.coalesce("num_transactions", F.lit(0)).alias("num_transactions"),
                    F.coalesce("total_sum", F.lit(0.0)).alias("total_sum"), "min_items"))


def upload_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer summary of all uploaded customer and transaction lines."""
    return summarise_uploads(_valid(spark, data_dir, "customers"), _valid(spark, data_dir, "transactions"))


def upload_summary_job(spark: SparkSession, upload_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """From a folder of uploaded CSV files to tab-separated summary lines in
    ascending order of id; invalid lines are set aside as Parquet rows with
    ``kind, file_name, line, reason``.

    A line's place in its file is the start of the block that a task reads and
    its position there, so large files are read by many tasks.
    """
    lines = spark.read.text(upload_dir).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("line"))
    parsed = {}
    for kind in ("customers", "transactions"):
        part, fields, fewest, most = LAYOUTS[kind]
        parsed[kind] = L.split_valid(L.parse_csv_lines(L.select_files(lines, part, ".csv"), fields, fewest, most), KEYS, fields)
    bad = [rejected.select(F.lit(kind).alias("kind"), "file_name", "line", "reason") for kind, (_, rejected) in parsed.items()]
    write_parquet(bad[0].unionByName(bad[1]), quarantine_dir)
    write_delimited(summarise_uploads(parsed["customers"][0], parsed["transactions"][0]), out_dir, order_by=["id"])


_FIELDS_SQL = """
WITH sel AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN f[2:length(f) - 1] ELSE f END) AS parts
  FROM landing_lines
  WHERE contains(file_name, '{part}') AND ends_with(file_name, '.csv'))
"""


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')"


def _int_sql(expr: str, type_name: str) -> str:
    trimmed = _trim_sql(expr)
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({trimmed} AS {type_name}) END")


def _dec_sql(expr: str) -> str:
    trimmed = _trim_sql(expr)
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) END")


INGEST_CUSTOMER_LINES_SQL = _FIELDS_SQL.format(part="customers") + f"""
SELECT * FROM (
  SELECT file_name, line_no, {_int_sql('parts[1]', 'BIGINT')} AS id, parts[2] AS name,
         {_int_sql('parts[3]', 'INTEGER')} AS age, parts[4] AS gender,
         {_int_sql('parts[5]', 'INTEGER')} AS country_code, {_dec_sql('parts[6]')} AS salary
  FROM sel WHERE len(parts) = 6)
WHERE id IS NOT NULL AND age IS NOT NULL AND country_code IS NOT NULL AND salary IS NOT NULL
"""

INGEST_TRANSACTION_LINES_SQL = _FIELDS_SQL.format(part="transactions") + f"""
SELECT * FROM (
  SELECT file_name, line_no, {_int_sql('parts[1]', 'BIGINT')} AS trans_id,
         {_int_sql('parts[2]', 'BIGINT')} AS cust_id, {_dec_sql('parts[3]')} AS trans_total,
         {_int_sql('parts[4]', 'INTEGER')} AS trans_num_items, parts[5] AS trans_desc
  FROM sel WHERE len(parts) = 5)
WHERE trans_id IS NOT NULL AND cust_id IS NOT NULL AND trans_total IS NOT NULL
  AND trans_num_items IS NOT NULL
"""

INGEST_POINT_LINES_SQL = _FIELDS_SQL.format(part="points") + f"""
SELECT * FROM (
  SELECT file_name, line_no, {_int_sql('parts[1]', 'BIGINT')} AS x,
         {_int_sql('parts[2]', 'BIGINT')} AS y
  FROM sel WHERE len(parts) >= 2)
WHERE x IS NOT NULL AND y IS NOT NULL
"""

UPLOAD_CUSTOMER_SUMMARY_SQL = f"""
WITH c AS ({INGEST_CUSTOMER_LINES_SQL}), t AS ({INGEST_TRANSACTION_LINES_SQL}),
newest AS (SELECT id, name, salary FROM c
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1),
spent AS (SELECT cust_id AS id, count(*) AS n, sum(trans_total) AS total, min(trans_num_items) AS items FROM t GROUP BY cust_id)
SELECT coalesce(newest.id, spent.id) AS id, name, salary, coalesce(n, 0) AS num_transactions,
       coalesce(total, 0.0) AS total_sum, items AS min_items
FROM newest FULL OUTER JOIN spent ON newest.id = spent.id
"""
