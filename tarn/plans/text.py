"""Word-count jobs over the ``text_lines`` table (``line_id, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import text as ops
from tarn.session import scratch_path
from tarn.sources.sinks import write_delimited
from tarn.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("value")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token, case kept."""
    return ops.word_count(_lines(spark, data_dir))


def word_count_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``word<TAB>count`` lines."""
    write_delimited(word_count(spark, data_dir), out_dir)


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return ops.top_words(_lines(spark, data_dir), 100)


TOP_WORDS_SQL = r"""
WITH c AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
  FROM c)
WHERE rank <= 100
"""


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated heavy hitters among the tokens."""
    return ops.approx_top_words(_lines(spark, data_dir), 100)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return ops.approx_distinct_words(_lines(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word the lines that hold it, with a weight to rank them by;
    written in word order and read back."""
    path = scratch_path(spark, "word-index")
    ops.write_word_index(ops.word_index(read_table(spark, data_dir, "text_lines")), path)
    return spark.read.parquet(path)


WORD_INDEX_SQL = r"""
WITH held AS (
  SELECT word, line_id, count(*) AS count
  FROM (SELECT line_id, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word, line_id)
SELECT word, line_id, count,
       count * ln((SELECT count(*) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM held
"""
