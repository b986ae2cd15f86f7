"""Customer and transaction jobs over the ``customers`` and ``transactions``
tables of a data folder.

Each query function takes ``(spark, data_dir)`` and returns the result
DataFrame.  The ``*_report`` functions are the whole jobs: they run a query
and write its result.  The ``*_SQL`` constants state the same results in
plain SQL over tables of the same names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import customers as ops
from tarn.operators import segments
from tarn.session import scratch_path
from tarn.sources.sinks import write_delimited, write_parquet
from tarn.sources.tables import read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


# --- customer listings -------------------------------------------------------

def customers_in_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and age of every customer aged 20 to 50, both ends included."""
    return ops.customers_in_age_range(_customers(spark, data_dir), 20, 50)


CUSTOMERS_IN_AGE_RANGE_SQL = """
SELECT DISTINCT id, age FROM customers WHERE age BETWEEN 20 AND 50
"""


def customers_in_age_range_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the age-range listing as tab-separated lines in id order."""
    write_delimited(customers_in_age_range(spark, data_dir), out_dir, order_by=["id"])


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with one row per id."""
    return ops.dedupe_customers(_customers(spark, data_dir))


DEDUPE_CUSTOMERS_SQL = "SELECT DISTINCT * FROM customers"


def dedupe_customers_job(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the clean customer table; return the number of repeated rows
    dropped."""
    raw = _customers(spark, data_dir)
    clean = ops.dedupe_customers(raw)
    write_parquet(clean, out_dir)
    return raw.count() - spark.read.parquet(out_dir).count()


# --- customer and buyer reports ----------------------------------------------

def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer or buyer id: name, transaction count and sum."""
    return ops.customer_totals(_customers(spark, data_dir), _transactions(spark, data_dir))


CUSTOMER_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT id, name FROM customers),
t AS (SELECT cust_id AS id, count(*) AS n, sum(trans_total) AS s
      FROM transactions WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(c.id, t.id) AS id, c.name,
       CAST(coalesce(t.n, 0) AS BIGINT) AS num_transactions,
       CAST(coalesce(t.s, 0.0) AS DOUBLE) AS total_sum
FROM c FULL OUTER JOIN t ON c.id = t.id
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer or buyer id: name, salary, count, sum and fewest items."""
    return ops.customer_summary(_customers(spark, data_dir), _transactions(spark, data_dir))


CUSTOMER_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT id, name, salary FROM customers),
t AS (SELECT cust_id AS id, count(*) AS n, sum(trans_total) AS s,
             min(trans_num_items) AS mi
      FROM transactions WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(c.id, t.id) AS id, c.name, c.salary,
       CAST(coalesce(t.n, 0) AS BIGINT) AS num_transactions,
       CAST(coalesce(t.s, 0.0) AS DOUBLE) AS total_sum,
       CAST(t.mi AS INTEGER) AS min_items
FROM c FULL OUTER JOIN t ON c.id = t.id
"""


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer or buyer id: age, gender and spending figures."""
    return ops.customer_spend_profile(_customers(spark, data_dir), _transactions(spark, data_dir))


CUSTOMER_SPEND_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT id, age, gender FROM customers),
t AS (SELECT cust_id AS id, min(trans_total) AS mn, max(trans_total) AS mx,
             count(*) AS n, sum(trans_total) AS s
      FROM transactions WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(c.id, t.id) AS id, c.age, c.gender, t.mn AS min_total, t.mx AS max_total,
       CAST(coalesce(t.n, 0) AS BIGINT) AS num_transactions,
       CAST(coalesce(t.s, 0.0) AS DOUBLE) AS total_sum
FROM c FULL OUTER JOIN t ON c.id = t.id
"""


def age_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total statistics by age band and gender of the buying customer."""
    return ops.age_gender_stats(_customers(spark, data_dir), _transactions(spark, data_dir))


AGE_GENDER_STATS_SQL = """
WITH c AS (SELECT DISTINCT id, age, gender FROM customers),
b AS (SELECT id, gender,
             CASE WHEN age BETWEEN 10 AND 19 THEN '10-19'
                  WHEN age BETWEEN 20 AND 29 THEN '20-29'
                  WHEN age BETWEEN 30 AND 39 THEN '30-39'
                  WHEN age BETWEEN 40 AND 49 THEN '40-49'
                  WHEN age BETWEEN 50 AND 59 THEN '50-59'
                  WHEN age BETWEEN 60 AND 70 THEN '60-70'
                  ELSE 'other' END AS age_range
      FROM c)
SELECT b.age_range, b.gender, min(t.trans_total) AS min_total,
       max(t.trans_total) AS max_total, avg(t.trans_total) AS avg_total
FROM b LEFT JOIN transactions t ON t.cust_id = b.id
GROUP BY b.age_range, b.gender
"""


def age_gender_report(spark: SparkSession, data_dir: str, profile_dir: str,
                      out_dir: str, closed_top: bool = True) -> None:
    """The two-stage age and gender job: write the spend profile of customers
    and unknown buyers, then roll the customers' rows of the written table up
    and write the report."""
    profile = ops.customer_spend_profile(_customers(spark, data_dir),
                                         _transactions(spark, data_dir), for_rollup=True)
    write_parquet(profile, profile_dir)
    stats = ops.age_gender_stats_from_profile(spark.read.parquet(profile_dir).where("is_customer"), closed_top)
    write_delimited(stats, out_dir, order_by=["age_range", "gender"])


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: buying customers and their range of totals."""
    return ops.country_summary(_customers(spark, data_dir), _transactions(spark, data_dir))


COUNTRY_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT id, country_code FROM customers)
SELECT c.country_code, count(DISTINCT c.id) AS num_customers,
       min(t.trans_total) AS min_total, max(t.trans_total) AS max_total
FROM transactions t JOIN c ON t.cust_id = c.id
GROUP BY c.country_code
"""


def approx_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per country."""
    return ops.approx_customers_per_country(_customers(spark, data_dir),
                                            _transactions(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a null or unknown buyer."""
    return ops.orphan_transactions(_customers(spark, data_dir), _transactions(spark, data_dir))


ORPHAN_TRANSACTIONS_SQL = """
SELECT t.* FROM transactions t
WHERE t.cust_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = t.cust_id)
"""


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 buyers with the largest total spend."""
    return ops.top_customers_by_spend(_customers(spark, data_dir),
                                      _transactions(spark, data_dir), 100)


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH t AS (SELECT cust_id AS id, CAST(coalesce(sum(trans_total), 0.0) AS DOUBLE) AS total_sum,
                  count(*) AS num_transactions
           FROM transactions WHERE cust_id IS NOT NULL GROUP BY cust_id),
r AS (SELECT row_number() OVER (ORDER BY total_sum DESC, id ASC) AS rank, * FROM t)
SELECT CAST(r.rank AS INTEGER) AS rank, r.id, c.name, r.total_sum, r.num_transactions
FROM r LEFT JOIN (SELECT DISTINCT id, name FROM customers) c ON c.id = r.id
WHERE r.rank <= 100
"""


def _report(fn):
    def report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
        write_delimited(fn(spark, data_dir), out_dir, order_by=["id"])
    report.__name__ = fn.__name__ + "_report"
    report.__doc__ = f"Write {fn.__name__} as tab-separated lines in id order."
    return report


customer_totals_report = _report(customer_totals)
customer_summary_report = _report(customer_summary)


def country_summary_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the country summary as tab-separated lines by country code."""
    write_delimited(country_summary(spark, data_dir), out_dir, order_by=["country_code"])


# --- transaction reports -----------------------------------------------------

def transactions_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a total of at least 200."""
    return ops.transactions_at_least(_transactions(spark, data_dir), 200)


TRANSACTIONS_AT_LEAST_SQL = "SELECT * FROM transactions WHERE trans_total >= 200"


def stats_by_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total statistics per item count over transactions of at least 200."""
    return ops.stats_by_item_count(_transactions(spark, data_dir), 200)


STATS_BY_ITEM_COUNT_SQL = """
SELECT trans_num_items AS num_items, sum(trans_total) AS sum_total,
       avg(trans_total) AS avg_total, min(trans_total) AS min_total,
       max(trans_total) AS max_total
FROM transactions WHERE trans_total >= 200 GROUP BY trans_num_items
"""


def counts_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of at least 200 per buyer id."""
    return ops.counts_by_customer(_transactions(spark, data_dir), 200)


COUNTS_BY_CUSTOMER_SQL = """
SELECT cust_id, count(*) AS num_transactions
FROM transactions WHERE trans_total >= 200 GROUP BY cust_id
"""


def rare_high_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose purchases of 600 or more are rare among those of 200 or more."""
    return ops.rare_high_spenders(_transactions(spark, data_dir), 200, 600, 5)


RARE_HIGH_SPENDERS_SQL = """
SELECT cust_id, count_high, count_low FROM (
  SELECT cust_id,
         CAST(count(*) FILTER (WHERE trans_total >= 600) AS BIGINT) AS count_high,
         CAST(count(*) FILTER (WHERE trans_total >= 200) AS BIGINT) AS count_low
  FROM transactions WHERE cust_id IS NOT NULL AND trans_total IS NOT NULL
  GROUP BY cust_id)
WHERE count_high >= 1 AND count_high * 5 < count_low
"""


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of totals per item count."""
    return ops.approx_total_quantiles(_transactions(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of transaction rows, the same however the
    table is split into files."""
    tx = _transactions(spark, data_dir).select(*ops.TX_COLUMNS)
    return ops.sample_rows(tx, fraction, seed, "trans_id")


def customer_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country summary with the countries' names, null where a code has none."""
    names = read_table(spark, data_dir, "nation").select(F.col("n_nationkey").alias("country_code"), F.col("n_name").alias("country_name"))
    return country_summary(spark, data_dir).join(names, "country_code", "left").select(
        "country_code", "country_name", "num_customers", "min_total", "max_total")


CUSTOMER_COUNTRY_NAMES_SQL = f"""
SELECT country_code, n_name AS country_name, num_customers, min_total, max_total
FROM ({COUNTRY_SUMMARY_SQL}) LEFT JOIN nation ON n_nationkey = country_code
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers in six segments of similar habits."""
    return customer_segments_job(spark, data_dir, scratch_path(spark, "segments"))


def customer_segments_job(spark: SparkSession, data_dir: str, segments_path: str) -> DataFrame:
    """Find the segments, write them as a small table by which
    ``segments.place_buyers`` can place later buyers, and place all present ones."""
    habits = segments.buyer_habits(_transactions(spark, data_dir))
    write_parquet(segments.find_segments(habits), segments_path)
    return segments.place_buyers(habits, spark.read.parquet(segments_path))
