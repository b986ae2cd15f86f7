"""Customer and transaction reports.

Inputs are a customer table (``id, name, age, gender, country_code, salary``)
and a transaction table (``trans_id, cust_id, trans_total, trans_num_items,
trans_desc``).  Customer records may arrive twice (identical rows); a few
buyers own a large share of all transactions.

Every report that combines the two tables first reduces the transactions to
one row per buyer (partial aggregation on the map side), so a hot buyer never
reaches a join or a reducer as a hot key.  The reduced side and the
de-duplicated customers are both hash-partitioned on the customer id, so the
join itself adds no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TX_COLUMNS = ["trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc"]
CUSTOMER_COLUMNS = ["id", "name", "age", "gender", "country_code", "salary"]

# Age bands of the age and gender report, lower and upper age included.
AGE_BANDS = [("10-19", 10, 19), ("20-29", 20, 29), ("30-39", 30, 39),
             ("40-49", 40, 49), ("50-59", 50, 59), ("60-70", 60, 70)]
OTHER_BAND = "other"


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id.  Records with the same id are identical
    copies, so keeping any one of them loses nothing."""
    return customers.dropDuplicates(["id"])


def customers_in_age_range(customers: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Id and age of every customer whose age lies in ``[lo, hi]``."""
    return (customers.where(F.col("age").between(lo, hi))
            .select("id", "age")
            .dropDuplicates(["id"]))


def _known_buyers(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("cust_id").isNotNull())


def buyer_aggregates(tx: DataFrame) -> DataFrame:
    """Per non-null buyer id: row count, count and sum of non-null totals,
    smallest and largest total and the smallest item count."""
    return (_known_buyers(tx)
            .groupBy(F.col("cust_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.count("trans_total").alias("num_totals"),
                 F.sum("trans_total").alias("total_sum"),
                 F.min("trans_total").alias("min_total"),
                 F.max("trans_total").alias("max_total"),
                 F.min("trans_num_items").alias("min_items")))


def _zero_if_null(col: str, zero) -> Column:
    return F.coalesce(F.col(col), F.lit(zero)).alias(col)


def _all_ids_joined(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers and buyer aggregates, full outer joined on the id."""
    return dedupe_customers(customers).join(buyer_aggregates(tx), "id", "full")


def customer_totals(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Per id among customers and buyers: name, transaction count and sum."""
    return (_all_ids_joined(customers, tx)
            .select("id", "name",
                    _zero_if_null("num_transactions", 0),
                    _zero_if_null("total_sum", 0.0)))


def customer_summary(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """customer_totals plus salary and the smallest item count."""
    return (_all_ids_joined(customers, tx)
            .select("id", "name", "salary",
                    _zero_if_null("num_transactions", 0),
                    _zero_if_null("total_sum", 0.0),
                    "min_items"))


def customer_spend_profile(customers: DataFrame, tx: DataFrame,
                           for_rollup: bool = False) -> DataFrame:
    """Per id among customers and buyers: age, gender and spending figures.

    ``for_rollup`` adds what statistics over several customers need:
    ``num_totals``, the number of non-null totals (the row count also counts
    transactions whose total is missing), and ``is_customer``, whether the id is a
    customer's.
    """
    cols = ["id", "age", "gender", "min_total", "max_total",
            _zero_if_null("num_transactions", 0), _zero_if_null("total_sum", 0.0)]
    if for_rollup:
        cols += [_zero_if_null("num_totals", 0), _zero_if_null("is_customer", False)]
    return _all_ids_joined(customers.withColumn("is_customer", F.lit(True)), tx).select(*cols)


def age_band(age: Column, closed_top: bool = True) -> Column:
    """Label of the age band; ``closed_top=False`` ends the last band at 69."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        top = hi if closed_top or hi != 70 else 69
        cond = age.between(lo, top)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_BAND)


def age_gender_stats_from_profile(profile: DataFrame, closed_top: bool = True) -> DataFrame:
    """Roll the per-customer profile (with ``num_totals``) up to age band and
    gender.  Only ids present in the customer table carry an age band, so the
    profile must be restricted to known customers first."""
    return (profile
            .groupBy(age_band(F.col("age"), closed_top).alias("age_range"), "gender")
            .agg(F.min("min_total").alias("min_total"),
                 F.max("max_total").alias("max_total"),
                 F.try_divide(F.sum("total_sum"), F.sum("num_totals")).alias("avg_total")))


def known_customer_profile(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Profile rows of customers in the customer table; transactions of
    unknown buyers are dropped."""
    return (dedupe_customers(customers).select("id", "age", "gender")
            .join(buyer_aggregates(tx), "id", "left")
            .select("id", "age", "gender", "min_total", "max_total",
                    _zero_if_null("num_transactions", 0),
                    _zero_if_null("total_sum", 0.0),
                    _zero_if_null("num_totals", 0)))


def age_gender_stats(customers: DataFrame, tx: DataFrame, closed_top: bool = True) -> DataFrame:
    """Minimum, maximum and per-transaction average total by age band and
    gender of the buying customer."""
    return age_gender_stats_from_profile(known_customer_profile(customers, tx), closed_top)


def country_summary(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Per country: distinct buying customers and the range of their totals.

    Buyers are reduced to one row each before the join, so the distinct count
    becomes a plain row count and no distinct aggregation is needed.
    """
    buyers = buyer_aggregates(tx).select("id", "min_total", "max_total")
    return (dedupe_customers(customers).select("id", "country_code")
            .join(buyers, "id")
            .groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.min("min_total").alias("min_total"),
                 F.max("max_total").alias("max_total")))


def approx_customers_per_country(customers: DataFrame, tx: DataFrame,
                                 lg_k: int = 14) -> DataFrame:
    """Per country, a HyperLogLog estimate of the distinct buying customers
    (relative standard error about ``1.04 / sqrt(2 ** lg_k)``).

    Buyer ids are first reduced with a partial aggregation (a hot buyer is
    one row per task before the shuffle); after the join each task keeps one
    small sketch per country, so only sketches cross the network.
    """
    ids = dedupe_customers(customers).select(F.col("id").alias("cust_id"), "country_code")
    return (_known_buyers(tx).select("cust_id").distinct()
            .join(ids, "cust_id")
            .groupBy("country_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cust_id", lg_k))
                 .cast("bigint").alias("approx_customers")))


def orphan_transactions(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions whose buyer is null or not a customer id.

    An anti-join keeps rows without a match, and a null key never matches.
    Repeated customers do no harm there, and without an aggregation on their
    side adaptive execution can split a buyer with very many transactions.
    """
    ids = customers.select(F.col("id").alias("_cid"))
    return tx.join(ids, tx["cust_id"] == ids["_cid"], "left_anti").select(*TX_COLUMNS)


def top_customers_by_spend(customers: DataFrame, tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` buyers with the largest total spend, ties to the smaller id.

    Per-buyer sums meet the customers first, both sides keyed by id, and one
    top-``k`` selection then takes sums and names together.
    """
    spend = (buyer_aggregates(tx)
             .select("id", _zero_if_null("total_sum", 0.0), "num_transactions"))
    named = spend.join(dedupe_customers(customers).select("id", "name"), "id", "left")
    top = named.orderBy(F.desc("total_sum"), F.asc("id")).limit(k)
    order = Window.orderBy(F.desc("total_sum"), F.asc("id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "id", "name", "total_sum", "num_transactions")


def transactions_at_least(tx: DataFrame, min_total: float = 200) -> DataFrame:
    """Transactions whose total is at least ``min_total``."""
    return tx.where(F.col("trans_total") >= min_total)


def stats_by_item_count(tx: DataFrame, min_total: float = 200) -> DataFrame:
    """Sum, average, minimum and maximum total per item count."""
    return (transactions_at_least(tx, min_total)
            .groupBy(F.col("trans_num_items").alias("num_items"))
            .agg(F.sum("trans_total").alias("sum_total"),
                 F.avg("trans_total").alias("avg_total"),
                 F.min("trans_total").alias("min_total"),
                 F.max("trans_total").alias("max_total")))


def counts_by_customer(tx: DataFrame, min_total: float = 200) -> DataFrame:
    """Number of transactions of at least ``min_total`` per buyer id."""
    return (transactions_at_least(tx, min_total)
            .groupBy("cust_id")
            .agg(F.count(F.lit(1)).alias("num_transactions")))


def rare_high_spenders(tx: DataFrame, low: float = 200, high: float = 600,
                       factor: int = 5) -> DataFrame:
    """Buyers with at least one purchase of ``high`` or more whose such
    purchases, times ``factor``, stay under their purchases of ``low`` or
    more.  Both counts come from one scan and one aggregation."""
    counted = (tx.where(F.col("cust_id").isNotNull() & F.col("trans_total").isNotNull())
               .groupBy("cust_id")
               .agg(F.count_if(F.col("trans_total") >= high).alias("count_high"),
                    F.count_if(F.col("trans_total") >= low).alias("count_low")))
    return counted.where((F.col("count_high") >= 1)
                         & (F.col("count_high") * factor < F.col("count_low")))


def approx_total_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of totals per item count.

    Each reported value is an actual total; the rank error is at most
    ``n / accuracy``.
    """
    qs = F.percentile_approx("trans_total", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (tx.where(F.col("trans_total").isNotNull() & F.col("trans_num_items").isNotNull())
            .groupBy(F.col("trans_num_items").alias("num_items"))
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("num_items", "n",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p99")))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of ``seed``, the row's ``key`` and its number among the
    rows with that key, so the same rows give the same sample in whatever
    files they lie, and each repeated delivery has a draw of its own.
    """
    copies = Window.partitionBy(key).orderBy(*[c for c in df.columns if c != key])
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("_copy")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.withColumn("_copy", F.row_number().over(copies)).where(unit < F.lit(fraction)).drop("_copy")
