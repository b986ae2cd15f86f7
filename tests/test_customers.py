import pytest
from pyspark.sql import functions as F

from tarn.operators import customers as ops
from tarn.plans import customers as plans
from tests.compare import assert_matches_sql

ORACLES = [
    (plans.customers_in_age_range, plans.CUSTOMERS_IN_AGE_RANGE_SQL),
    (plans.dedupe_customers, plans.DEDUPE_CUSTOMERS_SQL),
    (plans.customer_totals, plans.CUSTOMER_TOTALS_SQL),
    (plans.customer_summary, plans.CUSTOMER_SUMMARY_SQL),
    (plans.customer_spend_profile, plans.CUSTOMER_SPEND_PROFILE_SQL),
    (plans.age_gender_stats, plans.AGE_GENDER_STATS_SQL),
    (plans.country_summary, plans.COUNTRY_SUMMARY_SQL),
    (plans.customer_country_names, plans.CUSTOMER_COUNTRY_NAMES_SQL),
    (plans.orphan_transactions, plans.ORPHAN_TRANSACTIONS_SQL),
    (plans.top_customers_by_spend, plans.TOP_CUSTOMERS_BY_SPEND_SQL),
    (plans.transactions_at_least, plans.TRANSACTIONS_AT_LEAST_SQL),
    (plans.stats_by_item_count, plans.STATS_BY_ITEM_COUNT_SQL),
    (plans.counts_by_customer, plans.COUNTS_BY_CUSTOMER_SQL),
    (plans.rare_high_spenders, plans.RARE_HIGH_SPENDERS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


CUSTOMERS = "id long, name string, age int, gender string, country_code int, salary double"
TX = "trans_id long, cust_id long, trans_total double, trans_num_items int, trans_desc string"


@pytest.fixture
def small(spark):
    customers = spark.createDataFrame([
        (1, "a", 9, "male", 1, 10.0), (2, "b", 10, "female", 1, 20.0),
        (2, "b", 10, "female", 1, 20.0), (3, "c", 70, "Male", 2, None),
        (4, "d", 71, None, 2, 5.0), (5, " e", 60, "male", 3, 1.0),
        (6, None, None, "male", 3, 2.0)], CUSTOMERS)
    tx = spark.createDataFrame([
        (10, 2, 199.0, 1, "x"), (11, 2, 200.0, 3, "y"), (11, 2, 200.0, 3, "y"),
        (12, 3, 600.0, None, ""), (13, 99, 50.0, 2, "z"), (14, None, 700.0, 2, "w"),
        (15, 5, None, 4, "v"), (16, 5, 3000000000.0, 5, "u"),
        (17, 4, 599.0, 1, "t")], TX)
    return customers, tx


def test_totals_keep_unmatched_keys(small):
    customers, tx = small
    rows = {r.id: r for r in ops.customer_totals(customers, tx).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 99}
    assert rows[1].num_transactions == 0 and rows[1].total_sum == 0.0
    assert rows[2].num_transactions == 3 and rows[2].total_sum == 599.0
    assert rows[99].name is None and rows[99].num_transactions == 1
    assert rows[5].total_sum == 3000000000.0 and rows[5].num_transactions == 2


def test_age_bands_close_at_70(small):
    customers, tx = small
    got = {(r.age_range, r.gender): r for r in ops.age_gender_stats(customers, tx).collect()}
    assert ("60-70", "Male") in got and got[("60-70", "Male")].max_total == 600.0
    assert ("other", None) in got and ("other", "male") in got
    assert got[("10-19", "female")].avg_total == pytest.approx(599.0 / 3)
    # customer 5 has one null total and one real one: the average ignores the null
    assert got[("60-70", "male")].avg_total == 3000000000.0
    coded = {r.age_range for r in ops.age_gender_stats(customers, tx, closed_top=False).collect()}
    assert "other" in coded


def test_rare_high_spenders_thresholds(spark):
    rows = []
    tid = 0
    for cust, high, low_only in [(1, 0, 6), (2, 1, 4), (3, 1, 5)]:
        for _ in range(high):
            tid += 1
            rows.append((tid, cust, 600.0, 1, ""))
        for _ in range(low_only):
            tid += 1
            rows.append((tid, cust, 200.0, 1, ""))
    tx = spark.createDataFrame(rows, TX)
    got = [tuple(r) for r in ops.rare_high_spenders(tx).collect()]
    assert got == [(3, 1, 6)]


def test_sample_is_stable_under_repartitioning(spark, sf001):
    a = plans.sample_transactions(spark, sf001, 0.2, seed=7)
    b = plans.sample_transactions(spark, sf001, 0.2, seed=7)
    tx = spark.read.parquet(sf001 + "/transactions.parquet")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n, k = tx.count(), a.count()
    assert abs(k - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5


def test_approx_customers_close_to_exact(spark, sf001):
    exact = {r.country_code: r.num_customers for r in plans.country_summary(spark, sf001).collect()}
    approx = {r.country_code: r.approx_customers
              for r in plans.approx_customers_per_country(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for code, n in exact.items():
        assert abs(approx[code] - n) <= 0.05 * n


def test_quantiles_are_actual_totals(spark, sf001):
    tx = spark.read.parquet(sf001 + "/transactions.parquet").where(
        F.col("trans_total").isNotNull() & F.col("trans_num_items").isNotNull())
    groups = {}
    for r in tx.select("trans_num_items", "trans_total").collect():
        groups.setdefault(r[0], []).append(r[1])
    import math
    for r in plans.approx_total_quantiles(spark, sf001).collect():
        values = sorted(groups[r.num_items])
        n = len(values)
        assert r.n == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_age_range_ends_are_included(spark):
    rows = [(i, "n", age, "male", 1, 1.0) for i, age in
            enumerate([9, 10, 19, 20, 50, 51, 69, 70, 71, None], start=1)]
    rows.append(rows[3])  # a repeated record
    customers = spark.createDataFrame(rows, CUSTOMERS)
    got = sorted(tuple(r) for r in ops.customers_in_age_range(customers, 20, 50).collect())
    assert got == [(4, 20), (5, 50)]
