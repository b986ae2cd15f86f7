"""Purchase alerts: any split into batches, and a restart, give the same alerts."""

import random

import pytest
from tarn.streaming import alerts, io


def brute_alerts(rows):
    found, before = {}, {}
    for i, buyer, cents in sorted({r for r in rows if None not in r}):
        earlier = before.setdefault(buyer, [])
        if len(earlier) >= 5 and cents * len(earlier) > 10 * sum(earlier):
            found[i] = (buyer, cents / 100, len(earlier), pytest.approx(sum(earlier) / len(earlier) / 100))
        earlier.append(cents)
    return found


def test_alerts_over_many_batches_and_a_restart(spark, tmp_path):
    rng = random.Random(6)
    # Made-up purchases in cents: one buyer makes half of them, and some arrive twice.
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([1999, 2000, 2001, 60000, None])) for i in range(40, 160)]
    rows += [(i, 7, 1999) for i in range(1, 6)] + [(6, 7, 19990), (7, 8, 5)] + [(i, 9, 1999) for i in range(10, 15)] + [(16, 9, 19991)]
    rows += rows[::4]
    tx = spark.createDataFrame([(i, b, None if c is None else c / 100) for i, b, c in rows], "trans_id long, cust_id long, trans_total double")
    place = lambda name: str(tmp_path / name)

    def run():
        arriving = io.read_file_stream(spark, place("in") + "/*", tx.schema, "parquet", max_files_per_trigger=1)
        alerts.purchase_alerts_stream(arriving, place("out"), place("state"), place("checkpoint"))

    io.write_ordered_segments(tx.where("trans_id <= 90"), "trans_id", 40, place("in/1"))
    run()
    first = {r[0]: tuple(r[1:]) for r in alerts.read_alerts(spark, place("out")).collect()}
    assert first == brute_alerts([r for r in rows if r[0] <= 90]) and 16 in first and 6 not in first
    tx.where("trans_id > 90").coalesce(1).write.parquet(place("in/2"))
    run()
    found = alerts.read_alerts(spark, place("out")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_alerts(rows) and len(found) == len(brute_alerts(rows))


def judged(spark, rows, stretch):
    """Alerts of one batch of made-up purchases that lie together by buyer, as a stream hands them over."""
    tx = spark.createDataFrame([(i, b, None if c is None else c / 100) for i, b, c in rows], "trans_id long, cust_id long, trans_total double")
    known = spark.createDataFrame([], alerts.SUMS)
    purchases = alerts.new_purchases(tx, known).repartition("cust_id").persist()
    return purchases, alerts.purchase_alerts(purchases, 5, 10, stretch)


@pytest.mark.parametrize("stretch", [1, 7, 40, 10_000])
def test_buyers_with_many_and_with_few_purchases_in_a_batch(spark, stretch):
    rng = random.Random(stretch)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([1999, 2000] * 8 + [-500, 60000, None])) for i in range(-50, 250)]
    rows += rows[::3] + [(None, 1, 2000), (None, None, None)]
    purchases, found = judged(spark, rows, stretch)
    expected = brute_alerts(rows)
    assert expected and {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    purchases.unpersist()


def test_purchases_of_ordinary_buyers_stay_where_they_are(spark):
    purchases, found = judged(spark, [(i, i % 20, 60000 if i > 180 else 2000) for i in range(200)], 50)
    assert len(found.collect()) == 19
    ran = found._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "Window" in ran and "stretch" not in ran
    purchases.unpersist()
