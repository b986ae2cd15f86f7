"""Buyer segments, sets of contributions and the word index."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tarn.operators import itemsets, segments
from tarn.operators import text as text_ops
from tarn.plans import customers, documents, text
from tests.compare import assert_matches_sql


def brute_sets(rows, at_least=5, percent=1):
    """Sets that enough rows hold, grown by one item at a time."""
    rows = [s for s in ({x for x in row or [] if x is not None} for row in rows) if s]
    enough = lambda items: sum(set(items) <= r for r in rows) >= max(at_least, len(rows) * percent / 100)
    level = [(x,) for x in sorted(set().union(*rows)) if enough((x,))] if rows else []
    out = {}
    while level:
        out |= {s: sum(set(s) <= r for r in rows) for s in level}
        level = [(*s, t[-1]) for s in level for t in level if s[:-1] == t[:-1] and s[-1] < t[-1] and enough((*s, t[-1]))]
    return {s: (n, pytest.approx(n / len(rows))) for s, n in out.items()}


def found_sets(df):
    return {tuple(r["items"]): (r["docs"], r["share"]) for r in df.collect()}


def test_frequent_sets_match_brute_force(spark, sf001):
    rng = random.Random(2)
    rows = [rng.choices(["a", "B", "b", " b", "é", "z", None], k=rng.randrange(7)) for _ in range(700)] + [None] * 40 + [["w", "w"]] * 5
    made_up = spark.createDataFrame([(r,) for r in rows], "contribs array<string>")
    assert found_sets(itemsets.frequent_sets(made_up, "contribs")) == brute_sets(rows)
    assert found_sets(itemsets.frequent_sets(made_up.limit(3), "contribs")) == {}
    bios = [r[0] for r in spark.read.parquet(f"{sf001}/bios.parquet").select("contribs").collect()]
    assert found_sets(documents.contribution_sets(spark, sf001)) == brute_sets(bios)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_word_index_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(text.word_index(spark, data_dir), text.WORD_INDEX_SQL, data_dir)


def test_word_index_of_common_words_and_search(spark, tmp_path):
    rows = [(i, "the " * (1 + i % 2) + ("rare" if i == 7 else "word")) for i in range(40)] + [(50, ""), (51, "  "), (52, None)]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    text_ops.write_word_index(text_ops.word_index(lines, limit=3), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in index.collect()}
    assert len(found) == 80 and found["the", 1] == (2, pytest.approx(2 * math.log(43 / 40)))
    assert [r[0] for r in text_ops.search_lines(index, ["rare", "the"], 3).collect()] == [7, 1, 3]


def split_cost(points, labels):
    cost = 0.0
    for label in set(labels):
        own = [p for p, s in zip(points, labels) if s == label]
        centre = [sum(c) / len(own) for c in zip(*own)]
        cost += sum((x - centre[0]) ** 2 + (y - centre[1]) ** 2 for x, y in own)
    return cost


def test_segments_find_made_up_groups_and_place_later_buyers(spark):
    rng = random.Random(4)
    groups = [(2, 5.0), (2, 900.0), (12, 5.0), (12, 900.0), (70, 5.0), (70, 900.0)]
    buyers = {i: groups[i % 6] for i in range(90)}
    rows = [(i, mean * rng.uniform(0.9, 1.1)) for i, (n, mean) in buyers.items() for _ in range(n)]
    tx = spark.createDataFrame([*rows, (None, 5.0), (900, None), (901, -3.0)], "cust_id long, trans_total double")
    habits = segments.buyer_habits(tx)
    centres = segments.find_segments(habits)
    placed = {r["id"]: r["segment"] for r in segments.place_buyers(habits, centres).collect()}
    by_spend = sorted(range(6), key=lambda g: -groups[g][0] * groups[g][1])
    assert placed == {i: by_spend.index(i % 6) + 1 for i in buyers}
    later = segments.buyer_habits(spark.createDataFrame([(1000, 880.0), (1000, 910.0)], "cust_id long, trans_total double"))
    assert segments.place_buyers(later, centres).first()["segment"] == by_spend.index(1) + 1


def test_segments_of_few_or_no_buyers(spark):
    tx = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 50.0)], "cust_id long, trans_total double")
    for rows, expected in ((tx, {1: 2, 2: 2, 3: 1}), (tx.where("cust_id < 3"), {1: 1, 2: 1}), (tx.limit(0), {})):
        habits = segments.buyer_habits(rows)
        assert {r["id"]: r["segment"] for r in segments.place_buyers(habits, segments.find_segments(habits)).collect()} == expected


def test_segments_of_the_transactions_cost_little(spark, sf001):
    rows = customers.customer_segments(spark, sf001).collect()
    raw = [(math.log(r["num_transactions"]), math.log(r["total_sum"] / r["num_transactions"])) for r in rows]
    means = [sum(c) / len(raw) for c in zip(*raw)]
    scales = [math.sqrt(sum((v - m) ** 2 for v in c) / len(raw)) for c, m in zip(zip(*raw), means)]
    points = [tuple((v - m) / s for v, m, s in zip(p, means, scales)) for p in raw]
    best, rng = math.inf, random.Random(1)
    for _ in range(60):  # plain k-means from many random starts
        centres = rng.sample(points, 6)
        for _ in range(25):
            labels = [min(range(6), key=lambda c: math.dist(p, centres[c])) for p in points]
            members = [[p for p, s in zip(points, labels) if s == c] or [centres[c]] for c in range(6)]
            centres = [tuple(sum(v) / len(own) for v in zip(*own)) for own in members]
        best = min(best, split_cost(points, labels))
    assert split_cost(points, [r["segment"] for r in rows]) <= 1.05 * best
    spent = Counter()
    for r in rows:
        spent[r["segment"]] += r["total_sum"]
    size = Counter(r["segment"] for r in rows)
    assert sorted(size) == sorted(size, key=lambda s: -spent[s] / size[s]) == [1, 2, 3, 4, 5, 6]
