import pytest

from tarn.operators import graph as graph_ops
from tarn.operators import text as text_ops
from tarn.plans import graph, ingest, text
from tarn.sources import lines as L
from tests.compare import assert_matches_sql, duck_rows

ORACLES = [
    (ingest.ingest_customer_lines, ingest.INGEST_CUSTOMER_LINES_SQL),
    (ingest.ingest_transaction_lines, ingest.INGEST_TRANSACTION_LINES_SQL),
    (ingest.ingest_point_lines, ingest.INGEST_POINT_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (graph.clean_edge_list, graph.CLEAN_EDGE_LIST_SQL),
    (graph.out_links, graph.OUT_LINKS_SQL),
    (graph.node_degrees, graph.NODE_DEGREES_SQL),
    (graph.pagerank, graph.PAGERANK_SQL),
    (graph.top_ranked_nodes, graph.TOP_RANKED_NODES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_csv_line_rules(spark):
    lines = spark.createDataFrame([
        ("a/customers_1.csv", 1, "1,Ann,20,female,3,10.5"),
        ("a/customers_1.csv", 2, '"2","Bo b"," 30","male","4","7"'),
        ("a/customers_1.csv", 3, "3,Cy,40,male,5,1.0,"),
        ("a/customers_1.csv", 4, "4,Di,n/a,male,5,1.0"),
        ("a/customers_1.csv", 5, "5,Ed,50,male,5"),
        ("a/customers_1.csv", 6, "6,Fa,50,male,5,1.0,x"),
        ("a/customers_1.csv", 7, ""),
        ("a/customers_1.csv", 8, " 8, Gil ,60, Male,1,2."),
    ], "file_name string, line_no long, line string")
    parsed = L.parse_csv_lines(lines, L.CUSTOMER_FIELDS, 6, 6)
    valid, bad = L.split_valid(parsed, ["file_name", "line_no"], L.CUSTOMER_FIELDS)
    got = {r.line_no: r for r in valid.collect()}
    assert sorted(got) == [1, 2, 3, 8]
    assert got[2].name == "Bo b" and got[2].age == 30
    assert got[8].name == " Gil " and got[8].gender == " Male" and got[8].salary == 2.0
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {4: "bad age", 5: "field count 5", 6: "field count 7", 7: "blank line"}


def test_tokens_keep_case_and_punctuation(spark):
    lines = spark.createDataFrame(
        [("Word word,  word\tWORD\r\nx\fy",), ("",), ("   ",), ("naïve 東京 it's",)], "value string")
    got = {r.word: r["count"] for r in text_ops.word_count(lines).collect()}
    assert got == {"Word": 1, "word,": 1, "word": 1, "WORD": 1, "x": 1, "y": 1,
                   "naïve": 1, "東京": 1, "it's": 1}


def test_approx_text_queries(spark, sf01):
    exact = duck_rows(text.WORD_COUNT_SQL, sf01)
    total = sum(c for _, c in exact)
    counts = dict(exact)
    est = text.approx_distinct_words(spark, sf01).first().approx_distinct
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    c100 = sorted(counts.values(), reverse=True)[99]
    top = {r.word: r.approx_count for r in text.approx_top_words(spark, sf01).collect()}
    assert len(top) <= 100
    for w, c in top.items():
        assert abs(c - counts[w]) <= 0.001 * total
        assert counts[w] >= c100 - 0.002 * total
    for w, c in counts.items():
        if c > c100 + 0.002 * total:
            assert w in top


def test_edge_line_kinds(spark):
    lines = spark.createDataFrame([
        (1, "# header"), (2, "  "), (3, "a\tb"), (4, " a  b  c "), (5, "solo"),
        (6, "x x"), (7, "\t#not\tskipped")], "line_no long, line string")
    got = [tuple(r) for r in L.clean_edge_list(lines).orderBy("line_no").collect()]
    assert got == [(3, "a", "b"), (4, "a", "b"), (6, "x", "x")]
    kinds = {r.line_no: r.kind for r in L.parse_edge_lines(lines).collect()}
    assert kinds[1] == "comment" and kinds[2] == "blank" and kinds[5] == "one field"
    assert kinds[7] == "comment"


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_links_of_a_hot_source_are_spread(spark):
    pairs = [("hub", f"n{i}") for i in range(400)] + [("a", "hub"), ("a", "b"), ("a", "b"), ("b", None), (None, "a")]
    edges = spark.createDataFrame(pairs, "src string, dst string").repartition(5)
    links = graph_ops.distinct_links(edges).where("src is not null")
    dealt = graph_ops.links_with_degrees(links, graph_ops.out_degrees(links), limit=50)
    sizes = {(r["src"], r["salt"]): r["count"] for r in dealt.groupBy("src", "salt").count().collect()}
    assert sum(src == "hub" for src, _ in sizes) == 8 and max(sizes.values()) < 100
    found = sorted(map(tuple, graph_ops.out_links(edges, limit=50).collect()), key=str)
    degree = {"hub": 400, "a": 2, "b": 1}
    assert found == sorted(((a, b, degree[a]) for a, b in set(pairs) if a), key=str)


def test_pagerank_nodes_disappear(spark):
    edges = _edges(spark, [("a", "b"), ("b", "c"), ("a", "b")])
    one = {r.node: r.rank for r in graph_ops.pagerank(edges, 1).collect()}
    assert one == pytest.approx({"b": 1.0, "c": 1.0})
    two = {r.node: r.rank for r in graph_ops.pagerank(edges, 2).collect()}
    assert two == pytest.approx({"c": 1.0})
    assert graph_ops.pagerank(edges, 3).count() == 0


def _brute_pagerank(pairs, rounds, d=0.85):
    links = sorted(set(pairs))
    deg = {}
    for s, _ in links:
        deg[s] = deg.get(s, 0) + 1
    ranks = {s: 1.0 for s in deg}
    for _ in range(rounds):
        got = {}
        for s, t in links:
            if s in ranks:
                got[t] = got.get(t, 0.0) + ranks[s] / deg[s]
        ranks = {n: (1 - d) + d * v for n, v in got.items()}
    return ranks


def test_pagerank_matches_brute_force_with_cycles(spark):
    pairs = [("1", "2"), ("2", "3"), ("3", "1"), ("3", "3"), ("4", "1"), ("1", "5"),
             ("5", "1"), ("2", "1"), ("2", "1")]
    edges = _edges(spark, pairs)
    for rounds in (1, 7, 12):
        got = {r.node: r.rank for r in graph_ops.pagerank(edges, rounds, checkpoint_every=3).collect()}
        assert got == pytest.approx(_brute_pagerank(pairs, rounds))
    conv = graph_ops.pagerank_until_converged(edges, max_rounds=500, tol=1e-9).collect()
    n = conv[0].rounds
    assert 1 < n < 500
    assert {r.node: r.rank for r in conv} == pytest.approx(_brute_pagerank(pairs, n))
