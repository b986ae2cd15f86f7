"""Components, density clusters and triangles against brute-force versions."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tarn.operators import components, density, graph
from tarn.operators.components import component_report, connected_components
from tarn.plans import graph as graph_jobs
from tarn.plans import spatial
from tests.compare import assert_matches_sql


def merged(nodes, links):
    """Every node's smallest partner, by relabelling."""
    of = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((of[a], of[b]))
        if low != high:
            of = {n: low if c == high else c for n, c in of.items()}
    return of


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000)]
    links += [(rng.randrange(6000, 6200), rng.randrange(6000, 6200)) for _ in range(110)]
    rng.shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == merged({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def reachable(start, after):
    seen, todo = {start}, [start]
    while todo:
        new = after.get(todo.pop(), set()) - seen
        seen |= new
        todo += new
    return seen


def brute_components(links):
    """Both kinds of component of every node, by walking from each."""
    after, both = {}, {}
    for a, b in links:
        after.setdefault(a, set()).add(b)
        both.setdefault(a, set()).add(b)
        both.setdefault(b, set()).add(a)
    ahead = {n: reachable(n, after) for n in both}
    out = {}
    for n in both:
        whole, core = reachable(n, both), {m for m in ahead[n] if n in ahead[m]}
        out[n] = (min(whole), len(whole), min(core), len(core))
    return out


def test_strong_components_of_rings_chains_and_random_links(spark):
    rng = random.Random(5)
    links = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(10)]
    links += [("r7", "c00"), ("alone", "alone"), ("é", "z"), ("z", "é"), ("Z", "z"), ("c07", "c05")]
    links += [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(80)]
    links += links[::5]
    rng.shuffle(links)
    rows = spark.createDataFrame([*links, (None, "x"), ("x", None)], "a string, b string")
    assert {r[0]: tuple(r[1:]) for r in component_report(rows).collect()} == brute_components(links)
    assert component_report(spark.createDataFrame([], "a string, b string")).count() == 0


def test_a_well_linked_core_is_searched_once(spark, monkeypatch):
    rng = random.Random(7)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(3200)] + [(i, i + 1) for i in range(390, 420)]
    kept, searched = components.stored, []

    def counted(rows, purpose="rows"):
        rows = kept(rows, purpose)
        if purpose == "reach":
            searched.append(rows.count())
        return rows

    monkeypatch.setattr(components, "stored", counted)
    found = {r[0]: tuple(r[1:]) for r in component_report(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == brute_components(links)
    assert sum(searched) < 3 * len(found)  # each node once in both directions, and a small rest


def test_components_of_the_link_table(spark, sf001):
    links = [(r["src"], r["dst"]) for r in graph_jobs.clean_edge_list(spark, sf001).collect()]
    found = {r[0]: tuple(r[1:]) for r in graph_jobs.link_components(spark, sf001).collect()}
    assert found == brute_components(links)


def brute_clusters(points, r, k):
    rows = Counter(p for p in points if None not in p)
    near = lambda p, q: (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2
    core = {p for p in rows if sum(n for q, n in rows.items() if near(p, q) <= r * r) - 1 >= k}
    of = merged(core, [(p, q) for p, q in combinations(core, 2) if near(p, q) <= r * r])
    out = {}
    for p, n in rows.items():
        close = min(((near(p, q), q) for q in core if near(p, q) <= r * r), default=None)
        out[p] = (n, p in core, *(of[close[1]] if close else (None, None)))
    return out


@pytest.mark.parametrize("r,k", [(1, 2), (3, 4), (7, 12), (40, 30)])
def test_density_clusters_match_brute_force(spark, r, k):
    rng = random.Random(r)
    span = 12 * r
    points = [(rng.randint(-span, span), rng.randint(-span, span)) for _ in range(250)]
    points += [(x, 5 * r) for x in range(-span, span, max(1, r // 2)) for _ in range(k // 2 + 1)]  # a chain across many cells
    points += [(int(rng.gauss(0, r)), int(rng.gauss(-4 * r, r))) for _ in range(200)] + [(span * 100, span * 100)] * (k + 1)
    points += [(None, 1), (1, None), (None, None)]
    found = density.density_clusters(spark.createDataFrame(points, "x long, y long"), r, k).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in found} == brute_clusters(points, r, k)


def test_density_clusters_of_the_points_table(spark, sf001):
    points = [tuple(row) for row in spark.read.parquet(f"{sf001}/points.parquet").select("x", "y").collect()]
    found = spatial.density_clusters(spark, sf001).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in found} == brute_clusters(points, 40, 50)


@pytest.mark.parametrize("limit", [3, 1_000_000])
def test_triangles_around_a_hub(spark, limit):
    rng = random.Random(8)
    links = [("hub", f"n{i}") for i in range(150)] + [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(300)]
    links += [(b, a) for a, b in links[::3]] + links[::4] + [("alone", "alone")]
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    near = {n: others - {n} for n, others in near.items()}
    found = {r["node"]: r for r in graph.link_clustering(spark.createDataFrame(links, "src string, dst string"), limit).collect()}
    assert set(found) == set(near)
    for node, others in near.items():
        triangles = sum(b in near[a] for a, b in combinations(others, 2))
        pairs = len(others) * (len(others) - 1) / 2
        assert tuple(found[node][1:]) == (len(others), triangles, pytest.approx(triangles / pairs if pairs else 0.0))


def exchanges(plan):
    """The exchanges that a query ran, without those whose result another one shared."""
    inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "BroadcastQueryStage": "plan", "ResultQueryStage": "plan"}
    name = plan.nodeName()
    if name in inner:
        return exchanges(getattr(plan, inner[name])())
    below = [] if name == "ReusedExchange" else [x for i in range(plan.children().size()) for x in exchanges(plan.children().apply(i))]
    return below + [plan.simpleString(100)] * (name == "Exchange")


def test_clustering_brings_copies_of_links_together_once(spark):
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "d"), ("d", "d"), ("a", None), (None, "e"), (None, None)]
    found = graph.link_clustering(spark.createDataFrame(links * 2, "src string, dst string"))
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1, 1.0), ("b", 2, 1, 1.0), ("c", 2, 1, 1.0), ("d", 0, 0, 0.0)}
    by_both_ends = [x for x in exchanges(found._jdf.queryExecution().executedPlan()) if x.count("#") == 2]
    assert len(by_both_ends) == 2  # one for neighbours, one for links from a node to itself


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(graph_jobs.link_clustering, graph_jobs.LINK_CLUSTERING_SQL),
                                       (graph_jobs.link_file_report, graph_jobs.LINK_FILE_REPORT_SQL),
                                       (graph_jobs.pagerank_personalised, graph_jobs.PAGERANK_PERSONALISED_SQL)])
def test_graph_reports_match_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_report_from_a_link_file(spark, tmp_path):
    (tmp_path / "links.txt").write_text("# made-up links\na b\n\nb\ta extra\n a  b\nc\nc c\n#\n")
    skipped = graph_jobs.link_file_report_job(spark, str(tmp_path / "links.txt"), str(tmp_path / "nodes"))
    assert skipped == {"blank": 1, "comment": 2, "one field": 1}
    found = {r[0]: tuple(r[1:]) for r in spark.read.parquet(str(tmp_path / "nodes")).collect()}
    assert found == {n: (1, 1, pytest.approx(1.0)) for n in "abc"}
