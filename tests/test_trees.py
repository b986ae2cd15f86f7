from collections import deque

import pytest
from pyspark.sql import functions as F

from tarn.operators import trees as ops
from tarn.plans import trees
from tests.compare import assert_matches_sql, assert_same_rows

ORACLES = [
    (trees.tree_ancestors, trees.TREE_ANCESTORS_SQL),
    (trees.subtree_sizes, trees.SUBTREE_SIZES_SQL),
    (trees.tree_integrity_report, trees.TREE_INTEGRITY_REPORT_SQL),
    (trees.tree_height, trees.TREE_HEIGHT_SQL),
    (trees.parent_to_child_links, trees.PARENT_TO_CHILD_LINKS_SQL),
    (trees.tree_parent, trees.TREE_PARENT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


# A small forest: Arts -> Crafts -> {Weaving -> {Silk, wool}, Pottery},
# a lone root, a two-node cycle with a tail, and a dangling parent.
PARENTS = [("Arts", None), ("Crafts", "Arts"), ("Weaving", "Crafts"),
           ("Pottery", "Crafts"), ("Silk", "Weaving"), ("wool", "Weaving"),
           ("Lone", None), ("c1", "c2"), ("c2", "c1"), ("tail", "c1"), ("self", "self"),
           ("orphan", "missing"), ("under", "orphan")]


@pytest.fixture
def parents(spark):
    return spark.createDataFrame(PARENTS, "id string, parent string")


def test_ancestors_and_heights(parents):
    anc = {(r.start, r.name): r.level for r in ops.tree_ancestors(parents).collect()}
    assert anc[("Silk", "Weaving")] == 1 and anc[("Silk", "Arts")] == 3
    assert anc[("c1", "c2")] == 1 and ("c1", "c1") not in anc
    assert anc[("tail", "c1")] == 1 and anc[("tail", "c2")] == 2
    assert not any(s == "self" for s, _ in anc) and ("under", "orphan") in anc
    heights = {r.root: r.height for r in ops.tree_height(parents).collect()}
    assert heights == {"Arts": 4, "Lone": 1}
    kinds = {r.id: r.kind for r in ops.tree_integrity_report(parents).collect()}
    assert kinds == {"c1": "cycle", "c2": "cycle", "self": "cycle", "tail": "detached",
                     "orphan": "dangling", "under": "detached"}
    sizes = {r.id: r.descendants for r in ops.subtree_sizes(parents).collect()}
    assert sizes["Arts"] == 5 and sizes["c1"] == 2 and sizes["wool"] == 0


def _brute_bfs(rows):
    kids = {i: c for i, c in rows}
    listed = {x for _, c in rows for x in (c or []) if x is not None}
    out = []
    for root in (i for i, _ in rows if i not in listed):
        seen, q, seq = {root}, deque([(root, 0)]), 0
        while q:
            node, lvl = q.popleft()
            for ch in kids.get(node) or []:
                if ch is None or ch in seen:
                    continue
                seen.add(ch)
                seq += 1
                out.append((root, ch, lvl + 1, seq))
                q.append((ch, lvl + 1))
    return out


def test_descendants_breadth_first(spark, sf001, odd):
    rows = [("Arts", ["Crafts"]), ("Crafts", ["Pottery", "Weaving"]),
            ("Weaving", ["Silk", "wool", "Silk"]), ("Pottery", []), ("Silk", None),
            ("wool", ["Pottery", "ghost", "Arts2"]), ("Arts2", ["x"]), ("R2", ["wool", "y"])]
    df = spark.createDataFrame(rows, "id string, children array<string>")
    assert_same_rows(ops.tree_descendants(df).collect(), _brute_bfs(rows))
    for folder in (sf001, odd):
        real = spark.read.parquet(folder + "/category_children.parquet")
        brute = _brute_bfs([(r.id, r.children) for r in real.collect()])
        assert_same_rows(trees.tree_descendants(spark, folder).collect(), brute)


def test_depth_guard(parents):
    with pytest.raises(ops.DepthExceeded):
        ops.tree_ancestors(parents, max_depth=1)


def test_row_numbers_split_large_groups(spark):
    from tarn.functions.ranking import row_number_within
    rows = [("big", i, f"k{i:05d}") for i in range(3000)] + [("small", i, "x") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, a int, b string")
    got = row_number_within(df, "g", ["a", "b"], "seq", partitions=7).collect()
    assert sorted((r.g, r.a, r.seq) for r in got) == sorted(
        [("big", i, i + 1) for i in range(3000)] + [("small", i, i + 1) for i in range(5)])


def test_subsets_of_starts_and_roots(spark, parents):
    starts = spark.createDataFrame([("Silk",), ("c1",)], "id string")
    got = {(r.start, r.name) for r in ops.tree_ancestors(parents, starts=starts).collect()}
    assert got == {("Silk", "Weaving"), ("Silk", "Crafts"), ("Silk", "Arts"), ("c1", "c2")}
    roots = spark.createDataFrame([("Lone",)], "id string")
    assert [tuple(r) for r in ops.tree_height(parents, roots=roots).collect()] == [("Lone", 1)]
    kids = spark.createDataFrame([("a", ["b", "c"]), ("d", ["b"])], "id string, children array<string>")
    nodes = spark.createDataFrame([("b",)], "id string")
    assert sorted(tuple(r) for r in ops.tree_parent(kids, nodes).collect()) == [("b", "a"), ("b", "d")]
    only_a = spark.createDataFrame([("a",)], "id string")
    assert {r.root for r in ops.tree_descendants(kids, roots=only_a).collect()} == {"a"}


def test_height_of_a_very_deep_tree(spark):
    chain = spark.range(0, 100_000).select(F.col("id").cast("string").alias("id"), F.when(F.col("id") > 0, (F.col("id") - 1).cast("string")).alias("parent"))
    odd = spark.createDataFrame([("x", "y"), ("y", "x"), ("below", "x"), ("lost", "nowhere"), ("child", "lost"), ("self", "self"), ("top", None)], "id string, parent string")
    assert {tuple(r) for r in ops.tree_height(chain.unionByName(odd)).collect()} == {("0", 100_000), ("top", 1)}
