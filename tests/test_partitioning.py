"""Results must not depend on how many partitions the shuffles use."""

import pytest

from tarn.plans import customers, graph, spatial, text, trees
from tests.compare import assert_same_rows

QUERIES = [customers.customer_summary, text.word_count, spatial.spatial_join,
           spatial.radius_neighbor_counts, graph.pagerank, trees.tree_descendants,
           trees.tree_ancestors]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_under_any_partitioning(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(query(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], rel=1e-9)
