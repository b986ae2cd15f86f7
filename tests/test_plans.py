"""Plan shape: range and distance joins must plan as equi-joins, and no
query may call back into Python row by row."""

import pytest

from tarn.plans import customers, documents, graph, spatial, text

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [spatial.spatial_join, spatial.spatial_join_window, spatial.points_per_rectangle,
           spatial.relative_density, spatial.top_cell_neighbors, spatial.radius_neighbor_counts,
           spatial.distance_outliers, customers.customer_totals, customers.orphan_transactions,
           text.word_count, graph.out_links, documents.shared_contributions, documents.push_contrib]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_nested_loops_or_python(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_filters_reach_the_scan(spark, sf001):
    plan = customers.transactions_at_least(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(trans_total,200.0)" in plan
    pruned = text.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in pruned
