"""Link-graph jobs over the ``edge_lines`` table (``line_no, line``): raw
lines of a directed edge-list file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import graph as ops
from tarn.operators.components import component_report
from tarn.sources import lines as L
from tarn.sources.tables import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_edge_list(read_table(spark, data_dir, "edge_lines"))


def clean_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, src, dst`` of every edge line."""
    return _edges(spark, data_dir)


def skipped_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of skipped lines by kind: blank, comment, one field."""
    parsed = L.parse_edge_lines(read_table(spark, data_dir, "edge_lines"))
    return (parsed.where(F.col("kind") != "edge")
            .groupBy("kind").agg(F.count(F.lit(1)).alias("lines")))


# Edge lines after trimming, split on runs of spaces or tabs.
_EDGES_CTE = r"""
WITH t AS (
  SELECT line_no, regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS s
  FROM edge_lines),
f AS (SELECT line_no, s, regexp_split_to_array(s, '[ \t]+') AS p FROM t),
edges AS (
  SELECT line_no, p[1] AS src, p[2] AS dst FROM f
  WHERE s <> '' AND NOT starts_with(s, '#') AND len(p) >= 2),
links AS (SELECT DISTINCT src, dst FROM edges),
deg AS (SELECT src, count(*) AS out_degree FROM links GROUP BY src)
"""

CLEAN_EDGE_LIST_SQL = _EDGES_CTE + "SELECT line_no, src, dst FROM edges"


def out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links with the out-degree of each source."""
    return ops.out_links(_edges(spark, data_dir))


OUT_LINKS_SQL = _EDGES_CTE + """
SELECT l.src, l.dst, d.out_degree FROM links l JOIN deg d ON l.src = d.src
"""


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every node."""
    return ops.node_degrees(_edges(spark, data_dir))


NODE_DEGREES_SQL = _EDGES_CTE + """,
o AS (SELECT src AS node, count(*) AS n FROM links GROUP BY src),
i AS (SELECT dst AS node, count(*) AS n FROM links GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) AS in_degree
FROM o FULL OUTER JOIN i ON o.node = i.node
"""


def link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every node."""
    return ops.link_clustering(_edges(spark, data_dir))


LINK_CLUSTERING_SQL = _EDGES_CTE + """,
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
both_ways AS (SELECT a AS node, b AS other FROM e UNION ALL SELECT b, a FROM e),
corners AS (SELECT x.a AS i, x.b AS j, y.b AS k FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
corner AS (SELECT i AS node FROM corners UNION ALL SELECT j FROM corners UNION ALL SELECT k FROM corners),
tri AS (SELECT node, count(*) AS n FROM corner GROUP BY node),
deg_all AS (SELECT node, count(*) AS n FROM both_ways GROUP BY node),
nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links)
SELECT node, coalesce(d.n, 0) AS neighbors, coalesce(tri.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN 2.0::DOUBLE * coalesce(tri.n, 0) / (d.n * (d.n - 1)) ELSE 0.0 END AS clustering
FROM nodes LEFT JOIN deg_all d USING (node) LEFT JOIN tri USING (node)
"""


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which nodes links connect at all, and which can reach each other along them."""
    return component_report(_edges(spark, data_dir).toDF("line_no", "a", "b"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised PageRank, damping 0.85, after 50 rounds."""
    return ops.pagerank(_edges(spark, data_dir), iterations=50, damping=0.85)


# Rounds unrolled by a recursive query: each step reads the previous round.
_PAGERANK_CTE = _EDGES_CTE.replace("WITH t AS", "WITH RECURSIVE t AS") + """,
ranks(round, node, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT r.round + 1, l.dst, 0.15 + 0.85 * sum(r.rank / d.out_degree)
  FROM ranks r JOIN deg d ON r.node = d.src JOIN links l ON l.src = r.node
  WHERE r.round < 50
  GROUP BY r.round, l.dst)
"""

PAGERANK_SQL = _PAGERANK_CTE + "SELECT node, rank FROM ranks WHERE round = 50"


def pagerank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank until ranks stop changing by 1e-6, at most 200 rounds."""
    return ops.pagerank_until_converged(_edges(spark, data_dir), max_rounds=200, tol=1e-6)


def pagerank_personalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank seen from the hubs, nodes 1 to 12, after 50 rounds."""
    return ops.personalised_pagerank(_edges(spark, data_dir), [str(i) for i in range(1, 13)], iterations=50)


PAGERANK_PERSONALISED_SQL = _EDGES_CTE.replace("WITH t AS", "WITH RECURSIVE t AS") + """,
hubs AS (SELECT node FROM (SELECT src AS node FROM links UNION SELECT dst FROM links)
         WHERE node IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12')),
ranks(round, node, rank) AS (
  SELECT 0, node, 1.0::DOUBLE FROM hubs
  UNION ALL
  SELECT round, node, sum(rank) FROM (
    SELECT r.round + 1 AS round, l.dst AS node, 0.85 * r.rank / d.out_degree AS rank
    FROM ranks r JOIN deg d ON r.node = d.src JOIN links l ON l.src = r.node WHERE r.round < 50
    UNION ALL
    SELECT DISTINCT r.round + 1, h.node, 0.15::DOUBLE FROM ranks r JOIN hubs h ON true WHERE r.round < 50)
  GROUP BY round, node)
SELECT node, rank FROM ranks WHERE round = 50
"""


def top_ranked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 nodes with the highest rank after 50 rounds."""
    return ops.top_ranked_nodes(pagerank(spark, data_dir), 100)


TOP_RANKED_NODES_SQL = _PAGERANK_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rank DESC, node ASC) AS INTEGER) AS rank_position,
         node, rank
  FROM ranks WHERE round = 50)
WHERE rank_position <= 100
"""


def link_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees and PageRank after 50 rounds of every node."""
    return ops.node_report(_edges(spark, data_dir))


LINK_FILE_REPORT_SQL = PAGERANK_SQL.replace("SELECT node, rank FROM ranks WHERE round = 50", """
SELECT coalesce(o.src, i.node) AS node, coalesce(o.out_degree, 0) AS out_degree, coalesce(i.n, 0) AS in_degree, r.rank
FROM deg o FULL OUTER JOIN (SELECT dst AS node, count(*) AS n FROM links GROUP BY dst) i ON o.src = i.node
LEFT JOIN (SELECT node, rank FROM ranks WHERE round = 50) r ON r.node = coalesce(o.src, i.node)
""")


def link_file_report_job(spark: SparkSession, paths: str | list[str], nodes_path: str, iterations: int = 50) -> dict[str, int]:
    """From text files with one link per line to a Parquet table of all nodes.

    Returns how many lines were skipped, by kind: blank, comment, one field.
    """
    parsed = L.parse_edge_lines(L.read_lines(spark, paths), "value")
    skipped = parsed.where(F.col("kind") != "edge").groupBy("kind").count().collect()
    edges = parsed.where(F.col("kind") == "edge").select("src", "dst")
    ops.node_report(edges, iterations).write.parquet(nodes_path)
    return {kind: 0 for kind in ("blank", "comment", "one field")} | {r["kind"]: r["count"] for r in skipped}
