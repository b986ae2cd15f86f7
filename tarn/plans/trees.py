"""Category tree jobs over ``category_parents`` (``id, parent``) and
``category_children`` (``id, children``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import trees as ops
from tarn.sources.sinks import write_parquet
from tarn.sources.tables import read_table


def _parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_parents")


def _children(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_children")


# Upward walks: the path guards against cycles, the walk stops at a null or
# missing parent.
_WALK_CTE = """
WITH RECURSIVE nav AS (
  SELECT p.id, p.parent, q.id IS NOT NULL AS pe
  FROM category_parents p LEFT JOIN category_parents q ON p.parent = q.id),
w(start, node, level, path) AS (
  SELECT id, id, 0, [id] FROM category_parents
  UNION ALL
  SELECT w.start, n.parent, w.level + 1, list_append(w.path, n.parent)
  FROM w JOIN nav n ON n.id = w.node
  WHERE n.parent IS NOT NULL AND n.pe AND NOT list_contains(w.path, n.parent))
"""


def tree_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's ancestors with their distance."""
    return ops.tree_ancestors(_parents(spark, data_dir))


TREE_ANCESTORS_SQL = _WALK_CTE + """
SELECT start, node AS name, CAST(level AS INTEGER) AS level FROM w WHERE level >= 1
"""


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of categories below every category."""
    return ops.subtree_sizes(_parents(spark, data_dir))


SUBTREE_SIZES_SQL = _WALK_CTE + """
SELECT c.id, count(a.start) AS descendants
FROM category_parents c LEFT JOIN (SELECT * FROM w WHERE level >= 1) a ON a.node = c.id
GROUP BY c.id
"""


def tree_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories on a cycle, with a dangling parent, or detached."""
    return ops.tree_integrity_report(_parents(spark, data_dir))


TREE_INTEGRITY_REPORT_SQL = _WALK_CTE + """,
e AS (SELECT start, node FROM w QUALIFY level = max(level) OVER (PARTITION BY start)),
r AS (SELECT e.start, n.parent AS np FROM e JOIN nav n ON n.id = e.node)
SELECT * FROM (
  SELECT c.id, c.parent,
         CASE WHEN r.np = c.id THEN 'cycle'
              WHEN c.parent IS NOT NULL AND NOT c.pe THEN 'dangling'
              WHEN r.np IS NOT NULL THEN 'detached' END AS kind
  FROM nav c JOIN r ON r.start = c.id)
WHERE kind IS NOT NULL
"""


def integrity_counts_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the integrity report and return the number of categories per kind."""
    report = tree_integrity_report(spark, data_dir)
    write_parquet(report, out_dir)
    written = spark.read.parquet(out_dir)
    return {r["kind"]: r["n"] for r in written.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}


def tree_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height in nodes of every tree, from each root."""
    return ops.tree_height(_parents(spark, data_dir))


TREE_HEIGHT_SQL = """
WITH RECURSIVE d(root, node, level) AS (
  SELECT id, id, 1 FROM category_parents WHERE parent IS NULL
  UNION ALL
  SELECT d.root, c.id, d.level + 1 FROM d JOIN category_parents c ON c.parent = d.node)
SELECT root, CAST(max(level) AS INTEGER) AS height FROM d GROUP BY root
"""


def parent_to_child_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category with the sorted list of its children."""
    return ops.parent_to_child_links(_parents(spark, data_dir))


PARENT_TO_CHILD_LINKS_SQL = """
SELECT c.id, coalesce(list(k.id ORDER BY k.id) FILTER (WHERE k.id IS NOT NULL), []::VARCHAR[])
         AS children
FROM category_parents c LEFT JOIN category_parents k ON k.parent = c.id
GROUP BY c.id
"""


def parent_to_child_links_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the child-link collection."""
    write_parquet(parent_to_child_links(spark, data_dir), out_dir)


def tree_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent rows of every listed category in the child-link collection."""
    return ops.tree_parent(_children(spark, data_dir))


TREE_PARENT_SQL = """
SELECT DISTINCT node, parent FROM (
  SELECT unnest(children) AS node, id AS parent FROM category_children)
WHERE node IS NOT NULL
"""


def tree_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth-first descendants of every root of the child-link collection."""
    return ops.tree_descendants(_children(spark, data_dir))
