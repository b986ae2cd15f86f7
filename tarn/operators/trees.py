"""Category forests stored as parent links (``id, parent``) or child links
(``id, children``).

Upward walks use pointer jumping: the number of rounds grows with the
logarithm of the depth.  Downward breadth-first listing is a
level-synchronous frontier loop, one join per level.  Every round's state
is checkpointed to the session's checkpoint folder; that keeps plans short
and lets a lost executor redo one round instead of the whole walk.  Walks
stop before repeating a node, so cycles end them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.ranking import row_number_within
from tarn.session import checkpoint_root, stored


class DepthExceeded(RuntimeError):
    """A traversal went deeper than the ``max_depth`` that the caller set."""


def _navigation(parents: DataFrame) -> DataFrame:
    """``id, parent, parent_exists`` for every category."""
    ids = parents.select(F.col("id").alias("_pid")).distinct()
    return (parents.select("id", "parent")
            .join(ids, F.col("parent") == F.col("_pid"), "left")
            .select("id", "parent", F.col("_pid").isNotNull().alias("parent_exists")))


def walk_up(parents: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Upward walks from every category, by pointer jumping.

    Returns ``start, path, last, reason``: ``path`` lists the ancestors in
    order (the parent first), ``last`` is the last node listed (the start
    itself when none is) and ``reason`` says why the walk ended: ``root``
    (a null parent), ``dangling`` (a parent with no row), ``cycle`` (the
    next node is the start) or ``loop`` (the next node is listed already).

    Round ``k`` knows, for every node, the path of its first ``2 ** k``
    steps and the node ``2 ** k`` steps up (``jump``).  One self-join on
    ``jump`` doubles both, so the number of rounds is about ``log2`` of the
    depth.  A walk stops growing once its path is shorter than ``2 ** k``:
    it reached a root or a missing parent, or it repeated a node, after
    which a walk up a parent chain only goes round the same cycle again.
    Paths are kept free of repeats (``array_distinct`` keeps first
    occurrences, which is exactly the walk up to its first repeat).
    """
    checkpoint_root(parents.sparkSession)
    nav = _navigation(parents).checkpoint(eager=True)
    step = F.when(F.col("parent_exists"), F.col("parent"))
    state = nav.select(F.col("id").alias("start"),
                       F.filter(F.array(step), lambda x: x.isNotNull() & (x != F.col("id"))).alias("path"),
                       step.alias("jump")).checkpoint(eager=True)
    span = 1
    while not (growing := state.where(F.size("path") == span)).isEmpty():
        if max_depth is not None and span > max_depth:
            raise DepthExceeded(f"parent chains deeper than {max_depth}")
        other = state.select(F.col("start").alias("jump"), F.col("path").alias("more"),
                             F.col("jump").alias("next_jump"))
        grown = F.filter(F.array_distinct(F.concat("path", F.coalesce("more", F.array().cast("array<string>")))),
                         lambda x: x != F.col("start"))
        # Walks that ended keep their path and stay out of the join.
        ended = state.where(F.size("path") != span).select("start", "path", F.lit(None).cast("string").alias("jump"))
        state = (growing.join(other, "jump", "left").select("start", grown.alias("path"), F.col("next_jump").alias("jump"))
                 .unionByName(ended).checkpoint(eager=True))
        span *= 2
    last = F.coalesce(F.try_element_at(F.col("path"), F.lit(-1)), F.col("start"))
    ends = state.select("start", "path", last.alias("last"))
    reason = (F.when(F.col("parent").isNull(), "root")
              .when(~F.col("parent_exists"), "dangling")
              .when(F.col("parent") == F.col("start"), "cycle")
              .otherwise("loop"))
    return (ends.join(nav.select(F.col("id").alias("last"), "parent", "parent_exists"), "last")
            .select("start", "path", "last", reason.alias("reason")))


def _only(df: DataFrame, column: str, keep: DataFrame | None) -> DataFrame:
    """Rows whose ``column`` is among the single column of ``keep``."""
    if keep is None:
        return df
    ids = keep.select(keep.columns[0]).withColumnRenamed(keep.columns[0], column).distinct()
    return df.join(ids, column, "left_semi")


def tree_ancestors(parents: DataFrame, max_depth: int | None = None,
                   starts: DataFrame | None = None) -> DataFrame:
    """Every category's ancestors with their distance (only for the ids in
    ``starts`` when given)."""
    walks = _only(walk_up(parents, max_depth), "start", starts)
    return (walks.select("start", F.posexplode("path").alias("pos", "name"))
            .select("start", "name", (F.col("pos") + 1).cast("int").alias("level")))


def subtree_sizes(parents: DataFrame, max_depth: int | None = None) -> DataFrame:
    """For every category, the number of categories that list it as an
    ancestor."""
    below = (walk_up(parents, max_depth).select(F.explode("path").alias("id"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("descendants")))
    return (parents.select("id").join(below, "id", "left")
            .select("id", F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


def tree_integrity_report(parents: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Categories on a cycle, with a dangling parent, or cut off from every
    root: ``id, parent, kind``."""
    walks = walk_up(parents, max_depth)
    nav = _navigation(parents)
    joined = nav.join(walks, nav["id"] == walks["start"])
    kind = (F.when(F.col("reason") == "cycle", "cycle")
            .when(nav["parent"].isNotNull() & ~nav["parent_exists"], "dangling")
            .when(F.col("reason") != "root", "detached"))
    return (joined.select("id", nav["parent"].alias("parent"), kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def root_distances(parents: DataFrame, max_depth: int | None = None) -> DataFrame:
    """``id, root, depth`` of every category below a root (depth 0): how many
    parent links lead there.

    Every row holds one pointer upwards and its length.  A round replaces each
    pointer by that of its target, so a chain of ``n`` takes about ``log2(n)``
    rounds of rows that stay small.  Depths have no gaps, so once a round
    reaches no root, only cycles are left; they and what hangs below them, or
    below a missing parent, have no root and no row.
    """
    nav = _navigation(parents)
    state = stored(nav.where("parent is null or parent_exists").select(
        "id", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth"),
        F.col("parent").isNull().alias("reached")), "pointers")
    span, moving = 1, True
    while moving:
        targets = state.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("reached").alias("there"))
        moved = stored(state.where("not reached").join(targets, "root").select(
            "id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("there").alias("reached")), "pointers")
        moving = not moved.where("reached").isEmpty()
        if moving and max_depth is not None and span > max_depth:
            raise DepthExceeded(f"parent chains deeper than {max_depth}")
        state, span = stored(state.where("reached").unionByName(moved), "pointers"), 2 * span
    return state.where("reached").drop("reached")


def tree_height(parents: DataFrame, max_depth: int | None = None,
                roots: DataFrame | None = None) -> DataFrame:
    """Height in nodes of the tree below every root (null parent), or below
    the roots given."""
    heights = (root_distances(parents, max_depth).groupBy("root")
               .agg((F.max("depth") + 1).cast("int").alias("height")))
    return _only(heights, "root", roots)


def parent_to_child_links(parents: DataFrame) -> DataFrame:
    """Each category with the code-point-sorted ids of its children."""
    kids = (parents.where(F.col("parent").isNotNull())
            .groupBy(F.col("parent").alias("id"))
            .agg(F.sort_array(F.collect_list("id")).alias("children")))
    return (parents.select("id").join(kids, "id", "left")
            .select("id", F.coalesce("children", F.array().cast("array<string>")).alias("children")))


# --- child links -------------------------------------------------------------------

def _union_all(frames: list[DataFrame], empty_ddl: str, like: DataFrame) -> DataFrame:
    if not frames:
        return like.sparkSession.createDataFrame([], empty_ddl)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tree_parent(children: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, parent`` for every id listed in some children array (only for
    the ids in ``nodes`` when given)."""
    listed = (children.select(F.explode("children").alias("node"), F.col("id").alias("parent"))
              .where(F.col("node").isNotNull()))
    return _only(listed, "node", nodes).distinct()


def tree_descendants(children: DataFrame, max_depth: int | None = None,
                     roots: DataFrame | None = None) -> DataFrame:
    """Breadth-first descendants of every root (an id listed in no children
    array): ``root, id, level, seq``.

    Level ``n + 1`` lists the children of level ``n`` in the order of their
    parents' positions, each parent's children in array order; an id already
    listed for the root is skipped.  Each listed node carries its path of
    array positions from the root; breadth-first order is the order of
    ``(level, path)``, so ``seq`` comes from one ranking at the end instead
    of one per level; the numbering splits a large tree over many tasks.
    When no id is listed twice anywhere (a check of one
    aggregation), nothing can be reached twice and the per-level
    de-duplication is skipped.
    """
    checkpoint_root(children.sparkSession)
    rows = children.select("id", "children").checkpoint(eager=True)
    listed = rows.select(F.explode("children").alias("id")).where(F.col("id").isNotNull())
    repeats = not listed.groupBy("id").count().where(F.col("count") > 1).isEmpty()
    starts = _only(rows.select("id").join(listed.distinct(), "id", "left_anti"), "id", roots)
    frontier = starts.select(F.col("id").alias("root"), "id", F.lit(0).alias("level"),
                            F.array().cast("array<int>").alias("key"))
    seen = frontier.select("root", "id")
    levels = []
    depth = 0
    while True:
        cand = (frontier.join(rows, "id")
                .select("root", "level", "key", F.posexplode("children").alias("pos", "child"))
                .where(F.col("child").isNotNull())
                .select("root", F.col("child").alias("id"), (F.col("level") + 1).alias("level"),
                        F.concat("key", F.array(F.col("pos").cast("int"))).alias("key")))
        if repeats:
            cand = (cand.join(seen, ["root", "id"], "left_anti")
                    .groupBy("root", "id").agg(F.min(F.struct("key", "level")).alias("k"))
                    .select("root", "id", "k.level", "k.key"))
        nxt = cand.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise DepthExceeded(f"child links deeper than {max_depth}")
        levels.append(nxt)
        if repeats:
            seen = seen.unionByName(nxt.select("root", "id"))
        frontier = nxt
    out = _union_all(levels, "root string, id string, level int, key array<int>", children)
    numbered = row_number_within(out, "root", ["level", "key"], "seq")
    return numbered.select("root", "id", F.col("level").cast("int").alias("level"), "seq")
