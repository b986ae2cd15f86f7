"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
standard deviation.  Two vectors' statistics bound how close the vectors can
be: in each segment their inner product is at most the product of the means
plus that of the deviations, times the segment's length.  Few segments give a
quick, loose bound and more segments a tighter one.  A candidate is compared in
full only if it survives all of them, so the result is exact.

Queries are packed into large blocks, and so are the candidates.  Every pair of
blocks is one unit of work of fixed size, and only the best few candidates of
each query leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.session import checkpoint_root

#: Vectors in a block of queries and of candidates.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16_384
#: Queries bounded at a time within a block.
AT_ONCE = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` equal parts of every vector, scaled
    so that the inner product of two rows bounds that of the vectors."""
    pieces = np.array_split(vectors, segments, axis=1)
    root = np.sqrt([p.shape[1] for p in pieces])
    means = np.stack([p.mean(axis=1) for p in pieces], axis=1) * root
    spread = np.stack([p.std(axis=1) for p in pieces], axis=1) * root
    return np.hstack([means, spread])


def resolutions(width: int) -> list[int]:
    """Numbers of segments from coarse to fine: 1, 4, 16 and so on, with at
    least four components in each."""
    levels = [1]
    while levels[-1] * 16 <= width:
        levels.append(levels[-1] * 4)
    return levels


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one block, other than itself.

    Values are whole numbers below 2**53 in every sum, so doubles are exact.
    """
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in resolutions(queries.shape[1])]
    slack = 1e-6 * (1 + np.abs(vectors).sum(axis=1).max(initial=0) * np.abs(queries).max(initial=0))
    found = []
    for begin in range(0, len(queries), AT_ONCE):
        rows = slice(begin, begin + AT_ONCE)
        bound = levels[0][0][rows] @ levels[0][1].T
        for i, query in enumerate(queries[rows]):
            own, limit = ids != query_ids[begin + i], bound[i]
            # The most promising candidates give a first threshold.
            first = np.argpartition(-limit, min(4 * k, len(ids) - 1))[:4 * k + 1]
            first = first[own[first]]
            best = np.sort(vectors[first] @ query)[::-1]
            least = best[k - 1] if len(best) >= k else -np.inf
            left = np.flatnonzero(own & (limit >= least - slack))
            for query_stats, stats in levels[1:]:
                left = left[stats[left] @ query_stats[begin + i] >= least - slack]
            score = vectors[left] @ query
            top = np.lexsort((ids[left], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[begin + i], "vec_id": ids[left][top], "score": score[top].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, other
    than the query itself: ``query_id, rank, vec_id, score``.

    Both tables hold arrays of whole numbers.  Equal scores go to the smaller
    key.  Vectors that are null or hold a null take no part; lengths must agree
    otherwise.  Candidates are sent once for each block of 4,096 queries.
    """
    checkpoint_root(vectors.sparkSession)
    clean = F.col(vector).isNotNull() & ~F.exists(F.col(vector), lambda x: x.isNull())

    def packed(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        rows = df.where(clean).select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        blocks = max(1, -(-rows.count() // size))
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    asked, query_blocks = packed(queries, QUERY_BLOCK, "q")
    stored, candidate_blocks = packed(vectors, CANDIDATE_BLOCK, "c")
    asked = asked.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))))
    stored = stored.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return block_top_k(left["id"].to_numpy(), np.stack(left["v"].to_numpy()), right["id"].to_numpy(),
                           np.stack(right["v"].to_numpy()), k)

    best = asked.groupBy("q", "c").cogroup(stored.groupBy("q", "c")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
