"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.texts import column

STRIPE = 256
PAIRS = 1 << 16


class Postings:
    """Components of a shard's vectors in segments by size: a power of two and up to the next."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, exact: type):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        size = np.frexp(np.abs(self.vectors).astype(np.float64))[1]
        self.segments = []
        for level in np.unique(size[size > 0])[::-1]:
            rest = np.where(size < level, self.vectors, 0).astype(np.float64)
            self.segments.append((np.where(size == level, self.vectors, 0).astype(exact).T, np.sqrt((rest ** 2).sum(1))))


def best(query_ids: np.ndarray, queries: np.ndarray, postings: Postings, k: int, exact: type) -> tuple[np.ndarray, ...]:
    """Query number, vector id and score of each query's ``k`` largest scores among a shard's vectors.

    Segments are added to the scores from the largest components down. What is left of a vector
    can change its score by its length times the query's at most. Once few vectors can still be
    among the best, these are scored exactly.
    """
    n, norms = len(postings.ids), np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    scores, possible = np.zeros((len(queries), n), exact), np.ones((len(queries), n), bool)
    self_at = np.searchsorted(postings.ids, query_ids)
    here = np.flatnonzero((self_at < n) & (postings.ids[np.minimum(self_at, n - 1)] == query_ids))
    possible[here, self_at[here]] = False
    for segment, rest in postings.segments:
        scores += queries.astype(exact) @ segment
        slack = (norms[:, None] * rest * (1 + 1e-6) + 1e-6 * np.abs(scores)).astype(exact) if rest.any() or exact is np.float64 else exact(0)
        if n > k + 1:
            least = np.where(possible, scores - slack, -np.inf)
            possible &= scores + slack >= np.partition(least, n - k, axis=1)[:, n - k, None]
        if possible.sum() <= 8 * k * len(queries):
            break
    of, at = np.nonzero(possible)
    found = np.concatenate([np.einsum("ij,ij->i", queries[of[i:i + PAIRS]], postings.vectors[at[i:i + PAIRS]]) for i in range(0, len(of), PAIRS)] or [np.empty(0, np.int64)])
    order = np.lexsort((at, -found, of))
    of, at, found = of[order], at[order], found[order]
    first = np.arange(len(of)) - np.searchsorted(of, of) < k
    return of[first], postings.ids[at[first]], found[first]


def matrix(column_: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers; missing last components are zero."""
    lists = column_.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "vector",
                       shard_rows: int = 8192) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner products, ties to smaller ids.

    Both tables have an integer id and an array of integers; a query's own id is not in its
    result. Rows whose id or array is null take no part; shorter arrays count as ending in zeros.
    Every vector is scored, so results are exact. Vectors and queries are cut into shards of about
    ``shard_rows``, and each pair of shards is a group of its own.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    clean = lambda df: df.select(column(vec_id).cast("long").alias("id"), column(vector).cast("array<long>").alias("v")).where("id is not null and v is not null")
    vectors, queries = clean(vectors), clean(queries)
    n_vectors, n_queries = vectors.count(), queries.count()
    shards, blocks = (max(1, -(-n // shard_rows)) for n in (n_vectors, n_queries))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", numbers(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", numbers(shards))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            width = max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max()) for t in (left, right))
            v, q = matrix(left["v"], width), matrix(right["v"], width)
            largest = float(np.abs(v).max(initial=0)) * float(np.abs(q).max(initial=0)) * max(width, 1)
            exact = np.float32 if largest < 1 << 23 else np.float64
            postings, ids = Postings(left["id"].to_numpy(), v, exact), right["id"].to_numpy()
            for at in range(0, len(q), STRIPE):
                of, vec, score = best(ids[at:at + STRIPE], q[at:at + STRIPE], postings, k, exact)
                found.append((ids[at + of], vec, score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
