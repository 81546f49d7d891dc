"""Exact top-k search by inner product, reading sorted lists without random access.

For every dimension the vectors of a block form a list sorted by that component.
A query reads its lists from the promising end, all to the same depth. What it has
read bounds each vector's score: a component not yet read lies between the list's
last value read and its far end. Reading stops once the k-th best lower bound
reaches the upper bound of every other vector; then the scores of the vectors still
in question are resolved exactly. Vectors and scores are integers
(scores below 2**53), so nothing rounds.

Queries and vectors meet in blocks of bounded size, each block pair in a task of its
own; the best k of each block are merged at the end.

Defined cases: vectors that are NULL, or hold NULL or non-finite components, take no
part; a query is compared with vectors of its own length; an id is never its own
result; rows repeated with one id and vector count once; equal scores go to the
smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: A block of queries holds this many numbers (65,536 queries of 64 dimensions). Every block
#: of queries meets a copy of each vector, so larger ones make fewer copies.
NUMBERS_PER_QUERY_BLOCK = 1 << 22
VECTORS_PER_BLOCK = 8192
QUERIES_AT_ONCE = 128
#: Share of the lists that is read before the bounds are first compared.
FIRST_DEPTH = 1 / 16


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); rows that take no part are gone."""
    usable = F.expr("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(usable & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).select("vec_id", scaled.alias("vector"))


class SortedLists:
    """The vectors of a block with one sorted list per dimension.

    ``vectors`` (float64 holding integers) is ordered by id. Both bounds of a score are
    sums over the dimensions, so two matrix products give them for many queries at once.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, dims = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable")
        self.place = np.empty((n, dims), dtype=np.int32)
        np.put_along_axis(self.place, order, np.arange(n, dtype=np.int32)[:, None], axis=0)
        self.sorted = np.take_along_axis(vectors, order, axis=0)

    def bounds(self, queries: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores after reading ``read`` entries of each list.

        A positive weight reads its list from the high end, a negative one from the low end.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        n, values = len(self.ids), self.sorted
        top, bottom = self.place >= n - read, self.place < read
        lower = up @ np.where(top, self.vectors, values[0]).T + down @ np.where(bottom, self.vectors, values[-1]).T
        upper = up @ np.where(top, self.vectors, values[n - read]).T + down @ np.where(bottom, self.vectors, values[read - 1]).T
        return lower, upper

    def rivals(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the few rows that can be among its k best, by reading on until the bounds tell."""
        n, still = len(self.ids), np.arange(len(queries))
        left = [np.arange(n)] * len(queries)
        few = max(4 * k, n // 64)
        own = np.searchsorted(self.ids, [query_ids, query_ids + 1])
        read = max(4 * k, int(n * FIRST_DEPTH))
        while n > few and len(still):
            lower, upper = self.bounds(queries[still], read)
            for row, q in enumerate(still):
                lower[row, own[0][q] : own[1][q]] = upper[row, own[0][q] : own[1][q]] = -np.inf
            least = np.partition(lower, n - k, axis=1)[:, n - k, None]
            rivals = upper >= least
            # Whatever is no rival cannot qualify; few rivals are cheaper to resolve than to read on.
            # Lists read to the end leave only rows whose scores are among the k best, or equal to the last.
            done = (rivals.sum(axis=1) <= few) | (read == n)
            for row in np.flatnonzero(done):
                left[still[row]] = np.flatnonzero(rivals[row])
            still = still[~done]
            # Twice as deep at first, then half of what is unread.
            read += min(read, -(-(n - read) // 2))
        return left

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best vectors of each query, but for its own id."""
        found = []
        for q, rows in enumerate(self.rivals(query_ids, queries, k)):
            ids, scores = self.ids[rows], self.vectors[rows] @ queries[q]
            others = ids != query_ids[q]
            ids, scores = ids[others], scores[others]
            if len(ids) > k:
                near = scores >= np.partition(scores, len(ids) - k)[len(ids) - k]
                ids, scores = ids[near], scores[near]
            best = np.lexsort((ids, -scores))[:k]
            found.append((ids[best], scores[best].astype(np.int64)))
        return found


def top_k(vectors: DataFrame, is_query: str, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The k highest-scoring vectors for every row that the SQL condition ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score.
    """
    ready = integer_vectors(vectors, scale)
    n, numbers = ready.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.expr(is_query), F.size("vector"))), F.lit(0))
    ).first()
    query_blocks, vector_blocks = numbers // NUMBERS_PER_QUERY_BLOCK + 1, -(-max(n, 1) // VECTORS_PER_BLOCK)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")
    queries = ready.where(is_query).select(block(query_blocks).alias("q"), every(vector_blocks).alias("v"), "vec_id", "vector")
    rows = ready.select(every(query_blocks).alias("q"), block(vector_blocks).alias("v"), "vec_id", "vector")

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        parts = [pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "query", "vec_id", "score")})]
        for dims, (query_ids, queries) in by_length(asking).items():
            ids, vectors = by_length(held).get(dims, (None, None))
            if ids is None:
                continue
            lists = SortedLists(ids, vectors)
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                for q, (found, scores) in enumerate(lists.best(query_ids[some], queries[some], k), at):
                    digest = zlib.crc32(queries[q].tobytes())
                    parts.append(pa.table({
                        "query_id": np.full(len(found), query_ids[q]), "query": np.full(len(found), digest),
                        "vec_id": found, "score": scores,
                    }))
        return pa.concat_tables(parts)

    found = queries.groupBy("q", "v").cogroup(rows.groupBy("q", "v")).applyInArrow(
        search, "query_id long, query long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors for each vector length, ordered by id, without repeated rows."""
    ids = rows["vec_id"].to_numpy()
    lists = rows["vector"].combine_chunks()
    lengths, flat = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
    starts, out = np.cumsum(lengths) - lengths, {}
    for dims in np.unique(lengths):
        at = np.flatnonzero(lengths == dims)
        whole = np.column_stack([ids[at], flat[starts[at][:, None] + np.arange(dims)]])
        whole = np.unique(whole, axis=0)
        out[int(dims)] = whole[:, 0].copy(), whole[:, 1:].astype(np.float64)
    return out
