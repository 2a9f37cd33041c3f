"""Exact top-k inner products with an impact-ordered index.

Vectors are indexed in blocks. In a block, each dimension has postings: the vectors sorted by
their component, cut into segments of one quantised value. A query reads segments by
descending impact, the most that the segment can add to a score, and sums these bounds per vector.
It stops once no vector outside a small set can reach the k-th best exact score found so far, and
scores that set exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components of one segment lie within so many integers of each other.
STEP = 16
#: Vectors and queries per block.
BLOCK, QUERIES = 16384, 1024


class ImpactIndex:
    """Segments of the components of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        members, dimension, low, high = [], [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(vectors[:, d], kind="stable")
            values = vectors[order, d]
            starts = np.flatnonzero(np.r_[True, np.diff(values // STEP) != 0])
            ends = np.r_[starts[1:], len(values)]
            members += [order[a:b] for a, b in zip(starts, ends)]
            dimension += [d] * len(starts)
            low += values[starts].tolist()
            high += values[ends - 1].tolist()
        self.members, self.dimension = members, np.array(dimension, np.int64)
        self.low, self.high = np.array(low, np.int64), np.array(high, np.int64)

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """(score, id) of the k best vectors but ``own``; ties go to smaller ids."""
        weight = query[self.dimension]
        impact = np.maximum(weight * self.low, weight * self.high)
        order = np.argsort(-impact, kind="stable")
        bound = np.zeros(len(self.ids), np.int64)
        others = self.ids != own
        for at in range(0, len(order), 128):
            for segment in order[at:at + 128]:
                bound[self.members[segment]] += impact[segment]
            rest = np.zeros(len(query), np.int64)  # the most that unread segments can still add
            np.maximum.at(rest, self.dimension[order[at + 128:]], impact[order[at + 128:]])
            left = int(rest.sum())
            if at + 128 < len(order) and left > max(0, int(impact[order[0]])) * 4:
                continue  # far too early for a proof
            best = np.argpartition(-np.where(others, bound, np.iinfo(np.int64).min), min(k, len(bound)) - 1)[:k]
            best = best[others[best]]
            least = np.sort(self.vectors[best] @ query)[0] if len(best) == k else np.iinfo(np.int64).min
            possible = np.flatnonzero((bound + left >= least) & others)
            if at + 128 >= len(order) or len(possible) <= 20 * k:
                scores = self.vectors[possible] @ query
                top = np.lexsort((self.ids[possible], -scores))[:k]
                return [(int(scores[i]), int(self.ids[possible[i]])) for i in top]
        return []


def quantised(vector: Column) -> Column:
    """floor(256 x) of every component; NULL if the vector or a component is NULL or not finite."""
    double = vector.cast("array<double>")
    bad = F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(double, lambda x: F.floor(x * 256)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k best inner products of each query with all other vectors: (query_id, rank, vec_id, score).

    Both tables hold ids and vectors; components count as floor(256 x). A vector never meets its
    own id. Rows without an id, and vectors that are NULL or hold NULL or non-finite components,
    take no part; shorter vectors count as filled up with zeros. Every block of queries meets every
    block of vectors once, in tasks of bounded size. The blocks meet in a merge join: a broadcast
    would bring all queries to the driver, once for every block of vectors.
    """
    def read(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("bigint").alias("id"), quantised(F.col(vector_column)).alias("v")).filter("id is not null and v is not null")

    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        count = -(-df.count() // size) or 1
        block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return df.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "v")).alias("rows")), count

    (rows, row_blocks), (asked, query_blocks) = blocks(read(vectors), BLOCK), blocks(read(queries), QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (rows.select(F.col("block").alias("r"), every(query_blocks).alias("q"), "rows")
             .join(asked.select(F.col("block").alias("q"), every(row_blocks).alias("r"), F.col("rows").alias("asked")).hint("merge"), ["r", "q"])
             .select("rows", "asked"))

    def matrix(cell) -> tuple[np.ndarray, np.ndarray]:
        items = cell.as_py()
        found = np.zeros((len(items), max(len(x["v"]) for x in items)), np.int64)
        for i, x in enumerate(items):
            found[i, :len(x["v"])] = x["v"]
        return np.array([x["id"] for x in items], np.int64), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = matrix(batch.column(0)[i])
                asked_ids, asked = matrix(batch.column(1)[i])
                width = max(vectors.shape[1], asked.shape[1])
                pad = lambda x: np.pad(x, ((0, 0), (0, width - x.shape[1])))
                index, found = ImpactIndex(ids, pad(vectors)), []
                for own, query in zip(asked_ids.tolist(), pad(asked)):
                    found += [(own, other, score) for score, other in index.search(query, own, k)]
                yield pa.record_batch([pa.array([f[j] for f in found], pa.int64()) for j in range(3)], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
