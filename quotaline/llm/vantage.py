"""Approximate nearest neighbours with one vantage-point tree per shard.

Unit vectors are split into shards of bounded size. Each shard builds a tree
that halves its vectors by their distance to a vantage point. A search skips a
half when the triangle inequality, stretched by the factor ``relax``, says that
it holds nothing nearer than the neighbours found so far. With a factor of one
only provably useless halves are skipped and the result is exact; larger factors
skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 128


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by the largest component first, so squares can't overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class VantageTree:
    """A vantage-point tree over the distinct directions of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        """``keep``: how many ids, smallest first, a repeated direction can contribute."""
        # Vectors of one direction are equally near to anything, so they share a point.
        _, first, same = np.unique(np.round(unit(vectors), 12), axis=0, return_index=True, return_inverse=True)
        order = np.lexsort((ids, same := same.ravel()))
        starts = np.flatnonzero(np.r_[True, np.diff(same[order]) > 0])
        self.ids = [np.unique(x)[:keep] for x in np.split(ids[order], starts[1:])]
        self.points = unit(vectors[first])
        self.root = self._grow(np.arange(len(first)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        points = self.points[rows]
        vantage = points[np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1))]
        away = np.sqrt(((points - vantage) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return vantage, [(away[part].min(), away[part].max(), self._grow(rows[part]))
                         for part in (order[:half], order[half:])]

    def search(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """The rows of ``points`` nearest to each unit query; -1 where there are fewer than ``k``."""
        near = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node, asked: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                squares = np.maximum(0, 2 - 2 * queries[asked] @ self.points[node].T)
                away = np.c_[near[asked], np.sqrt(squares)]
                rows = np.c_[found[asked], np.broadcast_to(node, squares.shape)]
                best = np.argpartition(away, k - 1, axis=1)[:, :k]
                near[asked] = np.take_along_axis(away, best, axis=1)
                found[asked] = np.take_along_axis(rows, best, axis=1)
                return
            vantage, halves = node
            away = np.sqrt(((queries[asked] - vantage) ** 2).sum(axis=1))
            least = [np.maximum(0, np.maximum(lo - away, away - hi)) for lo, hi, _ in halves]
            inner_first = away - halves[0][1] <= halves[1][0] - away
            for group, order in ((inner_first, (0, 1)), (~inner_first, (1, 0))):
                for side in order:  # the nearer half first, so the other is skipped more often
                    useful = group & (least[side] * relax <= near[asked].max(axis=1) + 1e-9)
                    if useful.any():
                        visit(halves[side][2], asked[useful])

        if len(queries):
            visit(self.root, np.arange(len(queries)))
        return found


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search_shards(k: int, relax: float):
    """Rows sorted by shard, its vectors before the queries, to each shard's answers."""

    def answer(tree: VantageTree, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        asked = unit(vectors)
        found = tree.search(asked, k + 1, relax)  # one more, as the query itself may be among them
        query, near, score = [], [], []
        for i, rows in enumerate(found):
            rows = rows[rows >= 0]
            cosine = (tree.points[rows] * asked[i]).sum(axis=1)
            for row, value in zip(rows.tolist(), cosine.tolist()):
                others = tree.ids[row][tree.ids[row] != ids[i]]
                query += [ids[i]] * len(others)
                near += others.tolist()
                score += [value] * len(others)
        return pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int64()), pa.array(near, pa.int64()), pa.array(score, pa.float64())],
            ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            dim, part, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero((np.diff(dim) != 0) | (np.diff(part) != 0) | (np.diff(asks) != 0)) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(dim)]):
                if lo == hi:
                    continue
                rows = batch.slice(lo, hi - lo)
                ids, vectors = rows.column(3).to_numpy(), _matrix(rows.column(4))
                if shard != (dim[lo], part[lo]):
                    shard, held, tree = (dim[lo], part[lo]), [], None
                if not asks[lo]:
                    held.append((ids, vectors))
                elif held:
                    if tree is None:
                        tree = VantageTree(*(np.concatenate(x) for x in zip(*held)), keep=k + 1)
                    yield answer(tree, ids, vectors)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0,
            id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each query.

    Returns (query_id, rank from 1, vec_id, score), ties to the smaller id. A
    query never finds its own id; with fewer candidates all are returned.
    Vectors that are null, empty, zero or hold a null or non-finite component,
    and rows without an id, take no part. Vectors of another length are no
    candidates. Rows that repeat an id and vector count once. Other columns are
    not read, and empty tables give an empty result.
    """
    if relax < 1:
        raise ValueError("relax must be at least 1")

    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                .where(F.coalesce(sound, F.lit(False)) & F.exists("vector", lambda x: x != 0)))

    indexed = usable(vectors)
    shards = max(1, -(-indexed.count() // shard_rows))
    stored = indexed.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                            F.lit(0).alias("asks"), "id", "vector")
    asked = usable(queries).select(F.size("vector").alias("dim"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
                                   .alias("shard"), F.lit(1).alias("asks"), "id", "vector")
    found = (stored.union(asked).repartition(shards, "dim", "shard")
             .sortWithinPartitions("dim", "shard", "asks")
             .mapInArrow(_search_shards(k, relax), "query_id long, vec_id long, score double")
             .distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
