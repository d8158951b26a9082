"""Approximate nearest neighbours by inner product: a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample; then every vector is put into its leaf. A query keeps a priority
queue of tree nodes, always opens the one whose centre it points to most, and so lists leaves in the order
in which they promise neighbours. How many leaves to visit is calibrated: a sample of queries is answered
exactly over all vectors, and visits widen until the wanted recall is reached. A query whose leaves hold too few
vectors goes on to further ones.

Queries then meet vectors shard by shard (neighbouring leaves, some thousand vectors). A leaf that is
larger than a shard is split, and so are the queries of a popular shard, so no task holds more than one
block of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors the tree is fitted on, and queries used to calibrate it, whatever the size of the table.
SAMPLE_ROWS, CALIBRATION_QUERIES = 20_000, 256
BRANCHES, ROUNDS = 8, 8
SHARD_ROWS, QUERY_BLOCK = 8192, 4096


class Tree:
    """K-means tree: ``centres`` of all nodes, their ``children``, and ``leaf`` numbers (-1 for inner nodes)."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 0) -> None:
        self.centres, self.children, self.leaf, self.leaves = [sample.mean(axis=0)], [[]], [-1], 0
        rng = np.random.default_rng(seed)
        self._split(0, sample, leaves, rng)
        self.centres = np.array(self.centres)

    def _split(self, node: int, points: np.ndarray, leaves: int, rng: np.random.Generator) -> None:
        k = min(BRANCHES, leaves, len(np.unique(points, axis=0)))
        if k < 2:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return
        centres = np.unique(points, axis=0)[rng.choice(len(np.unique(points, axis=0)), k, replace=False)]
        for _ in range(ROUNDS):
            near = _nearest(points, centres)
            centres = np.array([points[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
        near = _nearest(points, centres)
        for c in range(k):
            child = len(self.children)
            self.children[node].append(child)
            self.centres.append(centres[c])
            self.children.append([])
            self.leaf.append(-1)
            own = points[near == c]
            self._split(child, own, max(1, round(leaves * len(own) / len(points))) if len(own) else 1, rng)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root down, always to the nearest centre."""
        found = np.zeros(len(vectors), np.int32)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                near = _nearest(vectors[rows], self.centres[self.children[node]])
                open_nodes += [(child, rows[near == c]) for c, child in enumerate(self.children[node])]
        return found

    def visit(self, query: np.ndarray, visits: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves, best bin first, and more until they hold ``least`` vectors by their ``sizes``."""
        score, order, queue, held = self.centres @ query, [], [(0.0, 0)], 0
        while queue and (len(order) < visits or held < least):
            node = heapq.heappop(queue)[1]
            if self.leaf[node] >= 0:
                order.append(self.leaf[node])
                held += 0 if sizes is None else int(sizes[self.leaf[node]])
            for child in self.children[node]:
                heapq.heappush(queue, (-score[child], child))
        return order


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that take part: an id, and finite components that are not all zero."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), v.alias("vector"))


def _sample(rows: DataFrame, total: int, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their id."""
    return rows.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 40)) < int((1 << 40) * min(1.0, most / max(total, 1)))).limit(2 * most)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
          allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, vector row, score)`` of each query's ``k`` best vectors, ties to the smaller id.

    ``allowed`` says for each query and vector whether they may meet. A vector with more than ``k`` equal ones of
    smaller id can never be among the best, so equal vectors are thinned to ``k + 1`` first.
    """
    order = np.argsort(ids, kind="stable")
    _, twin = np.unique(vectors[order], axis=0, return_inverse=True)
    by_twin = np.argsort(twin, kind="stable")
    start = np.flatnonzero(np.diff(twin[by_twin], prepend=-1))
    nth = np.arange(len(twin)) - np.repeat(start, np.diff(start, append=len(twin)))
    rows = np.sort(order[by_twin[nth <= k]])
    out = []
    for a in range(0, len(queries), 512):
        score = queries[a:a + 512] @ vectors[rows].T
        score[query_ids[a:a + 512, None] == ids[rows]] = -np.inf
        if allowed is not None:
            score[~allowed[a:a + 512][:, rows]] = -np.inf
        cut = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(score), -np.inf)
        near = (score >= (cut - 1e-9 * np.maximum(1, np.abs(cut)))[:, None]) & (score > -np.inf)
        for q in range(len(score)):
            found = rows[near[q]]
            exact = (vectors[found] * queries[a + q]).sum(axis=1)  # the same order of sums for equal vectors
            top = np.lexsort((ids[found], -exact))[:k]
            out.append((np.full(len(top), a + q), found[top], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, numbered from 1."""
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _calibrate(tree: Tree, leafed: DataFrame, queries: DataFrame, total: int, k: int, recall: float) -> int:
    """The fewest leaf visits that find ``recall`` of the sampled queries' true neighbours."""
    sample = _sample(queries, total, CALIBRATION_QUERIES).toArrow()
    if not len(sample):
        return tree.leaves
    q, q_ids = _matrix(sample.column("vector")), sample.column("id").to_numpy()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            i, j, score = _best(q, q_ids, _matrix(batch.column("vector")), ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(q_ids[i]), pa.array(ids[j]), pa.array(batch.column("leaf").to_numpy()[j]), pa.array(score)],
                                             names=["query_id", "vec_id", "leaf", "score"])

    truth = _ranked(leafed.mapInArrow(scan, "query_id long, vec_id long, leaf int, score double"), k).select("query_id", "leaf").collect()
    place = {}
    for row, i in zip(q, q_ids.tolist()):
        place[i] = {leaf: n for n, leaf in enumerate(tree.visit(row, tree.leaves), 1)}
    needed = np.sort([place[r["query_id"]][r["leaf"]] for r in truth])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else tree.leaves


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors by inner product, itself excluded.

    ``recall`` is the calibrated share of true neighbours found. Ties go to the smaller id; with ``k`` or
    fewer other vectors all of them are returned. Vectors that are null, zero, or hold null or non-finite components take no
    part, as queries or as candidates, nor do those of another length than most (the longer of two equally common ones).
    An empty side gives no rows.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, total = common or (0, 0)
    rows, asked = (side.where(F.size("vector") == length) for side in (rows, asked))
    n_queries = asked.count()
    fitted = _sample(rows, total, SAMPLE_ROWS).toArrow() if total and n_queries else None
    if not fitted:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(_matrix(fitted.column("vector")), max(1, min(round(total**0.5), SAMPLE_ROWS // 16)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.assign(_matrix(batch.column("vector")))))

    item = rows.schema["vector"].dataType.simpleString()
    leafed = rows.mapInArrow(place, f"id long, vector {item}, leaf int")
    visits = _calibrate(tree, leafed, asked, n_queries, k, recall)

    # Neighbouring leaves share a shard; a leaf larger than a shard has several to itself.
    sizes = np.zeros(tree.leaves, np.int64)
    for r in leafed.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    first, parts, shard, held = np.zeros(tree.leaves, np.int32), np.ones(tree.leaves, np.int32), 0, 0
    for leaf in range(tree.leaves):
        n = int(sizes[leaf])
        if held and held + n > SHARD_ROWS:
            shard, held = shard + 1, 0
        first[leaf], parts[leaf], held = shard, max(1, -(-n // SHARD_ROWS)), held + n
        if parts[leaf] > 1:
            shard, held = shard + int(parts[leaf]), 0

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = batch.column("leaf").to_numpy(), batch.column("id").to_numpy()
            shards = first[leaf] + ((ids * 2654435761) >> 16) % parts[leaf]
            yield pa.RecordBatch.from_arrays([pa.array(shards.astype(np.int32)), batch.column("id"), batch.column("vector"),
                                              pa.array([x.tobytes() for x in leaf.astype(np.int32)], pa.binary())],
                                             names=["shard", "id", "vector", "leaves"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shards, leaves = [], [], []
            for i, q in enumerate(_matrix(batch.column("vector"))):
                seen = np.array(tree.visit(q, visits, sizes, k + 1), np.int32)  # one may be the query itself
                goes = np.repeat(first[seen], parts[seen]) + np.concatenate([np.arange(n) for n in parts[seen]])
                for s in np.unique(goes):
                    row.append(i)
                    shards.append(s)
                    leaves.append(seen[(first[seen] <= s) & (s < first[seen] + parts[seen])].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), batch.column("id").take(pa.array(row)),
                                              batch.column("vector").take(pa.array(row)), pa.array(leaves, pa.binary())],
                                             names=["shard", "id", "vector", "leaves"])

    schema = f"shard int, id long, vector {item}, leaves binary"
    asking = asked.mapInArrow(ask, schema)
    blocks = asking.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("blocks"))
    left = asking.join(blocks, "shard").select("*", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(True).alias("asks"))
    right = leafed.mapInArrow(deal, schema).join(blocks, "shard").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(False).alias("asks"))

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, x, leaves = group.column("id").to_numpy(), _matrix(group.column("vector")), group.column("leaves").to_pylist()
        q, v = np.flatnonzero(asks), np.flatnonzero(~asks)
        own = np.array([np.frombuffer(leaves[i], np.int32)[0] for i in v], np.int64)
        open_leaf = np.zeros((len(q), tree.leaves), bool)
        for n, i in enumerate(q):
            open_leaf[n, np.frombuffer(leaves[i], np.int32)] = True
        i, j, score = _best(x[q], ids[q], x[v], ids[v], k, open_leaf[:, own]) if len(q) and len(v) else ([], [], [])
        return pa.table({"query_id": pa.array(ids[q][i], pa.int64()), "vec_id": pa.array(ids[v][j], pa.int64()), "score": pa.array(score, pa.float64())})

    found = left.unionByName(right).groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
