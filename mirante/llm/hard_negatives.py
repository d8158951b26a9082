"""Hard negatives: vectors of another label that score almost as high with an anchor as its own label's best.

Every vector keeps its angles to a few reference directions. The angle between two vectors lies between the difference and
the sum of their angles to any such direction, so neighbouring vectors, laid out in short windows, get bounds on their
scores with an anchor from angles and norms alone. Only windows whose bounds overlap the scores looked for are scored, in
whole numbers.

Anchors and vectors meet in blocks of bounded size: first within a label for the positives, then across all labels for the
negatives, whose score range follows from the positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: Reference directions, and vectors they are chosen from, whatever the size of the table.
REFERENCES, SAMPLE_ROWS = 8, 4096
#: Vectors and anchors that meet in one task, and vectors that share one pair of bounds.
PIECE_ROWS, ANCHOR_ROWS, WINDOW_ROWS = 16384, 4096, 128
#: Widens angle intervals by more than the stored angles are rounded.
ANGLE_MARGIN = 1e-5


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors far from one another: each next one is the sampled vector worst covered by those before it."""
    norm = np.linalg.norm(sample, axis=1)
    units = sample[norm > 0] / norm[norm > 0, None]
    chosen, nearest = [], np.full(len(units), -np.inf)
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(units[int(nearest.argmin())])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen) if chosen else np.eye(1, sample.shape[1])


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(norm > 0, norm, 1)[:, None], -1, 1)).astype(np.float32)


class Windows:
    """Vectors in short runs of neighbours, each run with the range of its angles and norms."""

    def __init__(self, scaled: np.ndarray, angles: np.ndarray, *columns: np.ndarray) -> None:
        near = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), near], near))
        self.vectors, self.columns = scaled[order], [c[order] for c in columns]
        self.starts = np.arange(0, len(order), WINDOW_ROWS)
        norm = np.linalg.norm(self.vectors, axis=1)
        self.low, self.high = (f.reduceat(angles[order].astype(float), self.starts, axis=0) for f in (np.minimum, np.maximum))
        self.short, self.long = np.minimum.reduceat(norm, self.starts), np.maximum.reduceat(norm, self.starts)

    def bounds(self, anchors: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor (row) can have with a vector of each window (column)."""
        least, most = np.zeros((len(anchors), len(self.starts))), np.full((len(anchors), len(self.starts)), np.pi)
        for r in range(angles.shape[1]):
            own = angles[:, r, None].astype(float)
            np.maximum(least, np.maximum(own - self.high[:, r], self.low[:, r] - own), out=least)
            np.minimum(most, np.minimum(own + self.high[:, r], 2 * np.pi - own - self.low[:, r]), out=most)
        top, bottom = np.cos(np.clip(least - ANGLE_MARGIN, 0, np.pi)), np.cos(np.clip(most + ANGLE_MARGIN, 0, np.pi))
        norm = np.linalg.norm(anchors, axis=1)[:, None]
        slack = 1e-9 * norm * self.long + 0.5  # scores are whole numbers
        return (norm * np.where(bottom >= 0, self.short, self.long) * bottom - slack, norm * np.where(top >= 0, self.long, self.short) * top + slack)

    def score(self, anchors: np.ndarray, window: int) -> np.ndarray:
        """Exact whole-number scores; sums that doubles cannot hold are taken in extended precision."""
        part = self.vectors[self.starts[window]:self.starts[window] + WINDOW_ROWS]
        if len(anchors) and self.long[window] * np.linalg.norm(anchors, axis=1).max() >= 2.0**52:
            part, anchors = part.astype(np.longdouble), anchors.astype(np.longdouble)
        return anchors @ part.T

    def column(self, which: int, window: int) -> np.ndarray:
        return self.columns[which][self.starts[window]:self.starts[window] + WINDOW_ROWS]


class Best:
    """The ``k`` highest scores of each anchor so far, ties to the smaller id."""

    def __init__(self, anchors: int, k: int) -> None:
        self.scores = np.full((anchors, k), -np.inf, np.longdouble)
        self.ids = np.full((anchors, k), np.iinfo(np.int64).max)

    @property
    def bar(self) -> np.ndarray:
        """What a score must reach to matter."""
        return self.scores[:, -1]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        better = (scores > -np.inf).any(axis=1) & (scores.max(axis=1, initial=-np.inf) >= self.bar[rows])
        rows, scores = rows[better], scores[better]
        if len(rows):
            all_scores = np.concatenate((self.scores[rows], scores), axis=1)
            all_ids = np.concatenate((self.ids[rows], np.broadcast_to(ids, scores.shape)), axis=1)
            first = np.lexsort((all_ids, -all_scores), axis=1)[:, :self.scores.shape[1]]
            self.scores[rows], self.ids[rows] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)

    def table(self, **anchor: np.ndarray) -> pa.Table:
        row, place = np.nonzero(self.scores > -np.inf)
        whole = np.clip(self.scores[row, place], np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(np.int64)
        return pa.table({name: pa.array(values[row]) for name, values in anchor.items()} | {"vec_id": self.ids[row, place], "score": whole})


def measured(spark: SparkSession, vectors: DataFrame, anchors: Column, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """The vectors that take part, each with its angles to the reference directions of its length, stored."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & v.isNotNull() & finite & (F.size(v) > 0)).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), v.alias("vector"), F.size(v).alias("length"))
    by_hash = F.struct(F.xxhash64("id"), "vector").alias("s")
    sample = [r["s"]["vector"] for r in rows.select(by_hash).orderBy("s").limit(SAMPLE_ROWS).collect()]
    references = {n: reference_directions(np.floor(scale * np.array([x for x in sample if len(x) == n], float))) for n in {len(x) for x in sample}}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                angles = angles_to(np.floor(scale * _matrix(part.column("vector"))), references.get(int(n), np.eye(1, n)))
                yield part.append_column("angles", pa.array(list(angles), pa.list_(pa.float32())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return materialize(spark, rows.mapInArrow(measure, f"{schema}, angles array<float>"), f"{run_dir(spark, 'hard-negatives')}/vectors")


def _meet(anchors: DataFrame, vectors: DataFrame, keys: list[str], match: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``match(anchors, vectors)`` over blocks of both that agree on ``keys``; every such pair of rows meets once."""
    blocks = anchors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / ANCHOR_ROWS).cast("int").alias("blocks")).join(
        vectors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).cast("int").alias("pieces")), keys)
    deal = lambda count: F.pmod(F.xxhash64("row"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    side = lambda rows, block, piece: rows.join(blocks, keys).withColumn("block", block).withColumn("piece", piece).drop("blocks", "pieces")
    both = side(anchors, deal("blocks"), every("pieces")).withColumn("asks", F.lit(True)).unionByName(
        side(vectors, every("blocks"), deal("pieces")).withColumn("asks", F.lit(False)), allowMissingColumns=True)

    def run(group: pa.Table) -> pa.Table:
        asks = group.column("asks")
        return match(group.filter(asks), group.filter(pc.invert(asks)))

    return both.groupBy(*keys, "block", "piece").applyInArrow(run, schema)


def _scaled(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    return np.floor(scale * _matrix(rows.column("vector"))), _matrix(rows.column("angles"))


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``; a score is their whole-number inner product. An anchor's positives are the
    best-scoring other rows of its label; its negatives for each positive are the best-scoring rows of other labels with
    ``low_percent`` to ``high_percent`` of the positive's score. Ties go to the smaller id.

    Rows with a null id or label, or a null, empty or not wholly finite vector take no part; vectors of different lengths
    never meet. Rows that repeat an id take part one by one, but not as each other's positives. Scores beyond a long's
    range are given as its end. Without anchors or positives there are no rows.
    """
    rows = measured(spark, vectors, anchors, scale, id_col, label_col, vector_col)
    asking = rows.where("anchor")

    def find_positives(asks: pa.Table, held: pa.Table) -> pa.Table:
        ids, row = asks.column("id").to_numpy(), asks.column("row").to_numpy()
        best = Best(len(ids), positives)
        if len(ids) and len(held):
            x, angles = _scaled(asks, scale)
            windows = Windows(*_scaled(held, scale), held.column("id").to_numpy())
            highest = windows.bounds(x, angles)[1]
            first = highest.argmax(axis=1)  # scored first, so that the bar is high for the other windows
            for early in (True, False):
                for w in range(len(windows.starts)):
                    at = np.flatnonzero((first == w) if early else (first != w) & (highest[:, w] >= best.bar))
                    score, others = windows.score(x[at], w), windows.column(0, w)
                    score[ids[at, None] == others] = -np.inf
                    best.add(at, score, others)
        return best.table(row=row, anchor_id=ids)

    def find_negatives(asks: pa.Table, held: pa.Table) -> pa.Table:
        out = [Best(0, 1).table(row=np.zeros(0, np.int64), place=np.zeros(0, np.int32))]
        if len(asks) and len(held):
            labels = pa.chunked_array([*asks.column("label").chunks, *held.column("label").chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            x, angles = _scaled(asks, scale)
            windows = Windows(*_scaled(held, scale), held.column("id").to_numpy(), labels[len(asks):])
            lowest, highest = windows.bounds(x, angles)
            scores = np.array([(s + [None] * positives)[:positives] for s in asks.column("scores").to_pylist()], float).T
            known = ~np.isnan(scores)
            exact = [np.array([s[p] if p < len(s) else 0 for s in asks.column("scores").to_pylist()], np.int64) for p in range(positives)]
            share = lambda s, percent: percent * (s // 100) + percent * (s % 100) // 100  # floor(percent * s / 100) without overflow
            ranges = [(np.where(known[p], -share(-s, low_percent), 1), np.where(known[p], share(s, high_percent), 0)) for p, s in enumerate(exact)]
            best = [Best(len(asks), negatives) for _ in range(positives)]
            for w in range(len(windows.starts)):
                needed = [(least <= most) & (highest[:, w] >= np.maximum(least, b.bar)) & (lowest[:, w] <= most) for (least, most), b in zip(ranges, best)]
                at = np.flatnonzero(np.logical_or.reduce(needed))
                if not len(at):
                    continue
                score, others = windows.score(x[at], w), windows.column(0, w)
                score[labels[at, None] == windows.column(1, w)] = -np.inf
                for (least, most), b, need in zip(ranges, best, needed):
                    mine = np.flatnonzero(need[at])
                    part, rows_ = score[mine], at[mine]
                    b.add(rows_, np.where((part >= least[rows_, None]) & (part <= most[rows_, None]), part, -np.inf), others)
            row = asks.column("row").to_numpy()
            out += [b.table(row=row, place=np.full(len(row), p, np.int32)) for p, b in enumerate(best)]
        return pa.concat_tables(out)

    ranked = lambda found, keys, k: found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))).where(
        F.col("rank") <= k)
    payload = ["row", "id", "vector", "angles"]
    same = _meet(asking.select("length", "label", *payload), rows.select("length", "label", *payload), ["length", "label"], find_positives,
                 "row long, anchor_id long, vec_id long, score long")
    best = materialize(spark, ranked(same, ["row"], positives), f"{run_dir(spark, 'hard-negatives')}/positives")

    found = best.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda s: s["score"]).alias("scores"))
    other = _meet(asking.select("length", "label", *payload).join(found, "row"), rows.select("length", "label", *payload), ["length"], find_negatives,
                  "row long, place int, vec_id long, score long")
    chosen = ranked(other, ["row", "place"], negatives).select("row", (F.col("place") + 1).alias("_place"), "rank", F.col("vec_id").alias("negative_id"),
                                                              F.col("score").alias("negative_score"))
    return best.select("row", F.col("rank").alias("_place"), "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        chosen, ["row", "_place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
