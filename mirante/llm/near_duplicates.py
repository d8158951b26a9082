"""Near duplicates by word shingles: HyperMinHash sketches propose, full sets decide.

Each document's distinct word shingles are hashed; 128 buckets keep their smallest hash, stored as
its number of leading zeros and ten bits after them (16 bits a register). Up to four neighbouring registers
make a band, fewer for low thresholds, and documents that agree on a band are compared: first by the Jaccard similarity that
their registers suggest, corrected for chance collisions, then exactly on their full shingle sets.

How it holds at scale:

* Documents with equal shingle sets are one class from the start, so exact copies cost one row.
* Pairs within a band are never listed. Every member is compared with the band's smallest id. Where that
  leaves several classes in a band, its members meet in blocks of bounded size: registers first, then full
  sets of those with a likely partner. Only links that join classes leave a block, so a large band of
  different texts costs arithmetic, not rows, and no link is lost to a cap.
* Shingle sets travel only for documents that pass the sketch.

A pair at the threshold shares no band with a probability under one in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_stars
from ..session import drop_dir, materialize, run_dir
from .words import blocks, find_words, mix, shingle_sets

BUCKETS, MANTISSA = 128, 10
#: Chance at most that a pair at the threshold shares no band.
MISSED = 1e-5
#: Documents, and shingles of their sets, that one side of a block holds on average at most.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 19
#: So many ids at most (8 bytes each) are sent to all executors to pick texts; more are joined by shuffle.
BROADCAST_IDS = 2_000_000


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of sorted hash sets, one row of ``BUCKETS`` 16-bit values each.

    The top seven bits of a hash choose its bucket. Small sets leave buckets empty; those take the
    smallest of all hashes, scattered anew for each bucket, so their registers compare like the rest.
    An empty set has zeros only.
    """
    low = np.zeros((len(sets), BUCKETS), np.uint64)
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)
    for row, s in enumerate(sets):
        if len(s):
            at = np.searchsorted(s, edges)
            empty = np.diff(at, append=len(s)) == 0
            low[row] = s[np.minimum(at, len(s) - 1)] << np.uint64(7)
            if empty.any():
                low[row, empty] = mix(s[None, :] ^ mix(edges[empty] + np.uint64(1))[:, None]).min(axis=1)
    low |= np.uint64(1)
    bits = np.frexp((low >> np.uint64(11)).astype(np.float64))[1] + 11  # bit length, exact at 53 bits
    bits = np.maximum(bits, MANTISSA + 1)
    tail = (low >> (bits - 1 - MANTISSA).astype(np.uint64)) & np.uint64((1 << MANTISSA) - 1)
    found = ((64 - bits) << MANTISSA) + tail.astype(np.int64) + 1
    found[[not len(s) for s in sets]] = 0
    return found.astype("<u2")


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (rows of ``a`` and ``b``), without chance collisions.

    The smallest of k hashes in a bucket is nearly exponential with rate k. Two independent ones share
    a register when they fall into the same cell, whose width is 2**-MANTISSA of its octave.
    """
    agree = (a == b).mean(axis=1)
    rate_a, rate_b = np.maximum(size_a / BUCKETS, 1.0)[:, None], np.maximum(size_b / BUCKETS, 1.0)[:, None]
    low = 2.0 ** -np.arange(1, 64)[None, :]
    both = rate_a + rate_b
    chance = (rate_a * rate_b / both * low / 2**MANTISSA * (np.exp(-both * low) - np.exp(-2 * both * low))).sum(axis=1)
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def sketches(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_shingles, fingerprint of the set, registers)`` of each document; A-Z is lower-cased."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                sets = list(shingle_sets(find_words(block.column(text_col), lower=True), shingle_words))
                yield pa.RecordBatch.from_arrays([
                    block.column(id_col), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                    names=["id", "n_shingles", "fingerprint", "registers"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sketch, f"id {id_type}, n_shingles long, fingerprint binary, registers binary")


def band_width(percent: int) -> int:
    """The most registers a band may have for ``MISSED`` to hold; 0 if even one is too many, then all share one band."""
    return next((w for w in (4, 2, 1) if (1 - (percent / 100) ** w) ** (BUCKETS // w) <= MISSED), 0)


def sketch_margin(threshold: float) -> float:
    """How far the sketch may err (four and a half standard deviations, as at 0.8 or more) before it costs a comparison."""
    return 4.5 * (max(0.16, threshold * (1 - threshold)) / BUCKETS) ** 0.5


def bands(sketched: DataFrame, width: int) -> DataFrame:
    """``(band, id)``: a row for each band of each sketch, the band as a 64-bit hash of place and values."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = BUCKETS // width if width else 1
        place = mix(np.arange(1, n + 1, dtype=np.uint64))
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                rows = np.zeros((len(part), 1), np.uint64) if not width else np.frombuffer(
                    b"".join(part.column("registers").to_pylist()), f"<u{2 * width}").reshape(-1, n).astype(np.uint64)
                ids = part.column("id").take(pa.array(np.repeat(np.arange(len(rows)), n)))
                yield pa.RecordBatch.from_arrays([pa.array(mix(rows ^ place).view(np.int64).ravel()), ids],
                                                 names=["band", "id"])

    id_type = sketched.schema["id"].dataType.simpleString()
    return sketched.select("id", "registers").mapInArrow(cut, f"band long, id {id_type}")


def _near_by_sketch(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose registers leave the threshold possible."""
    side = lambda x: sketched.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                     F.col("registers").alias(f"r_{x}"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"r_{x}").to_pylist()), "<u2").reshape(-1, BUCKETS) for x in "ab")
            n_a, n_b = (batch.column(f"n_{x}").to_numpy().astype(float) for x in "ab")
            likely = similarity(a, b, n_a, n_b) >= threshold - sketch_margin(threshold)
            possible = np.minimum(n_a, n_b) >= threshold * np.maximum(n_a, n_b) * (1 - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(likely & possible))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(judge, pairs.select("a", "b").schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, shingles)``: the sorted shingle hashes of the documents whose ids are wanted."""
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets = shingle_sets(find_words(block.column("text"), lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=["id", "shingles"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.join(wanted, "id", "left_semi").mapInArrow(shingle, f"id {id_type}, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``100 * intersection >= percent * union``."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s_{x}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for pair in zip(batch.column("s_a"), batch.column("s_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in pair)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, pairs.select("a", "b").schema)


def _likely_matrix(payloads: list[bytes], sizes: np.ndarray, rows: np.ndarray, cols: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``rows`` x ``cols`` may reach the threshold by their registers."""
    r = np.frombuffer(b"".join(payloads), "<u2").reshape(-1, BUCKETS)
    agree = np.zeros((len(rows), len(cols)), np.uint8)
    for k in range(BUCKETS):
        agree += r[rows, k][:, None] == r[cols, k][None, :]
    small, large = np.minimum.outer(sizes[rows], sizes[cols]), np.maximum.outer(sizes[rows], sizes[cols])
    return (agree >= (percent / 100 - sketch_margin(percent / 100)) * BUCKETS) & (100 * small >= percent * large)


def _linked_matrix(payloads: list[bytes], sizes: np.ndarray, rows: np.ndarray, cols: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``rows`` x ``cols`` reach the threshold by their full shingle sets."""
    owner = np.repeat(np.arange(len(payloads)), sizes)
    _, shingle, seen = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    order = order[seen[shingle[order]] > 1]
    column = np.cumsum(np.diff(shingle[order], prepend=-1) != 0) - 1
    common = np.zeros((len(rows), len(cols)), np.float32)
    width = 4096
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):  # shared shingles, some thousands at a time
        part = slice(*np.searchsorted(column, (a, a + width)))
        has = np.zeros((len(payloads), width), np.float32)
        has[owner[order[part]], column[part] - a] = 1
        common += has[rows] @ has[cols].T
    return 100 * common >= percent * (np.add.outer(sizes[rows], sizes[cols]) - common)


def _across_classes(members: DataFrame, percent: int, compare: Callable, pairs: bool) -> DataFrame:
    """Compares members of a band that are in different classes, in blocks.

    ``members``: ``band, id, component, n_shingles, payload``. The band's most frequent class need not meet
    itself, so the others (the loose members) are dealt into blocks that each meet every block of the band.
    With ``pairs``, returns ``(a, b)``, for each loose member one link to each class that it reaches; else the
    ``(band, id)`` of every member with a partner.
    """
    classes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    blocks_of = lambda n, s: F.greatest(F.ceil(n / BLOCK_DOCS), F.ceil(s / BLOCK_SHINGLES)).cast("int")
    shape = classes.groupBy("band").agg(F.max(F.struct("n", "component", "s")).alias("top"), F.sum("n").alias("n"),
                                        F.sum("s").alias("s")).select(
        "band", F.col("top.component").alias("main"), blocks_of(F.col("n"), F.col("s")).alias("all_blocks"),
        blocks_of(F.col("n") - F.col("top.n"), F.col("s") - F.col("top.s")).alias("loose_blocks")).where("loose_blocks > 0")
    placed = members.join(shape, "band").withColumn("h", F.xxhash64("id"))
    others = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["band", "id", "component", "n_shingles", "payload"]
    loose = placed.where("component != main").select(
        *columns, F.lit(True).alias("loose"), F.pmod("h", "loose_blocks").cast("int").alias("i"), others("all_blocks").alias("j"))
    every = placed.select(
        *columns, F.lit(False).alias("loose"), others("loose_blocks").alias("i"), F.pmod("h", "all_blocks").cast("int").alias("j"))
    id_type = members.schema["id"].dataType.simpleString()

    def meet(block: pa.Table) -> pa.Table:
        flag = block.column("loose").to_numpy()
        rows, cols = np.flatnonzero(flag), np.flatnonzero(~flag)
        group = np.unique(block.column("component").to_numpy(), return_inverse=True)[1]
        hit = np.zeros((len(rows), len(cols)), bool)
        if hit.size:
            hit = compare(block.column("payload").to_pylist(), block.column("n_shingles").to_numpy(), rows, cols, percent)
            hit &= group[rows][:, None] != group[cols][None, :]
        ids = block.column("id").combine_chunks()
        if not pairs:
            found = pa.array(np.union1d(rows[hit.any(axis=1)], cols[hit.any(axis=0)]).astype(np.int64))
            return pa.table({"band": block.column("band").take(found), "id": ids.take(found)})
        i, j = np.nonzero(hit)
        first = np.unique(i * (len(group) + 1) + group[cols[j]], return_index=True)[1]
        return pa.table({"a": ids.take(pa.array(rows[i[first]])), "b": ids.take(pa.array(cols[j[first]]))})

    return loose.unionByName(every).groupBy("band", "i", "j").applyInArrow(
        meet, f"a {id_type}, b {id_type}" if pairs else f"band long, id {id_type}").distinct()


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept``: one row per document.

    Documents are linked when their distinct ``shingle_words``-word runs have a Jaccard similarity of
    ``percent`` / 100 or more; a shorter text's whole word sequence is its only run. ``component_id`` is
    the smallest id that links lead to, ``kept`` marks that document. Null texts and texts without words
    have no runs and stand alone. Ids are taken to be unique; rows repeating an id with another text count
    as that document too, and a row with a null id stands alone.
    """
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = materialize(spark, sketches(docs, shingle_words, "id", "text"), f"{folder}/sketches")

    # Equal sets are one class; its smallest id stands for it from here on.
    worded = sketched.where("n_shingles > 0 and id is not null")
    equal = worded.groupBy("fingerprint").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("copies"))
    copies = materialize(spark, worded.select("id", "fingerprint").join(
        equal.where("copies > 1"), "fingerprint").where("id != lead").groupBy("id").agg(F.min("lead").alias("lead")),
        f"{folder}/copies")
    leads = worded.join(copies, "id", "left_anti").dropDuplicates(["id"])

    # Bands that two or more classes share; every member meets the smallest id.
    cut = bands(leads, band_width(percent))
    shared = cut.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("pivot")).where("size > 1")
    members = materialize(spark, cut.join(shared, "band").select("band", "id", "pivot", "size"), f"{folder}/members")
    pairs = members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    likely = materialize(spark, _near_by_sketch(pairs, leads, percent / 100), f"{folder}/likely")
    ends = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(spark, _full_sets(docs, ends, shingle_words), f"{folder}/sets")
    links = materialize(spark, _linked(likely, sets, percent), f"{folder}/links")
    as_edges = lambda x: x.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = component_stars(spark, as_edges(links))
    drop_dir(spark, f"{folder}/sets")

    # Bands of three or more that still hold several classes: their members meet across classes.
    labelled = members.where("size > 2").select("band", "id").join(labels, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    apart = labelled.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    rest = materialize(spark, labelled.join(apart.where("_low != _high").select("band"), "band"), f"{folder}/apart")
    sized = rest.join(leads.select("id", "n_shingles", F.col("registers").alias("payload")), "id")
    close = materialize(spark, _across_classes(sized, percent, _likely_matrix, pairs=False), f"{folder}/close")
    if not close.isEmpty():
        sets = materialize(spark, _full_sets(docs, close.select("id").distinct(), shingle_words), f"{folder}/more-sets")
        sized = rest.join(close, ["band", "id"]).join(sets, "id").select(
            "band", "id", "component", (F.length("shingles") / 8).cast("long").alias("n_shingles"), F.col("shingles").alias("payload"))
        more = materialize(spark, _across_classes(sized, percent, _linked_matrix, pairs=True), f"{folder}/more-links")
        drop_dir(spark, f"{folder}/more-sets")
        if not more.isEmpty():
            labels = component_stars(spark, as_edges(links.unionByName(more)))

    named = sketched.select("id", "n_shingles").join(copies, "id", "left").select(
        "id", "n_shingles", F.coalesce("lead", "id").alias("lead"))
    return named.join(labels.select(F.col("id").alias("lead"), "component"), "lead", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "lead").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "lead"), F.lit(True)).alias("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns as they were, with one document left of each near-duplicate group."""
    classes = near_duplicate_classes(spark, docs, shingle_words, percent, id_col, text_col)
    dropped = classes.where(~F.col("kept")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")
