"""Packing tokenised documents into sequences of a fixed length with little padding.

The plan is made from a histogram of piece lengths, not from documents: best fit, longest first, over
counts. It has at most a few rows per length whatever the corpus size, so the driver can make it. Each
piece then finds its slot by its rank among the pieces of its length. Ranks need no global sort: each
task numbers its own pieces as it tokenises them, and a running total over tasks does the rest.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rank offsets (one row per task and length) are sent to all executors up to so many rows, else joined by shuffle.
BROADCAST_ROWS = 5_000_000


def byte_bpe(tokenizer_file: str) -> Callable[[], Callable[[str], np.ndarray]]:
    """A loader of ``encode(text) -> ids`` for a byte-level BPE ``tokenizer.json`` (read on the driver).

    The ids are those of the ``tokenizers`` library without added special tokens; the merging runs in
    ``tiktoken``, which is several times faster on text with many rare words. A special token's own
    string in a text becomes its id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The vocabulary writes each byte as a printable character: printable ones as themselves, others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    packed = base64.b64encode(json.dumps([[base64.b64encode(k).decode(), v] for k, v in ranks.items()]).encode())

    def load() -> Callable[[str], np.ndarray]:
        import tiktoken

        merges = {base64.b64decode(k): v for k, v in json.loads(base64.b64decode(packed))}
        encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
        return lambda text: np.asarray(encoding.encode_to_numpy(text, allowed_special="all"), "<u4")

    return load


def cut_pieces(size: int, length: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: whole, or pieces of ``length`` after a first shorter one."""
    head = size % length
    bounds = [0, *([head] if head else []), *range(head + length, size + 1, length)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def plan_slots(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts, longest pieces first.

    Returns ``(piece length, first rank, last rank, sequence of the first, pieces per sequence, offset)``: pieces of one
    length and consecutive ranks fill a run of sequences that have the same room.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, count)
    slots, new = [], 0
    for size in sorted(histogram, reverse=True):
        left, rank = histogram[size], 0
        while left:
            free = min((r for r in room if r >= size), default=None)
            each = (length if free is None else free) // size
            if free is None:  # nothing fits: open as many sequences as this length needs
                free, first, count = length, new, -(-left // each)
                new += count
            else:
                first, count = room[free].pop()
                if not room[free]:
                    del room[free]
            full = min(count, left // each)
            taken = [(first, full, each)] if full else []
            if full < count and left - full * each:  # the last sequence gets fewer
                taken.append((first + full, 1, left - full * each))
            for start, n, k in taken:
                slots.append((size, rank, rank + n * k - 1, start, k, length - free))
                rank, left, count = rank + n * k, left - n * k, count - n
                if free - k * size:
                    room.setdefault(free - k * size, []).append((start, n))
            if count:
                room.setdefault(free, []).append((first + sum(n for _, n, _ in taken), count))
    return slots


def token_pieces(docs: DataFrame, load_encoder: Callable, length: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col, piece, start, length, ids, task, rank``: each document's token ids (unsigned 32-bit,
    little-endian) with the end id after them, cut into pieces, ranked by length within the task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = load_encoder(), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            for part in (batch.slice(a, 256) for a in range(0, batch.num_rows, 256)):
                rows = []
                for i, text in enumerate(part.column(text_col).to_pylist()):
                    ids = np.append(encoder(text or ""), np.uint32(end_id)).astype("<u4")
                    for k, (start, size) in enumerate(cut_pieces(len(ids), length)):
                        rows.append((i, k, start, size, ids[start:start + size].tobytes(), seen[size]))
                        seen[size] += 1
                i, k, start, size, ids, rank = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(id_col).take(pa.array(i)), pa.array(k, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                    pa.array(ids, pa.binary()), pa.array([task] * len(i), pa.int32()), pa.array(rank, pa.int64())],
                    names=[id_col, "piece", "start", "length", "ids", "task", "rank"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary, task int, rank long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, length: int = 1024,
                   end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids, sequence_id, offset``: one row per piece and its place.

    Every document is packed whole: its ids, then ``end_id``. Only documents over ``length`` tokens are cut;
    their first piece takes the remainder. A null text is an empty one and packs as its end id. Rows that
    repeat an id are packed like others. ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Written once: tokenising is the cost, and ranks must not change between the plan and its use.
    pieces = materialize(spark, token_pieces(docs, byte_bpe(tokenizer_file), length, end_id, id_col, text_col),
                         f"{run_dir(spark, 'packing')}/pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("task", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(histogram, length),
                                  "length long, low long, high long, first long, each long, shift long")
    if before.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("low")
    return ranked.join(F.broadcast(slots), "length").where(F.col("rank").between(F.col("low"), F.col("high"))).select(
        id_col, "piece", "start", "length", "ids", (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("shift") + (nth % F.col("each")) * F.col("length")).alias("offset"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, its pieces in order of their offsets."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: F.hex(x["ids"]))
    return pieces.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
