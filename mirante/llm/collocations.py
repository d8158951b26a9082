"""Phrases whose words belong together, found by mining shards first and counting their finds over the whole corpus.

A phrase that is frequent in the corpus is frequent in at least one shard if the support asked of a shard is lowered in
proportion. So the corpus is dealt into a few shards, each is mined completely at that lower support, and only the union
of what the shards find is then counted exactly, as text, over all documents.

The first pass needs no exact identities: a shard counts phrases by 32 bits of hash within a hash range, and two phrases
that fall together only add a candidate. A shard is mined by many tasks, one for each hash range. The candidates reach the
second pass as one bitmap of bounded size; a fuller bitmap lets more phrases through to the exact count, but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .words import blocks, find_words, mix

#: Shards of the corpus. More shards lower the support asked of each, which lets more rare phrases through.
SHARDS = 3
#: Text whose hashes a task holds before it hands them on, and phrase occurrences of one hash range.
CHUNK_BYTES, RANGE_ROWS = 8 << 20, 8 << 20
#: Phrases that are written as text at once.
WRITTEN_ROWS = 1 << 16
#: The bitmap of candidates has at least and at most so many bits (the most is 64 MB).
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 29
#: Parts into which a language's phrases are dealt before the best are ranked.
RANK_PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[[0x20, 0x09]] = True


class Phrases:
    """All runs of one to ``most`` words of a block that no punctuation or line break parts."""

    def __init__(self, text: pa.Array, lang: pa.Array, most: int) -> None:
        self.words = find_words(text, lower=True, separator=_SEPARATOR)
        words, of = self.words, self.words.text
        codes = lang.dictionary_encode()
        self.langs = codes.dictionary
        self.lang = codes.indices.to_numpy(zero_copy_only=False)[of]
        salt = find_words(self.langs, separator=np.zeros(256, bool))
        seed = np.zeros(len(self.langs), np.uint64)
        seed[salt.text] = salt.hash
        piece = np.cumsum(_BREAK[words.data])[words.start] + of if len(of) else of
        self.first, self.size, self.hash = [], [], []
        run = seed[self.lang]
        for n in range(1, most + 1):
            count = len(of) - n + 1
            if count <= 0:
                break
            run = mix(run[:count] + np.uint64(n)) + words.hash[n - 1:]
            inside = np.flatnonzero(piece[:count] == piece[n - 1:]).astype(np.int32)
            self.first.append(inside)
            self.hash.append(mix(run[inside]))
            self.size.append(np.full(len(inside), n, np.int8))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.first, self.size, self.hash = join(self.first, np.int32), join(self.size, np.int8), join(self.hash, np.uint64)

    def written(self, which: np.ndarray) -> pa.Array:
        """The phrases as text, their words joined by one space."""
        words, first, size = self.words, self.first[which].astype(np.int64), self.size[which].astype(np.int64)
        word = _ranges(first, size)
        length = words.end[word] - words.start[word] + 1  # with the space after it
        data = np.append(words.data, np.uint8(0x20))
        at = _ranges(words.start[word], length)
        at[np.cumsum(length) - 1] = len(data) - 1
        ends = np.cumsum(length)[np.cumsum(size) - 1] if len(which) else np.zeros(0, np.int64)
        out = np.delete(data[at], ends - 1)
        offsets = np.concatenate(([0], ends - np.arange(1, len(ends) + 1))).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one after the other."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def _hashes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[np.ndarray]]:
    """The sorted hashes of each block's phrases, in groups of about ``CHUNK_BYTES`` of text."""
    held, size = [], 0
    for batch in batches:
        for block in blocks(batch, "text"):
            phrases = Phrases(block.column("text"), block.column("lang"), most)
            size += len(phrases.words.data)
            held.append(np.sort(phrases.hash))
            if size >= CHUNK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _candidates(texts: DataFrame, support: int, most: int, ranges: int, bits: int) -> np.ndarray:
    """A bitmap of the hashes of all phrases that are frequent in a shard."""
    lowered = -(-support // SHARDS)
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 32) // ranges) << np.uint64(32)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for group in _hashes(batches, most):
            # A range is a slice of every block, so no group is ever sorted as a whole.
            cuts = [[0, *np.searchsorted(hashes, edges), len(hashes)] for hashes in group]
            low = {}
            for r in range(ranges):
                found, times = np.unique(np.concatenate([h[cut[r]:cut[r + 1]] for h, cut in zip(group, cuts)]), return_counts=True)
                if len(found):  # a hash is its range (from the upper half) and 32 bits within it
                    low[r] = np.repeat(found.astype(np.uint32), np.minimum(times, lowered)).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(low.keys(), pa.int32()), pa.array(np.full(len(low), shard), pa.int32()), pa.array(low.values(), pa.binary())],
                names=["range", "shard", "hashes"])

    def mine(group: pa.Table) -> pa.Table:
        bitmap = np.zeros(bits // ranges, bool)
        for shard in range(SHARDS):
            hashes = group.column("hashes").filter(pc.equal(group.column("shard"), shard))
            found = np.sort(np.frombuffer(b"".join(hashes.to_pylist()), np.uint32))
            frequent = found[lowered - 1:][found[lowered - 1:] == found[:len(found) - lowered + 1]]
            bitmap[frequent % np.uint32(len(bitmap))] = True
        return pa.table({"range": group.column("range")[:1], "bitmap": pa.array([np.packbits(bitmap).tobytes()], pa.binary())})

    mined = texts.mapInArrow(emit, "range int, shard int, hashes binary").groupBy("range").applyInArrow(mine, "range int, bitmap binary")
    out = np.zeros((ranges, bits // ranges // 8), np.uint8)
    for row in mined.toLocalIterator():
        out[row["range"]] = np.frombuffer(row["bitmap"], np.uint8)
    return out


def phrase_counts(spark: SparkSession, docs: DataFrame, support: int = 10, most: int = 3, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, count`` of every phrase of one to ``most`` words that a language has at least ``support`` times, and
    one row per language with a null phrase and the number of all its words.

    A-Z are lower-cased; null texts are empty and null languages ``und``. Phrases do not reach over ``. , ; : ! ?`` or line
    breaks; overlapping occurrences all count. Repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    power = lambda n: 1 << max(0, int(n - 1).bit_length())
    # A text has about one word for every six bytes, and as many phrases of each length.
    ranges = power(most * size / 6 / RANGE_ROWS)
    bits = max(min(MOST_BITS, max(FEWEST_BITS, power(size / 6))), 64 * ranges)
    bitmap = spark.sparkContext.broadcast(_candidates(texts, support, most, ranges, bits))

    def candidates(p: Phrases) -> np.ndarray:
        at = ((p.hash >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        bit = p.hash.astype(np.uint32) % np.uint32(bits // ranges)
        return np.flatnonzero(bitmap.value[at, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda *columns: pa.RecordBatch.from_arrays(list(columns), names=["lang", "phrase", "count"])
        for batch in batches:
            for block in blocks(batch, "text"):
                p = Phrases(block.column("text"), block.column("lang"), most)
                yield rows(p.langs, pa.nulls(len(p.langs), pa.string()), pa.array(np.bincount(p.lang, minlength=len(p.langs)), pa.int64()))
                which = candidates(p)
                _, one, times = np.unique(p.hash[which], return_index=True, return_counts=True)
                for i in range(0, len(one), WRITTEN_ROWS):
                    own = which[one[i:i + WRITTEN_ROWS]]
                    yield rows(p.langs.take(pa.array(p.lang[p.first[own]])), p.written(own), pa.array(times[i:i + WRITTEN_ROWS], pa.int64()))

    counted = texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counted.where(F.col("phrase").isNull() | (F.col("count") >= support))


def collocations(spark: SparkSession, docs: DataFrame, support: int = 10, most: int = 3, best: int = 2000, inside_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of two to ``most`` words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they attract each other least, ``n`` all words of
    the language; the score is ``floor(1000000 a a / (l r))``. Phrases that mostly occur as part of a longer frequent one
    (``inside_percent`` of the time) are left out. Higher scores come first, then higher ``a``, then the phrase by its bytes.
    See :func:`phrase_counts` for odd texts; an empty table has no phrases.
    """
    counts = materialize(spark, phrase_counts(spark, docs, support, most, text_col, lang_col), f"{run_dir(spark, 'collocations')}/counts")
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("count").alias("n"))
    frequent = counts.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    run = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.select("lang", "phrase", "a", F.size("words").alias("size"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(1, F.col("k")).alias("left"), run(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = lambda name, as_: frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(as_))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda c: f"cast({c} as decimal(16,0))"
    score = F.expr(f"1000000BD * {wide('a')} * {wide('a')} div ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))"))
    longer = phrases.where(F.size("words") > 2).select("lang", "a", starts.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < inside_percent * F.col("a")))

    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "_part"], ["lang"]):  # the best of each part first, so no task ranks a whole language
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
