"""Quality rules for documents that repeat themselves.

Every text is hashed word by word; rolling hashes of runs of several lengths then show which runs
occur more than once, and how many of the text's characters lie in such repeats and in repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import Words, blocks, find_words, mix, windows

#: Largest share of a text's characters that may lie in later copies of its own word runs, by run length.
MAX_REPEATED_SHARE = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
#: Largest share of characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.30
#: Largest share of words that are or carry symbols.
MAX_SYMBOL_SHARE = 0.25
MIN_WORDS = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
            ("n_repeat_words", "long"), ("repeated_share", "double"), ("dup_line_share", "double"),
            ("symbol_share", "double"), ("base_failed", "boolean"), ("kept", "boolean")]


def _covered(first: np.ndarray, hit: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``n`` words starting at a hit."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, first[hit], 1)
    np.add.at(edge, first[hit] + n, -1)
    return np.cumsum(edge[:-1]) > 0


def _repeats(words: Words, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first word, found elsewhere in its text, found earlier in its text)`` of every run."""
    first, h = windows(words, n)
    if not len(first):
        return first, np.zeros(0, bool), np.zeros(0, bool)
    key = mix(h + text[first].astype(np.uint64))  # the same run in another text gets another key
    order = np.argsort(key)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0)))
    found = np.zeros(len(first), bool)
    found[order] = np.repeat(np.diff(starts, append=len(order)) > 1, np.diff(starts, append=len(order)))
    later = found.copy()
    later[np.minimum.reduceat(order, starts)] = False
    return first, found, later


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word that equal an earlier line of the text, and their characters."""
    seen, count, chars = set(), 0, 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\v\f\r"):
            if line in seen:
                count += 1
                chars += sum(map(len, line.split()))
            seen.add(line)
    return count, chars


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures and verdict of every text of a block."""
    words = find_words(column)
    text, chars, size = words.text, words.chars(), len(column)
    per_text = lambda values: np.bincount(text, values, size).astype(np.int64)
    n_words, word_chars = np.diff(words.first), per_text(chars)
    symbols = words.sums(_SYMBOL[words.data])
    share = lambda part, whole: part / np.maximum(whole, 1)
    first, found, _ = _repeats(words, text, 3)
    repeat_words = per_text(_covered(first, found, 3, len(text)))
    worst, too_repeated = np.zeros(size), np.zeros(size, bool)
    for n, most in MAX_REPEATED_SHARE.items():
        first, _, later = _repeats(words, text, n)
        part = share(per_text(chars * _covered(first, later, n, len(text))), word_chars)
        worst, too_repeated = np.maximum(worst, part), too_repeated | (part > most)
    lines = np.array([_repeated_lines(t) for t in column.to_pylist()], np.int64).reshape(size, 2)
    line_share, symbol_share = share(lines[:, 1], word_chars), share(per_text(symbols > 0), n_words)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > 50 * n_words)
    kept = ~base_failed & ~too_repeated & (line_share <= MAX_LINE_SHARE) & (symbol_share <= MAX_SYMBOL_SHARE)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": per_text(symbols), "n_dup_lines": lines[:, 0],
            "n_repeat_words": repeat_words, "repeated_share": worst, "dup_line_share": line_share,
            "symbol_share": symbol_share, "base_failed": base_failed, "kept": kept}


def repetition_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the repetition measures, and whether it is kept.

    A null text has no words and is rejected, as is any text under ``MIN_WORDS`` words. Repeated rows are
    judged one by one. Other columns of ``docs`` are not read, so their names cannot clash.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {id_type}", *(f"{name} {kind}" for name, kind in MEASURES)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                found = measure(block.column(text_col))
                yield pa.RecordBatch.from_arrays([block.column(id_col), *map(pa.array, found.values())],
                                                 names=[id_col, *found])

    return docs.select(id_col, text_col).mapInArrow(judge, schema)


def without_repetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns as they were."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                yield block.filter(pa.array(measure(block.column(text_col))["kept"]))

    return docs.mapInArrow(keep, docs.schema)
