"""Secret scans: fixed patterns, and a linear-chain conditional random field for secrets without one.

The field tags each token as beginning a secret, inside one, or outside. Its features are the token's shape, the
marks and key words before it, its neighbours' shapes and how much the text looks like code. It is trained on a
bounded sample of texts into which made-up secrets and look-alikes (phone numbers, addresses, dates) are written.

Scoring runs over all tokens of a block at once. A token whose score for *outside* beats everything that neighbours
could add to another tag is outside on every best path, so Viterbi only has to decide the short stretches between.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks

#: Kind, pattern, and which group must have how many characters. Failing matches still use up their text.
PATTERNS = [
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["tagged"]

#: Texts that the field is trained on, at most and at least, and the made-up lines written into each.
TRAINING_TEXTS, FEWEST_TEXTS, LINES_PER_TEXT = 240, 60, 12
KEY_WORDS = ["password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "bearer", "credential", "credentials",
             "access_key", "client_secret", "private_key", "passphrase"]
BEGIN, INSIDE, OUTSIDE = 0, 1, 2

# Bytes that belong to tokens, by class: lower case, upper case, digits, joining marks, beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
for _value, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b"_-+/~", range(128, 256)), 1):
    _CLASS[list(_chars)] = _value
_GAP_BITS = np.zeros(256, np.uint8)
_GAP_BITS[list(b"=:")] = 1
_GAP_BITS[list(b"\"'`")] = 2
_GAP_BITS[list(b"\n")] = 4
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` in code points of every pattern match that is long enough."""
    return [(m.start(), kind, m.end()) for kind, (_, pattern, group, least) in enumerate(PATTERNS)
            for m in pattern.finditer(text) if len(m[group]) >= least]


@dataclass
class Tokens:
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # which text of the block each token is in
    features: np.ndarray  # tokens x feature kinds, each a row of the weight table


#: Sizes of the feature kinds, in the order of ``tokenise``.
_SIZES = [32 * 10, 8 * 8, 8 * 4, 4 * 2, 16 * 16]
_OFFSETS = np.concatenate(([0], np.cumsum(_SIZES)))


def tokenise(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Tokens of texts lying one after the other in ``data``, with their features."""
    kind = _CLASS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate(([False], kind > 0, [False]))
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    n = len(start)
    if not n:
        return Tokens(start, end, text, np.zeros((0, len(_SIZES)), np.int32))

    def within(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int32)))
        return total[end] - total[start]

    size = end - start
    count = [within(kind == k) for k in range(1, 6)]
    shape = sum((c > 0).astype(np.int32) << k for k, c in enumerate(count))
    changes = within(np.concatenate(([False], kind[1:] != kind[:-1]))) * 8 // (size + 1)
    length = np.searchsorted([3, 6, 8, 12, 16, 20, 28, 36, 48], size, "right")
    digits = np.minimum(count[2] * 8 // (size + 1), 7)

    # Marks between the token before and this one, and a key word among the two tokens before.
    same = np.concatenate(([False], text[1:] == text[:-1]))
    gap = np.zeros(n, np.int32)
    for bit in (1, 2, 4):
        total = np.concatenate(([0], np.cumsum(_GAP_BITS[data] & bit > 0, dtype=np.int32)))
        gap[1:] += bit * (total[start[1:]] > total[end[:-1]])
    gap[~same] = 4
    key = np.zeros(n, bool)
    folded = _FOLD[data]
    for word in KEY_WORDS:
        at = np.flatnonzero(size == len(word))
        for i, c in enumerate(word.encode()):
            at = at[folded[start[at] + i] == c]
        key[at] = True
    key_1 = np.concatenate(([False], key[:-1])) & same
    key_2 = np.concatenate(([False], key_1[:-1])) & same

    # How often the text assigns: a token near "=" counts for more in code than in prose.
    marks = np.concatenate(([0], np.cumsum(_GAP_BITS[data] & 1, dtype=np.int64)))[offsets]
    codelike = (np.diff(marks) * 50 > np.bincount(text, minlength=len(offsets) - 1))[text]
    odd = (length >= 4) & (count[2] > 0) & (count[0] + count[1] > 0)
    sort = odd * 8 + (count[2] == size) * 4 + (length >= 4) * 2 + (count[3] > 0)
    after, before = np.append(sort[1:], 0), np.concatenate(([0], sort[:-1]))
    after[np.append(~same[1:], True)] = 0
    before[~same] = 0
    parts = [shape * 10 + length, np.minimum(changes, 7) * 8 + digits, gap * 4 + key_1 * 2 + key_2, odd * 2 + codelike + 4 * key, before * 16 + after]
    return Tokens(start, end, text, np.stack(parts, axis=1).astype(np.int32) + _OFFSETS[:-1].astype(np.int32))


@dataclass
class Field:
    """Weights of the random field: ``weights[feature, tag]`` and ``moves[tag, next tag]``."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[features[:, k]] for k in range(features.shape[1]))

    def tag(self, tokens: Tokens) -> np.ndarray:
        """The best tag of every token (Viterbi)."""
        score, moves = self.scores(tokens.features), self.moves
        # The most that any neighbours could gain by giving a token another tag than OUTSIDE.
        gain = max(moves[a, x] + moves[x, b] - moves[a, OUTSIDE] - moves[OUTSIDE, b] for a in range(3) for x in range(2) for b in range(3))
        open_ = score[:, OUTSIDE] - score[:, :OUTSIDE].max(axis=1, initial=-np.inf) <= gain if len(score) else np.zeros(0, bool)
        tags = np.full(len(score), OUTSIDE)
        first = np.concatenate(([True], tokens.text[1:] != tokens.text[:-1])) if len(score) else open_
        begins = np.flatnonzero(open_ & (first | ~np.concatenate(([False], open_[:-1]))))
        ends = np.flatnonzero(open_ & (np.append(first[1:], True) | ~np.append(open_[1:], False))) + 1
        size = ends - begins
        best, back = moves[OUTSIDE] + score[begins], []
        for step in range(1, int(size.max(initial=0))):  # all stretches advance together
            live = size > step
            way = best[live][:, :, None] + moves[None]
            come = np.zeros((len(begins), 3), np.int8)
            come[live] = way.argmax(axis=1)
            best[live] = way.max(axis=1) + score[begins[live] + step]
            back.append(come)
        tag = (best + moves[:, OUTSIDE]).argmax(axis=1)
        for step in range(int(size.max(initial=0)) - 1, -1, -1):
            live = size > step
            tags[begins[live] + step] = tag[live]
            if step:
                tag[live] = back[step - 1][live, tag[live]]
        return tags


def fit_field(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 100, rate: float = 0.2, decay: float = 1e-4) -> Field:
    """Maximum likelihood by gradient ascent (Adam); a sequence is ``(features, tags)``, all of one length."""
    x, y = np.stack([f for f, _ in sequences]), np.stack([t for _, t in sequences])
    n, length, kinds = x.shape
    theta = np.zeros((int(_OFFSETS[-1]) + 3, 3))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    fixed = np.zeros_like(theta)  # what the true tags use
    for k in range(kinds):
        np.add.at(fixed, (x[:, :, k], y), 1)
    np.add.at(fixed, (y[:, :-1] + int(_OFFSETS[-1]), y[:, 1:]), 1)
    total = lambda a, axis: a.max(axis=axis) + np.log(np.exp(a - a.max(axis=axis, keepdims=True)).sum(axis=axis))
    for step in range(1, steps + 1):
        weights, moves = theta[:-3], theta[-3:]
        score = sum(weights[x[:, :, k]] for k in range(kinds))
        ahead, behind = np.zeros((n, length, 3)), np.zeros((n, length, 3))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + total(ahead[:, t - 1, :, None] + moves, 1)
            behind[:, -t - 1] = total(moves + (score[:, -t] + behind[:, -t])[:, None, :], 2)
        whole = total(ahead[:, -1], 1)
        node = np.exp(ahead + behind - whole[:, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[:, None, None, None])
        expected = np.zeros_like(theta)
        for k in range(kinds):
            for tag in range(3):
                expected[:-3, tag] += np.bincount(x[:, :, k].ravel(), node[:, :, tag].ravel(), len(weights))
        expected[-3:] = pair.sum(axis=(0, 1))
        slope = (fixed - expected) / n - decay * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Field(theta[:-3], theta[-3:])


def made_up_line(rng: random.Random) -> tuple[str, str]:
    """A line for training and the secret in it (empty for a look-alike). All values are random, none is real."""
    pick = lambda chars, n: "".join(rng.choices(chars, k=n))
    low, up, num = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    if rng.random() < 0.5:
        secret = rng.choice([
            lambda: pick("0123456789abcdef", rng.choice([32, 40, 64])), lambda: pick(low + up + num, rng.choice([20, 24, 32, 40])),
            lambda: rng.choice(["ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "npm_"]) + pick(low + up + num, rng.randint(24, 48)),
            lambda: "eyJ" + pick(low + up + num, 17) + "." + pick(low + up + num, 40) + "." + pick(low + up + num + "_-", 43),
            lambda: pick(low + up + num + "+/", 40), lambda: "AKIA" + pick(up + num, 16),
            lambda: rng.choice(["", "ghp_", "sk-", "npm_"]) + "".join(pick(low, 1) + pick(up, 1) + pick(num, 1) for _ in range(rng.randint(8, 14)))])()
        key = rng.choice(KEY_WORDS)
        form = rng.choice(['{k} = "{s}"', "{k}={s}", "{k}: {s}", "'{k}': '{s}'", "{k} {s}", "Authorization: Bearer {s}", "{s}", '"{s}"'])
        return form.format(k=rng.choice([key, key.upper()]), s=secret), secret
    word = pick(low, rng.randint(3, 14))
    return rng.choice([
        lambda: pick(num, 16), lambda: f"({pick(num, 3)}) {pick(num, 3)}-{pick(num, 4)}", lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        lambda: f"{word}.{pick(num, 2)}@mail{rng.randint(1, 9)}.example.com", lambda: f"20{pick(num, 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
        lambda: f"{rng.choice(KEY_WORDS)} = {word}", lambda: f"the {rng.choice(KEY_WORDS)} {word} of", lambda: f"{rng.choice(KEY_WORDS)}: {word}",
        lambda: f"https://{word}.example.com/{pick(low, 6)}/{pick(num, 5)}", lambda: f"{word}{pick(num, 2)}", lambda: f"{word.upper()}-{pick(num, 4)}",
        lambda: f"{word}-{pick(low, 8)}-{pick(low, 5)}", lambda: f"{word}_{pick(low, 6)}(x, {pick(num, 1)})", lambda: f"978-{pick(num, 10)}",
        lambda: pick(low, rng.randint(15, 30)),
        # What code is full of: universally unique identifiers, package, file and function names.
        lambda: "-".join(pick("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
        lambda: "-".join([f"{word}{pick(num, 1)}", rng.choice(["dev", "doc", "common"]), rng.choice(["x86_64", "i686", "aarch64"]), "linux", "gnu"][:rng.randint(2, 5)]),
        lambda: word + "".join(pick(low, rng.randint(2, 8)).capitalize() + rng.choice(["", "", "", pick(num, 1)]) for _ in range(rng.randint(1, 5))),
        lambda: "_".join(pick(low, rng.randint(2, 8)) for _ in range(rng.randint(3, 6))) + rng.choice(["", "2", "_v3", ".py", "()"]),
        lambda: f"{word}-{pick(num, 1)}.{pick(num, 2)}.{pick(num, 1)}-{pick(low, 5)}.tar.gz"])(), ""


def training_sequences(texts: list[str], seed: int = 0, length: int = 24) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows of tagged tokens around made-up lines written into the texts; pattern matches of the texts count too."""
    rng, out = random.Random(seed), []
    for text in texts:
        words, secrets = text.split(" "), []
        for _ in range(LINES_PER_TEXT):
            line, secret = made_up_line(rng)
            words.insert(rng.randint(0, len(words)), line)
            secrets += [secret] * bool(secret)
        written = " ".join(words)
        spans = [(m.start(), m.end()) for s in set(secrets) for m in re.finditer(re.escape(s), written)]
        spans += [m.span(1) for m in PATTERNS[0][1].finditer(written) if len(m[1]) >= 12 and re.search(r"\d", m[1])]
        at = np.concatenate(([0], np.cumsum([len(c.encode()) for c in written]))) if not written.isascii() else np.arange(len(written) + 1)
        raw = np.frombuffer(written.encode(), np.uint8)
        tokens = tokenise(raw, np.array([0, len(raw)]))
        tags = np.full(len(tokens.start), OUTSIDE)
        for a, b in sorted(spans):
            held = np.flatnonzero((tokens.start >= at[a]) & (tokens.end <= at[b]))
            tags[held], tags[held[:1]] = INSIDE, BEGIN
        interesting = np.flatnonzero((tags == BEGIN) | (tokens.features[:, 3] > _OFFSETS[3]))
        for i in {int(t) // (length // 2) for t in interesting} | {0}:
            a = i * (length // 2)
            if a + length <= len(tags):
                out.append((tokens.features[a:a + length], tags[a:a + length]))
    return out


def made_up_prose(rng: random.Random) -> str:
    """A hundred random lower-case words."""
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 10))) for _ in range(100))


def train_field(docs: DataFrame, text_col: str = "text") -> Field:
    """The field fitted on at most ``TRAINING_TEXTS`` texts of the corpus.

    Where long texts are few, short ones are joined to passages, and made-up prose adds what is still missing.
    """
    # Texts are chosen by their hash, so the same corpus gives the same field however its files are laid out.
    chosen = lambda rows, n: [r["t"] for r in rows.select("t", F.xxhash64("t").alias("h")).orderBy("h", "t").limit(n).collect()]
    texts = chosen(docs.where(F.length(text_col) >= 200).select(F.substring(text_col, 1, 4000).alias("t")), TRAINING_TEXTS)
    if len(texts) < FEWEST_TEXTS:
        short = chosen(docs.where(F.length(text_col).between(1, 199)).select(F.col(text_col).alias("t")), 20 * FEWEST_TEXTS)
        texts += [" \n ".join(short[a:a + 20]) for a in range(0, len(short), 20)]
        rng = random.Random(1)
        texts += [made_up_prose(rng) for _ in range(FEWEST_TEXTS - len(texts))]
    return fit_field(training_sequences(texts))


def tagged_spans(column: pa.Array, field: Field) -> list[list[tuple[int, int]]]:
    """``(start, end)`` in code points of the secrets that the field finds in each text of a block."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    tokens = tokenise(data, offsets)
    tags = field.tag(tokens)
    hit = np.flatnonzero(tags != OUTSIDE)
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
    if not len(hit):
        return out
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
    last = -2
    for i in hit.tolist():
        text = int(tokens.text[i])
        origin = before[offsets[text]]
        end = int(before[tokens.end[i]] - origin)
        if tags[i] == INSIDE and last == i - 1 and out[text]:
            out[text][-1] = (out[text][-1][0], end)
        else:
            out[text].append((int(before[tokens.start[i]] - origin), end))
        last = i
    return out


def find_secrets(column: pa.Array, field: Field) -> list[list[tuple[int, int, int]]]:
    """``(start, kind number, end)`` of every text, sorted: all pattern matches, and tagged secrets that no match overlaps."""
    out = []
    for text, more in zip(column.to_pylist(), tagged_spans(column, field)):
        found = sorted(find_patterns(text or ""))
        starts, reach = [start for start, _, _ in found], list(accumulate((end for _, _, end in found), max))
        free = [(a, len(PATTERNS), b) for a, b in more if not (n := bisect_left(starts, b)) or reach[n - 1] <= a]
        out.append(sorted(found + free))
    return out


def _over_blocks(docs: DataFrame, text_col: str, schema, make: Callable) -> DataFrame:
    """``make(block, its secrets)`` for every block of the documents."""
    field = train_field(docs, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                yield make(block, find_secrets(block.column(text_col), field))

    return docs.mapInArrow(scan, schema)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans``: for every document an array of ``struct(kind, start, end)``, by start, then kind.

    Offsets count code points, the end is exclusive. Null and empty texts have no spans. Rows are scanned one by one.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make(block: pa.RecordBatch, secrets: list) -> pa.RecordBatch:
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in secrets]
        return pa.RecordBatch.from_arrays([block.column(id_col), pa.array(spans, pa.list_(item))], names=[id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return _over_blocks(docs.select(id_col, text_col), text_col, f"`{id_col}` {id_type}, spans array<struct<kind:string,start:long,end:long>>", make)


def without_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with ``mask`` in place of each secret; everything else stays as it was."""

    def make(block: pa.RecordBatch, secrets: list) -> pa.RecordBatch:
        texts = block.column(text_col).to_pylist()
        for i, found in enumerate(secrets):
            parts, at = [], 0
            for start, _, end in found:
                if start >= at:
                    parts += [texts[i][at:start], mask]
                at = max(at, end)
            if found:
                texts[i] = "".join([*parts, texts[i][at:]])
        return block.set_column(block.schema.get_field_index(text_col), text_col, pa.array(texts, block.column(text_col).type))

    return _over_blocks(docs, text_col, docs.schema, make)
