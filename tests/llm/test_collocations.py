"""Collocations against plain counts over every phrase, on small made-up texts with odd ones among them."""

import collections
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from mirante.llm import collocations as module
from mirante.llm.collocations import collocations, phrase_counts


def plain(rows, support, most, best):
    counts, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= support and len(p) > 2}
    out = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        inside = lambda q: q[0] == lang and len(q) > len(words) + 1 and any(list(q[i:i + len(words)]) == words for i in range(1, len(q)))
        if any(100 * f >= 50 * a and inside(q) for q, f in frequent.items()):
            continue
        cuts = [(10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out[lang].append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return [(lang, i, p.decode(), -a, l, r, total[lang], -s) for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]


def made_up_rows():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)] + ["Né", "Ünit", "$x"]
    rows = []
    for i in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            words[rng.randint(0, len(words)):0] = rng.choice([["New", "York"], ["new", "york", "city"], ["a", "a", "a"], ["Né", " ", "Ünit\t"]])
        rows.append((rng.choice([" ", "  ", "\t "]).join(w + rng.choice([""] * 9 + [".", ",\n"]) for w in words), rng.choice(["en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), ("...", "fr"), (" \n", "fr"), ("word " * 2000, "es")] + rows[:5]


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_ROWS", 1 << 12)  # several hash ranges
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for support, most, best in ((10, 3, 50), (4, 4, 2000)):
        got = [tuple(r) for r in collocations(spark, docs, support, most, best).collect()]
        assert sorted(got) == sorted(plain(rows, support, most, best))
    assert collocations(spark, docs.where("false")).isEmpty()


def test_tasks_hold_little_beside_the_text(spark, monkeypatch):
    """Each pass over 1.5 million made-up words takes less than 120 MB of Python's memory at once."""
    monkeypatch.setattr(module, "RANGE_ROWS", 1 << 18)  # several hash ranges, as for a large corpus
    words = np.random.default_rng(3).zipf(1.3, 1_500_000) % 50_000
    table = pa.table({"text": [" ".join(map("w{}".format, part)) for part in np.array_split(words, 2000)], "lang": ["en"] * 2000})
    docs, steps = spark.createDataFrame(table), []
    mapped = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, step, schema: steps.append(step) or mapped(self, step, schema))
    phrase_counts(spark, docs)
    monkeypatch.setattr(module, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    assert len(steps) == 2
    for step in steps:
        tracemalloc.start()
        assert sum(batch.num_rows for batch in step(iter(table.to_batches()))) > 0
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 120e6, peak
