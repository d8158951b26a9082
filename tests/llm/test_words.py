"""Words and word runs of blocks in which some texts have no words."""

import itertools
import re

import pyarrow as pa

from mirante.llm.words import find_words, shingle_sets, windows


def test_runs_do_not_depend_on_the_texts_around_them():
    texts = [None, "", " \n ", "a b c d", "one", "a b c d e a b c"]
    alone = {t: [s.tolist() for s in shingle_sets(find_words(pa.array([t], pa.string())), 3)][0] for t in texts}
    for order in itertools.permutations(texts):
        words = find_words(pa.array([*order, order[0]], pa.string()))
        assert [s.tolist() for s in shingle_sets(words, 3)] == [alone[t] for t in [*order, order[0]]]
        for n in (1, 2, 4):
            first, _ = windows(words, n)
            assert len(first) == sum(max(0, len(re.findall(r"\S+", t or "")) - n + 1) for t in [*order, order[0]])
