"""What the random field tags on lines it was not trained on. All secrets are random and made up for the test."""

import random

import pyarrow as pa
import pytest

from mirante.llm import secrets
from mirante.llm.licenses import find_licenses

NOT_SECRET = ["id 3f2b8c1e-9d4a-4e6f-8b7a-1c2d3e4f5a6b in", "apt install python3-dev-x86_64-linux-gnu now", "call getUserById2AndUpdateCache(x) here",
              "see test_near_duplicate_titles_v2 for", "libfoo-2.34.1-stable.tar.gz"]


@pytest.fixture(scope="module")
def field():
    rng = random.Random(3)
    return secrets.fit_field(secrets.training_sequences([secrets.made_up_prose(rng) for _ in range(240)]))


def test_names_and_identifiers_are_left_alone(field):
    assert [t for t, found in zip(NOT_SECRET, secrets.tagged_spans(pa.array(NOT_SECRET), field)) if found] == []


def test_precision_and_recall_on_held_out_lines(field):
    rng = random.Random(99)
    lines = [secrets.made_up_line(rng) for _ in range(4000)]
    prose = secrets.made_up_prose(rng)
    texts = [f"{prose} {line} {prose}" for line, _ in lines]
    found = [[t[a:b] for a, b in spans] for t, spans in zip(texts, secrets.tagged_spans(pa.array(texts), field))]
    hits = sum(bool(s) and any(s in f or f in s for f in got) for (_, s), got in zip(lines, found))
    false = sum(bool(got) and not s for (_, s), got in zip(lines, found))
    recall, precision = hits / sum(bool(s) for _, s in lines), hits / (hits + false)
    print(f"recall {recall:.3f}, precision {precision:.3f}")
    assert recall > 0.9 and precision > 0.95


def test_licence_lines_of_readmes_and_sources(spark):
    rows = [("BSD", "Copyright (c) 2020, A. Name\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
             "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n"
             "   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n", ["BSD-2-Clause"]),
            ("spdx", "// SPDX-License-Identifier: MIT\n#include <x.h>", ["MIT"]), ("spdx 2", "# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
            ("readme", "## License\n\nThis project is licensed under the MIT License.\n", ["MIT"]), ("own", "Copyright 2020. All rights reserved.", ["proprietary"])]
    found = find_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id string, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == {name: want for name, _, want in rows}
