"""Secrets in tables that hold only short texts."""

import random

from mirante.llm import secrets


def test_secrets_are_found_where_all_texts_are_short(spark):
    # All values below are random and made up for the test.
    hidden = "ghp_" + "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bD1fG3hJ5"
    rng = random.Random(6)
    lines = [(i, " ".join("".join(rng.choices("aeiourstnl", k=rng.randint(2, 9))) for _ in range(8))) for i in range(200)]
    for rows in (lines, []):
        docs = spark.createDataFrame([*rows, (900, hidden), (901, f"use {hidden} for now")], "doc_id long, text string")
        found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
        assert found[900] == [("tagged", 0, 40)] and found[901] == [("tagged", 4, 44)]
        assert not any(found[i] for i, _ in rows)
