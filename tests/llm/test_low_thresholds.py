"""Near duplicates at thresholds below the default."""

from mirante.llm.near_duplicates import near_duplicate_classes


def test_pairs_at_a_low_threshold_are_found(spark):
    rows = []
    for i in range(100):  # 60 of 120 different words are in both texts
        words = [f"w{i}-{k}" for k in range(120)]
        rows += [(2 * i, " ".join(words[:90])), (2 * i + 1, " ".join(words[:60] + words[90:]))]
    classes = near_duplicate_classes(spark, spark.createDataFrame(rows, "doc_id long, text string"), 1, percent=50)
    assert {r.doc_id: r.component_id for r in classes.collect()} == {i: i - i % 2 for i in range(200)}
