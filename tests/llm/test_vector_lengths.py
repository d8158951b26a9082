"""Vectors of another length than most."""

from mirante.llm.vectors import nearest


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(6, [9.0]), (7, [9.0, 9.0, 9.0]), (8, []), (9, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id in (1, 6, 7)"), k=3).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 5, 6.0), (1, 2, 4, 5.0), (1, 3, 3, 4.0)]
    assert nearest(table, table.where("vec_id = 6")).isEmpty()
