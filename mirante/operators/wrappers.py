"""Field patterns learned from example pages whose values are known.

When a page layout changes, the written patterns stop matching. A stored value can still be found in the page's text, and
what stands around it on many pages shows where the page keeps the field. A learned pattern is the shortest text before and
after the value that cuts the right value from the examples. Fields with several layouts get several patterns: each round
learns the best one for the pages that the earlier ones do not read.

How a value is written (digits with separators, compact counts, dates, booleans) is known and given as the field's *form*.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.patterns import FLAGS
from ..functions.text import bool_token, clock_from_ms, compact_number, grouped_int, pt_date, strict_bigint, strict_date
from ..session import materialize, run_dir

#: Pages learned from, chosen by hash, and examples that a field needs.
EXAMPLE_PAGES, FEWEST_EXAMPLES = 1000, 20
#: Lengths of the text before and after a value that are tried, and how many such pairs a round tests per field.
BEFORE, AFTER, TESTED = (4, 8, 12, 16, 24, 32, 48), (1, 2, 4, 8, 16), 24
#: A pattern must be right on so many more pages than ``WRONG_COUNTS`` times those it misreads.
ROUNDS, LEAST_GAIN, WRONG_COUNTS = 6, 2, 5
LONGEST_VALUE = 300

#: How a value of each form can look in a page; ``text`` stands there as it is stored.
SHAPES = {
    "grouped": r"(?<![\d.,])\d[\d.]*", "compact": r"(?<![\d.,])\d[\d.,]*(?:[  ](?:mil|mi)\b)?", "clock": r"(?<!\d)\d+",
    "date": r"\d{4}-\d{1,2}-\d{1,2}(?:[T ][\d:.+-]+)?", "pt_date": r"(?<!\d)\d{1,2} de \w{3}\. de \d{4}", "bool": r"(?i:true|false)\b",
}


def read_as(form: str, raw: Column) -> Column:
    """The text cut from a page, read in its form and written plainly."""
    read = {"text": lambda: raw, "grouped": lambda: grouped_int(raw), "compact": lambda: compact_number(raw), "clock": lambda: clock_from_ms(strict_bigint(raw)),
            "date": lambda: strict_date(raw), "pt_date": lambda: pt_date(raw), "bool": lambda: bool_token(raw)}[form]()
    return F.when(raw.isNotNull(), read.cast("string"))


def _read_by_form(raw: Column) -> Column:
    return F.coalesce(*[F.when(F.col("form") == form, read_as(form, raw)) for form in ("text", *SHAPES)])


def _occurrences(pages: DataFrame) -> DataFrame:
    """Every place in an example page that looks like the value, with the text around it."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page, out = row["page"], []
                for f in row["values"]:
                    if f["value"]:
                        shape = re.escape(f["value"]) if f["form"] == "text" else SHAPES[f["form"]]
                        out += [(row["id"], row["kind"], f["field"], f["form"], f["value"], page[max(0, m.start() - max(BEFORE)):m.start()], m[0],
                                 page[m.end():m.end() + max(AFTER)]) for m in re.finditer(shape, page)]
                columns = list(zip(*out)) or [()] * 8
                names = ["id", "kind", "field", "form", "value", "before", "raw", "after"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "id" else pa.string()) for n, c in zip(names, columns)], names=names)

    return pages.mapInArrow(look, "id long, kind string, field string, form string, value string, before string, raw string, after string")


def learn_patterns(spark: SparkSession, examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(patterns, missing)``: stored ``kind, field, place, form, pattern`` in the order tried, and ``kind, field, examples``
    of the fields with too few examples.

    ``examples``: ``id, kind, page, values`` with an array of ``struct(field, form, value)`` per page; a null value says
    that the page has none.
    """
    folder = run_dir(spark, "patterns")
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("id"), "id")
    chosen = examples.select("id", "kind").withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= EXAMPLE_PAGES)
    pages = materialize(spark, examples.join(F.broadcast(chosen.select("id", "kind")), ["id", "kind"]), f"{folder}/pages")
    values = pages.select("id", "kind", F.explode("values").alias("v")).select("id", "kind", "v.*")
    counts = values.groupBy("kind", "field").agg(F.count("value").alias("examples"))
    open_ = values.join(F.broadcast(counts.where(F.col("examples") >= FEWEST_EXAMPLES)), ["kind", "field"], "left_semi")
    around = _occurrences(pages).where(_read_by_form(F.col("raw")) == F.col("value")).select(
        "id", "kind", "field", "before", "after", F.length("raw").alias("longest")).distinct()
    around = materialize(spark, around, f"{folder}/around")

    literal = lambda text: F.regexp_replace(text, r"([^\p{L}\p{N}])", r"\\$1")
    pattern = F.concat(F.lit(FLAGS), literal("left"), F.lit("(.{1,"), F.col("most").cast("string"), F.lit("}?)"), literal("right"))
    # Pages may leave out values over some length, so the longest example is tried as a limit too.
    pairs = F.array(*[F.struct(F.right("before", F.lit(b)).alias("left"), F.left("after", F.lit(a)).alias("right")) for b in BEFORE for a in AFTER])
    order = ["kind", "field"]
    learned = []
    for place in range(1, ROUNDS + 1):
        tried = around.join(open_.select("id", *order), ["id", *order], "left_semi").select("id", *order, "longest", F.explode(pairs).alias("p")).groupBy(
            *order, "p").agg(F.count_distinct("id").alias("pages"), F.max("longest").alias("longest")).where(F.col("pages") >= LEAST_GAIN).select(*order, "pages", "longest", "p.*")
        size = F.length("left") + F.length("right")
        tried = tried.withColumn("_n", F.row_number().over(Window.partitionBy(*order).orderBy(F.desc("pages"), size, "left", "right"))).where(
            F.col("_n") <= TESTED).select("*", F.max("longest").over(Window.partitionBy(*order)).alias("_longest")).select(
            *order, "left", "right", size.alias("size"), F.explode(F.array_distinct(F.array(F.lit(LONGEST_VALUE), "_longest"))).alias("most")).select(
            *order, pattern.alias("pattern"), "size", "most")
        tried = materialize(spark, tried, f"{folder}/tried-{place}")
        # Each page once, with the patterns to try on the fields that no earlier pattern reads.
        asked = open_.join(F.broadcast(tried), order).groupBy("id", "kind").agg(
            F.collect_list(F.struct("field", "form", "value", "pattern", "size", "most")).alias("a"))
        # What the patterns cut is stored before it is read, or Spark would search the page again for each use of it.
        cut = materialize(spark, pages.select("id", "kind", "page").join(asked, ["id", "kind"]).select("id", "kind", "page", F.explode("a").alias("a")).select(
            "id", "kind", "a.*", F.expr("regexp_extract(page, a.pattern, 1)").alias("raw")), f"{folder}/raw-{place}").where("raw != ''")
        cut = materialize(spark, cut.withColumn("read", _read_by_form(F.col("raw"))).where("read is not null").select(
            "id", *order, "form", "pattern", "size", "most", F.coalesce(F.col("read") == F.col("value"), F.lit(False)).alias("right")), f"{folder}/cut-{place}")
        gain = F.count_if("right") - WRONG_COUNTS * F.count_if(~F.col("right"))
        best = cut.groupBy(*order, "form", "pattern", "size", "most").agg(gain.alias("gain")).where(F.col("gain") >= LEAST_GAIN)
        best = best.withColumn("_n", F.row_number().over(Window.partitionBy(*order).orderBy(F.desc("gain"), "size", F.desc("most"), "pattern"))).where("_n = 1")
        best = best.select(*order, F.lit(place).alias("place"), "form", "pattern").collect()  # one pattern a field at most
        if not best:
            break
        learned += best
        done = cut.join(F.broadcast(spark.createDataFrame(best)), [*order, "pattern"], "left_semi").select("id", *order)
        open_ = materialize(spark, open_.join(done, ["id", *order], "left_anti"), f"{folder}/open-{place}")
    patterns = spark.createDataFrame(learned, "kind string, field string, place int, form string, pattern string")
    return (materialize(spark, patterns, f"{folder}/learned"), materialize(spark, counts.where(F.col("examples") < FEWEST_EXAMPLES), f"{folder}/missing"))


def read_fields(pages: DataFrame, patterns: DataFrame, fields: dict[str, dict[str, str]]) -> DataFrame:
    """``id, kind, field, value`` for every page and field of its kind (``fields``: form by kind and field), read with the
    learned patterns; NULL where none matches. Each kind's patterns become one projection over its pages."""
    learned: dict[tuple[str, str], list[str]] = {}
    for r in sorted(patterns.collect(), key=lambda r: r.place):
        learned.setdefault((r.kind, r.field), []).append(r.pattern)
    out = None
    for kind, forms in fields.items():
        # As when learning, text that does not read in its form leaves the page to the next pattern.
        value = lambda field, form: F.coalesce(F.lit(None).cast("string"), *[
            read_as(form, F.nullif(F.regexp_extract("page", p, 1), F.lit(""))) for p in learned.get((kind, field), [])])
        rows = pages.where(F.col("kind") == kind).select("id", "kind", F.explode(F.array(*[
            F.struct(F.lit(field).alias("field"), value(field, form).alias("value")) for field, form in forms.items()])).alias("f")).select("id", "kind", "f.*")
        out = rows if out is None else out.unionByName(rows)
    return out
