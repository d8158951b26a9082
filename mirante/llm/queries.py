"""The operators applied to the tables of a folder: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .collocations import collocations
from .licenses import find_licenses
from .main_text import main_texts
from .mixing import mix_documents
from .near_duplicates import near_duplicate_classes
from .packing import pack_documents
from .repetition import repetition_measures
from .secrets import secret_spans
from .url_rules import judge_urls
from .vectors import nearest

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Weights of the mixture's values among their siblings.
MIX_WEIGHTS = {"domain": {"prose": 0.95, "tables": 0.05}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def mix_levels() -> dict[str, Column]:
    """The mixture's tree from the top: how each level is read off a document."""
    domain = F.when(F.contains(F.col("text"), F.lit(" | ")), "tables").otherwise("prose")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked. A page's URL ends in the number of the document it shows, which gives its label:
    rejected are documents of low quality or toxic ones."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract("url", r"://[^?#]*/(\d+)[^/?#]*/?(?:[?#]|$)", 1).try_cast("long")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.withColumn("doc_id", shown).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, labelled, URL_RULES)


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and the quality verdict of every document."""
    return repetition_measures(read_table(spark, tables_dir, "documents"))


def weighted_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mixture as large as the corpus, with the pass that takes each."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_documents(spark, docs, mix_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", mix_levels()["domain"].alias("domain"), "lang", "source", "epoch")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark, read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents by their four-word shingles."""
    return near_duplicate_classes(spark, read_table(spark, tables_dir, "documents"), shingle_words=4)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans as text."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark, read_table(spark, tables_dir, "pages"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations(spark, read_table(spark, tables_dir, "documents"))
