"""From raw documents to packed training sequences.

Repetitive documents go, one document of each near-duplicate group stays, secrets are masked, sources are mixed to
target weights, and what remains is packed. Each stage is written as Parquet before the next one reads it, so a lost
executor costs at most one stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.mixing import mix_documents
from mirante.llm.near_duplicates import without_near_duplicates
from mirante.llm.packing import pack_documents
from mirante.llm.queries import MIX_WEIGHTS, mix_levels
from mirante.llm.repetition import without_repetitive
from mirante.llm.secrets import without_secrets
from mirante.session import materialize, run_dir
from mirante.sources.tables import read_table

#: The mixture takes this share of the tokens that the stages before it leave, each document at most once.
MIX_SHARE = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(spark, docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked in the text; ``n_chars`` follows."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(spark, docs, mix_levels(), MIX_WEIGHTS, MIX_SHARE, max_epochs=1).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(spark, docs)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("secret scan", secret_scan),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
