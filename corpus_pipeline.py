"""From raw documents to shuffled training shards, in five stages.

Each stage is a function ``(spark, docs, base) -> DataFrame`` over the documents
that the stage before kept; ``base`` is the folder of further tables. Results
are written and read again between stages, so a lost executor costs no more
than a part of one stage. Documents without an id are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from quoteloom.llm.expressions import document_key
from quoteloom.session import run_dir
from quoteloom.sources.tables import table_path

N_SHARDS = 40
KEY = "_document_key"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, document_key())


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules; conversations serve as trusted prose."""
    trusted = spark.read.parquet(table_path(base, "conversations"))
    rows = keyed(docs)
    return quality_rules.kept_documents(rows, quality_rules.judge(rows, trusted, KEY), KEY).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate class."""
    rows = keyed(docs)
    return near_duplicates.one_per_class(rows, near_duplicates.near_duplicates(rows, KEY), KEY).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages."""
    rows = keyed(docs)
    leaks = decontamination.leaked_passages(rows, spark.read.parquet(table_path(base, "benchmark")), KEY)
    return decontamination.without_leaks(rows, leaks, KEY).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    rows = keyed(docs)
    return mixing.training_order(rows, mixing.mix(rows, KEY), KEY).select(*docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with shard and slot, laid out by both."""
    order = ["doc_id", "n_chars", "source"]
    return sharding.lay_out(sharding.assign_shards(docs, N_SHARDS, order))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table of ``base``."""
    docs = spark.read.parquet(table_path(base, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
