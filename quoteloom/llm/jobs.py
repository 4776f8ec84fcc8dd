"""Named jobs over a folder of tables: ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import (chat_format, decontamination, licenses, line_dedup, mixing, near_duplicates, personal_data,
                           quality_classifier, quality_rules, sharding, token_pieces)
from quoteloom.sources.tables import table_path

N_SHARDS = 40


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a curriculum over all sources takes from each document, in training order."""
    plan = mixing.mix(documents(spark, base))
    first = F.get("uses.position", 0)
    return (plan.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position"))
            .repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id"))


def document_shards(spark: SparkSession, base: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, base).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(rows.checkpoint(), n_shards, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def shared_lines_removed(spark: SparkSession, base: str) -> DataFrame:
    """Digest of every document after lines that earlier documents hold are dropped."""
    kept = line_dedup.drop_repeated_lines(documents(spark, base).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts and verdict of every document; conversations serve as trusted prose."""
    trusted = spark.read.parquet(table_path(base, "conversations"))
    judged = quality_rules.judge(documents(spark, base), trusted)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.scan(documents(spark, base).select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, their digest, and all spans."""
    docs = documents(spark, base).select("doc_id", "text")
    kinds = (*personal_data.BASE_KINDS, "id")
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    span = F.struct(rank.alias("rank"), "start", "end", "kind")
    spans = personal_data.personal_data(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    rows = docs.select("doc_id").join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, personal_data.BASE_KINDS),
                       F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(documents(spark, base))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    benchmark = spark.read.parquet(table_path(base, "benchmark"))
    return decontamination.leaked_passages(documents(spark, base), benchmark)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a fourth of the ids is kept out of the labels to learn from."""
    stats = quality_classifier.statistics(documents(spark, base)).checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(table_path(base, "labels")).where(~held_out)
    scored = quality_classifier.score(stats, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Digests of formatted chats (``conv_id``, ``record``), all read back from the formatted text."""
    chats = chat_format.format_chats(records)
    turns = chat_format.read_back(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat_format.loss_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def token_digests(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = documents(spark, base).select("doc_id", token_pieces.encode("text", model_file).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(token_pieces.decode("ids", model_file), 256).alias("decoded_sha256"))
