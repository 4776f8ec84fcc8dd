"""Quality rules: hard limits on length and repetition, and a likelihood ratio against trusted text.

Texts are lower-cased and split into words and runs of punctuation. Single
tokens and pairs of neighbours are hashed into buckets, whose number grows with
the corpus. Two multinomials over the buckets are counted, one over a trusted
text table and one over the corpus itself. A document's score is the mean, over
its n-grams, of the log ratio of the two; one fixed threshold decides for every
document.

Null and empty texts have no words and fail the length rule. Without trusted
text (or any corpus n-gram) the ratio is 0 everywhere, and only the hard
limits decide. Repeated trusted texts count once. Repeated rows of an id share
their ratio.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.expressions import count_matches, let, repeated_lines, repeated_window_words, whole_text, words_of
from quoteloom.operators.lookup import small_side

TOKEN = r"\w+|[^\w\s]+"
# With letters of all scripts; slower, so only for texts that have any.
UNICODE_TOKEN = rf"(?U){TOKEN}"
LEAST_BUCKETS = 10_000
BYTES_A_BUCKET = 65_536
SMOOTHING = 1.0
LEAST_MEAN_RATIO = -0.65
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def bucket_number(texts: DataFrame) -> int:
    """How many buckets the n-grams of ``texts`` are hashed into."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BUCKETS, size // BYTES_A_BUCKET)


def ngram_buckets(texts: DataFrame, buckets: int, *keep: str) -> DataFrame:
    """One row per single token and per pair of neighbouring tokens, with its bucket."""
    text = F.lower(whole_text())
    plain = F.octet_length(text) == F.length(text)
    tokens = F.when(plain, F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(UNICODE_TOKEN), F.lit(0)))
    hashes = let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.concat(
        h, F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))), F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b))))
    return texts.select(*keep, F.explode(hashes).alias("hash")).select(
        *keep, F.pmod("hash", F.lit(buckets).cast("long")).alias("bucket"))


def log_ratios(trusted: DataFrame, corpus: DataFrame, buckets: int) -> DataFrame:
    """Log of the trusted over the corpus share (``ratio``) of every bucket of the corpus, smoothed."""
    def counts(texts, name):
        return ngram_buckets(texts, buckets).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))

    table = counts(corpus, "c").join(counts(trusted, "t"), "bucket", "full").na.fill(0).checkpoint()
    total_t, total_c = table.agg(F.sum("t"), F.sum("c")).first()
    if not total_t or not total_c:
        return table.select("bucket", F.lit(0.0).alias("ratio"))
    shift = math.log(total_c + SMOOTHING * buckets) - math.log(total_t + SMOOTHING * buckets)
    return table.select("bucket", (F.log(F.col("t") + SMOOTHING) - F.log(F.col("c") + SMOOTHING) + shift).alias("ratio"))


def mean_ratios(docs: DataFrame, ratios: DataFrame, buckets: int, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and the mean log ratio (``ratio``) over the n-grams of each document that has any."""
    return (ngram_buckets(docs, buckets, id_col).join(small_side(ratios), "bucket")
            .groupBy(id_col).agg(F.avg("ratio").alias("ratio")))


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
          least_ratio: float = LEAST_MEAN_RATIO) -> DataFrame:
    """``id_col`` with rule counts, ``base_failed``, ``ratio`` and ``kept`` for every document.

    ``trusted`` is a table with a ``text`` column of known good prose.
    """
    buckets = bucket_number(docs)
    ratios = log_ratios(trusted.select("text").distinct(), docs.select("text"), buckets)
    text = whole_text()
    counted = docs.select(id_col, text.alias("text")).withColumn("words", words_of(F.col("text"))).select(
        id_col, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_matches(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (counted.join(mean_ratios(docs, ratios, buckets, id_col), id_col, "left")
            .withColumns({"ratio": F.coalesce("ratio", F.lit(0.0)), "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)))


def kept_documents(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    return docs.join(verdicts.where("kept").select(id_col).distinct(), id_col, "left_semi")
