"""Dropping lines that other documents hold too.

Texts are split at newlines. A line's key is the line without surrounding
white space, with A-Z in lower case. A key of some length that occurs in
several documents stays only in the document with the smallest id; the other
lines are joined again in order. Only hashes of keys are shuffled, and a text
moves once, to meet the list of its dropped lines.

A null or empty text is one empty line. Lines repeated within one document
only are kept. Repeated rows with one id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.expressions import ascii_lower, let

WHITE = " \t\n\x0b\x0c\r"
LEAST_CHARS = 10
LEAST_DOCUMENTS = 2


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return ascii_lower(F.trim(line, F.lit(WHITE)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", least_chars: int = LEAST_CHARS,
                   least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per document, the positions of the lines to drop (``dropped``)."""
    key = line_key(F.col("line"))
    # Two seeds make 128 bits, so that no two keys of a corpus are likely to meet.
    hashes = (docs.select(id_col, F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
              .select(id_col, "position", key.alias("key")).where(F.length("key") >= least_chars)
              .select(id_col, "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
              .checkpoint())
    per_document = hashes if least_documents == 2 else hashes.select(id_col, "h1", "h2").distinct()
    count = [F.count(F.lit(1)).alias("n")] if least_documents > 2 else []
    keys = per_document.groupBy("h1", "h2").agg(F.min(id_col).alias("first"), F.max(id_col).alias("last"), *count)
    shared = keys.where(F.col("first") < F.col("last"))
    if least_documents > 2:
        shared = shared.where(F.col("n") >= least_documents)
    # Stored apart from the rows it was counted from, so that a join partition of one very common line can be split.
    drops = hashes.join(shared.checkpoint(), ["h1", "h2"]).where(F.col(id_col) > F.col("first"))
    return drops.groupBy(id_col).agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with the remaining text, ``n_lines`` (before) and ``n_dropped``, which replace columns of these names."""
    drops = repeated_lines(docs, id_col, **options).withColumnRenamed("dropped", "_dropped")
    lines, dropped = lines_of(F.col("text")), F.col("_dropped")
    # Positions left are found with a hash set, and the array of lines is built once.
    kept = let(lines, lambda ls: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), dropped), lambda i: F.get(ls, i)), "\n"))
    return docs.join(drops, id_col, "left").withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size(dropped), F.lit(0)).cast("long"),
        "text": F.when(dropped.isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
    }).drop("_dropped")
