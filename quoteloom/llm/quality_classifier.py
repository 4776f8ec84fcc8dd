"""A quality score from a sparse set of readable rules.

Trees are grown over statistics of the texts, with labelled documents. Every
path from a root to a node is a rule: all its comparisons hold. A logistic
model with an absolute (lasso) penalty gives most rules no weight; the rest are
compiled into one column expression, so scoring is a plain projection.

Null and empty texts have statistics of 0 and are scored like any other.
Without labels of both kinds the score is the share of good labels, or 0.5.
Repeated labels of a document each count.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.expressions import count_matches, repeated_lines, repeated_window_words, whole_text, words_of

TREES, DEPTH = 20, 3
PENALTY = 0.002
STEPS = 40
SEED = 7

# One comparison of a rule: statistic, whether it must be above, threshold.
Comparison = tuple[str, bool, float]


def statistics(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and the statistics of each text, all doubles."""
    text = whole_text()
    counted = docs.select(id_col, text.alias("text")).withColumn("words", words_of(F.col("text"))).select(
        id_col, F.size("words").alias("n"), F.length("text").alias("chars"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size(F.array_distinct("words")).alias("distinct"),
        repeated_window_words(F.col("words")).alias("repeated"),
        repeated_lines(F.col("text")).alias("same_lines"),
        count_matches(F.col("text"), "\n").alias("breaks"),
        count_matches(F.col("text"), r"\p{Lu}").alias("capitals"),
        count_matches(F.col("text"), r"[0-9]").alias("digits"),
        count_matches(F.col("text"), r"[^\p{L}\p{M}\p{N}\s.,]").alias("signs"))

    def share(a, b):
        return (F.col(a) / F.greatest(F.col(b), F.lit(1))).cast("double")

    return counted.select(
        id_col, F.log1p("n").alias("log_words"), share("word_chars", "n").alias("word_length"),
        share("distinct", "n").alias("distinct_share"), share("repeated", "n").alias("repeated_share"),
        share("same_lines", "breaks").alias("same_line_share"), share("capitals", "chars").alias("capital_share"),
        share("digits", "chars").alias("digit_share"), share("signs", "chars").alias("sign_share"))


def tree_rules(debug: str, names: list[str]) -> set[tuple[Comparison, ...]]:
    """The rules of all paths in the printed form of a tree ensemble."""
    rules, path = set(), []
    for line in debug.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3] == ">", float(m[4])))]
            rules.add(tuple(sorted(c for _, c in path)))
    return rules


def holds(rule: tuple[Comparison, ...]) -> Column:
    out = F.lit(True)
    for name, above, threshold in rule:
        out = out & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is a column over the statistics."""

    intercept: float
    rules: tuple[tuple[tuple[Comparison, ...], float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(examples: DataFrame, label: str = "label") -> RuleModel:
    """Fit rules to rows of statistics with a 0/1 label."""
    counts = {r[label]: r["count"] for r in examples.groupBy(label).count().collect()}
    bad, good = counts.get(0.0, 0), counts.get(1.0, 0)
    if not bad or not good:
        return RuleModel(math.inf if good else -math.inf if bad else 0.0, ())
    names = [n for n in examples.columns if n != label]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, labelCol=label, seed=SEED).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return RuleModel(math.log(good / bad), ())
    matrix = examples.select(label, array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    # Stored first: each of the many small passes then reads numbers and not the rules.
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=PENALTY, maxIter=STEPS).fit(
        matrix.checkpoint())
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def score(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` of all documents; ``labels`` has ``id_col`` and ``quality`` to learn from."""
    examples = stats.join(labels.where(F.col("quality").isNotNull()).select(
        id_col, F.col("quality").cast("double").alias("label")), id_col).drop(id_col)
    return stats.select(id_col, fit(examples.checkpoint()).score().alias("score"))
