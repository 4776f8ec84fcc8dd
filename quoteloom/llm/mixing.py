"""Mixing sources to target weights along a curriculum.

Each source has a weight schedule over training time (0 to 1), linear between
equally spaced knots. Its mean weight sets how many words the mix takes from
it; the integral of the schedule says how many of them are taken by any time.
Inverting that integral gives every document its training position, and
documents are range-sorted by position. A source whose target exceeds its
size is passed over again; the document at which its demand ends gives only
its leading words, so the words taken meet the target to the word.

Null sources form one source, after all others. Null and empty texts have
size 0 and are never taken. Repeated rows each count. An empty table gives an
empty plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm import ordering
from quoteloom.llm.expressions import WORD, count_matches, let, whole_text

WEIGHTS = (5.0, 2.0, 1.0)
# Relative weight at equally spaced knots of training time: early, steady and late sources.
SHAPES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
SHARE = 1.5
MOST_PASSES = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, shapes: Sequence[Sequence[float]] = SHAPES,
                   share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source_key``, ``source_size``), by weight up to a number of passes.

    ``weights`` and ``shapes`` repeat over the sources in key order. A source stops at
    ``most_passes`` times its size and the excess goes to the others by weight: all
    targets are ``min(cap, level * weight)``. With sources ordered by the level at
    which they reach their cap, the level is the greatest one that any tail of the
    order would share among itself.
    """
    nth = F.row_number().over(Window.orderBy("source_key")) - 1
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)

    def repeat(values):
        return F.get(F.array(*values), F.pmod("nth", F.lit(len(values))).cast("int"))

    s = sizes.withColumn("nth", nth).withColumns({
        "weight": repeat([F.lit(float(x)) for x in weights]),
        "shape": repeat([F.array(*(F.lit(float(y)) for y in x)) for x in shapes]),
        "cap": F.col("source_size") * F.lit(float(most_passes)),
    }).withColumn("full_at", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("tail_level", left / weight_left)
    level = F.max("tail_level").over(everything)
    return s.select("source_key", "source_size", "shape",
                    F.least("cap", F.greatest(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def time_of_share(shape: Column, share: Column) -> Column:
    """The training time by which a schedule ``shape`` has taken ``share`` (0 to 1) of its integral."""
    def solve(weights):
        last = F.size(weights) - 1
        areas = F.transform(F.slice(weights, 1, last), lambda w, i: (w + F.get(weights, i + 1)) / 2)
        total = F.aggregate(areas, F.lit(0.0), lambda a, x: a + x)
        start = F.struct(F.lit(0.0).alias("t"), (share * total).alias("left"))

        def step(state, segment):
            a, b, area, left = segment["a"], segment["b"], segment["area"], state["left"]
            # a*x + (b-a)/2*x^2 = left inside the segment, in the form that also holds for a = b.
            root = 2 * left / (a + F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0))))
            x = F.when(left >= area, 1.0).when(left <= 0, 0.0).otherwise(root)
            return F.struct((state["t"] + x).alias("t"), (left - F.least(left, area)).alias("left"))

        segments = F.transform(areas, lambda area, i: F.struct(
            F.get(weights, i).alias("a"), F.get(weights, i + 1).alias("b"), area.alias("area")))
        return F.aggregate(segments, start, step, lambda s: s["t"] / last)

    return let(shape, solve)


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document with its source's target, the words taken and its training positions.

    Columns: ``id_col``, ``size`` and ``source_size`` (words), ``target``, ``taken``, and
    ``uses``: for each time that the mix takes the document, its position and words.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))  # null sorts last
    sized = docs.select(F.col(id_col), key.alias("source_key"), count_matches(whole_text(), WORD).alias("size"))
    sized = ordering.hashed_order(sized.checkpoint(), id_col)
    group = ["source_key"]
    targets = source_targets(sized.groupBy(*group).agg(F.sum("size").alias("source_size")), **options)
    offsets = ordering.bucket_offsets(sized, F.col("size"), group).join(targets, group)
    placed = ordering.running_total(sized, F.col("size"), offsets, group, [id_col, "size"], "start")
    demand = F.round("target").cast("long")
    n_passes = F.when(F.col("source_size") > 0, F.ceil(demand / F.col("source_size"))).otherwise(0).cast("int")

    def use(n):
        start = n * F.col("source_size") + F.col("start")
        words = F.least("size", F.greatest(demand - start, F.lit(0)))
        position = F.when(words > 0, time_of_share(F.col("shape"), start / demand))
        return F.struct(position.alias("position"), words.alias("words"))

    passes = F.when(n_passes > 0, F.sequence(F.lit(0), n_passes - 1)).otherwise(F.array().cast("array<int>"))
    uses = F.filter(F.transform(passes, use), lambda u: u["words"] > 0)
    return placed.withColumn("uses", uses).select(
        id_col, "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["words"]).alias("taken"), "uses")


def training_order(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as the mix uses them, range-sorted by training position.

    A document that is taken twice comes twice, whole; one that is not taken is left out.
    Repeated rows of an id each have uses of their own in the plan, so their text is joined once.
    """
    uses = plan.select(id_col, F.explode("uses.position").alias("_position"))
    return (docs.dropDuplicates([id_col]).join(uses, id_col).repartitionByRange("_position", id_col)
            .sortWithinPartitions("_position", id_col).select(*docs.columns))
