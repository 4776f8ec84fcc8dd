"""Hard negatives: rows of other labels that score almost as high for an anchor as its own kind.

Scores are inner products of vectors whose components are cut to whole steps, so they
are exact. Finding an anchor's positives, and then the negatives below each of them,
is the same task: the best few rows whose score lies in a window. Each round asks for
scores above a threshold only; windows that do not fill get a lower one, down to
their lower end.

A round compares blocks of rows with blocks of anchors. In a block, an index by dimension
leaves out each row's last dimensions, as long as their norms show that they alone
cannot reach the threshold. Partial scores are added up over the indexed dimensions,
pairs are dropped by the norms that remain, and only the rest is scored in full.

Rows with a null label, a null vector or a component that is null or not finite take no
part. Of rows with one id, the first by label and vector does. Shorter vectors count
as if filled up with zeros. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS, ANCHORS = 4096, 1024
# Anchors are sent to all tasks in portions of at most so many components (8 bytes each).
BROADCAST_COMPONENTS = 8_000_000
# Dimensions that are added up at a time.
STRIDE = 8
# How far down its window each round looks.
DEPTHS = (1 / 4, 3 / 8, 1)
PAIR = "anchor_id long, key long, other_id long, score long"


def _block(column: pa.ListArray, i: int) -> np.ndarray:
    return column[i].values.to_numpy(zero_copy_only=False)


def _matrix(column: pa.ListArray, i: int) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    vectors = column[i].values
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of every pair that scores at least the anchor's ``least``."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
    if width * float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) < 2**53:
        anchors, rows = anchors.astype(float), rows.astype(float)  # exact here, and much faster
    heavy = np.argsort(-np.square(rows.astype(float)).sum(0), kind="stable")
    anchors, rows = anchors[:, heavy], rows[:, heavy]

    def norms_behind(m):
        """Norm of what each vector holds from every stride on."""
        strides = np.add.reduceat(np.square(m.astype(float)), np.arange(0, width, STRIDE), axis=1)
        return np.sqrt(np.c_[np.cumsum(strides[:, ::-1], 1)[:, ::-1], np.zeros(len(m))])

    of_anchors, of_rows = norms_behind(anchors), norms_behind(rows)
    # Strides each row is indexed by; the rest alone stays below every threshold.
    indexed = (of_rows * of_anchors.max(0) >= max(least.min(), 0)).argmin(1) if least.min() > 0 else np.full(
        len(rows), of_rows.shape[1] - 1)
    order = np.argsort(-indexed, kind="stable")
    rows, of_rows, indexed = rows[order], of_rows[order], indexed[order]
    scores = np.zeros((len(anchors), len(rows)), anchors.dtype)
    for stride in range(indexed.max(initial=0)):
        n, dims = np.searchsorted(-indexed, -stride, "left"), slice(stride * STRIDE, (stride + 1) * STRIDE)
        scores[:, :n] += anchors[:, dims] @ rows[:n, dims].T
    remaining = of_anchors[:, indexed] * of_rows[np.arange(len(rows)), indexed]
    a, r = np.nonzero(scores + remaining * (1 + 1e-9) + 0.5 >= least[:, None])
    score = scores[a, r]
    for stride in range(of_rows.shape[1] - 1):
        open_pairs, dims = np.flatnonzero(indexed[r] <= stride), slice(stride * STRIDE, (stride + 1) * STRIDE)
        score[open_pairs] += np.einsum("ij,ij->i", anchors[a[open_pairs], dims], rows[r[open_pairs], dims])
    enough = score >= least[a]
    return a[enough], order[r[enough]], score[enough].astype(np.int64)


def _best_in_windows(same_label: bool, k: int):
    """The best ``k`` rows of a block for every window of a block of anchors."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                ids, first = np.unique(_block(column["ids"], i), return_index=True)
                labels, rows = _block(column["labels"], i)[first], _matrix(column["vectors"], i)[first]
                windows = column["windows"][i].values
                n_windows = windows.value_lengths().to_numpy()
                key, least, high = (x.to_numpy(zero_copy_only=False) for x in windows.flatten().flatten())
                start = np.cumsum(n_windows) - n_windows
                a, r, score = _above(_matrix(column["anchor_vectors"], i), rows, np.minimum.reduceat(least, start))
                anchor_ids = _block(column["anchor_ids"], i)
                fits = (labels[r] == _block(column["anchor_labels"], i)[a]) == same_label
                fits &= ids[r] != anchor_ids[a]
                a, r, score = a[fits], r[fits], score[fits]
                # Every pair once for each window of its anchor.
                copies = n_windows[a]
                window = np.repeat(start[a], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                a, r, score = (np.repeat(x, copies) for x in (a, r, score))
                inside = (least[window] <= score) & (score <= high[window])
                window, a, r, score = (x[inside] for x in (window, a, r, score))
                order = np.lexsort((r, -score, window))  # rows of a block are in the order of their ids
                window = window[order]
                place = np.arange(len(window)) - np.searchsorted(window, window)
                top = order[place < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (anchor_ids[a[top]], key[window[place < k]], ids[r[top]], score[top])],
                    ["anchor_id", "key", "other_id", "score"])
    return best


def _first(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each window, with ``n``, their number, and ``rank`` from 1."""
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("other_id").alias("id")))), 1, k)
    tops = pairs.groupBy("anchor_id", "key").agg(best.alias("top"))
    return tops.select("anchor_id", "key", F.size("top").alias("n"), F.posexplode("top").alias("rank", "t")).select(
        "anchor_id", "key", "n", (F.col("rank") + 1).alias("rank"), F.col("t.id").alias("other_id"),
        (-F.col("t.s")).alias("score"))


def best_in_windows(blocks: DataFrame, anchors: DataFrame, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of the same label, or of others, whose score lies in each window.

    ``windows`` has ``anchor_id``, ``key``, ``low`` and ``high``, both ends included.
    """
    n_anchors, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = -(-n_anchors // ANCHORS)
    portion = max(1, BROADCAST_COMPONENTS // (ANCHORS * (width or 1)))
    found = []
    for depth in DEPTHS:
        least = F.greatest("low", F.ceil(F.col("high") - (F.col("high") - F.col("low")) * depth))
        asked = windows.groupBy("anchor_id").agg(F.collect_list(F.struct("key", least.alias("least"), "high")).alias("windows"))
        packed = (anchors.join(asked, "anchor_id")
                  .groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(max(n_blocks, 1))).alias("part"))
                  .agg(F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("a"))
                  .select("part", F.col("a.anchor_id").alias("anchor_ids"), F.col("a.label").alias("anchor_labels"),
                          F.col("a.vector").alias("anchor_vectors"), F.col("a.windows").alias("windows"))).checkpoint()
        parts = []
        for start in range(0, n_blocks, portion):
            end = min(start + portion, n_blocks) - 1
            met = blocks.withColumn("part", F.explode(F.sequence(F.lit(start), F.lit(end)))).join(
                F.broadcast(packed.where(F.col("part").between(start, end))), "part").drop("part")
            parts.append(met.mapInArrow(_best_in_windows(same_label, k), PAIR))
        if not parts:
            break
        best = _first(reduce(DataFrame.unionByName, parts), k).checkpoint()
        full = best.where(F.col("n") == k)
        found.append(full if depth < 1 else best)
        windows = windows.join(full.select("anchor_id", "key").distinct(), ["anchor_id", "key"], "left_anti").checkpoint()
        if windows.isEmpty():
            break
    if not found:
        return blocks.sparkSession.createDataFrame([], f"{PAIR}, rank int")
    return reduce(DataFrame.unionByName, found).drop("n")


def hard_negatives(rows: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
                   steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The negatives of every anchor and positive, best first, with ``rank`` from 1.

    Anchors are the rows for which ``anchor`` holds. An anchor's positives are its best rows
    of the same label. A negative scores at most what the positive does, and at least
    ``least_percent`` of it. A component x counts as ``floor(steps * x)``.
    """
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps)).alias("vector"), anchor.alias("anchor"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    blocks = (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(-(-n // ROWS) or 1)).alias("block"))
              .agg(F.sort_array(F.collect_set(F.struct("id", "label", "vector"))).alias("r"))
              .select(F.col("r.id").alias("ids"), F.col("r.label").alias("labels"), F.col("r.vector").alias("vectors"))
              .checkpoint())
    anchors = (vectors.where("anchor").groupBy(F.col("id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "vector")).alias("r")).select("anchor_id", "r.label", "r.vector").checkpoint())
    reach = F.ceil(norm * (longest or 0.0)) + 1  # no score is further from 0
    everything = anchors.select("anchor_id", F.lit(0).cast("long").alias("key"), (-reach).alias("low"), reach.alias("high"))
    positives = best_in_windows(blocks, anchors, everything, True, n_positives).select(
        "anchor_id", F.col("other_id").alias("key"), F.col("score").alias("high"),
        F.ceil(F.col("score") * least_percent / 100).alias("low"))
    negatives = best_in_windows(blocks, anchors, positives.where("low <= high"), False, n_negatives)
    return negatives.join(positives.select("anchor_id", "key", F.col("high").alias("positive_score")), ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
