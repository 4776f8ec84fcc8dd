"""Near-duplicate classes: consistent weighted sampling over TF-IDF shingles, banded and verified.

A text is a weighted set of shingles of five words: occurrences times an
inverse document frequency. Equal texts are put together first. Improved
consistent weighted sampling draws one shingle per hash so that two texts draw
the same one with the probability of their weighted Jaccard similarity. Rows of
samples form bands. Texts that share a band are compared with the most central
text of that band (the one whose bands are the fullest), which in a family of
copies is the one with the fewest changes; so a family of n texts needs n
comparisons and not n squared. Where a band holds texts that are still apart, as
pages of one template are, all links among them are found by an exact join: two texts
that reach the threshold share one of their rarest shingles, and enough shingles that
are not theirs alone.
Compared pairs are verified by exact weighted Jaccard similarity; classes are
the connected components of the links.

The frequency factor runs from 1 (a shingle of every document) to 1.25 (one in
a thousand or fewer), so that members of a large family, whose shingles are
frequent for that very reason, still reach the threshold.

Null, empty and wordless texts are alike only to equal, non-empty texts. Texts
of fewer than five words are one shingle. Repeated rows of an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.components import components
from quoteloom.llm.word_hashes import mix, word_pieces

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 10, 3
# Document frequencies are counted per hashed feature: a table of fixed size for any corpus.
FEATURE_BITS = 18
MOST_FREQUENCY_WEIGHT = 1.25
# Shingles are ordered by how frequent their hashed value is; sharing a value costs time, never a link.
ORDER_BITS = 20
_U = np.uint64


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text: text number, 48-bit shingle and how often it occurs."""
    n = np.diff(bounds)
    spread = [mix(np.array([k + 1], _U))[0] | _U(1) for k in range(WORDS)]
    padded = np.r_[words, np.zeros(WORDS, _U)]
    inside = bounds[1:].repeat(n) - np.arange(len(words))  # words left in the text
    value = np.zeros(len(words), _U)
    for k in range(WORDS):
        value += np.where(inside > k, padded[k:k + len(words)], _U(0)) * spread[k]
    text = np.arange(len(n)).repeat(n)
    first = np.arange(len(words)) == bounds[:-1].repeat(n)
    keep = (inside >= WORDS) | first
    key = (text[keep].astype(_U) << _U(48)) | (mix(value[keep]) >> _U(16))
    key.sort()
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    times = np.diff(np.r_[start, len(key)])
    return (key[start] >> _U(48)).astype(np.int64), key[start] & _U((1 << 48) - 1), times


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for _, words, bounds in word_pieces(batches):
        _, shingle, _ = shingles(words, bounds)
        counts += np.bincount((shingle >> _U(48 - FEATURE_BITS)).astype(np.int64), minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"feature": pa.array(seen, pa.int32()), "n": pa.array(counts[seen])})


def frequency_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each hashed feature, from its document frequency over all of ``docs`` (id, text)."""
    counts = docs.mapInArrow(_count_features, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = np.zeros(1 << FEATURE_BITS)
    rows = counts.toArrow()  # at most one number per feature
    found[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    share = (found + 1) / (docs.count() + 1)
    rarity = np.clip(-np.log10(share) / 3, 0, 1)
    return (1 + (MOST_FREQUENCY_WEIGHT - 1) * rarity).astype(np.float32)


def weighted_sets(words, bounds, weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, shingle, times = shingles(words, bounds)
    return text, shingle, times * weights[(shingle >> _U(48 - FEATURE_BITS)).astype(np.int64)]


def _gamma_quantiles(bits: int = 14) -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, whose distribution function is 1 - (1 + x) exp(-x)."""
    p = (np.arange(1 << bits) + 0.5) / (1 << bits)
    x = np.linspace(0, 40, 1 << 20)
    return np.interp(p, 1 - (1 + x) * np.exp(-x), x)


def samples(shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One sample per hash and set; equal values mean the same shingle at the same weight step."""
    gamma = _gamma_quantiles()
    log_gamma, low = np.log(gamma), _U(len(gamma) - 1)
    log_weight = np.log(weight.astype(np.float64))
    out = np.empty((BANDS * ROWS, len(starts)))
    for k in range(len(out)):
        h = mix(shingle + _U((k + 1) << 48))
        r = gamma[(h & low).astype(np.int64)]
        beta = (h >> _U(32)).astype(np.float64) / 2**32
        step = np.floor(log_weight / r + beta)
        out[k] = np.minimum.reduceat(log_gamma[((h >> _U(14)) & low).astype(np.int64)] - r * (step - beta + 1), starts)
    return out


def _band_keys(batches: Iterable[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    for ids, words, bounds in word_pieces(batches):
        text, shingle, weight = weighted_sets(words, bounds, weights.value)
        if not len(text):
            continue
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        drawn = samples(shingle, weight, starts).view(_U).reshape(BANDS, ROWS, -1)
        keys = np.zeros((BANDS, len(starts)), _U) + np.arange(BANDS, dtype=_U)[:, None]
        for row in range(ROWS):
            keys = mix(keys * _U(31) + drawn[:, row])
        lists = pa.ListArray.from_arrays(np.arange(0, BANDS * len(starts) + 1, BANDS, dtype=np.int32),
                                         np.ascontiguousarray(keys.T).reshape(-1).view(np.int64))
        yield pa.record_batch({"node": ids.take(pa.array(text[starts])), "keys": lists})


def _packed_sets(batches: Iterable[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    for ids, words, bounds in word_pieces(batches):
        text, shingle, weight = weighted_sets(words, bounds, weights.value)
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.empty(0, np.int64)
        ends = np.r_[starts[1:], len(text)]
        small = (shingle >> _U(16)).astype(np.uint32)
        yield pa.record_batch({
            "node": ids.take(pa.array(text[starts])),
            "shingles": pa.array([small[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "weights": pa.array([weight[a:b].astype(np.float32).tobytes() for a, b in zip(starts, ends)], pa.binary())})


def weighted_jaccard(a: bytes, wa: bytes, b: bytes, wb: bytes) -> float:
    wa, wb = np.frombuffer(wa, np.float32), np.frombuffer(wb, np.float32)
    total = float(wa.sum() + wb.sum())
    if min(wa.sum(), wb.sum()) < THRESHOLD * max(wa.sum(), wb.sum()):
        return 0.0
    _, i, j = np.intersect1d(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), return_indices=True)
    shared = float(np.minimum(wa[i], wb[j]).sum())
    return shared / (total - shared)


def _verify(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("shingles", "weights", "shingles_b", "weights_b")]
        like = pa.array([weighted_jaccard(*x) >= threshold for x in zip(*columns)], pa.bool_())
        yield batch.select(["a", "b"]).filter(like)


def central_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of each node with the most central node of each of its groups (``key``, ``node``)."""
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    full = rows.join(groups, "key")
    # A node in full groups only has drawn what most of its family has drawn.
    centrality = full.groupBy("node").agg(F.sum("size").alias("centrality"))
    ranked = full.select("key", "node").join(centrality, "node")
    order = F.struct(F.col("centrality"), F.xxhash64("node"), F.col("node"))
    centre = ranked.groupBy("key").agg(F.max(order).getField("node").alias("centre"))
    pairs = ranked.join(centre, "key").where("node <> centre")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << ORDER_BITS, np.int64)
    for batch in batches:
        for packed in batch["shingles"].to_pylist():
            np.add.at(counts, np.frombuffer(packed, np.uint32) & ((1 << ORDER_BITS) - 1), 1)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"slot": pa.array(seen, pa.int32()), "n": pa.array(counts[seen])})


def _rarest(batches: Iterable[pa.RecordBatch], counts, threshold: float) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, as many as a link needs; ``few`` marks those needed for links to larger texts.

    ``left`` is the weight from a shingle on, in order of frequency.

    Similar texts x and y, x not larger, share at least t / (1 + t) * (x + y) of their weight. That is 2t / (1 + t)
    of x and t of y at least, so what is left without the rarest shingles must be less than this on both sides.
    """
    slack = 1 - 1e-4  # for rounded sums
    for batch in batches:
        found = []
        for k, (packed, weights) in enumerate(zip(batch["shingles"].to_pylist(), batch["weights"].to_pylist())):
            shingle, weight = np.frombuffer(packed, np.uint32), np.frombuffer(weights, np.float32).astype(np.float64)
            order = np.lexsort((shingle, counts.value[shingle & ((1 << ORDER_BITS) - 1)]))
            total = weight.sum()
            left = total - np.r_[0, np.cumsum(weight[order])[:-1]]  # with the shingle itself
            taken = left >= slack * threshold * total
            few = left[taken] >= slack * 2 * threshold / (1 + threshold) * total
            found.append((np.full(taken.sum(), k), shingle[order][taken].astype(np.int64), few, left[taken],
                          np.full(taken.sum(), total)))
        if found:
            text, shingle, few, left, total = map(np.concatenate, zip(*found))
            yield pa.record_batch({"node": batch["node"].take(pa.array(text)), "shingle": pa.array(shingle),
                                   "few": pa.array(few), "left": pa.array(left), "total": pa.array(total)})


def rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of every text in ``sets``: ``node``, ``shingle``, ``few``, ``left`` and the text's ``total`` weight."""
    rows = sets.mapInArrow(_count_shingles, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << ORDER_BITS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    return sets.mapInArrow(partial(_rarest, counts=shared, threshold=threshold),
                           "node long, shingle long, few boolean, left double, total double").checkpoint()


def _exploded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, (packed, weights) in enumerate(zip(batch["shingles"].to_pylist(), batch["weights"].to_pylist())):
            shingle = np.frombuffer(packed, np.uint32).astype(np.int64)
            yield pa.record_batch({"node": batch["node"].take(pa.array(np.full(len(shingle), k))), "shingle": pa.array(shingle),
                                   "weight": pa.array(np.frombuffer(weights, np.float32).astype(np.float64))})


def common_weights(sets: DataFrame) -> DataFrame:
    """What each text (``node``) weighs without the shingles that no other text in ``sets`` has (``common``).

    No two texts share more than that. Pages of one template that are too different are told apart by it.
    """
    rows = sets.mapInArrow(_exploded, "node long, shingle long, weight double")
    only = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"), F.sum("weight").alias("own"))
    own = only.where("n = 1").groupBy("node").agg(F.sum("own").alias("own"))
    totals = rows.groupBy("node").agg(F.sum("weight").alias("total"))
    return totals.join(own, "node", "left").select("node", (F.col("total") - F.coalesce("own", F.lit(0.0))).alias("common"))


def pairs_apart(rare: DataFrame, threshold: float) -> DataFrame:
    """All pairs of different components in ``rare`` (with ``component`` and ``common``) that can reach the threshold.

    In each shingle's group, the largest component is never paired with itself, so a large family costs
    no more than its size times the number of texts outside it. At the rarest shingle that two texts share,
    what is ``left`` of each is the most that they can have in common; pairs for which that is too little are left out.
    """
    sizes = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.max("few").alias("few"))
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("n", "component")).getField("component").alias("largest"), F.count(F.lit(1)).alias("components"),
        F.max("few").alias("any_few")).where("components > 1 and any_few").select("shingle", "largest")
    rare = rare.join(largest, "shingle").withColumn("outside", F.col("component") != F.col("largest")).drop(
        "largest").checkpoint()
    small, large = rare.where("few").alias("x"), rare.alias("y")
    alike = F.expr("x.shingle = y.shingle and x.component <> y.component and x.total <= y.total * 1.0001") & (
        F.col("x.total") >= threshold * 0.9999 * F.col("y.total")) & (
        F.least("x.left", "y.left", "x.common", "y.common") >= threshold / (1 + threshold) * 0.9999 * (F.col("x.total") + F.col("y.total")))
    pairs = small.where("outside").join(large, alike).select("x.node", F.col("y.node").alias("other")).unionByName(
        small.where("not outside").join(large.where("outside"), alike).select("x.node", F.col("y.node").alias("other")))
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""
    other = sets.toDF("b", "shingles_b", "weights_b")
    both = pairs.join(sets.withColumnRenamed("node", "a"), "a").join(other, "b")
    return both.mapInArrow(partial(_verify, threshold=threshold), "a long, b long")


def grown(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node``, ``component``) after further ``links``: only those between classes are looked at."""
    named = [classes.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab"]
    between = links.join(named[0], "a").join(named[1], "b").where("of_a <> of_b").select(
        F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()
    merged = components(between).select(F.col("node").alias("component"), F.col("component").alias("least"))
    return classes.join(merged, "component", "left").select(
        "node", F.coalesce("least", "component").alias("component")).checkpoint()


def still_apart(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all texts in bands (``key``, ``node``) whose texts are not yet all linked."""
    named = shared.join(classes, "node")
    apart = named.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least < most")
    return named.join(apart, "key", "left_semi").select("node", "component").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``id_col`` and ``class_id``, the smallest id of its class."""
    rows = docs.select(F.col(id_col).cast("long").alias("node"), "text")
    weights = docs.sparkSession.sparkContext.broadcast(frequency_weights(rows))
    empty = F.coalesce(F.col("text"), F.lit("")) == ""
    digest = F.when(empty, F.concat(F.lit("empty "), "node")).otherwise(F.md5("text"))
    hashed = rows.select("node", digest.alias("digest")).checkpoint()
    # Stored apart from the rows it was counted from, so that a join partition of one very common text can be split.
    copied = (hashed.groupBy("digest").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n").checkpoint())
    copies = hashed.join(copied, "digest", "left").select(
        "node", F.coalesce("first", "node").alias("first")).checkpoint()
    distinct = copies.where("node = first").select("node").distinct()
    bands = (rows.mapInArrow(partial(_band_keys, weights=weights), "node long, keys array<long>")
             .join(distinct, "node", "left_semi").dropDuplicates(["node"]).checkpoint())

    banded = bands.select("node", F.explode("keys").alias("key"))
    shared = banded.join(banded.groupBy("key").count().where("count > 1"), "key", "left_semi").checkpoint()
    members = shared.select("node").distinct()
    sets = (rows.join(members, "node", "left_semi")
            .mapInArrow(partial(_packed_sets, weights=weights), "node long, shingles binary, weights binary")
            .dropDuplicates(["node"]).checkpoint())
    pairs = central_pairs(shared).checkpoint()
    linked = components(verified(pairs, sets, threshold).checkpoint())
    classes = members.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component")).checkpoint()

    left = still_apart(shared, classes).checkpoint()
    sets_left = sets.join(left, "node", "left_semi").checkpoint()
    rare = rare_shingles(sets_left, threshold).join(common_weights(sets_left), "node").checkpoint()
    # One text of each component for each shingle links most large families, which then need no comparison of all.
    # It is the one with the least of its own: what is close to any text of a family is mostly closer to that one.
    share = (F.col("common") / F.col("total")).alias("share")
    one = F.max(F.struct("few", share, "node", "left", "total", "common")).alias("one")
    some = rare.join(left, "node").groupBy("shingle", "component").agg(one).select(
        "shingle", "component", "one.few", "one.node", "one.left", "one.total", "one.common").checkpoint()
    classes = grown(classes, verified(pairs_apart(some, threshold), sets_left, threshold).checkpoint())
    rest = pairs_apart(rare.join(classes, "node").checkpoint(), threshold)
    classes = grown(classes, verified(rest.join(pairs, ["a", "b"], "left_anti"), sets_left, threshold).checkpoint())

    return copies.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("node").alias(id_col), F.coalesce("component", "first").alias("class_id"))


def one_per_class(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each class, once."""
    kept = classes.where(F.col(id_col) == F.col("class_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
