"""Finding benchmark passages in documents, also when some words were changed.

An embedding by random walk reads a word sequence and, after every step,
moves on or stays, as a random bit of the current word says. Two sequences a
few edits apart fall into step again soon, so their walks read the same word
at most steps: edit distance has become Hamming distance. Keys sample some
steps of the walk. Each repetition has a walk and steps of its own.

Items are searched by segments of ``SEGMENT`` words: if a passage of any length has
few edits, one of its segments has hardly any. A window of a document, as long as a
segment, that shares a key with one in any repetition points to a place where the
whole item may stand; there it is compared by exact edit distance.

A window is walked only if few enough of its words are foreign to the
benchmark. Both lookups behind this (known words, known keys) are bit tables of
fixed size, so they can be sent to every task; what they let through is joined
with the segments exactly.

Words are compared without case and ASCII punctuation. Null and empty texts
hold no passage. Items of fewer than ``SEGMENT`` words are too short for a
walk; they are found word for word, by one hash of all their words. Repeated
rows give one result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.word_hashes import mix, word_pieces

SEGMENT = 8
# Segments begin so many words apart.
STRIDE = 4
MOST_EDITS = 0.2
# Edits that a segment may have; an item within MOST_EDITS has a segment within these.
SEGMENT_EDITS = 2
SAMPLES = 4
# Enough to find nine in ten passages with MOST_EDITS words changed, at any length (see the tests).
REPETITIONS = 6
TABLE_BITS = 24
_U = np.uint64


def walk_keys(words: np.ndarray, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each repetition, the key of the walk that begins at each start.

    The walk moves on at every other step on average, so that it stays within
    about ``length`` words. ``words`` must be padded by two lengths. Short windows have one key, of all their words.
    """
    if length < SEGMENT:
        key = np.full(len(starts), length * REPETITIONS, _U)
        for k in range(length):
            key = mix(key * _U(31) + words[starts + k])
        yield key
        return
    steps = int(1.6 * length)
    for repetition in range(REPETITIONS):
        # Random bits of every word; a walk takes them in turn, one per step.
        bits = mix(words + _U(repetition + 1))
        chosen = set(np.random.default_rng([length, repetition]).choice(steps, SAMPLES, replace=False).tolist())
        at, key = starts.copy(), np.full(len(starts), length * REPETITIONS + repetition, _U)
        for step in range(max(chosen) + 1):
            if step in chosen:
                key = mix(key * _U(31) + words[at])
            at += ((bits[at] >> _U(step)) & _U(1)).astype(np.int64)
        yield key


def _padded(words: np.ndarray) -> np.ndarray:
    return np.r_[words, np.zeros(2 * SEGMENT + 1, _U)]


def _signed(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64)


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each item: where they begin, their words and their keys."""
    for ids, words, bounds in word_pieces(batches):
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a == b:
                continue
            length = min(b - a, SEGMENT)
            offsets = np.unique(np.r_[np.arange(0, b - a - length, STRIDE), b - a - length])
            keys = np.array(list(walk_keys(_padded(words[a:b]), offsets, length)))
            yield pa.record_batch({
                "item": ids.take(pa.array(np.full(len(offsets), k))), "size": pa.array(np.full(len(offsets), b - a), pa.int32()),
                "offset": pa.array(offsets, pa.int64()),
                "segment": pa.array([_signed(words[a + o:a + o + length]) for o in offsets], pa.list_(pa.int64())),
                "keys": pa.array(list(_signed(np.ascontiguousarray(keys.T))), pa.list_(pa.int64()))})


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words, bounds in word_pieces(batches):
        yield pa.record_batch({"item": ids, "item_words": pa.array(
            [_signed(words[a:b]) for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64()))})


def bit_table(values: DataFrame) -> np.ndarray | None:
    """A table of fixed size with a bit set for every hash in ``values``; none if it would be too full to help."""
    slots = values.select(F.pmod("value", F.lit(1 << TABLE_BITS)).cast("int").alias("slot")).distinct()
    most = 1 << (TABLE_BITS - 4)
    found = slots.limit(most + 1).toArrow()["slot"].to_numpy()
    if len(found) > most:
        return None
    table = np.zeros(1 << TABLE_BITS, bool)
    table[found] = True
    return np.packbits(table, bitorder="little")


def _in_table(table: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    if table is None:
        return np.ones(len(values), bool)
    slot = (values & _U((1 << TABLE_BITS) - 1)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _windows(batches: Iterable[pa.RecordBatch], lengths: list[int], tables) -> Iterator[pa.RecordBatch]:
    """Windows with a known key: where they start, and the words that a segment can match there."""
    known_words, known_keys = tables.value
    for ids, words, bounds in word_pieces(batches):
        known = np.r_[0, np.cumsum(_in_table(known_words, words))]
        end = bounds[1:].repeat(np.diff(bounds))
        text = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        start = np.arange(len(words))
        padded = _padded(words)
        for length in lengths:
            foreign = SEGMENT_EDITS if length == SEGMENT else 0
            # A window cut by the end of its text lacks words, which are edits as well.
            stop = np.minimum(start + length, end)
            open_ = np.flatnonzero(known[stop] - known[:-1] >= length - foreign)
            for key in walk_keys(padded, open_, length):
                hits = np.flatnonzero(_in_table(known_keys, key))
                if not len(hits):
                    continue
                at = open_[hits]
                last = np.minimum(at + length + foreign, end[at])
                yield pa.record_batch({
                    "doc": ids.take(pa.array(text[at])), "key": pa.array(_signed(key[hits])),
                    "start": pa.array(at - bounds[text[at]]),
                    "words": pa.array([_signed(words[a:b]) for a, b in zip(at, last)], pa.list_(pa.int64()))})


def _places(batches: Iterable[pa.RecordBatch], most_edits: float) -> Iterator[pa.RecordBatch]:
    """The words of each document around the places where an item may stand."""
    for found, words, bounds in word_pieces(batches):
        doc = found.field("doc")
        for k, places in enumerate(found.field("places").to_pylist()):
            for place in places:
                slack = int(most_edits * place["size"])
                first = max(place["start"] - slack, 0) + bounds[k]
                last = min(place["start"] + place["size"] + 2 * slack + bounds[k], bounds[k + 1])
                yield pa.record_batch({
                    "doc": doc[k:k + 1], "item": pa.array([place["item"]], pa.int64()),
                    "first_word": pa.array([first - bounds[k]], pa.int64()),
                    "words": pa.array([_signed(words[first:last])], pa.list_(pa.int64()))})


def edits_inside(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some stretch of ``text``, and where that stretch ends.

    Each column of the distance table is kept as two bit sets of its steps up and down.
    """
    where: dict[int, int] = {}
    for i, w in enumerate(pattern):
        where[w] = where.get(w, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for j, w in enumerate(text):
        same = where.get(w, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        across_up, across_down = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(across_up & last) - bool(across_down & last)
        across_up, across_down = across_up << 1 & full, across_down << 1 & full
        up, down = across_down | (full & ~(diagonal | across_up)), across_up & diagonal
        best = min(best, (distance, j + 1))
    return best


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [edits_inside(p, t) for p, t in zip(batch["item_words"].to_pylist(), batch["words"].to_pylist())]
        yield pa.record_batch({
            "doc": batch["doc"], "item": batch["item"],
            "edits": pa.array([d for d, _ in found], pa.int32()),
            "end_word": pa.array([f + e for f, (_, e) in zip(batch["first_word"].to_pylist(), found)], pa.int64()),
            "item_size": pa.array([len(p) for p in batch["item_words"].to_pylist()], pa.int32())})


def leaked_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                    most_edits: float = MOST_EDITS) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``id_col``, ``item_col``, ``edits`` (words changed), ``item_words`` and
    ``end_word`` (where the passage ends, in words).
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col(item_col).cast("long"), "text")
    segments = texts.mapInArrow(
        _segments, "item long, size int, offset long, segment array<long>, keys array<long>").checkpoint()
    lengths = sorted(r[0] for r in segments.select(F.size("segment")).distinct().collect())  # at most SEGMENT
    keyed = segments.select("item", "size", "offset", "segment", F.explode("keys").alias("key"))
    tables = spark.sparkContext.broadcast((bit_table(segments.select(F.explode("segment").alias("value"))),
                                           bit_table(keyed.select(F.col("key").alias("value")))))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), "text")
    windows = rows.mapInArrow(partial(_windows, lengths=lengths, tables=tables),
                              "doc long, key long, start long, words array<long>")
    # Every distinct word of the segment that the window lacks is an edit at least.
    near = F.size(F.array_except("segment", "words")) <= F.when(F.size("segment") < SEGMENT, 0).otherwise(SEGMENT_EDITS)
    place = F.struct("item", "size", (F.col("start") - F.col("offset")).alias("start"))
    places = windows.join(keyed, "key").where(near).groupBy("doc").agg(F.collect_set(place).alias("places")).checkpoint()
    # Only documents with such places are read again.
    around = rows.join(places, "doc").select(F.struct("doc", "places"), "text").mapInArrow(
        partial(_places, most_edits=most_edits), "doc long, item long, first_word long, words array<long>")
    items = texts.mapInArrow(_item_words, "item long, item_words array<long>")
    compared = around.join(items, "item").select("doc", "item", "first_word", "words", "item_words").mapInArrow(
        _compare, "doc long, item long, edits int, end_word long, item_size int")
    best = F.min(F.struct("edits", "end_word", "item_size"))
    return (compared.where(F.col("edits") <= F.floor(F.lit(most_edits) * F.col("item_size")))
            .groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.edits",
                    F.col("best.item_size").alias("item_words"), "best.end_word"))


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")
