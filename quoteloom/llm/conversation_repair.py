"""Finding and mending broken chats.

A sound chat is a user turn and an assistant turn, as often as needed, after at
most one system turn. A turn at fault is blank (nothing but white space), else a
duplicate (same role and text as an earlier turn), else truncated (its last
character ends no sentence). Chats are mended by the cheapest edits:

=========  ====  ===================================================
edit       cost
=========  ====  ===================================================
D delete   3     blank turns and duplicates must go
I insert   2     an empty user or assistant turn
K keep     0
R rerole   2     to user or assistant
=========  ====  ===================================================

A truncated turn that stays costs 1. Of equally cheap edits, those whose letters
come first in ASCII order are taken. The search is iterative-deepening A*.

Turns are read in the order of ``turn``, nulls first; those of one number follow
by role and text (told apart by its first characters and a hash). Null roles and
texts count as one space. A chat may have any number of turns and its texts any
length: only their first characters are gathered. Columns other than the four named
are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
INK = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"

# What a chat may go on with: its state after each role that fits. A chat may end
# at its start and after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FITS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
WANTED = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
# Cost of the turns that must still be inserted when nothing is left.
ENDING = {START: 0, AFTER_SYSTEM: 4, AFTER_USER: 2, AFTER_ASSISTANT: 0}
# Turns that one search looks at. Longer chats are searched part by part, from the last.
PART = 200


def _next(state: int) -> int:
    return FITS[state, WANTED[state][0]]


def _least_costs(initials: str, stays: list[bool], certain: list[int]) -> list[int]:
    """What the turns from each one on cost at least.

    Besides their ``certain`` costs, every turn of a wrong role and every wrong pair of
    neighbours needs an edit of its own, as long as no two of them share a turn.
    """
    least, sure, here, beyond, follower = [0], 0, 0, 0, ""
    for role, stay, cost in zip(reversed(initials), reversed(stays), reversed(certain)):
        sure += cost
        if stay:
            pair = follower and role + follower not in ("su", "ua", "au")
            here, beyond = max(here + 2 * (role not in "sua"), beyond + 2 if pair else 0), here
            follower = role
        least.append(sure + here)
    return least[::-1]


def _search(initials: str, faults: str, rest: dict[int, int], starts: list[int]) -> dict[int, tuple[int, str, int]]:
    """The cheapest edits of a few turns from each state in ``starts``: cost with what follows, letters, last state.

    ``rest`` is what the turns behind these cost, by the state that these end in.
    """
    n = len(initials)
    stays = [f not in (BLANK, DUPLICATE) for f in faults]
    late = [int(f == TRUNCATED) for f in faults]
    cheapest_rest = min(rest.values())
    least = _least_costs(initials, stays, [a if s else 3 for s, a in zip(stays, late)])

    def at_least(i, state):
        return rest[state] if i == n else least[i] + cheapest_rest

    def choices(i, state):
        yield "D", 3, i + 1, state
        yield "I", 2, i, _next(state)
        if stays[i]:
            if (state, initials[i]) in FITS:
                yield "K", late[i], i + 1, FITS[state, initials[i]]
            yield "R", 2 + late[i], i + 1, _next(state)

    def deepen(start, bound):
        # The path is a stack: place, state, money left, letter taken to get there, choices left.
        path = [(0, start, bound, "", choices(0, start))]
        while path:
            i, state, left, _, open_choices = path[-1]
            for letter, cost, j, then in open_choices:
                if left - cost >= at_least(j, then) and in_vain.get((j, then), -1) < left - cost:
                    if j == n:
                        return "".join(step[3] for step in path) + letter, then
                    path.append((j, then, left - cost, letter, choices(j, then)))
                    break
            else:
                in_vain[i, state] = left
                path.pop()

    in_vain, found = {}, {}
    for start in starts:
        bound = at_least(0, start)
        while not (way := deepen(start, bound)):
            bound += 1
        found[start] = (bound, *way)
    return found


@lru_cache(100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the edits that mend a chat, given the first letter and the fault of every turn."""
    costs, parts = ENDING, []
    for at in reversed(range(0, len(initials), PART)):
        ways = _search(initials[at:at + PART], faults[at:at + PART], costs, list(ENDING) if at else [START])
        costs = {state: way[0] for state, way in ways.items()}
        parts.append(ways)
    state, letters = START, []
    for ways in reversed(parts):
        _, part, state = ways[state]
        letters.append(part)
    return costs[START], "".join(letters) + "I" * (ENDING[state] // 2)


@F.pandas_udf(StructType().add("cost", "long").add("audit", "string"))
def _edits(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(i, f) for i, f in zip(initials, faults)], columns=["cost", "audit"])


def _filled(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    mark = F.concat(F.substring(text, 1, 40), F.lit("\0"), F.xxhash64(text).cast("string"))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        mark.alias("mark"))


def _count(faults: Column, fault: str) -> Column:
    return (F.length(faults) - F.length(F.replace(faults, F.lit(fault), F.lit("")))).cast("long")


def examine(turns: DataFrame) -> DataFrame:
    """Faults of each chat and the edits that mend it: one row per ``conv_id``.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    the neighbours whose roles may not follow each other, ``cost`` and ``audit`` are
    the price and the letters of the edits.
    """
    rows = _filled(turns)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_sha").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(~F.col("inked"), BLANK).when(seen, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND))
    initial = F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit("?"))
    judged = (rows.select("conv_id", "turn", "role", "mark", F.sha2("text", 256).alias("text_sha"),
                          F.col("text").rlike(INK).alias("inked"), F.col("text").rlike(SENTENCE_END).alias("ended"))
              .select("conv_id", F.struct("turn", "role", "mark", fault.alias("fault"), initial.alias("initial")).alias("t")))
    chats = judged.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t"),
        F.coalesce(F.max("t.turn") - F.min("t.turn") + 1 - F.count_distinct("t.turn"), F.lit(0)).cast("long").alias("gaps"))
    letters = chats.select("conv_id", "gaps", F.array_join("t.initial", "").alias("initials"),
                           F.array_join("t.fault", "").alias("faults"))
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    return letters.withColumn("edits", _edits("initials", "faults")).select(
        "conv_id", "gaps", _count(F.col("faults"), BLANK).alias("blank"), _count(F.col("faults"), DUPLICATE).alias("duplicate"),
        _count(F.col("faults"), TRUNCATED).alias("truncated"),
        (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "edits.cost", "edits.audit")


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to the turns behind each chat's head row, one turn at a time."""
    chat, audit, at, state, position = None, "", 0, START, 0
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def inserted():
        nonlocal at, state, position
        while audit[at:at + 1] == "I":
            yield chat, position, "I", WANTED[state], ""
            at, state, position = at + 1, _next(state), position + 1

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                out.extend(inserted())
                chat, audit, at, state, position = row["conv_id"], row["audit"], 0, START, 0
                continue
            out.extend(inserted())
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            role = WANTED[state] if edit == "R" else row["role"]
            out.append((chat, position, edit, role, row["text"]))
            state, position = FITS[state, role[0]], position + 1
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in inserted()], schema)


def mended_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of every chat after the edits that :func:`examine` found.

    ``position`` counts from 0 and ``edit`` is I, K or R. The turns of a chat stand together
    and in order, so they can be read as a stream by whatever follows without a shuffle.
    """
    heads = found.select("conv_id", "audit")
    rows = _filled(turns).unionByName(heads, allowMissingColumns=True)
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "mark")
            .mapInArrow(_mend, "conv_id long, position long, edit string, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chat, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["position"] == 0:
                if digest:
                    out.append((chat, digest.hexdigest()))
                chat, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int64()),
                                          pa.array([r[1] for r in out], pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([chat], pa.int64()), pa.array([digest.hexdigest()])],
                                         ["conv_id", "sha256"])


def digests(mended: DataFrame) -> DataFrame:
    """SHA-256 of each chat's ``role:text`` lines, over turns that :func:`mended_turns` gave."""
    return mended.select("conv_id", "position", "role", "text").mapInArrow(_digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and edits of every chat with the digest of the mended chat; one of no turns has that of an empty text."""
    found = examine(turns).checkpoint()
    mended = digests(mended_turns(turns, found))
    sha = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    same = F.col("f.conv_id").eqNullSafe(F.col("m.conv_id"))
    return found.alias("f").join(mended.alias("m"), same, "left").select("f.*", sha)
