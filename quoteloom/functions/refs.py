"""Event references: content hashes that identify one event across copies.

An event reference is the lowercase SHA-256 hex of the identity fields joined
by U+0001. Doubles enter as their shortest round-trip decimal with at least
one fraction digit and no exponent (74.25, 2.0), timestamps as epoch
milliseconds, and nulls as empty text. Ingestion metadata is left out, so a
redelivery or a standby replica of an event gets the same reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\u0001"

# Identity fields of each category, in hash order.
TICK_REF_FIELDS = [
    "source_system_name", "exchange_code", "symbol_code", "symbol_type", "tick_time", "price", "price_unit",
    "size", "size_unit",
]
L2_REF_FIELDS = [
    "source_system_name", "exchange_code", "symbol_code", "symbol_type", "l2_time", "side", "level",
    "max_level", "price", "price_unit", "size", "size_unit",
]
ECONOMIC_REF_FIELDS = [
    "source_system_name", "publisher_code", "release_code", "release_time", "release_field",
    "release_field_value", "release_field_value_unit",
]

def plain_double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent.

    Spark's cast already yields the shortest digits with a fraction digit
    (2.0, 74.25), but switches to exponent form below 1e-3 and from 1e7
    (5.0E-4, 1.0E7). Those few values go through an exact decimal, whose
    trailing zeros are cut back to one fraction digit.
    """
    s = c.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), F.coalesce(fixed, s)).otherwise(s)


def _field_text(c: Column, kind: str) -> Column:
    if kind == "double":
        t = plain_double_text(c)
    elif kind == "timestamp":
        t = F.unix_millis(c).cast("string")
    else:
        t = c.cast("string")
    return F.coalesce(t, F.lit(""))


def event_ref(cols: list[tuple[Column, str]]) -> Column:
    """SHA-256 hex of ``(column, kind)`` pairs; kind is double, timestamp or text."""
    return F.sha2(F.concat_ws(SEPARATOR, *[_field_text(c, k) for c, k in cols]), 256)


def tick_event_ref() -> Column:
    """Event reference of a tick row (columns by category name)."""
    return event_ref(
        [
            (F.col("source_system_name"), "text"), (F.col("exchange_code"), "text"),
            (F.col("symbol_code"), "text"), (F.col("symbol_type"), "text"), (F.col("tick_time"), "timestamp"),
            (F.col("price"), "double"), (F.col("price_unit"), "text"), (F.col("size"), "double"),
            (F.col("size_unit"), "text"),
        ]
    )


def l2_event_ref() -> Column:
    """Event reference of an L2 row (columns by category name)."""
    return event_ref(
        [
            (F.col("source_system_name"), "text"), (F.col("exchange_code"), "text"),
            (F.col("symbol_code"), "text"), (F.col("symbol_type"), "text"), (F.col("l2_time"), "timestamp"),
            (F.col("side"), "text"), (F.col("level"), "text"), (F.col("max_level"), "text"),
            (F.col("price"), "double"), (F.col("price_unit"), "text"), (F.col("size"), "double"),
            (F.col("size_unit"), "text"),
        ]
    )


def economic_event_ref() -> Column:
    """Event reference of a numeric economic row (columns by category name)."""
    return event_ref(
        [
            (F.col("source_system_name"), "text"), (F.col("publisher_code"), "text"),
            (F.col("release_code"), "text"), (F.col("release_time"), "timestamp"),
            (F.col("release_field"), "text"), (F.col("release_field_value"), "double"),
            (F.col("release_field_value_unit"), "text"),
        ]
    )
