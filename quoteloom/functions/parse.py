"""Parsing of vendor text: open interest, decimals, UTC times and amount units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def open_interest_value(text: Column) -> Column:
    """Open interest from vendor text such as ``260.9K``.

    The text before the first ``K`` (all of it without one) is read as a
    number and truncated to a long; it is not scaled, so ``260.9K`` gives 260.
    ``1.2M``, ``260k`` and ``1,234`` do not parse and give null.
    """
    return F.substring_index(text, "K", 1).try_cast("double").try_cast("long")


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def plain_decimal(text: Column) -> Column:
    """A trimmed plain decimal number (sign and point allowed) as a double, else null."""
    t = strip_space(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


_UTC_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_UTC_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def utc_text_timestamp(text: Column) -> Column:
    """UTC time from ``yyyy-mm-ddThh:mm:ssZ`` or ``yyyy-mm-dd hh:mm:ss`` text, else null.

    The zone offset is part of the parsed text, so the result does not depend
    on the session time zone.
    """
    ok = text.rlike(_UTC_T) | text.rlike(_UTC_SPACE)
    norm = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("+0000"))
    return F.when(ok, F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ssZ")))


_UNIT = r"^([0-9]+)_(.+)$"


def unit_multiplier(unit: Column) -> Column:
    """Multiplier of an amount-name unit ``<n>_<name>`` (``1000_contract`` gives 1000); null otherwise."""
    m = F.regexp_extract(unit, _UNIT, 1).try_cast("long")
    return F.when(unit.rlike(_UNIT) & (m > 0), m)


def unit_name(unit: Column) -> Column:
    """Name part of an amount-name unit (``contract`` of ``1000_contract``); null otherwise."""
    return F.when(unit_multiplier(unit).isNotNull(), F.regexp_extract(unit, _UNIT, 2))
