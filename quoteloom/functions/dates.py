"""UTC dates of timestamps, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / _DAY_MICROS).cast("int"))
