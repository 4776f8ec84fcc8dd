"""Explicit schemas: raw input tables and the canonical category tables.

Tables are always read under these schemas, never by inference, so a
changed or extra column in a file cannot silently change a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, T, B, Y = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), BooleanType(), BinaryType()

# --- raw inputs -----------------------------------------------------------

BROKER_FRAMES = _s(("seq", L), ("received_at", T), ("connector", S), ("payload", S))
CONTRACT_LISTINGS = _s(("seq", L), ("root", S), ("conid", L), ("expiry", S))
LEGACY_LISTINGS = _s(("seq", L), ("root", S), ("local_symbol", S), ("contract_month", S))
TRADE_PRINTS = _s(
    ("seq", L), ("received_at", T), ("req_id", I), ("tick_type", I), ("time", L), ("price", D),
    ("size", S), ("past_limit", B), ("unreported", B), ("exchange", S), ("special_conditions", S),
)
DEPTH_UPDATES = _s(
    ("seq", L), ("received_at", T), ("req_id", I), ("position", I), ("market_maker", S),
    ("operation", I), ("side", I), ("price", D), ("size", S), ("is_smart_depth", B),
)
FEED_CONTROL = _s(("seq", L), ("symbol_code", S), ("feed", S), ("state", S), ("status", S))
ENVELOPE = _s(("key", Y), ("value", Y), ("topic", S), ("partition", I), ("offset", L), ("timestamp", T))
SYMBOL_REFS = _s(
    ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", T), ("symbol_code", S),
    ("tick_size", D), ("underlying", S), ("price_unit", S), ("contract_unit", S),
)
RELEASE_REFS = _s(
    ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", T), ("publisher_code", S),
    ("release_code", S), ("release_frequency", S), ("release_time", T), ("release_content", S),
)
MACRO_REPORTS = _s(
    ("report_id", L), ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", S),
    ("publisher_code", S), ("release_code", S), ("release_time", S), ("actual", S), ("consensus", S),
    ("previous", S), ("revised", S), ("value_unit", S),
)

# --- canonical categories --------------------------------------------------

TICK_FIELDS = [
    "source_system_name", "component_instance_name", "ingestion_time", "exchange_code", "symbol_code",
    "symbol_type", "price", "price_unit", "size", "size_unit", "tick_time", "event_ref", "open_interest",
    "open_interest_unit",
]
TICK = _s(
    ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", T), ("exchange_code", S),
    ("symbol_code", S), ("symbol_type", S), ("price", D), ("price_unit", S), ("size", D), ("size_unit", S),
    ("tick_time", T), ("event_ref", S), ("open_interest", L), ("open_interest_unit", S),
)
# A tick row with its arrival-order column in front.
SEQ_TICK = StructType([StructField("seq", L, True), *TICK.fields])
# The stored tick ingestion table.
TICK_STORE = StructType([*SEQ_TICK.fields, StructField("store_time", T, True)])
TICK_STORE_COLUMNS = TICK_STORE.fieldNames()

L2 = _s(
    ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", T), ("exchange_code", S),
    ("symbol_code", S), ("symbol_type", S), ("price", D), ("price_unit", S), ("size", D), ("size_unit", S),
    ("side", S), ("level", I), ("max_level", I), ("l2_time", T), ("event_ref", S), ("open_interest", L),
    ("open_interest_unit", S),
)
SEQ_L2 = StructType([StructField("seq", L, True), *L2.fields])

INDICATORS = _s(
    ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", T),
    ("category_schema_ref", S), ("market_event_time", T), ("symbol_code", S), ("indicator_scope", S),
    ("indicator_name", S), ("indicator_value", D), ("indicator_value_unit", S),
)

ECONOMIC = _s(
    ("source_system_name", S), ("component_instance_name", S), ("ingestion_time", T), ("publisher_code", S),
    ("release_code", S), ("release_time", T), ("release_field", S), ("release_field_value", D),
    ("release_field_value_unit", S), ("event_ref", S),
)

# Legacy record shapes published by the legacy feed.
TRADE_RECORD = _s(
    ("seq", L), ("type", S), ("trading_symbol", S), ("extraction_time", T), ("source_system", S),
    ("req_id", I), ("tick_type", I), ("ib_time", L), ("price", D), ("size", S), ("past_limit", B),
    ("last_was_above_tick", B), ("exchange", S), ("special_conditions", S),
)
DEPTH_RECORD = _s(
    ("seq", L), ("req_id", I), ("trading_symbol", S), ("source_system", S), ("side", I), ("position", I),
    ("price", D), ("size", D), ("update_time", L), ("market_maker", S), ("is_smart_depth", B),
    ("extraction_time", T),
)

OPTION_QUOTES = _s(
    ("seq", L), ("quote_time", T), ("underlying_code", S), ("expires_at", T), ("strike", D), ("option_type", S),
    ("bid", D), ("ask", D),
)

RAW_TABLES = {
    "broker_frames": BROKER_FRAMES,
    "contract_listings": CONTRACT_LISTINGS,
    "legacy_listings": LEGACY_LISTINGS,
    "trade_prints": TRADE_PRINTS,
    "depth_updates": DEPTH_UPDATES,
    "feed_control": FEED_CONTROL,
    "tick_topic": ENVELOPE,
    "tick_store": TICK_STORE,
    "symbol_refs": SYMBOL_REFS,
    "release_refs": RELEASE_REFS,
    "macro_reports": MACRO_REPORTS,
    "option_quotes": OPTION_QUOTES,
}
