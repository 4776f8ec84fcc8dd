"""Column expressions shared by the jobs; all are built-in Catalyst expressions."""
from quoteloom.functions.refs import (
    economic_event_ref,
    event_ref,
    l2_event_ref,
    plain_double_text,
    tick_event_ref,
)
from quoteloom.functions.parse import (
    open_interest_value,
    plain_decimal,
    unit_multiplier,
    unit_name,
    utc_text_timestamp,
)

__all__ = [
     "event_ref", "tick_event_ref", "l2_event_ref",
    "economic_event_ref", "plain_double_text", "open_interest_value", "plain_decimal", "unit_multiplier",
    "unit_name", "utc_text_timestamp",
]
