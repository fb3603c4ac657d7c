"""Column expressions used across the library (all built-in Spark expressions)."""

from tallyline.functions.dates import (
    is_iso_date_on_or_after,
    month_key_iso,
    month_key_us,
    month_number_iso,
)
from tallyline.functions.numbers import (
    cents,
    exact_amount,
    is_finite,
    money_from_cents,
    parse_decimal_text,
    parse_whole_text,
    round_half_up,
    unit_price,
)
from tallyline.functions.text import (
    field_at,
    join_with_space,
    plain_fields,
    quoted_fields,
    slice_text,
)
from tallyline.functions.arrays import entries_at_top_values

__all__ = [
    "entries_at_top_values",
    "cents",
    "exact_amount",
    "field_at",
    "is_finite",
    "is_iso_date_on_or_after",
    "join_with_space",
    "money_from_cents",
    "month_key_iso",
    "month_key_us",
    "month_number_iso",
    "parse_decimal_text",
    "parse_whole_text",
    "plain_fields",
    "quoted_fields",
    "round_half_up",
    "slice_text",
    "unit_price",
]
