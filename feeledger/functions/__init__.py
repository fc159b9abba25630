"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from feeledger.functions.keys import norm_key, entity_token, contains_literal, lower_trim
from feeledger.functions.flags import is_yes, is_no, is_enabled, not_set
from feeledger.functions.numbers import plain_decimal, first_number, numeric_text
from feeledger.functions.dates import day_of, month_start, month_text, month_index, ist_day
from feeledger.functions.geo import city_block_km, distance_band, band_order, distance_band_seven

__all__ = [
    "norm_key", "entity_token", "contains_literal", "lower_trim",
    "is_yes", "is_no", "is_enabled", "not_set",
    "plain_decimal", "first_number", "numeric_text",
    "day_of", "month_start", "month_text", "month_index", "ist_day",
    "city_block_km", "distance_band", "band_order", "distance_band_seven",
]
