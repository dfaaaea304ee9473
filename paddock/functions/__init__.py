"""Reusable column expressions."""

from paddock.functions.columns import (
    MODERN_POINTS,
    case_when,
    concat_strings,
    full_name,
    great_circle_km,
    lap_time_ms,
    modern_points,
    null_safe_equal,
    parse_date,
    parse_timestamp,
    position_score,
    round_half_up,
    struct_field,
)

__all__ = [
    "MODERN_POINTS", "case_when", "concat_strings", "full_name", "great_circle_km", "lap_time_ms",
    "modern_points", "null_safe_equal", "parse_date", "parse_timestamp", "position_score",
    "round_half_up", "struct_field",
]
