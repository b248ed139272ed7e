"""Column-level functions: every one returns a ``Column`` built from Spark built-ins."""

from salesmart.functions.tokens import (
    NULL_TOKENS,
    REGION_NULL_TOKENS,
    nullify,
    nullify_tokens,
)
from salesmart.functions.parsing import (
    STATUS_MAP,
    DEFAULT_STATUS,
    normalize_status,
    parse_amount,
    parse_amount_decimal_comma,
    parse_number,
    parse_timestamp,
    is_decimal_text,
)
from salesmart.functions.calendar import (
    WEEKDAYS,
    calendar_date,
    calendar_month,
    hour_start,
    ntz_epoch_micros,
    weekday_name,
    weekday_position,
)
from salesmart.functions.money import in_millions, to_usd

__all__ = [
    "NULL_TOKENS",
    "REGION_NULL_TOKENS",
    "nullify",
    "nullify_tokens",
    "STATUS_MAP",
    "DEFAULT_STATUS",
    "normalize_status",
    "parse_amount",
    "parse_amount_decimal_comma",
    "parse_number",
    "parse_timestamp",
    "is_decimal_text",
    "WEEKDAYS",
    "calendar_date",
    "calendar_month",
    "hour_start",
    "ntz_epoch_micros",
    "weekday_name",
    "weekday_position",
    "in_millions",
    "to_usd",
]
