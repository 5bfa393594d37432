"""Column functions: Jalali calendar keys, currency labels, money arithmetic and message formatting."""

from .jalali import day_offset, jalali_date_key, jalali_key_to_date, jalali_month_key, year_month
from .messages import html_table, json_payload
from .numbers import (
    difference,
    parse_amount,
    parse_amount_lenient,
    parse_date_key,
    round_half_away,
    round_half_even,
    to_millions,
    truncate_amount,
)
from .text import CURRENCY_ALIASES, currency_code, default_if_blank, native_amount, normalise_name, strip_text

__all__ = [
    "CURRENCY_ALIASES",
    "currency_code",
    "day_offset",
    "default_if_blank",
    "difference",
    "html_table",
    "jalali_date_key",
    "jalali_key_to_date",
    "jalali_month_key",
    "json_payload",
    "native_amount",
    "normalise_name",
    "parse_amount",
    "parse_amount_lenient",
    "parse_date_key",
    "round_half_away",
    "round_half_even",
    "strip_text",
    "to_millions",
    "truncate_amount",
    "year_month",
]
