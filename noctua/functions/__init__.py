"""Column expressions shared by the operators: lenient parsing and exact rounding."""

from noctua.functions.parsing import (
    parse_boolean, parse_double, parse_int, parse_text, parse_timestamp, typed)
from noctua.functions.rounding import round_ratio, thousandths

__all__ = [
    "parse_boolean", "parse_double", "parse_int", "parse_text",
    "parse_timestamp", "typed", "round_ratio", "thousandths",
]
