"""Column-level building blocks: text cleaning, tolerant parsing, surrogate keys, money."""

from petstar.functions.parse import clean_text, parse_date, parse_double, parse_int
from petstar.functions.keys import date_key, hash_key
from petstar.functions.money import exact_avg, exact_sum, money, to_double

__all__ = [
    "clean_text",
    "parse_date",
    "parse_double",
    "parse_int",
    "date_key",
    "hash_key",
    "exact_avg",
    "exact_sum",
    "money",
    "to_double",
]
