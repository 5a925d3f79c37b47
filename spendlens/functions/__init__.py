"""Column-level building blocks: every function returns a Spark ``Column``
built from built-in expressions, so it stays inside whole-stage codegen."""

from spendlens.functions.money import exact_sum
from spendlens.functions.numbers import parse_decimal, parse_whole
from spendlens.functions.rules import guarded_ratio, is_generic, is_vaccine, matches_id, vaccine_pattern
from spendlens.functions.text import squash_text

__all__ = [
    "exact_sum",
    "guarded_ratio",
    "is_generic",
    "is_vaccine",
    "matches_id",
    "parse_decimal",
    "parse_whole",
    "squash_text",
    "vaccine_pattern",
]
