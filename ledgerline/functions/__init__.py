"""Column expressions: text cleaning, amount parsing and money arithmetic."""

from ledgerline.functions.cleaning import (
    clean_literal,
    clean_text,
    is_blank,
    is_missing,
    is_valid_amount,
    parse_amount,
    zero_if_null,
)
from ledgerline.functions.money import add_totals, cents, exact_sum, round_cents

__all__ = [
    "add_totals",
    "clean_literal",
    "clean_text",
    "cents",
    "exact_sum",
    "is_blank",
    "is_missing",
    "is_valid_amount",
    "parse_amount",
    "round_cents",
    "zero_if_null",
]
