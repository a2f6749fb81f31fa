"""Column expressions shared by the operators."""

from combofold.functions.expressions import (
    is_monotherapy,
    pair_hi,
    pair_lo,
    quote,
    row_hash,
    top_bits,
)

__all__ = [
    "is_monotherapy",
    "pair_hi",
    "pair_lo",
    "quote",
    "row_hash",
    "top_bits",
]
