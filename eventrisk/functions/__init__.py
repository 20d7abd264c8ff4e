"""Column expressions shared across operators."""

from eventrisk.functions.exprs import (
    epoch_micros,
    f1_score,
    finite_or_null,
    hash_bigint,
    is_blank,
    logistic_loss_term,
    ratio_or_null,
    ratio_or_zero,
    trimmed,
    sigmoid,
)

__all__ = [
    "epoch_micros",
    "f1_score",
    "finite_or_null",
    "hash_bigint",
    "is_blank",
    "logistic_loss_term",
    "ratio_or_null",
    "ratio_or_zero",
    "trimmed",
    "sigmoid",
]
