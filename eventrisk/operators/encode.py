"""Encoders and scalers: fixed and fitted vocabularies, z-scores.

A vocabulary is small fitted state.  It is collected only after its size is
checked, then applied as a map literal inside the expression engine, so
encoding never needs a join against the event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_VOCAB = 100_000


def vocabulary(vocab: DataFrame, field: str, field_col: str = "field", token_col: str = "token", code_col: str = "code") -> dict[str, int]:
    """Token-to-code mapping of one field of a vocabulary table, after a size check."""
    rows = vocab.where(F.col(field_col) == field).select(token_col, code_col)
    n = rows.count()
    if n > MAX_VOCAB:
        raise ValueError(f"vocabulary {field!r} has {n} entries, more than {MAX_VOCAB}")
    return {r[0]: int(r[1]) for r in rows.collect()}


def index_fixed(c: str | Column, mapping: dict[str, int], default: int = 0) -> Column:
    """Category to code from a given vocabulary; unknown or null gets ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return F.lit(default)
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), F.lit(default)).cast("int")


def sorted_vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a category column (fitted state, size-checked)."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    n = values.count()
    if n > MAX_VOCAB:
        raise ValueError(f"column {col!r} has {n} categories, more than {MAX_VOCAB}")
    return sorted(r[0] for r in values.collect())


def index_fitted(c: str | Column, vocab: list[str], start: int = 1, unknown: int = 0) -> Column:
    """Code of a category in a sorted vocabulary, from ``start``; unseen values get ``unknown``."""
    return index_fixed(c, {v: i + start for i, v in enumerate(vocab)}, unknown)


def zscore(c: str | Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std with a zero or missing deviation taken as 1."""
    c = F.col(c) if isinstance(c, str) else c
    s = 1.0 if (std is None or std == 0 or std != std) else float(std)
    return (c - F.lit(float(mean or 0.0))) / F.lit(s)
