"""Column expressions used by many operators.

All of them stay inside Spark's expression engine, so they take part in
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")), F.lit(0.0))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def f1_score(precision: Column, recall: Column) -> Column:
    """Harmonic mean of precision and recall, 0 when both are 0."""
    return ratio_or_zero(2.0 * precision * recall, precision + recall)


def finite_or_null(c: str | Column) -> Column:
    """NaN becomes null, so that comparisons treat it as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True when the text is null or holds nothing but white space."""
    c = col_of(c)
    return c.isNull() | (trimmed(c) == "")


def trimmed(c: str | Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a naive timestamp, independent of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, col_of(ts).cast("timestamp_ntz"))


def hash_bigint(seed: int | str, *cols: str | Column) -> Column:
    """A seeded 60-bit hash of the key columns as a non-negative bigint.

    The first 15 hex digits of md5("seed:key"), so the same key ranks the same
    way in every run and on every partitioning.
    """
    parts = [col_of(c).cast("string") for c in cols]
    key = parts[0] if len(parts) == 1 else F.concat_ws("\u0001", *parts)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def sigmoid(z: str | Column) -> Column:
    z = col_of(z)
    return 1.0 / (1.0 + F.exp(-z))


def logistic_loss_term(z: str | Column, y: str | Column) -> Column:
    """Binary cross-entropy of a logit, in the overflow-free form max(z,0) - z*y + log(1+exp(-|z|))."""
    z = col_of(z)
    y = col_of(y).cast("double")
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
