"""Cleaning: exact deduplication, key hygiene, type coercion and imputation.

Deduplication is a hash aggregation with a map-side partial step, so even a
value copied across a third of the table collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.functions import finite_or_null, is_blank, ratio_or_null, trimmed


def dedupe_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Removes exact duplicate rows, keeping one of each.

    Grouping on every column compiles to a hash aggregation with no
    aggregate functions, whose map-side step collapses copies before the
    shuffle; keeping "the first" row per id would instead need a sort-based
    aggregation of the string columns.  ``key`` names the columns that identify
    a row (the tables promise rows equal in it are copies); it documents the
    grain and does not change the result.  NaN equals NaN here, since Spark
    normalises floating keys before grouping.
    """
    del key
    return df.dropDuplicates()


def dedupe_report(df: DataFrame, label: str) -> DataFrame:
    """Rows and positives before and after exact deduplication, in one pass over distinct rows."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(
        F.sum("_copies").cast("bigint").alias("rows_before"),
        F.sum(F.when(F.col(label) == 1, F.col("_copies")).otherwise(0)).cast("bigint").alias("positives_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives_after"),
    ).select(
        "rows_before",
        F.coalesce("positives_before", F.lit(0)).cast("bigint").alias("positives_before"),
        "rows_after",
        "positives_after",
        (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).cast("bigint").alias("duplicates_removed"),
    )


def drop_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drops rows whose key is null or blank, trimming the kept keys."""
    out = df
    for k in keys:
        out = out.where(~is_blank(k)).withColumn(k, trimmed(k))
    return out


def clean_card_events(card_events: DataFrame) -> DataFrame:
    """Card events with a usable customer key, each event once.

    Keys are trimmed and blank ones dropped; rows equal in event_id are copies.
    """
    return dedupe_rows(drop_missing_keys(card_events, ["clienteID"]), ["event_id"])


def coerce_numeric(c: str | Column) -> Column:
    """Text to double; blank or unparsable text becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast("double")


def binarize(c: str | Column, positive: str) -> Column:
    """1 when equal to ``positive``, 0 for any other value, null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise((c == positive).cast("int"))


def nonfinite_counts(df: DataFrame, by: list[str], col: str) -> list[Column]:
    """Aggregates counting NaN, infinite and null values of a double column."""
    c = F.col(col)
    return [
        F.count_if(F.isnan(c)).cast("bigint").alias(f"nan_{col}"),
        F.count_if(c.isin(float("inf"), float("-inf"))).cast("bigint").alias(f"inf_{col}"),
        F.count_if(c.isNull()).cast("bigint").alias(f"null_{col}"),
    ]


def repair_nonfinite(c: str | Column, big: float = 1e6) -> Column:
    """NaN to 0 and +/-infinity to +/-``big``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(F.isnan(c), F.lit(0.0))
        .when(c == float("inf"), F.lit(big))
        .when(c == float("-inf"), F.lit(-big))
        .otherwise(c)
    )


__all__ = [
    "binarize",
    "clean_card_events",
    "coerce_numeric",
    "dedupe_report",
    "dedupe_rows",
    "drop_missing_keys",
    "finite_or_null",
    "nonfinite_counts",
    "ratio_or_null",
    "repair_nonfinite",
]
