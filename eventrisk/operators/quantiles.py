"""Exact quantiles of groups too large for one task.

``percentile`` gathers every distinct value of a group in one place.  Here a mergeable
sketch first bounds each quantile from both sides, rows below are only counted, and just
the few values between the bounds are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10_000
_MARGIN = 3 / _ACCURACY  # three times the error of the sketch


def exact_quantiles(df: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """``by`` and ``quantiles``: for each of ``shares`` the value there, interpolated between neighbours.

    Equals ``percentile``: nulls are ignored, and a group without values has no row.  With an empty ``by``
    there is one group.
    """
    group = F.struct(F.lit(0).alias("_all"), *[F.col(c) for c in by])  # structs with null fields match each other
    rows = df.select(group.alias("_group"), F.col(value).cast("double").alias("_value")).where("_value is not null")
    low, high = ([min(max(p + side, 0.0), 1.0) for p in shares] for side in (-_MARGIN, _MARGIN))
    bounds = rows.groupBy("_group").agg(
        F.count("*").alias("_rows"),
        F.percentile_approx("_value", low, _ACCURACY).alias("_low"), F.percentile_approx("_value", high, _ACCURACY).alias("_high"),
    )
    known = rows.join(bounds, "_group")
    places, at = range(len(shares)), F.col("_value")
    # The bounds may miss a wanted value by one place, so the values next to them are kept too.
    outside = known.groupBy("_group", "_rows").agg(
        F.array(*[F.count_if(at < F.col("_low")[k]) for k in places]).alias("_below"),
        F.array(*[F.max(F.when(at < F.col("_low")[k], at)) for k in places]).alias("_before"),
        F.array(*[F.min(F.when(at > F.col("_high")[k], at)) for k in places]).alias("_after"),
    )
    between = F.filter(F.sequence(F.lit(0), F.lit(len(shares) - 1)), lambda k: at.between(F.get("_low", k), F.get("_high", k)))
    inside = known.select("_group", "_value", F.explode(between).alias("_k")).groupBy("_group", "_k", "_value").count()
    upto = F.sum("count").over(Window.partitionBy("_group", "_k").orderBy("_value"))
    ranked = inside.withColumn("_upto", upto).join(outside, "_group")
    own = {name: F.get(name, F.col("_k")) for name in ("_below", "_before", "_after")}
    ranked = ranked.withColumn("_place", (F.col("_rows") - 1) * F.get(F.array(*map(F.lit, shares)), F.col("_k"))).withColumns(own)

    def value_at(rank: Column) -> Column:
        found = F.min(F.when(F.col("_below") + F.col("_upto") > rank, at))
        return F.when(F.first("_below") > F.first(rank), F.first("_before")).otherwise(F.coalesce(found, F.first("_after")))

    found = ranked.groupBy("_group", "_k", "_place").agg(value_at(F.floor("_place")).alias("_left"), value_at(F.ceil("_place")).alias("_right"))
    left, right = F.ceil("_place") - F.col("_place"), F.col("_place") - F.floor("_place")
    exact = F.when((right == 0) | (F.col("_left") == F.col("_right")), F.col("_left")).otherwise(left * F.col("_left") + right * F.col("_right"))
    out = found.groupBy("_group").agg(F.sort_array(F.collect_list(F.struct("_k", exact.alias("q"))))["q"].alias("quantiles"))
    return out.select(*[F.col("_group")[c].alias(c) for c in by], "quantiles")


def exact_median(df: DataFrame, value: str) -> float | None:
    """The median of a column, or None without values."""
    row = exact_quantiles(df, [], value, [0.5]).first()
    return None if row is None else row.quantiles[0]
