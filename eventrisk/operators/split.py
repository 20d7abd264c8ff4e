"""Reproducible splits, folds and samples by a seeded hash of the key.

``randomSplit`` and ``sampleBy`` depend on partitioning and give inexact sizes,
so every split here ranks keys by ``hash_bigint(seed, key)`` and cuts the ranking
at ``floor(fraction * n)``.  The rank is computed without a single-partition
window: hashes are bucketed by their top bits, bucket sizes are totalled (a
table of at most ``strata x 2**bits`` rows), their running offsets broadcast,
and rows ranked inside their bucket.  Hash buckets are uniform, so the window
partitions stay balanced however skewed the keys are.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.functions import hash_bigint

DEFAULT_SEED = 42
_BITS = 12  # 4096 hash buckets per stratum


def hash_rank(df: DataFrame, key_cols: list[str], seed: int = DEFAULT_SEED, strata: list[str] | None = None) -> DataFrame:
    """Adds ``_rank`` (0-based position by seeded hash within the stratum) and ``_n`` (stratum size).

    ``df`` must hold each key once.  ``strata`` should be low-cardinality (a
    label), since the bucket-offset table is broadcast.
    """
    strata = list(strata or [])
    x = df.withColumn("_h", hash_bigint(seed, *key_cols)).withColumn("_b", F.shiftright("_h", 60 - _BITS))
    counts = x.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(
        *[F.col(s).alias(f"_o_{s}") for s in strata],
        F.col("_b").alias("_o_b"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(whole).alias("_n"),
    )
    cond = x["_b"] == offsets["_o_b"]
    for s in strata:
        cond = cond & x[s].eqNullSafe(offsets[f"_o_{s}"])
    joined = x.join(F.broadcast(offsets), cond).drop("_o_b", *[f"_o_{s}" for s in strata])
    inner = Window.partitionBy(*strata, "_b").orderBy("_h", *key_cols)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(inner) - 1).drop("_off", "_b")


def split_label(rank: Column, n: Column, fractions: list[float], names: list[str]) -> Column:
    """Split name for a 0-based rank: the first floor(f1*n) ranks get names[0], and so on; the last takes the rest."""
    if len(fractions) != len(names):
        raise ValueError("one name per fraction")
    expr = None
    acc = F.lit(0).cast("bigint")
    for f, name in zip(fractions[:-1], names[:-1]):
        fr = Fraction(str(f))
        acc = acc + F.floor(n.cast("bigint") * fr.numerator / fr.denominator).cast("bigint")
        expr = F.when(rank < acc, F.lit(name)) if expr is None else expr.when(rank < acc, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def split_keys(
    keys: DataFrame,
    key_cols: list[str],
    fractions: list[float] = (0.7, 0.15, 0.15),
    names: list[str] = ("train", "val", "test"),
    seed: int = DEFAULT_SEED,
    strata: list[str] | None = None,
) -> DataFrame:
    """Assigns a split to each distinct key (optionally within strata); returns keys, strata and ``split``."""
    ranked = hash_rank(keys, key_cols, seed, strata)
    return ranked.withColumn("split", split_label(F.col("_rank"), F.col("_n"), list(fractions), list(names))).drop(
        "_rank", "_n", "_h"
    )


def split_entities(
    df: DataFrame,
    entity: str,
    fractions: list[float] = (0.7, 0.15, 0.15),
    names: list[str] = ("train", "val", "test"),
    seed: int = DEFAULT_SEED,
    label: str | None = None,
    population: DataFrame | None = None,
) -> DataFrame:
    """Splits entities, not rows: every event follows its entity.

    ``population`` is the table whose distinct entities are ranked (default
    ``df``); pass the full table when ``df`` is a filtered part of it, so that
    an entity gets the same split in every derived table.

    Unstratified, the split needs no join back: the cut hashes of the entity
    ranking (one row) are broadcast and every event compares its own entity
    hash with them.  Stratified by the entity's max ``label``, the per-entity
    label is computed once and joined back on the entity.
    """
    pop = df if population is None else population
    if label is None:
        keys = pop.select(entity).distinct()
        cut = split_cutoffs(keys, [entity], fractions, seed)
        h = hash_bigint(seed, entity)
        return _apply_cutoffs(df.withColumn("_h", h), cut, entity, names).drop("_h")
    ent = pop.groupBy(entity).agg(F.max(label).alias("_entity_label"))
    assigned = split_keys(ent, [entity], fractions, names, seed, ["_entity_label"])
    return df.join(assigned.drop("_entity_label"), entity)


def split_cutoffs(keys: DataFrame, key_cols: list[str], fractions: list[float], seed: int = DEFAULT_SEED) -> DataFrame:
    """The (hash, key) pairs at which each split after the first begins, as a one-row table.

    Column ``_cut<i>`` is null when split ``i`` is empty and everything falls before it.
    """
    ranked = hash_rank(keys, key_cols, seed)
    fr = [Fraction(str(f)) for f in fractions]
    cuts = []
    acc = F.lit(0).cast("bigint")
    for f in fr[:-1]:
        acc = acc + F.floor(F.col("_n").cast("bigint") * f.numerator / f.denominator).cast("bigint")
        cuts.append(acc)
    key_struct = F.struct(F.col("_h").alias("h"), *[F.col(k).alias(f"k{i}") for i, k in enumerate(key_cols)])
    aggs = [F.min(F.when(F.col("_rank") == c, key_struct)).alias(f"_cut{i + 1}") for i, c in enumerate(cuts)]
    return ranked.agg(*aggs)


def _apply_cutoffs(df: DataFrame, cut: DataFrame, entity: str, names: list[str]) -> DataFrame:
    """Compares each row's (hash, key) with the cut points, which are fitted state of one row."""
    row = cut.first()
    me = F.struct(F.col("_h").alias("h"), F.col(entity).alias("k0"))
    expr = None
    for i, name in enumerate(names[:-1]):
        c = row[f"_cut{i + 1}"]
        if c is None:
            cond = F.lit(True)
        else:
            lit = F.struct(F.lit(c["h"]).cast("bigint").alias("h"), F.lit(c["k0"]).alias("k0"))
            cond = me < lit
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


def hash_folds(keys: DataFrame, key_cols: list[str], k: int = 5, seed: int = DEFAULT_SEED, strata: list[str] | None = None) -> DataFrame:
    """Adds ``fold`` in 0..k-1: rank by seeded hash within the stratum, modulo k, so folds are balanced per stratum."""
    ranked = hash_rank(keys, key_cols, seed, strata)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank", "_n", "_h")


def hash_sample(df: DataFrame, key_cols: list[str], n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``n`` rows with the smallest seeded hash: a repeatable sample of exactly min(n, rows) rows.

    Runs as a per-partition top-n followed by one merge of at most n rows per task.
    """
    h = hash_bigint(seed, *key_cols)
    return df.withColumn("_h", h).orderBy("_h", *key_cols).limit(n).drop("_h")


def audit_overlap(df: DataFrame, key: str, split: str = "split", by: list[str] | None = None) -> DataFrame:
    """Pairwise shared keys between splits, plus a row (null pair) counting keys in two or more splits.

    One pass: each key's set of splits is collected once (bounded by the number
    of splits), then pairs are counted from those small sets.
    """
    by = list(by or [])
    per_key = df.groupBy(*by, key).agg(F.array_sort(F.collect_set(split)).alias("_splits"))
    pair_expr = (
        "flatten(transform({a}, (x, i) -> transform(slice({a}, i + 2, size({a})), "
        "y -> named_struct('a', x, 'b', y))))"
    )
    names = df.groupBy(*by).agg(F.array_sort(F.collect_set(split)).alias("_names"))
    pairs = names.select(*by, F.explode(F.expr(pair_expr.format(a="_names"))).alias("_p")).select(
        *by, F.col("_p.a").alias("split_a"), F.col("_p.b").alias("split_b")
    )
    exploded = per_key.select(
        *by,
        F.explode(F.expr(pair_expr.format(a="_splits"))).alias("_p"),
    )
    shared = exploded.groupBy(*by, F.col("_p.a").alias("split_a"), F.col("_p.b").alias("split_b")).agg(
        F.count(F.lit(1)).alias("shared")
    )
    pair_rows = pairs.join(shared, [*by, "split_a", "split_b"], "left").select(
        *by, "split_a", "split_b", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")
    )
    multi = per_key.groupBy(*by).agg(F.count_if(F.size("_splits") >= 2).cast("bigint").alias("shared"))
    multi = multi.select(*by, F.lit(None).cast("string").alias("split_a"), F.lit(None).cast("string").alias("split_b"), "shared")
    return pair_rows.unionByName(multi)
