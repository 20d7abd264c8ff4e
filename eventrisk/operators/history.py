"""Per-entity history features, early-warning labels and rules over ordered events.

Each operator is a window over ``spec.window()`` (entity partition, total
order).  Windows that share one partitioning and ordering are planned as a
single Exchange, Sort and Window, so chaining several operators costs one
shuffle.  For entities large enough to skew a task, ``velocity_features`` has a
split path (see ``eventrisk.operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.functions import epoch_micros
from eventrisk.operators.scan import BLOCK_WIDTH, block_window, blocks, carried_items, with_carry
from eventrisk.operators.spec import EventSpec

UNBOUNDED = Window.unboundedPreceding


def velocity_columns(spec: EventSpec, n: int = 6, limit: float = 10000.0, order_col: str = "step") -> dict[str, Column]:
    """Velocity features of each event against the entity's earlier events.

    prior_count, prior_sum and prior_max cover all earlier events (0 if none);
    recent_sum and recent_count cover the previous ``n`` rows; signal marks
    payments that add up past ``limit`` while no single earlier one reached it.
    """
    amt = F.col(spec.amount)
    w = spec.window()
    prior = spec.frame(UNBOUNDED, -1)
    recent = spec.frame(-n, -1)
    prior_count = (F.row_number().over(w) - 1).cast("int")
    prior_max = F.coalesce(F.max(amt).over(prior), F.lit(0.0))
    recent_sum = F.coalesce(F.sum(amt).over(recent), F.lit(0.0))
    return {
        "gap": F.coalesce(F.col(order_col) - F.lag(order_col).over(w), F.lit(0)).cast("int"),
        "prior_count": prior_count,
        "prior_sum": F.coalesce(F.sum(amt).over(prior), F.lit(0.0)),
        "prior_max": prior_max,
        "recent_sum": recent_sum,
        "recent_count": F.count(amt).over(recent).cast("int"),
        "signal": ((recent_sum >= limit) & (prior_max < limit) & (prior_count > 0)).cast("int"),
    }


def preventive_label(df: DataFrame, spec: EventSpec, n: int = 2, name: str = "preventive") -> DataFrame:
    """1 when the event or one of the entity's next ``n`` events is positive."""
    return df.withColumn(name, F.coalesce(F.max(F.col(spec.label)).over(spec.frame(0, n)), F.lit(0)).cast("int"))


def strike_column(spec: EventSpec, n: int = 2, below: float = 10.0) -> Column:
    """A positive whose previous ``n`` events all exist and are all under ``below``."""
    micro = F.count_if(F.col(spec.amount) < below).over(spec.frame(-n, -1))
    return (F.col(spec.label) == 1) & (F.coalesce(micro, F.lit(0)) == n)


def micro_precursors(df: DataFrame, spec: EventSpec, n: int = 2, below: float = 10.0) -> DataFrame:
    """Adds ``strike`` and ``precursor`` (a strike lies 1 to ``n`` rows later)."""
    x = df.withColumn("strike", strike_column(spec, n, below))
    later = F.max(F.col("strike").cast("int")).over(spec.frame(1, n))
    return x.withColumn("precursor", F.coalesce(later, F.lit(0)) == 1)


def attack_episodes(df: DataFrame, spec: EventSpec, fields: list[str], n: int = 2, below: float = 10.0) -> DataFrame:
    """The ``n + 1`` rows of every qualifying episode (``n`` micro events then the strike).

    The earlier rows come from ``lag`` of one struct, so no list is collected;
    an event in two overlapping episodes appears once per episode.
    """
    row = F.struct(*[F.col(f) for f in fields])
    w = spec.window()
    lags = [F.lag(row, k).over(w) for k in range(n, 0, -1)]
    x = df.withColumn("_strike", strike_column(spec, n, below)).withColumn("_rows", F.array(*lags, row))
    ids = F.col(fields[0])
    return x.where("_strike").select(ids.alias("strike_event_id"), F.posexplode("_rows").alias("position", "_r")).select(
        "strike_event_id", F.col("position").cast("int"), "_r.*"
    )


def burst_counts(df: DataFrame, spec: EventSpec, ts: str, within_seconds: int = 3600, k: int = 3) -> DataFrame:
    """Events of the entity in [t - within, t], the current one and all at the same instant included."""
    micros = epoch_micros(ts)
    w = Window.partitionBy(spec.entity).orderBy(micros).rangeBetween(-within_seconds * 1_000_000, 0)
    recent = F.count(F.lit(1)).over(w)
    return df.withColumn("recent", recent.cast("bigint")).withColumn("burst", F.col("recent") >= k)


def step_up_challenge(spec: EventSpec, ts: str, below: float = 10.0, within_seconds: int = 3600) -> Column:
    """The previous two events exist, are both under ``below`` and were under ``within`` apart."""
    w = spec.window()
    a1, a2 = F.lag(spec.amount, 1).over(w), F.lag(spec.amount, 2).over(w)
    t1, t2 = F.lag(epoch_micros(ts), 1).over(w), F.lag(epoch_micros(ts), 2).over(w)
    cond = (a1 < below) & (a2 < below) & ((t1 - t2) < within_seconds * 1_000_000)
    return F.coalesce(cond, F.lit(False))


def position_in_entity(spec: EventSpec) -> Column:
    """1-based rank of the event within its entity."""
    return F.row_number().over(spec.window()).cast("int")


def velocity_features(
    df: DataFrame,
    spec: EventSpec,
    n: int = 6,
    limit: float = 10000.0,
    order_col: str = "step",
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Adds gap, prior_count, prior_sum, prior_max, recent_sum, recent_count and signal.

    Windows run inside blocks of an entity's history, to which the earlier
    blocks' count, sum, max, last order value and last ``n`` amounts are added
    (``eventrisk.operators.scan``), so an entity with very many rows is spread
    over many tasks.  Running sums may differ from those of one window over the
    entity in the last bits of a double.
    """
    amt, w = spec.amount, block_window(spec)
    x = with_carry(blocks(df, spec, width), spec, [amt], [amt], order_col, {"a": F.col(amt)}, n).withColumns({
        "_ls": F.sum(amt).over(w.rowsBetween(UNBOUNDED, -1)),
        "_lm": F.max(amt).over(w.rowsBetween(UNBOUNDED, -1)),
        "_rs": F.sum(amt).over(w.rowsBetween(-n, -1)),
        "_rc": F.count(amt).over(w.rowsBetween(-n, -1)),
        "_prev": F.lag(order_col).over(w),
    })
    carried = carried_items(n)
    carried_sum = F.aggregate(carried, F.lit(0.0), lambda acc, e: acc + F.coalesce(e["a"], F.lit(0.0)))
    prior_count = (F.col("_i") + F.col("_c_rows")).cast("int")
    prior_max = F.coalesce(F.greatest(F.col("_lm"), F.col(f"_c_max_{amt}")), F.lit(0.0))
    recent_sum = F.coalesce(F.col("_rs"), F.lit(0.0)) + carried_sum
    features = {
        "gap": F.coalesce(F.col(order_col) - F.coalesce(F.col("_prev"), F.col("_c_last")), F.lit(0)).cast("int"),
        "prior_count": prior_count,
        "prior_sum": F.coalesce(F.col("_ls"), F.lit(0.0)) + F.coalesce(F.col(f"_c_sum_{amt}"), F.lit(0.0)),
        "prior_max": prior_max,
        "recent_sum": recent_sum,
        "recent_count": (F.col("_rc") + F.size(F.filter(carried, lambda e: e["a"].isNotNull()))).cast("int"),
        "signal": ((recent_sum >= limit) & (prior_max < limit) & (prior_count > 0)).cast("int"),
    }
    return x.select(*df.columns, *[c.alias(k) for k, c in features.items()])


def places_in_history(df: DataFrame, spec: EventSpec, order_col: str = "step", width: int = BLOCK_WIDTH) -> DataFrame:
    """Adds gap and prior_count, as ``velocity_features`` does, and ``entity_rows``, the entity's events before and after.

    For weights of a whole history; as a model's input ``entity_rows`` would leak later events.
    """
    x = with_carry(blocks(df, spec, width), spec, [], [], order_col, {"at": F.col(order_col)}, 1)
    before = F.coalesce(F.lag(order_col).over(block_window(spec)), F.col("_c_last"))
    return x.select(
        *df.columns, F.coalesce(F.col(order_col) - before, F.lit(0)).cast("int").alias("gap"),
        (F.col("_i") + F.col("_c_rows")).cast("int").alias("prior_count"), F.col("_c_all").alias("entity_rows"),
    )


def context_features(df: DataFrame, spec: EventSpec, fields: dict[str, Column], n: int = 13, width: int = BLOCK_WIDTH) -> DataFrame:
    """Adds ``context`` (the previous ``n`` events as structs, oldest first, unpadded) and ``length``.

    Rows with no earlier event are dropped.  Histories are scanned in blocks, as
    in ``velocity_features``.
    """
    item = F.struct(*[e.alias(k) for k, e in fields.items()])
    x = with_carry(blocks(df, spec, width), spec, [], [], spec.order[0], fields, n)
    x = x.withColumn("_ctx", F.collect_list(item).over(block_window(spec).rowsBetween(-n, -1)))
    context = F.concat(carried_items(n), F.col("_ctx"))
    out = x.select(*df.columns, context.alias("context")).withColumn("length", F.size("context").cast("int"))
    return out.where(F.col("length") > 0)
