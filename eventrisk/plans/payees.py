"""Payee jobs: the age rule, the daily state update and attention-weighted history summaries.

One payee can receive a large share of all transfers, so no plan here gathers a
payee's rows in one task: they are pre-aggregated, or dealt by payee and day.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions import ratio_or_zero
from eventrisk.operators.scan import block_window, blocks, carried_items, with_carry
from eventrisk.operators.spec import TRANSFER_SPEC
from eventrisk.plans.transfers import kept_transfers, modelled_transfers
from eventrisk.session import run_dir
from eventrisk.sources.artifacts import latest_run, mark_complete
from eventrisk.sources.tables import read_table

YOUNG_HOURS = 720
RECENT = 13


def payee_ages(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``age``: hours since the payee was first seen, in the registry or in the transfers themselves."""
    day = F.floor(F.col("step") / 24)
    per_day = transfers.groupBy("nameDest", day.alias("_day")).agg(F.min("step").alias("_first"))
    seen = per_day.select("nameDest", "_first").unionAll(registry.select("account", "first_step"))
    first = seen.groupBy("nameDest").agg(F.min("_first").alias("_first"))
    dealt = per_day.select("nameDest", "_day").join(first, "nameDest").repartition("nameDest", "_day")
    aged = transfers.withColumn("_day", day).join(dealt, ["nameDest", "_day"])
    return aged.select(*transfers.columns, (F.col("step") - F.col("_first")).alias("age"))


def payee_age_rule(spark: SparkSession, data_dir: str, younger: int = YOUNG_HOURS, out_dir: str | None = None) -> DataFrame:
    """Flags transactions to payees first seen less than ``younger`` hours before; backtest per type.

    Writes all transactions with their payee's age, the flagged ones in the partition ``flagged=1``.
    """
    path = os.path.join(out_dir or run_dir(spark, "payee_age_rule"), "transactions")
    t = kept_transfers(spark, data_dir, ["type", "step", "nameDest", "isFraud"])
    aged = payee_ages(t, read_table(spark, data_dir, "payee_registry")).withColumn("flagged", (F.col("age") < younger).cast("int"))
    aged.write.partitionBy("flagged").parquet(path)
    hit, fraud = F.col("flagged") == 1, F.col("isFraud") == 1
    return spark.read.schema(aged.schema).parquet(path).groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("hits"), F.count_if(fraud).alias("frauds"),
        F.count_if(hit & fraud).alias("true_positives"), F.count_if(F.col("isFraud") == 0).alias("_clean"),
        F.count_if(hit & (F.col("isFraud") == 0)).alias("_false"),
    ).select(
        "type", "rows", "hits", "frauds", "true_positives", ratio_or_zero("true_positives", "hits").alias("precision"),
        ratio_or_zero("true_positives", "frauds").alias("recall"), ratio_or_zero("_false", "_clean").alias("fpr"),
    )


PAYEE_AGE_RULE_SQL = """
WITH t AS (SELECT DISTINCT ON (tx_id) tx_id, type, step, nameDest, isFraud FROM transfers),
f AS (
    SELECT nameDest, min(step) AS first FROM (
        SELECT nameDest, step FROM t UNION ALL SELECT account, first_step FROM payee_registry WHERE first_step IS NOT NULL
    ) GROUP BY nameDest
), a AS (SELECT t.*, step - first < 720 AS hit FROM t JOIN f USING (nameDest))
SELECT type, count(*) AS rows, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       count(*) FILTER (WHERE hit AND isFraud = 1) AS true_positives,
       coalesce(count(*) FILTER (WHERE hit AND isFraud = 1) / nullif(count(*) FILTER (WHERE hit), 0), 0) AS precision,
       coalesce(avg(hit::INT) FILTER (WHERE isFraud = 1), 0) AS recall, coalesce(avg(hit::INT) FILTER (WHERE isFraud = 0), 0) AS fpr
FROM a GROUP BY type
"""


def payee_states(rows: DataFrame, recent: int = RECENT) -> DataFrame:
    """One row per payee: count, sum, maximum, last step and the last ``recent`` transfers, oldest first."""
    totals = rows.groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"), F.max("amount").alias("largest"), F.max("step").alias("last_step")
    )
    newest = Window.partitionBy("nameDest").orderBy(F.desc("step"), F.desc("tx_id"))
    # Spark applies a row_number limit before the shuffle too, so a large payee sends few rows.
    last = rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= recent).groupBy("nameDest").agg(
        F.sort_array(F.collect_list(F.struct("step", "tx_id", "amount"))).alias("recent")
    )
    in_order = F.transform("recent", lambda r: F.struct(r["tx_id"].alias("tx_id"), r["step"].alias("step"), r["amount"].alias("amount")))
    return totals.join(last, "nameDest").select(F.col("nameDest").alias("name_dest"), "rows", "total", "largest", "last_step", in_order.alias("recent"))


def merge_states(old: DataFrame, new: DataFrame, recent: int = RECENT) -> DataFrame:
    """States of two spans of time, the second after the first, as one."""
    o, n = old.alias("o"), new.alias("n")
    none = F.array().cast(old.schema["recent"].dataType)
    items = F.concat(F.coalesce("o.recent", none), F.coalesce("n.recent", none))
    return o.join(n, F.col("o.name_dest") == F.col("n.name_dest"), "full").select(
        F.coalesce("o.name_dest", "n.name_dest").alias("name_dest"),
        (F.coalesce("o.rows", F.lit(0)) + F.coalesce("n.rows", F.lit(0))).alias("rows"),
        (F.coalesce("o.total", F.lit(0.0)) + F.coalesce("n.total", F.lit(0.0))).alias("total"),
        F.greatest("o.largest", "n.largest").alias("largest"),
        F.greatest("o.last_step", "n.last_step").alias("last_step"),
        F.slice(items, F.greatest(F.size(items) - recent + 1, F.lit(1)), recent).alias("recent"),
    )


def _save(spark: SparkSession, state_dir: str, day: int, states: DataFrame) -> DataFrame:
    """Stores states as covering all days up to ``day``; they count only once they are written whole."""
    path = os.path.join(state_dir, f"day-{day:09d}-{time.time_ns():020d}")
    states.write.parquet(path)
    mark_complete(spark, path)
    return spark.read.schema(states.schema).parquet(path)


def apply_day(spark: SparkSession, state_dir: str, day: int, batch: DataFrame) -> DataFrame:
    """The saved states brought up to date with the transfers of ``day``.

    A day that the saved states cover already is not added again.
    """
    saved = latest_run(spark, state_dir)
    new = payee_states(batch)
    if saved is None:
        return _save(spark, state_dir, day, new)
    old = spark.read.schema(new.schema).parquet(saved)
    covered = int(os.path.basename(saved).split("-")[1])
    return old if day <= covered else _save(spark, state_dir, day, merge_states(old, new))


def payee_state_update(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Saves the payees' states as of the day before the newest, then applies the newest day to them.

    With a ``state_dir`` that already holds states, only days after those it covers are read.
    """
    state_dir = state_dir or run_dir(spark, "payee_state_update")
    rows = modelled_transfers(spark, data_dir, ["step", "amount", "nameDest"])
    day = F.ceil(F.col("step") / 24)
    newest = rows.agg(F.max(day)).first()[0]
    if newest is None:
        return payee_states(rows)
    if latest_run(spark, state_dir) is None:
        _save(spark, state_dir, newest - 1, payee_states(rows.where(day < newest)))
    return apply_day(spark, state_dir, newest, rows.where(day == newest))


PAYEE_STATE_UPDATE_SQL = """
WITH t AS (SELECT DISTINCT ON (tx_id) * FROM transfers WHERE type IN ('TRANSFER', 'CASH_OUT'))
SELECT nameDest AS name_dest, count(*) AS rows, sum(amount) AS total, max(amount) AS largest, max(step) AS last_step,
       list({'tx_id': tx_id, 'step': step, 'amount': amount} ORDER BY step, tx_id)[-13:] AS recent
FROM t GROUP BY nameDest
"""


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def _component(k: int):
    return lambda v: v[k]


def payee_history_summary(
    spark: SparkSession, data_dir: str, gap_weights: tuple[float, float, float, float] = (1.0, 1.0, 1.0, 1.0), n: int = RECENT
) -> DataFrame:
    """Each transfer's payee history of up to ``n`` rows, itself included, as one attention-weighted vector.

    A row's vector holds its amount and type, its sinusoidal place in the window and
    ``gap_weights`` times the hours since the payee's previous transfer.  The weights are
    the softmax of each row's scaled dot product with the newest row.
    """
    rows = modelled_transfers(spark, data_dir, ["step", "type", "amount", "nameDest"])
    fields = {"a": F.least(F.col("amount") / 10000, F.lit(1.0)), "t": (F.col("type") == "TRANSFER").cast("double"), "s": F.col("step")}
    item = F.struct(*[c.alias(k) for k, c in fields.items()])
    # One row more than the window, so that its oldest row knows its gap.
    x = with_carry(blocks(rows, TRANSFER_SPEC), TRANSFER_SPEC, [], [], "step", fields, n)
    x = x.withColumn("_own", F.collect_list(item).over(block_window(TRANSFER_SPEC).rowsBetween(-n, 0)))
    x = x.select("tx_id", F.concat(carried_items(n), "_own").alias("_e"))
    x = x.select("tx_id", F.transform("_e", lambda e, i: F.struct(
        e["a"].alias("a"), e["t"].alias("t"), F.coalesce(e["s"] - F.get("_e", i - 1)["s"], F.lit(0)).alias("gap"))).alias("_e"))
    x = x.select("tx_id", F.slice("_e", F.greatest(F.size("_e") - n + 1, F.lit(1)), n).alias("_e"))

    def vector(e: Column, p: Column) -> Column:
        parts = [e["a"] + F.sin(p), e["t"] + F.cos(p), F.sin(p / 100), F.cos(p / 100)]
        return F.array(*[part + F.lit(float(w)) * e["gap"] / 720 for part, w in zip(parts, gap_weights)])

    x = x.select("tx_id", F.transform("_e", vector).alias("_x"))
    x = x.withColumn("_s", F.transform("_x", lambda v: _dot(v, F.element_at("_x", -1)) / 2))
    x = x.withColumn("_w", F.transform("_s", lambda s: F.exp(s - F.array_max("_s"))))
    x = x.withColumn("_sum", F.aggregate("_w", F.lit(0.0), lambda a, w: a + w))
    x = x.withColumn("weights", F.transform("_w", lambda w: w / F.col("_sum")))
    summary = F.array(*[_dot(F.col("weights"), F.transform("_x", _component(k))) for k in range(4)])
    return x.select("tx_id", F.size("_x").alias("length"), "weights", summary.alias("summary"))
