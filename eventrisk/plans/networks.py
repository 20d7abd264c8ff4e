"""Accounts tied together by stolen money, and what freezing them early would have saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.clean import dedupe_rows
from eventrisk.operators.graph import components
from eventrisk.session import run_dir
from eventrisk.sources.sinks import materialize, write_table
from eventrisk.sources.tables import read_table

_DAY = 24


def fraud_networks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The network of accounts that fraud ties each account to, what it received and sent, and whether it is a mule.

    Every fraudulent transfer links its payer and its payee; a network is named after its smallest account.  A
    mule both received and sent stolen money.  Writes a table of networks.
    """
    stolen = dedupe_rows(read_table(spark, data_dir, "transfers").where("isFraud = 1")).select("nameOrig", "nameDest", "amount", "step")
    roots = components(stolen.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))).toDF("account", "network")
    side = lambda name, paid: stolen.select(F.col(name).alias("account"), *[F.when(F.lit(paid == c), F.col("amount")).alias(c) for c in ("received", "sent")])
    moved = side("nameDest", "received").unionAll(side("nameOrig", "sent")).groupBy("account").agg(
        F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"), F.coalesce(F.sum("sent"), F.lit(0.0)).alias("sent"),
        ((F.count("received") > 0) & (F.count("sent") > 0)).alias("mule"),
    )
    accounts = materialize(spark, moved.join(roots, "account"), run_dir(spark, "fraud_accounts"))
    networks = accounts.groupBy("network").agg(F.count("*").alias("accounts"), F.count_if("mule").alias("mules"), F.sum("sent").alias("amount"))
    times = stolen.join(roots, F.col("nameOrig") == F.col("account")).groupBy("network").agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"))
    folder = out_dir or run_dir(spark, "fraud_networks")
    networks = materialize(spark, networks.join(times, "network"), folder)
    return accounts.join(networks.select("network", "accounts"), "network").select("account", "network", "accounts", "received", "sent", "mule")


FRAUD_NETWORKS_SQL = """
WITH RECURSIVE k AS (SELECT DISTINCT * FROM transfers WHERE isFraud = 1),
links AS (SELECT nameOrig AS a, nameDest AS b FROM k UNION SELECT nameDest, nameOrig FROM k),
reached AS (SELECT a AS account, a AS other FROM links UNION SELECT r.account, l.b FROM reached r JOIN links l ON l.a = r.other),
named AS (SELECT account, min(other) AS network, count(*) AS accounts FROM reached GROUP BY account),
received AS (SELECT nameDest AS account, sum(amount) AS received FROM k GROUP BY ALL),
sent AS (SELECT nameOrig AS account, sum(amount) AS sent FROM k GROUP BY ALL)
SELECT account, network, accounts, coalesce(received, 0) AS received, coalesce(sent, 0) AS sent,
       received IS NOT NULL AND sent IS NOT NULL AS mule
FROM named LEFT JOIN received USING (account) LEFT JOIN sent USING (account)
"""


def account_freeze_backtest(spark: SparkSession, data_dir: str, threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """What freezing each payee account at its first alert would have stopped, per model and split.

    An account is frozen at its first transfer or cash-out with a score of ``threshold`` or more; that one and
    all later ones are stopped, scored or not.  Writes the frozen accounts with the transaction that froze them.
    """
    kept = dedupe_rows(read_table(spark, data_dir, "transfers").where(F.col("type").isin("TRANSFER", "CASH_OUT")))
    kept = kept.select("tx_id", "step", F.col("nameDest").alias("account"), "amount", F.col("isFraud").cast("int").alias("fraud"))
    scores = dedupe_rows(read_table(spark, data_dir, "transfer_scores")).select("tx_id", "model", "split", "score")
    alert = ~F.isnan("score") & (F.col("score") >= threshold)
    seen = scores.join(kept, "tx_id").groupBy("model", "split", "account").agg(F.min(F.when(alert, F.struct("step", "tx_id"))).alias("frozen_at"))
    seen = materialize(spark, seen, run_dir(spark, "scored_accounts"))
    frozen = seen.where("frozen_at is not null").select("model", "split", "account", "frozen_at.step", "frozen_at.tx_id")
    write_table(frozen, out_dir or run_dir(spark, "account_freeze_backtest"))
    # Accounts meet their rows day by day, so that one with very many rows stays spread.
    kept = kept.withColumn("day", F.floor(F.col("step") / _DAY))
    by_day = kept.select("account", "day").distinct().join(seen, "account")
    rows = kept.join(by_day, ["account", "day"]).withColumn("stopped", F.coalesce(F.struct("step", "tx_id") >= F.col("frozen_at"), F.lit(False)))
    is_fraud = F.col("fraud") == 1
    each = rows.groupBy("model", "split", "account").agg(
        F.max(F.col("frozen_at").isNotNull()).alias("frozen"), F.count_if(is_fraud).alias("frauds"), F.count_if(is_fraud & F.col("stopped")).alias("frauds_stopped"),
        F.sum(F.when(is_fraud & F.col("stopped"), F.col("amount")).otherwise(0.0)).alias("amount_saved"),
        F.sum(F.when(is_fraud & ~F.col("stopped"), F.col("amount")).otherwise(0.0)).alias("amount_lost"),
        F.count_if(~is_fraud & F.col("stopped")).alias("clean_stopped"),
    )
    return each.groupBy("model", "split").agg(
        F.count("*").alias("accounts"), F.count_if("frozen").alias("frozen"), F.count_if(F.col("frozen") & (F.col("frauds") == 0)).alias("wrongly_frozen"),
        *[F.sum(c).alias(c) for c in ("frauds", "frauds_stopped", "amount_saved", "amount_lost", "clean_stopped")],
    )


ACCOUNT_FREEZE_BACKTEST_SQL = """
WITH k AS (SELECT DISTINCT * FROM transfers WHERE type IN ('TRANSFER', 'CASH_OUT')),
s AS (SELECT DISTINCT * FROM transfer_scores),
logged AS (SELECT model, split, nameDest, step, k.tx_id, score IS NOT NULL AND NOT isnan(score) AND score >= 0.5 AS alert FROM s JOIN k USING (tx_id)),
seen AS (SELECT model, split, nameDest, min({'step': step, 'tx_id': tx_id}) FILTER (WHERE alert) AS frozen_at FROM logged GROUP BY ALL),
r AS (
    SELECT seen.*, isFraud, amount, coalesce(step > frozen_at.step OR (step = frozen_at.step AND tx_id >= frozen_at.tx_id), false) AS stopped
    FROM seen JOIN k USING (nameDest)
),
a AS (
    SELECT model, split, nameDest, bool_or(frozen_at IS NOT NULL) AS frozen, sum(isFraud) AS frauds,
           count(*) FILTER (WHERE isFraud = 1 AND stopped) AS frauds_stopped,
           coalesce(sum(amount) FILTER (WHERE isFraud = 1 AND stopped), 0) AS amount_saved,
           coalesce(sum(amount) FILTER (WHERE isFraud = 1 AND NOT stopped), 0) AS amount_lost,
           count(*) FILTER (WHERE isFraud = 0 AND stopped) AS clean_stopped
    FROM r GROUP BY ALL
)
SELECT model, split, count(*) AS accounts, count(*) FILTER (WHERE frozen) AS frozen, count(*) FILTER (WHERE frozen AND frauds = 0) AS wrongly_frozen,
       sum(frauds)::BIGINT AS frauds, sum(frauds_stopped)::BIGINT AS frauds_stopped, sum(amount_saved) AS amount_saved,
       sum(amount_lost) AS amount_lost, sum(clean_stopped)::BIGINT AS clean_stopped
FROM a GROUP BY model, split
"""
