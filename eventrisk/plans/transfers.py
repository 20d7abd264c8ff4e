"""Mobile-money transfer jobs: profiling, structuring signals, mule pairs, features and context windows.

Kept rows are the distinct transfers (rows equal in tx_id are copies).  The
modelled rows are the TRANSFER and CASH_OUT types, ordered per payee
(nameDest) by step then tx_id.  Payee histories are heavily skewed (one
account receives about a tenth of all rows), so the ordered features use the
blocked scan of ``velocity_features`` and ``context_features``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions import ratio_or_null, ratio_or_zero
from eventrisk.operators.clean import dedupe_report, dedupe_rows
from eventrisk.operators.history import context_features, places_in_history, velocity_features
from eventrisk.operators.spec import TRANSFER_SPEC
from eventrisk.operators.split import split_entities
from eventrisk.session import run_dir
from eventrisk.sources.sinks import read_split, write_partitioned, write_report
from eventrisk.sources.tables import read_table

MODELLED_TYPES = ["TRANSFER", "CASH_OUT"]
# Transaction types in the fixed order that gives each its integer code (0-based).
TYPE_CODES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
LIMIT = 10000.0

_KEPT_CTE = """
WITH t AS (SELECT DISTINCT * FROM transfers)
"""

_MODELLED_CTE = """
WITH t AS (SELECT DISTINCT * FROM transfers),
k AS (SELECT * FROM t WHERE type IN ('TRANSFER', 'CASH_OUT')),
v AS (
    SELECT *, (row_number() OVER w - 1)::INT AS prior_count,
           coalesce(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_sum,
           coalesce(max(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_max,
           coalesce(sum(amount) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS recent_sum,
           (count(amount) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))::INT AS recent_count,
           coalesce(step - lag(step) OVER w, 0)::INT AS gap
    FROM k WINDOW w AS (PARTITION BY nameDest ORDER BY step, tx_id)
), f AS (
    SELECT *, (recent_sum >= 10000 AND prior_max < 10000 AND prior_count > 0)::INT AS signal FROM v
), acc AS (
    SELECT nameDest, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || nameDest), 1, 15))::BIGINT, nameDest) - 1 AS r,
           count(*) OVER () AS a
    FROM (SELECT DISTINCT nameDest FROM k)
), sp AS (
    SELECT nameDest, CASE WHEN r < (a * 7) // 10 THEN 'train' WHEN r < (a * 7) // 10 + (a * 3) // 20 THEN 'val' ELSE 'test' END AS split
    FROM acc
)
"""


def _distinct(t: DataFrame, columns: list[str] | None) -> DataFrame:
    """One row per transfer.

    Rows equal in tx_id are whole copies, so removing duplicates of any
    projection that keeps tx_id leaves exactly one row per transfer.  Naming
    the columns a job needs lets the scan read only those and the dedupe
    shuffle carry only those.
    """
    if columns is not None:
        t = t.select(*dict.fromkeys(["tx_id", *columns]))
    return dedupe_rows(t, ["tx_id"])


def kept_transfers(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct transfers of every type, with all columns or only ``columns`` (plus tx_id)."""
    return _distinct(read_table(spark, data_dir, "transfers"), columns)


def modelled_transfers(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct TRANSFER and CASH_OUT rows; the type filter reaches the Parquet scan."""
    t = read_table(spark, data_dir, "transfers").where(F.col("type").isin(MODELLED_TYPES))
    return _distinct(t, columns)


def transfer_features(spark: SparkSession, data_dir: str, n: int = 6, limit: float = LIMIT) -> DataFrame:
    """Modelled rows with balance errors, limit ratio, velocity features, signal and account split."""
    t = modelled_transfers(spark, data_dir)
    payees = read_table(spark, data_dir, "transfers").where(F.col("type").isin(MODELLED_TYPES)).select("nameDest")  # copies add no payee
    t = t.withColumns({
        "error_orig": F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig"),
        "error_dest": F.col("oldbalanceDest") + F.col("amount") - F.col("newbalanceDest"),
        "amount_ratio": F.col("amount") / F.lit(limit),
    })
    feats = velocity_features(t, TRANSFER_SPEC, n=n, limit=limit, order_col="step")
    return split_entities(feats, "nameDest", population=payees)


FEATURE_COLUMNS = [
    "tx_id", "name_dest", "step", "split", "error_orig", "error_dest", "amount_ratio", "prior_count", "prior_sum",
    "prior_max", "recent_sum", "recent_count", "signal", "label",
]
SCALED_FEATURES = [
    "error_orig", "error_dest", "amount_ratio", "prior_count", "prior_sum", "prior_max", "recent_sum", "recent_count",
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "step",
]


def training_statistics(train: DataFrame, cols: list[str], ddof: int = 1) -> DataFrame:
    """One row per feature: training mean and deviation (sample when ddof=1), a zero or missing deviation as 1."""
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), std(c).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.when(F.col(f"s_{c}").isNull() | (F.col(f"s_{c}") == 0), F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("std"))
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def transfer_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mobile-money preprocessing, written by split with its fitted statistics.

    Writes: rows and positives before and after dedupe, the feature table
    partitioned by split, training mean and sample deviation per numeric
    feature, and the half-inverse positive weight (capped at 50) of training rows.
    """
    out_dir = out_dir or run_dir(spark, "transfer_feature_build")
    write_report(dedupe_report(read_table(spark, data_dir, "transfers"), "isFraud"), os.path.join(out_dir, "dedupe_report"))
    feats = transfer_features(spark, data_dir)
    table = feats.select(
        "tx_id", F.col("nameDest").alias("name_dest"), "step", "split", "error_orig", "error_dest", "amount_ratio",
        "prior_count", "prior_sum", "prior_max", "recent_sum", "recent_count", "signal",
        F.col("isFraud").cast("tinyint").alias("label"), "type", "amount", "oldbalanceOrg", "newbalanceOrig",
        "oldbalanceDest", "newbalanceDest",
    )
    path = write_partitioned(table, os.path.join(out_dir, "features"))
    stored = spark.read.parquet(path)
    train = stored.where(F.col("split") == "train")
    write_report(training_statistics(train, SCALED_FEATURES, ddof=1), os.path.join(out_dir, "train_statistics"))
    weight = train.agg(
        F.least(F.count(F.lit(1)) / F.greatest(F.count_if(F.col("label") == 1), F.lit(1)) / 2, F.lit(50.0)).alias("positive_weight")
    )
    write_report(weight, os.path.join(out_dir, "positive_weight"))
    return stored.select(*FEATURE_COLUMNS)


TRANSFER_FEATURE_BUILD_SQL = _MODELLED_CTE + """
SELECT tx_id, f.nameDest AS name_dest, step, sp.split, oldbalanceOrg - amount - newbalanceOrig AS error_orig,
       oldbalanceDest + amount - newbalanceDest AS error_dest, amount / 10000 AS amount_ratio, prior_count, prior_sum,
       prior_max, recent_sum, recent_count, signal, isFraud AS label
FROM f JOIN sp USING (nameDest)
"""


def structuring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payee: modelled rows, structuring signals and signals on true frauds."""
    t = modelled_transfers(spark, data_dir, ["step", "amount", "nameDest", "isFraud"])
    f = velocity_features(t, TRANSFER_SPEC, n=6, limit=LIMIT)
    return f.groupBy(F.col("nameDest").alias("name_dest")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("signal") == 1).cast("bigint").alias("signals"),
        F.count_if((F.col("signal") == 1) & (F.col("isFraud") == 1)).cast("bigint").alias("hits"),
    )


STRUCTURING_HITS_SQL = _MODELLED_CTE + """
SELECT nameDest AS name_dest, count(*) AS events, count(*) FILTER (WHERE signal = 1) AS signals,
       count(*) FILTER (WHERE signal = 1 AND isFraud = 1) AS hits
FROM f GROUP BY nameDest
"""


CONTEXT_COLUMNS = ["step", "type", "amount", "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud"]


def _context_fields() -> dict:
    codes = F.array(*[F.lit(c) for c in TYPE_CODES])
    return {
        "kind": (F.array_position(codes, F.col("type")) - 1).cast("int"),
        "amount": F.col("amount"),
        "gap": F.col("gap").cast("int"),
        "old_balance": F.col("oldbalanceDest"),
        "new_balance": F.col("newbalanceDest"),
    }


def payee_contexts(t: DataFrame, n: int) -> DataFrame:
    """Modelled rows after a payee's first, with ``context`` (the payee's ``n`` rows before, oldest first) and ``length``.

    One row more than needed is looked up, so that the oldest one's gap follows from it.
    """
    looked_up = context_features(t, TRANSFER_SPEC, _context_fields() | {"gap": F.col("step")}, n + 1)

    def with_gap(row, i):
        return row.withField("gap", F.coalesce(row["gap"] - F.get("context", i - 1)["gap"], F.lit(0)).cast("int"))

    last = F.slice(F.transform("context", with_gap), F.greatest(F.size("context") - n + 1, F.lit(1)), n)
    return looked_up.withColumn("context", last).withColumn("length", F.size("context").cast("int"))


def transfer_context_windows(spark: SparkSession, data_dir: str, n: int = 13, out_dir: str | None = None) -> DataFrame:
    """For each modelled row after a payee's first: the payee's previous ``n`` rows, the row's label and split.

    Writes the windows partitioned by split, reads them back (a missing or
    empty split is an error) and saves training z-score statistics of amount,
    gap and both balances (sample deviation, zero as 1).
    """
    out_dir = out_dir or run_dir(spark, "transfer_context_windows")
    t = modelled_transfers(spark, data_dir, CONTEXT_COLUMNS)
    ctx = split_entities(payee_contexts(t, n), "nameDest", population=t)
    table = ctx.select(
        "tx_id", F.col("nameDest").alias("name_dest"), "context", "length", F.col("isFraud").cast("tinyint").alias("label"), "split"
    )
    path = write_partitioned(table, os.path.join(out_dir, "windows"))
    parts = [read_split(spark, path, s) for s in ("train", "val", "test")]
    train_rows = split_entities(places_in_history(t, TRANSFER_SPEC), "nameDest", population=t).where(F.col("split") == "train").select(
        "amount", "gap", F.col("oldbalanceDest").alias("old_balance"), F.col("newbalanceDest").alias("new_balance")
    )
    write_report(training_statistics(train_rows, ["amount", "gap", "old_balance", "new_balance"], ddof=1),
                 os.path.join(out_dir, "train_statistics"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tx_id", "name_dest", "context", "length", "label", "split")


TRANSFER_CONTEXT_WINDOWS_SQL = _MODELLED_CTE + """
, c AS (
    SELECT tx_id, nameDest,
           list({'kind': (list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], type) - 1)::INT,
                 'amount': amount, 'gap': gap, 'old_balance': oldbalanceDest, 'new_balance': newbalanceDest})
               OVER (PARTITION BY nameDest ORDER BY step, tx_id ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS context,
           isFraud AS label
    FROM f
)
SELECT tx_id, c.nameDest AS name_dest, context, len(context)::INT AS length, label, sp.split
FROM c JOIN sp USING (nameDest) WHERE len(context) > 0
"""


def context_channel_stats(spark: SparkSession, data_dir: str, n: int = 13) -> DataFrame:
    """Min, max, mean and population deviation per channel of the left-padded context windows.

    Computed without materialising the windows: a row at 0-based position k of
    a payee with c rows appears in min(n, c-1-k) windows, and the payee's
    windows hold sum over j=1..c-1 of (n - min(n, j)) padding zeros.  So one
    weighted aggregation over the rows gives the same statistics as one over
    the n-times-larger padded windows.
    """
    x = places_in_history(modelled_transfers(spark, data_dir, CONTEXT_COLUMNS), TRANSFER_SPEC)
    mult = F.least(F.lit(n), F.col("entity_rows") - 1 - F.col("prior_count")).cast("double")
    j_max = F.least(F.lit(n - 1), F.col("entity_rows") - 1)
    # sum_{j=1}^{m} (n - j) = m*n - m(m+1)/2, counted once per payee (on its first row)
    pad = F.when(F.col("prior_count") == 0, j_max * n - j_max * (j_max + 1) / 2).otherwise(F.lit(0)).cast("double")
    fields = _context_fields()
    aggs = [F.sum(pad).alias("_pad")]
    for name in ("kind", "amount", "gap", "old_balance", "new_balance"):
        v = fields[name].cast("double")
        has = v.isNotNull() & (mult > 0)
        aggs += [
            F.sum(F.when(has, mult)).alias(f"_n_{name}"),
            F.sum(F.when(has, mult * v)).alias(f"_s_{name}"),
            F.sum(F.when(has, mult * v * v)).alias(f"_q_{name}"),
            F.min(F.when(has, v)).alias(f"_lo_{name}"),
            F.max(F.when(has, v)).alias(f"_hi_{name}"),
        ]
    wide = x.agg(*aggs)
    rows = []
    for name in ("kind", "amount", "gap", "old_balance", "new_balance"):
        cnt = F.coalesce(F.col(f"_n_{name}"), F.lit(0.0)) + F.coalesce(F.col("_pad"), F.lit(0.0))
        mean = F.coalesce(F.col(f"_s_{name}"), F.lit(0.0)) / cnt
        var = F.coalesce(F.col(f"_q_{name}"), F.lit(0.0)) / cnt - mean * mean
        has_pad = F.col("_pad") > 0
        lo = F.when(has_pad, F.least(F.col(f"_lo_{name}"), F.lit(0.0))).otherwise(F.col(f"_lo_{name}"))
        hi = F.when(has_pad, F.greatest(F.col(f"_hi_{name}"), F.lit(0.0))).otherwise(F.col(f"_hi_{name}"))
        rows.append(F.struct(F.lit(name).alias("channel"), lo.alias("min"), hi.alias("max"),
                             F.when(cnt > 0, mean).alias("mean"), F.when(cnt > 0, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std")))
    return wide.select(F.inline(F.array(*rows)))


CONTEXT_CHANNEL_STATS_SQL = _MODELLED_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY nameDest ORDER BY step, tx_id) AS rn FROM f),
win AS (SELECT tx_id, nameDest, rn FROM r WHERE rn > 1),
elems AS (
    SELECT (list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], p.type) - 1)::DOUBLE AS kind,
           p.amount, p.gap::DOUBLE AS gap, p.oldbalanceDest AS old_balance, p.newbalanceDest AS new_balance
    FROM win JOIN r p ON p.nameDest = win.nameDest AND p.rn BETWEEN win.rn - 13 AND win.rn - 1
    UNION ALL
    SELECT 0, 0, 0, 0, 0 FROM win, range(13) g(i) WHERE g.i < 13 - least(win.rn - 1, 13)
), long AS (UNPIVOT elems ON kind, amount, gap, old_balance, new_balance INTO NAME channel VALUE v)
SELECT channel, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS std FROM long GROUP BY channel
"""


def table_profile(spark: SparkSession, data_dir: str, table: str = "transfers") -> DataFrame:
    """Row count and, per column, type, nulls, distinct non-null values and min and max as exact text.

    Each column is grouped by its own values, so each is read once and only its distinct values are shuffled.
    """
    df = read_table(spark, data_dir, table)
    profiles = []
    for c in df.columns:
        values = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        profiles.append(values.agg(
            F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("v").alias("distinct"), F.min("v").cast("string").alias("min_value"), F.max("v").cast("string").alias("max_value"),
        ))
    return reduce(DataFrame.unionAll, profiles)


def type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of transfers per type, among all rows and among fraud rows."""
    t = kept_transfers(spark, data_dir, ["type", "isFraud"])
    per = t.groupBy("type").agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("isFraud") == 1).alias("_fraud"))
    long = per.select("type", F.inline(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("_all").alias("rows")),
        F.struct(F.lit("fraud").alias("scope"), F.col("_fraud").alias("rows")),
    ))).where(F.col("rows") > 0)
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy("scope"))
    return long.select("scope", "type", F.col("rows").cast("bigint"), (100.0 * F.col("rows") / total).alias("pct"))


TYPE_VALUE_COUNTS_SQL = _KEPT_CTE + """
, s AS (SELECT 'all' AS scope, type FROM t UNION ALL SELECT 'fraud', type FROM t WHERE isFraud = 1)
SELECT scope, type, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS pct FROM s GROUP BY scope, type
"""


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type by fraud label counts, zero filled, with the fraud rate."""
    t = kept_transfers(spark, data_dir, ["type", "isFraud"])
    out = t.groupBy("type").agg(
        F.count_if(F.col("isFraud") == 0).cast("bigint").alias("clean"), F.count_if(F.col("isFraud") == 1).cast("bigint").alias("fraud")
    )
    return out.withColumn("fraud_rate", ratio_or_null("fraud", F.col("clean") + F.col("fraud")))


FRAUD_BY_TYPE_SQL = _KEPT_CTE + """
SELECT type, count(*) FILTER (WHERE isFraud = 0) AS clean, count(*) FILTER (WHERE isFraud = 1) AS fraud,
       count(*) FILTER (WHERE isFraud = 1) / nullif(count(*) FILTER (WHERE isFraud IN (0, 1)), 0) AS fraud_rate
FROM t GROUP BY type
"""


def earliest_frauds(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The first ``k`` fraud transfers by step then tx_id (a top-k report)."""
    t = kept_transfers(spark, data_dir, ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]).where(F.col("isFraud") == 1)
    top = t.orderBy("step", "tx_id").limit(k).select("tx_id", "step", "type", "amount", "nameOrig", "nameDest")
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy("step", "tx_id")).cast("int")).select(
        "rank", "tx_id", "step", "type", "amount", "nameOrig", "nameDest"
    )


EARLIEST_FRAUDS_SQL = _KEPT_CTE + """
SELECT (row_number() OVER (ORDER BY step, tx_id))::INT AS rank, tx_id, step, type, amount, nameOrig, nameDest
FROM t WHERE isFraud = 1 ORDER BY step, tx_id LIMIT 6
"""


def limit_breakdown(spark: SparkSession, data_dir: str, limit: float = LIMIT) -> DataFrame:
    """Positives below and at or above the limit, and the recall of the existing rule flag."""
    t = kept_transfers(spark, data_dir, ["amount", "isFraud", "isFlaggedFraud"])
    pos = F.col("isFraud") == 1
    out = t.agg(
        F.count_if(pos).cast("bigint").alias("positives"),
        F.count_if(pos & (F.col("amount") < limit)).cast("bigint").alias("below"),
        F.count_if(pos & (F.col("amount") >= limit)).cast("bigint").alias("at_or_above"),
        F.count_if(F.col("isFlaggedFraud") == 1).cast("bigint").alias("flagged"),
        F.count_if(pos & (F.col("isFlaggedFraud") == 1)).cast("bigint").alias("flagged_true"),
    )
    return out.withColumn("flag_recall", ratio_or_zero("flagged_true", "positives"))


LIMIT_BREAKDOWN_SQL = _KEPT_CTE + """
SELECT count(*) FILTER (WHERE isFraud = 1) AS positives, count(*) FILTER (WHERE isFraud = 1 AND amount < 10000) AS below,
       count(*) FILTER (WHERE isFraud = 1 AND amount >= 10000) AS at_or_above,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS flagged,
       count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS flagged_true,
       coalesce(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) / nullif(count(*) FILTER (WHERE isFraud = 1), 0), 0) AS flag_recall
FROM t
"""

CENSUS_QS = [0.5, 0.75, 0.9, 0.95, 0.99]


def payee_history_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long payee histories are, and the window length they suggest (floor of p90)."""
    per = kept_transfers(spark, data_dir, ["nameDest"]).groupBy("nameDest").agg(F.count(F.lit(1)).alias("c"))
    out = per.agg(
        F.count(F.lit(1)).cast("bigint").alias("payees"),
        F.avg((F.col("c") > 1).cast("double")).alias("multi_share"),
        F.percentile("c", CENSUS_QS).alias("_q"),
        F.max("c").cast("bigint").alias("max_rows"),
    )
    return out.select(
        "payees", "multi_share", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(CENSUS_QS)],
        "max_rows", F.floor(F.col("_q")[2]).cast("int").alias("suggested_window"),
    )


PAYEE_HISTORY_CENSUS_SQL = _KEPT_CTE + """
, per AS (SELECT nameDest, count(*) AS c FROM t GROUP BY nameDest)
SELECT count(*) AS payees, avg((c > 1)::DOUBLE) AS multi_share, quantile_cont(c, 0.5) AS p50, quantile_cont(c, 0.75) AS p75,
       quantile_cont(c, 0.9) AS p90, quantile_cont(c, 0.95) AS p95, quantile_cont(c, 0.99) AS p99, max(c) AS max_rows,
       floor(quantile_cont(c, 0.9))::INT AS suggested_window
FROM per
"""


def mixed_label_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payees carrying both labels, and history length by whether a payee has any fraud."""
    per = kept_transfers(spark, data_dir, ["nameDest", "isFraud"]).groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("c"), F.max("isFraud").cast("int").alias("any_fraud"), F.min("isFraud").alias("_lo")
    )
    out = per.groupBy("any_fraud").agg(
        F.count(F.lit(1)).cast("bigint").alias("payees"),
        F.avg("c").alias("mean_rows"),
        F.percentile("c", 0.5).alias("median_rows"),
        F.count_if((F.col("_lo") == 0) & (F.col("any_fraud") == 1)).cast("bigint").alias("mixed"),
    )
    return out.withColumn("mixed_share", ratio_or_zero("mixed", "payees"))


MIXED_LABEL_PAYEES_SQL = _KEPT_CTE + """
, per AS (SELECT nameDest, count(*) AS c, max(isFraud)::INT AS any_fraud, min(isFraud) AS lo FROM t GROUP BY nameDest)
SELECT any_fraud, count(*) AS payees, avg(c) AS mean_rows, quantile_cont(c, 0.5) AS median_rows,
       count(*) FILTER (WHERE lo = 0 AND any_fraud = 1) AS mixed,
       count(*) FILTER (WHERE lo = 0 AND any_fraud = 1) / count(*) AS mixed_share
FROM per GROUP BY any_fraud
"""


def drain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs each balance-emptying TRANSFER with CASH_OUT rows of the same step and amount.

    An equi-join on (step, amount); adaptive execution splits a skewed key.
    """
    t = kept_transfers(spark, data_dir)
    drains = t.where(
        (F.col("type") == "TRANSFER") & (F.col("amount") > 0) & (F.col("amount") == F.col("oldbalanceOrg")) & (F.col("newbalanceOrig") == 0)
    ).select(F.col("tx_id").alias("transfer_tx_id"), "step", "amount", F.col("nameDest").alias("_dest"), F.col("isFraud").alias("_f1"))
    cash = t.where(F.col("type") == "CASH_OUT").select(
        F.col("tx_id").alias("cashout_tx_id"), "step", "amount", F.col("nameOrig").alias("_orig"), F.col("isFraud").alias("_f2")
    )
    pairs = drains.join(cash, ["step", "amount"])
    return pairs.select(
        "transfer_tx_id", "cashout_tx_id", "step", "amount", (F.col("_orig") == F.col("_dest")).alias("same_account"),
        ((F.col("_f1") == 1) & (F.col("_f2") == 1)).alias("both_fraud"),
    )


DRAIN_PAIRS_SQL = _KEPT_CTE + """
SELECT a.tx_id AS transfer_tx_id, b.tx_id AS cashout_tx_id, a.step, a.amount, b.nameOrig = a.nameDest AS same_account,
       a.isFraud = 1 AND b.isFraud = 1 AS both_fraud
FROM t a JOIN t b ON a.step = b.step AND a.amount = b.amount
WHERE a.type = 'TRANSFER' AND a.amount > 0 AND a.amount = a.oldbalanceOrg AND a.newbalanceOrig = 0 AND b.type = 'CASH_OUT'
"""


def approx_payee_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of rows per payee and of amounts, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per task (rank error about
    1/accuracy), so it suits tables far too large for exact percentiles.
    """
    t = kept_transfers(spark, data_dir, ["nameDest", "amount"])
    per = t.groupBy("nameDest").agg(F.count(F.lit(1)).cast("double").alias("v"))
    qs = CENSUS_QS
    a = per.agg(F.percentile_approx("v", qs, accuracy).alias("_q")).select(F.lit("rows_per_payee").alias("measure"), "_q")
    b = t.agg(F.percentile_approx("amount", qs, accuracy).alias("_q")).select(F.lit("amount").alias("measure"), "_q")
    both = a.unionByName(b)
    return both.select("measure", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("value")))).select(
        "measure", F.col("q").cast("double"), F.col("value").cast("double")
    )


def hot_payee_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Payees holding at least ``min_share`` of the modelled rows, with their fraud rate.

    One payee can receive a large share of all transfers; its ordered history
    then decides how long the per-payee scans take.  For each such payee:
    rows, share of all modelled rows, frauds and fraud rate.  The total row count is
    one scalar, so the per-payee table is filtered without a global window.
    """
    per = modelled_transfers(spark, data_dir, ["nameDest", "isFraud"]).groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("isFraud") == 1).alias("frauds")
    )
    total = per.agg(F.sum("rows")).first()[0] or 0
    return per.where(F.col("rows") >= F.lit(min_share * total)).select(
        F.col("nameDest").alias("name_dest"),
        F.col("rows").cast("bigint"),
        ratio_or_null("rows", F.lit(total)).alias("share"),
        F.col("frauds").cast("bigint"),
        ratio_or_null("frauds", "rows").alias("fraud_rate"),
    )


HOT_PAYEE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers WHERE type IN ('TRANSFER', 'CASH_OUT')),
per AS (SELECT nameDest, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS frauds FROM t GROUP BY nameDest),
tot AS (SELECT count(*) AS n FROM t)
SELECT nameDest AS name_dest, rows, rows / n AS share, frauds, frauds / rows AS fraud_rate
FROM per, tot
WHERE rows >= 0.01 * n
"""
