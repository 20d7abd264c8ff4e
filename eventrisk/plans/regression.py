"""Regression jobs on line items: least squares, early-stopped gradient descent and a small network.

Least squares and gradient descent need only second moments of the data, so
each is one aggregation over the table followed by arithmetic on a handful of
numbers; every descent epoch follows exactly from those moments.  The network
needs real passes: each epoch sums gradients over the cached inputs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.encode import zscore
from eventrisk.operators.regressor import Network, fit_regressor
from eventrisk.sources.tables import read_table


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of extended price on quantity and discount, with its MSE and R squared."""
    li = read_table(spark, data_dir, "lineitem").select("l_extendedprice", "l_quantity", "l_discount").dropna()
    y, x1, x2 = F.col("l_extendedprice"), F.col("l_quantity"), F.col("l_discount")
    m = li.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"), F.covar_pop(x1, x2).alias("c12"),
        F.covar_pop(x1, y).alias("c1y"), F.covar_pop(x2, y).alias("c2y"), F.var_pop(y).alias("vy"),
    ).first()
    det = m["v1"] * m["v2"] - m["c12"] ** 2
    if m["n"] == 0 or det == 0:
        b1 = b2 = a = None
    else:
        b1 = (m["c1y"] * m["v2"] - m["c2y"] * m["c12"]) / det
        b2 = (m["c2y"] * m["v1"] - m["c1y"] * m["c12"]) / det
        a = m["my"] - b1 * m["m1"] - b2 * m["m2"]
    if a is None:
        return spark.createDataFrame([(None, None, None, None, None, int(m["n"]))],
                                     "intercept double, coef_quantity double, coef_discount double, mse double, r2 double, rows bigint")
    pred = F.lit(a) + F.lit(b1) * x1 + F.lit(b2) * x2
    err = li.agg(F.avg((y - pred) * (y - pred)).alias("mse")).first()["mse"]
    r2 = 1 - err / m["vy"] if m["vy"] else None
    return spark.createDataFrame([(a, b1, b2, err, r2, int(m["n"]))],
                                 "intercept double, coef_quantity double, coef_discount double, mse double, r2 double, rows bigint")


LINEAR_FIT_SQL = """
WITH d AS (SELECT l_extendedprice AS y, l_quantity AS x1, l_discount AS x2 FROM lineitem
           WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_discount IS NOT NULL),
m AS (
    SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, var_pop(x1) AS v1, var_pop(x2) AS v2, covar_pop(x1, x2) AS c12,
           covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, var_pop(y) AS vy FROM d
), c AS (
    SELECT *, (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) AS b1, (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) AS b2 FROM m
), f AS (SELECT *, my - b1 * m1 - b2 * m2 AS a FROM c)
SELECT a AS intercept, b1 AS coef_quantity, b2 AS coef_discount, avg((y - (a + b1 * x1 + b2 * x2)) ^ 2) AS mse,
       1 - avg((y - (a + b1 * x1 + b2 * x2)) ^ 2) / max(vy) AS r2, max(n) AS rows
FROM d, f GROUP BY a, b1, b2
"""


def regression_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and R squared of the price line on the rows it was fitted to, and on rows held out from the fit.

    The held-out rows are those of every fifth order.  Two passes: one for the moments of both fits, one
    for both errors.  Where several lines fit equally well, the one of smallest coefficients is taken.
    """
    names = ["l_quantity", "l_discount", "l_extendedprice"]
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", *names).dropna(subset=names)
    fifth = F.col("l_orderkey") % 5 == 0
    runs = {"in_sample": (F.lit(True), F.lit(True)), "held_out": (~fifth, fifth)}
    aggs = []
    for run, (fit, _) in runs.items():
        x = [F.when(fit, F.col(c)) for c in names]
        aggs += [F.count_if(fit).alias(f"{run}_n"), *[F.avg(c).alias(f"{run}_m{i}") for i, c in enumerate(x)]]
        aggs += [F.covar_pop(x[i], x[j]).alias(f"{run}_c{i}{j}") for i in range(2) for j in range(i, 3)]
    m = li.agg(*aggs).first()
    price, aggs = F.col("l_extendedprice"), []
    for run, (_, measured) in runs.items():
        error = F.lit(None).cast("double")
        if m[f"{run}_n"]:
            c = {k: m[f"{run}_c{k}"] for k in ("00", "01", "02", "11", "12")}
            slopes = np.linalg.pinv([[c["00"], c["01"]], [c["01"], c["11"]]], hermitian=True) @ [c["02"], c["12"]]
            line = sum((float(b) * (F.col(x) - m[f"{run}_m{i}"]) for i, (b, x) in enumerate(zip(slopes, names))), F.lit(m[f"{run}_m2"]))
            error = F.pow(price - line, F.lit(2))
        aggs += [F.count_if(measured).alias(f"{run}_n"), F.avg(F.when(measured, error)).alias(f"{run}_mse"),
                 F.var_pop(F.when(measured, price)).alias(f"{run}_var")]
    s = li.agg(*aggs).first()
    rows = []
    for run in runs:
        mse, var = s[f"{run}_mse"], s[f"{run}_var"]
        rows.append((run, m[f"{run}_n"], s[f"{run}_n"], mse, 1 - mse / var if var and mse is not None else None))
    return spark.createDataFrame(rows, "run string, fit_rows bigint, scored_rows bigint, mse double, r2 double")


REGRESSION_METRICS_BY_RUN_SQL = """
WITH d AS (
    SELECT l_orderkey % 5 = 0 AS fifth, l_extendedprice AS y, l_quantity AS x1, l_discount AS x2 FROM lineitem
    WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_discount IS NOT NULL
), f AS (SELECT 'in_sample' AS run, * FROM d UNION ALL SELECT 'held_out', * FROM d WHERE NOT fifth),
s AS (SELECT 'in_sample' AS run, * FROM d UNION ALL SELECT 'held_out', * FROM d WHERE fifth),
m AS (
    SELECT run, count(*) AS fit_rows, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, var_pop(x1) AS v1, var_pop(x2) AS v2,
           covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y FROM f GROUP BY run
), c AS (
    SELECT *, (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) AS b1, (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) AS b2 FROM m
), e AS (SELECT run, fit_rows, y, (y - my - b1 * (x1 - m1) - b2 * (x2 - m2)) ^ 2 AS e FROM s JOIN c USING (run))
SELECT run, fit_rows, count(*) AS scored_rows, avg(e) AS mse, 1 - avg(e) / var_pop(y) AS r2 FROM e GROUP BY run, fit_rows
"""


def _descent_moments(spark: SparkSession, data_dir: str) -> dict:
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_extendedprice", "l_quantity").dropna(subset=["l_extendedprice", "l_quantity"])
    split = F.when(F.col("l_orderkey") % 5 == 0, F.lit("val")).otherwise(F.lit("train"))
    q, y = F.col("l_quantity"), F.col("l_extendedprice")
    rows = li.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(q).alias("sq"), F.sum(q * q).alias("sqq"), F.sum(y).alias("sy"),
        F.sum(q * y).alias("sqy"), F.sum(y * y).alias("syy"),
    ).collect()
    return {r["split"]: r.asDict() for r in rows}


def linear_descent_early_stop(
    spark: SparkSession, data_dir: str, lr: float = 0.1, patience: int = 50, min_delta: float = 1e-4, max_epochs: int = 5000
) -> DataFrame:
    """Full-batch gradient descent of price on standardised quantity with early stopping on validation MSE.

    Validation rows are those with l_orderkey % 5 = 0.  Every epoch's gradient
    and both losses are functions of per-split second moments, computed in one
    aggregation.  The last row holds the kept (last) weights.
    """
    mo = _descent_moments(spark, data_dir)
    tr = mo.get("train")
    if not tr or tr["n"] == 0:
        return spark.createDataFrame([], "epoch int, train_mse double, val_mse double, a double, b double")
    n = tr["n"]
    mean = tr["sq"] / n
    var = max(tr["sqq"] / n - mean * mean, 0.0)
    std = math.sqrt(var) or 1.0

    def xm(r):
        """n, sum x, sum x^2, sum y, sum xy, sum y^2 of standardised x."""
        k = r["n"]
        sx = (r["sq"] - k * mean) / std
        sxx = (r["sqq"] - 2 * mean * r["sq"] + k * mean * mean) / (std * std)
        sxy = (r["sqy"] - mean * r["sy"]) / std
        return k, sx, sxx, r["sy"], sxy, r["syy"]

    def mse(m, a, b):
        k, sx, sxx, sy, sxy, syy = m
        if k == 0:
            return None
        return (a * a * sxx + 2 * a * b * sx + b * b * k - 2 * a * sxy - 2 * b * sy + syy) / k

    t = xm(tr)
    v = xm(mo["val"]) if "val" in mo else (0, 0, 0, 0, 0, 0)
    a = b = 1.0
    best, since, out = math.inf, 0, []
    for epoch in range(1, max_epochs + 1):
        k, sx, sxx, sy, sxy, _ = t
        ga = 2.0 / k * (a * sxx + b * sx - sxy)
        gb = 2.0 / k * (a * sx + b * k - sy)
        a, b = a - lr * ga, b - lr * gb
        vm = mse(v, a, b)
        out.append((epoch, mse(t, a, b), vm, a, b))
        if vm is not None and vm < best - min_delta:
            best, since = vm, 0
        else:
            since += 1
        if since >= patience:
            break
    return spark.createDataFrame(out, "epoch int, train_mse double, val_mse double, a double, b double")


LINEAR_DESCENT_EARLY_STOP_SQL = """
WITH RECURSIVE d AS (
    SELECT l_extendedprice AS y, l_quantity AS q, CASE WHEN l_orderkey % 5 = 0 THEN 'val' ELSE 'train' END AS split
    FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL
), s AS (SELECT avg(q) AS m, coalesce(nullif(stddev_pop(q), 0), 1) AS sd FROM d WHERE split = 'train'),
x AS (SELECT split, (q - m) / sd AS x, y FROM d, s),
t AS (SELECT count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy, sum(y * y) AS syy FROM x WHERE split = 'train'),
v AS (SELECT count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy, sum(y * y) AS syy FROM x WHERE split = 'val'),
g(epoch, a, b, best, since) AS (
    SELECT 0, 1.0::DOUBLE, 1.0::DOUBLE, 'infinity'::DOUBLE, 0
    UNION ALL
    SELECT epoch + 1, na, nb, CASE WHEN vm < best - 0.0001 THEN vm ELSE best END, CASE WHEN vm < best - 0.0001 THEN 0 ELSE since + 1 END
    FROM (
        SELECT epoch, best, since, na, nb, (na * na * v.sxx + 2 * na * nb * v.sx + nb * nb * v.n - 2 * na * v.sxy - 2 * nb * v.sy + v.syy) / v.n AS vm
        FROM (
            SELECT g.*, g.a - 0.1 * 2.0 / t.n * (g.a * t.sxx + g.b * t.sx - t.sxy) AS na,
                   g.b - 0.1 * 2.0 / t.n * (g.a * t.sx + g.b * t.n - t.sy) AS nb
            FROM g, t WHERE g.since < 50 AND g.epoch < 5000
        ), v
    )
)
SELECT epoch::INT AS epoch, (a * a * t.sxx + 2 * a * b * t.sx + b * b * t.n - 2 * a * t.sxy - 2 * b * t.sy + t.syy) / t.n AS train_mse,
       (a * a * v.sxx + 2 * a * b * v.sx + b * b * v.n - 2 * a * v.sxy - 2 * b * v.sy + v.syy) / v.n AS val_mse, a, b
FROM g, t, v WHERE epoch >= 1
"""


def mlp_regressor(
    spark: SparkSession,
    data_dir: str,
    hidden: tuple[int, ...] = (16, 16),
    activation: str = "relu",
    residual: bool = False,
    epochs: int = 60,
    lr: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Full-batch regression network for extended price on quantity and discount.

    ReLU or leaky ReLU (slope 0.01), optionally in residual blocks with layer normalisation.  Inputs and target
    are standardised with their means and population deviations.  Returns one row per epoch: training MSE (in
    standardised units, before the step) and the number of live hidden units.
    """
    cols = ["l_quantity", "l_discount", "l_extendedprice"]
    li = read_table(spark, data_dir, "lineitem").select(*cols).dropna()
    st = li.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = li.select(*[zscore(c, st[f"m_{c}"], st[f"s_{c}"]).alias(c) for c in cols]).cache()
    net = Network(2, tuple(hidden), 0.01 if activation == "leaky_relu" else 0.0, residual)
    _, history = fit_regressor(z, cols[:2], cols[2], net, epochs, lr, seed)
    z.unpersist()
    return spark.createDataFrame(history, "epoch int, loss double, live_units int")
