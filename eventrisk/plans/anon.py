"""Jobs over anonymised card transactions (no entity key): dedupe, profiling, preparation and models.

Rows equal in all 31 columns are one row.  ``row_hash`` (SHA-256 of the
row's values as text) is the stable key of a distinct row, reused by every
output, and seeds the hash-ranked splits, folds and samples.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrisk.functions import ratio_or_null, ratio_or_zero
from eventrisk.operators import metrics as M
from eventrisk.operators import models
from eventrisk.operators.clean import dedupe_report as _dedupe_report
from eventrisk.operators.clean import dedupe_rows
from eventrisk.operators.quantiles import exact_quantiles
from eventrisk.operators.split import audit_overlap, hash_folds, hash_sample, split_keys
from eventrisk.session import run_dir
from eventrisk.sources.sinks import write_partitioned, write_report
from eventrisk.sources.tables import ANON_FEATURES, read_table

ALL_COLUMNS = ["Time", *ANON_FEATURES, "Amount", "Class"]
FEATURES = [*ANON_FEATURES, "Amount", "Time"]

_DISTINCT_CTE = "WITH d AS (SELECT DISTINCT * FROM anon_card_tx)\n"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with their ``row_hash``."""
    d = dedupe_rows(read_table(spark, data_dir, "anon_card_tx"))
    key = F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in ALL_COLUMNS]), 256)
    return d.withColumn("row_hash", key)


def dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives before and after removing exact duplicates."""
    return _dedupe_report(read_table(spark, data_dir, "anon_card_tx"), "Class")


DEDUPE_REPORT_SQL = """
SELECT (SELECT count(*) FROM anon_card_tx) AS rows_before,
       (SELECT count(*) FILTER (WHERE Class = 1) FROM anon_card_tx) AS positives_before,
       count(*) AS rows_after, count(*) FILTER (WHERE Class = 1) AS positives_after,
       (SELECT count(*) FROM anon_card_tx) - count(*) AS duplicates_removed
FROM (SELECT DISTINCT * FROM anon_card_tx)
"""


def feature_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d between classes (pooled sample deviation) and Pearson correlation with the label, per feature."""
    d = distinct_rows(spark, data_dir)
    pos = F.col("Class") == 1
    aggs = [F.count_if(pos).alias("_n1"), F.count_if(~pos).alias("_n0")]
    for c in FEATURES:
        aggs += [
            F.avg(F.when(pos, F.col(c))).alias(f"m1_{c}"), F.avg(F.when(~pos, F.col(c))).alias(f"m0_{c}"),
            F.var_samp(F.when(pos, F.col(c))).alias(f"v1_{c}"), F.var_samp(F.when(~pos, F.col(c))).alias(f"v0_{c}"),
            F.corr(F.col(c), F.col("Class").cast("double")).alias(f"r_{c}"),
        ]
    wide = d.agg(*aggs)
    n1, n0 = F.col("_n1"), F.col("_n0")
    rows = []
    for c in FEATURES:
        pooled = F.sqrt(F.try_divide((n1 - 1) * F.col(f"v1_{c}") + (n0 - 1) * F.col(f"v0_{c}"), (n1 + n0 - 2).cast("double")))
        d_ = F.when(pooled > 0, (F.col(f"m1_{c}") - F.col(f"m0_{c}")) / pooled)
        rows.append(F.struct(F.lit(c).alias("feature"), F.col(f"m1_{c}").alias("mean_1"), F.col(f"m0_{c}").alias("mean_0"),
                             d_.alias("d"), F.col(f"r_{c}").alias("corr")))
    out = wide.select(F.inline(F.array(*rows)))
    return out.withColumn("corr", F.when(~F.isnan("corr"), F.col("corr")))


FEATURE_EFFECT_SIZES_SQL = _DISTINCT_CTE + ", long AS (UNPIVOT (SELECT * FROM d) ON " + ", ".join(FEATURES) + """
    INTO NAME feature VALUE x),
s AS (
    SELECT feature, avg(x) FILTER (WHERE Class = 1) AS mean_1, avg(x) FILTER (WHERE Class <> 1) AS mean_0,
           var_samp(x) FILTER (WHERE Class = 1) AS v1, var_samp(x) FILTER (WHERE Class <> 1) AS v0,
           count(*) FILTER (WHERE Class = 1) AS n1, count(*) FILTER (WHERE Class <> 1) AS n0, corr(x, Class::DOUBLE) AS corr
    FROM long GROUP BY feature
), p AS (SELECT *, sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / nullif(n1 + n0 - 2, 0)) AS pooled FROM s)
SELECT feature, mean_1, mean_0, CASE WHEN pooled > 0 THEN (mean_1 - mean_0) / pooled END AS d,
       CASE WHEN NOT isnan(corr) THEN corr END AS corr
FROM p
"""

CORR_FEATURES = [*ANON_FEATURES, "Amount", "Time", "Class"]


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of features, from one distributed covariance pass.

    MLlib builds the Gram matrix with a tree aggregation (one dense 31x31 block
    per task); only the small correlation matrix reaches the driver.
    """
    d = distinct_rows(spark, data_dir).select(*[F.col(c).cast("double") for c in CORR_FEATURES])
    vec = models.assembler(CORR_FEATURES, "v").transform(d).select("v")
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    spread = d.agg(*[(F.min(c) == F.max(c)).alias(c) for c in CORR_FEATURES]).first()
    constant = {c for c in CORR_FEATURES if spread[c]}  # no variance, so no correlation, not even with itself
    rows = []
    for i, a in enumerate(CORR_FEATURES):
        for j, b in enumerate(CORR_FEATURES):
            v = float(matrix[i][j])
            rows.append((a, b, None if v != v or a in constant or b in constant else v))
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("corr", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


FEATURE_CORRELATIONS_SQL = _DISTINCT_CTE + ", long AS (SELECT row_number() OVER () AS rid, * FROM d), x AS (UNPIVOT long ON " + ", ".join(
    f"{c}" for c in CORR_FEATURES[:-1]) + """, Class INTO NAME a VALUE va)
SELECT x.a, y.a AS b, CASE WHEN isnan(corr(x.va::DOUBLE, y.va::DOUBLE)) THEN NULL ELSE corr(x.va::DOUBLE, y.va::DOUBLE) END AS corr
FROM x JOIN x y USING (rid) GROUP BY x.a, y.a
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights under the balanced, ratio and half-inverse schemes."""
    d = distinct_rows(spark, data_dir)
    c = d.agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(F.col("Class") == 1).cast("double").alias("p"))
    c = c.withColumn("m", F.col("n") - F.col("p"))
    one = F.lit(1.0)
    rows = F.array(
        F.struct(F.lit("balanced").alias("scheme"), ratio_or_null("n", 2 * F.col("m")).alias("weight_0"), ratio_or_null("n", 2 * F.col("p")).alias("weight_1")),
        F.struct(F.lit("ratio").alias("scheme"), one.alias("weight_0"), (F.col("m") / F.greatest(F.col("p"), one)).alias("weight_1")),
        F.struct(F.lit("half_inverse").alias("scheme"), one.alias("weight_0"),
                 F.least(F.col("n") / F.greatest(F.col("p"), one) / 2, F.lit(50.0)).alias("weight_1")),
    )
    return c.select(F.inline(rows))


CLASS_WEIGHTS_SQL = _DISTINCT_CTE + """
, c AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE Class = 1)::DOUBLE AS p FROM d)
SELECT 'balanced' AS scheme, n / nullif(2 * (n - p), 0) AS weight_0, n / nullif(2 * p, 0) AS weight_1 FROM c
UNION ALL SELECT 'ratio', 1.0, (n - p) / greatest(p, 1) FROM c
UNION ALL SELECT 'half_inverse', 1.0, least(n / greatest(p, 1) / 2, 50) FROM c
"""


def negative_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Every positive plus exactly min(n, negatives) negatives chosen by seeded hash of the row."""
    d = distinct_rows(spark, data_dir)
    pos = d.where(F.col("Class") == 1)
    neg = hash_sample(d.where(F.col("Class") != 1), ["row_hash"], n, seed)
    out = pos.unionByName(neg).select(*ALL_COLUMNS)
    report = out.agg(F.count_if(F.col("Class") == 1).alias("positives_kept"), F.count_if(F.col("Class") != 1).alias("negatives_kept"))
    write_report(report, out_dir or run_dir(spark, "negative_sample"))
    return out


def _box(d: DataFrame) -> DataFrame:
    q = exact_quantiles(d, ["Class"], "Amount", [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q")
    q = q.select("Class", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return q.withColumn("_iqr", F.col("q3") - F.col("q1"))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers (furthest amounts within 1.5 IQR) and outlier count per class."""
    d = distinct_rows(spark, data_dir)
    q = _box(d)
    x = d.join(q, "Class")
    lo_lim, hi_lim = F.col("q1") - 1.5 * F.col("_iqr"), F.col("q3") + 1.5 * F.col("_iqr")
    w = x.groupBy("Class", "q1", "median", "q3").agg(
        F.min(F.when(F.col("Amount") >= lo_lim, F.col("Amount"))).alias("low_whisker"),
        F.max(F.when(F.col("Amount") <= hi_lim, F.col("Amount"))).alias("high_whisker"),
    )
    out = x.join(w.select("Class", "low_whisker", "high_whisker"), "Class").groupBy("Class").agg(
        F.count_if((F.col("Amount") < F.col("low_whisker")) | (F.col("Amount") > F.col("high_whisker"))).cast("bigint").alias("outliers")
    )
    return w.join(out, "Class").select("Class", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


AMOUNT_BOX_STATS_SQL = _DISTINCT_CTE + """
, q AS (SELECT Class, quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.5) AS median, quantile_cont(Amount, 0.75) AS q3
        FROM d GROUP BY Class),
w AS (
    SELECT q.Class, q1, median, q3, min(Amount) FILTER (WHERE Amount >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
           max(Amount) FILTER (WHERE Amount <= q3 + 1.5 * (q3 - q1)) AS high_whisker
    FROM d JOIN q USING (Class) GROUP BY ALL
)
SELECT w.*, (SELECT count(*) FROM d WHERE d.Class = w.Class AND (Amount < low_whisker OR Amount > high_whisker)) AS outliers FROM w
"""


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50, clip: bool = True) -> DataFrame:
    """Equal-width histogram of amounts per class over [min, max], optionally after dropping values above p99."""
    d = distinct_rows(spark, data_dir).select("Class", "Amount")
    if clip:
        p99 = exact_quantiles(d, ["Class"], "Amount", [0.99]).select("Class", F.col("quantiles")[0].alias("_p99"))
        d = d.join(p99, "Class").where(F.col("Amount") <= F.col("_p99")).drop("_p99")
    rng = d.groupBy("Class").agg(F.min("Amount").alias("_lo"), F.max("Amount").alias("_hi"), F.count(F.lit(1)).alias("_rows"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    x = d.join(rng, "Class")
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("Amount") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)))
    counts = x.groupBy("Class", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("Class", "_lo", "_w", "_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["Class", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select(
        "Class", "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"), (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        "count", F.when(F.col("_w") == 0, F.lit(0.0)).otherwise(F.col("count") / (F.col("_rows") * F.col("_w"))).alias("density"),
    )


AMOUNT_HISTOGRAM_SQL = _DISTINCT_CTE + """
, p AS (SELECT Class, quantile_cont(Amount, 0.99) AS p99 FROM d GROUP BY Class),
k AS (SELECT d.Class, Amount FROM d JOIN p USING (Class) WHERE Amount <= p99),
r AS (SELECT Class, min(Amount) AS lo, max(Amount) AS hi, count(*) AS n, (max(Amount) - min(Amount)) / 50 AS w FROM k GROUP BY Class),
b AS (
    SELECT k.Class, CASE WHEN w = 0 THEN 0 ELSE least(floor((Amount - lo) / w), 49) END::INT AS bin, count(*) AS c
    FROM k JOIN r USING (Class) GROUP BY ALL
)
SELECT r.Class, g.bin::INT AS bin, lo + g.bin * w AS lo, lo + (g.bin + 1) * w AS hi, coalesce(c, 0) AS count,
       CASE WHEN w = 0 THEN 0 ELSE coalesce(c, 0) / (n * w) END AS density
FROM r, range(50) g(bin) LEFT JOIN b ON b.Class = r.Class AND b.bin = g.bin
"""


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of amounts per class, and the ratio of class means."""
    d = distinct_rows(spark, data_dir)
    s = d.groupBy("Class").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("Amount").alias("mean"), F.stddev_samp("Amount").alias("std"),
        F.min("Amount").alias("min"), F.max("Amount").alias("max"),
    ).join(exact_quantiles(d, ["Class"], "Amount", [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q"), "Class")
    w = Window.partitionBy(F.lit(1))
    total = F.sum("mean").over(w) - F.col("mean")
    n_classes = F.count(F.lit(1)).over(w)
    other_mean = F.when(n_classes == 2, total)
    return s.select(
        "Class", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max", F.when(other_mean != 0, F.col("mean") / other_mean).alias("mean_ratio"),
    )


AMOUNT_BY_CLASS_SQL = _DISTINCT_CTE + """
, s AS (
    SELECT Class, count(*) AS count, avg(Amount) AS mean, stddev_samp(Amount) AS std, min(Amount) AS min,
           quantile_cont(Amount, 0.25) AS q25, quantile_cont(Amount, 0.5) AS q50, quantile_cont(Amount, 0.75) AS q75, max(Amount) AS max
    FROM d GROUP BY Class
)
SELECT a.*, CASE WHEN b.mean <> 0 THEN a.mean / b.mean END AS mean_ratio FROM s a LEFT JOIN s b ON a.Class <> b.Class
"""


def prepared_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Distinct rows with a 70/15/15 split stratified by Class and train-only z-scores of Amount and Time."""
    d = distinct_rows(spark, data_dir)
    assigned = split_keys(d, ["row_hash"], (0.7, 0.15, 0.15), ("train", "val", "test"), seed, ["Class"])
    train = assigned.where(F.col("split") == "train")
    st = train.agg(F.avg("Amount").alias("ma"), F.stddev_pop("Amount").alias("sa"), F.avg("Time").alias("mt"), F.stddev_pop("Time").alias("st")).first()

    def z(col: str, m, s):
        s = 1.0 if (s is None or s == 0) else float(s)
        return ((F.col(col) - F.lit(float(m or 0.0))) / F.lit(s))

    return assigned.withColumn("amount_z", z("Amount", st["ma"], st["sa"])).withColumn("time_z", z("Time", st["mt"], st["st"]))


def creditcard_prep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dedupe, stratified split, train-only scaling, class weights, written splits and an overlap audit."""
    out_dir = out_dir or run_dir(spark, "creditcard_prep")
    p = prepared_rows(spark, data_dir)
    path = write_partitioned(p.select("row_hash", *ANON_FEATURES, "amount_z", "time_z", "Class", "split"), os.path.join(out_dir, "prepared"))
    stored = spark.read.parquet(path)
    train = stored.where(F.col("split") == "train")
    c = train.agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(F.col("Class") == 1).cast("double").alias("p"))
    write_report(c.select(ratio_or_null("n", 2 * (F.col("n") - F.col("p"))).alias("weight_0"), ratio_or_null("n", 2 * F.col("p")).alias("weight_1")),
                 os.path.join(out_dir, "class_weights"))
    write_report(audit_overlap(stored.select("row_hash", "split"), "row_hash"), os.path.join(out_dir, "overlap_audit"))
    write_report(stored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Class") == 1).alias("positives")),
                 os.path.join(out_dir, "split_summary"))
    return stored.select("row_hash", "split", "amount_z", "time_z", "Class")


def _train_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared_rows(spark, data_dir)
    return p.where((F.col("split") == "train") & (F.col("Class") == 1))


def _kmeans(pos: DataFrame, k: int, seed: int = 42, max_rounds: int = 100):
    """K-means run to a fixed point: centres equal their members' means and rows sit at their nearest centre."""
    cols = [*ANON_FEATURES, "amount_z"]
    vec = models.assembler(cols).transform(pos).cache()
    distinct_points = vec.select(*cols).distinct().count()
    k = min(k, distinct_points)
    if k == 0:
        return vec.withColumn("cluster", F.lit(None).cast("int")).limit(0), []
    if k == 1:
        centres = [[r[f"m{i}"] for i in range(len(cols))] for r in vec.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).collect()]
        return vec.withColumn("cluster", F.lit(0)), centres
    km = KMeans(k=k, seed=seed, maxIter=200, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = [list(c) for c in km.clusterCenters()]
    assigned = None
    for _ in range(max_rounds):
        arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
        feats = vector_to_array("features")
        d2 = F.transform(arr, lambda c: F.aggregate(F.zip_with(c, feats, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
        nearest = F.array_position(d2, F.array_min(d2)) - 1
        assigned = vec.withColumn("cluster", nearest.cast("int"))
        means = assigned.groupBy("cluster").agg(*[F.avg(vector_to_array("features")[i]).alias(f"m{i}") for i in range(len(cols))]).collect()
        new = [list(c) for c in centres]
        for r in means:
            new[r["cluster"]] = [r[f"m{i}"] for i in range(len(cols))]
        if all(abs(a - b) <= 1e-12 * max(1.0, abs(a)) for c1, c2 in zip(new, centres) for a, b in zip(c1, c2)):
            centres = new
            break
        centres = new
    return assigned, centres


def positive_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """K-means (k = 3) on training positives: size, mean amount and amount at risk per cluster."""
    assigned, _ = _kmeans(_train_positives(spark, data_dir), k)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"), F.avg("Amount").alias("mean_amount"), F.sum("Amount").alias("amount_at_risk")
    )


def row_weights(spark: SparkSession, data_dir: str, factor: float = 2.0, k: int = 3) -> DataFrame:
    """Balanced class weight per training row, times ``factor`` for positives in the priority cluster.

    The priority cluster is the largest (ties: the centre nearest the mean of
    training negatives), the group that most resembles legitimate rows.
    """
    p = prepared_rows(spark, data_dir)
    train = p.where(F.col("split") == "train")
    assigned, centres = _kmeans(train.where(F.col("Class") == 1), k)
    sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    cols = [*ANON_FEATURES, "amount_z"]
    neg_mean = train.where(F.col("Class") != 1).agg(*[F.avg(c).alias(c) for c in cols]).first()
    neg = [float(neg_mean[c] or 0.0) for c in cols]

    def dist(c):
        return sum((a - b) ** 2 for a, b in zip(c, neg))

    priority = min(sizes, key=lambda cl: (-sizes[cl], dist(centres[cl]), cl)) if sizes else -1
    counts = train.agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(F.col("Class") == 1).cast("double").alias("p")).first()
    n, pos = counts["n"], counts["p"]
    w0 = n / (2 * (n - pos)) if n - pos else None
    w1 = n / (2 * pos) if pos else None
    boosted_ids = assigned.where(F.col("cluster") == priority).select("row_hash", F.lit(True).alias("boosted"))
    x = train.join(boosted_ids, "row_hash", "left").withColumn("boosted", F.coalesce("boosted", F.lit(False)))
    base = F.when(F.col("Class") == 1, F.lit(w1)).otherwise(F.lit(w0)).cast("double")
    return x.select("row_hash", "Class", "boosted", (base * F.when(F.col("boosted"), F.lit(factor)).otherwise(F.lit(1.0))).alias("weight"))


def pca_projection(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Projection of each distinct row on the first two principal components of V1..V28 and Amount (centred, not scaled)."""
    d = distinct_rows(spark, data_dir)
    cols = [*ANON_FEATURES, "Amount"]
    means = d.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = d.withColumn("_c", F.array(*[F.col(c) - F.lit(float(means[c])) for c in cols]))
    vec = centred.withColumn("features", array_to_vector("_c"))
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(vec)
    out = model.transform(vec).withColumn("_p", vector_to_array("_pc"))
    return out.select(*ALL_COLUMNS, F.col("_p")[0].alias("pc1"), F.col("_p")[1].alias("pc2"))


def cross_validated_auc(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Mean and minimum held-out ROC area over five hash-stratified folds, per learner."""
    d = distinct_rows(spark, data_dir)
    f = hash_folds(d, ["row_hash"], folds, seed, ["Class"]).withColumn("label", F.col("Class").cast("double")).cache()
    learners = {
        "logistic": lambda: models.logistic("label", max_iter=200),
        "random_forest": lambda: models.random_forest("label", trees=30, depth=6, seed=seed),
        "boosted_trees": lambda: models.boosted_trees("label", trees=30, depth=4, rate=0.1, seed=seed),
    }

    def held_out_area(name: str, k: int) -> tuple[str, int, float]:
        model = models.fit_pipeline(f.where(F.col("fold") != k), FEATURES, learners[name]())
        scored = models.score(model, f.where(F.col("fold") == k)).withColumn("grp", F.lit(k))
        return name, k, M.curve_areas(scored, ["grp"], "score", "Class").first()["roc_auc"]

    results = models.side_by_side([partial(held_out_area, name, k) for name in learners for k in range(folds)])
    f.unpersist()
    schema = "learner string, fold int, auc double"
    r = spark.createDataFrame(results, schema)
    return r.groupBy("learner").agg(F.avg("auc").alias("mean_auc"), F.min("auc").alias("min_auc"))
