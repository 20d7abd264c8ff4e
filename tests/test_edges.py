"""Defined results at the edges: constant features, ties between features, blank keys, very many rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventrisk.operators.clean import drop_missing_keys
from eventrisk.operators.metrics import curve_areas
from eventrisk.plans import anon
from eventrisk.sources.tables import ALL_ANON_COLUMNS


def test_constant_feature_has_no_correlation(spark, tmp_path):
    rows = [tuple(float(i * (k + 1) % 7) if c not in ("V3", "Class") else 1 for k, c in enumerate(ALL_ANON_COLUMNS)) for i in range(9)]
    schema = ", ".join(f"{c} {'int' if c == 'Class' else 'double'}" for c in ALL_ANON_COLUMNS)
    rows = [tuple(float(v) if c != "Class" else v for c, v in zip(ALL_ANON_COLUMNS, r)) for r in rows]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "anon_card_tx.parquet"))
    got = {(r["a"], r["b"]): r["corr"] for r in anon.feature_correlations(spark, str(tmp_path)).collect()}
    assert got["V3", "V3"] is None and got["V3", "V1"] is None
    assert abs(got["V1", "V1"] - 1) < 1e-12


def test_keys_of_white_space_are_missing(spark):
    df = spark.createDataFrame([("\t",), (" \n ",), (" ",), (None,), (" a\t",)], "k string")
    assert [r.k for r in drop_missing_keys(df, ["k"]).collect()] == ["a"]


def test_roc_area_of_labels_in_order(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, label int")
    got = curve_areas(df, []).first()
    assert got["roc_auc"] == 0.75 and abs(got["average_precision"] - 5 / 6) < 1e-12
    assert curve_areas(df.withColumn("label", F.lit(1)), []).first()["roc_auc"] is None
