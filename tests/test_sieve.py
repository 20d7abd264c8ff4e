"""Rows are narrowed to wanted keys before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.operators.sieve import only, sifted


def test_all_wanted_rows_and_few_others_pass(spark):
    rows = spark.range(40_000).select(F.struct(F.col("id"), (F.col("id") % 7).alias("text")).alias("key"), "id")
    wanted = stored(rows.where("id % 40 = 3").select("key"), "wanted")
    told = sifted(rows, "key", wanted)
    assert told.columns == ["key", "id", "maybe"] and told.count() == 40_000
    assert told.where("id % 40 = 3 and maybe").count() == 1_000
    assert told.where("id % 40 <> 3 and maybe").count() < 4_000
    assert sorted(r.id for r in only(rows, "key", wanted).collect()) == list(range(3, 40_000, 40))


def test_nothing_wanted_and_null_values(spark):
    rows = spark.createDataFrame([(1, b"a"), (2, None), (3, b"c")], "id long, name binary")
    assert only(rows, "name", stored(rows.where("id > 5").select("name"), "none")).count() == 0
    assert [r.id for r in only(rows, "name", stored(rows.where("id > 1").select("name"), "some")).collect()] == [3]
    assert sifted(rows, "name", stored(rows.where("id = 1").select("name"), "one")).count() == 3
