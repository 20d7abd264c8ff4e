"""Narrowing a large table to the keys of a smaller one before anything is shuffled.

A semi-join of large rows shuffles all of them, even if few have a partner, unless the keys are few enough to be
sent to every task.  A bitmap of the keys' hashes is always small enough.  It lets all wanted rows pass and few others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAGE = 15  # a bitmap of Spark has 2 ** 15 places
_MOST = 26  # all bitmaps together take 8 MB at most; above two million keys, more of the other rows pass


def sifted(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Adds ``maybe``: true where ``column`` is a value of the only column of ``wanted``, and for few other rows.

    ``wanted`` is read twice, so it should be a stored table.
    """
    bits = min(_MOST, max(_PAGE, (32 * wanted.count()).bit_length()))

    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << bits))

    def place(name: str) -> Column:
        return F.pmod(slot(name), F.lit(1 << _PAGE))

    key = wanted.columns[0]
    pages = wanted.select(F.shiftright(slot(key), _PAGE).alias("_page"), place(key).alias("_place")).repartition("_page")
    pages = pages.groupBy("_page").agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(place(column), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, F.pmod(place(column), F.lit(8)).cast("int")) == 1
    placed = rows.withColumn("_page", F.shiftright(slot(column), _PAGE)).join(F.broadcast(pages), "_page", "left")
    return placed.withColumn("maybe", F.coalesce(found, F.lit(False))).drop("_page", "_bitmap")


def only(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is a value of the only column of ``wanted``, a stored table."""
    few = sifted(rows, column, wanted).where("maybe").drop("maybe")
    return few.join(wanted.toDF(column), column, "left_semi")
