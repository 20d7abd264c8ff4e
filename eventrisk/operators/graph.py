"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrisk.session import run_dir
from eventrisk.sources.sinks import materialize


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that no later step depends on how it was made."""
    return materialize(df.sparkSession, df, run_dir(df.sparkSession, name))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id in links ``a``, ``b``.

    Each round takes the least root among the neighbours and then the root's own root, so distances to
    the smallest id at least halve.  Neighbours are reduced by a minimum, which Spark combines before the
    shuffle; a vertex with very many links costs no task more than its share.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "roots")
    while True:
        known = roots.select(F.col("id").alias("b"), F.col("root").alias("near"))
        near = both.join(known, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        hooked = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("via"))
        parents = hooked.select(F.col("id").alias("via"), F.col("via").alias("next"))
        moved = stored(hooked.join(parents, "via").select("id", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")), "roots")
        roots = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return roots
