"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.sources.storage import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for each node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour instead. The
    number of links never grows and every component ends as a star. Each step is
    written out, so a lost executor costs one step.
    """
    spark, folder, before = links.sparkSession, new_run_dir(links.sparkSession, "components"), None
    for step in range(1_000_000):
        if step:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least")).select("n", F.least("n", "least").alias("least"))
            # Odd steps move links to larger neighbours, even ones those to smaller neighbours and the node itself.
            moved = both.where("b > a" if step % 2 else "b < a").join(least, F.col("a") == F.col("n"))
            links = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            if not step % 2:
                links = links.unionByName(least.where("least < n").select(F.col("n").alias("a"), F.col("least").alias("b")))
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(path := f"{folder}/{step}")
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        # A pair of steps that changes nothing leaves only stars.
        if not state[0] or (step >= 2 and before == [state, state]):
            break
        before = [*(before or []), state][-2:]
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
