"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.plans.outputs import new_output_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a``, ``b``).

    A component is named by its smallest id. Each turn points the larger
    neighbours of every id to the smallest id that it knows, then the smaller
    ones; the links shrink to stars within a few turns. No id's neighbours are
    gathered in one place, and every turn is written down, which cuts lineage.
    """
    spark = links.sparkSession

    def written(table: DataFrame) -> DataFrame:
        return write_table(table.distinct(), new_output_dir(spark, "components"))

    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Links run from the larger id a to the smaller id b.
    links = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(known, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(larger)
        known = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(known, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(known.withColumnRenamed("least", "b").unionAll(smaller))
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
