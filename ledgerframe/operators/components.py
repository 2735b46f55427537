"""Connected components of links, without any vertex or link coming to the driver.

Alternates two steps until nothing changes: each vertex hands its larger neighbours, then its
smaller ones, to the smallest vertex it knows. The number of rounds grows with the logarithm of the
longest chain. Minima are taken before rows meet, so a vertex with very many links is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")))
                 .first())


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) from links with the columns a and b.

    Repeated links, links in either direction and links of a vertex to itself are fine; vertices
    without a link to another one are not returned.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                     F.least("a", "b").alias("v")).distinct(),
                        "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.join(least, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"),
                                                                 F.col("m").alias("v"))
        links = materialize(smaller.unionByName(least.select("u", F.col("m").alias("v")))
                            .distinct(), "links")
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
