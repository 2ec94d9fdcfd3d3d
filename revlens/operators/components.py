"""Connected components of a link table, in few rounds whatever the length of the chains.

Alternating star contraction: every node tells its larger neighbours, then its
smaller ones, the smallest node it knows, until each node points straight at
the smallest node of its component.  Only minima per node are aggregated, so a
node with very many links is no burden for one task.  Joins ask for a merge, as
each round's table of minima would else be collected and broadcast by Spark's
driver, whose memory these tables fill in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import fresh_dir


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the links to the shared work folder; returns them with a fingerprint of their set."""
    path = fresh_dir(links.sparkSession, "links")
    links.write.parquet(path)
    stored = links.sparkSession.read.schema(links.schema).parquet(path)
    return stored, tuple(stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node of a link, with the smallest node it can be reached from.

    Links to a node itself are ignored, as are links with a NULL end.
    """
    links, before = _stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                            .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    while before[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u")
        links, after = _stored(small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                               .union(least.select("u", F.col("m").alias("v"))).distinct())
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
