"""Connected components of a link table, without gathering any component in one place.

Alternates two rewrites of the links (Kiveris et al. 2014): every node passes
its smallest neighbour on to its larger neighbours, then to its smaller ones.
Links end up as stars around each component's smallest node, after a number
of rounds that grows with the logarithm of the component's size. Each rewrite
is a pre-aggregated minimum and a join, so a node with very many links is
split over tasks by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import discard, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component_id)`` for every node that has a link; the component is its smallest node.

    Null ends and links of a node with itself are ignored; an empty table gives an empty result.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    pairs = stored(pairs, "components")
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before, pairs = pairs, stored(small.union(least.select("u", "m")).distinct(), "components")
        discard(before)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        pairs.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
