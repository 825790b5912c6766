"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import fresh_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each link ``(node, near)`` with the lowest of the node and its neighbours as ``low``.

    The minimum is combined before the shuffle and joined back, so that a node
    with very many links is split by the join, not gathered.
    """
    low = links.groupBy("node").agg(F.min("near").alias("low"))
    return links.join(low.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links (src, dst)``.

    ``component`` is the lowest node that can be reached. Every round ties the
    higher neighbours of a node to its lowest one, then the lower ones, which
    shortens chains of any length in a number of rounds that grows with the
    logarithm of the number of nodes; rounds go on until nothing changes. Each
    round is written to the shared folder. Links with a NULL end are ignored;
    a link of a node to itself makes it a component of its own.
    """
    ends = _stored(links.where("src IS NOT NULL AND dst IS NOT NULL")
                   .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near")).distinct(),
                   "component-links")
    alone = ends.where("node = near").select("node", F.col("node").alias("low"))
    edges = ends.where("node <> near")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        higher = (_lowest_neighbour(both).where("near > node")
                  .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        lower = _lowest_neighbour(higher)
        tied = lower.where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = _stored(tied.unionByName(lower.select("node", F.col("low").alias("near"))).distinct(), "component-links")
    members = edges.select("node", F.col("near").alias("low"))
    roots = edges.select(F.col("near").alias("node"), F.col("near").alias("low"))
    return (members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("low").alias("component")))
