"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sources.tables import work_dir

# A hub has at least so many edges, and more than its share of all edges by this count: that bounds the number of hubs.
HUB_EDGES, HUBS = 1_000, 10_000


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct edges as a table in the shared folder, with a digest of them."""
    path = work_dir(edges.sparkSession, "components")
    edges.distinct().write.parquet(path)
    stored = edges.sparkSession.read.schema("node long, other long").parquet(path)
    return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def _star(edges: DataFrame, larger_side: bool, hub_edges: int) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them, larger or smaller ones.

    Nodes with more than ``hub_edges`` edges are few: what they hang on is sent
    to all tasks, and their edges are spread over them.
    """
    both = edges.union(edges.select("other", "node")) if larger_side else edges
    least = both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    hubs = least.where(F.col("degree") > hub_edges).select("node", F.col("least").alias("hub_least"))
    nodes = least.where(F.col("degree") <= hub_edges).select(F.col("node").alias("key"), "least")
    # Node numbers are not negative, so a hub's edges match no key.
    key = F.when(F.col("hub_least").isNull(), F.col("node")).otherwise(-1 - F.pmod(F.xxhash64("other"), F.lit(1 << 31)))
    joined = both.join(F.broadcast(hubs), "node", "left").withColumn("key", key).join(nodes, "key", "left")
    joined = joined.select("node", "other", F.coalesce("hub_least", "least").alias("least"))
    if larger_side:
        return joined.where("other > node").select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
    return joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where("node <> other")


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of an edge; the component is its smallest node.

    ``edges`` has two columns of numbers that are not negative. Alternating star steps shrink the graph to
    one star per component in a number of steps that grows with the logarithm
    of its size; every step is stored, so none depends on lost executors.
    """
    first, second = edges.columns
    downward = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("other")
    )
    stored, digest = _stored(downward)
    while True:
        hub_edges = max(HUB_EDGES, digest[0] // HUBS)
        stored, after = _stored(_star(_star(stored, True, hub_edges), False, hub_edges))
        if after == digest:
            break
        digest = after
    roots = stored.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stored.withColumnRenamed("other", "component").union(roots)
