"""Connected components by alternating star contraction.

Every round points each node's larger neighbours, then its smaller ones, at
the smallest node it is linked to.  A chain of n nodes needs about log(n)
rounds, and a round works only with minimum aggregates, which combine before
the shuffle, and joins, whose skewed partitions adaptive execution splits, so
a node with very many links is not a hot spot.  Rounds end when the links no
longer change; each round's links are checkpointed to the shared folder, so
the plan stays short and a lost executor recomputes one round at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import shared_dir


def _contract(links: DataFrame) -> DataFrame:
    """One round over distinct links ``a > b``: a large star, then a small star."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = (
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        .join(nearest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a != b")
        .distinct()
    )
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    joined = large.join(lowest, "a")
    small = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, group_id) of every node that has a link to another one; ``group_id`` is its component's smallest node."""
    shared_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    current = (
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(total) == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("group_id")).unionAll(
                current.select(F.col("b").alias("node"), F.col("b").alias("group_id")).distinct()
            )
        mark = tuple(total)
        current = _contract(current).checkpoint()


def components(edges: DataFrame, node: str, link: str, nodes: DataFrame = None) -> DataFrame:
    """Label each node with the smallest node id of its component (``group_id``).

    ``edges`` holds (node, link) pairs; two nodes sharing a link value are
    connected, each through the value's smallest node.  ``nodes`` lists nodes
    without links too (they form their own component).
    """
    pairs = edges.where(F.col(link).isNotNull()).select(node, link)
    lowest = pairs.groupBy(link).agg(F.min(node).alias("_low"))
    groups = connected_components(pairs.join(lowest, link), node, "_low")
    return (
        (nodes if nodes is not None else pairs)
        .select(node)
        .distinct()
        .join(groups.withColumnRenamed("node", node), node, "left")
        .withColumn("group_id", F.coalesce("group_id", node))
    )
