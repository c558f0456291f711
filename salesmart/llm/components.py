"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import Staging


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """For rows (node, near): each node's smallest neighbour, itself included, beside every neighbour."""
    smallest = pairs.groupBy("node").agg(F.min("near").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return pairs.join(smallest, "node")


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (node, near): root is the component's smallest node.

    Alternates the large-star and small-star steps, each an equi-join on aggregated
    minima, until the edges no longer change.  No neighbourhood is ever collected, and
    the number of passes grows with the logarithm of the longest chain.  Edges that
    hold a null are ignored; an empty table gives an empty result.
    """
    parents = staging.write(
        edges.where(F.col("node") != F.col("near"))
        .select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
        .distinct()
    )
    mark = None
    while True:
        both = parents.unionByName(parents.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = (
            _toward_minimum(both)
            .where("near > node and near != least")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .distinct()
        )
        least = _toward_minimum(large)
        small = (
            least.where("near != least")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(least.select("node", F.col("least").alias("near")))
            .distinct()
        )
        following = staging.write(small)
        seen = following.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        staging.drop(parents)
        parents = following
        if seen == mark:
            return parents.select("node", F.col("near").alias("root"))
        mark = seen
