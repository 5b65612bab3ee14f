"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("node", "low").union(edges.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.join(least, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    return (
        edges.join(least, "node")
        .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low"))
        .where("low < node")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of one ordered type. Returns ``(node, low)``, one
    row for every node that is not itself the smallest of its component.
    Direction, repeats and loops make no difference; rows with a null are
    ignored. The number of rounds grows with the logarithm of the graph, and
    each stores its edges in the shared folder.
    """
    a, b = edges.columns
    now = stored(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
        "edges",
    )
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen or not state[0]:
            return now
        seen = state
        now = stored(_small_star(_large_star(now)), "edges")
