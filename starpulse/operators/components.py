"""Connected components of a large graph, as rounds of joins over written edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its component's least node, for every node that has an edge.

    Each round points neighbours at the least node they know of, first upwards
    and then downwards, until every component is a star.  The number of rounds
    grows with the logarithm of the graph; only edges are held, never a whole
    component in one place.  A round has few shuffles, because the driver keeps
    a record of each task and a job can need many rounds.
    """
    now = materialize(_oriented(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            break
        before = state
        parents = now.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "b")
        up = now.join(parents, "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        # The edge to the least neighbour stays, and every other neighbour gets an edge to that one.
        down = up.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        now = materialize(down.distinct(), "components")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the greater to the lesser node, without loops or nulls."""
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
