"""Connected networks of transfers: which users and counterparties are linked, directly or not.

Connected components by alternating Large-Star and Small-Star steps (Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond", SoCC 2014).  Each step is one grouped minimum and one
join, and the number of rounds grows with the logarithm of the graph size,
not its diameter.  Hub vertices (a counterparty shared by most users) are a
hot key in the joins; the per-vertex minimum is a partial aggregate, and the
join back is split by adaptive skew handling.

The edges after each step are written as a table in the session's checkpoint
folder and read back, as the next step reads them several times.  That also cuts
the lineage and makes a lost executor cost one step, not the whole job.  A
table is dropped once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import COUNTERPARTY, USER
from ledgerflow.session import materialize, remove_own_folder, scratch_path

SRC = "src"
DST = "dst"


def transfer_edges(bronze: DataFrame) -> DataFrame:
    """One undirected edge per distinct linked pair of different ids, stored as (larger, smaller)."""
    linked = bronze.where(F.col(USER).isNotNull() & F.col(COUNTERPARTY).isNotNull())
    return (
        linked.where(F.col(USER) != F.col(COUNTERPARTY))
        .select(F.greatest(USER, COUNTERPARTY).alias(SRC), F.least(USER, COUNTERPARTY).alias(DST))
        .distinct()
    )


def transfer_vertices(bronze: DataFrame) -> DataFrame:
    """Every non-NULL user and counterparty id, once."""
    users = bronze.where(F.col(USER).isNotNull()).select(F.col(USER).alias("vertex_id"))
    parties = bronze.where(F.col(COUNTERPARTY).isNotNull()).select(F.col(COUNTERPARTY).alias("vertex_id"))
    return users.union(parties).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest id in the vertex's neighbourhood."""
    both = edges.select(SRC, DST).union(edges.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)))
    smallest = both.groupBy(SRC).agg(F.min(DST).alias("m"))
    smallest = smallest.withColumnRenamed(SRC, "v")
    # Both sides are exchanged on their own for a NULL-safe key, so that a hub's rows can be split.
    linked = both.join(smallest, F.col(SRC).eqNullSafe(F.col("v"))).where(F.col(DST) > F.col(SRC))
    return linked.select(F.col(DST).alias(SRC), F.least("m", SRC).alias(DST)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(SRC).agg(F.min(DST).alias("m"))
    centres = smallest.withColumnRenamed(SRC, "v")
    neighbours = edges.join(centres, F.col(SRC).eqNullSafe(F.col("v"))).select(F.col(DST).alias(SRC), F.col("m").alias(DST))
    centre = smallest.select(SRC, F.col("m").alias(DST))
    return neighbours.union(centre).where(F.col(SRC) != F.col(DST)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points at a root: no target has an edge of its own, one target per source.

    One aggregate over both ends of every edge answers both questions.
    """
    ends = edges.select(F.col(SRC).alias("v"), F.lit(1).alias("out"), F.lit(0).alias("inn")).union(
        edges.select(F.col(DST).alias("v"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    degrees = ends.groupBy("v").agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
    broken = degrees.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0)))
    return broken.limit(1).count() == 0


def component_roots(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(vertex, smallest id of its component) for every vertex that has an edge and is not a root.

    Each step is written to the checkpoint folder and read back, so none is
    computed more than once.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "components")
    previous = f"{folder}/edges"
    current = materialize(edges, previous)
    for round_no in range(max_rounds):
        for name, step in (("large", _large_star), ("small", _small_star)):
            path = f"{folder}/round-{round_no:03d}-{name}"
            current = materialize(step(current), path)
            remove_own_folder(spark, previous)
            previous = path
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def transfer_components(bronze: DataFrame) -> DataFrame:
    """Per id: the smallest id of its transfer network (binary text order) and the network's size."""
    roots = component_roots(transfer_edges(bronze))
    vertices = transfer_vertices(bronze)
    labelled = vertices.join(roots.withColumnRenamed(SRC, "vertex_id"), "vertex_id", "left").select(
        "vertex_id", F.coalesce(F.col(DST), F.col("vertex_id")).alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    sizes = sizes.withColumnRenamed("component_id", "root")
    return labelled.join(sizes, F.col("component_id").eqNullSafe(F.col("root"))).select(
        "vertex_id", "component_id", "component_size"
    )
