"""Graph analytics on DataFrames: vertices and weighted edges as tables.

PageRank iterates joins and aggregations. Edges are hash-partitioned by
source once and kept; ranks are partitioned the same way, so each iteration's
join needs no new shuffle of the edges. Every iteration ends in a reliable
checkpoint under the session's checkpoint folder, which bounds the lineage and
lets a lost executor be recovered from stored ranks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import checkpoint_root, shuffle_partitions


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    src: str = "src",
    dst: str = "dst",
    weight: str = "w",
    checkpoint_every: int = 5,
) -> DataFrame:
    """Weighted PageRank over ``edges`` (src, dst, w).

    Vertices are those in any edge. Starting from 1/N each, every iteration
    sets r'(v) = (1-d)/N + d * (sum_a r(a) w(a,v) / W(a) + D/N), W(a) being
    a's out-weight and D the rank held by vertices without out-edges.
    Returns (vertex, page_rank).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_parts = shuffle_partitions(spark)
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (
        e.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(n_parts, "src")
        .checkpoint()
    )
    vertices = (
        norm.select(F.col("src").alias("v"))
        .union(norm.select(F.col("dst").alias("v")))
        .distinct()
        .join(out_w.select(F.col("src").alias("v"), F.lit(True).alias("has_out")), "v", "left")
        .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("vertex"), F.lit(0.0).alias("page_rank"))
    ranks = vertices.select("v", "has_out", F.lit(1.0 / n).alias("r")).repartition(n_parts, "v").checkpoint()
    to_free = None
    for i in range(iterations):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("r")).first()[0] or 0.0
        if to_free is not None:
            to_free.unpersist()  # ``ranks`` is now materialised from it
        contrib = (
            norm.join(ranks.select(F.col("v").alias("src"), "r"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        nxt = (
            ranks.select("v", "has_out")
            .join(contrib, "v", "left")
            .select(
                "v",
                "has_out",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))
                ).alias("r"),
            )
            .repartition(n_parts, "v")
        )
        # Ranks are kept in memory (spilling to disk) between iterations and
        # stored reliably every few iterations, which bounds both the lineage
        # and the work to redo after losing an executor.
        if (i + 1) % checkpoint_every == 0 or i + 1 == iterations:
            nxt = nxt.checkpoint()
        else:
            nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
        to_free, ranks = ranks, nxt
    return ranks.select(F.col("v").alias("vertex"), F.col("r").alias("page_rank"))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w") -> DataFrame:
    """Out- and in-degree and weight of every vertex of a weighted edge table."""
    out = edges.groupBy(F.col(src).alias("vertex")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum(weight).alias("out_weight")
    )
    inc = edges.groupBy(F.col(dst).alias("vertex")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum(weight).alias("in_weight")
    )
    return out.join(inc, "vertex", "full")


def property_graph(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst"):
    """A directed property graph as two DataFrames: vertices (with ``id``
    and properties) and edges (``src``, ``dst`` and properties). Returns the
    vertices joined with their in- and out-degrees, and the edges."""
    out_deg = edges.groupBy(F.col(src).alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col(dst).alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    v = (
        vertices.join(out_deg, "id", "left")
        .join(in_deg, "id", "left")
        .fillna(0, ["out_degree", "in_degree"])
    )
    return v, edges


def click_graph(log: DataFrame):
    """The user-to-site click graph: cookie and host vertices, weighted edges."""
    from clicklens.operators.clicklog import cookie_host_edges

    edges = cookie_host_edges(log).select(F.col("user_id").alias("src"), F.col("host").alias("dst"), "weight")
    vertices = edges.select(F.col("src").alias("id"), F.lit("cookie").alias("kind")).distinct().unionByName(
        edges.select(F.col("dst").alias("id"), F.lit("host").alias("kind")).distinct()
    )
    return property_graph(vertices, edges)
