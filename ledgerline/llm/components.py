"""Connected components of a graph of any size, by contracting it round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.workspace import run_folder


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b).

    In each round every node joins the neighbour, or itself, that ranks first by a
    hash; links then run between the joined nodes, and those inside one are dropped.
    That shrinks any graph, long chains too, by a constant factor. Every round is
    written to the shared folder, so it is never computed again.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges, labels, turn = stored(links.select("a", "b").where("a != b"), "links"), None, 0
    while labels is None or not edges.isEmpty():
        turn += 1
        rank = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        first = F.least(F.min(rank("b")), F.min(rank("a")))["node"]
        moves = stored(both.groupBy("a").agg(first.alias("to")).select(F.col("a").alias("from"), "to"), f"moves-{turn}")
        if labels is None:
            labels = moves.select(F.col("from").alias("id"), F.col("to").alias("label"))
        else:
            moved = labels.join(moves, labels["label"] == moves["from"], "left")
            labels = stored(moved.select("id", F.coalesce("to", "label").alias("label")), f"labels-{turn}")
        ends = edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
        kept = ends.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = stored(kept.distinct(), f"links-{turn}")
    smallest = stored(labels.groupBy("label").agg(F.min("id").alias("component")), "smallest")
    return labels.join(smallest, "label").select("id", "component")
