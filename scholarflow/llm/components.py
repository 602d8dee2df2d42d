"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.session import fresh_scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read from there.

    That cuts the lineage.  Unlike a checkpoint, the table doesn't carry on what the
    optimizer had derived about its columns, which multiplies in a loop of joins.
    """
    path = fresh_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every node, from links ``a``, ``b`` (long).

    Each level points every node at its first neighbour or itself, and
    shrinks the graph to the nodes pointed at; the levels' pointers are then
    followed from first to last.  Which node comes first is decided by hash: by
    number, a chain of texts that were each revised from the one before would lose one
    node a level.  Partial aggregation keeps a node with very many links from gathering
    in one task.  Only row counts reach the driver.  Null ends link nothing; without
    links the result is empty.
    """
    place = lambda name: F.struct(F.xxhash64(name).alias("place"), F.col(name).alias("id"))
    links = stored(links.select("a", "b").where("a <> b").distinct())
    label = None
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = ends.groupBy("a").agg(F.min(place("b")).alias("first"))
        pointer = stored(first.select(F.col("a").alias("node"), F.least(place("a"), "first")["id"].alias("to")))
        if label is None:
            label = pointer
        else:
            then = pointer.select(F.col("node").alias("to"), F.col("to").alias("then"))
            label = label.join(then, "to", "left").select("node", F.coalesce("then", "to").alias("to"))
        links = stored(
            links.join(pointer.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(pointer.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        if links.isEmpty():
            label = stored(label)
            smallest = label.groupBy("to").agg(F.min("node").alias("component"))
            return label.join(smallest, "to").select("node", "component")
