"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.tables import materialize


def below_roots(links: DataFrame) -> bool:
    """Whether every node hangs below a single one, which hangs below none."""
    ends = links.select("node", F.lit(1).alias("above"), F.lit(0).alias("below")).union(links.select("root", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return seen.where("above + below > 1 and above > 0").isEmpty()


def hang_lower(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node, then the smaller ones, below the
    smallest of them."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    larger = both.where("root > node").join(least, "node")
    hung = larger.select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
    least = hung.groupBy("node").agg(F.min("root").alias("least"))
    smaller = hung.join(least, "node").where("root > least").select("root", "least")
    return smaller.union(least).toDF("node", "root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for each linked node.

    ``links`` has two long columns, the ends of each link.  Every round hangs
    nodes lower, until all hang below their root; links that do so from the start
    need no round.  Neighbourhoods are only ever reduced to their minimum, so a
    node with any number of links stays cheap.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    links = materialize(links, "components")
    while not below_roots(links):
        links = materialize(hang_lower(links), "components")
    roots = links.select("root").distinct()
    return links.union(roots.select("root", "root"))
