"""Hierarchies kept as a table of parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import materialize


def all_ancestors(links: DataFrame) -> DataFrame:
    """Every node with each node above it, over any number of levels, from links ``(node, above)``.

    Each pass doubles the number of levels covered, so a chain of a million links takes 20 passes. Links
    that form a circle end too: all of its nodes, itself included, are then above each one.
    """
    reached = materialize(links.toDF("node", "above").dropna().distinct())
    found, before = reached.count(), 0
    while found > before:
        further = reached.toDF("node", "middle").join(reached.toDF("middle", "above"), "middle").select("node", "above")
        reached = materialize(reached.union(further).distinct())
        found, before = reached.count(), found
    return reached
