"""Connected components of a link table, in joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``id`` is connected with, as ``class_id``.

    ``links`` has ``a`` and ``b``. In every turn each id takes the smallest label among its
    neighbours; from the fourth turn on also the label of that label, so long chains
    shorten quickly. A null is no link; an empty table has no rows in the result.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).dropna().distinct())
    labels, turn = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("class_id")), 0
    while True:
        turn += 1
        near = both.join(labels, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "class_id", F.lit(None).alias("was"))
        found = near.union(labels.select("id", "class_id", F.col("class_id").alias("was"))).groupBy("id").agg(
            F.min("class_id").alias("class_id"), F.max("was").alias("was"))
        if turn > 3:
            jump = labels.select(F.col("id").alias("class_id"), F.col("class_id").alias("further"))
            found = found.join(jump, "class_id", "left").select("id", F.least("class_id", "further").alias("class_id"), "was")
        found = materialize(found)
        labels = found.select("id", "class_id")
        if found.filter("was != class_id").isEmpty():
            return labels
