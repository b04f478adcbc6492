"""Exact quantiles per group without gathering a group in one task.

``percentile`` keeps every distinct value of a group in one buffer, which a
group holding a third of all rows cannot afford. Here a first pass counts
values per coarse bin, a window over the (small) bin histogram finds the bin
holding each requested rank, and a second pass counts exact values only in
those bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                           names: Sequence[str], bin_width: int = 1000) -> DataFrame:
    """Per group, for each p the smallest v such that at least p of the values are <= v.

    Nulls are ignored. Returns ``group``, ``n`` (non-null values) and one
    column per name in ``names``.
    """
    vals = df.select(group, value).filter(F.col(value).isNotNull())
    vals = vals.withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)))
    hist = vals.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(whole))
    targets = []
    for p, name in zip(probs, names):
        rank = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(p)).cast("long"))
        t = hist.filter((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_c") < rank)).select(
            group, "_bin", "_n", (rank - (F.col("_cum") - F.col("_c"))).alias("_r"), F.lit(name).alias("_q")
        )
        targets.append(t)
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    # Exact counts only inside the bins that hold a requested rank.
    exact = vals.join(wanted.select(group, "_bin").distinct(), [group, "_bin"], "left_semi")
    exact = exact.groupBy(group, "_bin", value).agg(F.count(F.lit(1)).alias("_c"))
    in_bin = Window.partitionBy(group, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = exact.withColumn("_cum", F.sum("_c").over(in_bin))
    picked = wanted.join(exact, [group, "_bin"]).filter(
        (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
    ).select(group, "_n", "_q", F.col(value).alias("_v"))
    out = picked.groupBy(group, "_n").pivot("_q", list(names)).agg(F.first("_v"))
    return out.withColumnRenamed("_n", "n")
