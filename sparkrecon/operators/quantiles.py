"""Exact order statistics per group without collecting a group into one task.

``percentile``/``median`` keep every value of a group in one aggregation
buffer, which fails when one group holds a large share of the rows. Instead:

1. a mergeable quantile sketch (``percentile_approx``) brackets the wanted rank
   within a narrow value interval, with partial aggregation on every task;
2. equal values inside the bracket (a fraction of about ``6 / accuracy`` of the
   group) are counted, and all values below it count as one;
3. running totals of these counts give the value at the rank.

A group whose bracket misses the rank (the sketch guarantees it does not) has
all its values counted, so the result is exact in every case. The
per-group tables (one row per group) are joined to the values by a
size-checked broadcast, so the values are never shuffled for those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .relational import bounded_broadcast


def exact_lower_median(df: DataFrame, key: str, value: str, accuracy: int = 100_000) -> DataFrame:
    """Per ``key``: the lower median of the non-NULL ``value``s (rank ``(n + 1) div 2``), repeats counted."""
    vals = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    margin = 3.0 / accuracy
    stats = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(
        key,
        F.floor((F.col("_n") + 1) / 2).alias("_k"),
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
    )
    stats = bounded_broadcast(stats)
    upto = vals.join(stats, key).where(F.col(value) <= F.col("_hi"))
    found = bounded_broadcast(_at_rank(upto, key, F.when(F.col(value) >= F.col("_lo"), F.col(value))))
    missed = stats.join(found, key, "left_anti")
    if missed.isEmpty():
        return found
    return found.unionByName(_at_rank(vals.join(missed, key), key, F.col(value)))


def _at_rank(values: DataFrame, key: str, value: Column) -> DataFrame:
    """Per ``key`` the value at rank ``_k``; a NULL value stands for everything below the others."""
    counts = values.groupBy(key, "_k", value.alias("median")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(key).orderBy("median"))
    reached = counts.withColumn("_upto", so_far).where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_n") < F.col("_k")))
    return reached.where(F.col("median").isNotNull()).select(key, "median")
