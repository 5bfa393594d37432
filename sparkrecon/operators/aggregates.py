"""Aggregation operators of the reconciliation checks, as composable DataFrame functions.

All of them are grouped aggregations: Spark computes partial aggregates on
every task before the shuffle, so a key holding a large share of the rows is
combined locally and never arrives whole at one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import WIDE_MONEY, round_half_away, signed_by_type, to_millions
from ..functions.text import native_amount


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_measures(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Several measures summed per key; a group without values gives 0, not NULL."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def net_sales(
    df: DataFrame, keys: list[str], amount: str = "net_amount", type_col: str = "invoice_type", unit: int = 1_000_000
) -> DataFrame:
    """Sales (type 2) minus returns (type 3) per key, divided by ``unit`` and rounded half away."""
    total = F.sum(signed_by_type(amount, type_col))
    scaled = to_millions(total) if unit == 1_000_000 else total.cast("decimal(30,4)") / F.lit(unit)
    return df.groupBy(*keys).agg(round_half_away(scaled, 0).cast("long").alias("net"))


def pivot_net(
    df: DataFrame, keys: list[str], type_col: str = "invoice_type", amount: str = "amount", plus: int = 2, minus: int = 3
) -> DataFrame:
    """Types pivoted into fixed, zero-filled sale and return columns, and their net.

    The pivot values are fixed, so a period without returns (or without sales)
    still has both columns.
    """
    wide = df.groupBy(*keys).pivot(type_col, [plus, minus]).agg(F.sum(amount))
    sales = F.coalesce(F.col(str(plus)), F.lit(0))
    returns = F.coalesce(F.col(str(minus)), F.lit(0))
    return wide.select(*keys, sales.alias("sales"), returns.alias("returns"), (sales - returns).alias("net"))


def daily_net_rollup(
    df: DataFrame, keys: list[str], date_key: str = "date_key", amount: str = "real_amount", type_col: str = "invoice_type"
) -> DataFrame:
    """Net per day (and ``keys``) rounded half away to whole units, then summed to the month."""
    days = df.groupBy(*keys, date_key).agg(F.sum(signed_by_type(amount, type_col)).alias("_day"))
    return days.groupBy(*keys, F.floor(F.col(date_key) / 100).cast("int").alias("year_month")).agg(
        F.sum(round_half_away("_day", 0)).cast(WIDE_MONEY).alias("amount")
    )


def grand_total(df: DataFrame, measure: str, where: Column | None = None) -> DataFrame:
    """One row: the total over all rows and over the rows meeting ``where``."""
    cols = [F.coalesce(F.sum(measure), F.lit(0)).alias("total")]
    if where is not None:
        cols.append(F.coalesce(F.sum(F.when(where, F.col(measure))), F.lit(0)).alias("total_where"))
    return df.agg(*cols)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Row count beside distinct key count, and whether the key is unique."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys")).withColumn(
        "is_unique", F.col("row_count") == F.col("distinct_keys")
    )


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``, NULL included."""
    return df.select(*cols).distinct()


def latest_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """The greatest value of each column, in one row."""
    return df.agg(*[F.max(c).alias(c) for c in cols])
