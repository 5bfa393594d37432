"""Monthly USD rates: a checked lookup table and the joins that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import RATE


def checked_rates(usd_rates: DataFrame) -> DataFrame:
    """One rate per (year_month, currency_code).

    Identical repeated rows count once. Two different rates for one pair stop
    the job: the error is raised inside the plan while the rates are read, so no
    separate pass over them is needed.
    """
    grouped = usd_rates.groupBy("year_month", "currency_code").agg(
        F.min("usd_rate").alias("lo"), F.max("usd_rate").alias("hi")
    )
    rate = F.when(
        F.col("lo") != F.col("hi"),
        F.raise_error(
            F.concat(
                F.lit("conflicting USD rates for month "),
                F.col("year_month").cast("string"),
                F.lit(" and currency "),
                F.col("currency_code"),
            )
        ),
    ).otherwise(F.col("lo"))
    return grouped.select("year_month", "currency_code", rate.cast(RATE).alias("usd_rate"))


def rate_table(usd_rates: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Checked rates named by currency; codes without a name drop."""
    return (
        checked_rates(usd_rates)
        .join(currency_names.select("currency_code", "currency_name"), "currency_code", "inner")
        .select("year_month", "currency_code", "currency_name", "usd_rate")
    )


def attach_rates(df: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Join the rate of each row's (year_month, currency_code).

    ``how="left"`` keeps rows without a rate (rate NULL, nothing carried
    forward); ``how="inner"`` drops them. The rate table is one row per key, so
    the join never multiplies rows. It is tiny and Spark broadcasts it by size.
    """
    return df.join(rates, ["year_month", "currency_code"], how)


def usd_value(amount: str, rate: str = "usd_rate"):
    """Exact product of an amount and a rate.

    Both are narrowed first so the product keeps all 14 decimals inside
    ``decimal(38,14)``; an amount or rate too large for that fails loudly
    instead of losing digits.
    """
    return F.col(amount).cast("decimal(20,4)") * F.col(rate).cast("decimal(17,10)")
