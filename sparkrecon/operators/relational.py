"""Relational building blocks shared by the checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def align_sources(
    frames: dict[str, DataFrame],
    keys: list[str],
    measure: str = "amount",
    dtype: str = "decimal(38,4)",
) -> DataFrame:
    """Full outer alignment of per-source totals on ``keys``, one column per source.

    Each frame holds ``keys`` and ``measure`` and at most one row per key. They
    are stacked and summed in one shuffle instead of chaining full outer joins;
    a side without a row for a key contributes 0, and NULL keys match NULL keys.
    Output columns are ``keys`` followed by one column per frame name.
    """
    names = list(frames)
    zero = F.lit(0).cast(dtype)
    parts = []
    for name, df in frames.items():
        cols = [F.col(k) for k in keys]
        cols += [
            (F.coalesce(F.col(measure).cast(dtype), zero) if n == name else zero).alias(n)
            for n in names
        ]
        parts.append(df.select(*cols))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy(*keys).agg(*[F.sum(n).cast(dtype).alias(n) for n in names])


def flag_anomalies(df: DataFrame, diff: str = "difference", threshold=0) -> DataFrame:
    """Rows whose signed difference is strictly above the threshold (one-sided on purpose)."""
    return df.where(F.col(diff) > F.lit(threshold))


def direction(diff: str | Column = "difference") -> Column:
    """'over', 'under' or 'equal' by the sign of the difference."""
    d = F.col(diff) if isinstance(diff, str) else diff
    return F.when(d > 0, "over").when(d < 0, "under").otherwise("equal")


def latest_run_rows(df: DataFrame, run_col: str = "run_date") -> DataFrame:
    """All rows carrying the greatest value of ``run_col`` (a one-row aggregate, joined back)."""
    latest = df.agg(F.max(run_col).alias(run_col))
    return df.join(latest, run_col, "left_semi").select(*df.columns)


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Select (and order) ``keep``, or drop ``drop``."""
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, names: list[str] | dict[str, str]) -> DataFrame:
    """Rename by position (a list of new names) or by mapping."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    return df.toDF(*names)


def conform_types(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Cast the named columns; a value that does not fit becomes NULL instead of failing."""
    return df.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in schema.items()})


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values (e.g. ``sale_type=2``)."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()])
    return df.where(cond)


def filter_period(df: DataFrame, key: str, start: int, inclusive: bool = True) -> DataFrame:
    """Lower bound on an integer period or day key; NULL keys fail."""
    return df.where(F.col(key) >= start if inclusive else F.col(key) > start)


def filter_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every column in ``cols`` is present."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def enrich_company(df: DataFrame, company: DataFrame, key: str = "company_code", dim_key: str = "company_code") -> DataFrame:
    """Left join to the company dimension on possibly differently named keys.

    The dimension is small; Spark broadcasts it by its measured size.
    """
    dim = company.withColumnRenamed(dim_key, "_dim_key")
    return df.join(dim, df[key] == dim["_dim_key"], "left").drop("_dim_key")


def latest_snapshots(runs: DataFrame, run_col: str = "run_date", n: int = 2) -> DataFrame:
    """The ``n`` newest distinct run days."""
    return runs.select(run_col).distinct().orderBy(F.desc(run_col)).limit(n)


def first_rows(df: DataFrame, order_by: list[str | Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a sample)."""
    return df.orderBy(*order_by).limit(n)


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A derived table ready to join: broadcast when it has at most ``max_rows`` rows.

    Catalyst sizes an aggregate from its input, so a per-company table built
    from terabytes of lines looks large and would be joined by shuffling the
    lines. The table is materialised once in the shared checkpoint folder
    (cutting its lineage), its rows are counted, and only a table within the
    bound is broadcast; a larger one is returned for a shuffle join.
    """
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return F.broadcast(saved) if saved.count() <= max_rows else saved


# Rows that one task of a line-level aggregation holds at most, on average.
ROWS_A_PART = 500_000


def parts_for(spark: SparkSession, rows: int) -> int:
    """Parts for a shuffle of so many rows: the session's number, or more where a task's share would grow too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_A_PART))
