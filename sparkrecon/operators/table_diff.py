"""Comparing two copies of a keyed table by a tree of checksums.

The range of keys is cut into many parts, and each part's rows are summed up as
checksums on either side. Only where the sums differ are the parts cut further,
and only the rows of parts that still differ at the end are compared value by
value. Equal tables cost one pass over each and a few thousand sums; on tables
that are sorted by key, later passes skip the files that hold no differing part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import parts_for

PARTS = 4096
SMALLEST_PART = 256


def compare_tables(origin: DataFrame, copy: DataFrame, key: str, parts: int = PARTS, smallest_part: int = SMALLEST_PART) -> DataFrame:
    """One row per value of the integer ``key`` on which the tables differ; none if they are equal.

    ``change`` is ``missing`` (not in the copy), ``added`` (not in the origin),
    ``altered`` (a value differs) or ``copies`` (equal values, but another number
    of rows). ``altered_columns`` names the columns that differ, joined by
    commas. Rows of one key are taken to be copies of each other; null equals
    only null. The order of rows and their spread over files don't matter.
    """
    sides = origin.select(*origin.columns, F.lit(True).alias("_old")).unionByName(copy.select(*copy.columns, F.lit(False).alias("_old")))
    low, high = sides.agg(F.min(key), F.max(key)).first()
    width = max(1, ((high or 0) - (low or 0)) // parts + 1)
    part = lambda size: F.coalesce(F.floor((F.col(key) - (low or 0)) / size), F.lit(-1))
    open_rows = sides
    while True:
        sums = _sums(open_rows, part(width), origin.columns).take(parts)
        differing = [r.part for r in sums]
        # Where most parts differ, smaller ones would not leave out much.
        if width <= smallest_part or not differing or len(differing) > parts // 16:
            break
        open_rows, width = _within(sides, key, part(width), width, low or 0, differing), max(1, width // 16)
    if len(differing) < parts:
        open_rows = _within(sides, key, part(width), width, low or 0, differing)
    return _by_value(open_rows, key, origin.columns, parts_for(sides.sparkSession, sum(r.rows for r in sums)))


def _digest(*columns: str) -> Column:
    """A hash that also tells which of the columns are null."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _sums(sides: DataFrame, part: Column, columns: list[str]) -> DataFrame:
    """The parts whose rows have different checksums on the two sides, and their number of rows."""
    digest, sign = _digest(*columns), F.when(F.col("_old"), 1).otherwise(-1)
    halves = [F.shiftrightunsigned(digest, 32), digest.bitwiseAND(F.lit((1 << 32) - 1))]
    sums = sides.groupBy(part.alias("part")).agg(*[F.sum(h * sign).alias(f"s{i}") for i, h in enumerate(halves)], F.sum(sign).alias("n"), F.count(F.lit(1)).alias("rows"))
    return sums.where("s0 <> 0 OR s1 <> 0 OR n <> 0").select("part", "rows")


def _within(sides: DataFrame, key: str, part: Column, width: int, low: int, differing: list[int]) -> DataFrame:
    """The rows of the differing parts; their outer bounds also reach the scan. There are few parts, so they are broadcast."""
    spark = sides.sparkSession
    chosen = spark.createDataFrame([(p,) for p in differing], "_part bigint")
    first, last = min(differing, default=0), max(differing, default=-1)
    bounds = F.col(key).between(low + first * width, low + (last + 1) * width - 1) | F.col(key).isNull()
    return sides.where(bounds).join(F.broadcast(chosen), part == F.col("_part"), "left_semi")


def _by_value(rows: DataFrame, key: str, columns: list[str], parts: int) -> DataFrame:
    values = [c for c in columns if c != key]
    old, new = F.col("_old"), ~F.col("_old")
    hashed = rows.select(key, "_old", *[_digest(c).alias(f"_{i}") for i, c in enumerate(values)])
    ends = [
        agg(F.when(side, F.col(f"_{i}"))).alias(f"{name}{i}")
        for i in range(len(values))
        for agg, side, name in ((F.min, old, "a"), (F.min, new, "b"), (F.max, old, "c"), (F.max, new, "d"))
    ]
    # A key has many sums, so its rows are brought together first: a task holds the keys of its part, not those of all it has read.
    keys = hashed.repartition(parts, key).groupBy(key).agg(F.count_if(old).alias("origin_rows"), F.count_if(new).alias("copy_rows"), *ends)
    altered = [F.when((F.col(f"a{i}") != F.col(f"b{i}")) | (F.col(f"c{i}") != F.col(f"d{i}")), F.lit(name)) for i, name in enumerate(values)]
    names = F.nullif(F.concat_ws(",", *altered), F.lit(""))
    change = (
        F.when(F.col("copy_rows") == 0, "missing")
        .when(F.col("origin_rows") == 0, "added")
        .when(names.isNotNull(), "altered")
        .when(F.col("origin_rows") != F.col("copy_rows"), "copies")
    )
    return keys.select(key, change.alias("change"), "origin_rows", "copy_rows", names.alias("altered_columns")).where("change IS NOT NULL")
