"""Helpers shared by the corpus operators: text columns and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.session import work_folder

# ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \n\t\x0b\x0c\r"


def text_of(column: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def text_bytes(column: str | Column = "text") -> Column:
    """The text's UTF-8 bytes; Python splits bytes at exactly the ASCII blanks."""
    return text_of(column).cast("binary")


def without_blanks(text: Column) -> Column:
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to the shared work folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and Spark knows the table's true size when it plans joins.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
