"""Writers for job results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    order_by: Sequence[str | Column] | None = None,
                    mode: str = "errorifexists", quote_all: bool = False,
                    header: bool = False) -> None:
    """Write ``df`` as delimited text lines.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the lines in key order.  Leading and
    trailing spaces of text values are kept.  Unless all values are to be
    quoted, they are written as they are, nulls as nothing, so quotes and
    backslashes come back unchanged; values must not hold ``sep``.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if not (quote_all or header):
        values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
        df.select(F.concat_ws(sep, *values).alias("line")).write.mode(mode).text(path)
        return
    (df.write.mode(mode)
       .option("sep", sep)
       .option("header", header)
       .option("quoteAll", quote_all)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a new Parquet folder (a new version of a collection)."""
    df.write.mode(mode).parquet(path)
