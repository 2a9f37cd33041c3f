"""Numbering rows in a given order without bringing a group together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stash


def numbered(rows: DataFrame, order: Sequence[Column], group: str | None = None) -> DataFrame:
    """Add ``number`` (from 0, in the given order) and ``total``, the rows of the group.

    A distributed sort puts the rows of a group into neighbouring partitions, so a row's number is
    its place in its partition plus the group's rows in earlier ones. Only those counts, one for
    each partition and group, meet in a window. ``group`` holds no NULL; without it, all rows are
    one group. The rows are written to the work folder twice: before the sort, which would
    otherwise compute them once more to find its ranges, and after it, so that a repeated task
    can't number them differently.
    """
    by = [group] if group else []
    sorted_rows = stash(stash(rows, "unnumbered").orderBy(*by, *order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    sorted_rows = sorted_rows.withColumn("_part", F.shiftright("_at", 33))
    counts = sorted_rows.groupBy("_part", *by).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_part", *by, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(whole).alias("total"))
    return (sorted_rows.join(counts, ["_part", *by]).withColumn("number", F.col("_at") + F.col("_shift"))
            .select(*rows.columns, "number", "total"))
