"""Calendars: month and day spines generated by Spark, never collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF, month_start


def month_spine(spark: SparkSession, start: str, end: str = DEFAULT_AS_OF) -> DataFrame:
    """One ``month_start`` per month from the month of ``start`` through that of ``end``.

    The start is truncated to its month first, so a mid-month start still yields every
    month up to and including the end month.
    """
    lo, hi = F.trunc(F.lit(start).cast("date"), "month"), F.trunc(F.lit(end).cast("date"), "month")
    return (spark.range(1)
            .select(F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
                              .otherwise(F.array().cast("array<date>"))).alias("month_start")))


def subscription_bounds(subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row ``(spine_lo, spine_hi)``: first start month and last end month of the book.

    With no end date at all the upper bound is the month of ``as_of``. Later open
    subscriptions do not extend the range.
    """
    return (subscriptions
            .agg(F.min("start_date").alias("_lo"), F.max("end_date").alias("_hi"))
            .select(month_start("_lo").alias("spine_lo"),
                    F.coalesce(month_start("_hi"), F.trunc(F.lit(as_of).cast("date"), "month"))
                    .alias("spine_hi")))


def subscription_month_spine(subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Months from the earliest subscription start month to the latest end month."""
    b = subscription_bounds(subscriptions, as_of)
    return b.select(F.explode(
        F.when(F.col("spine_lo") <= F.col("spine_hi"),
               F.sequence("spine_lo", "spine_hi", F.expr("INTERVAL 1 MONTH")))
        .otherwise(F.array().cast("array<date>"))).alias("month_start"))


def day_spine(spark: SparkSession, start: str = "2023-01-01", end: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``, with calendar attributes.

    ``date_day_of_week`` counts Sunday as 1; ``date_week`` is the Sunday-based week of
    the year (0-53), the week before the year's first Sunday being week 0.
    """
    lo, hi = F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)
    d = F.col("date_day")
    return (spark.range(1)
            .select(F.explode(F.when(lo <= hi, F.sequence(lo, hi))
                              .otherwise(F.array().cast("array<date>"))).alias("date_day"))
            .select(
                d, F.year(d).alias("date_year"), F.month(d).alias("date_month"),
                F.dayofmonth(d).alias("date_day_of_month"), F.quarter(d).alias("date_quarter"),
                F.dayofweek(d).alias("date_day_of_week"),
                F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("date_week"),
                F.trunc(d, "month").alias("date_month_start"),
                F.trunc(d, "quarter").alias("date_quarter_start"),
                F.trunc(d, "year").alias("date_year_start")))
