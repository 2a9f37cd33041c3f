"""Daily reports for the support and product teams: ticket backlog and feature error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF, ratio, utc_date


def support_backlog(tickets: DataFrame, start: str = "2023-01-01", end: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets opened, closed and still open per UTC day from ``start`` to ``end``, and how long the open ones have waited.

    Each ticket adds itself and its opening day to running totals when it opens and takes both
    away when it closes, so no ticket is expanded over its days. Earlier days are summed into one,
    so the running totals see one row a day, whatever the number of tickets. A ticket that
    closes before it opens closes on its opening day.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    opened, closed = utc_date("submitted_at"), utc_date("closed_at")
    known = tickets.where(F.col("submitted_at").isNotNull()).select(
        opened.alias("opened"), F.when(closed.isNotNull(), F.greatest(opened, closed)).alias("closed"))
    moves = known.groupBy("opened", "closed").agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.array(F.struct(F.col("opened").alias("day"), F.col("n").alias("opens"), F.lit(0).cast("long").alias("closes")),
                          F.struct(F.col("closed").alias("day"), F.lit(0).cast("long").alias("opens"), F.col("n").alias("closes")))).alias("move"),
        F.unix_date("opened").alias("since")).select("move.*", "since").where(F.col("day") <= last)
    days = tickets.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day"), *[F.lit(0).cast("long").alias(c) for c in ("opens", "closes", "since")])
    daily = (moves.withColumn("day", F.greatest("day", F.date_sub(first, 1))).unionByName(days).groupBy("day")
             .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"),
                  F.sum((F.col("opens") - F.col("closes")) * F.col("since")).alias("since")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("day", "opens", "closes", F.sum(F.col("opens") - F.col("closes")).over(so_far).alias("open"),
                           F.sum("since").over(so_far).alias("since"))
    return running.where(F.col("day") >= first).select(
        F.col("day").alias("date_day"), F.col("opens").alias("opened_tickets"), F.col("closes").alias("closed_tickets"),
        F.col("open").alias("open_tickets"),
        ratio(F.col("open") * F.unix_date("day") - F.col("since"), F.col("open")).alias("avg_open_days"))


def feature_error_rates(usage: DataFrame, days: int = 28) -> DataFrame:
    """Error rate of each feature and day against the feature's own ``days`` calendar days before.

    Usage is summed per feature and day before the window, which so holds one row a day however
    busy a feature is. Rows without feature, date or one of the counts are left out.
    """
    needed = ["feature_name", "usage_date", "usage_count", "error_count"]
    daily = usage.dropna(subset=needed).groupBy("feature_name", "usage_date").agg(
        F.sum("usage_count").alias("usage_count"), F.sum("error_count").alias("error_count"))
    before = Window.partitionBy("feature_name").orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1)
    return (daily.withColumn("error_rate", ratio("error_count", "usage_count"))
            .withColumn("baseline_error_rate", ratio(F.sum("error_count").over(before), F.sum("usage_count").over(before)))
            .select(*needed, "error_rate", "baseline_error_rate",
                    (F.col("error_rate") - F.col("baseline_error_rate")).alias("error_rate_change")))
