"""How long customers stay: unbroken customer periods, and survival of subscriptions by age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF, count_if, is_false, ratio

#: Day number that stands for "no end"; later than any date.
NO_END = 1 << 31


def month_number(day: Column) -> Column:
    """Number of a date's month, counted from year 0."""
    return F.year(day) * 12 + F.month(day)


def customer_periods(subscriptions: DataFrame) -> DataFrame:
    """Unbroken runs of days on which an account held a paid subscription.

    Both ends of a subscription count as covered, and one that starts the day after another
    ends continues its period. Subscriptions without account or start, or that end before they
    start, are left out. They are merged per account and start day first, so an account
    with very many subscriptions brings at most one row a day to its window.
    """
    start, last = F.unix_date("start_date").cast("long"), F.coalesce(F.unix_date("end_date").cast("long"), F.lit(NO_END))
    starts = (subscriptions.where(is_false("is_trial") & F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
              .select("account_id", start.alias("first"), last.alias("last")).where("last >= first")
              .groupBy("account_id", "first").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("subscriptions")))
    by_start = Window.partitionBy("account_id").orderBy("first")
    covered = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    periods = (starts.withColumn("opens", F.coalesce(F.col("first") > covered + 1, F.lit(True)).cast("long"))
               .withColumn("period_no", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("account_id", "period_no")
               .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("subscriptions").alias("subscriptions")))
    before = F.lag("last").over(Window.partitionBy("account_id").orderBy("period_no"))
    date = lambda c: F.date_from_unix_date(F.when(F.col(c) < NO_END, F.col(c)).cast("int"))
    return periods.select("account_id", "period_no", date("first").alias("period_start"), date("last").alias("period_end"),
                          "subscriptions", (F.col("first") - before - 1).alias("gap_days"))


def subscription_survival(subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of paid subscriptions still running at each month of age, per plan tier.

    Subscriptions that still run on ``as_of`` count for the months seen so far and then leave
    without an end (the Kaplan-Meier estimate). Ages at which none leaves are filled in from the
    next age at which one does.
    """
    day = F.lit(as_of).cast("date")
    ended = F.coalesce(F.col("end_date") <= day, F.lit(False))
    ages = (subscriptions.where(is_false("is_trial") & (F.col("start_date") <= day)
                                & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
            .select("plan_tier", ended.alias("has_ended"),
                    (month_number(F.when(ended, F.col("end_date")).otherwise(day)) - month_number(F.col("start_date"))).cast("long").alias("age"))
            .groupBy("plan_tier", "age").agg(F.count(F.lit(1)).alias("leaving"), count_if(F.col("has_ended")).alias("ended")))
    by_age = Window.partitionBy("plan_tier").orderBy("age")
    filled = (ages.withColumn("at_risk", F.sum("leaving").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("from", F.coalesce(F.lag("age").over(by_age) + 1, F.lit(0).cast("long")))
              .withColumn("age_months", F.explode(F.sequence("from", "age")))
              .withColumn("ended", F.when(F.col("age_months") == F.col("age"), F.col("ended")).otherwise(F.lit(0).cast("long"))))
    so_far = Window.partitionBy("plan_tier").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("plan_tier", "age_months", "at_risk", "ended",
                         F.product(1 - ratio("ended", "at_risk")).over(so_far).alias("survival_rate"))
