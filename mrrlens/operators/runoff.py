"""How much of the paying book's MRR remains over the next months, if no customer is won."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact_sum, ratio
from ..functions.expressions import EXACT_MONEY
from .lifecycle import month_number, subscription_survival
from .revenue import calculated_mrr
from .risk import is_paying

MONTHS_AHEAD = 12


def mrr_runoff(subscriptions: DataFrame, forecast_date: str, is_past: bool) -> DataFrame:
    """Expected MRR of the subscriptions paying on ``forecast_date``, a month's last day, per tier and following month.

    A subscription keeps its MRR with the chance that one of its tier and age survives so much
    longer; beyond the oldest age seen, survival stays as it is. Only what had happened by
    ``forecast_date`` enters the forecast. With ``is_past`` the MRR that did remain stands beside it,
    else NULL. Subscriptions are first summed up per tier, age and months left, so what
    is spread over the months grows with the ages, not with the subscriptions.
    """
    day = F.lit(forecast_date).cast("date")
    months_from = lambda a, b: (month_number(b) - month_number(a)).cast("int")
    mrr = F.coalesce(calculated_mrr(), F.lit(0.0)).cast(EXACT_MONEY)
    left = F.coalesce(F.least(months_from(day, F.col("end_date")), F.lit(MONTHS_AHEAD + 1)), F.lit(MONTHS_AHEAD + 1))
    book = (subscriptions.where(is_paying(day))
            .select("plan_tier", months_from(F.col("start_date"), day).alias("age"), left.alias("left"), mrr.alias("mrr"))
            .groupBy("plan_tier", "age", "left").agg(F.sum("mrr").alias("mrr")))
    curves = (subscription_survival(subscriptions, forecast_date).groupBy(F.col("plan_tier").alias("tier"))
              .agg(F.array_sort(F.collect_list(F.struct("age_months", "survival_rate"))).alias("curve")))  # one value a month of age
    survival = lambda age: F.element_at("curve", F.least(age + 1, F.size("curve")))["survival_rate"]
    ahead = F.col("ahead")
    spread = (book.join(curves, book["plan_tier"].eqNullSafe(curves["tier"]))
              .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))))
              .withColumn("expected", F.col("mrr").cast("double") * survival(F.col("age") + ahead) / survival(F.col("age"))))
    remaining = exact_sum(F.when(F.col("left") > ahead, F.col("mrr")).otherwise(0)) if is_past else F.lit(None).cast("double")
    return spread.groupBy("plan_tier", "ahead").agg(
        exact_sum("mrr").alias("book_mrr"), F.sum("expected").alias("expected_mrr"), remaining.alias("remaining_mrr")).select(
        day.alias("forecast_date"), "plan_tier", F.add_months(F.trunc(day, "month"), ahead).alias("month_start"),
        "book_mrr", "expected_mrr", "remaining_mrr")


def runoff_errors(forecast: DataFrame) -> DataFrame:
    """Per past forecast and month: expected and remaining MRR of all tiers, and the error as a share of the book."""
    return (forecast.where(F.col("remaining_mrr").isNotNull()).groupBy("forecast_date", "month_start")
            .agg(*[exact_sum(c).alias(c) for c in ("book_mrr", "expected_mrr", "remaining_mrr")])
            .withColumn("error_share", ratio(F.col("expected_mrr") - F.col("remaining_mrr"), "book_mrr")))
