"""Revenue at risk of churn, and whether the support risk flags foretell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF, count_if, exact_sum, is_false, is_true, month_start, ratio, utc_date
from .revenue import calculated_mrr

RISK_FLAGS = ("has_low_satisfaction", "has_escalations", "high_ticket_volume")


def is_paying(day: Column) -> Column:
    """Whether a subscription is paid for and still running after ``day``; ends that lie later don't count yet."""
    return is_false("is_trial") & is_true(F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))


def revenue_at_risk(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, support: DataFrame,
                    as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per paying account: current MRR, change in product usage, and the support risk flags.

    Usage of the last ``days`` days, ``as_of`` included, is compared with the same number of days
    before. It is summed per subscription before it meets accounts, so one very busy
    subscription never travels as single rows. ``support`` is :func:`.support.support_by_account`.
    """
    day = F.lit(as_of).cast("date")
    mrr = (subscriptions.where(is_paying(day)).groupBy("account_id")
           .agg(F.coalesce(exact_sum(calculated_mrr()), F.lit(0.0)).alias("current_mrr")))
    age = F.datediff(day, "usage_date")
    of_window = lambda first: F.sum(F.when(age.between(first, first + days - 1), F.col("usage_duration_secs")))
    minutes = (usage.where(age.between(0, 2 * days - 1)).groupBy("subscription_id")
               .agg(of_window(0).alias("_recent"), of_window(days).alias("_prior"))
               .join(subscriptions.select("subscription_id", "account_id"), "subscription_id")
               .groupBy("account_id").agg(F.sum("_recent").alias("_recent"), F.sum("_prior").alias("_prior")))
    flags = {"has_low_satisfaction": F.col("avg_satisfaction_score") <= 3, "has_escalations": F.col("escalated_tickets") > 0,
             "high_ticket_volume": F.col("tickets_last_90d") >= 5}
    recent, prior = (F.coalesce(F.col(c) / 60, F.lit(0.0)) for c in ("_recent", "_prior"))
    return (accounts.select("account_id", "account_name").join(mrr, "account_id")
            .join(minutes, "account_id", "left")
            .join(support.select("account_id", *[is_true(flag).alias(name) for name, flag in flags.items()]), "account_id", "left")
            .select("account_id", "account_name", "current_mrr", recent.alias("usage_minutes_90d"), prior.alias("prior_usage_minutes_90d"),
                    (ratio(recent - prior, prior) * 100).alias("usage_change_pct"), *[is_true(c).alias(c) for c in RISK_FLAGS])
            .withColumn("risk_score", sum((F.col(c).cast("bigint") for c in RISK_FLAGS[1:]), F.col(RISK_FLAGS[0]).cast("bigint"))))


def _next_month(day: Column) -> Column:
    """The first start of a month after ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def account_months_at_risk(accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame, tickets: DataFrame,
                           first: str = "2023-01-01", last: str = "2024-12-01") -> DataFrame:
    """Every paying account at every month's start with its risk flags then, and whether it churned in that month.

    Tickets are dated events: each adds to its account's running counts from the next month's
    start on, and leaves the count of recent tickets once 90 days have passed. Events are summed
    per account and month first, so the running sums see one row per account and month,
    however many tickets an account files, and no range of dates is joined.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    from_month = F.greatest(_next_month(F.col("start_date")), lo)
    to_month = F.least(F.coalesce(month_start("end_date"), hi), hi)
    months = F.when(from_month <= to_month, F.sequence(from_month, to_month, F.expr("interval 1 month")))
    nothing = {c: F.lit(0) for c in ("tickets_90d", "scores", "score_sum", "escalated", "paying", "churned")}

    def events(rows: DataFrame, month: Column, **values: Column) -> DataFrame:
        return rows.select("account_id", month.alias("month"), *[values.get(c, zero).cast("bigint").alias(c) for c, zero in nothing.items()])

    observed = events(subscriptions.where(is_false("is_trial") & F.col("start_date").isNotNull()), F.explode(months), paying=F.lit(1))
    day, score = F.col("day"), F.col("satisfaction_score")
    filed = tickets.select("account_id", utc_date("submitted_at").alias("day"), "satisfaction_score", "escalation_flag").where("day is not null")
    arrived = events(filed, F.greatest(_next_month(day), lo), tickets_90d=F.lit(1), scores=score.isNotNull(),
                     score_sum=F.coalesce(score, F.lit(0)), escalated=is_true("escalation_flag"))
    left = events(filed, F.greatest(_next_month(F.date_add(day, 90)), lo), tickets_90d=F.lit(-1))
    churned = events(churn_events.where(F.col("churn_date").isNotNull()), month_start("churn_date"), churned=F.lit(1))

    monthly = (observed.union(arrived).union(left).union(churned).where((F.col("month") >= lo) & (F.col("month") <= hi) & F.col("account_id").isNotNull())
               .groupBy("account_id", "month").agg(*[F.sum(c).alias(c) for c in nothing]))
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("account_id", "month", "paying", "churned",
                             *[F.sum(c).over(so_far).alias(c) for c in ("tickets_90d", "scores", "score_sum", "escalated")])
    return (running.where("paying > 0").join(accounts.select("account_id"), "account_id", "left_semi")
            .select("account_id", "month", is_true(ratio("score_sum", "scores") <= 3).alias("has_low_satisfaction"),
                    (F.col("escalated") > 0).alias("has_escalations"), (F.col("tickets_90d") >= 5).alias("high_ticket_volume"),
                    (F.col("churned") > 0).alias("churned")))


def risk_flag_backtest(account_months: DataFrame) -> DataFrame:
    """Churn rates of account-months with and without each risk flag, and their ratio; always three rows."""
    churned = F.col("churned")
    counts = account_months.agg(*[F.struct(
        F.lit(c).alias("risk_flag"), count_if(F.col(c)).alias("flagged_observations"), count_if(F.col(c) & churned).alias("flagged_churned"),
        count_if(~F.col(c)).alias("other_observations"), count_if(~F.col(c) & churned).alias("other_churned")).alias(c) for c in RISK_FLAGS])
    return (counts.select(F.inline(F.array(*RISK_FLAGS)))
            .withColumn("flagged_churn_rate", ratio("flagged_churned", "flagged_observations"))
            .withColumn("other_churn_rate", ratio("other_churned", "other_observations"))
            .withColumn("lift", ratio("flagged_churn_rate", "other_churn_rate")))
