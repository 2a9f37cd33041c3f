"""Support health: ticket measures per account and per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF, count_if, is_true, month_start, ratio, round_half_away, utc_date


# Resolution hours are summed as decimals: exact, so monthly means do not depend on how
# rows were split into partitions or stream batches.
EXACT_HOURS = "decimal(20,9)"


def ticket_month(ts: str = "submitted_at"):
    """Month of the UTC calendar date of a ticket time."""
    return month_start(utc_date(ts))


def support_by_account(tickets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per account: volume, satisfaction, response/resolution times and recent activity.

    Ticket ids are the table key, so ticket counts are conditional counts. Age runs
    from the UTC date of submission to ``as_of`` and is negative for later tickets,
    which therefore count as recent. One hash aggregate; a very large account is
    pre-aggregated map-side before the shuffle.
    """
    score = F.col("satisfaction_score")
    age = F.datediff(F.lit(as_of).cast("date"), utc_date("submitted_at"))
    tid = F.col("ticket_id").isNotNull()
    return tickets.groupBy("account_id").agg(
        F.count("ticket_id").alias("total_tickets"),
        F.min("submitted_at").alias("first_ticket_date"),
        F.max("submitted_at").alias("last_ticket_date"),
        count_if(tid & score.isNotNull()).alias("tickets_with_satisfaction"),
        F.avg(score).alias("avg_satisfaction_score"),
        F.min(score).alias("min_satisfaction_score"),
        count_if(tid & (score <= 3)).alias("low_satisfaction_count"),
        count_if(tid & (score <= 2)).alias("very_low_satisfaction_count"),
        F.avg(F.when(age <= 30, score)).alias("satisfaction_last_30d"),
        F.avg(F.when(age <= 90, score)).alias("satisfaction_last_90d"),
        F.avg("first_response_time_minutes").alias("avg_first_response_minutes"),
        F.max("first_response_time_minutes").alias("max_first_response_minutes"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
        F.max("resolution_time_hours").alias("max_resolution_hours"),
        count_if(tid & is_true("escalation_flag")).alias("escalated_tickets"),
        count_if(tid & (F.col("priority") == "high")).alias("high_priority_tickets"),
        count_if(tid & (age <= 30)).alias("tickets_last_30d"),
        count_if(tid & (age <= 90)).alias("tickets_last_90d"))


MONTHLY_SUPPORT_COLUMNS = [
    "ticket_month", "total_tickets", "accounts_with_tickets", "tickets_with_satisfaction",
    "avg_satisfaction_score", "low_satisfaction_tickets", "accounts_with_low_satisfaction",
    "high_satisfaction_tickets", "avg_first_response_minutes", "avg_resolution_hours",
    "escalated_tickets", "accounts_with_escalations", "high_priority_tickets",
]


def support_account_months(tickets: DataFrame) -> DataFrame:
    """Tickets reduced to one row per (ticket_month, account_id) with additive measures.

    The distinct-account counts of the monthly model become plain counts of flags at
    this grain, and every measure is a sum, so the grain also merges incrementally
    (the streaming version upserts exactly these rows).
    """
    score = F.col("satisfaction_score")
    tid = F.col("ticket_id").isNotNull()
    return (tickets.withColumn("ticket_month", ticket_month())
            .groupBy("ticket_month", "account_id").agg(
                F.count("ticket_id").alias("n_tickets"),
                count_if(tid & score.isNotNull()).alias("n_scored"),
                F.sum(score).alias("sum_score"),
                count_if(tid & (score <= 3)).alias("n_low"),
                count_if(tid & (score >= 4)).alias("n_high"),
                F.count("first_response_time_minutes").alias("n_response"),
                F.sum("first_response_time_minutes").alias("sum_response"),
                F.count("resolution_time_hours").alias("n_resolution"),
                F.sum(F.col("resolution_time_hours").cast(EXACT_HOURS)).alias("sum_resolution"),
                count_if(tid & is_true("escalation_flag")).alias("n_escalated"),
                count_if(tid & (F.col("priority") == "high")).alias("n_high_priority")))


def monthly_support_from_account_months(account_months: DataFrame) -> DataFrame:
    """Monthly support measures from the (month, account) grain."""
    known = F.col("account_id").isNotNull()
    def total(c):
        return F.sum(c).cast("long")
    return (account_months.groupBy("ticket_month").agg(
        total("n_tickets").alias("total_tickets"),
        count_if(known & (F.col("n_tickets") > 0)).alias("accounts_with_tickets"),
        total("n_scored").alias("tickets_with_satisfaction"),
        round_half_away(ratio(F.sum("sum_score"), F.sum("n_scored")), 2).alias("avg_satisfaction_score"),
        total("n_low").alias("low_satisfaction_tickets"),
        count_if(known & (F.col("n_low") > 0)).alias("accounts_with_low_satisfaction"),
        total("n_high").alias("high_satisfaction_tickets"),
        round_half_away(ratio(F.sum("sum_response"), F.sum("n_response")), 2)
        .alias("avg_first_response_minutes"),
        ratio(F.sum("sum_resolution"), F.sum("n_resolution")).alias("avg_resolution_hours"),
        total("n_escalated").alias("escalated_tickets"),
        count_if(known & (F.col("n_escalated") > 0)).alias("accounts_with_escalations"),
        total("n_high_priority").alias("high_priority_tickets"))
        .select(*MONTHLY_SUPPORT_COLUMNS))


def monthly_support_metrics(tickets: DataFrame) -> DataFrame:
    """Twelve monthly ticket measures (month of the UTC submission date).

    Two aggregation steps instead of several distinct counts: tickets go to the
    (month, account) grain first, then to months. Neither step copies rows.
    """
    return monthly_support_from_account_months(support_account_months(tickets))
