"""Staging: the raw CRM tables as the models consume them.

Staging keeps every raw value as it is (no trimming or re-casing) and only renames,
selects, parses time text and removes repeated usage ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_utc_timestamp

ACCOUNT_COLUMNS = [
    "account_id", "account_name", "industry", "country", "signup_date",
    "referral_source", "plan_tier", "seats", "is_trial", "customer_churn_flag",
]
SUBSCRIPTION_COLUMNS = [
    "subscription_id", "account_id", "start_date", "end_date", "plan_tier", "seats",
    "mrr_amount", "arr_amount", "is_trial", "upgrade_flag", "downgrade_flag",
    "churn_flag", "billing_frequency", "auto_renew_flag",
]
CHURN_EVENT_COLUMNS = [
    "churn_event_id", "account_id", "churn_date", "churn_reason", "refund_amount_usd",
    "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation", "feedback_text",
]
FEATURE_USAGE_COLUMNS = [
    "usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
    "usage_duration_secs", "error_count", "is_beta_feature",
]
TICKET_COLUMNS = [
    "ticket_id", "account_id", "submitted_at", "closed_at", "resolution_time_hours",
    "priority", "first_response_time_minutes", "satisfaction_score", "escalation_flag",
    "subject", "body",
]


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Ten account columns; the raw ``churn_flag`` becomes ``customer_churn_flag``."""
    return raw.select(*[F.col("churn_flag").alias(c) if c == "customer_churn_flag" else F.col(c)
                        for c in ACCOUNT_COLUMNS])


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    """All fourteen subscription columns, unchanged (contradictory flags included)."""
    return raw.select(*SUBSCRIPTION_COLUMNS)


def stage_churn_events(raw: DataFrame) -> DataFrame:
    """Nine churn event columns; ``reason_code`` becomes ``churn_reason``."""
    return raw.select(*[F.col("reason_code").alias(c) if c == "churn_reason" else F.col(c)
                        for c in CHURN_EVENT_COLUMNS])


def stage_feature_usage(raw: DataFrame) -> DataFrame:
    """Usage rows whose non-NULL ``usage_id`` occurs exactly once in the raw table.

    Every copy of a repeated id goes, exact copies included; no representative is
    kept. NULL ids are removed before the shuffle so they cannot pile up in one task;
    the id count is a window over one hash shuffle on ``usage_id`` (ids are close to
    unique, so that shuffle has no hot key). Its number of partitions is given, which keeps
    adaptive execution from merging them by their compressed size: ids compress so well that a
    task would then sort and count too many of them.
    """
    by_id = Window.partitionBy("usage_id")
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (raw.select(*FEATURE_USAGE_COLUMNS)
            .where(F.col("usage_id").isNotNull())
            .repartition(partitions, "usage_id")
            .withColumn("_copies", F.count(F.lit(1)).over(by_id))
            .where(F.col("_copies") == 1)
            .drop("_copies"))


def stage_support_tickets(raw: DataFrame) -> DataFrame:
    """Eleven ticket columns; submitted and closed time text parsed as UTC timestamps."""
    return raw.select(*[parse_utc_timestamp(c).alias(c) if c in ("submitted_at", "closed_at")
                        else F.col(c) for c in TICKET_COLUMNS])


def unparsable_ticket_times(raw: DataFrame) -> DataFrame:
    """One row: how many non-empty submitted/closed texts could not be read as times."""
    def bad(c: str):
        text = F.col(c)
        return F.sum(F.when((F.trim(text) != "") & parse_utc_timestamp(c).isNull(), 1)
                     .otherwise(0)).cast("long")
    return raw.agg(bad("submitted_at").alias("unparsable_submitted_at"),
                   bad("closed_at").alias("unparsable_closed_at"))
