"""Declared schemas of the raw CRM tables, applied at read time.

Reading with a declared schema (rather than inferring it) keeps the job stable when a
file arrives with a drifting type and lets the Parquet reader prune columns up front.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _F, _B = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRM_ACCOUNTS = _schema(
    ("account_id", _S), ("account_name", _S), ("industry", _S), ("country", _S),
    ("signup_date", _D), ("referral_source", _S), ("plan_tier", _S), ("seats", _L),
    ("is_trial", _B), ("churn_flag", _B),
)

CRM_SUBSCRIPTIONS = _schema(
    ("subscription_id", _S), ("account_id", _S), ("start_date", _D), ("end_date", _D),
    ("plan_tier", _S), ("seats", _L), ("mrr_amount", _F), ("arr_amount", _F),
    ("is_trial", _B), ("upgrade_flag", _B), ("downgrade_flag", _B), ("churn_flag", _B),
    ("billing_frequency", _S), ("auto_renew_flag", _B),
)

CRM_CHURN_EVENTS = _schema(
    ("churn_event_id", _S), ("account_id", _S), ("churn_date", _D), ("reason_code", _S),
    ("refund_amount_usd", _F), ("preceding_upgrade_flag", _B),
    ("preceding_downgrade_flag", _B), ("is_reactivation", _B), ("feedback_text", _S),
)

CRM_FEATURE_USAGE = _schema(
    ("usage_id", _S), ("subscription_id", _S), ("usage_date", _D), ("feature_name", _S),
    ("usage_count", _L), ("usage_duration_secs", _L), ("error_count", _L),
    ("is_beta_feature", _B),
)

CRM_SUPPORT_TICKETS = _schema(
    ("ticket_id", _S), ("account_id", _S), ("submitted_at", _S), ("closed_at", _S),
    ("resolution_time_hours", _F), ("priority", _S), ("first_response_time_minutes", _L),
    ("satisfaction_score", _L), ("escalation_flag", _B), ("subject", _S), ("body", _S),
)

TICKET_REVIEWS = _schema(
    ("ticket_id", _S), ("expected_topic", _S), ("reviewer", _S),
    ("reviewed_at", T.TimestampType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_accounts": CRM_ACCOUNTS,
    "crm_subscriptions": CRM_SUBSCRIPTIONS,
    "crm_churn_events": CRM_CHURN_EVENTS,
    "crm_feature_usage": CRM_FEATURE_USAGE,
    "crm_support_tickets": CRM_SUPPORT_TICKETS,
    "ticket_reviews": TICKET_REVIEWS,
}

# The five CRM source tables every model build starts from.
CRM_SOURCES = (
    "crm_accounts", "crm_subscriptions", "crm_churn_events",
    "crm_feature_usage", "crm_support_tickets",
)
