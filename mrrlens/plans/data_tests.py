"""The declared data checks of the CRM models (52 checks on staging keys and marts)."""

from __future__ import annotations

from ..operators.churn import DEFAULT_REASONS
from ..operators.quality import Check

TIERS = ("Basic", "Pro", "Enterprise")


def _key_checks(model: str, key: str) -> list[Check]:
    return [Check(f"unique_{model}_{key}", model, "unique", key),
            Check(f"not_null_{model}_{key}", model, "not_null", key)]


def _not_null(model: str, *cols: str) -> list[Check]:
    return [Check(f"not_null_{model}_{c}", model, "not_null", c) for c in cols]


def _at_least(model: str, value, *cols: str, where: str | None = None) -> list[Check]:
    params = {"lower": value, **({"where": where} if where else {})}
    return [Check(f"accepted_range_{model}_{c}", model, "accepted_range", c, params) for c in cols]


def declared_checks() -> list[Check]:
    """All declared checks, every one with error severity."""
    checks: list[Check] = []
    for model, key in (("stg_accounts", "account_id"), ("stg_churn_events", "churn_event_id"),
                       ("stg_feature_usage", "usage_id"), ("stg_subscriptions", "subscription_id"),
                       ("stg_support_tickets", "ticket_id")):
        checks += _key_checks(model, key)

    m = "account_subscription_details"
    checks += [Check(f"unique_{m}_account_id", m, "unique", "account_id")]
    checks += _not_null(m, "account_id", "total_subscriptions", "first_subscription_date",
                        "last_subscription_date", "latest_seats", "upgrade_count", "downgrade_count")
    checks += [Check(f"accepted_values_{m}_latest_plan_tier", m, "accepted_values", "latest_plan_tier",
                     {"values": TIERS})]
    checks += _at_least(m, 0, "total_subscriptions", "upgrade_count", "downgrade_count")
    checks += [Check(f"accepted_range_{m}_latest_seats", m, "accepted_range", "latest_seats",
                     {"lower": 1, "upper": 10000})]
    checks += [Check(f"expression_{m}_dates_ordered", m, "expression", None,
                     {"expression": "first_subscription_date <= last_subscription_date"}),
               Check(f"expression_{m}_has_subscription", m, "expression", None,
                     {"expression": "total_subscriptions >= 1"})]

    m = "customer_churn_analysis"
    checks += [Check(f"unique_{m}_account_id", m, "unique", "account_id")]
    checks += _not_null(m, "account_id", "account_name", "signup_date", "seats", "customer_churn_flag",
                        "total_subscriptions", "total_tickets", "has_low_satisfaction", "has_escalations",
                        "high_ticket_volume")
    checks += [Check(f"accepted_values_{m}_plan_tier", m, "accepted_values", "plan_tier", {"values": TIERS}),
               Check(f"accepted_values_{m}_latest_churn_reason", m, "accepted_values", "latest_churn_reason",
                     {"values": DEFAULT_REASONS, "where": "customer_churn_flag = true"})]
    checks += [Check(f"accepted_range_{m}_seats", m, "accepted_range", "seats", {"lower": 1, "upper": 10000})]
    checks += _at_least(m, 0, "total_refund_amount", where="total_refund_amount is not null")
    checks += _at_least(m, 0, "total_subscriptions", "upgrade_count", "downgrade_count", "total_tickets")
    checks += [Check(f"accepted_range_{m}_avg_satisfaction_score", m, "accepted_range", "avg_satisfaction_score",
                     {"lower": 1, "upper": 5, "where": "avg_satisfaction_score is not null"})]
    checks += [Check(f"expression_{m}_tickets_non_negative", m, "expression", None,
                     {"expression": "total_tickets >= 0"}),
               Check(f"expression_{m}_churn_date_when_churned", m, "expression", None,
                     {"expression": "case when customer_churn_flag = true then customer_churn_date is not null "
                                    "else customer_churn_date is null end"})]

    checks += _key_checks("churn_by_account", "account_id")
    m = "retention_metrics"
    checks += _key_checks(m, "retention_metrics_key")
    checks += _not_null(m, "feature_name")
    return checks
