"""Churn models: per-account churn profile, monthly churn and monthly churn rates."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_if, is_true, month_start, ratio, round_half_away
from .staging import ACCOUNT_COLUMNS

# Churn reasons the CRM records, in the order their columns are reported.
DEFAULT_REASONS = ("budget", "competitor", "features", "support", "unknown", "pricing")
# Plan tiers in the order their columns are reported.
DEFAULT_TIERS = ("Basic", "Pro", "Enterprise")


def churn_by_account(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Per account with churn events: profile, latest event, refund total, event count.

    The latest event has the greatest churn date (NULL dates last), ties to the
    greatest event id; it is picked with ``max_by`` on a struct key inside one hash
    aggregate, then the (small) per-account result is joined to the accounts.
    """
    key = F.struct(F.col("churn_date").isNotNull(), F.col("churn_date"), F.col("churn_event_id"))
    latest = F.struct("churn_reason", "preceding_upgrade_flag", "preceding_downgrade_flag",
                      "is_reactivation")
    per_account = churn_events.groupBy("account_id").agg(
        F.max("churn_date").alias("last_churn_event_date"),
        F.max_by(latest, key).alias("_latest"),
        F.sum("refund_amount_usd").alias("total_refund_amount"),
        F.count(F.lit(1)).alias("total_churn_events"))
    return (accounts.join(per_account, "account_id", "inner")
            .select(*ACCOUNT_COLUMNS,
                    F.when(is_true("customer_churn_flag"), F.col("last_churn_event_date"))
                    .alias("customer_churn_date"),
                    "last_churn_event_date",
                    F.col("_latest.churn_reason").alias("latest_churn_reason"),
                    "total_refund_amount",
                    F.col("_latest.preceding_upgrade_flag").alias("latest_preceding_upgrade_flag"),
                    F.col("_latest.preceding_downgrade_flag").alias("latest_preceding_downgrade_flag"),
                    F.col("_latest.is_reactivation").alias("latest_is_reactivation"),
                    "total_churn_events"))


def customer_churn_analysis(churned: DataFrame, details: DataFrame, support: DataFrame) -> DataFrame:
    """Churn profile per churned account with three never-NULL risk flags.

    Only accounts with churn events appear. Sorting is left to the writer.
    """
    d = details.select("account_id", "total_subscriptions", "upgrade_count", "downgrade_count")
    s = support.select("account_id", F.col("total_tickets").alias("_tickets"),
                       F.col("avg_satisfaction_score").alias("_sat"),
                       "escalated_tickets", "tickets_last_90d")
    return (churned.join(d, "account_id", "left").join(s, "account_id", "left")
            .select(*ACCOUNT_COLUMNS, "customer_churn_date", "latest_churn_reason",
                    "total_refund_amount",
                    F.coalesce("total_subscriptions", F.lit(0)).cast("long").alias("total_subscriptions"),
                    "upgrade_count", "downgrade_count",
                    F.coalesce("_tickets", F.lit(0)).cast("long").alias("total_tickets"),
                    round_half_away("_sat", 2).alias("avg_satisfaction_score"),
                    is_true(F.col("_sat") <= 3).alias("has_low_satisfaction"),
                    is_true(F.col("escalated_tickets") > 0).alias("has_escalations"),
                    is_true(F.col("tickets_last_90d") >= 5).alias("high_ticket_volume")))


def column_token(value: str) -> str:
    """Lower-case a reason or tier and keep it safe as part of a column name."""
    token = re.sub(r"[^0-9a-z]+", "_", value.strip().lower()).strip("_")
    if not token:
        raise ValueError(f"cannot form a column name from {value!r}")
    return token


def _tokens(values, what: str) -> list[tuple[tuple[str, ...], str]]:
    """(values, column name part) per column, from single values or from :func:`recorded_values`."""
    if isinstance(values, Mapping):
        return [(tuple(of_column), token) for token, of_column in values.items()]
    pairs = [((v,), column_token(v)) for v in values]
    names = [t for _, t in pairs]
    if len(set(names)) != len(names):
        raise ValueError(f"{what} values collide as column names: {list(values)}")
    return pairs


def recorded_values(table: DataFrame, column: str, most: int = 100) -> dict[str, list[str]]:
    """The values that a column holds, by the part of a column name that they form, both sorted.

    Values that differ only in case, blanks or punctuation share a column; those without any
    letter a-z or digit are under ``other``. NULL has none. More than ``most`` values are refused,
    because each would widen the result.
    """
    found = [row[0] for row in table.select(column).where(F.col(column).isNotNull()).distinct().limit(most + 1).collect()]
    if len(found) > most:
        raise ValueError(f"{column} has more than {most} different values")
    columns: dict[str, list[str]] = {}
    for value in sorted(found):
        columns.setdefault(column_token(value) if re.search("[0-9a-z]", value.lower()) else "other", []).append(value)
    return dict(sorted(columns.items()))


def monthly_churned_accounts(churn_events: DataFrame, accounts: DataFrame,
                             reasons=DEFAULT_REASONS, tiers=DEFAULT_TIERS) -> DataFrame:
    """Monthly churn counts by reason and current account tier, with refunds.

    All counts are distinct accounts. Events are first reduced to one row per
    (month, account) carrying presence flags, so every distinct count becomes a plain
    count of flags; only exact reason and tier values match a column, and a tier that
    no account has counts 0. Pass :func:`recorded_values` to get a column for every reason
    or tier in the data.
    """
    reason_cols, tier_cols = _tokens(reasons, "reason"), _tokens(tiers, "tier")
    acc = accounts.select("account_id", F.col("customer_churn_flag").alias("_flag"),
                          F.col("plan_tier").alias("_tier"))
    ev = churn_events.join(acc, "account_id", "left").withColumn("month_start", month_start("churn_date"))
    per_account = ev.groupBy("month_start", "account_id").agg(
        F.max(is_true("_flag")).alias("_churned"),
        *[F.max(F.coalesce(F.col("churn_reason").isin(*r), F.lit(False))).alias(f"_r_{t}") for r, t in reason_cols],
        *[F.max(F.coalesce(F.col("_tier").isin(*v), F.lit(False))).alias(f"_t_{t}") for v, t in tier_cols],
        F.sum("refund_amount_usd").alias("_refunds"),
        F.max(is_true("preceding_upgrade_flag")).alias("_after_up"),
        F.max(is_true("preceding_downgrade_flag")).alias("_after_down"))
    known = F.col("account_id").isNotNull()
    return per_account.groupBy("month_start").agg(
        count_if(known & F.col("_churned")).alias("churned_accounts"),
        count_if(known).alias("cancelled_subscriptions"),
        *[count_if(known & F.col(f"_r_{t}")).alias(f"cancelled_for_{t}") for _, t in reason_cols],
        *[count_if(known & F.col(f"_t_{t}")).alias(f"cancelled_{t}") for _, t in tier_cols],
        F.sum("_refunds").alias("total_refunds"),
        count_if(known & F.col("_after_up")).alias("churned_after_upgrade"),
        count_if(known & F.col("_after_down")).alias("churned_after_downgrade"))


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def _pct(num: str, den: str):
    return round_half_away(ratio(F.col(num) * 100.0, den), 2)


def _rate(num: str, den: str):
    return round_half_away(ratio(num, den), 2)


def monthly_churn_metrics(active: DataFrame, churned: DataFrame, support: DataFrame,
                          reasons=DEFAULT_REASONS, tiers=DEFAULT_TIERS) -> DataFrame:
    """Monthly churn and cancel rates, reason and tier shares, support ratios, trends.

    One row per month with active paying accounts. Rates are fractions (r2); shares
    are percentages with the numerator scaled by 100 first (r2). The three-month
    averages are windows over one row per month. Missing support counts become 0;
    missing churn values stay NULL.
    """
    reason_tokens = [t for _, t in _tokens(reasons, "reason")]
    tier_tokens = [t for _, t in _tokens(tiers, "tier")]
    sup = support.withColumnRenamed("ticket_month", "month_start")
    c = (active.join(churned, "month_start", "left").join(sup, "month_start", "left")
         .where(F.col("accounts_at_start") > 0))
    c = c.select(
        "month_start", "accounts_at_start", "subscriptions_at_start", "churned_accounts",
        "cancelled_subscriptions", "enterprise_at_start", "pro_at_start", "basic_at_start",
        *[f"cancelled_for_{t}" for t in reason_tokens], *[f"cancelled_{t}" for t in tier_tokens],
        "total_refunds", "churned_after_upgrade", "churned_after_downgrade",
        *[_zero(n).alias(n) for n in ("total_tickets", "accounts_with_tickets",
                                     "low_satisfaction_tickets", "accounts_with_low_satisfaction",
                                     "high_satisfaction_tickets", "escalated_tickets",
                                     "accounts_with_escalations")],
        "avg_satisfaction_score", "avg_first_response_minutes", "avg_resolution_hours")
    trailing = Window.orderBy("month_start").rowsBetween(-2, 0)
    at_start = {"enterprise": "enterprise_at_start", "pro": "pro_at_start", "basic": "basic_at_start"}
    return c.select(
        "month_start", "accounts_at_start", "subscriptions_at_start", "churned_accounts",
        "cancelled_subscriptions", "enterprise_at_start", "pro_at_start", "basic_at_start",
        _rate("churned_accounts", "accounts_at_start").alias("churn_rate"),
        _rate("cancelled_subscriptions", "subscriptions_at_start").alias("cancel_rate_subscriptions"),
        *[_rate(f"cancelled_{t}", at_start[t]).alias(f"cancel_rate_{t}")
          for t in ("enterprise", "pro", "basic") if t in tier_tokens],
        *[_pct(f"cancelled_for_{t}", "cancelled_subscriptions").alias(f"pct_cancelled_for_{t}")
          for t in reason_tokens],
        *[_pct(f"cancelled_{t}", "cancelled_subscriptions").alias(f"pct_cancelled_{t}")
          for t in tier_tokens],
        "total_refunds",
        _rate("total_refunds", "churned_accounts").alias("avg_refund_per_churned_account"),
        "churned_after_upgrade", "churned_after_downgrade",
        _pct("churned_after_upgrade", "churned_accounts").alias("pct_churned_after_upgrade"),
        "total_tickets", "accounts_with_tickets",
        _pct("accounts_with_tickets", "accounts_at_start").alias("pct_accounts_with_tickets"),
        round_half_away("avg_satisfaction_score", 2).alias("avg_satisfaction_score"),
        "low_satisfaction_tickets", "accounts_with_low_satisfaction", "high_satisfaction_tickets",
        round_half_away("avg_first_response_minutes", 1).alias("avg_first_response_minutes"),
        round_half_away("avg_resolution_hours", 1).alias("avg_resolution_hours"),
        "escalated_tickets", "accounts_with_escalations",
        _pct("accounts_with_low_satisfaction", "accounts_with_tickets").alias("pct_tickets_low_satisfaction"),
        _pct("escalated_tickets", "total_tickets").alias("pct_tickets_escalated"),
        F.when((F.col("churned_accounts") > 0) & (F.col("accounts_with_low_satisfaction") > 0),
               _pct("accounts_with_low_satisfaction", "churned_accounts"))
        .alias("low_satisfaction_to_churn_ratio"),
        round_half_away(F.avg(ratio(F.col("churned_accounts") * 100.0, "accounts_at_start"))
                        .over(trailing), 2).alias("churn_rate_3m_avg"),
        round_half_away(F.avg("avg_satisfaction_score").over(trailing), 2)
        .alias("satisfaction_score_3m_avg"))
