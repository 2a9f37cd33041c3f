"""Builders of small raw tables for hand-worked tests."""

from __future__ import annotations

import datetime as dt

from mrrlens.sources.schemas import RAW_SCHEMAS


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def subscriptions(spark, rows):
    """rows: (subscription_id, account_id, start, end, tier, seats, mrr, is_trial[, upgrade_flag])."""
    full = []
    for r in rows:
        sid, acc, start, end, tier, seats, mrr, trial = r[:8]
        upgrade = r[8] if len(r) > 8 else False
        full.append((sid, acc, d(start), d(end), tier, seats, None if mrr is None else float(mrr),
                     None if mrr is None else float(mrr) * 12, trial, upgrade, False, end is not None,
                     "monthly", True))
    return spark.createDataFrame(full, RAW_SCHEMAS["crm_subscriptions"])


def accounts(spark, rows):
    """rows: (account_id, referral_source, plan_tier, churn_flag[, industry])."""
    full = [(a, f"name {a}", r[4] if len(r) > 4 else "Software", "US", d("2022-01-01"), src, tier, 10, False, flag)
            for r in rows for a, src, tier, flag in [r[:4]]]
    return spark.createDataFrame(full, RAW_SCHEMAS["crm_accounts"])


def tickets(spark, rows):
    """rows: (ticket_id, account_id, submitted_at, satisfaction, escalated, priority, subject, body)."""
    full = [(t, a, s, None, 1.0, p, 10, sat, esc, subj, body) for t, a, s, sat, esc, p, subj, body in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["crm_support_tickets"])
