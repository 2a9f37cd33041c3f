"""Conversion and churn quirks on hand-built accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mrrlens.operators import churn, conversion, product, staging, support

from .rows import accounts, subscriptions, tickets


def test_upgrade_without_trials_merges_into_null_source_row(spark):
    acc = staging.stage_accounts(accounts(spark, [("a1", "ads", "Pro", False)]))
    subs = staging.stage_subscriptions(subscriptions(spark, [
        ("s1", "a1", "2023-01-10", None, "Basic", 1, 10, False, True),
        ("s2", "a1", "2023-02-10", None, "Pro", 1, 20, False, True)]))
    cohorts, trans = conversion.trial_cohorts(subs, acc), conversion.tier_transitions(subs, acc)
    t = {r.subscription_id: r for r in trans.collect()}
    assert t["s1"].previous_tier is None and not t["s1"].is_upgrade
    assert t["s2"].previous_tier == "Basic" and t["s2"].is_upgrade
    rows = {(r.month_start.isoformat()[:7], r.overall_or_referral_source): r
            for r in conversion.conversion_metrics(cohorts, trans).collect()}
    assert rows[("2023-02", None)].basic_to_higher_upgrades == 1
    assert rows[("2023-02", "Overall")].total_tier_upgrades == 1
    assert rows[("2023-02", "Overall")].lower_to_higher_tier_conversion_rate == 1.0
    by_ref = {(r.month_start.isoformat()[:7], r.referral_source): r
              for r in conversion.conversion_by_referral(spark, cohorts, trans).collect()}
    assert ("2023-02", "ads") not in by_ref
    assert by_ref[("2023-02", "Unknown")].trial_starts == 0
    assert len({k[0] for k in by_ref}) == 24


def test_paid_start_before_trial_counts_as_conversion(spark):
    acc = staging.stage_accounts(accounts(spark, [("a2", None, "Basic", False)]))
    subs = staging.stage_subscriptions(subscriptions(spark, [
        ("s3", "a2", "2023-01-20", "2023-01-25", "Basic", 1, 0, True),
        ("s4", "a2", "2023-01-05", None, "Basic", 4, 80, False)]))
    r = conversion.trial_cohorts(subs, acc).collect()[0]
    assert r.paid_start_date == dt.date(2023, 1, 5) and r.trial_start_date == dt.date(2023, 1, 20)
    rows = {r.overall_or_referral_source: r for r in conversion.conversion_metrics(
        conversion.trial_cohorts(subs, acc), conversion.tier_transitions(subs, acc)).collect()}
    assert set(rows) == {"Overall"} and rows["Overall"].trial_to_paid_conversion_rate == 1.0


def test_support_recency_counts_future_tickets(spark):
    raw = tickets(spark, [
        ("t1", "a", "2024-12-01 08:00:00", 2, True, "high", "s", "b"),   # 30 days before
        ("t2", "a", "2024-11-30 08:00:00", 5, False, "High", "s", "b"),  # 31 days before
        ("t3", "a", "2025-01-01 08:00:00", None, None, "low", "s", "b"),  # 1 day after
    ])
    r = support.support_by_account(staging.stage_support_tickets(raw)).collect()[0]
    assert r.tickets_last_30d == 2 and r.tickets_last_90d == 3
    assert r.high_priority_tickets == 1 and r.escalated_tickets == 1 and r.satisfaction_last_30d == 2.0


def test_churn_profile_only_for_accounts_with_events(spark, small_dir):
    from mrrlens.plans import catalog
    profile = catalog.customer_churn_analysis(spark, small_dir)
    events = catalog.stage_churn_events(spark, small_dir)
    acc = catalog.stage_accounts(spark, small_dir)
    expected = acc.join(events.select("account_id").distinct(), "account_id", "left_semi").count()
    assert profile.count() == expected
    nulls = profile.where(F.col("has_low_satisfaction").isNull() | F.col("has_escalations").isNull()
                          | F.col("high_ticket_volume").isNull())
    assert nulls.count() == 0


def test_monthly_churn_metrics_columns_and_rolling_mean(spark, mid_dir):
    from mrrlens.plans import catalog
    m = catalog.monthly_churn_metrics(spark, mid_dir)
    for c in ("churn_rate", "pct_cancelled_for_pricing", "pct_cancelled_enterprise", "churn_rate_3m_avg",
              "satisfaction_score_3m_avg", "low_satisfaction_to_churn_ratio"):
        assert c in m.columns
    rows = sorted(m.collect(), key=lambda r: r.month_start)
    assert len(rows) == catalog.monthly_active_accounts(spark, mid_dir).where("accounts_at_start > 0").count()
    pct = [None if r.churned_accounts is None else r.churned_accounts * 100.0 / r.accounts_at_start for r in rows]
    for i, r in enumerate(rows):
        window = [p for p in pct[max(0, i - 2): i + 1] if p is not None]
        want = round(sum(window) / len(window), 2) if window else None
        assert (r.churn_rate_3m_avg is None and want is None) or abs(r.churn_rate_3m_avg - want) < 0.006


def test_missing_tier_counts_zero_and_bad_names_rejected(spark, small_dir):
    from mrrlens.plans import catalog
    ev, acc = catalog.stage_churn_events(spark, small_dir), catalog.stage_accounts(spark, small_dir)
    out = churn.monthly_churned_accounts(ev, acc, tiers=("Basic", "Pro", "Enterprise", "Platinum"))
    assert out.agg(F.sum("cancelled_platinum")).first()[0] == 0
    try:
        churn.monthly_churned_accounts(ev, acc, reasons=("Pricing", "pricing"))
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_feature_only_churned_accounts_use(spark):
    pop = spark.createDataFrame(
        [("churned", "f_only_churned", False, 2, 10, 600, 1.0, 0.5, 1.0, 1.0, 1.0, 5.0),
         ("retained", "f_both", True, 4, 8, 1200, 2.0, 0.4, 1.0, 1.0, 1.0, 5.0),
         ("churned", "f_both", True, 1, 1, 60, 1.0, 0.25, 0.5, 0.2, 1.0, 1.0)],
        "customer_status string, feature_name string, is_beta_feature boolean, users_count bigint, "
        "total_usage_events bigint, total_usage_duration_secs bigint, avg_months_with_usage double, "
        "penetration_rate double, usage_intensity_score double, duration_engagement_score double, "
        "frequency_consistency_score double, avg_usage_minutes_per_user double")
    s = {r.feature_name: r for r in product.feature_stickiness(pop).collect()}
    assert s["f_only_churned"].adoption_gap < 0 and s["f_only_churned"].retention_rate == 0.0
    assert s["f_both"].retention_rate == 80.0
    m = {(r.customer_status, r.feature_name): r for r in product.retention_metrics(pop, product.feature_stickiness(pop)).collect()}
    assert m[("churned", "f_only_churned")].stickiness_category == "low_stickiness"
