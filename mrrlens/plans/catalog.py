"""Every model as a job of ``(spark, data_dir)``.

Each function reads the raw tables it needs, stages them and composes the operators,
returning a lazy DataFrame; nothing is collected. ``as_of`` replaces "today" so that
reruns are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import DEFAULT_AS_OF
from ..operators import (
    audits, calendars, churn, conversion, daily_reports, lifecycle, product, profiles, quality, revenue, risk, staging, support,
    ticket_reports, ticket_rules, topic_model,
)
from ..sources import CRM_SOURCES, read_raw


# --- staged inputs ---------------------------------------------------------------------

def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged accounts: ten columns, churn flag renamed."""
    return staging.stage_accounts(read_raw(spark, data_dir, "crm_accounts"))


def stage_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged subscriptions: all fourteen columns unchanged."""
    return staging.stage_subscriptions(read_raw(spark, data_dir, "crm_subscriptions"))


def stage_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged churn events: nine columns, reason renamed."""
    return staging.stage_churn_events(read_raw(spark, data_dir, "crm_churn_events"))


def stage_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged feature usage: only usage ids that occur exactly once."""
    return staging.stage_feature_usage(read_raw(spark, data_dir, "crm_feature_usage"))


def stage_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged support tickets: time text parsed as UTC timestamps."""
    return staging.stage_support_tickets(read_raw(spark, data_dir, "crm_support_tickets"))


# --- revenue ---------------------------------------------------------------------------

def subscription_month_spine(spark: SparkSession, data_dir: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Months from the earliest subscription start to the latest subscription end."""
    return calendars.subscription_month_spine(stage_subscriptions(spark, data_dir), as_of)


def day_spine(spark: SparkSession, data_dir: str | None = None,
              start: str = "2023-01-01", end: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily calendar with nine attributes (needs no table)."""
    return calendars.day_spine(spark, start, end)


def subscription_months(spark: SparkSession, data_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Subscription-by-month revenue fact."""
    return revenue.subscription_months(stage_subscriptions(spark, data_dir), as_of)


def monthly_mrr(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly recurring revenue, growth and averages."""
    return revenue.monthly_mrr(subscription_months(spark, data_dir, as_of))


def mrr_by_industry(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paid MRR per industry and month."""
    return revenue.mrr_by_industry(subscription_months(spark, data_dir, as_of),
                                   stage_accounts(spark, data_dir))


def mrr_by_plan(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paid MRR per plan tier and month."""
    return revenue.mrr_by_plan(subscription_months(spark, data_dir, as_of))


def mrr_by_segments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Industry and plan segments stacked with a source tag."""
    fact = subscription_months(spark, data_dir, as_of)
    return revenue.mrr_by_segments(
        revenue.mrr_by_industry(fact, stage_accounts(spark, data_dir)), revenue.mrr_by_plan(fact))


def mrr_segment_reconciliation(spark: SparkSession, data_dir: str,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month, whether industry and plan segments add up to paid MRR."""
    fact = subscription_months(spark, data_dir, as_of)
    return revenue.mrr_segment_reconciliation(
        revenue.monthly_mrr(fact),
        revenue.mrr_by_industry(fact, stage_accounts(spark, data_dir)),
        revenue.mrr_by_plan(fact))


def monthly_active_accounts(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2024-12-01") -> DataFrame:
    """Paying accounts and subscriptions active at the start of each month from ``start`` to ``end``."""
    return revenue.monthly_active_accounts(stage_subscriptions(spark, data_dir), start, end)


def account_subscription_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account subscription history, latest plan and upgrade/downgrade counts."""
    return revenue.account_subscription_details(stage_accounts(spark, data_dir),
                                                stage_subscriptions(spark, data_dir))


def approx_monthly_active_counts(spark: SparkSession, data_dir: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sketch-based distinct subscriptions and accounts per month of the fact."""
    return revenue.approx_monthly_active_counts(subscription_months(spark, data_dir, as_of))


# --- conversion ------------------------------------------------------------------------

def trial_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-months with a trial start and any paid start that month."""
    return conversion.trial_cohorts(stage_subscriptions(spark, data_dir), stage_accounts(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and current tier of flagged paid upgrades."""
    return conversion.tier_transitions(stage_subscriptions(spark, data_dir), stage_accounts(spark, data_dir))


def conversion_metrics(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly trial and tier conversion per referral source plus Overall."""
    return conversion.conversion_metrics(trial_cohorts(spark, data_dir), tier_transitions(spark, data_dir), as_of)


def conversion_by_referral(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly conversion per referral source with an Unknown bucket."""
    return conversion.conversion_by_referral(spark, trial_cohorts(spark, data_dir),
                                             tier_transitions(spark, data_dir), as_of)


def trial_feature_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: conversion of the trials that used it and of those that did not."""
    return conversion.trial_feature_conversion(trial_cohorts(spark, data_dir), stage_subscriptions(spark, data_dir),
                                               stage_feature_usage(spark, data_dir))


# --- customer lifecycle and daily reports ----------------------------------------------

def customer_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of days on which an account held a paid subscription."""
    return lifecycle.customer_periods(stage_subscriptions(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of paid subscriptions still running at each month of age, per plan tier."""
    return lifecycle.subscription_survival(stage_subscriptions(spark, data_dir), as_of)


def support_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets opened, closed and still open per day, and how long the open ones have waited."""
    return daily_reports.support_backlog(stage_support_tickets(spark, data_dir))


def feature_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error rate of each feature against its own preceding four weeks."""
    return daily_reports.feature_error_rates(stage_feature_usage(spark, data_dir))


def crm_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the five raw tables, as delivered."""
    return profiles.column_profiles({name: read_raw(spark, data_dir, name) for name in CRM_SOURCES})


# --- churn and support -----------------------------------------------------------------

def churn_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per churned account: profile, latest churn event, refunds and event count."""
    return churn.churn_by_account(stage_accounts(spark, data_dir), stage_churn_events(spark, data_dir))


def support_by_account(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per account ticket volume, satisfaction, speed and recent activity."""
    return support.support_by_account(stage_support_tickets(spark, data_dir), as_of)


def customer_churn_analysis(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Churn profile with subscription and support history and three risk flags."""
    return churn.customer_churn_analysis(churn_by_account(spark, data_dir),
                                         account_subscription_details(spark, data_dir),
                                         support_by_account(spark, data_dir, as_of))


def _churn_columns(spark: SparkSession, data_dir: str, discover: bool) -> dict:
    """Reasons and tiers to report: the usual ones, or all that the data hold."""
    if not discover:
        return {}
    return {"reasons": churn.recorded_values(stage_churn_events(spark, data_dir), "churn_reason"),
            "tiers": churn.recorded_values(stage_accounts(spark, data_dir), "plan_tier")}


def monthly_churned_accounts(spark: SparkSession, data_dir: str, discover: bool = False) -> DataFrame:
    """Monthly churned and cancelling accounts by reason and tier; ``discover`` reports all that occur."""
    return churn.monthly_churned_accounts(stage_churn_events(spark, data_dir), stage_accounts(spark, data_dir),
                                          **_churn_columns(spark, data_dir, discover))


def monthly_support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly support measures."""
    return support.monthly_support_metrics(stage_support_tickets(spark, data_dir))


def monthly_churn_metrics(spark: SparkSession, data_dir: str, discover: bool = False) -> DataFrame:
    """Monthly churn and cancel rates, shares, support ratios and 3-month trends; ``discover`` as for the churned accounts."""
    columns = _churn_columns(spark, data_dir, discover)
    churned = churn.monthly_churned_accounts(stage_churn_events(spark, data_dir), stage_accounts(spark, data_dir), **columns)
    return churn.monthly_churn_metrics(monthly_active_accounts(spark, data_dir), churned,
                                       monthly_support_metrics(spark, data_dir), **columns)


def revenue_at_risk(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per paying account: current MRR, change in product usage and the support risk flags."""
    return risk.revenue_at_risk(stage_accounts(spark, data_dir), stage_subscriptions(spark, data_dir),
                                stage_feature_usage(spark, data_dir), support_by_account(spark, data_dir, as_of), as_of)


def risk_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rates of paying accounts with and without each support risk flag, as known at every month's start."""
    return risk.risk_flag_backtest(risk.account_months_at_risk(
        stage_accounts(spark, data_dir), stage_subscriptions(spark, data_dir), stage_churn_events(spark, data_dir),
        stage_support_tickets(spark, data_dir)))


# --- product retention -----------------------------------------------------------------

def account_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per customer status, feature and account."""
    return product.account_feature_usage(stage_feature_usage(spark, data_dir),
                                         stage_subscriptions(spark, data_dir), stage_accounts(spark, data_dir))


def feature_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status and feature: users, penetration and engagement scores."""
    return product.feature_popularity(account_feature_usage(spark, data_dir), stage_accounts(spark, data_dir))


def feature_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: retained-versus-churned gaps and retention rate."""
    return product.feature_stickiness(feature_popularity(spark, data_dir))


def retention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature retention mart with popularity and stickiness bands."""
    return product.retention_metrics(feature_popularity(spark, data_dir))


def retention_measures(spark: SparkSession, data_dir: str, by=("customer_status",),
                       measures=product.RETENTION_MEASURES, where: str | None = None) -> DataFrame:
    """Semantic-layer roll-up of the retention mart."""
    return product.retention_measures(retention_metrics(spark, data_dir), by, measures, where)


def approx_feature_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct accounts per status and feature."""
    return product.approx_feature_users(stage_feature_usage(spark, data_dir),
                                        stage_subscriptions(spark, data_dir), stage_accounts(spark, data_dir))


# --- data checks (default instances) ---------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str, table: str = "crm_feature_usage",
                 column: str = "usage_id") -> DataFrame:
    """Repeated values of a raw table's column (default: usage ids)."""

    return quality.check_unique(read_raw(spark, data_dir, table), column)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account subscription details with NULL latest seats."""
    return quality.check_not_null(account_subscription_details(spark, data_dir), "latest_seats")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn reasons of churned accounts outside the six known reasons."""
    return quality.check_accepted_values(customer_churn_analysis(spark, data_dir), "latest_churn_reason",
                                         churn.DEFAULT_REASONS, where="customer_churn_flag = true")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account subscription details whose latest seats lie outside 1-10,000."""
    return quality.check_accepted_range(account_subscription_details(spark, data_dir), "latest_seats", 1, 10000)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts without any subscription (rule total_subscriptions >= 1 is false)."""
    return quality.check_expression(account_subscription_details(spark, data_dir), "total_subscriptions >= 1")


# --- audits (default: all accounts) ----------------------------------------------------

def account_lookup(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Staged account rows of the given accounts."""
    return audits.account_lookup(stage_accounts(spark, data_dir), account_ids)


def churn_history(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Tagged churn events of the given accounts."""
    return audits.churn_history(stage_churn_events(spark, data_dir), account_ids)


def subscription_timeline(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Subscriptions of the given accounts marked ENDED or ACTIVE."""
    return audits.subscription_timeline(stage_subscriptions(spark, data_dir), account_ids)


def account_dossier(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Account rows and churn events stacked with a source tag."""
    return audits.account_dossier(stage_accounts(spark, data_dir), stage_churn_events(spark, data_dir),
                                  account_ids)


def account_record_counts(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Per account subscription, ended and churn event counts as metric rows."""
    return audits.account_record_counts(stage_subscriptions(spark, data_dir),
                                        stage_churn_events(spark, data_dir), account_ids)


def reconcile_churn(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Ended subscriptions matched to same-day churn events."""
    return audits.reconcile_churn(stage_subscriptions(spark, data_dir), stage_churn_events(spark, data_dir),
                                  account_ids)


def reconciliation_summary(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Three summary rows of the churn reconciliation."""
    return audits.reconciliation_summary(stage_subscriptions(spark, data_dir),
                                         stage_churn_events(spark, data_dir), account_ids)


def account_audit_report(spark: SparkSession, data_dir: str, account_ids=None) -> DataFrame:
    """Four-section audit of the given accounts."""
    return audits.account_audit_report(stage_subscriptions(spark, data_dir),
                                       stage_churn_events(spark, data_dir), account_ids)


# --- ticket topics ---------------------------------------------------------------------

def normalize_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised ticket text and field weights."""
    return ticket_rules.normalize_tickets(stage_support_tickets(spark, data_dir))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket, topic, term and field: matches and negation."""
    return ticket_rules.keyword_hits(topic_model.spread(stage_support_tickets(spark, data_dir)))


def ticket_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket technical, help and how-to cues."""
    return ticket_rules.ticket_cues(stage_support_tickets(spark, data_dir))


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-rule topic scores and probabilities."""
    return ticket_rules.rule_scores(topic_model.spread(stage_support_tickets(spark, data_dir)))


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rule topic per ticket, the model's training label."""
    return ticket_rules.weak_labels(rule_scores(spark, data_dir)).select("ticket_id", "weak_label",
                                                                        "weak_confidence")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram TF-IDF weights per ticket."""
    return topic_model.tfidf_features(stage_support_tickets(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str):
    tickets = stage_support_tickets(spark, data_dir)
    return tickets, *ticket_reports.classify_with_details(tickets)


def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the topic model on the tickets' weak labels; one row per fold and topic."""
    model = _classified(spark, data_dir)[2]
    return spark.createDataFrame(topic_model.model_summary(model), topic_model.MODEL_SUMMARY_SCHEMA)


def topic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated model probabilities per ticket."""
    tickets, _, model = _classified(spark, data_dir)
    if model.training_scores is not None:
        return model.training_scores
    return topic_model.topic_probabilities(model, tickets.where("ticket_id is not null"))


def gate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model or rule probabilities per ticket, topic and confidence."""
    return _classified(spark, data_dir)[1]


def classify_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged ticket with its predicted topic and probabilities."""
    tickets, gated, _ = _classified(spark, data_dir)
    return ticket_reports.attach_predictions(tickets, gated)


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a classification run."""
    return ticket_reports.classification_summary(_classified(spark, data_dir)[1])


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of predicted topics with reviewer topics."""

    return ticket_reports.classification_accuracy(classify_tickets(spark, data_dir),
                                                  read_raw(spark, data_dir, "ticket_reviews"))


def monthly_ticket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ticket measures per predicted topic."""
    return ticket_reports.monthly_ticket_topics(classify_tickets(spark, data_dir))


def account_ticket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and predicted topic: tickets, share, satisfaction, escalations."""
    return ticket_reports.account_ticket_topics(classify_tickets(spark, data_dir))


def mrr_bridge(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly MRR movements: new, expansion, contraction, churned and reactivated MRR."""
    return revenue.mrr_bridge(subscription_months(spark, data_dir, as_of),
                              revenue.last_revenue_month(stage_subscriptions(spark, data_dir), as_of))


def cohort_revenue_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Net revenue and logo retention of paid cohorts by month since first payment."""
    return revenue.cohort_revenue_retention(subscription_months(spark, data_dir, as_of),
                                            revenue.last_revenue_month(stage_subscriptions(spark, data_dir), as_of))


def classification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of tickets per predicted topic and its change from the previous month."""
    return ticket_reports.classification_drift(classify_tickets(spark, data_dir))
