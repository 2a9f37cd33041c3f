"""Batch jobs that publish tables: ingest, full model rebuild, checks and publishing.

Outputs go under ``target`` (a shared folder); when it is not given, a folder of the
job and the data set under the session's work root is used (see :func:`mrrlens.session.work_root`). Tables
are published as committed versions (:mod:`mrrlens.sources.sinks`), so a rerun after a
stop never exposes a partial or doubled table.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF
from ..operators import (
    churn, churn_prediction, conversion, product, quality, quarantine, revenue, runoff, staging, support, ticket_reports,
)
from ..session import stash, work_root
from ..sources import CRM_SOURCES, materialize, publish_table, read_raw, read_table
from . import catalog
from .data_tests import declared_checks

LOG = logging.getLogger(__name__)

STAGED_NAMES = {
    "crm_accounts": "stg_accounts",
    "crm_subscriptions": "stg_subscriptions",
    "crm_churn_events": "stg_churn_events",
    "crm_feature_usage": "stg_feature_usage",
    "crm_support_tickets": "stg_support_tickets",
}
_STAGERS = {
    "crm_accounts": staging.stage_accounts,
    "crm_subscriptions": staging.stage_subscriptions,
    "crm_churn_events": staging.stage_churn_events,
    "crm_feature_usage": staging.stage_feature_usage,
    "crm_support_tickets": staging.stage_support_tickets,
}
# Columns the churn profile is laid out by, so filtered reads touch few files; the account
# splits combinations that many accounts share.
CHURN_LAYOUT = ("customer_churn_flag", "plan_tier", "country", "account_id")


def _target(spark: SparkSession, target: str | None, purpose: str, data_dir: str) -> str:
    """``target``, or one lasting folder per job and data folder."""
    if target:
        return target.rstrip("/")
    data = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{purpose}/{data}"


def crm_source_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Read the five raw tables, publish the staged tables, report raw and staged rows.

    Row counts come from the written Parquet footers; unparsable ticket times are
    counted and logged.
    """
    root = _target(spark, target, "crm_ingest", data_dir)
    rows = []
    for raw_name in CRM_SOURCES:
        raw = read_raw(spark, data_dir, raw_name)
        staged = spark.read.parquet(publish_table(_STAGERS[raw_name](raw), root, STAGED_NAMES[raw_name]))
        rows.append((STAGED_NAMES[raw_name], raw.count(), staged.count()))
        if raw_name == "crm_support_tickets":
            bad = staging.unparsable_ticket_times(raw).first()
            LOG.info("ingest: %d submitted and %d closed ticket times unreadable, kept as NULL",
                     bad["unparsable_submitted_at"], bad["unparsable_closed_at"])
    return spark.createDataFrame(rows, "table_name string, raw_rows bigint, staged_rows bigint")


MODEL_KINDS = {
    "stg_accounts": "view", "stg_subscriptions": "view", "stg_churn_events": "view",
    "stg_feature_usage": "view", "stg_support_tickets": "view",
    "account_subscription_details": "view", "support_by_account": "view",
}


def crm_model_build(spark: SparkSession, data_dir: str, target: str | None = None,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Full rebuild of every model in dependency order; one row per published model.

    Views are registered as temporary views; tables are written as new committed
    versions and downstream models read the written tables, so shared intermediates
    (the subscription-month fact, monthly rollups) are computed once.
    """
    root = _target(spark, target, "crm_models", data_dir)
    published: list[tuple[str, str, int]] = []

    def put(name: str, df: DataFrame, cluster_by=()) -> DataFrame:
        kind = MODEL_KINDS.get(name, "table")
        if kind == "table" and cluster_by:
            out = spark.read.parquet(publish_table(df, root, name, cluster_by=cluster_by))
        else:
            out = materialize(df, name, kind, root)
        published.append((name, kind, out.count()))
        return out

    raw = {n: read_raw(spark, data_dir, n) for n in CRM_SOURCES}
    acc = put("stg_accounts", staging.stage_accounts(raw["crm_accounts"]))
    subs = put("stg_subscriptions", staging.stage_subscriptions(raw["crm_subscriptions"]))
    ev = put("stg_churn_events", staging.stage_churn_events(raw["crm_churn_events"]))
    usage = put("stg_feature_usage", staging.stage_feature_usage(raw["crm_feature_usage"]))
    tickets = put("stg_support_tickets", staging.stage_support_tickets(raw["crm_support_tickets"]))

    put("day_spine", catalog.day_spine(spark, data_dir, end=as_of))
    fact = put("subscription_months", revenue.subscription_months(subs, as_of))
    put("monthly_mrr", revenue.monthly_mrr(fact))
    ind = put("mrr_by_industry", revenue.mrr_by_industry(fact, acc))
    pln = put("mrr_by_plan", revenue.mrr_by_plan(fact))
    put("mrr_by_segments", revenue.mrr_by_segments(ind, pln))
    active = put("monthly_active_accounts", revenue.monthly_active_accounts(subs))
    details = put("account_subscription_details", revenue.account_subscription_details(acc, subs))

    cohorts, transitions = conversion.trial_cohorts(subs, acc), conversion.tier_transitions(subs, acc)
    put("conversion_metrics", conversion.conversion_metrics(cohorts, transitions, as_of))
    put("conversion_by_referral", conversion.conversion_by_referral(spark, cohorts, transitions, as_of))

    by_account = put("churn_by_account", churn.churn_by_account(acc, ev))
    sup_acc = put("support_by_account", support.support_by_account(tickets, as_of))
    put("customer_churn_analysis", churn.customer_churn_analysis(by_account, details, sup_acc),
        cluster_by=CHURN_LAYOUT)
    churned = put("monthly_churned_accounts", churn.monthly_churned_accounts(ev, acc))
    sup_month = put("monthly_support_metrics", support.monthly_support_metrics(tickets))
    put("monthly_churn_metrics", churn.monthly_churn_metrics(active, churned, sup_month))

    afu = product.account_feature_usage(usage, subs, acc)
    pop = product.feature_popularity(afu, acc)
    put("retention_metrics", product.retention_metrics(pop))
    return spark.createDataFrame(published, "model string, kind string, row_count bigint")


def _checked_models(spark: SparkSession, data_dir: str, as_of: str) -> dict[str, DataFrame]:
    raw = {n: read_raw(spark, data_dir, n) for n in CRM_SOURCES}
    models = {STAGED_NAMES[n]: _STAGERS[n](raw[n]) for n in CRM_SOURCES}
    models["account_subscription_details"] = revenue.account_subscription_details(
        models["stg_accounts"], models["stg_subscriptions"])
    models["churn_by_account"] = churn.churn_by_account(models["stg_accounts"], models["stg_churn_events"])
    models["customer_churn_analysis"] = churn.customer_churn_analysis(
        models["churn_by_account"], models["account_subscription_details"],
        support.support_by_account(models["stg_support_tickets"], as_of))
    pop = product.feature_popularity(product.account_feature_usage(
        models["stg_feature_usage"], models["stg_subscriptions"], models["stg_accounts"]), models["stg_accounts"])
    models["retention_metrics"] = product.retention_metrics(pop)
    return models


def crm_data_tests(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the declared checks on staged tables and marts; one row per check."""
    return quality.quality_report(_checked_models(spark, data_dir, as_of), declared_checks())


def default_checks() -> list[quality.Check]:
    """One instance of each check kind, on the tables they are most often run against."""
    Check = quality.Check
    return [
        Check("unique_raw_usage_id", "crm_feature_usage", "unique", "usage_id", severity="warn"),
        Check("not_null_latest_seats", "account_subscription_details", "not_null", "latest_seats"),
        Check("accepted_values_latest_churn_reason", "customer_churn_analysis", "accepted_values",
              "latest_churn_reason", {"values": churn.DEFAULT_REASONS, "where": "customer_churn_flag = true"}),
        Check("accepted_range_latest_seats", "account_subscription_details", "accepted_range", "latest_seats",
              {"lower": 1, "upper": 10000}),
        Check("expression_has_subscription", "account_subscription_details", "expression", None,
              {"expression": "total_subscriptions >= 1"}, severity="warn"),
    ]


def quality_report(spark: SparkSession, data_dir: str, checks=None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run a list of checks (default: one of each kind) and report per check."""
    models = _checked_models(spark, data_dir, as_of)
    models["crm_feature_usage"] = read_raw(spark, data_dir, "crm_feature_usage")
    return quality.quality_report(models, checks if checks is not None else default_checks())


def churn_analysis_publish(spark: SparkSession, data_dir: str, target: str | None = None,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the churn profile laid out by churn flag, plan tier and country; read it back."""
    root = _target(spark, target, "churn_analysis", data_dir)
    df = catalog.customer_churn_analysis(spark, data_dir, as_of)
    publish_table(df, root, "customer_churn_analysis", cluster_by=CHURN_LAYOUT)
    return read_table(spark, root, "customer_churn_analysis")


def ticket_classification_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Classify the staged tickets and replace the classified ticket table.

    Nothing is written when there are no tickets. Rows with a NULL ticket id are
    rejected (counted and logged). Row count, topic counts, fallback rate and mean
    confidence are logged.
    """
    work_root(spark)
    root = _target(spark, target, "ticket_classification", data_dir)
    tickets = catalog.stage_support_tickets(spark, data_dir)
    counts = tickets.agg(F.count(F.lit(1)).alias("n"),
                         F.count(F.when(F.col("ticket_id").isNull(), 1)).alias("rejected")).first()
    if counts["n"] - counts["rejected"] == 0:
        LOG.warning("classification: no tickets, nothing written")
        return tickets.limit(0).select(*ticket_reports.CLASSIFIED_COLUMNS[:11]).crossJoin(
            spark.createDataFrame([], "predicted_topic string, confidence double, " + ", ".join(
                f"{c} double" for c in ticket_reports.PROB_COLUMNS)))
    if counts["rejected"]:
        LOG.warning("classification: %d tickets without ticket_id rejected", counts["rejected"])
    gated, _ = ticket_reports.classify_with_details(tickets)
    summary = ticket_reports.classification_summary(gated).first().asDict()
    LOG.info("classification: %s", summary)
    publish_table(ticket_reports.attach_predictions(tickets, gated), root, "classified_tickets")
    return read_table(spark, root, "classified_tickets")


def crm_quarantine_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep rows with broken references or undocumented values out of the published staged tables.

    Publishes, per staged table, its valid rows under its own name and the others in full as
    ``quarantined_<name>``, replacing those of an earlier run, and returns one row per offending
    value, published as ``quarantine_report``. Each table is checked once; both outputs are cut
    from that result, so together they hold every staged row.
    """
    root = _target(spark, target, "crm_quarantine", data_dir)
    staged = {STAGED_NAMES[n]: _STAGERS[n](read_raw(spark, data_dir, n)) for n in CRM_SOURCES}
    report = None
    for name, rows in staged.items():
        checked = stash(quarantine.with_problems(staged, name), "quarantine")
        publish_table(checked.where(F.size("problems") == 0).drop("problems"), root, name)
        publish_table(checked.where(F.size("problems") > 0).drop("problems"), root, f"quarantined_{name}")
        found = checked.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("record_id"), F.inline("problems"))
        report = found if report is None else report.union(found)
    return spark.read.parquet(publish_table(report, root, "quarantine_report"))


def churn_prediction_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Learn from past quarters which paying accounts churn, test it on a later one, and score today's accounts.

    Publishes ``churn_scores`` (accounts paying at the last snapshot, likeliest first) and
    ``churn_model_quality``, replacing those of an earlier run, and returns every account and snapshot.
    """
    root = _target(spark, target, "churn_prediction", data_dir)
    last = churn_prediction.SNAPSHOTS[-1]
    # Later usage must not decide which usage ids are repeated.
    usage = staging.stage_feature_usage(read_raw(spark, data_dir, "crm_feature_usage").where(F.col("usage_date") <= last))
    snapshots = stash(churn_prediction.account_snapshots(
        catalog.stage_accounts(spark, data_dir), catalog.stage_subscriptions(spark, data_dir), catalog.stage_churn_events(spark, data_dir),
        usage, catalog.stage_support_tickets(spark, data_dir)), "account_snapshots")
    predicted = stash(churn_prediction.predict_churn(snapshots), "churn_predictions")
    quality = churn_prediction.prediction_quality(predicted)
    for row in spark.read.parquet(publish_table(quality, root, "churn_model_quality")).collect():  # one row per role
        LOG.info("churn prediction: %s", row.asDict())
    today = predicted.where("role = 'score'").select("account_id", "snapshot_date", "churn_probability")
    publish_table(today.orderBy(F.desc("churn_probability"), "account_id"), root, "churn_scores")
    return predicted


def mrr_runoff_forecast(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Forecast how much MRR of today's paying book remains over twelve months, and test the method on the year before.

    Publishes ``mrr_runoff_forecast`` and, for the year that has passed, ``mrr_runoff_errors``,
    replacing those of an earlier run, and returns both forecasts.
    """
    root = _target(spark, target, "mrr_runoff", data_dir)
    subscriptions = catalog.stage_subscriptions(spark, data_dir)
    forecasts = runoff.mrr_runoff(subscriptions, "2023-12-31", True).unionByName(runoff.mrr_runoff(subscriptions, DEFAULT_AS_OF, False))
    forecast = spark.read.parquet(publish_table(forecasts, root, "mrr_runoff_forecast"))
    errors = spark.read.parquet(publish_table(runoff.runoff_errors(forecast), root, "mrr_runoff_errors"))
    for row in errors.orderBy("month_start").collect():  # one row a month
        LOG.info("MRR run-off: %s", row.asDict())
    return forecast
