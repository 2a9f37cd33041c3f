"""Account audits: look-ups, timelines and churn reconciliation for chosen accounts.

Every audit takes ``account_ids``: a list of ids, or ``None`` for all accounts. A list
is turned into a small DataFrame and applied as a semi-join, so a long list never
becomes a giant ``IN`` predicate on the driver, and ``None`` applies no filter at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import ACCOUNT_COLUMNS

# Lists up to this length become an IN-list the Parquet reader can push down;
# longer lists are joined as a (deduplicated) DataFrame.
INLINE_ID_LIMIT = 1000


def select_accounts(df: DataFrame, account_ids: Sequence[str] | DataFrame | None,
                    column: str = "account_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``account_ids`` (all rows when None)."""
    if account_ids is None:
        return df
    if isinstance(account_ids, DataFrame):
        ids = account_ids.select(F.col(account_ids.columns[0]).alias("_id")).distinct()
        return df.join(ids, F.col(column) == F.col("_id"), "left_semi")
    ids = sorted({str(a) for a in account_ids})
    if len(ids) <= INLINE_ID_LIMIT:
        return df.where(F.col(column).isin(ids)) if ids else df.limit(0)
    id_df = df.sparkSession.createDataFrame([(i,) for i in ids], "_id string")
    return df.join(id_df, F.col(column) == F.col("_id"), "left_semi")


def account_lookup(staged: DataFrame, account_ids=None) -> DataFrame:
    """Staged account (or churn event) rows of the given accounts, unchanged."""
    return select_accounts(staged, account_ids)


CHURN_HISTORY_COLUMNS = [
    "source_table", "churn_event_id", "account_id", "churn_date", "churn_reason",
    "refund_amount_usd", "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation",
]


def churn_history(churn_events: DataFrame, account_ids=None) -> DataFrame:
    """Tagged churn events of the given accounts (present by account, date, event id)."""
    return (select_accounts(churn_events, account_ids)
            .withColumn("source_table", F.lit("stg_churn_events"))
            .select(*CHURN_HISTORY_COLUMNS))


TIMELINE_COLUMNS = [
    "source_table", "account_id", "subscription_id", "plan_tier", "seats", "start_date",
    "end_date", "subscription_status", "upgrade_flag", "downgrade_flag",
]


def subscription_timeline(subscriptions: DataFrame, account_ids=None) -> DataFrame:
    """Subscriptions of the given accounts, each ``ENDED`` (end date set) or ``ACTIVE``."""
    return (select_accounts(subscriptions, account_ids)
            .withColumn("source_table", F.lit("stg_subscriptions"))
            .withColumn("subscription_status",
                        F.when(F.col("end_date").isNotNull(), "ENDED").otherwise("ACTIVE"))
            .select(*TIMELINE_COLUMNS))


DOSSIER_COLUMNS = ["source_table"] + ACCOUNT_COLUMNS + [
    "churn_event_id", "churn_date", "churn_reason", "refund_amount_usd",
    "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation",
]


def account_dossier(accounts: DataFrame, churn_events: DataFrame, account_ids=None) -> DataFrame:
    """Account rows and their churn events stacked by column name with a source tag.

    Columns keep their own types; the side that lacks a column has NULL there.
    """
    a = select_accounts(accounts, account_ids).withColumn("source_table", F.lit("stg_accounts"))
    c = (select_accounts(churn_events, account_ids).drop("feedback_text")
         .withColumn("source_table", F.lit("stg_churn_events")))
    return a.unionByName(c, allowMissingColumns=True).select(*DOSSIER_COLUMNS)


# Metric rows of the per-account record counts, with their descriptions.
RECORD_COUNT_METRICS = (
    ("SUBSCRIPTION_COUNT", "Number of subscriptions of the account"),
    ("ENDED_SUBSCRIPTION_COUNT", "Number of subscriptions of the account with an end date"),
    ("CHURN_EVENT_COUNT", "Number of churn events of the account"),
)


def account_record_counts(subscriptions: DataFrame, churn_events: DataFrame,
                          account_ids=None) -> DataFrame:
    """Per account: subscription, ended-subscription and churn-event counts as rows.

    Both sides are aggregated per account before the (full outer) join; explicitly
    chosen ids without any rows still get three zero rows.
    """
    s = (select_accounts(subscriptions, account_ids).where(F.col("account_id").isNotNull())
         .groupBy("account_id")
         .agg(F.count(F.lit(1)).alias("_subs"), F.count("end_date").alias("_ended")))
    c = (select_accounts(churn_events, account_ids).where(F.col("account_id").isNotNull())
         .groupBy("account_id").agg(F.count(F.lit(1)).alias("_churn")))
    counts = s.join(c, "account_id", "full")
    if isinstance(account_ids, DataFrame):
        ids = account_ids.select(F.col(account_ids.columns[0]).alias("account_id")).where("account_id is not null").distinct()
        counts = ids.join(counts, "account_id", "left")
    elif account_ids is not None:
        ids = subscriptions.sparkSession.createDataFrame(
            [(i,) for i in sorted({str(a) for a in account_ids})], "account_id string")
        counts = ids.join(counts, "account_id", "left")
    descr = {m: d for m, d in RECORD_COUNT_METRICS}
    stack = ", ".join(f"'{m}', cast(coalesce({c}, 0) as string), '{descr[m]}'"
                      for m, c in (("SUBSCRIPTION_COUNT", "_subs"), ("ENDED_SUBSCRIPTION_COUNT", "_ended"),
                                   ("CHURN_EVENT_COUNT", "_churn")))
    return counts.selectExpr("account_id", f"stack(3, {stack}) as (metric, value, description)")


RECONCILE_COLUMNS = [
    "account_id", "subscription_id", "subscription_end_date", "plan_tier", "seats",
    "churn_event_id", "data_quality_issue",
]


def reconcile_churn(subscriptions: DataFrame, churn_events: DataFrame, account_ids=None,
                    flag_other_day: bool = False) -> DataFrame:
    """Match each ended subscription to same-day churn events of the same account.

    One row per matching event (``MATCH``), or one ``NO_CHURN_RECORD`` row when none
    exists. An equi-join on (account, date): no range or cross join. With
    ``flag_other_day`` an unmatched subscription whose account churned on another day
    is labelled ``DATE_MISMATCH`` instead.
    """
    ended = (select_accounts(subscriptions, account_ids)
             .where(F.col("end_date").isNotNull() & F.col("account_id").isNotNull())
             .select("account_id", "subscription_id", F.col("end_date").alias("subscription_end_date"),
                     "plan_tier", "seats"))
    ev = (select_accounts(churn_events, account_ids)
          .select(F.col("account_id").alias("_acc"), F.col("churn_date").alias("_day"), "churn_event_id"))
    joined = ended.join(ev, (F.col("account_id") == F.col("_acc"))
                        & (F.col("subscription_end_date") == F.col("_day")), "left")
    issue = F.when(F.col("churn_event_id").isNotNull(), "MATCH")
    if flag_other_day:
        churned = ev.where(F.col("_acc").isNotNull()).select(F.col("_acc").alias("_churned_acc")).distinct()
        joined = joined.join(churned, F.col("account_id") == F.col("_churned_acc"), "left")
        issue = issue.when(F.col("_churned_acc").isNotNull(), "DATE_MISMATCH")
    return joined.withColumn("data_quality_issue", issue.otherwise("NO_CHURN_RECORD")) \
        .select(*RECONCILE_COLUMNS)


SUMMARY_COLUMNS = ["analysis_type", "total_subscriptions", "ended_subscriptions", "active_subscriptions"]


def reconciliation_summary(subscriptions: DataFrame, churn_events: DataFrame, account_ids=None) -> DataFrame:
    """Three rows: subscription totals, churn event total and reconciliation issues.

    The later rows reuse the first row's column names for their own counts.
    """
    subs = select_accounts(subscriptions, account_ids)
    s = subs.agg(F.lit("SUBSCRIPTION_DATA").alias("analysis_type"),
                 F.count(F.lit(1)).alias("total_subscriptions"),
                 F.count("end_date").alias("ended_subscriptions"),
                 F.count(F.when(F.col("end_date").isNull(), 1)).alias("active_subscriptions"))
    c = select_accounts(churn_events, account_ids).agg(
        F.lit("CHURN_DATA").alias("analysis_type"), F.count(F.lit(1)).alias("total_subscriptions"),
        F.lit(0).cast("long").alias("ended_subscriptions"), F.lit(0).cast("long").alias("active_subscriptions"))
    issue = F.col("data_quality_issue")
    q = reconcile_churn(subscriptions, churn_events, account_ids).agg(
        F.lit("DATA_QUALITY_ISSUES").alias("analysis_type"), F.count(F.lit(1)).alias("total_subscriptions"),
        F.count(F.when(issue == "NO_CHURN_RECORD", 1)).alias("ended_subscriptions"),
        F.count(F.when(issue == "DATE_MISMATCH", 1)).alias("active_subscriptions"))
    return reduce(DataFrame.unionByName, [s, c, q]).select(*SUMMARY_COLUMNS)


AUDIT_COLUMNS = [
    "section", "account_id", "subscription_id", "plan_tier", "seats", "start_date", "end_date",
    "subscription_status", "upgrade_flag", "downgrade_flag", "churn_event_id", "churn_date",
    "churn_reason", "refund_amount_usd", "preceding_upgrade_flag", "preceding_downgrade_flag",
    "is_reactivation", "subscription_end_date", "data_quality_issue", "analysis_type",
    "total_subscriptions", "ended_subscriptions", "active_subscriptions",
]


def account_audit_report(subscriptions: DataFrame, churn_events: DataFrame, account_ids=None) -> DataFrame:
    """Four sections stacked by column name: subscriptions, churn events, issues, summary."""
    parts = [
        subscription_timeline(subscriptions, account_ids).drop("source_table")
        .withColumn("section", F.lit("SUBSCRIPTIONS")),
        churn_history(churn_events, account_ids).drop("source_table")
        .withColumn("section", F.lit("CHURN_EVENTS")),
        reconcile_churn(subscriptions, churn_events, account_ids)
        .withColumn("section", F.lit("QUALITY_ISSUES")),
        reconciliation_summary(subscriptions, churn_events, account_ids)
        .withColumn("section", F.lit("SUMMARY")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*AUDIT_COLUMNS)
