"""Conversion models: trial-to-paid and lower-to-higher tier conversion per month.

Trials and upgrades are aggregated separately to (month, source) and only then joined,
so no month fans trials out against upgrades. An account has exactly one referral
source, which makes per-source distinct-account counts add up across sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import DEFAULT_AS_OF, count_if, is_false, is_true, month_start, ratio, round_half_away
from .calendars import month_spine

WINDOW_START = "2023-01-01"
WINDOW_END = "2024-12-01"


def trial_cohorts(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account-months with a trial start, and the earliest paid start of that month.

    A paid start earlier in the month than the trial still counts as a conversion.
    """
    acc = accounts.select("account_id", "referral_source")
    return (subscriptions.join(acc, "account_id", "inner")
            .groupBy(month_start("start_date").alias("conversion_month"), "referral_source", "account_id")
            .agg(F.min(F.when(is_true("is_trial"), F.col("start_date"))).alias("trial_start_date"),
                 F.min(F.when(is_false("is_trial"), F.col("start_date"))).alias("paid_start_date"),
                 F.min(F.when(is_false("is_trial"), F.col("plan_tier"))).alias("first_paid_tier"))
            .where(F.col("trial_start_date").isNotNull()))


def tier_transitions(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Previous and current tier of each paid subscription flagged as an upgrade.

    The previous tier is that of the account's preceding flagged row (by start date,
    NULL first, then subscription id), so an account's first flagged upgrade never
    counts. The window is partitioned by account: a handful of rows per task key.
    """
    acc = accounts.select("account_id", "referral_source")
    w = Window.partitionBy("account_id").orderBy(F.col("start_date").asc_nulls_first(),
                                                 F.col("subscription_id"))
    prev, cur = F.col("previous_tier"), F.col("current_tier")
    upgrade = ((prev == "Basic") & cur.isin("Pro", "Enterprise")) | ((prev == "Pro") & (cur == "Enterprise"))
    return (subscriptions.where(is_false("is_trial") & is_true("upgrade_flag"))
            .join(acc, "account_id", "inner")
            .select(month_start("start_date").alias("upgrade_month"), "referral_source",
                    "account_id", "subscription_id",
                    F.lag("plan_tier").over(w).alias("previous_tier"),
                    F.col("plan_tier").alias("current_tier"))
            .withColumn("is_upgrade", F.coalesce(upgrade, F.lit(False))))


def _month_bounds(as_of: str):
    lo = F.lit(WINDOW_START).cast("date")
    hi = F.least(F.lit(WINDOW_END).cast("date"), F.trunc(F.lit(as_of).cast("date"), "month"))
    return lo, hi


def _upgrade_accounts(transitions: DataFrame, as_of: str) -> DataFrame:
    """Tier transitions reduced to one row per (month, source, account) with flags."""
    lo, hi = _month_bounds(as_of)
    prev = F.col("previous_tier")
    return (transitions.where(F.col("upgrade_month").between(lo, hi))
            .groupBy(F.col("upgrade_month").alias("month_start"), "referral_source", "account_id")
            .agg(F.max(is_true(prev == "Basic")).alias("_from_basic"),
                 F.max(is_true(prev == "Pro")).alias("_from_pro"),
                 F.max(is_true((prev == "Basic") & F.col("is_upgrade"))).alias("_basic_up"),
                 F.max(is_true((prev == "Pro") & F.col("is_upgrade"))).alias("_pro_up"),
                 F.max(F.col("is_upgrade")).alias("_upgraded")))


def _cohort_rows(cohorts: DataFrame, as_of: str) -> DataFrame:
    lo, hi = _month_bounds(as_of)
    return (cohorts.where(F.col("conversion_month").between(lo, hi))
            .withColumnRenamed("conversion_month", "month_start"))


CONVERSION_COLUMNS = [
    "month_start", "overall_or_referral_source", "trial_starts", "trial_conversions",
    "trial_to_paid_conversion_rate", "basic_tier_accounts", "pro_tier_accounts",
    "basic_to_higher_upgrades", "pro_to_enterprise_upgrades", "total_tier_upgrades",
    "lower_to_higher_tier_conversion_rate",
]


def conversion_metrics(cohorts: DataFrame, transitions: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly trial and tier conversion per referral source plus an ``Overall`` row.

    A source row is labelled with the source when it had trials that month; sources
    with upgrades but no trials merge into one NULL-labelled row per month. Accounts
    without a source count only in ``Overall``.
    """
    measures = ["trial_starts", "trial_conversions", "basic_tier_accounts", "pro_tier_accounts",
                "basic_to_higher_upgrades", "pro_to_enterprise_upgrades"]
    trials = (_cohort_rows(cohorts, as_of).groupBy("month_start", "referral_source")
              .agg(F.count("account_id").alias("trial_starts"),
                   F.count("paid_start_date").alias("trial_conversions")))
    upgrades = (_upgrade_accounts(transitions, as_of)
                .groupBy(F.col("month_start").alias("_m"), F.col("referral_source").alias("_s"))
                .agg(count_if(F.col("_from_basic")).alias("basic_tier_accounts"),
                     count_if(F.col("_from_pro")).alias("pro_tier_accounts"),
                     count_if(F.col("_basic_up")).alias("basic_to_higher_upgrades"),
                     count_if(F.col("_pro_up")).alias("pro_to_enterprise_upgrades")))
    # Both sides meet once per (month, source), NULL source included; every combined
    # row then counts towards its source label and towards Overall in one aggregate,
    # so neither side is computed twice.
    combined = (trials.join(upgrades, (F.col("month_start") == F.col("_m"))
                            & F.col("referral_source").eqNullSafe(F.col("_s")), "full")
                .select(F.coalesce("month_start", "_m").alias("month_start"),
                        F.coalesce("referral_source", "_s").alias("referral_source"),
                        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures]))
    source_label = F.struct(F.lit(0).alias("kind"),
                            F.when(F.col("trial_starts") > 0, F.col("referral_source")).alias("label"))
    overall_label = F.struct(F.lit(1).alias("kind"), F.lit("Overall").alias("label"))
    labels = F.when(F.col("referral_source").isNotNull(), F.array(source_label, overall_label)) \
        .otherwise(F.array(overall_label))
    rows = (combined.select("month_start", *measures, F.explode(labels).alias("_l"))
            .groupBy("month_start", F.col("_l.kind").alias("_kind"),
                     F.col("_l.label").alias("overall_or_referral_source"))
            .agg(*[F.sum(m).alias(m) for m in measures])
            .drop("_kind"))
    for m in measures:
        rows = rows.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast("long"))
    rows = (rows.withColumn("total_tier_upgrades",
                            F.col("basic_to_higher_upgrades") + F.col("pro_to_enterprise_upgrades"))
            .withColumn("trial_to_paid_conversion_rate",
                        round_half_away(ratio("trial_conversions", "trial_starts"), 4))
            .withColumn("lower_to_higher_tier_conversion_rate",
                        round_half_away(ratio("total_tier_upgrades",
                                              F.col("basic_tier_accounts") + F.col("pro_tier_accounts")), 4))
            .where((F.col("trial_starts") > 0) | (F.col("basic_tier_accounts") > 0)
                   | (F.col("pro_tier_accounts") > 0)))
    return rows.select(*CONVERSION_COLUMNS)


REFERRAL_COLUMNS = [
    "month_start", "referral_source", "trial_starts", "trial_conversions",
    "trial_to_paid_conversion_rate", "lower_tier_accounts", "tier_upgrades",
    "lower_to_higher_tier_conversion_rate",
]


def conversion_by_referral(spark: SparkSession, cohorts: DataFrame, transitions: DataFrame,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly trial and upgrade rates per referral source, NULL sources as ``Unknown``.

    Every month of the window has at least one row: a month without trials gets an
    ``Unknown`` row with zero starts. Sources with upgrades but no trials are dropped.
    """
    label = F.coalesce(F.col("referral_source"), F.lit("Unknown")).alias("referral_source")
    t = (_cohort_rows(cohorts, as_of).select("month_start", label, "account_id", "paid_start_date")
         .groupBy("month_start", "referral_source")
         .agg(F.count("account_id").alias("trial_starts"),
              F.count("paid_start_date").alias("trial_conversions")))
    u = (_upgrade_accounts(transitions, as_of)
         .select("month_start", label, "account_id", "_from_basic", "_from_pro", "_upgraded")
         .groupBy("month_start", "referral_source")
         .agg(count_if(F.col("_from_basic") | F.col("_from_pro")).alias("lower_tier_accounts"),
              count_if(F.col("_upgraded")).alias("tier_upgrades")))
    last = min(WINDOW_END, as_of)
    months = month_spine(spark, WINDOW_START, last)
    trial_rows = (months.join(t, "month_start", "left")
                  .withColumn("referral_source", F.coalesce("referral_source", F.lit("Unknown")))
                  .withColumn("trial_starts", F.coalesce("trial_starts", F.lit(0)).cast("long"))
                  .withColumn("trial_conversions", F.coalesce("trial_conversions", F.lit(0)).cast("long")))
    return (trial_rows.join(u, ["month_start", "referral_source"], "left")
            .withColumn("trial_to_paid_conversion_rate",
                        round_half_away(ratio("trial_conversions", "trial_starts"), 4))
            .withColumn("lower_tier_accounts", F.coalesce("lower_tier_accounts", F.lit(0)).cast("long"))
            .withColumn("tier_upgrades", F.coalesce("tier_upgrades", F.lit(0)).cast("long"))
            .withColumn("lower_to_higher_tier_conversion_rate",
                        round_half_away(ratio("tier_upgrades", "lower_tier_accounts"), 4))
            .select(*REFERRAL_COLUMNS))


def trial_feature_conversion(trials: DataFrame, subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Per product feature: how often trials that used it became paid subscriptions, and how often the others did.

    ``trials`` is :func:`trial_cohorts`. Usage counts if it names one of the trial's own
    subscriptions, on a day on which that ran. It is reduced to one row per subscription,
    feature and day before the join, so heavy use of one trial doesn't travel.
    """
    converted = F.col("paid_start_date").isNotNull()
    cohorts = trials.select("account_id", "conversion_month", converted.alias("converted"))
    of_trials = subscriptions.where(is_true("is_trial")).select(
        "subscription_id", "account_id", "start_date", "end_date", month_start("start_date").alias("conversion_month"))
    used = (usage.where(F.col("feature_name").isNotNull()).select("subscription_id", "feature_name", "usage_date").distinct()
            .join(of_trials, "subscription_id")
            .where((F.col("usage_date") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("usage_date") <= F.col("end_date"))))
            .select("account_id", "conversion_month", "feature_name").distinct())
    per_feature = used.join(cohorts, ["account_id", "conversion_month"]).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("user_trials"), count_if(F.col("converted")).alias("converted_user_trials"))
    total = cohorts.agg(F.count(F.lit(1)).alias("trials"), count_if(F.col("converted")).alias("conversions"))  # one row
    counts = per_feature.crossJoin(F.broadcast(total)).select(
        "feature_name", "user_trials", "converted_user_trials", (F.col("trials") - F.col("user_trials")).alias("other_trials"),
        (F.col("conversions") - F.col("converted_user_trials")).alias("converted_other_trials"))
    return (counts.withColumn("user_conversion_rate", ratio("converted_user_trials", "user_trials"))
            .withColumn("other_conversion_rate", ratio("converted_other_trials", "other_trials"))
            .withColumn("lift", ratio("user_conversion_rate", "other_conversion_rate")))
