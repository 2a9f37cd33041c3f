"""Revenue models: the subscription-month fact and everything rolled up from it.

The fact is built by expanding each subscription over its own months
(``explode(sequence(...))``) instead of joining subscriptions to a calendar on a date
range, which Spark would plan as a nested-loop join. Monthly rollups aggregate the fact
with map-side partial aggregation; month-over-month windows run only after the data
is down to one row per month (or segment-month).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    DEFAULT_AS_OF, count_if, exact_avg, exact_sum, is_false, is_true, month_start, ratio, round_half_away, surrogate_key,
)
from ..functions.expressions import EXACT_MONEY
from .calendars import subscription_bounds

# Monthly list price per seat, used when a paid subscription records no positive MRR.
DEFAULT_SEAT_PRICES: Mapping[str, float] = {"Enterprise": 100.0, "Pro": 50.0, "Basic": 25.0}

PLAN_TIERS = ("Basic", "Pro", "Enterprise")



def _month_range(lo, hi):
    """Months lo..hi inclusive as an array; empty when lo or hi is NULL or lo > hi."""
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))


def calculated_mrr(seat_prices: Mapping[str, float] = DEFAULT_SEAT_PRICES):
    """Priced MRR: 0 for trials, recorded MRR when positive, else seats x list price."""
    expr = F.when(is_true("is_trial"), F.lit(0.0)).when(
        F.col("mrr_amount") > 0, F.col("mrr_amount"))
    for tier, price in seat_prices.items():
        expr = expr.when(F.col("plan_tier") == tier, F.col("seats") * F.lit(float(price)))
    return expr.otherwise(F.lit(0.0))


def subscription_months(subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF,
                        seat_prices: Mapping[str, float] = DEFAULT_SEAT_PRICES,
                        through: str | None = None) -> DataFrame:
    """Subscription-by-month revenue fact.

    One row per subscription and month from the month of ``start_date`` through the
    month of ``end_date`` (or the end of the subscription spine while open). The spine
    ends at the latest end month of the whole book, so later open months are absent
    unless ``through`` moves the end. The spine bounds are a one-row aggregate,
    broadcast to every task.
    """
    bounds = subscription_bounds(subscriptions, as_of)
    if through is not None:
        bounds = bounds.withColumn("spine_hi", F.trunc(F.lit(through).cast("date"), "month"))
    first, last = month_start("start_date"), month_start("end_date")
    upper = F.least(F.coalesce(last, F.col("spine_hi")), F.col("spine_hi"))
    m = F.col("month_start")
    return (subscriptions
            .select("subscription_id", "account_id", "plan_tier", "seats", "mrr_amount",
                    "start_date", "end_date", "is_trial", "billing_frequency")
            .crossJoin(F.broadcast(bounds))
            .withColumn("month_start", F.explode(_month_range(first, upper)))
            .select(
                surrogate_key("subscription_id", "month_start").alias("mrr_month_key"),
                "subscription_id", "account_id", "plan_tier", "seats", "mrr_amount",
                "start_date", "end_date", "is_trial", "billing_frequency", "month_start",
                F.lit(True).alias("is_active"),
                (m == first).alias("is_first_month"),
                F.coalesce(m == last, F.lit(False)).alias("is_last_month"),
                calculated_mrr(seat_prices).alias("calculated_mrr"),
                F.when(is_true("is_trial"), "Trial")
                .when(F.col("mrr_amount") == 0, "Non-Revenue").otherwise("Revenue")
                .alias("revenue_status")))


def last_revenue_month(subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row ``(_last)``: the latest month of :func:`subscription_months`, without expanding any subscription."""
    upper = F.least(F.coalesce(month_start("end_date"), F.col("spine_hi")), F.col("spine_hi"))
    return (subscriptions.select("start_date", "end_date").crossJoin(F.broadcast(subscription_bounds(subscriptions, as_of)))
            .agg(F.max(F.when(month_start("start_date") <= upper, upper)).alias("_last")))


def _sum_if(cond, value: str):
    return exact_sum(F.when(cond, F.col(value)).otherwise(F.lit(0.0)))


def monthly_mrr(fact: DataFrame) -> DataFrame:
    """Monthly recurring revenue with counts, growth and averages.

    Subscription counts are plain conditional counts: the fact holds one row per
    subscription and month (``subscription_id`` is the raw key), so they equal
    distinct counts without the row copies Spark's multi-distinct rewrite would make.
    The growth window is global, but runs after aggregation on one row per month.
    """
    paid = is_false("is_trial")
    monthly = (fact.groupBy("month_start").agg(
        exact_sum("calculated_mrr").alias("total_mrr"),
        _sum_if(F.col("is_first_month") & paid, "calculated_mrr").alias("new_mrr"),
        _sum_if(F.col("is_last_month"), "calculated_mrr").alias("churned_mrr"),
        F.count("subscription_id").alias("total_subscriptions"),
        count_if(F.col("is_first_month") & F.col("subscription_id").isNotNull()).alias("new_subscriptions"),
        count_if(F.col("is_last_month") & F.col("subscription_id").isNotNull()).alias("churned_subscriptions"),
        F.count_distinct("account_id").alias("total_accounts"),
        _sum_if(is_true("is_trial"), "calculated_mrr").alias("trial_mrr"),
        _sum_if(paid, "calculated_mrr").alias("paid_mrr"),
        count_if(is_true("is_trial") & F.col("subscription_id").isNotNull()).alias("trial_count"),
        count_if(paid & F.col("subscription_id").isNotNull()).alias("paid_count")))
    by_month = Window.orderBy("month_start")
    prior = F.lag("total_mrr").over(by_month)
    return (monthly
            .withColumn("prior_month_mrr", prior)
            .withColumn("prior_month_subscriptions", F.lag("total_subscriptions").over(by_month))
            .withColumn("mrr_change", F.col("total_mrr") - F.col("prior_month_mrr"))
            .withColumn("mrr_growth_rate_pct",
                        round_half_away(ratio("mrr_change", "prior_month_mrr") * 100, 2))
            .withColumn("net_new_mrr", F.col("new_mrr") - F.col("churned_mrr"))
            .withColumn("avg_mrr_per_account",
                        round_half_away(ratio("total_mrr", "total_accounts"), 2))
            .withColumn("avg_mrr_per_paid_subscription",
                        round_half_away(ratio("paid_mrr", "paid_count"), 2)))


def _segment_growth(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("segment_value").orderBy("month_start")
    return (df.withColumn("prior_month_mrr", F.lag("mrr").over(w))
            .withColumn("mrr_change", F.col("mrr") - F.col("prior_month_mrr"))
            .withColumn("mrr_growth_rate_pct",
                        round_half_away(ratio("mrr_change", "prior_month_mrr") * 100, 2)))


INDUSTRY_COLUMNS = [
    "segment_type", "segment_value", "month_start", "mrr", "subscription_count",
    "account_count", "avg_mrr_per_subscription", "enterprise_count", "pro_count",
    "basic_count", "prior_month_mrr", "mrr_change", "mrr_growth_rate_pct",
]
PLAN_COLUMNS = [
    "segment_type", "segment_value", "month_start", "mrr", "subscription_count",
    "account_count", "avg_mrr_per_subscription", "total_seats", "avg_seats_per_subscription",
    "total_month_mrr", "pct_of_total_mrr", "prior_month_mrr", "mrr_change",
    "mrr_growth_rate_pct",
]


def mrr_by_industry(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid MRR per customer industry and month, with tier mix and growth per industry.

    Unknown accounts and NULL industries form one NULL segment. The account side is
    two narrow columns, so adaptive execution broadcasts it when it is small and
    falls back to a shuffle join when it is not.
    """
    paid = fact.where(is_false("is_trial"))
    industry = accounts.select("account_id", "industry")
    agg = (paid.join(industry, "account_id", "left")
           .groupBy(F.col("industry").alias("segment_value"), "month_start")
           .agg(exact_sum("calculated_mrr").alias("mrr"),
                F.count("subscription_id").alias("subscription_count"),
                F.count_distinct("account_id").alias("account_count"),
                exact_avg("calculated_mrr").alias("avg_mrr_per_subscription"),
                count_if(F.col("plan_tier") == "Enterprise").alias("enterprise_count"),
                count_if(F.col("plan_tier") == "Pro").alias("pro_count"),
                count_if(F.col("plan_tier") == "Basic").alias("basic_count"))
           .withColumn("segment_type", F.lit("Customer Industry")))
    return _segment_growth(agg).select(*INDUSTRY_COLUMNS)


def mrr_by_plan(fact: DataFrame) -> DataFrame:
    """Paid MRR per plan tier and month, with seats, share of the month and growth."""
    paid = fact.where(is_false("is_trial"))
    agg = (paid.groupBy(F.col("plan_tier").alias("segment_value"), "month_start")
           .agg(exact_sum("calculated_mrr").alias("mrr"),
                F.count("subscription_id").alias("subscription_count"),
                F.count_distinct("account_id").alias("account_count"),
                exact_avg("calculated_mrr").alias("avg_mrr_per_subscription"),
                F.sum("seats").alias("total_seats"),
                round_half_away(F.avg("seats"), 1).alias("avg_seats_per_subscription"))
           .withColumn("segment_type", F.lit("Subscription Plan"))
           .withColumn("total_month_mrr", F.sum(F.col("mrr").cast(EXACT_MONEY)).over(Window.partitionBy("month_start")).cast("double"))
           .withColumn("pct_of_total_mrr",
                       round_half_away(ratio("mrr", "total_month_mrr") * 100, 2)))
    return _segment_growth(agg).select(*PLAN_COLUMNS)


SEGMENT_COLUMNS = INDUSTRY_COLUMNS + [
    "total_seats", "avg_seats_per_subscription", "total_month_mrr", "pct_of_total_mrr",
    "source_relation",
]


def mrr_by_segments(by_industry: DataFrame, by_plan: DataFrame) -> DataFrame:
    """Industry and plan segments stacked by column name with a source tag."""
    return (by_industry.withColumn("source_relation", F.lit("mrr_by_industry"))
            .unionByName(by_plan.withColumn("source_relation", F.lit("mrr_by_plan")),
                         allowMissingColumns=True)
            .select(*SEGMENT_COLUMNS))


def mrr_segment_reconciliation(monthly: DataFrame, by_industry: DataFrame,
                               by_plan: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per month: do industry and plan segment MRR each add up to paid MRR?"""
    ind = by_industry.groupBy("month_start").agg(exact_sum("mrr").alias("industry_mrr"))
    pln = by_plan.groupBy("month_start").agg(exact_sum("mrr").alias("plan_mrr"))
    out = (monthly.select("month_start", "paid_mrr")
           .join(ind, "month_start", "left").join(pln, "month_start", "left")
           .withColumn("industry_mrr", F.coalesce("industry_mrr", F.lit(0.0)))
           .withColumn("plan_mrr", F.coalesce("plan_mrr", F.lit(0.0))))
    tol = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs("paid_mrr"))
    balanced = ((F.abs(F.col("industry_mrr") - F.col("paid_mrr")) <= tol)
                & (F.abs(F.col("plan_mrr") - F.col("paid_mrr")) <= tol))
    return out.select("month_start", "paid_mrr", "industry_mrr", "plan_mrr",
                      F.coalesce(balanced, F.lit(False)).alias("balanced"))


def monthly_active_accounts(subscriptions: DataFrame, start: str = "2023-01-01",
                            end: str = "2024-12-01",
                            tiers: tuple[str, ...] = PLAN_TIERS) -> DataFrame:
    """Paying accounts and subscriptions active at the start of each month.

    A paid subscription is active in month m when M(start) <= m < M(end), or it is
    open; the end month is excluded. Each subscription is expanded over its own
    clipped months, reduced to one row per month and account (tier presence as flags),
    then counted per month: no range join and no multi-distinct row copies. Months
    without an active account have no row.
    """
    lo_w, hi_w = F.trunc(F.lit(start).cast("date"), "month"), F.trunc(F.lit(end).cast("date"), "month")
    first = F.greatest(month_start("start_date"), lo_w)
    last = F.least(F.coalesce(F.add_months(month_start("end_date"), -1), hi_w), hi_w)
    active = (subscriptions
              .where((is_false("is_trial")) & F.col("start_date").isNotNull())
              .select("account_id", "subscription_id", "plan_tier",
                      F.explode(_month_range(first, last)).alias("month_start")))
    per_account = active.groupBy("month_start", "account_id").agg(
        F.count("subscription_id").alias("_subs"),
        *[F.max(F.coalesce(F.col("plan_tier") == t, F.lit(False))).alias(f"_has_{t}") for t in tiers])
    known = F.col("account_id").isNotNull()
    monthly = per_account.groupBy("month_start").agg(
        count_if(known).alias("accounts_at_start"),
        F.sum("_subs").cast("long").alias("subscriptions_at_start"),
        *[count_if(known & F.col(f"_has_{t}")).alias(f"{t.lower()}_at_start")
          for t in ("Enterprise", "Pro", "Basic") if t in tiers]).where("accounts_at_start > 0")
    prev = F.lag("accounts_at_start").over(Window.orderBy("month_start"))
    return monthly.withColumn("accounts_change_from_previous_month",
                              F.col("accounts_at_start") - prev)


def account_subscription_details(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per account: subscription history, latest plan and seats, upgrade/downgrade counts.

    The latest subscription is the one with the greatest start date (NULL dates
    last), ties to the greatest subscription id: ``max_by`` over a struct key, so it
    is one hash aggregate with no sort and no row ranking.
    """
    latest_key = F.struct(F.col("start_date").isNotNull(), F.col("start_date"),
                          F.col("subscription_id"))
    per_account = (subscriptions.groupBy("account_id").agg(
        F.count("subscription_id").alias("total_subscriptions"),
        F.min("start_date").alias("first_subscription_date"),
        F.max("start_date").alias("last_subscription_date"),
        F.max_by(F.struct("plan_tier", "seats"), latest_key).alias("_latest"),
        count_if(is_true("upgrade_flag")).alias("upgrade_count"),
        count_if(is_true("downgrade_flag")).alias("downgrade_count")))
    return (accounts.select("account_id", "account_name", "customer_churn_flag")
            .join(per_account, "account_id", "left")
            .select("account_id", "account_name", "customer_churn_flag",
                    F.coalesce("total_subscriptions", F.lit(0)).cast("long").alias("total_subscriptions"),
                    "first_subscription_date", "last_subscription_date",
                    F.col("_latest.plan_tier").alias("latest_plan_tier"),
                    F.col("_latest.seats").alias("latest_seats"),
                    F.coalesce("upgrade_count", F.lit(0)).cast("long").alias("upgrade_count"),
                    F.coalesce("downgrade_count", F.lit(0)).cast("long").alias("downgrade_count")))


# Precision of the HyperLogLog sketches behind the approximate counts: 2^14 registers
# give a relative standard error near 0.8%; small sets are held exactly as coupons.
HLL_LG_K = 14


def approx_monthly_active_counts(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct subscriptions and accounts per month of the fact.

    Mergeable HLL sketches are built map-side per partition and merged per month, so
    the shuffle carries one small sketch per month and task instead of ids.
    """
    return fact.groupBy("month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subscription_id", lg_k)).alias("approx_subscriptions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).alias("approx_accounts"))


BRIDGE_COLUMNS = [
    "month_start", "starting_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
    "reactivation_mrr", "ending_mrr", "net_mrr_change", "accounts_new", "accounts_expanded",
    "accounts_contracted", "accounts_churned", "accounts_reactivated",
]


def mrr_bridge(fact: DataFrame, last: DataFrame) -> DataFrame:
    """Monthly MRR movements per account: new, expansion, contraction, churn, reactivation.

    An account's MRR in a month is the sum of its paid rows of the fact. Each month
    compares it with the account's MRR in the previous calendar month (0 when absent):
    new is the first month with positive MRR, reactivation a later return from 0,
    expansion and contraction the change between two positive months, churn a drop to
    0. Every account-month row is paired with its next month by emitting a shadow row
    one month later and grouping once, so gaps need no calendar and no lag. Months
    after the fact's last month, ``last`` (:func:`last_revenue_month`), are not reported. Law: starting + new + reactivation +
    expansion - contraction - churned = ending.
    """
    paid = (fact.where(is_false("is_trial") & F.col("account_id").isNotNull())
            .groupBy("account_id", "month_start")
            .agg(exact_sum("calculated_mrr").alias("_mrr")))
    paired = (paid.select("account_id", "month_start", F.col("_mrr").alias("_cur"), F.lit(0.0).alias("_prev"))
              .unionByName(paid.select("account_id", F.add_months("month_start", 1).alias("month_start"),
                                       F.lit(0.0).alias("_cur"), F.col("_mrr").alias("_prev")))
              .crossJoin(F.broadcast(last))
              .where(F.col("month_start") <= F.col("_last"))
              .groupBy("account_id", "month_start")
              .agg(F.sum("_cur").alias("cur"), F.sum("_prev").alias("prev")))
    first = F.min(F.when(F.col("cur") > 0, F.col("month_start"))).over(Window.partitionBy("account_id"))
    cur, prev = F.coalesce(F.col("cur"), F.lit(0.0)), F.coalesce(F.col("prev"), F.lit(0.0))
    moved = paired.select(
        "month_start", cur.alias("cur"), prev.alias("prev"),
        ((prev <= 0) & (cur > 0) & (F.col("month_start") == first)).alias("_new"),
        ((prev <= 0) & (cur > 0) & (F.col("month_start") > first)).alias("_back"),
        ((prev > 0) & (cur > prev)).alias("_up"),
        ((cur > 0) & (cur < prev)).alias("_down"),
        ((prev > 0) & (cur <= 0)).alias("_gone"))

    def total(cond, value):
        return exact_sum(F.when(cond, value).otherwise(F.lit(0.0)))

    c, p = F.col("cur"), F.col("prev")
    return (moved.groupBy("month_start").agg(
        exact_sum("prev").alias("starting_mrr"),
        total(F.col("_new"), c).alias("new_mrr"),
        total(F.col("_up"), c - p).alias("expansion_mrr"),
        total(F.col("_down"), p - c).alias("contraction_mrr"),
        total(F.col("_gone"), p).alias("churned_mrr"),
        total(F.col("_back"), c).alias("reactivation_mrr"),
        exact_sum("cur").alias("ending_mrr"),
        count_if(F.col("_new")).alias("accounts_new"),
        count_if(F.col("_up")).alias("accounts_expanded"),
        count_if(F.col("_down")).alias("accounts_contracted"),
        count_if(F.col("_gone")).alias("accounts_churned"),
        count_if(F.col("_back")).alias("accounts_reactivated"))
        .withColumn("net_mrr_change", F.col("ending_mrr") - F.col("starting_mrr"))
        .select(*BRIDGE_COLUMNS))


COHORT_COLUMNS = [
    "cohort_month", "month_start", "months_since_start", "cohort_accounts", "active_accounts",
    "starting_mrr", "mrr", "net_revenue_retention", "logo_retention",
]


def cohort_revenue_retention(fact: DataFrame, last: DataFrame) -> DataFrame:
    """Net revenue and logo retention of paid cohorts by month since their first payment.

    An account's cohort is its first month with positive paid MRR. For every cohort and
    every month from its start to ``last`` (:func:`last_revenue_month`): the cohort's MRR that month
    over its MRR in the first month (r4), and the share of its accounts still paying
    (r4). Cohort months come from one small expansion per cohort (a few hundred rows
    at most), joined to per-(cohort, month) totals; months where the whole cohort has
    churned appear with zero MRR.
    """
    paid = (fact.where(is_false("is_trial") & F.col("account_id").isNotNull())
            .groupBy("account_id", "month_start")
            .agg(exact_sum("calculated_mrr").alias("_mrr")))
    firsts = paid.where(F.col("_mrr") > 0).groupBy("account_id").agg(F.min("month_start").alias("cohort_month"))
    totals = (paid.join(firsts, "account_id", "inner")
              .where(F.col("month_start") >= F.col("cohort_month"))
              .groupBy("cohort_month", "month_start")
              .agg(exact_sum("_mrr").alias("mrr"), count_if(F.col("_mrr") > 0).alias("active_accounts")))
    grid = (firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
            .crossJoin(F.broadcast(last))
            .select("cohort_month", "cohort_accounts",
                    F.explode(_month_range(F.col("cohort_month"), F.col("_last"))).alias("month_start")))
    start = totals.where(F.col("month_start") == F.col("cohort_month")) \
        .select("cohort_month", F.col("mrr").alias("starting_mrr"))
    out = (grid.join(totals, ["cohort_month", "month_start"], "left")
           .join(start, "cohort_month", "left")
           .withColumn("mrr", F.coalesce("mrr", F.lit(0.0)))
           .withColumn("active_accounts", F.coalesce("active_accounts", F.lit(0)).cast("long"))
           .withColumn("months_since_start",
                       F.months_between("month_start", "cohort_month").cast("int"))
           .withColumn("net_revenue_retention", round_half_away(ratio("mrr", "starting_mrr"), 4))
           .withColumn("logo_retention", round_half_away(ratio("active_accounts", "cohort_accounts"), 4)))
    return out.select(*COHORT_COLUMNS)
