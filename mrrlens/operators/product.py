"""Product retention: feature usage per customer status, popularity and stickiness.

Usage is by far the largest table and one subscription can hold a large share of it.
Every path therefore aggregates usage to (subscription, feature, month) before any
join: the partial aggregate runs map-side, so a hot subscription collapses to a few
rows per task before the shuffle, and the joins then move small pre-aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_true, month_start, ratio, round_half_away, surrogate_key
from .revenue import HLL_LG_K

STATUS_CHURNED, STATUS_RETAINED = "churned", "retained"


def customer_status(flag: str = "customer_churn_flag"):
    """'churned' when the account's churn flag is true, else 'retained' (NULL too)."""
    return F.when(is_true(flag), F.lit(STATUS_CHURNED)).otherwise(F.lit(STATUS_RETAINED))


def _usage_to_accounts(usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                       grain: Sequence[str]) -> DataFrame:
    """Pre-aggregate usage to ``grain`` (+ subscription), then attach account and status."""
    pre = usage.groupBy("subscription_id", *grain).agg(
        F.count("usage_id").alias("_events"),
        F.sum("usage_count").alias("_count"),
        F.sum("usage_duration_secs").alias("_secs"),
        F.max("is_beta_feature").alias("_beta"))
    subs = subscriptions.select("subscription_id", "account_id")
    acc = accounts.select("account_id", customer_status().alias("customer_status"))
    return pre.join(subs, "subscription_id", "inner").join(acc, "account_id", "inner")


def account_feature_usage(usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Usage per (customer status, feature, account): events, totals, months, beta flag.

    ``usage`` is staged usage (unique ids), so event counts are plain counts.
    """
    joined = _usage_to_accounts(usage.withColumn("_month", month_start("usage_date")),
                                subscriptions, accounts, ["feature_name", "_month"])
    return (joined.groupBy("customer_status", "feature_name", "account_id")
            .agg(F.sum("_events").cast("long").alias("usage_events"),
                 F.sum("_count").cast("long").alias("usage_count"),
                 F.sum("_secs").cast("long").alias("usage_duration_secs"),
                 F.count_distinct("_month").alias("months_with_usage"),
                 F.max("_beta").alias("is_beta_feature")))


def status_sizes(accounts: DataFrame) -> DataFrame:
    """Number of accounts per customer status (at most two rows)."""
    return accounts.groupBy(customer_status().alias("customer_status")) \
        .agg(F.count(F.lit(1)).alias("_status_accounts"))


POPULARITY_COLUMNS = [
    "customer_status", "feature_name", "is_beta_feature", "users_count", "total_usage_events",
    "total_usage_duration_secs", "avg_months_with_usage", "penetration_rate",
    "usage_intensity_score", "duration_engagement_score", "frequency_consistency_score",
    "avg_usage_minutes_per_user",
]


def _scaled_to_max(c: str, over: Window):
    top = F.max(c).over(over)
    return F.when(top != 0, F.col(c) / top)


def feature_popularity(feature_usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (status, feature): users, totals, penetration and three max-scaled scores.

    Penetration divides by every account of that status, used or not. The status
    sizes have at most two rows, so broadcasting them is safe at any scale; the
    scaling windows run on one row per (status, feature).
    """
    by_status = Window.partitionBy("customer_status")
    agg = (feature_usage.groupBy("customer_status", "feature_name")
           .agg(F.count("account_id").alias("users_count"),
                F.sum("usage_events").cast("long").alias("total_usage_events"),
                F.sum("usage_duration_secs").cast("long").alias("total_usage_duration_secs"),
                F.avg("months_with_usage").alias("avg_months_with_usage"),
                F.max("is_beta_feature").alias("is_beta_feature"))
           .join(F.broadcast(status_sizes(accounts)), "customer_status", "left")
           .withColumn("penetration_rate", ratio("users_count", "_status_accounts"))
           .withColumn("_intensity", ratio("total_usage_events", "users_count"))
           .withColumn("avg_usage_minutes_per_user",
                       ratio(F.col("total_usage_duration_secs") / 60.0, "users_count"))
           .withColumn("usage_intensity_score", _scaled_to_max("_intensity", by_status))
           .withColumn("duration_engagement_score", _scaled_to_max("avg_usage_minutes_per_user", by_status))
           .withColumn("frequency_consistency_score", _scaled_to_max("avg_months_with_usage", by_status)))
    return agg.select(*POPULARITY_COLUMNS)


STICKINESS_COLUMNS = [
    "feature_name", "is_beta_feature", "retained_users", "churned_users",
    "retained_penetration_pct", "churned_penetration_pct", "retained_avg_usage_minutes",
    "churned_avg_usage_minutes", "total_feature_users", "adoption_gap", "usage_intensity_gap",
    "retention_rate", "adoption_gap_normalized", "usage_intensity_gap_normalized",
    "retention_rate_normalized",
]


def _with_gaps(df: DataFrame, everything: Window) -> DataFrame:
    """Add totals, gaps, retention rate and normalised gaps to per-feature status values."""
    def normalised(c):
        return F.col(c) / F.greatest(F.lit(1.0), F.max(F.abs(c)).over(everything)) * 100.0

    return (df
            .withColumn("total_feature_users", F.col("retained_users") + F.col("churned_users"))
            .withColumn("adoption_gap", F.col("retained_penetration_pct") - F.col("churned_penetration_pct"))
            .withColumn("usage_intensity_gap",
                        F.col("retained_avg_usage_minutes") - F.col("churned_avg_usage_minutes"))
            .withColumn("retention_rate", ratio(F.col("retained_users") * 100.0, "total_feature_users"))
            .withColumn("adoption_gap_normalized", normalised("adoption_gap"))
            .withColumn("usage_intensity_gap_normalized", normalised("usage_intensity_gap"))
            .withColumn("retention_rate_normalized", F.col("retention_rate")))


def _status_values(pick):
    return [
        pick(STATUS_RETAINED, "users_count").cast("long").alias("retained_users"),
        pick(STATUS_CHURNED, "users_count").cast("long").alias("churned_users"),
        (pick(STATUS_RETAINED, "penetration_rate") * 100.0).alias("retained_penetration_pct"),
        (pick(STATUS_CHURNED, "penetration_rate") * 100.0).alias("churned_penetration_pct"),
        pick(STATUS_RETAINED, "avg_usage_minutes_per_user").cast("double").alias("retained_avg_usage_minutes"),
        pick(STATUS_CHURNED, "avg_usage_minutes_per_user").cast("double").alias("churned_avg_usage_minutes"),
    ]


def feature_stickiness(popularity: DataFrame) -> DataFrame:
    """Per feature: retained-versus-churned gaps, normalised, and retention rate.

    A status without a row for the feature counts as zero. Normalisation divides by
    the largest absolute gap over all features (at least 1), a global window over one
    row per feature.
    """
    def pick(status, c):
        return F.coalesce(F.max(F.when(F.col("customer_status") == status, F.col(c))), F.lit(0))

    wide = popularity.groupBy("feature_name").agg(F.max("is_beta_feature").alias("is_beta_feature"),
                                                  *_status_values(pick))
    return _with_gaps(wide, Window.partitionBy()).select(*STICKINESS_COLUMNS)


def stickiness_by_row(popularity: DataFrame) -> DataFrame:
    """Popularity rows with their feature's stickiness columns, without a self-join.

    Each row reads both statuses of its feature through a window partitioned by
    feature, so the popularity plan (and the usage work under it) runs once. The
    largest absolute gap is taken over all rows, which equals the maximum over
    features because both rows of a feature carry the same gap.
    """
    by_feature = Window.partitionBy("feature_name")

    def pick(status, c):
        return F.coalesce(F.max(F.when(F.col("customer_status") == status, F.col(c))).over(by_feature), F.lit(0))

    return _with_gaps(popularity.select("*", *_status_values(pick)), Window.partitionBy())


# Score cut-offs (inclusive) for the popularity and stickiness bands, highest first.
POPULARITY_BANDS = ((0.75, "highly_popular"), (0.5, "moderately_popular"),
                    (0.25, "somewhat_popular"))
STICKINESS_BANDS = ((75.0, "highly_sticky"), (50.0, "moderately_sticky"), (25.0, "somewhat_sticky"))


def _band(score, bands, lowest: str):
    expr = None
    for cut, name in bands:
        expr = F.when(score >= cut, name) if expr is None else expr.when(score >= cut, name)
    return expr.otherwise(lowest)


RETENTION_COLUMNS = [
    "retention_metrics_key", "customer_status", "feature_name", "is_beta_feature",
    "users_count", "penetration_pct", "total_usage_events", "total_usage_minutes",
    "avg_months_with_usage", "penetration_score", "usage_intensity_score",
    "duration_engagement_score", "frequency_consistency_score", "popularity_score",
    "popularity_category", "adoption_gap", "usage_intensity_gap", "retention_rate",
    "stickiness_score", "stickiness_category",
]


def retention_metrics(popularity: DataFrame, stickiness: DataFrame | None = None) -> DataFrame:
    """Feature retention mart: popularity and stickiness scores with category bands.

    Bands compare unrounded scores; a NULL score falls in the lowest band. Without
    ``stickiness`` it is derived from ``popularity`` in the same plan
    (:func:`stickiness_by_row`), so the usage behind popularity is read once.
    """
    if stickiness is None:
        joined = (stickiness_by_row(popularity).where(F.col("feature_name").isNotNull())
                  .withColumnRenamed("adoption_gap", "_gap").withColumnRenamed("usage_intensity_gap", "_igap")
                  .withColumnRenamed("retention_rate", "_rr"))
        return _retention_columns(joined)
    s = stickiness.select("feature_name", F.col("adoption_gap").alias("_gap"),
                          F.col("usage_intensity_gap").alias("_igap"),
                          F.col("retention_rate").alias("_rr"),
                          "adoption_gap_normalized", "usage_intensity_gap_normalized")
    return _retention_columns(popularity.where(F.col("feature_name").isNotNull()).join(s, "feature_name", "inner"))


def _retention_columns(joined: DataFrame) -> DataFrame:
    p_raw = (F.col("penetration_rate") + F.col("usage_intensity_score")
             + F.col("duration_engagement_score") + F.col("frequency_consistency_score")) / 4.0
    s_raw = (0.4 * F.col("adoption_gap_normalized") + 0.3 * F.col("usage_intensity_gap_normalized")
             + 0.3 * F.col("_rr"))
    return (joined
            .withColumn("_p", p_raw).withColumn("_s", s_raw)
            .select(surrogate_key("customer_status", "feature_name").alias("retention_metrics_key"),
                    "customer_status", "feature_name", "is_beta_feature", "users_count",
                    round_half_away(F.col("penetration_rate") * 100.0, 2).alias("penetration_pct"),
                    "total_usage_events",
                    round_half_away(F.col("total_usage_duration_secs") / 60.0, 2).alias("total_usage_minutes"),
                    round_half_away("avg_months_with_usage", 2).alias("avg_months_with_usage"),
                    round_half_away("penetration_rate", 4).alias("penetration_score"),
                    round_half_away("usage_intensity_score", 4).alias("usage_intensity_score"),
                    round_half_away("duration_engagement_score", 4).alias("duration_engagement_score"),
                    round_half_away("frequency_consistency_score", 4).alias("frequency_consistency_score"),
                    round_half_away("_p", 4).alias("popularity_score"),
                    _band(F.col("_p"), POPULARITY_BANDS, "low_popularity").alias("popularity_category"),
                    round_half_away("_gap", 2).alias("adoption_gap"),
                    round_half_away("_igap", 2).alias("usage_intensity_gap"),
                    round_half_away("_rr", 2).alias("retention_rate"),
                    round_half_away("_s", 2).alias("stickiness_score"),
                    _band(F.col("_s"), STICKINESS_BANDS, "low_stickiness").alias("stickiness_category")))


RETENTION_DIMENSIONS = ("customer_status", "feature_name", "is_beta_feature",
                        "popularity_category", "stickiness_category")
SUMMED_MEASURES = ("users_count", "total_usage_events", "total_usage_minutes")
AVERAGED_MEASURES = ("popularity_score", "stickiness_score", "penetration_pct", "retention_rate",
                     "adoption_gap", "usage_intensity_gap")
RETENTION_MEASURES = SUMMED_MEASURES + AVERAGED_MEASURES


def retention_measures(mart: DataFrame, by: Sequence[str] = ("customer_status",),
                       measures: Sequence[str] = RETENTION_MEASURES,
                       where: str | None = None) -> DataFrame:
    """Roll the retention mart up by chosen dimensions (semantic-layer style).

    Counts and totals are summed; scores and rates are unweighted means over rows.
    With no dimensions the result is a single row over all rows.
    """
    unknown = [d for d in by if d not in RETENTION_DIMENSIONS]
    bad = [m for m in measures if m not in RETENTION_MEASURES]
    if unknown or bad:
        raise ValueError(f"unknown dimensions {unknown} or measures {bad}")
    df = mart.where(where) if where else mart
    aggs = []
    for m in measures:
        if m in SUMMED_MEASURES:
            total = F.sum(m)
            aggs.append((total if m == "total_usage_minutes" else total.cast("long")).alias(m))
        else:
            aggs.append(F.avg(m).alias(m))
    return df.groupBy(*by).agg(*aggs)


def approx_feature_users(usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                         lg_k: int = HLL_LG_K) -> DataFrame:
    """Sketch-based distinct accounts per (customer status, feature).

    Usage is pre-aggregated per (subscription, feature) map-side, joined to accounts
    and folded into mergeable HLL sketches, so no account-level shuffle is needed.
    """
    joined = _usage_to_accounts(usage, subscriptions, accounts, ["feature_name"])
    return (joined.groupBy("customer_status", "feature_name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).alias("approx_users")))
