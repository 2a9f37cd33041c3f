"""Predicting which paying accounts churn, from what was known at past quarter ends.

Every snapshot describes an account by subscriptions, usage and tickets up to its date: a
subscription that ended later still counts as open, and a ticket's score counts once the ticket is
closed. The model learns from the early snapshots; a later one, whose outcome is known too, tests it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_if, exact_sum, is_true, ratio, utc_date
from .revenue import calculated_mrr
from .risk import is_paying

#: Quarter ends; the last one is "today", the one before tests the model.
SNAPSHOTS = ("2023-03-31", "2023-06-30", "2023-09-30", "2023-12-31", "2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31")
HORIZON_DAYS = 90


def _snapshots_within(day: Column, days: int | None, snapshots: Sequence[str]) -> Column:
    """Snapshots on or after ``day``, less than ``days`` days later if given."""
    dates = F.array(*[F.lit(s).cast("date") for s in snapshots])
    return F.explode(F.filter(dates, lambda s: (day <= s) & (F.lit(True) if days is None else F.datediff(s, day) < days)))


def account_snapshots(accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame, usage: DataFrame, tickets: DataFrame,
                      snapshots: Sequence[str] = SNAPSHOTS) -> DataFrame:
    """(snapshot_date, account_id, role, churned, *features) of every account paying at a snapshot.

    ``usage`` must not hold rows after the last snapshot. It is summed per subscription before it meets accounts.
    """
    at = F.col("snapshot_date")
    keys = ["account_id", "snapshot_date"]
    held = subscriptions.select("*", _snapshots_within(F.col("start_date"), None, snapshots).alias("snapshot_date"))
    paying = is_paying(at)
    book = held.groupBy(*keys).agg(
        count_if(paying).alias("paid_subscriptions"),
        F.log1p(F.coalesce(exact_sum(F.when(paying, calculated_mrr())), F.lit(0.0))).alias("mrr"),
        count_if(F.col("end_date") <= at).alias("ended_subscriptions"),
        count_if(is_true("is_trial")).alias("trials"),
        count_if(paying & (F.col("billing_frequency") == "annual")).alias("annual_subscriptions"),
        F.log1p(F.max(F.datediff(at, "start_date"))).alias("tenure"),
        F.log1p(F.min(F.datediff(at, "start_date"))).alias("newest_subscription")).where("paid_subscriptions > 0")

    recent = F.datediff(at, "usage_date") < 90
    used = (usage.select("*", _snapshots_within(F.col("usage_date"), 180, snapshots).alias("snapshot_date"))
            .groupBy("subscription_id", "snapshot_date")
            .agg(F.sum(F.when(recent, F.col("usage_duration_secs"))).alias("recent"), F.sum(F.when(~recent, F.col("usage_duration_secs"))).alias("prior"),
                 F.sum(F.when(recent, F.col("error_count"))).alias("errors"))
            .join(subscriptions.select("subscription_id", "account_id"), "subscription_id")
            .groupBy(*keys).agg(*[F.log1p(F.coalesce(F.sum(c), F.lit(0)) / 60).alias(f"usage_{c}") for c in ("recent", "prior", "errors")]))

    day, closed = utc_date("submitted_at"), is_true(utc_date("closed_at") <= at)
    score = F.when(closed, F.col("satisfaction_score"))
    filed = (tickets.select("account_id", "satisfaction_score", "escalation_flag", "closed_at", _snapshots_within(day, 180, snapshots).alias("snapshot_date"))
             .groupBy(*keys).agg(F.log1p(F.count(F.lit(1))).alias("tickets"), count_if(closed & is_true("escalation_flag")).alias("escalations"),
                                 F.coalesce(F.avg(score) - 3, F.lit(0.0)).alias("satisfaction")))

    first = F.date_sub("churn_date", HORIZON_DAYS)
    dates = F.array(*[F.lit(s).cast("date") for s in snapshots[:-1]])
    lost = (churn_events.select("account_id", F.explode(F.filter(dates, lambda s: (s >= first) & (s < F.col("churn_date")))).alias("snapshot_date"))
            .distinct().withColumn("churned", F.lit(True)))

    role = F.when(at == snapshots[-1], "score").when(at == snapshots[-2], "holdout").otherwise("train")
    features = [c for part in (book, used, filed) for c in part.columns if c not in keys]
    return (book.join(accounts.select("account_id"), "account_id", "left_semi").join(used, keys, "left").join(filed, keys, "left").join(lost, keys, "left")
            .select("snapshot_date", "account_id", role.alias("role"), F.when(at < snapshots[-1], is_true("churned")).alias("churned"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]))


def predict_churn(rows: DataFrame, penalty: float = 1e-4) -> DataFrame:
    """(snapshot_date, account_id, role, churned, churn_probability) by a logistic regression on the train rows.

    Its intercept is not penalised, so the mean probability of the train rows equals their churned share.
    Without train rows all probabilities are NULL.
    """
    kept = ["snapshot_date", "account_id", "role", "churned"]
    train = rows.where("role = 'train'").withColumn("label", F.col("churned").cast("double"))
    if train.isEmpty():
        return rows.select(*kept, F.lit(None).cast("double").alias("churn_probability"))
    assembler = VectorAssembler(inputCols=[c for c in rows.columns if c not in kept], outputCol="features")
    model = LogisticRegression(regParam=penalty, maxIter=200, tol=1e-9).fit(assembler.transform(train))
    return model.transform(assembler.transform(rows)).select(*kept, vector_to_array("probability")[1].alias("churn_probability"))


def prediction_quality(predicted: DataFrame, groups: int = 1000) -> DataFrame:
    """One row per role with a known outcome: accounts, churned share, mean probability, Brier score and ranking quality.

    ``auc`` is the chance that an account that churned has the higher probability of two; accounts
    within a thousandth of each other count as ties. It is NULL unless both outcomes occur.
    """
    known = predicted.where("churned is not null and churn_probability is not null").withColumn("y", F.col("churned").cast("int"))
    whole = known.groupBy("role").agg(F.count(F.lit(1)).alias("accounts"), F.avg("y").alias("churned_share"), F.avg("churn_probability").alias("mean_probability"),
                                      F.avg(F.pow(F.col("churn_probability") - F.col("y"), 2)).alias("brier_score"))
    below = Window.partitionBy("role").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (known.groupBy("role", F.floor(F.col("churn_probability") * groups).alias("band"))
             .agg(F.sum("y").alias("lost"), F.sum(1 - F.col("y")).alias("kept")))
    pairs = (bands.withColumn("kept_below", F.coalesce(F.sum("kept").over(below), F.lit(0))).groupBy("role")
             .agg(ratio(F.sum(F.col("lost") * (F.col("kept_below") + F.col("kept") / 2)), F.sum("lost") * F.sum("kept")).alias("auc")))
    return whole.join(pairs, "role")
