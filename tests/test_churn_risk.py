"""Revenue at risk, the backtest of risk flags, churn prediction and the quarantine of invalid rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mrrlens.operators import churn, churn_prediction, quarantine, risk, staging
from mrrlens.plans import builds, catalog
from mrrlens.sources import CRM_SOURCES, RAW_SCHEMAS, committed_versions, read_table

from .rows import accounts, d, subscriptions, tickets


def _churn_events(spark, rows):
    return spark.createDataFrame([(f"C{i}", a, d(day), "budget", 0.0, False, False, False, None) for i, (a, day) in enumerate(rows)],
                                 RAW_SCHEMAS["crm_churn_events"])


def test_flags_at_month_starts_worked_by_hand(spark):
    """Made-up tickets: five in January count from February until 90 days have passed."""
    subs = subscriptions(spark, [("s1", "a", "2023-01-01", "2023-06-01", "Pro", 1, 10, False), ("s2", "a", "2023-03-05", "2023-04-20", "Pro", 1, 10, False),
                                 ("s3", "b", "2024-11-30", None, "Pro", 1, 10, False), ("s4", "c", "2023-01-01", None, "Pro", 1, 0, True),
                                 ("s5", "unknown", "2023-01-01", None, "Pro", 1, 10, False)])
    filed = [(f"t{i}", "a", f"2023-01-{day} 23:59:59", 3, None, "low", "s", "b") for i, day in enumerate(("01", "30", "30", "31", "31"))]
    filed += [("t5", "a", "2023-03-01 00:00:00", 5, True, "low", "s", "b"), ("t6", "b", "", 1, True, "low", "s", "b")]
    events = _churn_events(spark, [("a", "2023-06-01"), ("a", "2023-06-20"), ("b", "2024-11-30"), ("a", None)])
    months = risk.account_months_at_risk(accounts(spark, [(x, "ads", "Pro", False) for x in "abc"]), subs, events,
                                         staging.stage_support_tickets(tickets(spark, filed)))
    found = {(r.account_id, r.month.isoformat()[:7]): tuple(r)[2:] for r in months.collect()}
    # low satisfaction, escalations, ticket volume, churned; the first ticket leaves the count after April 1st
    assert found == {
        ("a", "2023-02"): (True, False, True, False), ("a", "2023-03"): (True, False, True, False),
        ("a", "2023-04"): (False, True, True, False), ("a", "2023-05"): (False, True, False, False),
        ("a", "2023-06"): (False, True, False, True), ("b", "2024-12"): (False, False, False, False)}
    rows = {r.risk_flag: tuple(r)[1:] for r in risk.risk_flag_backtest(months).collect()}
    assert rows["has_escalations"] == (3, 1, 3, 0, pytest.approx(1 / 3), 0.0, None)
    nothing = risk.risk_flag_backtest(months.limit(0)).collect()
    assert [r.risk_flag for r in nothing] == list(risk.RISK_FLAGS) and all(tuple(r)[1:] == (0, 0, 0, 0, None, None, None) for r in nothing)


def test_churn_prediction_keeps_its_laws(spark, mid_dir, scratch_dir):
    predicted = builds.churn_prediction_run(spark, mid_dir, scratch_dir)
    rows = predicted.collect()
    assert {r.role for r in rows} == {"train", "holdout", "score"} and len({(r.snapshot_date, r.account_id) for r in rows}) == len(rows)
    assert all(0 <= r.churn_probability <= 1 and (r.churned is None) == (r.role == "score") for r in rows)
    train = [r for r in rows if r.role == "train"]
    mean = lambda part: sum(r.churn_probability for r in part) / len(part)
    lost, kept = [r for r in train if r.churned], [r for r in train if not r.churned]
    assert abs(mean(train) - len(lost) / len(train)) < 0.01 and mean(lost) > mean(kept)
    assert read_table(spark, scratch_dir, "churn_scores").count() == len([r for r in rows if r.role == "score"])
    assert {r.role for r in read_table(spark, scratch_dir, "churn_model_quality").collect()} == {"train", "holdout"}

    # the same tables without churn flags and without anything that happened after the last snapshot
    last = "2024-12-31"
    for name in CRM_SOURCES:
        table = spark.read.parquet(f"{mid_dir}/{name}.parquet")
        if "churn_flag" in table.columns:
            table = table.withColumn("churn_flag", ~F.col("churn_flag"))
        day = {"crm_feature_usage": "usage_date", "crm_churn_events": "churn_date", "crm_support_tickets": "submitted_at"}.get(name)
        (table.where(F.coalesce(F.substring(day, 1, 10) <= last, F.lit(True))) if day else table).write.parquet(f"{scratch_dir}/data/{name}.parquet")
    again = {(r.snapshot_date, r.account_id): r for r in builds.churn_prediction_run(spark, f"{scratch_dir}/data", scratch_dir).collect()}
    assert len(again) == len(rows)
    for r in rows:
        other = again[r.snapshot_date, r.account_id]
        assert other.churned == r.churned and other.churn_probability == pytest.approx(r.churn_probability, abs=1e-6)


def test_prediction_quality_and_missing_outcomes(spark):
    schema = "snapshot_date date, account_id string, role string, churned boolean, churn_probability double"
    day = dt.date(2024, 9, 30)
    rows = [(day, str(i), "holdout", lost, p) for i, (lost, p) in enumerate([(True, 0.9), (True, 0.2), (False, 0.2), (False, 0.1)])]
    found = churn_prediction.prediction_quality(spark.createDataFrame(rows + [(day, "x", "score", None, 0.5)], schema)).collect()
    assert len(found) == 1 and found[0].auc == 3.5 / 4 and found[0].brier_score == pytest.approx((0.01 + 0.64 + 0.04 + 0.01) / 4)
    untrained = spark.createDataFrame([(day, "a", "score", None, 1.0)], schema.replace("churn_probability", "feature"))
    assert churn_prediction.predict_churn(untrained).first().churn_probability is None


def test_valid_and_quarantined_rows_are_the_staged_rows(spark, odd_dir, scratch_dir):
    for run in (1, 2):  # a rerun replaces the tables
        report = builds.crm_quarantine_run(spark, odd_dir, scratch_dir)
    offending = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.count_distinct("record_id").alias("n")).collect()}
    for raw, name in builds.STAGED_NAMES.items():
        staged = getattr(catalog, raw.replace("crm_", "stage_"))(spark, odd_dir)
        valid, bad = (read_table(spark, scratch_dir, n) for n in (name, f"quarantined_{name}"))
        both = valid.union(bad)
        assert both.exceptAll(staged).count() == 0 and staged.exceptAll(both).count() == 0
        assert bad.count() == offending.get(name, 0)
        assert len(committed_versions(spark, scratch_dir, name)) == 2


def test_each_offending_value_is_reported(spark):
    subs = subscriptions(spark, [("s1", "a", "2023-01-01", None, "pro", 1, 10, False), ("s2", None, "2023-01-01", None, None, 1, 10, False),
                                 ("s3", "x", "2023-01-01", None, "Pro ", 1, 10, False)])
    staged = {"stg_accounts": staging.stage_accounts(accounts(spark, [("a", "ads", "wrong", False)])), "stg_subscriptions": staging.stage_subscriptions(subs)}
    found = {r.subscription_id: [tuple(p) for p in r.problems] for r in quarantine.with_problems(staged, "stg_subscriptions").collect()}
    assert found == {"s1": [("plan_tier", "invalid_value", "pro")], "s2": [],
                     "s3": [("plan_tier", "invalid_value", "Pro "), ("account_id", "missing_parent", "x")]}


def test_recorded_reasons_get_sorted_columns(spark, small_dir):
    """Made-up reasons: spellings of one reason share a column, one has no letters."""
    reasons = ["pricing", "Pricing ", "moved abroad", "???", None, "moved abroad"]
    events = staging.stage_churn_events(_churn_events(spark, [(f"a{i}", "2024-05-01") for i in range(len(reasons))]))
    labels = spark.createDataFrame(list(enumerate(reasons)), "i int, reason string").withColumn("account_id", F.concat(F.lit("a"), "i"))
    events = events.drop("churn_reason").join(labels, "account_id").withColumnRenamed("reason", "churn_reason")
    found = churn.recorded_values(events, "churn_reason")
    assert found == {"moved_abroad": ["moved abroad"], "other": ["???"], "pricing": ["Pricing ", "pricing"]} and list(found) == sorted(found)
    known = staging.stage_accounts(accounts(spark, [("a0", "ads", "Pro", True)]))
    row = churn.monthly_churned_accounts(events, known, reasons=found).first()
    assert (row.cancelled_for_moved_abroad, row.cancelled_for_other, row.cancelled_for_pricing) == (2, 1, 2)
    with pytest.raises(ValueError):
        churn.recorded_values(events, "churn_reason", most=3)
    occurring = churn.recorded_values(catalog.stage_churn_events(spark, small_dir), "churn_reason")
    columns = catalog.monthly_churn_metrics(spark, small_dir, discover=True).columns
    assert occurring and [c for c in columns if c.startswith("pct_cancelled_for_")] == [f"pct_cancelled_for_{token}" for token in occurring]
