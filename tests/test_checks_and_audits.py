"""Data checks (passing and failing cases) and account audits."""

from __future__ import annotations

from mrrlens.operators import audits, quality, staging
from mrrlens.plans import builds
from mrrlens.sources.schemas import RAW_SCHEMAS

from .rows import d, subscriptions


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", None), (2, "B ", 20000), (None, None, 0)],
                               "id int, v string, n int")
    assert [(r.unique_field, r.n_records) for r in quality.check_unique(df, "id").collect()] == [("2", 2)]
    assert quality.check_unique(df, "v").count() == 0
    assert quality.check_not_null(df, "n").count() == 1
    bad = {r.value_field: r.n_records for r in quality.check_accepted_values(df, "v", ["a", "b"]).collect()}
    assert bad == {"B ": 1}
    assert quality.check_accepted_values(df, "v", ["a", "b"], where="id = 1").count() == 0
    assert sorted(r.n for r in quality.check_accepted_range(df, "n", 1, 10000).collect()) == [0, 20000]
    assert quality.check_accepted_range(df, "n", lower=0).count() == 0
    assert quality.check_expression(df, "n >= 1").count() == 1  # NULL passes, 0 fails


def test_quality_report_statuses(spark):
    df = spark.createDataFrame([(1, 5), (1, None)], "id int, n int")
    Check = quality.Check
    checks = [Check("u", "t", "unique", "id"), Check("nn", "t", "not_null", "n", severity="warn"),
              Check("r", "t", "accepted_range", "n", {"lower": 0, "upper": 9}),
              Check("e", "t", "expression", None, {"expression": "n > 5"}, severity="warn")]
    got = {r.check_name: (r.failures, r.status) for r in quality.quality_report({"t": df}, checks).collect()}
    assert got == {"u": (1, "fail"), "nn": (1, "warn"), "r": (0, "pass"), "e": (1, "warn")}


def test_declared_checks_run(spark, small_dir):
    rows = builds.crm_data_tests(spark, small_dir).collect()
    assert len(rows) == 52 and len({r.check_name for r in rows}) == 52
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in rows)
    staged_keys = [r for r in rows if r.model.startswith("stg_")]
    assert all(r.failures == 0 for r in staged_keys)


def _churn(spark, rows):
    full = [(e, a, d(day), "budget", 0.0, False, False, False, None) for e, a, day in rows]
    return staging.stage_churn_events(spark.createDataFrame(full, RAW_SCHEMAS["crm_churn_events"]))


def test_reconciliation_matches_same_day_only(spark):
    subs = staging.stage_subscriptions(subscriptions(spark, [
        ("s1", "a1", "2023-01-01", "2023-05-31", "Pro", 1, 10, False),
        ("s2", "a2", "2023-01-01", "2023-05-31", "Pro", 1, 10, False),
        ("s3", "a3", "2023-01-01", None, "Pro", 1, 10, False),
        ("s4", None, "2023-01-01", "2023-05-31", "Pro", 1, 10, False)]))
    churn = _churn(spark, [("e1", "a1", "2023-05-31"), ("e2", "a1", "2023-05-31"), ("e3", "a2", "2023-06-01")])
    got = sorted((r.subscription_id, r.churn_event_id, r.data_quality_issue)
                 for r in audits.reconcile_churn(subs, churn).collect())
    assert got == [("s1", "e1", "MATCH"), ("s1", "e2", "MATCH"), ("s2", None, "NO_CHURN_RECORD")]
    other = {r.subscription_id: r.data_quality_issue
             for r in audits.reconcile_churn(subs, churn, flag_other_day=True).collect()}
    assert other["s2"] == "DATE_MISMATCH"
    summary = {r.analysis_type: tuple(r)[1:] for r in audits.reconciliation_summary(subs, churn).collect()}
    assert summary == {"SUBSCRIPTION_DATA": (4, 3, 1), "CHURN_DATA": (3, 0, 0), "DATA_QUALITY_ISSUES": (3, 1, 0)}
    report = audits.account_audit_report(subs, churn, ["a1", "a1", "zz"])
    sections = sorted(r.section for r in report.collect())
    assert sections.count("SUBSCRIPTIONS") == 1 and sections.count("CHURN_EVENTS") == 2
    assert sections.count("QUALITY_ISSUES") == 2 and sections.count("SUMMARY") == 3


def test_account_selection(spark, small_dir):
    from mrrlens.plans import catalog
    everyone = catalog.account_lookup(spark, small_dir)
    some = [r.account_id for r in everyone.limit(3).collect()]
    picked = catalog.account_lookup(spark, small_dir, some + some + ["A-missing"])
    assert sorted(r.account_id for r in picked.collect()) == sorted(some)
    counts = catalog.account_record_counts(spark, small_dir, ["A-missing"]).collect()
    assert sorted((r.metric, r.value) for r in counts) == [
        ("CHURN_EVENT_COUNT", "0"), ("ENDED_SUBSCRIPTION_COUNT", "0"), ("SUBSCRIPTION_COUNT", "0")]
    missing = spark.createDataFrame([("A-missing",), ("A-missing",), (None,)], "id string")
    assert sorted(catalog.account_record_counts(spark, small_dir, missing).collect()) == sorted(counts)
    ids = spark.createDataFrame([(a,) for a in some], "id string")
    assert catalog.subscription_timeline(spark, small_dir, ids).count() == \
        catalog.subscription_timeline(spark, small_dir, some).count()
