"""Physical plans: JVM-only expressions, no pairwise joins, pruned scans."""

from __future__ import annotations

import pytest

from mrrlens.plans import catalog

MARTS = ["monthly_mrr", "mrr_by_segments", "monthly_active_accounts", "account_subscription_details",
         "conversion_metrics", "conversion_by_referral", "customer_churn_analysis", "monthly_churn_metrics",
         "retention_metrics", "approx_feature_users", "rule_scores", "keyword_hits", "ticket_cues",
         "account_audit_report", "reconcile_churn"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_no_python_and_no_pairwise_joins(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in ("monthly_mrr", "mrr_by_segments"):
        assert "BroadcastNestedLoopJoin" not in plan


def test_month_fact_nested_loop_only_against_one_row(spark, small_dir):
    df = catalog.subscription_months(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("BroadcastNestedLoopJoin") == 1
    # the broadcast side is a global (key-less, so one-row) aggregate of the spine bounds
    assert "HashAggregate(keys=[]" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(catalog.monthly_mrr(spark, small_dir))
    assert "ReadSchema" in plan
    assert "auto_renew_flag" not in plan and "arr_amount" not in plan
    usage = _plan(catalog.approx_feature_users(spark, small_dir))
    assert "error_count" not in usage.split("ReadSchema")[1][:400] or "error_count" not in usage


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(catalog.churn_history(spark, small_dir, ["A-000000000001"]))
    assert "PushedFilters: [In(account_id" in plan or "PushedFilters: [IsNotNull(account_id), EqualTo(account_id" in plan \
        or "EqualTo(account_id" in plan
