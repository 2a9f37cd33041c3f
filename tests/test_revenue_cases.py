"""Hand-worked revenue cases: the month fact, monthly MRR and active accounts."""

from __future__ import annotations

from mrrlens.operators import revenue, staging

from .rows import subscriptions

FIVE = [
    ("sub1", "acct1", "2023-01-15", "2023-03-10", "Pro", 2, 100, False),
    ("sub2", "acct1", "2023-02-01", None, "Enterprise", 3, 0, False),
    ("sub3", "acct2", "2023-01-20", "2023-01-25", "Basic", 1, 0, True),
    ("sub4", "acct2", "2023-01-05", None, "Basic", 4, 80, False),
    ("sub5", "acct3", "2023-04-02", None, "Pro", 1, 50, False),
]


def test_month_fact_and_monthly_mrr(spark):
    subs = staging.stage_subscriptions(subscriptions(spark, FIVE))
    fact = revenue.subscription_months(subs)
    rows = fact.collect()
    # the spine ends at the latest end month (March): sub5 starts later and is absent
    assert len(rows) == 9
    assert {r.subscription_id for r in rows} == {"sub1", "sub2", "sub3", "sub4"}
    sub2 = [r for r in rows if r.subscription_id == "sub2"][0]
    assert sub2.calculated_mrr == 300.0 and sub2.revenue_status == "Non-Revenue"
    m = {r.month_start.isoformat()[:7]: r for r in revenue.monthly_mrr(fact).collect()}
    assert [m[k].total_mrr for k in ("2023-01", "2023-02", "2023-03")] == [180.0, 480.0, 480.0]
    assert [m[k].new_mrr for k in ("2023-01", "2023-02", "2023-03")] == [180.0, 300.0, 0.0]
    assert [m[k].churned_mrr for k in ("2023-01", "2023-02", "2023-03")] == [0.0, 0.0, 100.0]
    assert [m[k].new_subscriptions for k in ("2023-01", "2023-02", "2023-03")] == [3, 1, 0]
    assert [m[k].net_new_mrr for k in ("2023-01", "2023-02", "2023-03")] == [180.0, 300.0, -100.0]
    assert [m[k].mrr_growth_rate_pct for k in ("2023-01", "2023-02", "2023-03")] == [None, 166.67, 0.0]
    assert m["2023-01"].trial_mrr == 0.0


def test_month_fact_rejects_missing_and_reversed_ranges(spark):
    subs = subscriptions(spark, [
        ("a", "x", None, "2023-03-01", "Pro", 1, 10, False),
        ("b", "x", "2023-05-10", "2023-03-01", "Pro", 1, 10, False),
        ("c", "x", "2023-01-10", "2023-06-01", "Pro", 1, 10, False),
    ])
    ids = [r.subscription_id for r in revenue.subscription_months(subs).collect()]
    assert sorted(set(ids)) == ["c"] and len(ids) == 6


def test_active_accounts_exclude_end_month_and_skip_empty_months(spark):
    subs = subscriptions(spark, FIVE)
    rows = {r.month_start.isoformat()[:7]: r for r in revenue.monthly_active_accounts(subs).collect()}
    assert (rows["2023-01"].accounts_at_start, rows["2023-01"].subscriptions_at_start) == (2, 2)
    assert (rows["2023-02"].accounts_at_start, rows["2023-02"].subscriptions_at_start) == (2, 3)
    assert (rows["2023-03"].accounts_at_start, rows["2023-03"].subscriptions_at_start) == (2, 2)
    assert (rows["2024-12"].accounts_at_start, rows["2024-12"].subscriptions_at_start) == (3, 3)
    gap = subscriptions(spark, [
        ("j", "a1", "2023-01-03", "2023-02-01", "Pro", 1, 10, False),
        ("m", "a2", "2023-03-03", "2023-04-01", "Pro", 1, 10, False),
        ("n", "a3", "2023-03-05", "2023-04-02", "Basic", 1, 10, False),
        ("o", None, "2023-05-01", "2023-06-01", "Pro", 1, 10, False),
        ("p", "a4", "2023-07-01", "2023-08-01", "Pro", 1, 10, False),
    ])
    got = {r.month_start.isoformat()[:7]: r for r in revenue.monthly_active_accounts(gap).collect()}
    assert sorted(got) == ["2023-01", "2023-03", "2023-07"]  # May has a subscription, but no known account
    assert got["2023-03"].accounts_change_from_previous_month == 1
    assert got["2023-07"].accounts_change_from_previous_month == -1


def test_segments_add_up_to_paid_mrr(spark, mid_dir):
    from mrrlens.plans import catalog
    rows = catalog.mrr_segment_reconciliation(spark, mid_dir).collect()
    assert rows and all(r.balanced for r in rows)


def test_results_survive_repartitioning(spark, mid_dir):
    from mrrlens.plans import catalog
    from mrrlens.sources import read_raw
    subs = staging.stage_subscriptions(read_raw(spark, mid_dir, "crm_subscriptions"))
    a = revenue.monthly_mrr(revenue.subscription_months(subs)).collect()
    b = revenue.monthly_mrr(revenue.subscription_months(subs.repartition(7, "account_id"))).collect()
    assert sorted(a, key=lambda r: r.month_start) == sorted(b, key=lambda r: r.month_start)
    assert catalog.monthly_mrr(spark, mid_dir).count() == len(a)


def test_approximate_counts_within_bounds(spark, mid_dir):
    from mrrlens.plans import catalog
    exact = {r.month_start: r for r in catalog.monthly_mrr(spark, mid_dir).collect()}
    approx = catalog.approx_monthly_active_counts(spark, mid_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        for got, want in ((r.approx_subscriptions, exact[r.month_start].total_subscriptions),
                          (r.approx_accounts, exact[r.month_start].total_accounts)):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want
    users = {(r.customer_status, r.feature_name): r.users_count
             for r in catalog.feature_popularity(spark, mid_dir).collect()}
    for r in catalog.approx_feature_users(spark, mid_dir).collect():
        want = users[(r.customer_status, r.feature_name)]
        assert r.approx_users == want if want < 100 else abs(r.approx_users - want) <= 0.05 * want


def test_calendars(spark):
    from mrrlens.operators import calendars
    days = {r.date_day.isoformat(): r for r in calendars.day_spine(spark, "2022-01-01", "2023-01-02").collect()}
    assert (days["2022-01-01"].date_week, days["2022-01-01"].date_day_of_week) == (0, 7)
    assert (days["2023-01-01"].date_week, days["2023-01-01"].date_day_of_week) == (1, 1)
    assert "2023-01-02" not in days and len(days) == 366
    assert days["2022-05-17"].date_quarter_start.isoformat() == "2022-04-01"
    months = [r.month_start.isoformat() for r in calendars.month_spine(spark, "2023-01-31", "2023-03-01").collect()]
    assert months == ["2023-01-01", "2023-02-01", "2023-03-01"]
    assert calendars.month_spine(spark, "2023-05-01", "2023-03-01").count() == 0


def test_mrr_bridge_movements_and_law(spark, mid_dir):
    subs = subscriptions(spark, [
        ("s1", "a1", "2023-01-10", "2023-02-20", "Pro", 1, 100, False),
        ("s2", "a1", "2023-02-01", "2023-02-28", "Pro", 1, 50, False),
        ("s3", "a1", "2023-04-05", "2023-05-10", "Basic", 1, 80, False),
        ("s4", "a2", "2023-03-01", "2023-05-31", "Enterprise", 1, 200, False),
        ("s5", "a2", "2023-05-01", "2023-05-02", "Pro", 1, 0, True),
    ])
    got = {r.month_start.isoformat()[:7]: r for r in revenue.mrr_bridge(revenue.subscription_months(subs), revenue.last_revenue_month(subs)).collect()}
    assert sorted(got) == ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05"]
    assert (got["2023-01"].new_mrr, got["2023-01"].ending_mrr) == (100.0, 100.0)
    assert (got["2023-02"].expansion_mrr, got["2023-02"].accounts_expanded) == (50.0, 1)
    assert (got["2023-03"].churned_mrr, got["2023-03"].new_mrr, got["2023-03"].ending_mrr) == (150.0, 200.0, 200.0)
    assert (got["2023-04"].reactivation_mrr, got["2023-04"].accounts_reactivated) == (80.0, 1)
    assert got["2023-05"].net_mrr_change == 0.0 and got["2023-05"].contraction_mrr == 0.0
    from mrrlens.plans import catalog
    for r in catalog.mrr_bridge(spark, mid_dir).collect():
        moved = (r.starting_mrr + r.new_mrr + r.reactivation_mrr + r.expansion_mrr
                 - r.contraction_mrr - r.churned_mrr)
        assert abs(moved - r.ending_mrr) <= 1e-6 * max(1.0, abs(r.ending_mrr))


def test_last_revenue_month_is_that_of_the_fact(spark):
    rows = [("s1", "a", "2023-01-10", "2023-02-20", "Pro", 1, 100, False), ("s2", "a", None, "2023-09-30", "Pro", 1, 100, False)]
    for extra, month in (([], "2023-02-01"), ([("s3", "a", "2023-05-10", None, "Pro", 1, 100, False)], "2023-09-01")):
        subs = subscriptions(spark, rows + extra)
        expanded = max(r.month_start for r in revenue.subscription_months(subs).collect())
        assert revenue.last_revenue_month(subs).first()[0] == expanded and expanded.isoformat() == month


def test_cohort_revenue_retention(spark):
    subs = subscriptions(spark, [
        ("s1", "a1", "2023-01-10", "2023-02-20", "Pro", 1, 100, False),
        ("s3", "a1", "2023-04-05", "2023-05-10", "Basic", 1, 80, False),
        ("s4", "a2", "2023-01-01", "2023-02-28", "Enterprise", 1, 200, False),
        ("s6", "a3", "2023-03-01", "2023-05-31", "Pro", 1, 50, False),
    ])
    rows = {(r.cohort_month.isoformat()[:7], r.month_start.isoformat()[:7]): r
            for r in revenue.cohort_revenue_retention(revenue.subscription_months(subs), revenue.last_revenue_month(subs)).collect()}
    jan = [rows[("2023-01", m)] for m in ("2023-01", "2023-02", "2023-03", "2023-04", "2023-05")]
    assert [r.months_since_start for r in jan] == [0, 1, 2, 3, 4]
    assert jan[0].cohort_accounts == 2 and jan[0].starting_mrr == 300.0
    assert [r.mrr for r in jan] == [300.0, 300.0, 0.0, 80.0, 80.0]
    assert [r.logo_retention for r in jan] == [1.0, 1.0, 0.0, 0.5, 0.5]
    assert jan[3].net_revenue_retention == round(80 / 300, 4)
    assert rows[("2023-03", "2023-05")].net_revenue_retention == 1.0
