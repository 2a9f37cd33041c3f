"""Customer periods, survival, trial features, ticket backlog and error rates, worked by hand."""

from __future__ import annotations

import pytest

from mrrlens.operators import conversion, daily_reports, lifecycle, staging
from mrrlens.sources import RAW_SCHEMAS

from .rows import accounts, d, subscriptions


def _paid(spark, rows):
    return subscriptions(spark, [(f"s{i}", a, start, end, tier, 1, 10, False) for i, (a, start, end, tier) in enumerate(rows)])


def _usage(spark, rows):
    """rows: (subscription_id, day, feature, count, errors)."""
    return spark.createDataFrame([(f"u{i}", s, d(day), f, n, 60, errors, False) for i, (s, day, f, n, errors) in enumerate(rows)],
                                 RAW_SCHEMAS["crm_feature_usage"])


def test_customer_periods(spark):
    subs = _paid(spark, [("a", "2023-01-01", "2023-03-31", "Pro"), ("a", "2023-01-10", "2023-01-20", "Pro"),
                         ("a", "2023-04-01", "2023-04-30", "Basic"),  # the day after: same period
                         ("a", "2023-05-02", None, "Pro"), ("a", "2030-01-01", "2030-02-01", "Pro"),
                         ("b", "2023-02-02", "2023-02-01", "Pro"), (None, "2023-01-01", None, "Pro"), ("c", None, None, "Pro")])
    rows = sorted(tuple(r) for r in lifecycle.customer_periods(subs).collect())
    assert rows == [("a", 1, d("2023-01-01"), d("2023-04-30"), 3, None), ("a", 2, d("2023-05-02"), None, 2, 1)]
    assert lifecycle.customer_periods(subs.limit(0)).count() == 0


def test_subscription_survival(spark):
    subs = _paid(spark, [("a", "2024-09-30", "2024-10-01", None), ("a", "2024-09-01", None, None),
                         ("b", "2024-09-15", "2024-12-31", None), ("b", "2024-12-01", "2025-01-01", None), ("b", "2025-01-01", None, None)])
    rows = sorted(tuple(r)[1:] for r in lifecycle.subscription_survival(subs).collect())
    assert rows == [(0, 4, 0, 1.0), (1, 3, 1, pytest.approx(2 / 3)), (2, 2, 0, pytest.approx(2 / 3)), (3, 2, 1, pytest.approx(1 / 3))]


def test_trial_feature_conversion(spark):
    subs = subscriptions(spark, [("t1", "a", "2023-01-10", "2023-01-20", "Pro", 1, 0, True), ("p1", "a", "2023-01-21", None, "Pro", 1, 10, False),
                                 ("t2", "b", "2023-01-05", None, "Pro", 1, 0, True), ("t3", "c", "2023-02-05", None, "Pro", 1, 0, True)])
    usage = _usage(spark, [("t1", "2023-01-20", "export", 1, 0), ("t1", "2023-01-10", "export", 9, 0), ("t1", "2023-01-21", "late", 1, 0),
                           ("t2", "2024-01-01", "export", 1, 0), ("p1", "2023-01-21", "paid only", 1, 0), ("t3", "2023-02-05", None, 1, 0)])
    trials = conversion.trial_cohorts(subs, accounts(spark, [(x, "ads", "Pro", False) for x in "abc"]))
    rows = [tuple(r) for r in conversion.trial_feature_conversion(trials, subs, usage).collect()]
    assert rows == [("export", 2, 1, 1, 0, 0.5, 0.0, None)]


def test_support_backlog(spark):
    """Made-up tickets: one from before the report, one closed before it opened, one open to the end."""
    times = [("2022-12-30 10:00:00", "2023-01-02 01:00:00"), ("2023-01-02 09:00:00", "2023-01-01 09:00:00"),
             ("2023-01-02T23:59:59Z", None), (None, "2023-01-02 09:00:00"), ("2023-01-05 00:00:00", None)]
    raw = spark.createDataFrame([(f"t{i}", "a", a, b, None, "low", None, None, None, "s", "b") for i, (a, b) in enumerate(times)],
                                RAW_SCHEMAS["crm_support_tickets"])
    tickets = staging.stage_support_tickets(raw)
    rows = sorted(tuple(r)[1:] for r in daily_reports.support_backlog(tickets, "2023-01-01", "2023-01-01").collect())
    assert rows == [(0, 0, 1, 2.0)]
    rows = [tuple(r)[1:] for r in daily_reports.support_backlog(tickets, "2023-01-01", "2023-01-04").orderBy("date_day").collect()]
    assert rows == [(0, 0, 1, 2.0), (2, 2, 1, 0.0), (0, 0, 1, 1.0), (0, 0, 1, 2.0)]
    rows = daily_reports.support_backlog(tickets.limit(0)).collect()
    assert len(rows) == 731 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, None)}


def test_feature_error_rates(spark):
    usage = _usage(spark, [("s", "2023-01-01", "export", 10, 1), ("s", "2023-01-29", "export", 4, 2), ("s", "2023-01-29", "export", 4, 0),
                           ("s", "2023-01-30", "export", 0, 0), ("s", "2023-01-30", "Export", 5, 5), ("s", "2023-01-30", "export", None, 9)])
    rows = sorted((tuple(r) for r in daily_reports.feature_error_rates(usage).collect()), key=lambda r: r[:2])
    assert rows == [("Export", d("2023-01-30"), 5, 5, 1.0, None, None), ("export", d("2023-01-01"), 10, 1, 0.1, None, None),
                    ("export", d("2023-01-29"), 8, 2, 0.25, 0.1, 0.15), ("export", d("2023-01-30"), 0, 0, None, 0.25, None)]
