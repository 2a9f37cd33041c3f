"""Run-off of the paying book: a forecast worked by hand, and its laws on the test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mrrlens.operators.runoff import mrr_runoff
from mrrlens.plans import builds, catalog
from mrrlens.sources import read_table

from .rows import d, subscriptions


def test_forecast_worked_by_hand(spark):
    subs = subscriptions(spark, [
        ("s1", "a", "2023-10-05", "2023-11-20", "Pro", 1, 70, False),  # one of three ends at an age of one month
        ("s2", "a", "2023-12-01", "2024-02-29", "Pro", 1, 100, False), ("s3", "b", "2023-11-30", None, "Pro", 1, 10, False),
        ("s4", "b", "2023-12-31", "2024-01-01", None, 2, None, False), ("s5", "b", "2024-01-01", None, "Pro", 1, 5, False),
        ("s6", "b", "2023-01-01", None, "Pro", 1, 5, True)])
    rows = {(r.plan_tier, r.month_start): tuple(r)[3:] for r in mrr_runoff(subs, "2023-12-31", True).collect()}
    assert len(rows) == 24 and max(month for _, month in rows) == d("2024-12-01")
    # ages 0 and 1 are at risk three and two times, so survival falls to 1/2 at one month
    assert rows["Pro", d("2024-01-01")] == (110.0, pytest.approx(100 / 2 + 10), 110.0)
    assert rows["Pro", d("2024-02-01")] == (110.0, pytest.approx(60), 10.0)
    assert rows[None, d("2024-01-01")] == (0.0, 0.0, 0.0)


def test_job_publishes_and_later_events_change_no_forecast(spark, mid_dir, scratch_dir):
    rows = {tuple(r)[:3]: r for r in builds.mrr_runoff_forecast(spark, mid_dir, scratch_dir).collect()}
    assert all(0 <= r.expected_mrr <= r.book_mrr + 1e-6 and (r.remaining_mrr is None) == (r.forecast_date == d("2024-12-31")) for r in rows.values())
    assert read_table(spark, scratch_dir, "mrr_runoff_forecast").count() == len(rows)
    errors = read_table(spark, scratch_dir, "mrr_runoff_errors").collect()
    assert len(errors) == 12 and all(abs(r.error_share) < 1 for r in errors)
    known = catalog.stage_subscriptions(spark, mid_dir).where("start_date <= '2023-12-31'").withColumn(
        "end_date", F.when(F.col("end_date") <= "2023-12-31", F.col("end_date")))
    before = mrr_runoff(known, "2023-12-31", False).collect()
    assert before and all(r.expected_mrr == pytest.approx(rows[tuple(r)[:3]].expected_mrr) for r in before)
