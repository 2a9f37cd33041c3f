"""Splitting staged tables into valid rows and rows with broken references or undocumented values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIERS = ("Basic", "Pro", "Enterprise")


class Parent(NamedTuple):
    """A column that must name a row of another staged table."""

    column: str
    table: str
    key: str


#: References of each staged table.
PARENTS: Mapping[str, Parent] = {
    "stg_subscriptions": Parent("account_id", "stg_accounts", "account_id"),
    "stg_churn_events": Parent("account_id", "stg_accounts", "account_id"),
    "stg_support_tickets": Parent("account_id", "stg_accounts", "account_id"),
    "stg_feature_usage": Parent("subscription_id", "stg_subscriptions", "subscription_id"),
}
#: Documented values of each staged table's columns, compared exactly.
ACCEPTED: Mapping[str, Mapping[str, Sequence]] = {
    "stg_accounts": {"plan_tier": TIERS},
    "stg_subscriptions": {"plan_tier": TIERS, "billing_frequency": ("monthly", "annual")},
    "stg_churn_events": {"churn_reason": ("budget", "competitor", "features", "support", "unknown", "pricing")},
    "stg_support_tickets": {"priority": ("low", "normal", "high", "critical"), "satisfaction_score": (1, 2, 3, 4, 5)},
    "stg_feature_usage": {},
}
PROBLEMS_TYPE = "array<struct<column_name:string,problem:string,value:string>>"


def _problem(column: str, problem: str, found: Column) -> Column:
    return F.when(found, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"),
                                  F.col(column).cast("string").alias("value")))


def with_problems(staged: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Rows of a staged table with ``problems``, one entry per offending value; NULL always passes.

    Parents are looked up among all staged rows. A hot parent's rows are split by adaptive
    execution, because each row meets at most one parent.
    """
    rows, parent = staged[table], PARENTS.get(table)
    problems = [_problem(c, "invalid_value", ~F.col(c).isin(*values)) for c, values in ACCEPTED[table].items()]
    if parent:
        known = staged[parent.table].select(F.col(parent.key).alias("_parent")).distinct()
        rows = rows.join(known, F.col(parent.column) == F.col("_parent"), "left")
        problems.append(_problem(parent.column, "missing_parent", F.col("_parent").isNull() & F.col(parent.column).isNotNull()))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull()) if problems else F.array()
    return rows.select(*staged[table].columns, found.cast(PROBLEMS_TYPE).alias("problems"))
