"""Data-quality checks: each check returns the offending rows; zero rows is a pass.

``quality_report`` runs a list of checks and reports failures per check. Row-level
checks on the same model are evaluated together in one aggregate (one pass over the
model); uniqueness and accepted-values checks are one grouped aggregate each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import count_if


def _filtered(df: DataFrame, where: str | None) -> DataFrame:
    return df.where(where) if where else df


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in two or more rows, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.col(column).cast("string").alias("unique_field"), "n_records"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence, where: str | None = None) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with row counts."""
    return (_filtered(df, where)
            .where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.col(column).cast("string").alias("value_field"), "n_records"))


def _out_of_range(column: str, lower=None, upper=None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if lower is not None:
        cond = cond | (c < F.lit(lower))
    if upper is not None:
        cond = cond | (c > F.lit(upper))
    return c.isNotNull() & cond


def check_accepted_range(df: DataFrame, column: str, lower=None, upper=None,
                         where: str | None = None) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds, unchanged."""
    return _filtered(df, where).where(_out_of_range(column, lower, upper))


def check_expression(df: DataFrame, expression: str) -> DataFrame:
    """Rows for which the boolean rule is false; a NULL result passes."""
    return df.where(~F.expr(f"({expression})"))


CHECK_KINDS = ("unique", "not_null", "accepted_values", "accepted_range", "expression")


@dataclass(frozen=True)
class Check:
    """One declared data check on a named model."""

    name: str
    model: str
    kind: str
    column: str | None = None
    params: Mapping = field(default_factory=dict)
    severity: str = "error"

    def violations(self, df: DataFrame) -> DataFrame:
        p = dict(self.params)
        if self.kind == "unique":
            return check_unique(df, self.column)
        if self.kind == "not_null":
            return check_not_null(df, self.column)
        if self.kind == "accepted_values":
            return check_accepted_values(df, self.column, p["values"], p.get("where"))
        if self.kind == "accepted_range":
            return check_accepted_range(df, self.column, p.get("lower"), p.get("upper"), p.get("where"))
        if self.kind == "expression":
            return check_expression(df, p["expression"])
        raise ValueError(f"unknown check kind {self.kind!r}")

    def row_predicate(self) -> Column | None:
        """For row-level kinds: a predicate true on offending rows."""
        p = dict(self.params)
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "accepted_range":
            cond = _out_of_range(self.column, p.get("lower"), p.get("upper"))
            return cond & F.expr(p["where"]) if p.get("where") else cond
        if self.kind == "expression":
            return ~F.expr(f"({p['expression']})")
        return None


REPORT_COLUMNS = ["check_name", "model", "severity", "failures", "status"]
REPORT_SCHEMA = "check_name string, model string, severity string, failures bigint, status string"


def _row_level_failures(c: Check) -> Column:
    """Failures of a non-uniqueness check as an aggregate expression over the model."""
    if c.kind == "accepted_values":
        p = dict(c.params)
        col = F.col(c.column)
        bad = col.isNotNull() & ~col.isin(list(p["values"]))
        if p.get("where"):
            bad = bad & F.expr(p["where"])
        return F.count_distinct(F.when(bad, col))
    return count_if(c.row_predicate())


def _model_failures(df: DataFrame, model_checks: list[Check]) -> dict[str, int]:
    """Failure counts of all checks on one model (one or two passes over it)."""
    failures: dict[str, int] = {}
    unique_cols = sorted({c.column for c in model_checks if c.kind == "unique"})
    folded = {c.name for c in model_checks if c.kind == "not_null" and c.column in unique_cols}
    rest = [c for c in model_checks if c.kind != "unique" and c.name not in folded]
    passes = len(unique_cols) + (1 if rest else 0)
    if passes > 1:
        df = df.persist()
    try:
        for col in unique_cols:
            counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            r = counts.agg(count_if(F.col(col).isNotNull() & (F.col("_n") > 1)).alias("dups"),
                           F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0))
                           .cast("long").alias("nulls")).first()
            for c in model_checks:
                if c.kind == "unique" and c.column == col:
                    failures[c.name] = r["dups"]
                if c.name in folded and c.column == col:
                    failures[c.name] = r["nulls"]
        if rest:
            r = df.agg(*[_row_level_failures(c).alias(f"_c{i}") for i, c in enumerate(rest)]).first()
            for i, c in enumerate(rest):
                failures[c.name] = int(r[f"_c{i}"] or 0)
    finally:
        if passes > 1:
            df.unpersist()
    return failures


def quality_report(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failures, severity and status (pass / fail / warn) for every check.

    Failures count offending rows, or distinct offending values for uniqueness and
    accepted-values checks. Per model, all row-level and accepted-values checks are
    one aggregate, and each uniqueness column is one grouped count that also answers
    a not-null check on the same column; a model needing both passes is persisted for
    the duration of the report. Only one count per check reaches the driver.
    """
    names = [c.name for c in checks]
    if len(set(names)) != len(names):
        raise ValueError("check names must be unique")
    for c in checks:
        if c.severity not in ("error", "warn"):
            raise ValueError(f"severity of {c.name} must be error or warn")
        if c.kind not in CHECK_KINDS:
            raise ValueError(f"unknown check kind {c.kind!r}")
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    failures: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(by_model)))) as pool:
        for part in pool.map(lambda item: _model_failures(models[item[0]], item[1]), by_model.items()):
            failures.update(part)
    spark = next(iter(models.values())).sparkSession
    rows = [(c.name, c.model, c.severity, int(failures[c.name]),
             "pass" if failures[c.name] == 0 else ("warn" if c.severity == "warn" else "fail")) for c in checks]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
