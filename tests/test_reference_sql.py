"""Every query that has reference SQL agrees with it, on clean and on odd data."""

from __future__ import annotations

import pytest

from mrrlens.oracles import oracle_statements
from mrrlens.plans import catalog

from .compare import diff

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_small(spark, small_dir, name):
    assert diff(getattr(catalog, name)(spark, small_dir), small_dir, STATEMENTS[name]) is None


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_odd(spark, odd_dir, name):
    assert diff(getattr(catalog, name)(spark, odd_dir), odd_dir, STATEMENTS[name]) is None


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= {n for n in dir(catalog) if not n.startswith("_")}
