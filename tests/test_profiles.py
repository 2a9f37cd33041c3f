"""Column profiles against counting with pandas, and untidy text worked by hand."""

from __future__ import annotations

import pandas as pd
import pytest

from mrrlens.operators.profiles import column_profiles
from mrrlens.plans import catalog
from mrrlens.sources import CRM_SOURCES, RAW_SCHEMAS

from .rows import d


def test_untidy_text_and_ranges(spark):
    nan = float("nan")
    table = spark.createDataFrame(
        [("Pro", 1.5, d("2024-01-02"), True), ("pro", nan, None, None), ("Pro ", -0.0, d("2023-01-02"), True), ("Pro", 0.0, None, False),
         ("", None, None, None), ("  ", None, None, None), (None, None, None, None), ("a  b", None, None, None)],
        "tier string, amount double, day date, flag boolean")
    rows = {r.column_name: tuple(r)[2:] for r in column_profiles({"t": table}).collect()}
    assert rows == {"tier": (8, 1, 6, None, None, None, None, 2, 1, 5), "amount": (8, 4, 3, 0.0, 1.5, None, None, None, None, None),
                    "day": (8, 6, 2, None, None, d("2023-01-02"), d("2024-01-02"), None, None, None),
                    "flag": (8, 5, 2, None, None, None, None, None, None, None)}
    empty = {r.column_name: tuple(r)[2:] for r in column_profiles({"t": table.limit(0)}).collect()}
    assert empty["tier"] == (0, 0, 0, None, None, None, None, 0, 0, 0) and empty["amount"] == (0, 0, 0) + (None,) * 7


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profile_equals_counting_with_pandas(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = {(r.table_name, r.column_name): r for r in catalog.crm_data_profile(spark, path).collect()}
    assert len(rows) == 52
    for name in CRM_SOURCES:
        table = pd.read_parquet(f"{path}/{name}.parquet")
        for field in RAW_SCHEMAS[name]:
            row, values = rows[name, field.name], table[field.name]
            assert (row.row_count, row.null_count, row.distinct_count) == (len(table), values.isna().sum(), values.nunique())
            if field.dataType.typeName() == "string":
                known = values.dropna()
                same = pd.Series(known.unique(), dtype=object).map(lambda v: v.strip().lower())
                padded = ((known.str.strip() != known) & (known.str.strip() != "")).sum()
                assert (row.blank_count, row.padded_count, row.variant_count) == (
                    (known.str.strip() == "").sum(), padded, same.duplicated(keep=False).sum())
            elif field.dataType.typeName() in ("long", "double") and values.notna().any():
                assert (row.min_number, row.max_number) == (values.min(), values.max())


def test_values_are_shuffled_once_for_sums_and_variants(spark):
    table = spark.createDataFrame([("Pro", 1.5), ("pro", 2.5)], "tier string, amount double")
    profile = column_profiles({"t": table})
    profile.collect()
    assert "ReusedExchange" in profile._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
