"""Column profiles of tables as they were delivered, before staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: White space of any script at either end of a text, no-break spaces included.
OUTER_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def _kind(field: T.StructField) -> str:
    kinds = {T.NumericType: "number", T.StringType: "text", T.DateType: "date"}
    return next((kind for type_, kind in kinds.items() if isinstance(field.dataType, type_)), "other")


def _cells(table: DataFrame, first: int) -> DataFrame:
    """(place, value, n): one row per value of each column, numbered from ``first`` on, as text.

    One row with ``n`` = 0 per column keeps the columns of empty tables.
    """
    def cell(i: int, field: T.StructField, empty: bool):
        value = F.lit(None).cast(field.dataType) if empty else F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # -0.0 and 0.0 are one value
        return F.struct(F.lit(first + i).alias("place"), value.cast("string").alias("value"))

    def cells(rows: DataFrame, empty: bool, n: int) -> DataFrame:
        return rows.select(F.inline(F.array(*[cell(i, f, empty) for i, f in enumerate(table.schema)])), F.lit(n).cast("long").alias("n"))

    return cells(table, False, 1).unionByName(cells(table.sparkSession.range(1), True, 0))


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: missing and distinct values, ranges, and untidy text.

    Every value is first counted. Frequent values are so combined before the shuffle, and text is
    trimmed once per distinct value. Columns are summed up from these counts; only for variants do
    values that differ in case and outer white space meet once more. Tasks hold many distinct
    values, so these rows carry nothing but a column number, the text and a count. Measures that
    don't fit a column's type are NULL.
    """
    columns = [(name, field.name, _kind(field)) for name, table in tables.items() for field in table.schema]
    starts = [sum(len(t.schema) for t in list(tables.values())[:i]) for i in range(len(tables))]
    cells = reduce(DataFrame.unionByName, [_cells(table, first) for table, first in zip(tables.values(), starts)])
    values = cells.groupBy("place", "value").agg(F.sum("n").alias("n"))
    of_kind = lambda kind: F.col("place").isin([i for i, c in enumerate(columns) if c[2] == kind])
    known = F.col("value").isNotNull()
    trimmed = F.when(of_kind("text"), F.regexp_replace("value", OUTER_SPACE, ""))
    number = F.when(of_kind("number"), F.col("value").try_cast("double"))
    day = F.when(of_kind("date"), F.col("value").try_cast("date"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))

    sums = (values.select("*", trimmed.alias("trimmed"), number.alias("number"), day.alias("day")).groupBy("place")
            .agg(F.sum("n").alias("row_count"), total(~known).alias("null_count"), F.count("value").alias("distinct_count"),
                 F.min(F.when(~F.isnan("number"), F.col("number"))).alias("min_number"), F.max(F.when(~F.isnan("number"), F.col("number"))).alias("max_number"),
                 F.min("day").alias("min_date"), F.max("day").alias("max_date"), total(F.col("trimmed") == "").alias("blank"),
                 total((F.col("trimmed") != "") & (F.col("trimmed") != F.col("value"))).alias("padded")))
    # Counting n, and no filter, leaves the counted values the same plan as above, so that they are shuffled once.
    alike = values.groupBy("place", F.lower(trimmed).alias("_same")).agg(F.count("n").alias("alike"))
    variants = alike.groupBy("place").agg(F.sum(F.when(F.col("_same").isNotNull() & (F.col("alike") > 1), F.col("alike")).otherwise(0)).alias("variants"))

    named = F.element_at(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(c, ("table_name", "column_name", "kind"))]) for c in columns]), F.col("place") + 1)
    of_text = lambda c: F.when(F.col("named.kind") == "text", F.col(c))
    return (sums.join(variants, "place").withColumn("named", named)
            .select("named.table_name", "named.column_name", "row_count", "null_count", "distinct_count", "min_number", "max_number", "min_date", "max_date",
                    of_text("blank").alias("blank_count"), of_text("padded").alias("padded_count"), of_text("variants").alias("variant_count")))
