"""Column expressions shared by the models.

All helpers build JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written for a NULL part of a surrogate key, so that keys built from rows
# with missing parts stay stable and comparable with keys built by other tools.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Default reporting date: replaces "today" so that every model is reproducible.
DEFAULT_AS_OF = "2024-12-31"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    ``round`` on doubles goes through a decimal conversion of the printed value, which
    disagrees with other engines on values such as 57/200. Working on the binary value
    with floor keeps results stable; adding 0.0 turns -0.0 into 0.0.
    """
    x = col_or(c).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5).cast("double") / scale + 0.0


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_or(c), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_or(ts), F.current_timezone()))


def is_true(c: Column | str) -> Column:
    """Three-valued boolean to two-valued: only TRUE is true."""
    return F.coalesce(col_or(c), F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 without rows."""
    return F.count_if(cond)


def count_distinct_if(c: Column | str, cond: Column) -> Column:
    """Distinct non-NULL values of ``c`` on rows where ``cond`` is true."""
    return F.count_distinct(F.when(cond, col_or(c)))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by '-'.

    A NULL part is written as a fixed placeholder; ``concat_ws`` alone would skip it.
    """
    parts = [F.coalesce(col_or(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ' text as a UTC instant.

    Any other text, such as a padded one or a mixture of the two forms, gives NULL and never
    fails the job. The offset is parsed explicitly, so the result does not depend on the session
    time zone.
    """
    text = col_or(c)
    time = F.regexp_replace(text, "^(\\d{4}-\\d{2}-\\d{2})T(\\d{2}:\\d{2}:\\d{2})Z\\z", "$1 $2")
    return F.when(time.rlike("^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\z"),
                  F.try_to_timestamp(F.concat(time, F.lit(" +0000")),
                                     F.lit("yyyy-MM-dd HH:mm:ss Z")))


def is_false(c: Column | str) -> Column:
    """Three-valued boolean to two-valued: only FALSE is true."""
    return F.coalesce(~col_or(c), F.lit(False))


# Money is summed as decimals: exact, so totals do not depend on how rows were split
# into partitions, and equal sets of amounts give exactly equal totals.
EXACT_MONEY = "decimal(30,6)"


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a money column, returned as a double."""
    return F.sum(col_or(c).cast(EXACT_MONEY)).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of a money column from an exact sum; NULL when no value is present."""
    return F.try_divide(F.sum(col_or(c).cast(EXACT_MONEY)).cast("double"), F.count(col_or(c)).cast("double"))
