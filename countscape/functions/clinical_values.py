"""Column expressions that parse free-text values in clinical records and sample sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when

DAYS_PER_YEAR = 365.25


def is_known(value: Column) -> Column:
    """Return false for null, empty text, `--` and `not reported` (trimmed, case-insensitive)."""
    return value.isNotNull() & ~trim(value).rlike(r"(?i)\A(--|not reported)?\z")


def normalize_sample_type(sample_type: Column) -> Column:
    """Trim and lowercase the sample type."""
    return lower(trim(sample_type))


def age_in_years(days: Column) -> Column:
    """Convert an age in days (one to five digits) to years; null for text such as `>32000`."""
    return when(days.rlike(r"\A[0-9]{1,5}\z"), days.try_cast("int") / DAYS_PER_YEAR)
