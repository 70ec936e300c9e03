"""Numeric column expressions, including three text parsers ordered from most lenient to strictest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log1p,
    regexp_replace,
    signum,
    when,
    zeroifnull,
)

from forecourt.functions.text import null_if_empty

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def clean_amounts(text: Column) -> Column:
    """Strip non-digits and cast to bigint: ``$18,995.00`` becomes 1899500. Null if no digits remain or on overflow."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", "")).try_cast("bigint")


def clean_integers(text: Column) -> Column:
    """Parse only the digits and minus signs: ``-$500`` becomes -500, and an invalid result like ``12-3`` is null."""
    return null_if_empty(regexp_replace(text, "[^0-9-]+", "")).try_cast("bigint")


def coerce_numeric(text: Column) -> Column:
    """Parse a plain decimal number. No characters are stripped, so ``1,200`` and ``NaN`` become null."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether the value is finite: false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(number.cast("double")) < float("inf"), lit(False))


def log_bucket(number: Column, buckets_per_log_unit: int) -> Column:
    """Assign values to ordered, log-scale buckets that widen with magnitude.

    Null maps to bucket 0. This stops Spark from inferring null filters on one branch of a plan, which
    would prevent it from reusing that branch's results.
    """
    value = number.cast("double")
    return zeroifnull(floor(signum(value) * log1p(F.abs(value)) * buckets_per_log_unit))


def widen_to_decimal(column: Column | str) -> Column:
    """Cast an integer column to decimal so that sums and small multiples are exact and cannot overflow."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(28,0)")


def stable_sum(number: Column) -> Column:
    """Sum as decimals for a deterministic result, since floating-point sums depend on row order."""
    return F.sum(number.cast("decimal(38,12)")).cast("double")
