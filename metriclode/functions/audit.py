"""Scalar functions for audit log fields, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.settings import REPORT_PREFIXES

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def clean_report_id(
    asset_id: Column, prefixes: Sequence[str] = REPORT_PREFIXES
) -> Column:
    """Remove every occurrence of the given prefixes from an asset id, preserving any suffix."""
    for prefix in prefixes:
        asset_id = F.replace(asset_id, F.lit(prefix))
    return asset_id


def normalize_user(email: Column | str) -> Column:
    """Lowercase an email address without trimming it."""
    return F.lower(email)


def label_values(labels: Column, key: str) -> Column:
    """Return the values of all labels with the given key, in logged order."""
    return F.filter(labels, lambda label: label["key"] == key)["value"]


def label_value(labels: Column, key: str) -> Column:
    """Return the value of the first label with the given key, or null."""
    return F.get(labels["value"], F.array_position(labels["key"], key).cast("int") - 1)


def to_whole_units(amount: Column, unit: int) -> Column:
    """Divide an integer amount by ``unit``, truncating toward zero."""
    return F.call_function("div", amount, F.lit(unit))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def runtime_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return to_whole_units(elapsed_micros(start, end), SECOND)


def epoch_period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned period containing a timestamp."""
    return to_whole_units(micros - F.pmod(micros, F.lit(period_micros)), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(F.unix_micros(timestamp), DAY).cast("int")
    )


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(F.lit(day)) * F.lit(DAY))


def lookback_cutoff(months: int, as_of: Column | date | None = None) -> Column:
    """Subtract calendar months from ``as_of`` (default: today in UTC), clamping to month end."""
    return F.add_months(utc_date(F.now()) if as_of is None else F.lit(as_of), -months)


def stable_hash(*columns: Column | str) -> Column:
    """Return a deterministic pseudo-random sort key (hex MD5), or null if any input is null."""
    return F.md5(F.concat(*columns))


def total_cost(cost_col: str) -> Column:
    """Sum a cost column, treating null and negative values as 0."""
    return F.coalesce(F.sum(F.greatest(cost_col, F.lit(0))), F.lit(0))
