"""Epoch decoding and the report date arithmetic.

Change images carry dates as epoch days and timestamps as epoch micro-, milli- or
seconds, as JSON numbers or digit strings.  The unit is chosen by magnitude.
All conversions are zone-free: a timestamp is built with ``timestampadd`` on the
epoch as a ``timestamp_ntz``, so results never depend on the session zone.  The
decoders are generated as SQL text, so the JVM builds each one in a single call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_date_like_name(name: str) -> bool:
    """The name rule: ends in ``_date``, or contains ``date`` without ``time`` and not ending in ``_at``."""
    n = name.lower()
    return n.endswith("_date") or ("date" in n and "time" not in n and not n.endswith("_at"))


def _sql_regex(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")


def epoch_sql(x: str, date_like: bool) -> str:
    """SQL decoding a number text ``x`` to ``timestamp_ntz`` by magnitude.

    Rules, first match wins: date-like and |n| <= 200000 -> days; |n| > 1e14 ->
    microseconds; > 1e11 -> milliseconds; > 1e9 -> seconds; else days for dates,
    seconds otherwise.  Non-numeric text gives NULL.  A date-like result is cut to its day.
    """
    whole = (f"TRY_CAST(CASE WHEN {x} RLIKE '{_sql_regex(_NUMBER)}' "
             f"THEN TRY_CAST(trim({x}) AS DECIMAL(38,6)) END AS BIGINT)")
    mag = f"abs({whole})"
    if date_like:
        unit = (f"CASE WHEN {mag} <= 200000 THEN 86400000000L WHEN {mag} > 1e14 THEN 1L "
                f"WHEN {mag} > 1e11 THEN 1000L WHEN {mag} > 1e9 THEN 1000000L ELSE 86400000000L END")
    else:
        unit = f"CASE WHEN {mag} > 1e14 THEN 1L WHEN {mag} > 1e11 THEN 1000L ELSE 1000000L END"
    ts = f"timestampadd(MICROSECOND, try_multiply({whole}, {unit}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    if date_like:
        ts = f"CAST(to_date({ts}) AS TIMESTAMP_NTZ)"
    return ts


def decode_temporal_sql(x: str, declared: str, by: str = "type", name: str | None = None) -> str:
    """SQL decoding a date or timestamp attribute text ``x``.

    ``by="type"`` uses the declared type; ``by="name"`` applies the name rule
    (columns named like ``*_date`` lose their time of day even when declared as timestamps).
    """
    date_like = is_date_like_name(name) if (by == "name" and name is not None) else declared == "date"
    ts = epoch_sql(x, date_like)
    return f"to_date({ts})" if declared == "date" else ts


def decode_temporal(name: str, declared: str, by: str = "type", attribute: str | None = None) -> Column:
    """Column form of :func:`decode_temporal_sql` for the text column ``name``."""
    return F.expr(decode_temporal_sql(f"`{name}`", declared, by, attribute or name))


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Calendar-month difference: 12 * (year diff) + (month diff); never wraps at 12."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def age_month_part(later: Column, earlier_date: Column) -> Column:
    """Month field of the age from a month start to a later time (the months-since value modulo 12)."""
    return F.pmod(months_between_calendar(later, earlier_date), F.lit(12))


def processing_minutes(ordered: Column, dispatched: Column) -> Column:
    """Fractional minutes from placement to dispatch; NULL if either is NULL; may be negative."""
    micros = F.timestamp_diff("MICROSECOND", ordered, dispatched)
    return micros.cast("double") / 60000000.0


def delayed_flag(actual: Column, estimated: Column, status: Column, business_date: dt.date | Column) -> Column:
    """1 if delivered on a later day than estimated, or failed/cancelled with an estimate before the business date."""
    bd = F.lit(business_date) if isinstance(business_date, dt.date) else business_date
    return (
        F.when(actual.isNotNull() & estimated.isNotNull() & (F.to_date(actual) > F.to_date(estimated)), F.lit(1))
        .when(actual.isNull() & estimated.isNotNull() & (F.to_date(estimated) < bd)
              & status.isin("failed_delivery", "cancelled"), F.lit(1))
        .otherwise(F.lit(0))
    )
