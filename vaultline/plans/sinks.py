"""Mart writers: whole-table refresh and single-date replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def mart_full_refresh(df: DataFrame, target: str) -> None:
    """Replace the whole mart table with ``df``; a rerun leaves one copy."""
    df.write.mode("overwrite").parquet(target)


def mart_date_replace(df: DataFrame, target: str, business_date: dt.date, column: str = "shipment_date") -> None:
    """Replace one date's slice of a date-partitioned mart; other dates are untouched.

    The slice is written with a static partition path, so an empty result clears
    the date and a rerun replaces instead of duplicating.
    """
    rows = df.where(df[column] == business_date).drop(column)
    rows.write.mode("overwrite").parquet(f"{target}/{column}={business_date.isoformat()}")


def mart_date_slices(df: DataFrame, target: str, column: str = "shipment_date") -> None:
    """Write every date of ``df`` as its own replaceable slice (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(target))
