"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators.images import route, row_images
from vaultline.operators.staging import stage_new
from vaultline.plans.vault_load import build_from_feed
from vaultline.retail import RETAIL_MODEL
from vaultline.session import ensure_utc
from vaultline.sources.tables import table_scan

LOAD_TIME = dt.datetime(2026, 1, 2)
BUSINESS_DATE = dt.date(2025, 11, 29)
AS_OF = dt.datetime(2025, 1, 1)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` with its declared schema (the session zone set to UTC first)."""
    ensure_utc(spark)
    return table_scan(spark, data_dir, name)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw change feed."""
    return read(spark, data_dir, "change_feed")


def images(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Row images of the modelled topics from the whole feed staged into an empty staging table."""
    staged = stage_new(feed(spark, data_dir), None, LOAD_TIME, parsed=True)
    return row_images(route(staged, topics or RETAIL_MODEL.topics()))


def topic_images(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Row images of one source table's topic."""
    t = RETAIL_MODEL.table(table)
    return images(spark, data_dir, [t.topic])


def vault(spark: SparkSession, data_dir: str, only=None) -> dict[str, DataFrame]:
    """The vault tables (or the named ones) loaded from the whole feed, in memory."""
    return build_from_feed(feed(spark, data_dir), RETAIL_MODEL, only=only, loaded_at=LOAD_TIME)
