"""Display-label fallbacks for the purchase mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "unknown"
UNKNOWN_SUPPLIER = "Unknown Supplier"


def product_label(snapshot: Column, catalogue: Column, sku: Column) -> Column:
    return F.coalesce(snapshot, catalogue, sku)


def category_label(snapshot: Column, catalogue: Column) -> Column:
    return F.coalesce(snapshot, catalogue, F.lit(UNKNOWN_CATEGORY))


def supplier_label(snapshot_brand: Column, catalogue_brand: Column) -> Column:
    """Only brands treat the empty string as missing."""
    return F.coalesce(F.nullif(snapshot_brand, F.lit("")), F.nullif(catalogue_brand, F.lit("")),
                      F.lit(UNKNOWN_SUPPLIER))
