"""Source tables rebuilt from the change feed, and their comparison with exported copies.

The newest image of each row is picked before its attributes are decoded, so only one image per row is parsed in full.
Picking is a partial aggregation: a row that changes constantly leaves one image per task, wherever its changes lie.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, StringType, StructType, TimestampNTZType

from vaultline.functions.decimals import decode_decimal
from vaultline.functions.temporal import decode_temporal
from vaultline.operators.envelope import computed_once
from vaultline.operators.images import project_attributes, route, row_images
from vaultline.operators.staging import staging_rows
from vaultline.session import discard, materialize


def _decoded(name: str, kind: DataType) -> Column:
    """The received text of a column as a value of the exported column's type; NULL where it does not decode."""
    if isinstance(kind, StringType):
        return F.col(name)
    if isinstance(kind, DecimalType):
        return decode_decimal(name, kind.precision, kind.scale)
    if isinstance(kind, DateType):
        return decode_temporal(name, "date")
    if isinstance(kind, TimestampNTZType):
        return decode_temporal(name, "timestamp")
    text = F.trim(F.col(name))
    return (F.lower(text) if isinstance(kind, BooleanType) else text).try_cast(kind)


def newest_images(images: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """The row image with the highest offset for each non-NULL key of each topic; none where that is a delete.

    ``keys`` names each topic's key field.  Returns ``topic``, ``row_key`` (as received) and the image.
    """
    fields = sorted(set(keys.values()))
    keyed = project_attributes(images.where(F.col("topic").isin(list(keys))), fields, "_k_")
    row_key = F.coalesce(*[F.when(F.col("topic") == topic, F.col(f"_k_{field}")) for topic, field in keys.items()])
    image = F.struct("is_deleted", "image_json", "image_text")
    keyed = computed_once(keyed.withColumn("row_key", row_key), "row_key")
    newest = (keyed.where(F.col("row_key").isNotNull()).groupBy("topic", "row_key")
              .agg(F.max_by(image, F.struct("offset", "partition")).alias("_image")))
    return newest.select("topic", "row_key", "_image.*").where("NOT is_deleted")


def write_replica(spark: SparkSession, raw: DataFrame, topics: Mapping[str, str], schemas: Mapping[str, StructType], target: str,
                  loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Rebuild tables from raw change records and write each below the new folder ``target``; returns them as stored.

    ``topics`` gives each table's topic, and ``schemas`` its columns, the first of which is the key.  The feed is read once
    for all tables.  Absent fields and values that do not decode are NULL.
    """
    keys = {topic: schemas[name].names[0] for name, topic in topics.items()}
    # Records are small in their files, so a file split holds many; spread them before they are parsed.
    spread = raw.where(F.col("topic").isin(list(keys))).repartition("topic", "partition", "offset")
    newest = materialize(newest_images(row_images(route(staging_rows(spread, loaded_at), keys)), keys), "newest-images")
    tables = {}
    for name, topic in topics.items():
        fields = schemas[name].fields
        rows = project_attributes(newest.where(F.col("topic") == topic), [f.name for f in fields], "_a_")
        path = f"{target}/{name}"
        rows.select(*[_decoded(f"_a_{f.name}", f.dataType).alias(f.name) for f in fields]).write.parquet(path)
        tables[name] = spark.read.schema(schemas[name]).parquet(path)
    discard(newest)
    return tables


def compare_replica(exported: DataFrame, replica: DataFrame, name: str) -> DataFrame:
    """One row of counts: exported rows that equal their replica row, differ from it or lack one, and surplus replica rows.

    Rows meet by their first column.  Timestamps count as equal within the same second, everything else only if identical;
    NULL equals NULL.  Exported rows with a NULL key have no replica row.
    """
    def comparable(df: DataFrame, c: str) -> Column:
        return F.date_trunc("second", df[c]) if isinstance(exported.schema[c].dataType, TimestampNTZType) else df[c]

    key = exported.columns[0]
    left = exported.select(F.struct(*[comparable(exported, c).alias(c) for c in exported.columns]).alias("e"))
    right = replica.select(F.struct(*[comparable(replica, c).alias(c) for c in exported.columns]).alias("r"))
    pairs = left.join(right, F.col(f"e.{key}") == F.col(f"r.{key}"), "full_outer")
    both = F.col("e").isNotNull() & F.col("r").isNotNull()
    same = reduce(Column.__and__, [F.col(f"e.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in exported.columns])
    return pairs.agg(F.count_if(both & same).alias("equal_rows"), F.count_if(both & ~same).alias("changed_rows"),
                     F.count_if(F.col("r").isNull()).alias("missing_rows"), F.count_if(F.col("e").isNull()).alias("surplus_rows")
                     ).select(F.lit(name).alias("table_name"), "*")


def replica_audit(exported: Mapping[str, DataFrame], replica: Mapping[str, DataFrame]) -> DataFrame:
    """The comparison of every exported table with its replica, one row per table."""
    return reduce(DataFrame.unionByName, [compare_replica(df, replica[name], name) for name, df in exported.items()])
