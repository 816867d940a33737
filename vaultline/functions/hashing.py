"""Vault hash keys and change fingerprints as native Spark expressions.

``hash_key`` is the first 8 bytes of the MD5 digest of the UTF-8 text, read as a
big-endian signed 64-bit integer.  ``conv(.., 16, -10)`` yields the signed
value; base 10 would overflow for the half of all keys that are negative.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HASH_KEY_SQL = "CAST(conv(substring(md5({x}), 1, 16), 16, -10) AS BIGINT)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: Column | str) -> Column:
    """64-bit hash key of a text; NULL gives NULL.  No trimming or case folding."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 16), 16, -10).cast("long")


def link_hash_key(parents: Mapping[str, Column | str]) -> Column:
    """Hash key of a link: hash of ``[{"h":hub,"v":key},...]`` sorted by hub name; NULL if any key is NULL."""
    items = sorted(parents.items())
    entries = [F.struct(F.lit(hub).alias("h"), _col(key).cast("string").alias("v")) for hub, key in items]
    any_null = None
    for _, key in items:
        cond = _col(key).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return F.when(~any_null, hash_key(F.to_json(F.array(*entries))))


def hash_diff(values: Iterable[Column | str], is_deleted: Column | str | bool = False) -> Column:
    """Fingerprint of attribute texts plus the delete flag: the hash of a JSON list of strings.

    Two rows hash alike exactly when every text and the flag are equal; NULL differs
    from '' and from 'null', and the order of attributes matters.
    """
    flag = F.lit(is_deleted) if isinstance(is_deleted, bool) else _col(is_deleted)
    texts = [_col(v).cast("string") for v in values] + [flag.cast("string")]
    return hash_key(F.to_json(F.array(*texts)))


def delimited_text(arr: Column) -> Column:
    """Join texts by '|' with NULL as ''; leading empty elements add no separator."""
    return F.aggregate(
        arr, F.lit(""),
        lambda acc, e: F.when(acc == "", F.coalesce(e, F.lit(""))).otherwise(
            F.concat(acc, F.lit("|"), F.coalesce(e, F.lit("")))),
    )


def delimited_hash_diff(arr: Column) -> Column:
    """hash_key of :func:`delimited_text`; an all-empty list hashes ''."""
    return hash_key(delimited_text(arr))


def typed_satellite_hash(values: Iterable[Column | str]) -> Column:
    """hash_key of typed values rendered as text and joined by '|'; any NULL collapses the text to ''."""
    parts = []
    for i, v in enumerate(values):
        if i:
            parts.append(F.lit("|"))
        parts.append(_col(v).cast("string"))
    return hash_key(F.coalesce(F.concat(*parts), F.lit("")))


def register_sql_functions(spark: SparkSession, source_codes: Iterable[str]) -> None:
    """Make ``hash_key``, ``delimited_hash_diff``, ``typed_satellite_hash`` and ``get_source_id`` callable from SQL.

    ``get_source_id(code)`` returns the registered id of a source code (its hash key)
    and NULL for an unknown code.  The registry is small and fixed per model, so the
    lookup is a CASE expression inlined into each query rather than a join.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION hash_key(x STRING) RETURNS BIGINT RETURN "
              + HASH_KEY_SQL.format(x="x"))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION delimited_hash_diff(a ARRAY<STRING>) RETURNS BIGINT RETURN "
        "hash_key(aggregate(a, '', (acc, e) -> CASE WHEN acc = '' THEN coalesce(e, '') "
        "ELSE acc || '|' || coalesce(e, '') END))")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION typed_satellite_hash(a ARRAY<STRING>) RETURNS BIGINT RETURN "
        "hash_key(CASE WHEN exists(a, e -> e IS NULL) THEN '' ELSE array_join(a, '|') END)")
    codes = ", ".join("'" + c.replace("'", "''") + "'" for c in source_codes)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION get_source_id(code STRING) RETURNS BIGINT RETURN "
              f"CASE WHEN code IN ({codes}) THEN hash_key(code) END")


# DuckDB statement of the user and e-mail hash keys over ``app_users``: the first 16 hex
# digits of the MD5 read as an unsigned 64-bit number, minus 2^64 when the top bit is set.
USER_HASH_KEYS_SQL = """
WITH h AS (
  SELECT user_id,
         CAST(('0x' || substr(md5(user_external_id), 1, 16)) AS UBIGINT)::HUGEINT AS u1,
         CAST(('0x' || substr(md5(email), 1, 16)) AS UBIGINT)::HUGEINT AS u2
  FROM app_users)
SELECT user_id,
       CAST(CASE WHEN u1 >= 9223372036854775808 THEN u1 - 18446744073709551616 ELSE u1 END AS BIGINT) AS user_hk,
       CAST(CASE WHEN u2 >= 9223372036854775808 THEN u2 - 18446744073709551616 ELSE u2 END AS BIGINT) AS email_hk
FROM h
"""


def duckdb_hash_key_sql(expr: str) -> str:
    """DuckDB text of ``hash_key(expr)``: first 16 hex digits of the MD5 as unsigned, minus 2^64 past 2^63."""
    u = f"CAST(CAST(('0x' || substr(md5({expr}), 1, 16)) AS UBIGINT) AS HUGEINT)"
    return f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN {u} - 18446744073709551616 ELSE {u} END AS BIGINT)"


# DuckDB statement of the order-product link key of every order line.
ORDER_PRODUCT_LINK_KEY_SQL = f"""
SELECT order_item_id,
       CASE WHEN order_external_id IS NOT NULL AND product_sku IS NOT NULL THEN {duckdb_hash_key_sql(
           "'[{\"h\":\"hub_order\",\"v\":' || to_json(order_external_id) || '},{\"h\":\"hub_product\",\"v\":' "
           "|| to_json(product_sku) || '}]'")} END AS link_hk
FROM order_lines
"""

# DuckDB statement of the delimited hash of each order line's three snapshots.
SNAPSHOT_DELIMITED_HASH_SQL = f"""
WITH t1 AS (SELECT order_item_id, coalesce(product_name_snapshot, '') AS t, product_category_snapshot AS b,
                   product_brand_snapshot AS c FROM order_lines),
t2 AS (SELECT order_item_id, CASE WHEN t = '' THEN coalesce(b, '') ELSE t || '|' || coalesce(b, '') END AS t, c
       FROM t1),
t3 AS (SELECT order_item_id, CASE WHEN t = '' THEN coalesce(c, '') ELSE t || '|' || coalesce(c, '') END AS t
       FROM t2)
SELECT order_item_id, {duckdb_hash_key_sql("t")} AS dhd FROM t3
"""

# DuckDB statement of the typed hash of each order line's six item attributes.
ITEM_TYPED_HASH_SQL = f"""
SELECT order_item_id, {duckdb_hash_key_sql(
    "coalesce(CAST(quantity AS VARCHAR) || '|' || CAST(unit_price AS VARCHAR) || '|' || "
    "CAST(total_price AS VARCHAR) || '|' || product_name_snapshot || '|' || product_category_snapshot || '|' || "
    "product_brand_snapshot, '')")} AS tsh
FROM order_lines
"""

# DuckDB statement of the registered source id of every distinct change record.
SOURCE_ID_LOOKUP_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", split_part(topic, '.', 1) AS source_code,
       CASE WHEN split_part(topic, '.', 1) IN ('user_service', 'order_service', 'logistics_service')
            THEN {duckdb_hash_key_sql("split_part(topic, '.', 1)")} END AS source_system_id
FROM change_feed
"""
