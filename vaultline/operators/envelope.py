"""Decoding of raw broker records into change envelopes.

A raw record has ``topic, partition, offset, timestamp, key, value``; key and
value are UTF-8 JSON bytes.  The value is a change envelope ``{before, after,
source: {ts_ms}, op, ts_ms}``, bare or wrapped as ``{"schema": .., "payload": ..}``.
Malformed records are kept and marked, never dropped, so staging accounts for
every offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def _epoch_ntz() -> Column:
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parsers stop after the first value.  As the only element of a list and of an object, whatever follows it breaks one
    of the two.  Only a closing bracket can end the list early, so texts without any are not parsed as an object too.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(in_list & (~F.contains(text, F.lit("]")) | in_object), F.lit(False))


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows, with ``columns`` last, in a form that later filters on these columns read and don't compute again.

    The optimizer moves a filter below the projection that its columns come from and repeats their expressions there, once for
    each mention.  For parsed JSON that costs more than all else.  It doesn't move filters below a generator.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns))))


def _with_envelope(raw: DataFrame) -> DataFrame:
    """Add the parsed value ``_parsed``, whether it is an object (``_object``), and the change envelope in it, ``_env``.

    One step for each, so that what a later one mentions several times is parsed once.
    """
    text = F.col("value").cast("string")
    parsed = F.when(F.is_valid_utf8(text) & is_one_value(text), F.try_parse_json(text))
    return (raw.select("*", parsed.alias("_parsed"))
            .select("*", (F.col("_parsed").isNotNull() & text.rlike(r"^\s*\{")).alias("_object"),
                    F.variant_get("_parsed", "$.payload", "variant").alias("_payload"))
            .select("*", F.when(F.col("_object"), F.coalesce("_payload", "_parsed")).alias("_env")).drop("_payload"))


def decode_envelope(raw: DataFrame, parsed: bool = False) -> DataFrame:
    """Add ``payload_json, op, source_ts_ms, error_msg`` to raw records; every row is kept.

    ``error_msg`` is set when the value is not UTF-8, not JSON, not an object, has an
    explicit null ``source``, or the key is present but not JSON; then the other three
    are NULL.  A NULL value or a null payload is not an error and has no payload.
    With ``parsed`` the envelope is returned as the variant ``payload`` instead of its text: writing that costs more than parsing.
    """
    key_text, env = F.col("key").cast("string"), F.col("_env")
    key_bad = F.col("key").isNotNull() & ~(F.is_valid_utf8(key_text) & is_one_value(key_text))
    staged = _with_envelope(raw).select(
        *raw.columns, "_env",
        F.when(key_bad, F.lit("key is not valid JSON"))
        .when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(F.col("_parsed").isNull(), F.when(F.is_valid_utf8(F.col("value").cast("string")), F.lit("value is not valid JSON"))
              .otherwise(F.lit("value is not valid UTF-8")))
        .when(~F.col("_object"), F.lit("value is not a JSON object"))
        .when(F.is_variant_null(F.variant_get(env, "$.source", "variant")), F.lit("envelope has a null source"))
        .alias("error_msg"),
    )
    ok = F.col("error_msg").isNull() & env.isNotNull() & ~F.is_variant_null(env)
    source_ts = F.nullif(F.try_variant_get(env, "$.source.ts_ms", "bigint"), F.lit(0))
    decoded = staged.select(
        *raw.columns,
        F.when(ok, env).alias("payload") if parsed else F.when(ok, F.to_json(env)).alias("payload_json"),
        F.when(ok, F.try_variant_get(env, "$.op", "string")).alias("op"),
        F.when(ok, F.coalesce(source_ts, F.try_variant_get(env, "$.ts_ms", "bigint"))).alias("source_ts_ms"),
        F.col("error_msg"),
    )
    return computed_once(decoded, "payload" if parsed else "payload_json", "error_msg").select(*decoded.columns)


def tombstone_filter(raw: DataFrame) -> DataFrame:
    """Drop records with a NULL value (tombstones); everything else passes unchanged."""
    return raw.where(F.col("value").isNotNull())


def raw_event_projection(raw: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The 14 archive columns for non-NULL-value records; copies are kept.

    ``event_ts_ms`` is ``source.ts_ms`` else the envelope ``ts_ms`` (0 kept);
    ``event_timestamp`` is that cut to whole seconds, else the broker time.
    """
    env = F.col("_env")
    event_ms = F.coalesce(F.try_variant_get(env, "$.source.ts_ms", "bigint"),
                          F.try_variant_get(env, "$.ts_ms", "bigint"))
    load_ts = F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()

    parts = F.split(F.col("topic"), r"\.")
    return (
        _with_envelope(tombstone_filter(raw))
        .select(
            "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
            F.col("key"), F.col("value"), env, event_ms.alias("event_ts_ms"),
        )
        .select(
            "topic", "partition", "offset", "kafka_timestamp", "event_ts_ms",
            F.coalesce(F.timestamp_seconds(F.floor(F.col("event_ts_ms") / 1000)), F.col("kafka_timestamp"))
            .alias("event_timestamp"),
            F.try_variant_get(F.col("_env"), "$.op", "string").alias("event_type"),
            F.get(parts, 0).alias("source_db"),
            F.get(parts, 2).alias("source_table"),
            F.col("key").cast("string").alias("key_json"),
            _image_json(F.col("_env"), "before").alias("before_json"),
            _image_json(F.col("_env"), "after").alias("after_json"),
            F.col("value").cast("string").alias("record_json"),
            load_ts.alias("load_timestamp"),
        )
    )


def _image_json(env: Column, name: str) -> Column:
    v = F.variant_get(env, f"$.{name}", "variant")
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def broker_millis(ts: Column) -> Column:
    """Broker time in epoch milliseconds; NULL when 0 or earlier."""
    ms = F.unix_millis(ts)
    return F.when(ms > 0, ms)


def millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a zone-free UTC timestamp."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def zoned_to_ntz(ts: Column) -> Column:
    """A zoned instant as its zone-free UTC wall time, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
