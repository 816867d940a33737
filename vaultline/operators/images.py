"""From staged change records to typed row images of one source table.

Steps, each a plain projection or filter:

* route: keep well-formed records of modelled topics;
* row image: ``before`` for deletes, else ``after``; a delete flag; empty images dropped;
* attribute projection: declared fields as raw JSON text, in declared order;
* type checks: values that do not fit their declared column are named, and the
  record is rejected from the vault while the rest of the batch loads;
* key resolution: a link parent's key from the configured field or its aliases.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.decimals import decode_decimal, decode_decimal_sql, fits_decimal_sql
from vaultline.functions.temporal import decode_temporal, decode_temporal_sql
from vaultline.model import Column as ModelColumn
from vaultline.model import SourceTable, VaultModel
from vaultline.operators.envelope import computed_once, millis_to_ntz

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def topic_parts(topic: Column) -> tuple[Column, Column]:
    parts = F.split(topic, r"\.")
    return F.get(parts, 0), F.get(parts, 2)


def route(staged: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Well-formed staged records of the given topics (exact names), with ``source_db`` and ``source_table``."""
    db, table = topic_parts(F.col("topic"))
    payload = F.col("payload" if "payload" in staged.columns else "payload_json")
    return (
        staged.where(F.col("topic").isin(list(topics)) & F.col("error_msg").isNull() & payload.isNotNull())
        .withColumn("source_db", db)
        .withColumn("source_table", table)
    )


#: A number outside quotes, after whatever precedes it.
_NUMBER_TOKEN = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: Finds each number whose text a parser may change: a fraction, an exponent or a negative zero.  It may find text in quotes too.
_INEXACT_NUMBER = r"[:,\[]\s*-?(?:[0-9]+[.eE]|(?<=-)0)"


def row_images(routed: DataFrame) -> DataFrame:
    """Add ``is_deleted``, ``image``, ``image_json``, ``image_text`` and ``change_ts``; drop records whose image is NULL, absent or ``{}``.

    ``image`` is the parsed image and ``image_json`` its text, which costs more than parsing and is only written where it is
    read.  ``image_text`` is the image as received, with its numbers in quotes unless all are plain integers, so that reading
    an attribute as text keeps every digit; it needs ``value_bytes`` and is left out without it.  ``change_ts`` is the source
    time (``source_ts_ms`` already falls back to the envelope time) else the broker time, as a zone-free UTC timestamp.
    """
    with_env = routed.withColumn("_env", F.col("payload") if "payload" in routed.columns else F.try_parse_json("payload_json"))
    op = F.try_variant_get("_env", "$.op", "string")
    is_deleted = F.coalesce(op == "d", F.lit(False))

    def side(before: Column, after: Column) -> Column:
        return F.when(is_deleted, before).otherwise(after)

    image = side(F.variant_get("_env", "$.before", "variant"), F.variant_get("_env", "$.after", "variant"))
    broker = (F.col("kafka_ts_ms") if "kafka_ts_ms" in routed.columns
              else F.unix_millis(F.col("timestamp")))
    exact = []
    if "value_bytes" in routed.columns:
        received = F.col("value_bytes").cast("string")
        quoted = F.when(received.rlike(_INEXACT_NUMBER), F.regexp_replace(received, _NUMBER_TOKEN, '$1"$2"')).otherwise(received)
        with_env = with_env.withColumn("_text", F.from_json(
            quoted, "before string, after string, payload struct<before: string, after: string>"))
        text = F.when(F.col("_text.payload").isNotNull(), side(F.col("_text.payload.before"), F.col("_text.payload.after")))
        exact = [text.otherwise(side(F.col("_text.before"), F.col("_text.after"))).alias("image_text")]
    out = with_env.select(
        *[c for c in routed.columns if c != "payload"],
        F.coalesce(F.col("op"), op).alias("_op"),
        is_deleted.alias("is_deleted"),
        image.alias("image"),
        *exact,
        millis_to_ntz(F.coalesce(F.col("source_ts_ms"), broker)).alias("change_ts"),
    )
    out = out.drop("op").withColumnRenamed("_op", "op")
    filled = computed_once(out, "image").where(F.size(_fields("image")) > 0)
    return filled.select(*out.columns, F.to_json("image").alias("image_json"))


def _fields(image: str) -> Column:
    """The fields of a parsed object by name; NULL for any other value."""
    return F.try_variant_get(image, "$", "map<string,variant>")


def project_attributes(images: DataFrame, fields: Sequence[str], prefix: str = "") -> DataFrame:
    """Declared fields of each image as raw text (strings as sent, other JSON as its text); absent -> NULL.

    Numbers keep their digits as received where the image has ``image_text``; a nested value is read from
    the parsed image, whose numbers are not in quotes.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    if "image_text" not in images.columns:
        parsed = images.withColumn("_img", F.from_json("image_json", schema))
        values = [F.col(f"_img.`{f}`") for f in fields]
    else:
        # Written and parsed once more, a number such as 1e2 has the same text whether or not its record was stored as text.
        plain = F.to_json(F.try_parse_json(F.to_json("image"))) if "image" in images.columns else F.col("image_json")
        nested = F.when(F.substring("image_text", 2, 2**31 - 1).rlike(r"[\[{]"), plain)
        parsed = images.withColumn("_img", F.from_json("image_text", schema)).withColumn("_plain", F.from_json(nested, schema))
        values = []
        for f in fields:
            text = F.col(f"_img.`{f}`")
            values.append(F.when(F.substring(text, 1, 1).isin("{", "["), F.col(f"_plain.`{f}`")).otherwise(text))
    return parsed.select(*images.columns, *[v.alias(prefix + f) for v, f in zip(values, fields)])


def nested_values(images: DataFrame) -> DataFrame:
    """One row per (record, attribute) whose value is a JSON object or list, as JSON text."""
    return (
        images.select("topic", "partition", "offset", F.explode(_fields("image")).alias("attribute", "_v"))
        .where(F.col("_v").isNotNull() & F.schema_of_variant(F.col("_v")).rlike("^(OBJECT|ARRAY)"))
        .select("topic", "partition", "offset", "attribute", F.to_json("_v").alias("value_json"))
    )


def _type_failure_sql(col: ModelColumn, i: int) -> str:
    """SQL: true when the present JSON value probed as ``_v<i>``/``_t<i>``/``_s<i>``/``_j<i>`` does not fit."""
    t, text, js, v = f"_t{i}", f"_s{i}", f"_j{i}", f"_v{i}"
    integral = "('TINYINT','SMALLINT','INT','BIGINT')"
    numeric = f"({t} IN {integral} OR {t} IN ('DOUBLE','FLOAT') OR startswith({t}, 'DECIMAL'))"
    kind = col.kind
    if kind in ("uuid", "varchar", "text", "inet"):
        bad = [f"{t} <> 'STRING'"]
        if kind == "uuid":
            bad.append(f"NOT {text} RLIKE '{UUID_PATTERN}'")
        if col.length is not None:
            bad.append(f"char_length({text}) > {col.length}")
        cond = " OR ".join(bad)
    elif kind == "boolean":
        cond = f"{t} <> 'BOOLEAN'"
    elif kind == "int":
        # 3.0 and 1e2 are whole numbers too.
        whole = f"{numeric} AND {js} RLIKE '^-?[0-9]+([.]0)?$' AND TRY_CAST(TRY_CAST({js} AS DECIMAL(38,0)) AS INT) IS NOT NULL"
        cond = f"CASE WHEN {t} IN {integral} THEN try_variant_get({v}, '$', 'int') IS NULL ELSE NOT ({whole}) END"
    elif kind == "decimal":
        p, sc = col.precision_scale
        decoded = decode_decimal_sql(js, 38, sc)
        cond = f"NOT ({numeric} OR startswith({t}, 'OBJECT')) OR NOT {fits_decimal_sql(decoded, p, sc)}"
    elif kind in ("date", "timestamp"):
        digits = f"({t} = 'STRING' AND {text} RLIKE '^\\\\s*[+-]?\\\\d+\\\\s*$')"
        src = f"CASE WHEN {digits} THEN {text} ELSE {js} END"
        cond = f"NOT ({numeric} OR {digits}) OR {decode_temporal_sql(src, kind)} IS NULL"
    else:
        cond = "false"
    return f"coalesce({cond}, true)"


def checked_columns(model: VaultModel, table: SourceTable) -> tuple[ModelColumn, ...]:
    cols = list(table.key_types) + list(table.satellite.attributes)
    seen: dict[str, ModelColumn] = {}
    for c in cols:
        seen.setdefault(c.name, c)
    return tuple(seen.values())


def type_check(images: DataFrame, model: VaultModel, table: SourceTable) -> DataFrame:
    """Add ``failed_columns`` (sorted names of values that do not fit) and ``accepted``.

    Each checked field is taken from the parsed image and probed once (type name,
    text, JSON text) in its own projection; the rules then read those columns.
    """
    cols = checked_columns(model, table)
    schema = ", ".join(f"`{c.name}`: variant" for c in cols)
    base = images.columns
    parsed = images.withColumn("_chk", F.try_variant_get("image", "$", f"struct<{schema}>"))
    probes = []
    for i, c in enumerate(cols):
        v = f"_chk.`{c.name}`"
        present = f"({v} IS NOT NULL AND NOT is_variant_null({v}))"
        probes += [f"CASE WHEN {present} THEN {v} END AS _v{i}",
                   f"CASE WHEN {present} THEN schema_of_variant({v}) END AS _t{i}",
                   f"CASE WHEN {present} THEN CAST({v} AS STRING) END AS _s{i}",
                   f"CASE WHEN {present} THEN to_json({v}) END AS _j{i}"]
    probed = parsed.selectExpr(*[f"`{c}`" for c in base], *probes)
    fails = ", ".join(f"CASE WHEN _t{i} IS NOT NULL AND {_type_failure_sql(c, i)} THEN '{c.name}' END"
                      for i, c in sorted(enumerate(cols), key=lambda item: item[1].name))
    # Functions with a lambda are interpreted, and so would be all the rules inside; this one is compiled.
    failed = f"array_except(array({fails}), array(CAST(NULL AS STRING))) AS failed_columns"
    return probed.selectExpr(*[f"`{c}`" for c in base], failed).withColumn(
        "accepted", F.size("failed_columns") == 0)


def resolve_parent_key(model: VaultModel, table: SourceTable, hub: str, configured: str,
                       prefix: str = "") -> Column:
    """The configured field's value if not NULL, else the first non-NULL alias of that hub."""
    return F.coalesce(*[F.col(prefix + f) for f in model.resolve_fields(table, hub, configured)])


def typed_value(name: str, col: ModelColumn, by: str = "type") -> Column:
    """Decode the raw attribute text column ``name`` to the declared Spark type."""
    kind = col.kind
    if kind == "boolean":
        return F.expr(f"TRY_CAST(lower(trim(`{name}`)) AS BOOLEAN)")
    if kind == "int":
        return F.expr(f"TRY_CAST(`{name}` AS INT)")
    if kind == "decimal":
        p, s = col.precision_scale
        return decode_decimal(name, p, s)
    if kind in ("date", "timestamp"):
        return decode_temporal(name, kind, by=by, attribute=col.name)
    return F.col(name)
