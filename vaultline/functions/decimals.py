"""Exact decimal decoding of change-image values.

A decimal arrives either as a JSON number or as ``{"scale": s, "value": b}``
where ``b`` is base64 of a big-endian two's-complement integer.  The bytes are
read as hex, extended with their sign to 128 bits and converted in two 64-bit
halves with ``conv``; the scale is applied to the integer's text.  Nothing passes
through binary floating point or a division.  The expressions are generated as SQL
text and built JVM-side in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALED = "struct<scale:string,value:string>"
_TWO_64 = "CAST('18446744073709551616' AS DECIMAL(38,0))"


def unscaled_sql(b64: str) -> str:
    """SQL: signed integer from base64 big-endian two's-complement bytes (NULL beyond 16 bytes or 38 digits)."""
    h = f"hex(unbase64({b64}))"
    padded = f"lpad({h}, 32, CASE WHEN {h} < '8' THEN '0' ELSE 'F' END)"
    high = f"CAST(conv(substring({padded}, 1, 16), 16, -10) AS DECIMAL(38,0))"
    low = f"CAST(conv(substring({padded}, 17, 16), 16, 10) AS DECIMAL(38,0))"
    return f"CASE WHEN length({h}) BETWEEN 1 AND 32 THEN try_add(try_multiply({high}, {_TWO_64}), {low}) END"


def decode_decimal_sql(x: str, precision: int = 18, scale: int = 2) -> str:
    """SQL decoding a JSON number text or a scaled base64 object text ``x``; else NULL."""
    target = f"DECIMAL({precision},{scale})"
    t = f"trim({x})"
    obj = f"from_json(CASE WHEN startswith({t}, '{{') THEN {t} END, '{_SCALED}')"
    digits = f"concat({unscaled_sql(obj + '.value')}, 'E', -CAST({obj}.scale AS INT))"
    from_object = f"TRY_CAST({digits} AS {target})"
    return f"CASE WHEN startswith({t}, '{{') THEN {from_object} ELSE TRY_CAST({t} AS {target}) END"


def decode_decimal(name: str, precision: int = 18, scale: int = 2) -> Column:
    """Decode the text column ``name`` to ``decimal(precision, scale)``."""
    return F.expr(decode_decimal_sql(f"`{name}`", precision, scale))


def fits_decimal_sql(value_sql: str, precision: int, scale: int) -> str:
    return f"(TRY_CAST({value_sql} AS DECIMAL({precision},{scale})) IS NOT NULL)"
