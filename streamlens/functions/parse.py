"""The sensor-line parse rule as one struct-valued column expression.

A line parses when, split at every comma, it has at least three fields
(later fields are ignored).  The id is the first field exactly as written.
The timestamp (second field) and temperature (third field) are trimmed of
spaces, tabs and carriage returns; the timestamp must be an optionally
signed integer within bigint range, the temperature a decimal number with
optional sign and exponent, or ``NaN``.  Anything else is a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_FIELDS = "id string, timestamp bigint, temperature double"

_TRIM = r"^[ \t\r]+|[ \t\r]+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"


def parse_reading(text: Column) -> Column:
    """``struct<ok boolean, id string, timestamp bigint, temperature double>``.

    ``ok`` is false for a bad line (and null input); the other fields are
    null then.
    """
    fields = F.split(text, ",", -1)
    ts_txt = F.regexp_replace(F.get(fields, 1), _TRIM, "")
    temp_txt = F.regexp_replace(F.get(fields, 2), _TRIM, "")
    ts = F.when(ts_txt.rlike(_INTEGER), ts_txt.try_cast("bigint"))
    temp = F.when(temp_txt.rlike(_DECIMAL), temp_txt.try_cast("double"))
    ok = (
        text.isNotNull()
        & (F.size(fields) >= 3)
        & ts.isNotNull()
        & temp.isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.get(fields, 0)).alias("id"),
        F.when(ok, ts).alias("timestamp"),
        F.when(ok, temp).alias("temperature"),
    )


def decode_utf8(value: Column) -> Column:
    """Binary payload as text, or null when it is null or not valid UTF-8."""
    as_text = value.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)
