"""String helpers that reproduce Java string semantics with Spark built-ins."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(s: Column | str, separator: str) -> Column:
    """Split like Java's ``String.split(regex)``.

    ``separator`` is a single literal character.  Trailing empty pieces are
    removed, leading and inner ones stay, an empty string gives ``[""]`` and
    a string made only of separators gives ``[]``.
    """
    s = _col(s)
    sep = re.escape(separator)
    stripped = F.regexp_replace(s, f"(?:{sep})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def java_double_text(x: Column | str) -> Column:
    """A double as Java's ``Double.toString`` writes it; null as ``null``.

    Spark's cast to string already uses Java's rules: at least one decimal,
    shortest round-trip digits, scientific form outside [0.001, 10^7), NaN.
    """
    return F.coalesce(_col(x).cast("string"), F.lit("null"))


def java_long_text(x: Column | str) -> Column:
    """A long as plain digits; null as ``null``."""
    return F.coalesce(_col(x).cast("string"), F.lit("null"))


def render_reading(id_col: Column | str, ts_col: Column | str, temp_col: Column | str) -> Column:
    """The display form ``SensorReading(<id>, <timestamp>, <temperature>)``."""
    return F.concat(
        F.lit("SensorReading("),
        F.coalesce(_col(id_col), F.lit("null")),
        F.lit(", "),
        java_long_text(ts_col),
        F.lit(", "),
        java_double_text(temp_col),
        F.lit(")"),
    )
