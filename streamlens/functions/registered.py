"""User functions registered by name for SQL and column use.

All are SQL functions defined by native expressions, so Catalyst inlines
them into generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Java's String.hashCode over UTF-16 code units (h = 31*h + unit), times a
# factor, both wrapped to signed 32 bits.  The string is encoded once, as `b`.  Computed in bigint modulo 2^32 so
# that ANSI overflow checks never trigger.
JAVA_HASH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION java_string_hash(s STRING, factor INT)
RETURNS INT
RETURN CAST(
  pmod(
    (CASE WHEN s = '' THEN 0L ELSE transform(array(encode(s, 'UTF-16BE')), b -> aggregate(
       sequence(1, octet_length(b) div 2),
       0L,
       (h, i) -> pmod(h * 31 + CAST(conv(hex(substr(b, 2 * i - 1, 2)), 16, 10) AS BIGINT), 4294967296L)))[0] END) * CAST(factor AS BIGINT) + 2147483648L,
    4294967296L) - 2147483648L
  AS INT)
"""

# Java-style split of a string at a one-character separator into
# (pos, word, length) rows: trailing empty pieces dropped, "" gives one empty
# piece, a string of separators gives none; length counts UTF-16 units.
SPLIT_PIECES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_pieces(s STRING, sep STRING)
RETURNS TABLE(pos INT, word STRING, length INT)
RETURN SELECT pos, word, CAST(octet_length(encode(word, 'UTF-16BE')) div 2 AS INT) AS length
FROM (SELECT posexplode(
  CASE
    WHEN s = '' THEN array('')
    WHEN regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>)
    ELSE split(regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), ''), concat('\\\\Q', sep, '\\\\E'), -1)
  END) AS (pos, word))
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``java_string_hash`` and ``split_pieces`` in the session."""
    spark.sql(JAVA_HASH_SQL)
    spark.sql(SPLIT_PIECES_SQL)


def java_string_hash(s: Column | str, factor: int = 23) -> Column:
    """Column form of the registered ``java_string_hash`` function."""
    col = F.col(s) if isinstance(s, str) else s
    return F.call_function("java_string_hash", col, F.lit(factor))
