"""The feed parsers as session SQL functions.

`latitude(text)`, `longitude(text)` and `incident_year(text)` are SQL
functions with SQL bodies, so Catalyst inlines them into the query plan like
built-in expressions (no Python worker is involved).  The year parser is not
called `year`, which would hide Spark's built-in for the session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.functions.parsing import BLANK_PATTERN, DECIMAL_FIELD, INTEGER_FIELD



def _literal(pattern: str) -> str:
    """A regular expression as a SQL string literal (backslashes escaped for the SQL parser)."""
    return "'" + pattern.replace("\\", "\\\\") + "'"


def _blank(v: str) -> str:
    return f"({v} IS NULL OR {v} RLIKE {_literal(BLANK_PATTERN)})"


def _number(field: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({field}, {_literal(pattern)}, 1), '') AS {sql_type})"


def _coordinate_body(position: int) -> str:
    field = f"get(split(translate(v, '()', ''), ',', -1), {position - 1})"
    return f"CASE WHEN {_blank('v')} THEN -1.0D ELSE {_number(field, DECIMAL_FIELD, 'DOUBLE')} END"


def _year_body() -> str:
    field = "get(split(v, '/', -1), 2)"
    return f"CASE WHEN {_blank('v')} THEN -1 ELSE {_number(field, INTEGER_FIELD, 'INT')} END"


# SQL definitions of the parsers: name -> (return type, body over argument v).
SQL_FUNCTIONS = {
    "latitude": ("DOUBLE", _coordinate_body(1)),
    "longitude": ("DOUBLE", _coordinate_body(2)),
    "incident_year": ("INT", _year_body()),
}


def register_parsers(spark: SparkSession) -> list[str]:
    """Create the parser functions as temporary SQL functions of the session."""
    for name, (returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(v STRING) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
