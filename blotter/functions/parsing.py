"""Column expressions that read the raw text of the incident feed.

Every parser here is a native Spark expression, so it stays inside
whole-stage code generation and can be pushed through Catalyst like any
built-in function.  Nothing is evaluated in Python.

"Blank" text throughout means null, empty, or made only of spaces, tabs,
carriage returns and line feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions shared by the parsers (Java and RE2 compatible).  `\z`
# anchors at the very end: Java's `$` would also match before a final line feed.
BLANK_PATTERN = r"^[ \t\r\n]*\z"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
# A base-10 integer with an optional sign.
INTEGER_TEXT = r"[+-]?[0-9]+"
# The number inside optional spaces and tabs, captured as group 1.
DECIMAL_FIELD = r"^[ \t]*(" + DECIMAL_TEXT + r")[ \t]*\z"
INTEGER_FIELD = r"^[ \t]*(" + INTEGER_TEXT + r")[ \t]*\z"
# month/day/four-digit year, one or two digits for month and day, nothing around it.
MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A time of day written HH:mm:ss or HHmm, hours 00-23.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
COMPACT_CLOCK_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"

# Sentinel written for a blank coordinate or date, as the keyed table stores it.
MISSING_COORDINATE = -1.0
MISSING_YEAR = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only spaces, tabs, CR or LF."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def read_decimal(c: Column | str) -> Column:
    """Read text, less outer spaces and tabs, as a double; null when it is not a decimal number.

    One anchored pattern both trims and validates, so the text is scanned once
    and the expression stays small inside larger ones.
    """
    return F.nullif(F.regexp_extract(_col(c), DECIMAL_FIELD, 1), F.lit("")).try_cast("double")


def read_integer(c: Column | str) -> Column:
    """Read text, less outer spaces and tabs, as a 32-bit integer; null when it is not one."""
    return F.nullif(F.regexp_extract(_col(c), INTEGER_FIELD, 1), F.lit("")).try_cast("int")


def _coordinate_field(c: Column | str, position: int) -> Column:
    stripped = F.translate(_col(c), "()", "")
    return F.get(F.split(stripped, ",", -1), position - 1)


def _coordinate(c: Column | str, position: int, missing, strict: bool) -> Column:
    c = _col(c)
    value = read_decimal(_coordinate_field(c, position))
    if strict:
        value = F.when(value.isNull(), F.raise_error(F.concat(F.lit("unreadable coordinate: "), c))).otherwise(value)
    missing_value = F.lit(missing).cast("double") if missing is not None else F.lit(None).cast("double")
    return F.when(is_blank(c), missing_value).otherwise(value)


def parse_latitude(c: Column | str, missing: float | None = MISSING_COORDINATE, strict: bool = False) -> Column:
    """Latitude from `(lat, lon)` text.

    Parentheses are removed wherever they are, the text is split on commas and
    field 1 is trimmed and read as a decimal.  Blank text gives `missing`
    (-1.0 by default); unreadable text gives null, or fails the query when
    `strict` is set.
    """
    return _coordinate(c, 1, missing, strict)


def parse_longitude(c: Column | str, missing: float | None = MISSING_COORDINATE, strict: bool = False) -> Column:
    """Longitude from `(lat, lon)` text: field 2, with the rules of `parse_latitude`."""
    return _coordinate(c, 2, missing, strict)


def incident_year(c: Column | str, strict: bool = False) -> Column:
    """Year field of a month/day/year text, without checking the date.

    Blank text gives -1.  Otherwise the third '/'-separated field, trimmed of
    spaces and tabs, is read as an integer; null when it is missing or not a
    number (or a failure when `strict` is set).
    """
    c = _col(c)
    value = read_integer(F.get(F.split(c, "/", -1), 2))
    if strict:
        value = F.when(value.isNull(), F.raise_error(F.concat(F.lit("unreadable year: "), c))).otherwise(value)
    return F.when(is_blank(c), F.lit(MISSING_YEAR)).otherwise(value)


def parse_crime_day(c: Column | str) -> Column:
    """Calendar day written as month/day/four-digit year, or null.

    Month and day take one or two digits.  Surrounding spaces, times, other
    layouts and days that do not exist (2/30, 13/7) give null.
    """
    c = _col(c)
    return F.when(c.rlike(MONTH_DAY_YEAR_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def crime_hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of a time written exactly `HH:mm:ss` or `HHmm`, else null."""
    c = _col(c)
    readable = c.rlike(CLOCK_PATTERN) | c.rlike(COMPACT_CLOCK_PATTERN)
    return F.when(readable, F.substring(c, 1, 2).cast("int"))


def crime_hour(date_text: Column | str, time_text: Column | str) -> Column:
    """Start of the hour an incident happened in, as TIMESTAMP_NTZ, or null."""
    day = parse_crime_day(date_text)
    hour = crime_hour_of_day(time_text)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def iso_day_key(ts: Column | str) -> Column:
    """A day's timestamp as the text key 'yyyy-MM-dd HH:mm:ss' (midnight for a day)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def day_from_key(key: Column | str) -> Column:
    """The calendar day back from an `iso_day_key` text."""
    return F.to_date(_col(key), "yyyy-MM-dd HH:mm:ss")


def label_game_location(opponent: Column | str) -> Column:
    """'AWAY' when the opponent text starts with lower-case 'at', else 'HOME'; null stays null."""
    o = _col(opponent)
    return F.when(o.startswith("at"), F.lit("AWAY")).when(o.isNotNull(), F.lit("HOME"))


def leading_integer(c: Column | str) -> Column:
    """The integer at the start of a text such as a game number '12-II', or null."""
    digits = F.regexp_extract(_col(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def uuid_text_from_hex(hex32: Column) -> Column:
    """Lay a 32-character hex digest out as 8-4-4-4-12 groups."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def content_fingerprint(columns: list[str]) -> Column:
    """Unambiguous text of a row's values: JSON of the values with nulls kept.

    Two rows get the same fingerprint exactly when they are equal in all the
    given columns, nulls equal to nulls.
    """
    return F.to_json(F.array(*[F.col(c) for c in columns]))


def content_digest(columns: list[str]) -> Column:
    """The 16-byte MD5 of a row's fingerprint, for grouping and storing contents at a fixed size."""
    return F.unhex(F.md5(content_fingerprint(columns)))


def content_id(columns: list[str], occurrence: Column) -> Column:
    """Repeatable UUID-shaped id from row content and its occurrence number.

    The id is the MD5 of the row's fingerprint and the occurrence number, so
    equal rows get different ids and a reload gives every row the same id.
    """
    return uuid_text_from_hex(F.md5(F.concat_ws("#", content_fingerprint(columns), occurrence.cast("string"))))
