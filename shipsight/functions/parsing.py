"""Parsing of the feeds' date and time texts, JVM-side and independent of session settings.

The feeds write dates as year-month-day and scan times as year-month-day
hour:minute:second, with unpadded fields now and then and junk elsewhere. Both
parsers check the shape with a regular expression, then cast the text with
``try_cast``, which yields NULL for impossible calendar values (February 30th, hour
24, second 60). This avoids datetime-pattern parsing, whose outcome depends on the
session's parser policy and ANSI mode, and matches one pattern per text: picking out the
parts with six more costs several times as much as everything else done with a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Four-digit year, one or two digit month and day. \z ends the text; $ would let a line break follow.
DATE_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# Four-digit year; one or two digit month, day and hour; two-digit minute and second.
TIMESTAMP_TEXT = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}\z"


def date_from_text(text: Column) -> Column:
    """DATE from year-month-day text; NULL for any other text or an impossible date."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def timestamp_from_text(text: Column) -> Column:
    """TIMESTAMP_NTZ from year-month-day hour:minute:second text; NULL otherwise."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def unparseable(text: Column, parsed: Column) -> Column:
    """True where the text is present but did not parse."""
    return text.isNotNull() & parsed.isNull()


def parse_date_column(df: DataFrame, name: str) -> Column:
    """The column as a DATE: text is parsed, an already typed DATE passes through."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, T.StringType):
        return date_from_text(F.col(name))
    raise TypeError(f"column {name} has type {dtype.simpleString()}, expected string or date")


def parse_timestamp_column(df: DataFrame, name: str) -> Column:
    """The column as TIMESTAMP_NTZ: text is parsed, a typed timestamp passes through."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.col(name).cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return timestamp_from_text(F.col(name))
    raise TypeError(f"column {name} has type {dtype.simpleString()}, expected string or timestamp")
