"""Typing of landing text into bronze values, as JVM-side column expressions.

Landing exports carry every field as text. Each parser accepts exactly one
documented spelling per type and yields NULL for anything else (lenient mode),
so a stray ``N/A`` or ``si`` never fails a nightly load. Strict mode wraps the
same parser and raises as soon as a non-empty value does not parse, which is
how a plain SQL ``CAST`` behaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings accepted for booleans, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?$")


# ASCII white space trimmed around typed values.
WHITE_SPACE = " \t\n\r\f\u000b"


def _trimmed(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_text(text: Column) -> Column:
    """Strings are copied exactly, except that an empty field means NULL."""
    return F.when(text != "", text)


def parse_int(text: Column) -> Column:
    """Optional sign and decimal digits within the 32-bit range, else NULL."""
    t = _trimmed(text)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Decimal number with optional exponent, or NaN / Infinity in any case."""
    t = _trimmed(text)
    low = F.lower(t)
    return (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == "-infinity", F.lit(float("-inf")))
        .when(t.rlike(_DOUBLE_PATTERN), t.try_cast("double"))
    )


def parse_boolean(text: Column) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case; anything else is NULL."""
    low = F.lower(_trimmed(text))
    return (F.when(low.isin(*TRUE_WORDS), F.lit(True))
            .when(low.isin(*FALSE_WORDS), F.lit(False)))


def parse_timestamp(text: Column) -> Column:
    """Date and time separated by a space or 'T', optional fraction, read as UTC.

    The explicit ``Z`` suffix pins the instant to UTC whatever the session
    time zone is, and an impossible date such as Feb 30 gives NULL.
    """
    t = _trimmed(text)
    # A time given to the minute gets ':00' so the zone suffix parses.
    full = F.when(F.length(t) == 16, F.concat(t, F.lit(":00"))).otherwise(t)
    return F.when(t.rlike(_TIMESTAMP_PATTERN),
                  F.concat(full, F.lit("Z")).try_cast("timestamp"))


_PARSERS = {
    "string": parse_text,
    "int": parse_int,
    "double": parse_double,
    "boolean": parse_boolean,
    "timestamp": parse_timestamp,
}


def typed(name: str, kind: str, strict: bool = False) -> Column:
    """Typed bronze value of landing column ``name``.

    In strict mode a non-empty value that does not parse raises an error and
    fails the job instead of becoming NULL.
    """
    raw = F.col(name)
    value = _PARSERS[kind](raw)
    if strict and kind != "string":
        bad = raw.isNotNull() & (_trimmed(raw) != "") & value.isNull()
        value = F.when(bad, F.raise_error(F.concat(
            F.lit(f"bronze column {name} cannot be typed as {kind}: "), raw))
        ).otherwise(value)
    return value.cast(kind).alias(name)
