"""Lenient text-to-type conversion of raw chart values.

The rules do not depend on the session's ANSI setting: a malformed value
becomes null instead of raising, and text that a cast would read more
leniently than the rules is checked first.

- integers: trimmed, optional sign, digits with an optional fraction that is
  truncated toward zero (``'123.0'`` 123, ``'-1.9'`` -1, ``'.5'`` 0); out of
  64-bit range is null;
- doubles: decimal or exponent text, or ``NaN``;
- booleans: true/false/t/f/yes/no/y/n/1/0 in any case;
- dates: ``yyyy``, ``yyyy-mm`` or ``yyyy-mm-dd`` (missing parts are 1),
  impossible days are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^([+-]?)(\d*)(\.\d*)?$"
# Letters of what the cast reads beyond decimal text: infinity, hexadecimal numbers and type suffixes.
_NOT_DECIMAL = r"[dDfFxX]"
_DATE = r"^[\x00-\x20]*\d{4}(-\d{2}(-\d{2})?)?[\x00-\x20]*$"


def trimmed(c: Column) -> Column:
    """Text without leading and trailing white space and control characters."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def to_long(c: Column) -> Column:
    """Plain integers by a direct cast; only other text is taken apart."""
    t = trimmed(c)
    ok = t.rlike(_INTEGER) & t.rlike(r"[0-9.]")
    whole = F.concat(F.regexp_extract(t, _INTEGER, 1), F.lit("0"), F.regexp_extract(t, _INTEGER, 2))
    return F.coalesce(c.try_cast("bigint"), F.when(ok, whole.try_cast("bigint")))


def to_double(c: Column) -> Column:
    return F.when(~c.rlike(_NOT_DECIMAL), c.try_cast("double"))


def to_boolean(c: Column) -> Column:
    return c.try_cast("boolean")


def to_date(c: Column) -> Column:
    return F.when(c.rlike(_DATE), c.try_cast("date"))


def convert(c: Column, dtype: T.DataType) -> Column:
    """Convert raw text to ``dtype`` by the rules above; strings pass as is."""
    if isinstance(dtype, T.LongType):
        return to_long(c)
    if isinstance(dtype, T.DoubleType):
        return to_double(c)
    if isinstance(dtype, T.BooleanType):
        return to_boolean(c)
    if isinstance(dtype, T.DateType):
        return to_date(c)
    return c.cast(dtype)


def is_blank(c: Column) -> Column:
    """Null, or nothing but white space."""
    return c.isNull() | (trimmed(c) == "")
