"""Date expressions: strict parsing of date text, ISO weeks, weekends and date keys."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws

DEFAULT_DATE_FORMAT = "yyyy-M-d"

# Digits each pattern letter run accepts: a single letter takes one or two digits,
# a doubled letter exactly two, and a year exactly as many as it is long.
_FIELD_DIGITS = {"M": (1, 2), "d": (1, 2), "H": (1, 2), "m": (1, 2), "s": (1, 2)}


def format_regex(fmt: str) -> str:
    """An anchored regular expression for the whole text a datetime pattern accepts.

    Spark's parser is lenient about field widths (``yyyy`` takes five digits, ``M``
    takes three), so the text is checked against this shape before parsing.
    """
    out = []
    for run in re.finditer(r"([A-Za-z])\1*|.", fmt):
        token = run.group(0)
        letter = token[0]
        if letter == "y":
            out.append(f"[0-9]{{{len(token)}}}")
        elif letter in _FIELD_DIGITS:
            lo, hi = _FIELD_DIGITS[letter] if len(token) == 1 else (len(token), len(token))
            out.append(f"[0-9]{{{lo},{hi}}}")
        elif letter.isalpha():
            raise ValueError(f"unsupported pattern letter {letter!r} in {fmt!r}")
        else:
            out.append(re.escape(token))
    return "^" + "".join(out) + "$"


def parse_date_text(col: Column | str, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """The date the whole text spells in ``fmt``; null for any other text or an
    impossible day. Surrounding spaces and trailing times are not accepted."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(format_regex(fmt)), F.try_to_date(c, fmt))


def iso_week(date_col: Column | str) -> Column:
    """ISO-8601 week number (1-53, weeks start on Monday); null for a null date."""
    return F.weekofyear(date_col)


def is_weekend(date_col: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise and for a null date."""
    return F.coalesce(F.dayofweek(date_col).isin(1, 7), F.lit(False))


_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _dateid_parts(s: Column) -> tuple[Column, Column]:
    """Integer and validity of an already stripped date-key text."""
    missing = s.isNull() | (s == "") | (F.lower(s) == "nan")
    numeric = s.rlike(_NUMBER)
    whole = F.substring_index(s, ".", 1)
    integer = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    value = F.when(~missing & numeric, integer)
    valid = missing | (numeric & value.isNotNull())
    return value, valid


def dateid_text_to_long(col: Column | str) -> tuple[Column, Column]:
    """Turn a date key delivered as text into ``(dateid bigint, valid boolean)``.

    Surrounding white space is ignored. Null, empty text and ``nan`` in any case mean
    a missing key: null and valid. A decimal number gives its integer part, truncated
    toward zero (``20250104.0`` gives 20250104). Any other text, or a number beyond the
    64-bit range, gives null and not valid.
    """
    return _dateid_parts(strip_ws(F.col(col) if isinstance(col, str) else col))


def with_dateid_as_long(df: DataFrame, column: str = "dateid", valid: str = "valid") -> DataFrame:
    """:func:`dateid_text_to_long` applied to a frame: ``column`` becomes the integer
    and ``valid`` is added. The text is stripped once into its own projection, so the
    white-space regular expression runs once per row however often it is used."""
    stripped = df.withColumn("_dateid_text", strip_ws(F.col(column)))
    value, ok = _dateid_parts(F.col("_dateid_text"))
    return stripped.withColumn(valid, ok).withColumn(column, value).drop("_dateid_text")


def dateid_to_day(col: Column | str) -> Column:
    """The calendar day a ``yyyymmdd`` key names; null when it names no real day."""
    key = F.col(col) if isinstance(col, str) else col
    return F.when(key.between(10000101, 99991231), F.try_to_date(key.cast("string"), "yyyyMMdd"))
