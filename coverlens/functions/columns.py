"""Scalar column expressions: flags, ratios, bands, text cleaning and report formatting.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation and works with ANSI mode on.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coverlens import config

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def presence_flag(c: ColumnOrName) -> Column:
    """1 when the value is present (an empty string counts as present), else 0."""
    return _col(c).isNotNull().cast("int")


def strip_ws(c: ColumnOrName) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks) from text."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalise_key(c: ColumnOrName) -> Column:
    """Comparison key for a name typed by hand: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits and nothing else (null when null)."""
    return _col(c).rlike(r"^[0-9]+$")


def parse_count(c: ColumnOrName) -> Column:
    """Parse a hand-typed count such as ``' 1,234 '`` or ``'12.0'``.

    Trims the text; the null tokens of ``config.NULL_TOKENS`` (any case) give null;
    thousands commas are removed; a whole number optionally followed by ``.0`` gives
    that number; anything else (or a number too large for a long) gives null.
    """
    text = F.regexp_replace(strip_ws(c), ",", "")
    tokens = [F.lit(t) for t in config.NULL_TOKENS]
    whole = F.regexp_extract(text, r"^([0-9]+)(\.0)?$", 1)
    return (
        F.when(_col(c).isNull() | F.lower(strip_ws(c)).isin(*tokens), F.lit(None).cast("bigint"))
        .when(whole != "", whole.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double; null when den is null or 0 (never infinity or NaN)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, 0 when den is 0 or null."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def float_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """IEEE division as a spreadsheet would do it: x/0 is +/-Infinity and 0/0 is NaN.

    Null stays null. Used only where a legacy report's numbers must be reproduced.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & ((n == 0) | F.isnan(n)), F.lit(float("nan")))
        .when((d == 0) & (n > 0), F.lit(float("inf")))
        .when(d == 0, F.lit(float("-inf")))
        .otherwise(n / d)
    )


def replace_non_finite(c: ColumnOrName, value: float = 0.0, nan: bool = True) -> Column:
    """Replace +Infinity (and NaN when ``nan``) with ``value``; null stays null."""
    x = _col(c)
    cond = x == F.lit(float("inf"))
    if nan:
        cond = cond | F.isnan(x)
    return F.when(x.isNotNull() & cond, F.lit(value)).otherwise(x)


def shortfall(target: ColumnOrName, actual: ColumnOrName) -> Column:
    """target - actual; may be negative; null when either side is null."""
    return _col(target) - _col(actual)


def band(c: ColumnOrName, bands: Iterable[tuple[float, float, str]] = config.COVERAGE_BANDS) -> Column:
    """Label of the right-closed interval (low, high] holding the value; null outside all.

    NaN, infinities and null fall in no band.
    """
    x = _col(c)
    expr = None
    for low, high, label in bands:
        cond = (x > F.lit(low)) & (x <= F.lit(high)) & ~F.isnan(x)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def code_prefix(c: ColumnOrName, n: int = 4) -> Column:
    """First ``n`` characters of a code, as text."""
    return F.substring(_col(c).cast("string"), 1, n)


def format_thousands(c: ColumnOrName) -> Column:
    """Render a number as a whole number with a comma every three digits: 1234 -> '1,234'."""
    return F.format_number(_col(c).cast("double"), 0)


def format_percent(c: ColumnOrName) -> Column:
    """Render a fraction as a percentage with one decimal: 0.1944 -> '19.4%'; NaN -> 'nan%'."""
    x = _col(c).cast("double")
    digits = F.regexp_replace(F.format_number(x * F.lit(100.0), 1), ",", "")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan%"))
        .when(x == F.lit(float("inf")), F.lit("inf%"))
        .otherwise(F.concat(digits, F.lit("%")))
    )


def date_stamp(c: ColumnOrName) -> Column:
    """Render a date as two-digit day, underscore, English month abbreviation: '07_Jan'."""
    return F.date_format(_col(c), "dd_MMM")


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name; Spark has no built-in for it, so this runs vectorised via Arrow."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalise_person_name(c: ColumnOrName) -> Column:
    """Name key for matching persons: Unicode NFC, trimmed, inner white space collapsed, lower-cased."""
    collapsed = F.regexp_replace(strip_ws(_nfc(_col(c))), r"\s+", " ")
    return F.lower(collapsed)
