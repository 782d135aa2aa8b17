"""Reusable column rules of the cleansing layer.

Each function takes column names or Columns and returns a Column, so rules
compose inside one projection and stay inside whole-stage code generation.
None of them drops a row or needs a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Code tables of the source systems (code -> business value).
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"Male": "Male", "M": "Male", "Female": "Female", "F": "Female"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN = "N/A"


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_c(col))


def map_codes(
    col: ColumnOrName,
    mapping: Mapping[str, str],
    *,
    normalize: bool = False,
    default: str | Column | None = UNKNOWN,
    blank: str | None = None,
) -> Column:
    """Translate source codes to business values.

    ``normalize`` compares after trimming spaces and upper-casing; otherwise
    the match is exact.  ``blank`` (if given) is the value for NULL and ''.
    Unmatched values get ``default``: a literal, or a Column such as the
    input itself for pass-through.
    """
    src = _c(col)
    key = F.upper(F.trim(src)) if normalize else src
    expr = None
    if blank is not None:
        expr = F.when(src.isNull() | (src == ""), F.lit(blank))
    by_value: dict[str, list[str]] = {}
    for code, value in mapping.items():
        by_value.setdefault(value, []).append(code)
    for value, codes in by_value.items():
        cond = key.isin(*codes)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    other = default if isinstance(default, Column) else F.lit(default)
    return other if expr is None else expr.otherwise(other)


def key_prefix(col: ColumnOrName, width: int = 5) -> Column:
    """Category id: the first ``width`` characters of the trimmed key, '-' as '_'."""
    return F.translate(F.substring(F.trim(_c(col)), 1, width), "-", "_")


def key_suffix(col: ColumnOrName, start: int = 7) -> Column:
    """Product key: the trimmed key from character ``start`` on ('' if shorter)."""
    return F.substr(F.trim(_c(col)), F.lit(start))


def fill_missing(col: ColumnOrName, value) -> Column:
    return F.coalesce(_c(col), F.lit(value))


def as_date(col: ColumnOrName) -> Column:
    return _c(col).cast("date")


def _yyyymmdd_parts(src: Column) -> tuple[Column, Column, Column, Column]:
    """Split a YYYYMMDD integer into the date it spells and a validity flag.

    Pure integer arithmetic (no text parsing): the candidate is the first of
    the month plus ``day - 1`` days, and it is a calendar date exactly when
    its month is still the stated month.  The month passed to ``make_date``
    is clamped to 1..12, so nothing raises while the flag is computed.
    """
    year = F.floor(src / 10000).cast("int")
    month = (F.floor(src / 100) % 100).cast("int")
    day = (src % 100).cast("int")
    month_ok = (month >= 1) & (month <= 12)
    first = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    candidate = F.date_add(first, day - 1)
    valid = (src >= 10_000_000) & (src <= 99_999_999) & month_ok & (day >= 1) & (F.month(candidate) == month)
    return candidate, valid, year, month


def _eight_characters(src: Column) -> Column:
    """The decimal text of the integer is 8 characters long (a sign counts)."""
    return ((src >= 10_000_000) & (src <= 99_999_999)) | ((src >= -9_999_999) & (src <= -1_000_000))


def int_to_date(col: ColumnOrName, on_invalid: str = "error") -> Column:
    """Parse a YYYYMMDD integer.

    NULL, 0 and values whose decimal text is not 8 characters long give
    NULL.  An 8-character value that is no calendar date raises an error
    (``on_invalid='error'``, independent of ANSI mode) or gives NULL
    (``on_invalid='null'``).
    """
    src = _c(col)
    candidate, valid, _, _ = _yyyymmdd_parts(src)
    if on_invalid == "null":
        return F.when(valid, candidate)
    if on_invalid != "error":
        raise ValueError("on_invalid must be 'error' or 'null'")
    failure = F.raise_error(F.concat(F.lit("not a calendar date: "), src.cast("string"))).cast("date")
    return F.when(valid, candidate).when(_eight_characters(src), failure)


def is_calendar_yyyymmdd(col: ColumnOrName) -> Column:
    """True when the value is an 8-digit YYYYMMDD calendar date; NULL counts as False."""
    _, valid, _, _ = _yyyymmdd_parts(_c(col))
    return F.coalesce(valid, F.lit(False))


def repair_amount(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Line amount: quantity * |price| when the raw amount is NULL, <= 0 or
    differs from it.  A comparison with a NULL operand is unknown, so a
    positive amount then stays."""
    s, q, p = _c(sales), _c(quantity), _c(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repair_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price: a NULL or non-positive price becomes raw sales / quantity,
    truncated toward zero; NULL when the quantity is 0 or an operand is NULL.
    Reads raw values only, never the repaired amount."""
    s, q, p = _c(sales), _c(quantity), _c(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def drop_prefix(col: ColumnOrName, width: int = 3, only_if: str | None = None) -> Column:
    """Cut the first ``width`` characters.  By default every value is cut;
    with ``only_if`` only values starting with it (any letter case)."""
    src = _c(col)
    cut = F.substr(src, F.lit(width + 1))
    if only_if is None:
        return cut
    starts = F.upper(F.substring(src, 1, len(only_if))) == only_if.upper()
    return F.when(starts, F.substr(src, F.lit(len(only_if) + 1))).otherwise(src)


def null_if_future(col: ColumnOrName, as_of: dt.date | None = None) -> Column:
    """NULL for dates after ``as_of`` (default: today); the day itself stays."""
    limit = F.current_date() if as_of is None else F.lit(as_of)
    src = _c(col)
    return F.when(src <= limit, src)


def remove_chars(col: ColumnOrName, chars: str) -> Column:
    return F.translate(_c(col), chars, "")


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is the unknown marker; then the fallback."""
    p = _c(primary)
    return F.when(p == unknown, _c(fallback)).otherwise(p)


def decode_marital_status(col: ColumnOrName) -> Column:
    return map_codes(col, MARITAL_STATUS_CODES, normalize=True)


def decode_crm_gender(col: ColumnOrName) -> Column:
    return map_codes(col, CRM_GENDER_CODES, normalize=True)


def decode_product_line(col: ColumnOrName) -> Column:
    return map_codes(col, PRODUCT_LINE_CODES, normalize=True)


def standardize_erp_gender(col: ColumnOrName) -> Column:
    return map_codes(col, ERP_GENDER_CODES)


def standardize_country(col: ColumnOrName) -> Column:
    return map_codes(col, COUNTRY_CODES, default=_c(col), blank=UNKNOWN)


__all__ = [
    "MARITAL_STATUS_CODES", "CRM_GENDER_CODES", "PRODUCT_LINE_CODES", "ERP_GENDER_CODES",
    "COUNTRY_CODES", "UNKNOWN", "trim_spaces", "map_codes", "key_prefix", "key_suffix",
    "fill_missing", "as_date", "int_to_date", "is_calendar_yyyymmdd", "repair_amount",
    "repair_price", "drop_prefix", "null_if_future", "remove_chars", "prefer_source",
    "decode_marital_status", "decode_crm_gender", "decode_product_line",
    "standardize_erp_gender", "standardize_country",
]
