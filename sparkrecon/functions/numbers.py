"""Money arithmetic: rounding rules, unit scaling and parsing amounts from text.

Money is exact ``decimal``. Three rounding rules are used at fixed grains and
must not be mixed up: half away from zero (SQL ``ROUND``), half to even
(spreadsheet and pandas style) and truncation toward zero (integer cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_text

MONEY = "decimal(24,4)"
WIDE_MONEY = "decimal(38,4)"
WIDE_USD = "decimal(38,6)"
RATE = "decimal(18,10)"
MILLION = 1_000_000

# Persian (U+06F0-U+06F9) and Arabic-Indic (U+0660-U+0669) digits, each read as
# the ASCII digit of the same value.
_EASTERN_DIGITS = "".join(chr(0x06F0 + i) for i in range(10)) + "".join(
    chr(0x0660 + i) for i in range(10)
)
_ASCII_DIGITS = "0123456789" * 2

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE_KEY_TEXT = r"^([0-9]{8})(\.0)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """SQL ``ROUND``: 2.5 gives 3 and -2.5 gives -3."""
    return F.round(_col(c), scale)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Banker's rounding: 2.5 gives 2 and 3.5 gives 4."""
    return F.bround(_col(c), scale)


def truncate_amount(c: Column | str) -> Column:
    """Whole part toward zero: 2.9 gives 2 and -2.9 gives -2. Decimals of any size keep all digits."""
    return F.when(_col(c) < 0, F.ceil(_col(c))).otherwise(F.floor(_col(c)))


def to_millions(c: Column | str) -> Column:
    """Exact division by one million.

    The amount is narrowed to ``decimal(30,4)`` first so that the quotient is
    ``decimal(38,12)`` and keeps every digit; a wider type would make Spark cut
    the quotient to 6 decimals, which can move a later rounding.
    """
    return _col(c).cast("decimal(30,4)") / F.lit(MILLION).cast("decimal(7,0)")


def money_from_double(c: Column | str) -> Column:
    """A workbook float rounded half away to 4 decimals as exact money."""
    return _col(c).try_cast(WIDE_MONEY)


def signed_by_type(
    amount: Column | str,
    type_col: Column | str,
    plus: int = 2,
    minus: int = 3,
) -> Column:
    """Amount for sales, negated for returns, 0 for other types and NULL amounts."""
    a, t = _col(amount), _col(type_col)
    return F.when(t == plus, F.coalesce(a, F.lit(0))).when(
        t == minus, -F.coalesce(a, F.lit(0))
    ).otherwise(F.lit(0))


def parse_amount(text: Column | str) -> Column:
    """Amount text to ``decimal(24,4)``, NULL when it does not parse.

    The text is trimmed of white space, Persian and Arabic-Indic digits are read
    as ASCII, and thousands commas are dropped. What remains must be an optional
    minus, digits and an optional fraction; the value is rounded half away to 4
    decimals. Anything else (``n/a``, ``-``, ``1.2.3``, ``''``) gives NULL.
    """
    cleaned = F.regexp_replace(
        F.translate(strip_text(text), _EASTERN_DIGITS, _ASCII_DIGITS), ",", ""
    )
    # A cast to fewer decimals rounds half away from zero.
    value = cleaned.try_cast(WIDE_MONEY).try_cast(MONEY)
    return F.when(cleaned.rlike(_PLAIN_NUMBER), value)


def parse_date_key(text: Column | str) -> Column:
    """Date text to a ``YYYYMMDD`` integer: exactly 8 ASCII digits, optionally ``.0``."""
    cleaned = strip_text(text)
    return F.when(
        cleaned.rlike(_DATE_KEY_TEXT),
        F.regexp_extract(cleaned, _DATE_KEY_TEXT, 1).cast("int"),
    )


def parse_amount_lenient(text: Column | str) -> Column:
    """Amount text to a whole number the forgiving way; junk gives 0.

    Digits are normalised as in :func:`parse_amount`, then every character but
    digits, ``.`` and ``-`` is removed, the rest is parsed, and the value is
    rounded half to even. Text that still does not parse (``1.2.3``) gives 0.
    """
    digits = F.translate(_col(text), _EASTERN_DIGITS, _ASCII_DIGITS)
    kept = F.regexp_replace(digits, r"[^0-9.\-]", "")
    value = kept.try_cast("decimal(38,10)")
    return F.coalesce(F.bround(value, 0).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))


def difference(published: Column | str, recomputed: Column | str) -> Column:
    """Published minus recomputed (positive means over-reported)."""
    return _col(published) - _col(recomputed)
