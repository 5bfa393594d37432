"""Text cleaning and currency label coding.

Labels arrive as free text in Latin and Persian script, padded with any kind of
white space, and with look-alike letters (Arabic yeh U+064A against Persian yeh
U+06CC) that compare unequal. Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency label -> currency code, exactly as the published reporting system
# codes them: 17 distinct labels for 9 codes ('101' to '109'). Matching is exact
# and case-sensitive. Letters that look alike are different keys: the rial label
# uses Arabic yeh U+064A, the dinar label Persian yeh U+06CC, and the long dollar
# label Arabic kaf U+0643.
CURRENCY_ALIASES: dict[str, str] = {
    "دینار": "107",  # dinar (Persian yeh)
    "افغاني": "103",  # afghani
    "دلار امريكا": "101",  # US dollar
    "ريال": "108",  # rial (Arabic yeh)
    "يورو": "102",  # euro
    "روبل": "106",  # rouble
    "dolar": "101",
    "دلار": "101",  # dollar
    "Afghani": "103",
    "IraqiDinar": "107",
    "USD": "101",
    "Rial": "108",
    "Euro": "102",
    "RUB": "106",
    "Dirham": "109",
    "TL": "104",
    "CAD": "105",
}

# The rial word as the invoice systems write it (Arabic yeh). A line whose label
# contains it, or has no label, is booked in rials.
RIAL_WORD = "ريال"

_ARABIC_YEH, _PERSIAN_YEH = "ي", "ی"
_ARABIC_KAF, _PERSIAN_KAF = "ك", "ک"

# Unicode white space at either end. ``trim`` only removes spaces, so tabs and
# no-break spaces would survive it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space of any kind from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def alias_map(aliases: dict[str, str] | None = None) -> Column:
    """The alias table as a literal map column (built from a dict, so no duplicate keys)."""
    table = CURRENCY_ALIASES if aliases is None else aliases
    items: list[Column] = []
    for label, code in table.items():
        items += [F.lit(label), F.lit(code)]
    return F.create_map(*items)


def currency_code(
    label: Column | str,
    *,
    trim: bool = False,
    default: str | None = None,
    aliases: dict[str, str] | None = None,
) -> Column:
    """Map a raw label to its code; an unknown label gives ``default`` (NULL by default)."""
    key = strip_text(label) if trim else _col(label)
    code = F.try_element_at(alias_map(aliases), key)
    return code if default is None else F.coalesce(code, F.lit(default))


def is_rial(label: Column | str) -> Column:
    """True when the label contains the rial word or is NULL."""
    c = _col(label)
    return c.isNull() | c.contains(RIAL_WORD)


def native_amount(label: Column | str, net: Column | str, real: Column | str) -> Column:
    """The rial amount for rial (or unlabelled) lines, else the amount in the line's currency."""
    return F.when(is_rial(label), _col(net)).otherwise(_col(real))


def normalise_name(c: Column | str) -> Column:
    """Persian spelling (yeh, kaf) and no surrounding white space."""
    fixed = F.translate(_col(c), _ARABIC_YEH + _ARABIC_KAF, _PERSIAN_YEH + _PERSIAN_KAF)
    return strip_text(fixed)


def default_if_blank(c: Column | str, value) -> Column:
    """Replace NULL and the blank value of the column's type ('' or 0) by ``value``."""
    col = _col(c)
    blank = F.lit("") if isinstance(value, str) else F.lit(0)
    return F.coalesce(F.nullif(col, blank), F.lit(value))
