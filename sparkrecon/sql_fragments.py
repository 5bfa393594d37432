"""Reference SQL fragments (DuckDB dialect) used to state what the queries return.

The jobs never run this SQL; tests run it with DuckDB over the same Parquet
tables and compare the answers with the Spark results. Fragments here are the
pieces several statements share: parsing ledger text, conforming workbook rows
and coding currency labels.
"""

from __future__ import annotations

from .functions.text import CURRENCY_ALIASES, RIAL_WORD

# Unicode White_Space code points, as Java's (?U)\s matches them.
_WHITE_SPACE = [0x9, 0xA, 0xB, 0xC, 0xD, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "(" + " || ".join(f"chr({c})" for c in _WHITE_SPACE) + ")"

_EASTERN = "(" + " || ".join(f"chr({c})" for c in [*range(0x06F0, 0x06FA), *range(0x0660, 0x066A)]) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WHITE_SPACE})"


def parse_amount(expr: str) -> str:
    cleaned = f"replace(translate({strip(expr)}, {_EASTERN}, '01234567890123456789'), ',', '')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST({cleaned} AS DECIMAL(38,4)) END"
    )


def parse_date(expr: str) -> str:
    s = strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{8}}(\\.0)?') THEN CAST(substr({s}, 1, 8) AS INTEGER) END"


RIAL = f"'{RIAL_WORD}'"

ALIASES = (
    "(VALUES "
    + ", ".join(f"('{label}', '{code}')" for label, code in CURRENCY_ALIASES.items())
    + ") AS aliases(label, code)"
)


def code_of(label_expr: str) -> str:
    """Scalar subquery coding a label exactly through the alias table."""
    return f"(SELECT code FROM {ALIASES} WHERE label = {label_expr})"


LEDGER_TYPED = f"""
ledger_typed AS (
  SELECT row_no, table_info, company_code,
         {parse_date('main_date')} AS date_key,
         {parse_date('main_date')} // 100 AS year_month,
         currency_desc,
         {parse_amount('net_amount')} AS net_amount,
         {parse_amount('real_amount')} AS real_amount
  FROM ledger_rows
)"""

SHEET_TYPED = """
sheet_typed AS (
  SELECT row_no, company_code, main_date AS date_key, main_date // 100 AS year_month,
         flag_in_out AS sale_type, currency_desc,
         CAST(amount_net AS DECIMAL(38,4)) AS net_amount,
         CAST(real_amount AS DECIMAL(38,4)) AS real_amount
  FROM sheet_rows
)"""

RATES_CHECKED = """
rates AS (
  SELECT year_month, currency_code, min(usd_rate) AS usd_rate
  FROM usd_rates GROUP BY year_month, currency_code
  HAVING min(usd_rate) = max(usd_rate)
)"""

# The default run day of the jobs: the latest business day of the main extract.
RUN_DATE = "(SELECT max(date_key) FROM invoice_lines)"


def jalali_key(date_expr: str) -> str:
    """Jalali YYYYMMDD of a date expression, by the 33-year arithmetic cycle."""
    n = f"(CAST({date_expr} AS DATE) - DATE '1970-01-01' + 492268)"
    yr = f"(1 + (33 * {n} + 3) // 12053)"
    jd = f"({n} - (365 * ({yr} - 1) + (8 * {yr} + 21) // 33))"
    return (
        f"CAST({yr} * 10000 + CASE WHEN {jd} < 186 THEN ({jd} // 31 + 1) * 100 + {jd} % 31 + 1 "
        f"ELSE (({jd} - 186) // 30 + 7) * 100 + ({jd} - 186) % 30 + 1 END AS INTEGER)"
    )


def jalali_to_date(key_expr: str) -> str:
    """Gregorian date of a Jalali YYYYMMDD key expression."""
    y, m, d = f"(({key_expr}) // 10000)", f"(({key_expr}) // 100 % 100)", f"(({key_expr}) % 100)"
    j = f"(CASE WHEN {m} <= 6 THEN ({m} - 1) * 31 + {d} - 1 ELSE 186 + ({m} - 7) * 30 + {d} - 1 END)"
    n = f"(365 * ({y} - 1) + (8 * {y} + 21) // 33 + {j})"
    return f"(DATE '1970-01-01' + CAST({n} - 492268 AS INTEGER))"


RUN_DAY = jalali_to_date(RUN_DATE)
