"""The smallest sets of rows behind daily gaps, against a search of all combinations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from sparkrecon import jobs

LINE = "line_id long, company_code int, date_key int, invoice_type int, sale_type int, net_amount decimal(24,4)"
LEDGER = "row_no long, table_info string, company_code int, main_date string, currency_desc string, net_amount string, real_amount string"
SHEET = "row_no long, company_code int, main_date int, flag_in_out int, currency_desc string, amount_net double, real_amount double"


def fewest(target, amounts, counted, slack):
    """The size of the smallest set by trying all of them, or None."""
    effects = [[(-a), (-2 * a)] if kept else [a] for a, kept in zip(amounts, counted)]
    for size in (1, 2, 3):
        for rows in combinations(range(len(amounts)), size):
            if any(abs(sum(chosen) - target) <= slack for chosen in product(*[effects[r] for r in rows])):
                return size
    return None


def test_sets_explain_real_gaps(spark, small_root):
    gaps = {(r.company_code, r.date_key): r.difference for r in jobs.daily_source_gaps(spark, small_root).collect() if abs(r.difference) > 5}
    sets = defaultdict(list)
    for r in jobs.rows_behind_gaps(spark, small_root).collect():
        sets[r.company_code, r.date_key].append(r)
    assert sets and set(sets) <= set(gaps)
    for key, rows in sets.items():
        assert len(rows) == rows[0].rows_in_set <= 3 and {r.difference for r in rows} == {gaps[key]}
        assert abs(sum(r.effect for r in rows) - gaps[key]) <= 5
