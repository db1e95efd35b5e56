"""Every report that has a SQL statement returns the same rows as DuckDB running it.

The statements are written independently from the DataFrame code, so an
agreement on the small scale and on the odd tables (NULLs, repeated rows and
keys) checks the report's rules, not just that it runs.
"""

from __future__ import annotations

import pytest

from tests.sqlcheck import compare, duck
from turnstile.catalog import reports
from turnstile.plans.sql import report_statements

STATEMENTS = report_statements()
CATALOG = reports()
CHECKED = sorted(name for name in STATEMENTS if name in CATALOG)


def test_every_statement_belongs_to_a_report():
    assert set(STATEMENTS) <= set(CATALOG)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_small(spark, small_dir, name):
    problems = compare(CATALOG[name](spark, small_dir), duck(small_dir), STATEMENTS[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_odd(spark, odd_dir, name):
    problems = compare(CATALOG[name](spark, odd_dir), duck(odd_dir), STATEMENTS[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(set(CATALOG) - set(STATEMENTS)))
def test_report_without_statement_runs(spark, small_dir, name):
    df = CATALOG[name](spark, small_dir)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
