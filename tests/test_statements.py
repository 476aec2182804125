"""Every job that has a DuckDB statement of its result returns exactly those rows.

Run on the smallest tables and on the odd tables (nulls, NaN, repeated rows, repeated keys,
late corrections), where edge cases concentrate.
"""

from __future__ import annotations

import pytest
from compare import compare
from conftest import tables

from tsreduce.jobs import JOBS
from tsreduce.plans.sql import statements

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name, folder):
    tables_dir = tables(folder)
    problems = compare(JOBS[name](spark, tables_dir), tables_dir, STATEMENTS[name])
    assert not problems, "\n".join(problems)


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(JOBS)
