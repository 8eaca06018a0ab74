"""Every analysis with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tally.jobs import episodes, readings, words
from tally.plans.sql import available, reference_sql
from tests.compare import assert_same_rows

MODULES = (readings, words, episodes)


def analysis(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_small(spark, tables_small, name):
    assert_same_rows(analysis(name)(spark, tables_small), reference_sql(name), tables_small)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_odd(spark, tables_odd, name):
    assert_same_rows(analysis(name)(spark, tables_odd), reference_sql(name), tables_odd)
