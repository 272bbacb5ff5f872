"""Every named analysis equals its reference SQL (DuckDB) on the sf0.01 tables and the odd tables."""

import pytest

from compare import assert_same_rows
from table_folders import sf_dir
from shopflow.plans import reports
from shopflow.plans.sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, name):
    base = sf_dir("sf0.01")
    assert_same_rows(getattr(reports, name)(spark, base), base, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, name):
    base = sf_dir("odd")
    assert_same_rows(getattr(reports, name)(spark, base), base, reference_sql(name))
