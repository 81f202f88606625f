"""Every query that has a reference statement beside its plan returns the same rows."""

import pytest

from petstar import runs
from petstar.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(runs, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(runs, name)(spark, odd)
    assert_same_rows(df, reference_sql(name), odd)
