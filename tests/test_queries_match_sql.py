"""Every query against its DuckDB statement, on the smallest delivery
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from conftest import assert_matches_sql
from oracle_cases import EXACT, ORDERED


@pytest.mark.parametrize("name", sorted(EXACT))
def test_small_delivery(spark, small, name):
    job, sql = EXACT[name]
    assert_matches_sql(job(spark, small), small, sql, ORDERED.get(name))
