"""Every job that has a SQL statement of its result agrees with it on the odd-rows tables."""

import pytest

from creditmart.plans import queries, sql
from tests.compare import assert_same_rows

CASES = sorted(sql.RESULT_SQL.items())


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, odd_duck, name, statement):
    result = getattr(queries, name)(spark, odd_dir)
    assert_same_rows(result, odd_duck.execute(statement).df())
