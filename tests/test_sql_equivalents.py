"""Every job that has a SQL statement of its result agrees with it, row for row, in DuckDB."""

import pytest

from callwire import jobs
from callwire import sql_equivalents as sq
from tests.support import diff, duck, duck_rows, spark_rows

# Each statement is named after the job whose result it states.
NAMES = sorted(n.lower() for n in dir(sq) if n.isupper() and not n.startswith("_") and not n.endswith("_CTE"))


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    cols, got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(duck(base), getattr(sq, name.upper()), cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_flagship_is_not_empty(spark, medium):
    assert jobs.rate_alerts(spark, medium).count() > 0
