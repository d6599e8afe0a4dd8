"""Jobs against their DuckDB check SQL over the stored tables, compared as bags of rows."""

import decimal
import math
from collections import Counter

import pytest

from estatetrack import jobs, oracle

NAMES = sorted(oracle.all_sql())


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_check_sql(spark, data_root, name):
    folder = f"{data_root.rstrip('/')}/sf0.01"
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in oracle.duckdb_result(oracle.all_sql()[name], folder))
    assert got == want
