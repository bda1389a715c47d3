"""Every batch query with a reference SQL statement returns the same rows, on regular and odd data."""

import pytest

import oracle
from loglens.plans import feeds, logs, school, text

CASES = [(m, name) for m in (logs, feeds, school, text) for name in dir(m)
         if name.isidentifier() and name.upper() + "_SQL" in dir(m) and callable(getattr(m, name))]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, module, name, folder):
    data_dir = f"{data_root}/{folder}"
    oracle.assert_same(getattr(module, name)(spark, data_dir), data_dir, getattr(module, name.upper() + "_SQL"))


def test_cases_found():
    assert len(CASES) >= 30
