"""Each query with reference SQL returns exactly the rows that SQL returns, on two data sets."""

from __future__ import annotations

import pytest

from cumulus import jobs
from cumulus.plans.reference_sql import all_queries
from compare import assert_same, duck
from conftest import data_dir

QUERIES = sorted(all_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, path), duck(path), all_queries()[name])
