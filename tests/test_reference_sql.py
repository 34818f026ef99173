"""Every query with reference SQL returns the same rows as the SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from cartwheel.plans import behavior, dashboard, ingest, purchases, segments
from tests.oracle import assert_same_rows, reference_names, reference_sql

PLAN_MODULES = (behavior, ingest, segments, dashboard, purchases)


def plan_for(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(plan_for(name)(spark, data_dir), reference_sql(name), data_dir)
