"""Every query with a reference statement returns the statement's rows."""

from __future__ import annotations

import pytest

from pulsekit.plans import queries as Q
from pulsekit.plans.reference import reference_names, reference_sql

from .compare import assert_same
from .conftest import table_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_names() if hasattr(Q, n)])
def test_query_matches_reference(spark, name, folder):
    tables = table_dir(folder)
    df = getattr(Q, name)(spark, tables)
    assert_same(df, tables, reference_sql(name))
