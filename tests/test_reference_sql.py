"""Every report that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from daqflow.plans import batch
from daqflow.reference_sql import reference_sql

from .compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    df = getattr(batch, name)(spark, base)
    assert_same(df, base, SQL[name])


BLOCK_REPORTS = ["reblock", "reblock_aligned", "export_recording", "bounded_export", "block_overview"]
