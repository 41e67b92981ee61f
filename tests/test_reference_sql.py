"""Every job with reference SQL returns the same multiset of rows as the SQL,
on regular tables and on the small tables full of nulls, copies and repeats."""

from __future__ import annotations

import os

import pytest

from biocatalog.plans import jobs
from biocatalog.plans.reference_sql import all_reference_sql
from tests.helpers import duck, rows

REFERENCE = all_reference_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    got = rows(df.collect())
    con = duck(root)
    result = con.execute(REFERENCE[name])
    expected_columns = [d[0] for d in result.description]
    expected = rows(result.fetchall())
    assert df.columns == expected_columns
    assert len(got) == len(expected), f"{name}: {len(got)} rows, reference {len(expected)}"
    assert got == expected
