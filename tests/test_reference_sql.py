"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from barforge.plans import reference_sql, reference_sql_names
from barforge.plans.catalog import JOBS
from tests.compare import assert_same_rows, duck_views
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    df = JOBS[name](spark, folder)
    rel = con.sql(reference_sql(name))
    cols = rel.columns
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    assert_same_rows(df, rel.fetchall(), columns=cols)
