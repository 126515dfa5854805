"""Spark jobs equal their DuckDB reference SQL on the shared tables and the odd tables."""

import os

import pytest

from farelake.plans import jobs
from farelake.plans.sql import reference_sql
from tests.compare import as_counter, diff, duckdb_rows
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]
QUERIES = sorted(reference_sql())


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, name, dataset):
    base = os.path.join(data_dir(), dataset)
    if not os.path.isdir(base):
        pytest.skip(f"no {dataset} tables")
    df = getattr(jobs, name)(spark, base)
    cols, duck = duckdb_rows(reference_sql()[name], base)
    assert df.columns == cols
    got = df.collect()
    assert as_counter(got) == as_counter(duck), diff(got, duck)
