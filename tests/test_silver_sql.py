"""Silver tables, apart from the run clock, equal their DuckDB reference SQL."""

import os

import pytest

from farelake.plans import jobs
from farelake.plans.sql import SILVER_BUSINESS_COLUMNS
from tests.compare import as_counter, diff, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity", sorted(SILVER_BUSINESS_COLUMNS))
def test_silver_matches_reference(spark, entity, dataset):
    base = os.path.join(data_dir(), dataset)
    df = getattr(jobs, f"silver_{entity}")(spark, base)
    assert df.columns[-1] == "process_timestamp"
    assert df.select("process_timestamp").distinct().count() == 1
    df = df.drop("process_timestamp")
    cols, duck = duckdb_rows(SILVER_BUSINESS_COLUMNS[entity], base)
    assert df.columns == cols
    got = df.collect()
    assert as_counter(got) == as_counter(duck), diff(got, duck)
