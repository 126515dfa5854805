"""A second silver run on the same rows changes no business value."""

import os

from pyspark.sql import functions as F

from farelake.plans import jobs
from tests.conftest import data_dir


def test_rerun_keeps_business_values(spark):
    base = os.path.join(data_dir(), "odd")
    first = jobs.silver_customers(spark, base).drop("process_timestamp")
    second = jobs.silver_rerun_idempotence(spark, base).drop("process_timestamp")
    null_rows = first.where(F.col("customer_id").isNull())
    # Keyed rows appear once with the same values; NULL-key rows match nothing and repeat.
    assert second.exceptAll(first.unionByName(null_rows)).count() == 0
    assert first.unionByName(null_rows).exceptAll(second).count() == 0
