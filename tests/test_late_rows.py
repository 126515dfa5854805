"""The late-trips report lists exactly the rows the daily high-water-mark load never takes."""

import os

from farelake.operators.replay import high_water_taken
from farelake.plans import reports
from farelake.tables import read_entity, with_arrival_day
from tests.conftest import data_dir


def test_late_rows_complement_taken_rows(spark):
    for dataset in ("odd", "sf0.001"):
        raw = read_entity(spark, os.path.join(data_dir(), dataset), "trips")
        cols = ["trip_id", "last_updated_timestamp", "source_file"]
        taken = high_water_taken(with_arrival_day(raw)).select(*cols)
        late = reports.late_trips_report(raw).select(*cols)
        assert taken.unionByName(late).exceptAll(raw.select(*cols)).count() == 0
        assert raw.select(*cols).exceptAll(taken.unionByName(late)).count() == 0
