"""Check that retraction shuffles only faulty readings, not their entire monthly partitions."""

from airlens import schemas
from airlens.jobs.upkeep import retract_faulty_readings
from airlens.sources.warehouse import Warehouse
from tests.costs import make_daily_readings, measured
from tests.rows import collect_multiset, make_dataframe


def test_retraction_preserves_valid_readings_without_shuffling_them(spark, work):
    warehouse = Warehouse(work)
    readings = make_daily_readings(spark, 100)
    warehouse.measurements.append(readings)
    reviews = make_dataframe(
        spark, schemas.FAULT_REVIEWS, [(3, True), (50, True), (51, False)]
    )
    with measured(spark) as metrics:
        assert retract_faulty_readings(warehouse, reviews) == 2
    assert collect_multiset(warehouse.measurements.read()) == collect_multiset(
        readings.filter("id NOT IN (3, 50)")
    )
    assert metrics.shuffled_rows < 100
