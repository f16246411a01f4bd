"""Check that the cap audit writes readings to their output folders without buffering."""

from pyspark.sql.functions import col, when

from airlens.jobs.upkeep import audit_sanity_caps
from tests.costs import DAYS, make_daily_readings, measured
from tests.rows import collect_rows, locations


def test_partitions_readings_by_outcome_without_sorting(spark, work):
    value = when(col("location_id") == 0, 5000).otherwise(col("value"))
    readings = make_daily_readings(spark, 10).withColumn("value", value)
    with measured(spark) as metrics:
        audit = audit_sanity_caps(
            readings, locations(spark, dict.fromkeys(range(10), "Pune")), work
        )
    assert sorted(collect_rows(audit, "outcome", "readings")) == [
        ("kept", 9 * DAYS),
        ("over_cap", DAYS),
    ]
    assert metrics.written_bytes > 0 and metrics.memory_of_writes == 0
