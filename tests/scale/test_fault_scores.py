"""Check that looking up the few reviewed readings does not shuffle all unreviewed readings."""

from pyspark.sql.functions import col

from airlens.models.faults import classify_sensor_faults
from tests.costs import DAYS, make_daily_readings, measured
from tests.rows import collect_multiset, day, locations


def test_review_join_avoids_shuffling_unreviewed_history(spark, work):
    readings = make_daily_readings(spark, 300).withColumn(
        "value", (col("id") % 2 + 1).cast("decimal(10,3)")
    )
    stations = locations(spark, dict.fromkeys(range(300), "Pune"))
    reviews = spark.range(DAYS).select(
        col("id").alias("measurement_id"), (col("id") % 2 == 1).alias("is_fault")
    )
    with measured(spark) as metrics:
        scores = classify_sensor_faults(
            readings, stations, reviews, day(DAYS - 1), work
        )
    assert collect_multiset(scores, "label") == {(True,): 1, (None,): 299}
    # Stuck-value detection shuffles one row per reading. All other steps combined must shuffle fewer.
    assert metrics.shuffled_rows < 2 * 300 * DAYS
