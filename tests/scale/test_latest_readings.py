"""Check that selecting the latest reading per sensor and day does not shuffle one row per day."""

from airlens import schemas
from airlens.operators import replies
from airlens.operators.ordering import last_per_key
from airlens.sources.landing import json_writer, stream_day_responses
from airlens.streaming.replies import LatestReadingsUpdater
from tests.costs import DAYS, measured
from tests.rows import (
    collect_multiset,
    day,
    make_day_response,
    make_dataframe,
    make_timestamp,
)


def test_batch_shuffles_daily_rows_only_on_write(spark, work):
    responses = [
        make_day_response(n, n, 0, {day(offset): 1.0 for offset in range(DAYS)})
        for n in range(50)
    ]
    json_writer(make_dataframe(spark, schemas.DAY_RESPONSES, responses)).save(
        (work / "inbox").path
    )
    job = LatestReadingsUpdater(work / "out")
    with measured(spark) as metrics:
        job.start(stream_day_responses(work / "inbox")).awaitTermination()
    assert collect_multiset(job.current.read(), "value") == {(1,): 50 * DAYS}
    assert metrics.shuffled_rows < 1.25 * 50 * DAYS


def test_weekly_packing_preserves_null_keys_and_values(spark):
    sensor_days = make_dataframe(
        spark,
        "sensor_id bigint, date date, value double, fetched_at timestamp, response_id bigint, position int",
        [
            (sensor_id, reading_date, value, make_timestamp(seconds), 1, 1)
            for sensor_id in (None, 1)
            for reading_date in (None, day(2), day(3), day(4))
            for seconds, value in enumerate(
                [5.0, None if reading_date == day(3) else 2.0]
            )
        ],
    )
    assert collect_multiset(
        replies.get_latest_sensor_days(sensor_days)
    ) == collect_multiset(
        last_per_key(sensor_days, replies.SENSOR_DAY_KEYS, replies.RECENCY_ORDER)
    )
