"""Check that each batch is deduplicated against seen response IDs once, regardless of the number of output tables."""

import pytest

from airlens import schemas
from airlens.sources.folders import Folder
from airlens.sources.landing import json_writer, stream_day_responses
from airlens.streaming.replies import ReadingIngest
from tests.costs import measured
from tests.rows import UNIT, collect_multiset, day, make_day_response, make_dataframe


@pytest.fixture
def job(spark, work):
    schema = f"sensor_id bigint, {schemas.LOCATIONS}, parameter string, unit string"
    return ReadingIngest(
        work / "out", make_dataframe(spark, schema, [(7, 1, None, "Pune", "o3", UNIT)])
    )


def deliver(
    job: ReadingIngest, work: Folder, batch_name: str, responses: list[tuple]
) -> None:
    json_writer(make_dataframe(work.spark, schemas.DAY_RESPONSES, responses)).save(
        (work / "inbox" / batch_name).path
    )
    job.start(stream_day_responses(work / "inbox")).awaitTermination()


def test_batch_with_late_duplicates_scans_seen_ids_once(spark, work, job):
    first_batch = [make_day_response(n, 7, 0, {day(0): 1.0}) for n in range(2000)]
    deliver(job, work, "first", first_batch)
    second_batch = [
        first_batch[0],
        make_day_response(2000, 7, 1, {day(1): 2.0}),
        make_day_response(2001, 7, 1, {}, status=500),
        first_batch[-1],
    ]
    with measured(spark) as metrics:
        deliver(job, work, "second", second_batch)
    assert collect_multiset(job.readings.read(), "value") == {
        (1,): len(first_batch),
        (2,): 1,
    }
    assert collect_multiset(job.failed.read(), "response_id") == {(2001,): 1}
    assert metrics.read_rows < 1.5 * len(first_batch)


def test_null_ids_never_match_seen_ids_and_duplicate_batch_is_noop(work, job):
    null_id = make_day_response(None, 7, 0, {day(0): 1.0})
    null_value = make_day_response(1, 7, 0, {"never": 5.0, day(0): None})
    without_readings = [
        make_day_response(2, None, 0, {day(0): 3.0}),
        make_day_response(3, 7, 0, {}),
        make_day_response(4, 7, 0, {}, None),
    ]
    deliver(job, work, "first", [null_id, null_value, null_value, *without_readings])
    deliver(job, work, "second", [null_id, null_value])
    deliver(job, work, "third", [null_value, *without_readings])
    assert collect_multiset(
        job.readings.read(), "response_id", "position", "value"
    ) == {(None, 1, 1): 2, (1, 2, None): 1}
    assert collect_multiset(job.failed.read(), "response_id") == {(4,): 1}
