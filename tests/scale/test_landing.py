"""Check that landed responses are compressed to a fraction of their raw size."""

from airlens import schemas
from airlens.sources.landing import Landing
from tests.costs import DAYS, measured
from tests.rows import day, make_day_response, make_dataframe


def test_landed_responses_are_compressed(spark, work):
    rows = [
        make_day_response(
            n, n, n, {day(offset): n + offset / 10 for offset in range(DAYS)}
        )
        for n in range(200)
    ]
    responses = make_dataframe(spark, schemas.DAY_RESPONSES, rows)
    landing = Landing(work)
    with measured(spark) as metrics:
        landing.land("day_responses", responses)
    assert sorted(map(repr, landing.day_responses.collect())) == sorted(
        map(repr, responses.collect())
    )
    assert 0 < metrics.written_bytes < 15 * 200 * DAYS
