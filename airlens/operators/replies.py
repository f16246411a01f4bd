"""Parse and deduplicate raw measurement API responses, and summarize failed requests.

Responses may be duplicated, late or overlapping. "Latest" is always decided by fetch time, then response id, then
position within the response, so results do not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    explode,
    from_json,
    inline_outer,
    json_array_length,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from airlens import schemas
from airlens.functions.dates import local_date, utc_hour
from airlens.operators.ordering import last_per_key
from airlens.operators.skew import splittable_join
from airlens.operators.weeks import day_columns, pack_weeks, unpack_weeks
from airlens.sources.scratch import materialize
from airlens.standards import CORE_PARAMETERS

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

SENSOR_DAY_KEYS = ["sensor_id", "date"]
RECENCY_ORDER = ["fetched_at", "response_id", "position"]


def is_successful() -> Column:
    """Return a null-safe check for HTTP status 200."""
    return col("status").eqNullSafe(HTTP_OK)


def is_rate_limited() -> Column:
    """Return a null-safe check for HTTP status 429 (rate limited)."""
    return col("status").eqNullSafe(HTTP_RATE_LIMITED)


def split_failed_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into ``(successful, failed)``. Requests that got no response count as failed."""
    return responses.filter(is_successful()), responses.filter(~is_successful())


def parse_station_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate station listing pages and parse each into ``results``, or record the error in ``problem``.

    ``from_json`` ignores anything after the first object. Trailing content is detected by wrapping the body in a JSON
    array and checking its length, with and without an extra element. A non-object element in ``results`` becomes a
    station with null fields.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), "body", lit(suffix)))

    def parse_json(text: Column | str, schema: str) -> Column:
        return from_json(text, schema, {"allowSingleQuotes": "false"})

    is_valid_json = (wrapped_array_length("]") == 1) & (
        wrapped_array_length(",0]") == 2
    )
    raw_elements = parse_json("body", "results array<string>")["results"]
    parsed_elements = transform(
        raw_elements, lambda text: parse_json(text, schemas.SERVICE_STATION)
    )
    results = coalesce(
        parse_json("body", schemas.STATION_PAGE)["results"], parsed_elements
    )
    error_reason = when(~is_successful(), "failed").when(
        col("results").isNull(), "unreadable"
    )
    return (
        responses.dropDuplicates(["response_id"])
        .withColumn("results", when(is_successful() & is_valid_json, results))
        .withColumn("problem", error_reason)
    )


def explode_station_pages(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per station, with its 1-based ``position`` on the page."""
    exploded = pages.select(
        "response_id", "fetched_at", posexplode("results").alias("index", "station")
    )
    return exploded.select(
        "response_id", "fetched_at", (col("index") + 1).alias("position"), "station.*"
    ).withColumnRenamed("datetimeLast", "datetime_last")


def get_latest_stations(stations: DataFrame) -> DataFrame:
    """Return the latest record for each non-null station id."""
    return last_per_key(
        stations.filter(col("id").isNotNull()), ["id"], RECENCY_ORDER
    ).drop(*RECENCY_ORDER)


def explode_sensor_responses(responses: DataFrame) -> DataFrame:
    """Explode each station's sensor list responses into listings, one row per sensor.

    An empty or failed response produces a single row with a null sensor, so that it can still be reported.
    """
    metadata_cols = ["response_id", "location_id", "fetched_at", "status"]
    return responses.select(
        *metadata_cols, inline_outer("body.results")
    ).withColumnRenamed("id", "sensor_id")


def get_current_sensors(listings: DataFrame) -> DataFrame:
    """Return each sensor's station, ``parameter`` and ``unit`` from its latest successful listing."""
    valid_listings = listings.filter(
        is_successful() & col("sensor_id").isNotNull()
    ).select(
        "sensor_id",
        "location_id",
        col("parameter.name").alias("parameter"),
        col("parameter.units").alias("unit"),
        "fetched_at",
        "response_id",
    )
    return last_per_key(
        valid_listings, ["sensor_id"], ["fetched_at", "response_id"]
    ).drop("fetched_at", "response_id")


def is_core_parameter(parameters: Sequence[str] = CORE_PARAMETERS) -> Column:
    """Return a null-safe check that ``parameter`` exactly matches one of the given pollutants."""
    return col("parameter").isNotNull() & col("parameter").isin(list(parameters))


def filter_core_parameters(
    sensors: DataFrame, parameters: Sequence[str] = CORE_PARAMETERS
) -> DataFrame:
    """Filter to sensors that measure the given pollutants."""
    return sensors.filter(is_core_parameter(parameters))


def explode_day_responses(responses: DataFrame) -> DataFrame:
    """Explode successful daily responses into one row per result. ``date`` is null if the local time is unparseable.

    Duplicate responses produce duplicate rows, so deduplicate first where that matters.
    """
    exploded = responses.filter(is_successful()).select(
        "response_id",
        "sensor_id",
        "fetched_at",
        posexplode("body.results").alias("index", "day"),
    )
    local_time = coalesce(
        "day.period.datetime_from.local", "day.period.datetimeFrom.local"
    )
    # Exploding a one-element array changes no rows, but stops Catalyst from inlining the parse into downstream filters.
    date = explode(array(local_date(local_time)))
    position = col("index") + 1
    return exploded.select(
        "response_id",
        position.alias("position"),
        "sensor_id",
        date.alias("date"),
        "day.value",
        "fetched_at",
    )


def extract_valid_days(responses: DataFrame) -> DataFrame:
    """Return the daily readings that have a valid date."""
    return explode_day_responses(responses).filter(col("date").isNotNull())


def get_latest_sensor_days(sensor_days: DataFrame) -> DataFrame:
    """Return the latest record for each sensor and date, even if its value is null.

    Each sensor-week is shuffled as one row. Its days stay adjacent in the output, so later steps can pack them too.
    """
    non_key_cols = [name for name in sensor_days.columns if name not in SENSOR_DAY_KEYS]
    version = struct(
        *RECENCY_ORDER, *(name for name in non_key_cols if name not in RECENCY_ORDER)
    )
    weekday = coalesce(F.weekday("date"), lit(0))
    weekday_aggs = [
        F.max(when(weekday == index, version)).alias(day_col)
        for index, day_col in enumerate(day_columns("latest"))
    ]
    sensor_weeks = sensor_days.groupBy(
        "sensor_id", date_sub("date", weekday).alias("week")
    ).agg(*weekday_aggs)
    return unpack_weeks(sensor_weeks, "latest").select(
        *SENSOR_DAY_KEYS, *(f"latest.{name}" for name in non_key_cols)
    )


def _merge_versions(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent version spans, counting a change when ``first_value`` differs from the previous ``last_value``."""
    history_window = Window.partitionBy(*keys).orderBy("recency")
    row_number = F.row_number().over(history_window)
    has_changed = (row_number > 1) & ~col("first_value").eqNullSafe(
        lag("last_value").over(history_window)
    )
    return (
        spans.withColumns(
            {"place": row_number, "changes": col("changes") + has_changed.cast("int")}
        )
        .groupBy(*keys)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("changes").alias("changes"),
            min_by("first_value", "place").alias("first_value"),
            max_by("last_value", "place").alias("last_value"),
        )
    )


def _find_revised_days(sensor_days: DataFrame) -> DataFrame:
    """Find sensor-days with multiple distinct values, or with both null and non-null values. Requires no sort."""
    measures = {
        "lowest": ("min", "value"),
        "highest": ("max", "value"),
        "was_null": ("bool_or", "is_null"),
    }
    sensor_weeks = pack_weeks(
        sensor_days.withColumn("is_null", col("value").isNull()),
        ["sensor_id"],
        **measures,
    )
    is_revised = (col("lowest") != col("highest")) | col("was_null")
    return (
        unpack_weeks(sensor_weeks, *measures)
        .filter(is_revised)
        .select(*SENSOR_DAY_KEYS)
    )


def reading_revisions(responses: DataFrame) -> DataFrame:
    """Return sensor-days whose value changed between responses, with the change count and first and last values.

    Only the versions of revised days are sorted. They are pre-aggregated by fetch hour and then merged, so a heavily
    polled sensor is spread across many tasks.
    """
    sensor_days = extract_valid_days(responses)
    revised = splittable_join(
        sensor_days,
        materialize(_find_revised_days(sensor_days)),
        SENSOR_DAY_KEYS,
        "left_semi",
    )
    versions = revised.dropDuplicates([*SENSOR_DAY_KEYS, *RECENCY_ORDER]).select(
        *SENSOR_DAY_KEYS,
        utc_hour(col("fetched_at")).alias("hour"),
        struct(*RECENCY_ORDER).alias("recency"),
        lit(1).alias("versions"),
        lit(0).alias("changes"),
        col("value").alias("first_value"),
        col("value").alias("last_value"),
    )
    hourly_spans = _merge_versions(
        versions, [*SENSOR_DAY_KEYS, "hour"]
    ).withColumnRenamed("hour", "recency")
    return _merge_versions(hourly_spans, SENSOR_DAY_KEYS).filter(col("changes") > 0)


def request_outcomes(day_responses: DataFrame) -> DataFrame:
    """Return additive metrics for each daily response: 0/1 outcome flags and the number of days returned."""
    outcomes = {
        "succeeded": is_successful(),
        "rate_limited": is_rate_limited(),
        "failed": ~is_successful() & ~is_rate_limited(),
    }
    return day_responses.select(
        "response_id",
        "fetched_at",
        *(condition.cast("int").alias(name) for name, condition in outcomes.items()),
        coalesce(when(is_successful(), array_size("body.results")), lit(0)).alias(
            "days_delivered"
        ),
    )


def build_request_log(listings: DataFrame, day_responses: DataFrame) -> DataFrame:
    """Return each input row's ``kind`` (station or sensor), ``subject_id``, response id, fetch time and status."""

    def to_log_entries(responses: DataFrame, kind: str, id_col: str) -> DataFrame:
        return responses.select(
            lit(kind).alias("kind"),
            col(id_col).alias("subject_id"),
            "response_id",
            "fetched_at",
            "status",
        )

    station_requests = to_log_entries(listings, "station", "location_id")
    sensor_requests = to_log_entries(day_responses, "sensor", "sensor_id")
    return station_requests.unionByName(sensor_requests)


def summarize_failed_requests(request_log: DataFrame) -> DataFrame:
    """Return failure counts, last failure status and recovery state for each station or sensor with a failed request.

    ``answered`` is true if any request for it succeeded, and ``recovered`` if one succeeded after the last failure.
    """
    responses = request_log.groupBy("kind", "subject_id", "response_id").agg(
        F.max(when(is_successful(), col("fetched_at"))).alias("succeeded_at"),
        F.max(when(~is_successful(), struct("fetched_at", "status"))).alias("failure"),
        bool_or(is_rate_limited()).alias("was_limited"),
    )
    last_failure = F.max("failure")
    last_success = F.max("succeeded_at")
    entity_stats = responses.groupBy("kind", "subject_id").agg(
        count("failure").alias("failed_replies"),
        count_if("was_limited").alias("rate_limited"),
        coalesce(last_success > last_failure["fetched_at"], lit(False)).alias(
            "recovered"
        ),
        last_success.isNotNull().alias("answered"),
        last_failure["status"].alias("last_status"),
    )
    return entity_stats.filter(col("failed_replies") > 0)
