"""Explicit schemas, keys and column constraints for every dataset. Schemas are never inferred."""

_SENSORS_TYPE = "array<struct<parameter: struct<name: string>>>"

# Raw responses from the measurement API.
STATION_RESPONSES = "response_id bigint, fetched_at timestamp, status int, body string"
SERVICE_STATION = f"id bigint, name string, locality string, datetimeLast struct<utc: string>, sensors {_SENSORS_TYPE}"
STATION_PAGE = f"results array<struct<{SERVICE_STATION}>>"
SENSOR_LISTINGS = (
    "response_id bigint, location_id bigint, fetched_at timestamp, status int, sensor_id bigint, "
    "parameter struct<name: string, units: string>"
)
SENSOR_RESPONSES = (
    "response_id bigint, location_id bigint, fetched_at timestamp, status int, "
    "body struct<results: array<struct<id: bigint, parameter: struct<name: string, units: string>>>>"
)
# The start of a day is named datetimeFrom in the API and datetime_from in exported responses. Both are supported.
_PERIOD_TYPE = (
    "struct<datetime_from: struct<local: string>, datetimeFrom: struct<local: string>>"
)
DAY_RESPONSES = (
    "response_id bigint, sensor_id bigint, fetched_at timestamp, date_from date, date_to date, status int, "
    f"body struct<results: array<struct<value: double, period: {_PERIOD_TYPE}>>>"
)

# The saved catalog and the staging CSV.
STATION_CATALOG = f"entry_no bigint, id bigint, name string, locality string, datetime_last struct<utc: string>, sensors {_SENSORS_TYPE}"
STAGING_CSV = "location_id bigint, location_name string, city string, parameter string, date string, value double, unit string"
STAGING_COLUMNS = (
    "location_id",
    "location_name",
    "city",
    "parameter",
    "date",
    "value",
    "unit",
)
STAGED_READINGS = f"line_no bigint, {STAGING_CSV}"

# Warehouse tables.
LOCATIONS = "location_id bigint, location_name string, city string"
MEASUREMENTS = "id bigint, location_id bigint, parameter string, date date, value decimal(10,3), unit string"
POLLUTANT_THRESHOLDS = (
    "parameter string, who_limit decimal(10,3), cpcb_limit decimal(10,3), unit string"
)
FAULT_REVIEWS = "measurement_id bigint, is_fault boolean"
QUARANTINED_LINES = f"load_id string, {STAGED_READINGS}, violations array<struct<column_name: string, reason: string>>"
REJECTED_STATIONS = "load_id string, location_id bigint"
REJECTED_LIMITS = "edit_id string, parameter string, problem string"
STORED_DAILY_MEANS = "city string, parameter string, date date, avg_value decimal(10,2), stations_reporting bigint, refreshed_by string"

# Warehouse constraints on staged lines: required columns and maximum string lengths in code points.
REQUIRED_COLUMNS = ("location_id", "location_name", "city", "parameter", "date")
TEXT_WIDTHS = {"location_name": 255, "city": 100, "parameter": 20, "unit": 20}

# Grouping keys for each aggregation grain.
STATION_SERIES_KEYS = ["location_id", "parameter"]
STATION_DAY_KEYS = ["location_id", "parameter", "date"]
CITY_SERIES_KEYS = ["city", "parameter"]
CITY_DAY_KEYS = ["city", "parameter", "date"]
