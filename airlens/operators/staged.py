"""Prepare staged lines for the warehouse: column validation, key checks, type casting and ID assignment.

Parquet enforces no constraints, so the rules that a database would apply row by row are checked here as queries.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from airlens.functions.dates import parse_strict_date
from airlens.functions.decimals import READING_TYPE
from airlens.functions.text import empty_as_null
from airlens.operators.ordering import first_per_key, number_rows
from airlens.operators.skew import splittable_join
from airlens.schemas import (
    REQUIRED_COLUMNS,
    STAGING_COLUMNS,
    STATION_DAY_KEYS,
    STATION_SERIES_KEYS,
    TEXT_WIDTHS,
)
from airlens.sources.literals import literal_rows

# Smallest magnitude that overflows decimal(10,3) after rounding. Spark orders NaN above every number, so NaN fails too.
_DECIMAL_OVERFLOW_THRESHOLD = 9_999_999.9995


def _column_rules() -> list[tuple[str, str, Column]]:
    """Return the validation rules as (column, reason, violation condition) tuples.

    A value violates at most one rule, and no condition evaluates to null.
    """

    def is_blank(name: str) -> Column:
        column = col(name)
        return (
            column.isNull()
            if name == "location_id"
            else column.isNull() | (column == "")
        )

    def is_too_long(name: str, max_length: int) -> Column:
        # Counting code points scans the whole string, so check the byte length first.
        return (
            col(name).isNotNull()
            & (octet_length(name) > max_length)
            & (length(name) > max_length)
        )

    return [
        *((name, "missing", is_blank(name)) for name in REQUIRED_COLUMNS),
        *(
            (name, "too_long", is_too_long(name, max_length))
            for name, max_length in TEXT_WIDTHS.items()
        ),
        (
            "date",
            "bad_date",
            ~is_blank("date") & parse_strict_date(col("date")).isNull(),
        ),
        (
            "value",
            "out_of_range",
            col("value").isNotNull() & (F.abs("value") >= _DECIMAL_OVERFLOW_THRESHOLD),
        ),
    ]


def _has_violation() -> Column:
    return functools.reduce(
        lambda left, right: left | right,
        (is_violated for _, _, is_violated in _column_rules()),
    )


def _violation(name: str, reason: str) -> Column:
    return struct(lit(name).alias("column_name"), lit(reason).alias("reason"))


def _violations() -> Column:
    violations = [
        when(is_violated, _violation(name, reason))
        for name, reason, is_violated in _column_rules()
    ]
    return array_compact(array(*violations))


def with_validity_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_valid``, which is true if the line passes every column rule."""
    return lines.withColumn("is_valid", ~_has_violation())


def with_violations(invalid_lines: DataFrame) -> DataFrame:
    """Add ``violations``, an array of (column_name, reason) structs, to invalid lines."""
    return invalid_lines.withColumn("violations", _violations())


def cast_to_warehouse_types(valid_lines: DataFrame) -> DataFrame:
    """Cast valid lines to the warehouse column types."""
    return valid_lines.withColumns(
        {
            "date": col("date").try_cast("date"),
            "value": col("value").try_cast(READING_TYPE),
            "unit": empty_as_null(col("unit")),
        }
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail a column rule, with their original values and ``violations``."""
    return with_violations(lines.filter(_has_violation()))


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that pass every column rule, cast to the warehouse types.

    Duplicates are kept because a station may have several sensors for the same pollutant.
    """
    return cast_to_warehouse_types(lines.filter(~_has_violation()))


def check_column_rules(lines: DataFrame) -> DataFrame:
    """Return one row per rule violation, with ``line_no``, ``column_name`` and ``reason``."""
    return get_invalid_lines(lines).select("line_no", inline_outer("violations"))


def check_primary_key(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the incoming keys that are null or would be duplicates after appending to ``stored``."""
    incoming_counts = incoming.groupBy(key).agg(count("*").alias("incoming_rows"))
    stored_counts = stored.groupBy(key).agg(count("*").alias("stored_rows"))
    violation = (
        when(col(key).isNull(), "null_key")
        .when(col("stored_rows") > 0, "already_stored")
        .when(col("incoming_rows") > 1, "duplicate")
    )
    key_counts = incoming_counts.join(stored_counts, key, "left").fillna(
        0, ["stored_rows"]
    )
    return key_counts.withColumn("problem", violation).dropna(subset=["problem"])


def check_foreign_key(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the readings whose ``location_id`` is missing from ``locations``. Null IDs are ignored."""
    return readings.filter(col("location_id").isNotNull()).join(
        locations, "location_id", "left_anti"
    )


def find_orphan_lines(valid_lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the lines that reference an unknown station, tagged with that violation.

    A load that does not insert stations must reject these lines too.
    """
    orphans = check_foreign_key(valid_lines, locations)
    return orphans.withColumn(
        "violations", array(_violation("location_id", "unknown_station"))
    )


def dedup_locations(lines: DataFrame) -> DataFrame:
    """Return one row per station, with the ``location_name``, ``city`` and ``line_no`` of its first line.

    A station has few name and city variants, so pre-aggregating to those avoids sorting every line with its strings.
    """
    variants = (
        lines.filter(col("location_id").isNotNull())
        .groupBy("location_id", "location_name", "city")
        .agg(F.min("line_no").alias("line_no"))
    )
    return first_per_key(variants, ["location_id"], ["line_no"])


def project_measurements(valid_lines: DataFrame) -> DataFrame:
    """Select the measurement columns and the source ``line_no`` from valid lines."""
    return valid_lines.select("line_no", *STATION_DAY_KEYS, "value", "unit")


def assign_measurement_ids(valid_lines: DataFrame, last_id: Column | int) -> DataFrame:
    """Convert valid lines to measurements with consecutive ``id`` values after ``last_id``, in file order."""
    numbered = number_rows(project_measurements(valid_lines), "line_no", "number")
    return numbered.select(
        "line_no",
        (col("number") + last_id).alias("id"),
        *STATION_DAY_KEYS,
        "value",
        "unit",
    )


def merge_locations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming station names and cities, returning all stations with the ``action`` taken for each."""
    attributes = struct("location_name", "city")
    joined = stored.select("location_id", attributes.alias("old")).join(
        incoming.select("location_id", attributes.alias("new")), "location_id", "full"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "location_id", coalesce(new, old).alias("station"), action.alias("action")
    )
    return merged.select("location_id", "station.*", "action")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n``) per non-empty value (``item``) of each string column (``section``) in one pass."""
    unpivoted = df.unpivot([], list(columns), "section", "item")
    return (
        unpivoted.filter(col("item") != "")
        .groupBy("section", "item")
        .agg(count("*").alias("n"))
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and ``column_count``, for reconciliation between stages."""
    shapes = [
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias("table_name"),
            "row_count",
            lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, shapes)


def staged_profile(lines: DataFrame) -> DataFrame:
    """Profile the staging file's shape and line counts by city and by pollutant, as ``section``, ``item`` and ``n``."""
    counts = value_counts(
        lines.withColumn("shape", lit("rows")), ["shape", "city", "parameter"]
    )
    empty_file_shape = [
        ("shape", "rows", 0),
        ("shape", "columns", len(STAGING_COLUMNS)),
    ]
    shape = literal_rows(
        lines.sparkSession, "section string, item string, n bigint", empty_file_shape
    )
    return (
        counts.unionByName(shape).groupBy("section", "item").agg(F.sum("n").alias("n"))
    )


def reconcile_staged_stored(
    valid_lines: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Count the staged-only, stored-only, matching and mismatched dates per staged station and pollutant.

    A date matches if both sides have the same multiset of values. The comparison uses counts per value, which avoids
    collecting a day's readings into a list.
    """
    stored = splittable_join(
        measurements,
        valid_lines.select(*STATION_SERIES_KEYS).distinct(),
        STATION_SERIES_KEYS,
        "left_semi",
    )
    combined = valid_lines.select(
        *STATION_DAY_KEYS, "value", lit(True).alias("is_staged")
    ).unionByName(
        stored.select(*STATION_DAY_KEYS, "value", lit(False).alias("is_staged"))
    )
    counts_by_value = combined.groupBy(*STATION_DAY_KEYS, "value").agg(
        count_if("is_staged").alias("staged"),
        count_if(~col("is_staged")).alias("stored"),
    )
    daily_comparison = counts_by_value.groupBy(*STATION_DAY_KEYS).agg(
        (F.sum("stored") == 0).alias("only_staged"),
        (F.sum("staged") == 0).alias("only_stored"),
        bool_and(col("staged") == col("stored")).alias("equal"),
    )
    return daily_comparison.groupBy(*STATION_SERIES_KEYS).agg(
        count_if("only_staged").alias("days_only_staged"),
        count_if("only_stored").alias("days_only_stored"),
        count_if("equal").alias("days_equal"),
        count_if(~(col("only_staged") | col("only_stored") | col("equal"))).alias(
            "days_different"
        ),
    )
