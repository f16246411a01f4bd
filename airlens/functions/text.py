"""Column expressions for station names, cities, units and sensor lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

UNKNOWN_CITY = "Unknown"

# Most station names follow the pattern "Site, City - Agency".
_CITY_PATTERN = r",([^,-]++)-"
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def station_city(name: Column, locality: Column) -> Column:
    """Derive a station's city from its locality, falling back to the city in its name, then the full name."""
    parsed_city = empty_as_null(regexp_extract(name, _CITY_PATTERN, 1))
    trimmed_city = regexp_replace(parsed_city, _TRIM_PATTERN, "")
    return coalesce(empty_as_null(locality), trimmed_city, name, lit(UNKNOWN_CITY))


def equals_ignoring_case(text: Column, target: str) -> Column:
    """Compare strings case-insensitively. Whitespace is significant."""
    return lower(text) == lower(lit(target))


def normalize_unit(unit: Column) -> Column:
    """Normalize a unit to ASCII by replacing the micro sign and Greek mu with u, and superscript three with 3."""
    return translate(
        unit, "\N{MICRO SIGN}\N{GREEK SMALL LETTER MU}\N{SUPERSCRIPT THREE}", "uu3"
    )


def parameter_names(sensors: Column) -> Column:
    """Return the non-null pollutant names in a sensor array, in order, or an empty array for null input."""
    return coalesce(
        array_compact(sensors["parameter"]["name"]), array().cast("array<string>")
    )
