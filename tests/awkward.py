"""Generate a small test snapshot with many edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from airlens import schemas
from tests.rows import UNIT, make_arrow_table, day, to_decimal, make_timestamp

LARGE_ID = 2**62
PARAMETERS = ["pm25", "pm10", "no2", "so2", "co", "o3"]
UNITS = [UNIT] * 6 + [
    "ug/m3",
    "\N{GREEK SMALL LETTER MU}g/m³",
    "ppb",
    "ppm",
    "mg/m³",
    "",
    None,
]
NAMES = [
    "Alpha, Delhi - X",
    "Beta,\N{NO-BREAK SPACE}New Delhi\N{EM SPACE}- X",
    "Plot 4, Andheri,\tMumbai\n- Y",
    'Say "hi\\", Pune - \\',
    "Two\r\nlines\rhere, Pune - Y",
    " padded, Hyderabad - Z ",
    "A,- B, Bengaluru - C",
    "A, - B",
    "Park St, Pimpri-Chinchwad - Y",
    "Ends in DEL",
    "Pune",
    '"',
    "#comment",
    "\N{GRINNING FACE}" * 255,
    "é" * 256 + ", Delhi - X",
    "",
    None,
]
LOCALITIES = [
    None,
    None,
    "",
    "Delhi",
    "New Delhi",
    "delhi",
    "Pune ",
    "hi there",
    "Mumbai",
]
STATUSES = [200] * 7 + [429, 500, None]
DATES = [
    "2026-02-09",
    "2026-02-10",
    "2026-05-01",
    "2026-05-02",
    "2026-05-08",
    "2026-08-09",
    "2026-08-10",
    "2024-02-29",
]
BAD_DATES = [
    "2026-02-30",
    "2026-5-1",
    " 2026-05-01",
    "2026-05-01 ",
    "2026-05-01\n",
    "२०२६-०५-०१",
    "date",
    "",
    None,
]
VALUES = [
    12.5,
    1.0005,
    -1.0005,
    2.6745,
    0.1 + 0.2,
    0.0,
    1e-7,
    1000.0004,
    9999999.9994,
    33.0,
    33.0,
    None,
]
BAD_VALUES = [9999999.9995, -9999999.9995, 1e300, math.inf, -math.inf, math.nan]
CITIES = {
    1: "Delhi",
    2: "Delhi",
    3: "Delhi",
    LARGE_ID: "Delhi",
    4: "delhi",
    5: "Delhi ",
    6: "MUMBAI",
    -7: "MUMBAI",
}
CITIES |= {8: "Flat", 9: "Flat", 10: "Collinear", 11: "Idle", 12: "Negative"}
STATIONS = [*CITIES, *range(20, 32)]


def _generate_station(rng: random.Random) -> tuple:
    sensor_variants = [
        None,
        {"parameter": None},
        *({"parameter": {"name": name}} for name in ["pm25", "O3", "o3", None]),
    ]
    sensors = rng.choice([None, rng.choices(sensor_variants, k=rng.randrange(6))])
    last_seen = rng.choice([None, {"utc": None}, {"utc": "2026-08-01T00:00:00Z"}])
    return (
        rng.choice(STATIONS),
        rng.choice(NAMES),
        rng.choice(LOCALITIES),
        last_seen,
        sensors,
    )


def _generate_station_responses(
    rng: random.Random, catalog: list[tuple]
) -> list[tuple]:
    def serialize_page(stations: list[tuple]) -> str:
        results = [
            dict(zip(["id", "name", "locality", "datetimeLast", "sensors"], station))
            for station in stations
        ]
        return json.dumps(
            {"results": [*results, None, {"name": "no id"}], "meta": {}},
            indent=rng.choice([None, 2]),
        )

    bodies = [
        serialize_page([_generate_station(rng) for _ in range(4)]) for _ in range(8)
    ]
    responses = [
        (n, make_timestamp(rng.randrange(3) / 1e6), rng.choice(STATUSES), body)
        for n, body in enumerate(bodies)
    ]
    malformed_bodies = [
        bodies[0][:-1],
        bodies[1][:60],
        bodies[2] + " x",
        f"[{bodies[3]}]",
        '{"results": null}',
        "{}",
        "",
        None,
    ]
    edge_case_bodies = [
        *malformed_bodies,
        '{"results": []}',
        serialize_page(
            [entry[1:] for entry in catalog[:5]] + [(99, "New", None, None, [])]
        ),
    ]
    return (
        responses
        + responses[:3]
        + [
            (100 + n, make_timestamp(9), 200, body)
            for n, body in enumerate(edge_case_bodies)
        ]
    )


def _generate_sensor_listings(rng: random.Random) -> list[tuple]:
    listings = []
    for response_id in range(60):
        response = (
            response_id,
            rng.choice([*STATIONS, 999]),
            make_timestamp(rng.randrange(4) / 1e6),
            rng.choice(STATUSES),
        )
        for sensor_id in rng.sample(range(60), rng.randrange(4)) or [None]:
            parameter = {
                "name": rng.choice([*PARAMETERS, "PM25", None]),
                "units": rng.choice([*UNITS, "u" * 21]),
            }
            listings.append(
                (*response, sensor_id, parameter if rng.random() < 0.95 else None)
            )
    return listings + listings[:10]


def _generate_day_responses(rng: random.Random) -> list[tuple]:
    def generate_result() -> dict | None:
        local_date = rng.choice(DATES * 4 + BAD_DATES)
        period = {
            "datetime_from": {
                "local": local_date
                and local_date + rng.choice(["T00:00:00+05:30", "T23:30:00-04:00", ""])
            }
        }
        complete_result = {
            "value": rng.choice(VALUES * 3 + BAD_VALUES),
            "period": period,
        }
        return rng.choice(
            [complete_result] * 12 + [None, {"value": 1.0, "period": None}]
        )

    responses = []
    for response_id in range(200):
        start_date = date(2026, 1, 1) + timedelta(days=rng.randrange(240))
        date_range = start_date, start_date + timedelta(
            days=rng.choice([-5, 0, 10, 60, 300])
        )
        body = rng.choice(
            [{"results": [generate_result() for _ in range(rng.randrange(9))]}] * 8
            + [None, {"results": None}]
        )
        fetched_at = make_timestamp(
            rng.choice([0, 0.000001, 1799, 1800, 3599.999999, 3600, -86400])
        )
        responses.append(
            (
                response_id,
                rng.randrange(5, 65),
                fetched_at,
                *date_range,
                rng.choice(STATUSES),
                body,
            )
        )
    return responses + responses[:40]


def _generate_staged_readings(rng: random.Random) -> list[tuple]:
    line_numbers = [
        -LARGE_ID,
        -1,
        0,
        *range(65_400, 65_700),
        *(2**40 + offset for offset in range(-3, 3)),
        LARGE_ID,
    ]
    lines = [
        (
            line_no,
            rng.choice([*STATIONS[:16], None]),
            rng.choice(NAMES),
            rng.choice(["Delhi", "Pune", " ", "c" * 100] * 4 + ["c" * 101, "", None]),
            rng.choice(["pm25", "no2"] * 8 + ["p" * 20, "p" * 21, "", None]),
            rng.choice(DATES * 6 + BAD_DATES),
            rng.choice(VALUES * 4 + BAD_VALUES),
            rng.choice([*UNITS, "u" * 21]),
        )
        for line_no in line_numbers
    ]
    header = 7, None, "location_name", "city", "parameter", "date", None, "unit"
    return [
        *lines,
        header,
        (8, *[None] * 7),
        (9, 8, "Site", "Flat", "pm25", "2026-05-03", 16.0, UNIT),
    ]


def _generate_measurements(rng: random.Random) -> list[tuple]:
    edge_case_values = [
        None,
        0,
        -999,
        500,
        500.001,
        1000,
        1000.001,
        2000,
        30000,
        30000.001,
        9999999.999,
        -9999999.999,
    ]
    dates = [day(offset) for offset in [*range(-124, -116), *range(-10, 35)]]
    readings = []
    for reading_date in dates:
        for station in (1, 2, 3, LARGE_ID, 4, 5, 6, -7):
            for parameter in [*PARAMETERS, "PM25"][: 7 if station in (1, 4, 6) else 3]:
                for _ in range(
                    rng.choice([0, 1, 1, 1, 1, 1, 2]) * (4 if station == 1 else 1)
                ):
                    typical_value = rng.randrange(2000, 24000) * 5 / 1000
                    value = (
                        typical_value
                        if rng.random() < 0.93
                        else rng.choice(edge_case_values)
                    )
                    readings.append((station, parameter, reading_date, value))
        level = rng.randrange(1, 60)
        readings += [
            (8, "pm25", reading_date, 16),
            (9, "pm25", reading_date, 16),
            (8, "no2", reading_date, level),
            (9, "no2", reading_date, 0.1),
        ]
        readings += [
            (8, "so2", reading_date, rng.randrange(50)),
            (12, "pm25", reading_date, -0.005),
            (12, "no2", reading_date, 0),
        ]
        readings += [
            (10, "pm25", reading_date, 57 + level % 3),
            (10, "no2", reading_date, level),
            (10, "so2", reading_date, 3 * level + 0.25),
        ]
    return [
        (3 * n + 1, *key, to_decimal(value), rng.choice(UNITS))
        for n, (*key, value) in enumerate(readings)
    ]


def write_snapshot(folder: Path, seed: int = 0) -> None:
    """Write all tables to Parquet in random row order. Requires an active Spark session to parse the schemas."""
    rng = random.Random(seed)
    catalog = [(3 * entry_no, *_generate_station(rng)) for entry_no in range(50)]
    limits = [
        ("pm25", 16, 56, UNIT),
        ("pm10", 0, 56, "ug/m3"),
        ("no2", 24.125, 0, None),
        ("so2", None, None, "ppb"),
    ]
    limits += [("co", 0.001, 3800, UNIT), ("nh3", 1, 1, UNIT)]
    tables = {
        "station_catalog": (schemas.STATION_CATALOG, catalog),
        "station_responses": (
            schemas.STATION_RESPONSES,
            _generate_station_responses(rng, catalog),
        ),
        "sensor_listings": (schemas.SENSOR_LISTINGS, _generate_sensor_listings(rng)),
        "day_responses": (schemas.DAY_RESPONSES, _generate_day_responses(rng)),
        "staged_readings": (schemas.STAGED_READINGS, _generate_staged_readings(rng)),
        "locations": (
            schemas.LOCATIONS,
            [
                (station, rng.choice(NAMES[:3]), city)
                for station, city in CITIES.items()
            ],
        ),
        "measurements": (schemas.MEASUREMENTS, _generate_measurements(rng)),
        "fault_reviews": (
            schemas.FAULT_REVIEWS,
            [
                (rng.randrange(9000), rng.choice([True, False, None]))
                for _ in range(900)
            ],
        ),
        "pollutant_thresholds": (
            schemas.POLLUTANT_THRESHOLDS,
            [
                (parameter, to_decimal(who), to_decimal(cpcb), unit)
                for parameter, who, cpcb, unit in limits
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, rng.sample(rows, len(rows))),
            folder / f"{name}.parquet",
        )
