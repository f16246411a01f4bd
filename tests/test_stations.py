"""Tests for city resolution, the station catalog and station identity resolution."""

import json
import random
import string
from collections import defaultdict

import pytest

from airlens import schemas
from airlens.jobs.catalog import refresh_station_catalog
from airlens.operators import identity, stations
from airlens.plans import ingestion
from airlens.sources.landing import scan_catalog_json
from airlens.sources.snapshot import Snapshot
from airlens.sources.versioned import read_report
from tests.rows import collect_multiset, make_dataframe, make_timestamp, collect_rows

CITY_CASES = [
    ("Pune", "Alpha, Mumbai - Y", "Pune"),
    (" Pune", "Alpha, Mumbai - Y", " Pune"),
    (None, "Beta, New Delhi - X", "New Delhi"),
    ("", "Plot 4, Andheri, Mumbai - Y", "Mumbai"),
    (None, "Sector-62, Noida - Z", "Noida"),
    (None, "Park St, Pimpri-Chinchwad - Y", "Pimpri"),
    (None, "Mill,\N{NO-BREAK SPACE}\tPune\n\N{IDEOGRAPHIC SPACE}- Y", "Pune"),
    (None, "Kothrud, Pune \N{EN DASH} Y", "Kothrud, Pune \N{EN DASH} Y"),
    (None, "A,- B, Pune - Y", "Pune"),
    (None, "A, - B", ""),
    (None, "", ""),
    (None, None, "Unknown"),
]


def test_resolves_city_from_locality_or_name(spark):
    resolved_df = stations.resolve_city(
        make_dataframe(
            spark, "locality string, name string", [case[:2] for case in CITY_CASES]
        )
    )
    assert collect_rows(resolved_df) == CITY_CASES


@pytest.mark.parametrize("form", ["lines", "array"])
def test_external_catalog_entries_are_numbered_by_position(work, tmp_path, form):
    entries = [
        {
            "id": 9,
            "name": "A, Pune - X",
            "datetimeLast": {"utc": "then"},
            "sensors": [{"parameter": {"name": "o3"}}],
        },
        {"id": 2, "name": "B [old]", "locality": "Mumbai", "ignored": True},
        {"id": 9, "name": "C"},
    ]
    text = (
        "\n".join(map(json.dumps, entries))
        if form == "lines"
        else "\n" + json.dumps(entries, indent=2)
    )
    (tmp_path / "catalog.json").write_text(text)
    assert sorted(
        collect_rows(stations.station_profile(scan_catalog_json(work / "catalog.json")))
    ) == [
        (1, 9, "Pune", "then", "o3"),
        (2, 2, "Mumbai", "N/A", ""),
        (3, 9, "C", "N/A", ""),
    ]


def test_refresh_overwrites_catalog_and_records_rejected_pages(spark, work):
    def refresh(*pages):
        responses_df = make_dataframe(
            spark,
            schemas.STATION_RESPONSES,
            [(n, make_timestamp(n), *page) for n, page in enumerate(pages)],
        )
        return sorted(
            collect_rows(
                refresh_station_catalog(
                    responses_df, work / "catalog", work / "reports"
                ),
                "id",
                "name",
            )
        )

    # The truncated body and the error page are synthetic test data.
    pages = [
        (200, '{"results": [{"id": 2, "name": "b"}]}'),
        (200, '{"results": [{"id": 3}'),
        (502, "<html>"),
    ]
    assert refresh((200, '{"results": [{"id": 1, "name": "a"}]}')) == [(1, "a")]
    assert refresh(*pages) == refresh(*pages) == [(2, "b")]
    rejected_df = read_report(work / "reports" / "rejected_pages")
    assert sorted(collect_rows(rejected_df, "problem", "body")) == [
        ("failed", "<html>"),
        ("unreadable", pages[1][1]),
    ]


def flood_fill_components(nodes, groups) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(len({component_ids[node] for node in group}) > 1 for group in groups):
        for group in groups:
            component_ids.update(
                dict.fromkeys(group, min(component_ids[node] for node in group))
            )
    return component_ids


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1150), 150)
    edges = [*zip(chain, chain[1:]), *((2500, leaf) for leaf in range(2000, 2200))]
    edges += [(n, n + 1) for n in range(3000, 3040)] + [
        tuple(rng.sample(range(-60, 60), 2)) for _ in range(70)
    ]
    expected = flood_fill_components({node for edge in edges for node in edge}, edges)
    components_df = identity.connected_components(
        make_dataframe(
            spark, "high bigint, low bigint", [(max(x), min(x)) for x in edges]
        )
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_identity_groups_match_flood_fill_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    snapshot = Snapshot(spark, data_dir)
    stations_by_match_key = defaultdict(set)
    entries = collect_rows(snapshot.station_catalog, "id", "name")
    station_ids = {station for station, _ in entries}
    ascii_lower_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for station, name in entries:
        if normalized_name := (name or "").strip(" ").translate(ascii_lower_table):
            stations_by_match_key[normalized_name].add(station)
    for station, status, sensor in collect_rows(
        snapshot.sensor_listings, "location_id", "status", "sensor_id"
    ):
        if status == 200 and sensor is not None and station in station_ids:
            stations_by_match_key[sensor].add(station)
    component_ids = flood_fill_components(station_ids, stations_by_match_key.values())
    expected = {
        (station, component_id, list(component_ids.values()).count(component_id)): 1
        for station, component_id in component_ids.items()
    }
    assert (
        collect_multiset(ingestion.station_identity_groups(spark, data_dir)) == expected
    )
