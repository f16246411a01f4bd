"""Ingest landed API responses into the staging CSV."""

from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, when

from airlens.jobs.reporting import PREVIEW_ROWS, log_preview, save_metrics
from airlens.operators import pull, replies, stations
from airlens.operators.ordering import preview_rows
from airlens.operators.staged import staged_profile
from airlens.schemas import STATION_DAY_KEYS
from airlens.session import run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.scratch import DENSE_PARQUET, materialize
from airlens.sources.staging import append_readings_csv, scan_readings_csv
from airlens.sources.versioned import save_report
from airlens.standards import PullScope

_PROFILE_LINES = 30


class PullSource(Protocol):
    """Input tables for a pull. Implemented by ``Landing`` and ``Snapshot``."""

    station_catalog: DataFrame
    sensor_listings: DataFrame
    day_responses: DataFrame


@dataclass(frozen=True)
class IngestReport:
    """Counts of already staged and pending target stations, and of the rows appended for the pending ones."""

    stations_done: int
    stations_pending: int
    rows_appended: int


def _parse_responses(spark: SparkSession, source: PullSource) -> list[DataFrame]:
    """Materialize sensor listings and daily responses so they are parsed once for both readings and failure reports."""
    return run_concurrently(
        spark,
        lambda: materialize(source.sensor_listings),
        lambda: materialize(source.day_responses, DENSE_PARQUET),
    )


def _report_skipped(
    stations: DataFrame, sensors: DataFrame, requests: DataFrame, reports: Folder
) -> int:
    """Save stations and sensors with no successful response to the ``skipped`` report and return their count."""
    observation = Observation()
    skipped = pull.find_skipped_entities(stations, sensors, requests).observe(
        observation, count("*").alias("subjects")
    )
    save_report(skipped, reports / "skipped")
    return observation.get["subjects"]


def trial_pull(
    source: PullSource,
    reports: Folder,
    scope: PullScope,
    search_text: str,
    station_count: int = 3,
) -> DataFrame:
    """Pull all sensors of the first stations matching a search to preview the data before a full pull.

    Nothing is staged. Only the date range of ``scope`` applies, not its cities or pollutants. Writes three outputs to
    ``reports``: ``figures`` (counts), ``first_records`` (a preview) and ``skipped`` (stations and sensors skipped
    because of failed responses).
    """
    entries = stations.dedup_catalog(source.station_catalog, "name", "locality")
    matches, (listings, day_responses) = run_concurrently(
        reports.spark,
        lambda: materialize(stations.search_stations(entries, search_text)),
        lambda: _parse_responses(reports.spark, source),
    )
    selected_stations = preview_rows(matches, station_count, ["entry_no"]).select(
        col("id").alias("location_id"), col("name").alias("location_name")
    )
    sensors = materialize(
        pull.join_station_sensors(
            selected_stations, replies.get_current_sensors(listings)
        )
    )
    readings, match_count, skipped_count = run_concurrently(
        reports.spark,
        lambda: materialize(pull.pull_readings(sensors, day_responses, scope)),
        matches.count,
        lambda: _report_skipped(
            selected_stations,
            sensors,
            replies.build_request_log(listings, day_responses),
            reports,
        ),
    )
    save_metrics(
        reports,
        "trial pull",
        matching_stations=match_count,
        records=readings.count(),
        skipped=skipped_count,
    )
    preview = save_report(
        preview_rows(readings, PREVIEW_ROWS, STATION_DAY_KEYS),
        reports / "first_records",
    )
    log_preview("first records", preview, STATION_DAY_KEYS)
    return readings


def ingest_readings(
    source: PullSource,
    staging: Folder,
    reports: Folder,
    scope: PullScope,
    list_failed: bool = False,
) -> IngestReport:
    """Append readings for all target stations that have no staged rows yet.

    The same call starts or resumes a pull. The append is atomic, so an interruption never leaves a station partially
    staged, and a rerun appends nothing. Stations and sensors with no successful response are saved under ``reports``
    as ``skipped``, with their last status, and the counts as ``figures``. If ``list_failed`` is set, every failed
    response is also saved there as ``failed_replies``.
    """
    targets, (listings, day_responses) = run_concurrently(
        staging.spark,
        lambda: materialize(
            stations.target_stations(source.station_catalog, scope.cities)
        ),
        lambda: _parse_responses(staging.spark, source),
    )
    requests = replies.build_request_log(listings, day_responses)
    if list_failed:
        _, failed = replies.split_failed_responses(requests)
        save_report(failed.distinct(), reports / "failed_replies")
    pending = targets
    if staging.exists():
        pending = materialize(
            stations.pending_stations(targets, scan_readings_csv(staging))
        )
    sensors = materialize(
        pull.select_target_sensors(pending, listings, scope.parameters)
    )
    appended_count, target_count, pending_count, skipped_count = run_concurrently(
        staging.spark,
        lambda: append_readings_csv(
            pull.pull_readings(sensors, day_responses, scope), staging
        ),
        targets.count,
        pending.count,
        lambda: _report_skipped(pending, sensors, requests, reports),
    )
    report = IngestReport(target_count - pending_count, pending_count, appended_count)
    save_metrics(reports, "pull", **asdict(report), skipped=skipped_count)
    return report


def profile_staging(staging: Folder, reports: Folder) -> DataFrame:
    """Save and log a profile of the staging CSV: its shape and row counts per city and per pollutant."""
    profile = save_report(
        staged_profile(scan_readings_csv(staging)), reports / "staged_profile"
    )
    log_preview("staged", profile, [desc("section"), desc("n"), "item"], _PROFILE_LINES)
    return profile


def report_failed_requests(source: PullSource, output: Folder) -> DataFrame:
    """Save responses partitioned by outcome and summarize the failures from the saved data.

    Writes ``sensor_listings`` and ``day_responses`` to ``output``, each partitioned into ``outcome=failed`` and
    ``outcome=good``.
    """
    outcome = when(replies.is_successful(), "good").otherwise("failed")

    def save_by_outcome(responses: DataFrame, name: str) -> DataFrame:
        return save_report(
            responses.withColumn("outcome", outcome),
            output / name,
            partition_by=["outcome"],
        )

    listings, day_responses = run_concurrently(
        output.spark,
        lambda: save_by_outcome(source.sensor_listings, "sensor_listings"),
        lambda: save_by_outcome(source.day_responses, "day_responses"),
    )
    return replies.summarize_failed_requests(
        replies.build_request_log(listings, day_responses)
    )
