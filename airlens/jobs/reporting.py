"""Job logging and metrics helpers. Full results are written to tables; only a short preview is logged."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from airlens.operators.ordering import preview_rows
from airlens.sources.folders import Folder

log = logging.getLogger("airlens")

PREVIEW_ROWS = 5

_METRICS_FILE = "figures.json"


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between two stages."""


def log_preview(
    title: str, df: DataFrame, order_by: Sequence[Column | str], n: int = PREVIEW_ROWS
) -> None:
    """Log the first ``n`` rows in the given order."""
    lines = [str(row.asDict()) for row in preview_rows(df, n, order_by).collect()]
    log.info("%s: %s", title, "".join(f"\n  {line}" for line in lines) or "none")


def save_metrics(folder: Folder, title: str, **figures) -> None:
    """Log a job's metrics and save them as a new version under ``folder / "figures"``."""
    log.info("%s: %s", title, figures)
    with (folder / "figures").new_version() as staging_dir:
        staging_dir.write_text(_METRICS_FILE, json.dumps(figures))


def read_metrics(folder: Folder) -> dict:
    """Return the latest metrics that ``save_metrics`` wrote to ``folder``."""
    return json.loads((folder / "figures").latest_version().read_text(_METRICS_FILE))


def run_stage_once(
    checkpoint_dir: Folder, stage: str, stage_fn: Callable[[], dict | None]
) -> dict | None:
    """Run a stage and checkpoint its metrics, or return the saved metrics if a previous attempt completed it."""
    stage_dir = checkpoint_dir / stage
    if stage_dir.exists():
        log.info("stage %s was finished before", stage)
    else:
        with checkpoint_dir.draft() as staging_dir:
            staging_dir.write_text(_METRICS_FILE, json.dumps(stage_fn()))
            staging_dir.rename_to(stage_dir)
    return json.loads(stage_dir.read_text(_METRICS_FILE))


def reconcile_counts(**counts: int) -> None:
    """Raise ``ReconciliationError`` unless all the named counts are equal."""
    if len(set(counts.values())) > 1:
        raise ReconciliationError(f"row counts differ: {counts}")
