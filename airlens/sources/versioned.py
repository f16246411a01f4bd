"""Versioned Parquet tables with atomic commits and idempotent retries.

Each commit writes its files to a new version folder, along with a manifest listing the table's active data folders.
A single rename publishes both. Existing files are never overwritten or deleted, so readers always see a consistent
snapshot and an interrupted job loses no data::

    measurements/version=1/month=2026-04-01/part-*.parquet
    measurements/version=1/month=2026-05-01/part-*.parquet     replaced by version 2
    measurements/version=2/month=2026-05-01/part-*.parquet
    measurements/version=2/_manifest.json
"""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from airlens.operators.day_sets import (
    anti_join_days,
    pack_days,
    union_day_sets,
    unpack_days,
)
from airlens.operators.skew import splittable_join
from airlens.operators.sparse_joins import split_candidates
from airlens.session import bounded_tasks
from airlens.sources.folders import VERSION_PREFIX, Folder
from airlens.sources.literals import literal_rows
from airlens.sources.scratch import DENSE_PARQUET, materialize
from airlens.sources.sql_text import quote_identifier, literal

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_BATCH_SEPARATOR = "#batch-"


@dataclass(frozen=True)
class Manifest:
    """Metadata for a table version: active data folders, applied commit labels and the ID high-water mark."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    last_id: int = 0


@dataclass(frozen=True)
class Overlap:
    """The result of matching upsert or delete keys against existing rows. Valid until the table's next commit.

    Within the ``touched`` months and buckets, ``candidates`` holds the rows that may match a key, ``spared`` the
    candidates that do not match, and ``untouched`` any remaining rows.
    """

    touched: tuple[list[date] | None, list[int] | None]
    candidates: DataFrame
    spared: DataFrame
    untouched: DataFrame | None = None

    def materialized(self) -> "Overlap":
        """Return a copy with ``spared`` materialized, to avoid recomputing it if it is read before the commit."""
        return Overlap(
            self.touched,
            self.candidates,
            materialize(self.spared, DENSE_PARQUET),
            self.untouched,
        )


def _read_manifest(table_folder: Folder) -> Manifest:
    latest = table_folder.latest_version()
    return Manifest(**json.loads(latest.read_text(_MANIFEST))) if latest else Manifest()


def format_batch_label(stream_id: str, batch_id: int) -> str:
    """Build a micro-batch commit label. Tables keep only the latest per stream, as only that batch can be replayed."""
    return f"{stream_id}{_BATCH_SEPARATOR}{batch_id}"


def parse_batch_id(label: str) -> int:
    """Extract the batch ID from a label built by ``format_batch_label``."""
    return int(label.rpartition(_BATCH_SEPARATOR)[2])


def _upsert_label(labels: list[str], label: str | None) -> list[str]:
    if not label:
        return labels
    stream_id, sep, _ = label.partition(_BATCH_SEPARATOR)
    return [
        *(
            existing
            for existing in labels
            if not (sep and existing.startswith(stream_id + sep))
        ),
        label,
    ]


def _list_partition_folders(path: str, folder: Folder) -> list[str]:
    """List the leaf partition folders under ``folder``. ``path`` is its location relative to the table root."""
    partitions = []
    for name in folder.names():
        if name.startswith("month="):
            partitions += _list_partition_folders(f"{path}/{name}", folder / name) or [
                f"{path}/{name}"
            ]
        elif name.startswith("bucket="):
            partitions.append(f"{path}/{name}")
    return partitions


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(part.split("=") for part in folder.split("/"))


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(_parse_partition_values(folder)["month"])


def _matches_partition_filter(
    folder: str, months: Collection[date] | None, buckets: Collection[int] | None
) -> bool:
    in_months = months is None or _parse_partition_month(folder) in months
    return in_months and (
        buckets is None or int(_parse_partition_values(folder)["bucket"]) in buckets
    )


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored in ``folder``.

    ``dated_by`` partitions the table by that column's month, and ``bucketed_by`` hash-partitions it into ``buckets``.
    A commit rewrites only the affected partitions, whose files are sorted by date and then by ``sorted_by``.
    ``numbered_by`` tracks that column's high-water mark, and ``sql_name`` publishes every commit to the catalog under
    that name. Writes accept a ``label`` as an idempotency key: a write with an already applied label is a no-op.

    Set ``laid_out`` for rows that are already clustered and sorted, such as those read from a table's files, to write
    them in input order without a shuffle or sort. A ``dense`` table has one row per reading. It uses stronger
    compression, and its upserts and deletes copy unaffected series without a shuffle or sort.
    """

    folder: Folder
    schema: str
    dated_by: str | None = None
    numbered_by: str | None = None
    sql_name: str | None = None
    sorted_by: Sequence[str] = ()
    bucketed_by: str | None = None
    buckets: int = 8
    dense: bool = False

    def manifest(self) -> Manifest:
        return _read_manifest(self.folder)

    def has_applied(self, label: str) -> bool:
        return label in self.manifest().labels

    def months(self) -> list[date]:
        """Return the first day of each month that has data."""
        return sorted(
            {_parse_partition_month(folder) for folder in self.manifest().folders}
        )

    def partitions_of(
        self, rows: DataFrame
    ) -> tuple[list[date] | None, list[int] | None]:
        """Return the months and buckets that ``rows`` map to. Either is None if the table is not partitioned by it."""
        partition_exprs = self._layout()
        if not partition_exprs:
            return None, None
        values = (
            rows.agg(
                *(
                    collect_set(F.expr(expr)).alias(name)
                    for name, expr in partition_exprs.items()
                )
            )
            .first()
            .asDict()
        )
        return values.get("month"), values.get("bucket")

    def read(
        self,
        months: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions. Later commits do not affect it."""
        folders = [
            folder
            for folder in self.manifest().folders
            if _matches_partition_filter(folder, months, buckets)
        ]
        if not folders:
            return literal_rows(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(f"{self.schema}, {self._key_schema()}")
        rows = reader.option("basePath", self.folder.path).parquet(
            *((self.folder / name).path for name in folders)
        )
        return rows.filter(self._month_follows_date()).drop("version", *self._layout())

    def append(
        self, rows: DataFrame, label: str | None = None, laid_out: bool = False
    ) -> int:
        """Append rows and return the number written."""
        return self._commit(rows, label, laid_out, stays=lambda folder: True)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        months: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
        laid_out: bool = False,
    ) -> int:
        """Overwrite the whole table or the given partitions and return the number of rows written."""
        return self._commit(
            rows,
            label,
            laid_out,
            stays=lambda folder: not _matches_partition_filter(folder, months, buckets),
        )

    def overlap(self, rows: DataFrame, keys: Sequence[str]) -> Overlap:
        """Find the existing rows that do not match ``rows`` on ``keys``, for reuse by ``upsert`` or ``delete``."""
        series_keys = [key for key in keys if key != "date"]
        if self.dense and series_keys and "date" in keys and self.manifest().folders:
            day_sets = materialize(pack_days(rows, series_keys))
            partition_keys = [
                key for key in series_keys if key in (self.dated_by, self.bucketed_by)
            ]
            partitions = self.partitions_of(
                unpack_days(union_day_sets(day_sets, partition_keys))
            )
            candidates, untouched = split_candidates(
                self.read(*partitions), day_sets, series_keys
            )
            return Overlap(
                partitions,
                candidates,
                anti_join_days(candidates, day_sets, series_keys, packed=True),
                untouched,
            )
        partitions = self.partitions_of(rows)
        existing = self.read(*partitions)
        return Overlap(
            partitions,
            existing,
            splittable_join(existing, rows.select(*keys).distinct(), keys, "left_anti"),
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        overlap: Overlap | None = None,
    ) -> int:
        """Insert rows, replacing all existing rows that match on ``keys``. Keys must include the partitioning columns."""
        overlap = overlap or self.overlap(rows, keys)
        incoming = (
            rows.sortWithinPartitions(*self._order())
            if self.dense and self._order()
            else rows
        )
        return self.replace(
            self._without(overlap).unionByName(incoming),
            label,
            *overlap.touched,
            laid_out=self.dense,
        )

    def delete(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        overlap: Overlap | None = None,
    ) -> None:
        """Delete existing rows that match ``rows`` on ``keys``. No-op if the affected partitions are empty."""
        if folders := self.manifest().folders:
            overlap = overlap or self.overlap(rows, keys)
            if any(
                _matches_partition_filter(folder, *overlap.touched)
                for folder in folders
            ):
                self.replace(
                    self._without(overlap), label, *overlap.touched, laid_out=self.dense
                )

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.replace(self.read().hint("rebalance"))

    def lay_out(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition and sort them, so they can be written together with ``laid_out`` rows."""
        partition_exprs = self._layout()
        if not partition_exprs:
            return rows
        rebalanced = rows.withColumns(
            {name: F.expr(expr) for name, expr in partition_exprs.items()}
        ).hint("rebalance", *partition_exprs)
        return rebalanced.sortWithinPartitions(*partition_exprs, *self._order()).drop(
            *partition_exprs
        )

    def _without(self, overlap: Overlap) -> DataFrame:
        """Return the unmatched rows of the affected partitions, clustered and sorted if the table is dense."""
        unmatched = self.lay_out(overlap.spared) if self.dense else overlap.spared
        return (
            unmatched
            if overlap.untouched is None
            else overlap.untouched.unionByName(unmatched)
        )

    def _order(self) -> list[str]:
        return list(filter(None, [self.dated_by, *self.sorted_by]))

    def _layout(self) -> dict[str, str]:
        """Return each partition column's SQL expression. Null dates and dates before ``date.min`` map to year 1."""
        partition_exprs = {
            "month": self.dated_by
            and f"trunc(greatest({self.dated_by}, DATE '{date.min}'), 'month')",
            "bucket": self.bucketed_by
            and f"int(pmod(xxhash64({self.bucketed_by}), {self.buckets}))",
        }
        return {name: expr for name, expr in partition_exprs.items() if expr}

    def _key_schema(self) -> str:
        return ", ".join(
            f"{name} {'date' if name == 'month' else 'int'}"
            for name in ["version", *self._layout()]
        )

    def _month_follows_date(self) -> str:
        """Return an always-true predicate that lets Spark prune month partitions for a ``date = ...`` filter."""
        return f"month = {self._layout()['month']}" if self.dated_by else "true"

    def _commit(
        self,
        rows: DataFrame,
        label: str | None,
        laid_out: bool,
        stays: Callable[[str], bool],
    ) -> int:
        old_manifest = self.manifest()
        if label in old_manifest.labels:
            log.info("%s has the change %s already", self.folder.name, label)
            return 0
        version = old_manifest.version + 1
        with self.folder.new_version(version) as draft:
            metrics = self._write(rows, draft, laid_out)
            version_dir = f"{VERSION_PREFIX}{version}"
            new_folders = (
                (_list_partition_folders(version_dir, draft) or [version_dir])
                if metrics["rows"]
                else []
            )
            new_manifest = Manifest(
                version,
                folders=[*filter(stays, old_manifest.folders), *new_folders],
                labels=_upsert_label(old_manifest.labels, label),
                last_id=max(old_manifest.last_id, metrics["last_id"] or 0),
            )
            draft.write_text(_MANIFEST, json.dumps(asdict(new_manifest)))
        self.register()
        return metrics["rows"]

    def _write(self, rows: DataFrame, target: Folder, laid_out: bool) -> dict[str, int]:
        observation = Observation()
        partition_exprs = self._layout()
        columns = [
            col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.schema)
        ]
        output = rows.select(*columns).withColumns(
            {name: F.expr(expr) for name, expr in partition_exprs.items()}
        )
        metrics = count("*").alias("rows"), F.max(self.numbered_by or lit(0)).alias(
            "last_id"
        )
        if partition_exprs and not laid_out:
            # Rebalancing splits large partitions and coalesces small ones, so file count tracks data size, not task count.
            sort_keys = [*partition_exprs, *self._order()]
            output = (
                output.hint("rebalance", *partition_exprs)
                .observe(observation, *metrics)
                .sortWithinPartitions(*sort_keys)
            )
        else:
            output = output.observe(observation, *metrics)
        with bounded_tasks(output.sparkSession):
            output.write.options(**(DENSE_PARQUET if self.dense else {})).partitionBy(
                *partition_exprs
            ).parquet(target.path)
        return observation.get

    def register(self) -> None:
        """Register the current snapshot in the catalog if ``sql_name`` is set.

        All versions are partitions of the typed catalog table ``<name>_versions``, which records the last registered
        version in a table property. The view ``<name>`` selects the active partitions and is replaced in a single
        statement, so SQL readers also see a consistent snapshot.
        """
        if not self.sql_name:
            return
        spark = self.folder.spark
        manifest = self.manifest()
        history_table = quote_identifier(f"{self.sql_name}_versions")
        keys = ["version", *self._layout()]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {history_table} ({self.schema}) USING parquet "
            f"PARTITIONED BY ({self._key_schema()}) LOCATION {literal(self.folder.uri())}"
        )
        last_version = int(
            dict(spark.sql(f"SHOW TBLPROPERTIES {history_table}").collect()).get(
                "last_version", 0
            )
        )
        new_partitions = [
            _parse_partition_values(folder)
            for folder in manifest.folders
            if int(_parse_partition_values(folder)["version"]) > last_version
        ]
        if new_partitions:
            specs = (
                ", ".join(
                    f"{key} = {literal(value)}" for key, value in partition.items()
                )
                for partition in new_partitions
            )
            spark.sql(
                f"ALTER TABLE {history_table} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in specs)}"
            )
            spark.sql(
                f"ALTER TABLE {history_table} SET TBLPROPERTIES (last_version = {manifest.version})"
            )
        path_expr = " || '/' || ".join(f"'{key}=' || string({key})" for key in keys)
        is_current = (
            f"{path_expr} IN ({', '.join(map(literal, manifest.folders))})"
            if manifest.folders
            else "false"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(self.sql_name)} AS "
            f"SELECT * EXCEPT ({', '.join(keys)}) FROM {history_table} WHERE {is_current} AND {self._month_follows_date()}"
        )


def list_obsolete_folders(table_folder: Folder) -> list[str]:
    """Return the paths that contain only superseded data, or an empty list if the folder is not a versioned table.

    Nothing is deleted here, because only the table owner knows when all readers of older versions have finished.
    """
    latest = table_folder.latest_version()
    if not latest or not (latest / _MANIFEST).exists():
        return []
    manifest, candidates = _read_manifest(table_folder), []
    active_folders = set(manifest.folders)
    active_versions = {folder.partition("/")[0] for folder in active_folders}
    older_versions = {
        f"{VERSION_PREFIX}{number}" for number in range(1, manifest.version)
    }
    for version in sorted(older_versions.intersection(table_folder.names())):
        candidates += (
            _list_partition_folders(version, table_folder / version)
            if version in active_versions
            else [version]
        )
    return [
        (table_folder / name).path for name in candidates if name not in active_folders
    ]


def save_report(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as a new report version that supersedes the previous one, and read them back."""
    with folder.new_version() as draft, bounded_tasks(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(draft.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.latest_version().path)


def read_report(folder: Folder) -> DataFrame:
    """Read the latest report version written by ``save_report``."""
    if not (latest := folder.latest_version()):
        raise FileNotFoundError(f"there is no report in {folder.path}")
    return folder.spark.read.parquet(latest.path)
