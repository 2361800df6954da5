"""Atomically replace a set of Parquet tables, each at the stable path ``{folder}/{table}.parquet``.

A run first writes all its tables under ``_staged``, so an interrupted write changes nothing and a
table can be derived from the one it replaces. A single new entry in ``_releases`` commits the run,
and its tables are then moved to their final paths. If that is interrupted, the next run finishes it.

Data from earlier runs is never deleted. It is moved under ``_superseded``, the only prefix that
needs a storage retention rule.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldlake.session import run_concurrently
from fieldlake.sinks.key_folders import read_partition_dirs, write_partition_dirs
from fieldlake.sinks.layout import COMPRESSION
from fieldlake.storage import Location, StateLog, escape_glob, new_run_id

RUN_MARKER = "last_successful_run"
STAGED, SUPERSEDED = "_staged", "_superseded"


def address(table: str) -> str:
    """Return a table's path relative to its release folder."""
    return f"{table}.parquet"


@dataclass(frozen=True)
class Release:
    """The currently published tables in a folder, indexed by table name."""

    folder: Location
    tables: Mapping[str, dict]

    def path(self, name: str) -> str:
        """Return the table's path, which is stable across runs and usable by any Parquet reader."""
        return f"{self.folder.uri}/{address(name)}"

    def _location(self, name: str) -> Location:
        staged_table = (
            self.folder / f"{STAGED}/{self.tables[name]['run']}/{address(name)}"
        )
        return staged_table if staged_table.exists() else self.folder / address(name)

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType.fromJson(self.tables[name]["schema"])
        )
        return reader.parquet(escape_glob(self._location(name).uri))

    def scan(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns with a full table scan.

        Much faster than ``release[name]`` for heavily partitioned tables, but does no pruning.
        """
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        read_schema = StructType([schema[column] for column in columns])
        return read_partition_dirs(
            self._location(name), read_schema, metadata.get("folders", ())
        )

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded table versions, oldest first, for a retention policy."""
        superseded_dir = self.folder / SUPERSEDED
        run_dirs = (superseded_dir / run_id for run_id in superseded_dir.names())
        return [
            f"{run_dir.uri}/{name}" for run_dir in run_dirs for name in run_dir.names()
        ]


def open_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest release published to a folder."""
    location = Location(spark, folder)
    return Release(
        location, StateLog(location / "_releases").latest().get("tables", {})
    )


def _apply_commit(folder: Location, commit: dict) -> None:
    """Apply a commit idempotently, skipping moves that any run has already completed."""
    if not commit:
        return
    staging_dir, superseded_dir = (
        folder / f"{prefix}/{commit['run']}" for prefix in (STAGED, SUPERSEDED)
    )
    pending_tables = [
        name for name in commit["tables"] if (staging_dir / address(name)).exists()
    ]
    for name in commit["replaces"]:
        if name in pending_tables or name not in commit["tables"]:
            (folder / address(name)).move_once(superseded_dir / address(name))
    for name in pending_tables:
        (staging_dir / address(name)).move_once(folder / address(name))


def publish(
    folder: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
    keep_others: bool = False,
) -> Release:
    """Replace the tables in a folder with a single atomic commit.

    Previously published tables missing from ``tables`` are retired unless ``keep_others`` is set.
    Raises ``ValueError`` if a target path exists but is not a published table.
    """
    spark = next(iter(tables.values())).sparkSession
    current = open_release(spark, folder)
    run_id = new_run_id()
    location, partition_by = current.folder, partition_by or {}
    for name in tables.keys() - current.tables.keys():
        if (location / address(name)).exists():
            raise ValueError(f"{current.path(name)} exists, and is no published table")

    def stage_table(staging_dir: Location, name: str) -> None:
        if partition_cols := partition_by.get(name):
            write_partition_dirs(
                tables[name], staging_dir / address(name), partition_cols
            )
        else:
            tables[name].write.parquet(
                f"{staging_dir.uri}/{address(name)}", compression=COMPRESSION
            )

    def build_table_metadata(name: str) -> dict:
        partitioning = (
            {"folders": list(partition_by[name])} if name in partition_by else {}
        )
        return {"run": run_id, "schema": tables[name].schema.jsonValue()} | partitioning

    def prepare_commit(previous_commit: dict) -> dict:
        _apply_commit(location, previous_commit)
        previous_tables = previous_commit.get("tables", {})
        new_tables = {name: build_table_metadata(name) for name in tables}
        return {
            "run": run_id,
            "tables": (previous_tables if keep_others else {}) | new_tables,
            "replaces": [
                name for name in previous_tables if name in tables or not keep_others
            ],
        }

    with (location / STAGED).temporary(run_id, keep_on_error=True) as staging_dir:
        run_concurrently(
            spark, [partial(stage_table, staging_dir, name) for name in tables]
        )
        commit = StateLog(location / "_releases").update(prepare_commit)
        _apply_commit(location, commit)
    return Release(location, commit["tables"])


def mark_successful_run(spark: SparkSession, folder: str) -> None:
    """Write the single-row success marker table for monitoring. Call after all data is in place.

    Its only file is replaced atomically, so monitoring never finds the table missing.
    """
    buffer = BytesIO()
    pq.write_table(
        pa.table({RUN_MARKER: [datetime.now(UTC)]}), buffer, compression=COMPRESSION
    )
    Location(spark, f"{folder}/{RUN_MARKER}/marker.parquet").write([buffer.getvalue()])
