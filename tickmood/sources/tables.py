"""Date-partitioned tables stored as plain Parquet and modified only through Spark's own writer.

``DatePartitionedTable``  is updated by overwriting whole partitions. It suits results with few rows per date.
``AppendOnlyTable``       adds one directory per micro-batch, exactly once, and can be read as a stream.
``MergeOnReadTable``      is an ``AppendOnlyTable`` in which a newer row supersedes an older one with the same key.

Each table stores metadata next to its partitions, in paths that Parquet readers ignore:

``_schema.json``  the column names and types, which every write must match.
``_rewrites/``    the staged rows of an overwrite in progress.
``_open/``        the tags of uncommitted batches; ``_batches/`` holds those of committed batches.
``_expired/``     the retention cutoffs that have been applied.

A table supports one writer at a time, and maintenance counts as a writer. If a rewrite and an append
do overlap, ``TableLockedError`` is raised. This is best-effort conflict detection, not a real lock.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from itertools import chain, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import (
    MINUTES_PER_DAY,
    date_of_minute,
    epoch_minute,
    instant,
    minute_number,
)
from tickmood.operators.joins import union_by_name
from tickmood.operators.keyed import deduplicate_single_scan, deduplicate_keep_null_keys
from tickmood.schemas import LONG, build_schema
from tickmood.sources.datasets import read_parquet_stream
from tickmood.sources.files import HadoopPath, ManagedDirectory, StorageUsage
from tickmood.sources.scratch import create_small_df

PartitionDate = date | None
DataFrameFilter = Callable[[DataFrame], DataFrame]
ScanFunction = Callable[[Iterable[str]], DataFrame]

TARGET_FILE_BYTES = 128 * 1024 * 1024

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_MINUTE = "minute_number"
# Each row group is read by a single task, so a target-sized file needs several to be read in parallel.
_ROW_GROUP_BYTES = 16 * 1024 * 1024
# The range predicates are evaluated for every scanned row, so a long filter costs more than page skipping saves.
_MOST_RANGES_IN_FILTER = 8


class SchemaMismatchError(ValueError):
    """Raised when the rows being written don't match the table's stored column names and types."""


class UnmanagedDirectoryError(ValueError):
    """Raised when a directory holds data that wasn't written as one of these tables. The data is left untouched."""


class TableLockedError(RuntimeError):
    """Raised when another job is modifying the table, or was interrupted while doing so and must be rerun."""


def everything(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the date of ``time_column`` and sorted by time within each file.

    Spark can't skip Parquet pages when filtering on a ``timestamp_ntz``. A large table that is read
    ``by_minute`` therefore also stores each row's epoch minute in a column hidden from readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    date_column: str = "event_date"
    by_minute: bool = False

    def create(self) -> dict[str, str]:
        """Create the table if it doesn't exist and return its stored column types. Writes call this automatically."""
        schema_file = self._root / "_schema.json"
        if not schema_file.exists():
            if self._root.names():
                raise UnmanagedDirectoryError(
                    f"{self.path} holds data but has no _schema.json"
                )
            schema_file.write_text(json.dumps(_get_column_types(self.schema)))
        return json.loads(schema_file.read_text())

    def read(
        self,
        days: Iterable[PartitionDate] | None = None,
        narrow: DataFrameFilter = everything,
    ) -> DataFrame:
        """Read the given dates (all by default), filtered by ``narrow``. A table that was never written is empty."""
        partitions = self._folders(days).values()
        return self._current_rows(
            partitions, lambda paths: narrow(self._scan(paths)), whole=True
        )

    def read_minutes(
        self,
        minutes: Collection[int],
        narrow: DataFrameFilter = everything,
        without_batch: str | None = None,
    ) -> DataFrame:
        """Like ``read``, but for ``clock.epoch_minute`` values. The result may also include rows from other minutes.

        ``without_batch`` excludes any output left by a failed attempt at the batch with that tag.
        """
        partitions = (
            [path for path in paths if not path.endswith(f"/batch={without_batch}")]
            for paths in self._folders(set(map(date_of_minute, minutes))).values()
        )
        return self._current_rows(
            partitions, lambda paths: narrow(self._scan(paths, minutes))
        )

    def days(self) -> set[PartitionDate]:
        """Return the partition dates that contain rows."""
        return set(self._folders())

    def latest_time(self) -> datetime | None:
        """Return the table's maximum timestamp, scanning only the latest partition."""
        last_day = sorted(self.days() - {None})[-1:]
        return (
            self._scan(chain(*self._folders(last_day).values()))
            .agg(F.max(self.time_column))
            .first()[0]
        )

    def day_begins_before(self, timestamp: datetime) -> bool:
        """Check for an earlier row on the same date. Versions of a row share a timestamp, so no merge is needed."""
        end_minute = minute_number(timestamp)
        rows = self._scan(
            chain(*self._folders([timestamp.date()]).values()),
            range(end_minute - MINUTES_PER_DAY, end_minute + 1),
        )
        return not rows.filter(col(self.time_column) < instant(timestamp)).isEmpty()

    def usage(
        self, days: Iterable[PartitionDate] | None = None
    ) -> dict[PartitionDate, StorageUsage]:
        """Return the file count and total size of each partition."""
        return {
            day: (self._root / self._name(day)).usage()
            for day in self._listed(self._root, days)
        }

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[PartitionDate] = (),
        file_bytes: int = TARGET_FILE_BYTES,
        most_files: Mapping[PartitionDate, int] | None = None,
    ) -> None:
        """Overwrite the partitions in ``days``, and every partition present in ``rows``, with ``rows``.

        ``rows`` may be read from this table. Overwrites aren't atomic, so the rows are first staged
        with a manifest of the partitions they replace. Readers use the staged copy while the manifest
        is pending, and after an interruption the next rewrite completes the overwrite from that copy.
        """
        rows = self._admit(rows)
        self.finish_rewrites()
        existing_days = self.days()
        if not existing_days:
            self._write(rows)
            return
        staging_dir = ManagedDirectory(self._root / "_rewrites", "rewrite")
        try:
            self._stage(rows, staging_dir / "rows")
        except BaseException:
            staging_dir.remove()
            raise
        file_counts = dict.fromkeys(existing_days & set(days), 0)
        for day in self._listed(staging_dir / "rows"):
            target_files = math.ceil(
                (staging_dir / "rows" / self._name(day)).usage().size / file_bytes
            )
            file_counts[day] = min(
                target_files, (most_files or {}).get(day, target_files)
            )
        (staging_dir / "pending.json").write_text(
            json.dumps({self._name(day): n for day, n in file_counts.items()})
        )
        self.finish_rewrites()
        staging_dir.remove()

    def finish_rewrites(self) -> None:
        """Complete all pending overwrites, including those left by an interrupted run."""
        for staging_dir, manifest in self._pending_rewrites():
            overwrites = (
                partial(self._overwrite_day, staging_dir / "rows", *entry)
                for entry in manifest.items()
            )
            run_concurrently(self.spark, overwrites)
            (staging_dir / "pending.json").rename(staging_dir / "finished.json")

    def leftovers(self) -> list[str]:
        """Return the orphaned staging directories of interrupted runs. They are no longer read."""
        rewrites_dir = self._root / "_rewrites"
        staging_dirs = (rewrites_dir / name for name in rewrites_dir.names())
        return [
            staging_dir.path
            for staging_dir in staging_dirs
            if not (staging_dir / "pending.json").exists()
        ]

    def expired_before(self) -> datetime | None:
        """Return the latest retention cutoff, or None if retention has never been applied."""
        return max(
            map(datetime.fromisoformat, (self._root / "_expired").names()), default=None
        )

    def note_expiry(self, cutoff: datetime) -> None:
        self.create()
        (self._root / "_expired" / cutoff.isoformat().replace(":", "")).touch()

    @property
    def _root(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _name(self, day: PartitionDate) -> str:
        return f"{self.date_column}={day or _NULL_FOLDER}"

    def _listed(
        self, parent: HadoopPath, days: Iterable[PartitionDate] | None = None
    ) -> dict[PartitionDate, set[str]]:
        """Map each given date under ``parent`` to its data directories: the partition itself, or one per batch."""
        pattern = (
            f"{self.date_column}=*" if days is None else ",".join(map(self._name, days))
        )
        paths_by_day = defaultdict(set)
        for entry in parent.names(f"{{{pattern}}}/*") if pattern else ():
            partition, name = entry.split("/")
            paths_by_day[_parse_partition_date(partition)].add(
                f"{parent.path}/{entry if name.startswith('batch=') else partition}"
            )
        return dict(paths_by_day)

    def _folders(
        self, days: Iterable[PartitionDate] | None = None
    ) -> dict[PartitionDate, set[str]]:
        """Map each given date to its current data directories, using the staged copies during an overwrite."""
        days = None if days is None else set(days)
        paths_by_day = self._listed(self._root, days)
        for staging_dir, manifest in self._pending_rewrites():
            paths_by_day = {
                day: paths
                for day, paths in paths_by_day.items()
                if self._name(day) not in manifest
            }
            paths_by_day |= self._listed(staging_dir / "rows", days)
        return paths_by_day

    def _pending_rewrites(self) -> list[tuple[HadoopPath, dict[str, int]]]:
        rewrites_dir = self._root / "_rewrites"
        manifest_paths = rewrites_dir.names("*/pending.json")
        return [
            (
                rewrites_dir / path.partition("/")[0],
                json.loads((rewrites_dir / path).read_text()),
            )
            for path in manifest_paths
        ]

    def _current_rows(
        self,
        partitions: Iterable[Collection[str]],
        scan: ScanFunction,
        whole: bool = False,
    ) -> DataFrame:
        """Return the current rows in each partition's directories. ``whole`` means ``scan`` has no minute filter."""
        return scan(chain(*partitions))

    def _scan(
        self, directories: Iterable[str], minutes: Collection[int] = ()
    ) -> DataFrame:
        paths_by_base = defaultdict(list)
        for directory in sorted(directories):
            paths_by_base[directory.rpartition(f"/{self.date_column}=")[0]].append(
                directory
            )
        if not paths_by_base:
            return create_small_df(self.spark, [], self.schema)
        read_schema = build_schema(self.schema, **{_MINUTE: LONG})
        rows = union_by_name(
            self.spark.read.schema(read_schema).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        )
        return (
            rows.filter(_build_range_filter(minutes))
            if minutes and self.by_minute
            else rows
        ).select(self.schema.names)

    def _admit(self, rows: DataFrame) -> DataFrame:
        """Validate ``rows`` against the stored schema and return them in the stored column order."""
        expected_types = self.create()
        actual_types = _get_column_types(rows.schema)
        if actual_types != expected_types:
            raise SchemaMismatchError(
                f"{self.path} stores {expected_types}, but the rows are {actual_types}"
            )
        return rows.select(*expected_types)

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.date_column, col(self.time_column).cast("date"))

    def _stage(self, rows: DataFrame, staging_path: HadoopPath) -> None:
        """Write globally sorted part files whose names follow time order. A row hash breaks timestamp ties."""
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        partitioned_df = self._dated(
            rows.repartitionByRange(self.time_column, xxhash64(*hashable_columns))
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            self.date_column, self.time_column
        )
        _writer(sorted_df).partitionBy(self.date_column).parquet(staging_path.path)

    def _write(self, rows: DataFrame, *subpartition_columns: str) -> None:
        """Write evenly sized files. The rebalance hint splits a skewed date across multiple tasks."""
        rows = self._dated(rows).hint("rebalance", self.date_column)
        self._overwrite_folders(
            rows.sortWithinPartitions(
                self.date_column, *subpartition_columns, self.time_column
            ),
            *subpartition_columns,
        )

    def _overwrite_folders(
        self, rows: DataFrame, *subpartition_columns: str, **options: int
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``."""
        writer = self._folder_writer(
            rows, self.date_column, *subpartition_columns
        ).options(**options)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _overwrite_day(
        self, staging_path: HadoopPath, name: str, max_files: int
    ) -> None:
        """Overwrite a partition by concatenating its staged part files into at most ``max_files`` files."""
        if not max_files:
            self._overwrite_whole_day(self._scan([]), name)
            return
        reader = self.spark.read.schema(self.schema)
        partition_dir = staging_path / name
        part_dfs = [
            reader.option("basePath", staging_path.path)
            .parquet((partition_dir / file_name).path)
            .select(self.schema.names)
            for file_name in partition_dir.names()
        ]
        num_tasks = min(max_files, len(part_dfs))
        boundaries = [
            len(part_dfs) * task // num_tasks for task in range(num_tasks + 1)
        ]
        task_dfs = [
            union_by_name(part_dfs[start:end]).coalesce(1)
            for start, end in pairwise(boundaries)
        ]
        # Spark runs a union of only single-partition inputs as one task; adding an empty range prevents that.
        rows = (
            union_by_name([*task_dfs, self.spark.range(0).drop("id")])
            if num_tasks > 1
            else task_dfs[0]
        )
        options = {}
        if max_files // num_tasks > 1:
            max_task_rows = (
                rows.groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
            options["maxRecordsPerFile"] = math.ceil(
                max_task_rows / (max_files // num_tasks)
            )
        self._refill_day(rows, name, **options)

    def _refill_day(self, rows: DataFrame, name: str, **options: int) -> None:
        """Overwrite one partition. The date is a literal because a computed one would make the writer sort the rows."""
        self._overwrite_folders(
            rows.withColumn(
                self.date_column, _date_literal(_parse_partition_date(name))
            ),
            **options,
        )

    def _overwrite_whole_day(self, rows: DataFrame, name: str, **options: int) -> None:
        """Overwrite one partition in static mode, which unlike dynamic mode also clears it when ``rows`` is empty."""
        writer = self._folder_writer(
            rows.withColumn("batch", lit("merged")), "batch"
        ).options(**options)
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{name}", mode="overwrite"
        )

    def _folder_writer(
        self, rows: DataFrame, *partition_columns: str
    ) -> DataFrameWriter:
        if self.by_minute:
            rows = rows.withColumn(_MINUTE, epoch_minute(self.time_column))
        return _writer(
            rows
            if self.date_column in partition_columns
            else rows.drop(self.date_column)
        ).partitionBy(*partition_columns)


@dataclass(frozen=True)
class AppendOnlyTable(DatePartitionedTable):
    """An append-only table in which each batch has its own ``batch=<tag>`` subpartition within a date."""

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append a batch idempotently. Retrying a committed batch is a no-op; retrying a failed one overwrites it."""
        if self.has_batch(tag):
            return
        rows = self._admit(rows)
        if self._pending_rewrites():
            raise TableLockedError(
                f"upkeep of {self.path} is running, or was stopped and has to be run again"
            )
        marker = self._root / "_open" / tag
        marker.touch()
        self._write(rows.withColumn("batch", lit(tag)), "batch")
        marker.rename((self._root / "_batches").make() / tag)

    def has_batch(self, tag: str) -> bool:
        return (self._root / "_batches" / tag).exists()

    def read_batch(self, tag: str) -> DataFrame:
        """Read the rows appended by a batch. Only valid if no maintenance has run since."""
        paths = chain(*self._folders().values())
        return self._scan(
            path for path in paths if unquote(path).endswith(f"/batch={tag}")
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the appended rows as a stream. Rows rewritten by maintenance are redelivered."""
        return read_parquet_stream(
            self.spark,
            self._root.make().path,
            self.schema,
            files_per_batch,
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
        )

    def _stage(self, rows: DataFrame, staging_path: HadoopPath) -> None:
        """Stage the rows, aborting if a batch is appended concurrently because the overwrite would delete it."""
        initial_batch_count = self._finished_batches()
        super()._stage(rows, staging_path)
        if self._finished_batches() != initial_batch_count:
            raise TableLockedError(
                f"a batch was appended to {self.path} during its rewrite"
            )

    def _finished_batches(self) -> int:
        uncommitted_tags = (self._root / "_open").names()
        if uncommitted_tags:
            raise TableLockedError(
                f"{self.path} has an unfinished batch: {', '.join(uncommitted_tags)}"
            )
        return (self._root / "_batches").make().usage().files

    def _refill_day(self, rows: DataFrame, name: str, **options: int) -> None:
        self._overwrite_whole_day(rows, name, **options)


@dataclass(frozen=True)
class MergeOnReadTable(AppendOnlyTable):
    """A table with one row per key, upserted using merge-on-read.

    Corrections arrive days late, so at scale every batch touches every partition, and rewriting
    those partitions would copy the table once per batch. An upsert therefore writes only its own rows.
    Reading a partition with several batches keeps the highest ``version`` of each key, and compaction
    persists that result. Upserts never replace files, so other jobs can read concurrently.

    The key includes the time column, so all versions of a row share a partition. Keys containing a null
    never match. A reader's ``narrow`` runs before the merge, so it must filter on key columns only.
    """

    key: tuple[str, ...] = field(kw_only=True)
    version: str = field(default="arrival_id", kw_only=True)

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Insert or replace rows by key. ``rows`` must not contain duplicate keys."""
        self.append(rows, tag)

    def _current_rows(
        self,
        partitions: Iterable[Collection[str]],
        scan: ScanFunction,
        whole: bool = False,
    ) -> DataFrame:
        single_batch_paths, multi_batch_paths = [], []
        for batch_paths in partitions:
            (multi_batch_paths if len(batch_paths) > 1 else single_batch_paths).extend(
                batch_paths
            )
        if not multi_batch_paths:
            return scan(single_batch_paths)
        if whole:
            # Each key has at most one version per batch, so there are no hot keys.
            merged_df = deduplicate_single_scan(
                scan(multi_batch_paths), self.key, self.version, hot_keys=False
            )
        else:
            merged_df = deduplicate_keep_null_keys(
                scan(multi_batch_paths), self.key, self.version
            )
        return (
            merged_df.unionByName(scan(single_batch_paths))
            if single_batch_paths
            else merged_df
        )


def _writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the ``_SUCCESS`` marker, so partition directories contain only data files."""
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def _build_range_filter(minutes: Collection[int]) -> str:
    """Build a predicate that covers all ``minutes`` with a limited number of ranges, excluding the widest gaps."""
    sorted_minutes = sorted(minutes)
    gaps = sorted(
        (gap for gap in pairwise(sorted_minutes) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        sorted_minutes[0],
        *sorted(chain(*gaps[: _MOST_RANGES_IN_FILTER - 1])),
        sorted_minutes[-1],
    ]
    return " OR ".join(
        f"{_MINUTE} BETWEEN {start} AND {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    )


def _parse_partition_date(partition_name: str) -> PartitionDate:
    value = partition_name.partition("=")[2]
    return None if value == _NULL_FOLDER else date.fromisoformat(value)


def _date_literal(day: PartitionDate) -> Column:
    return lit(day and day.isoformat()).cast("date")


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
