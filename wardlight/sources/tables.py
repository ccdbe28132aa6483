"""Parquet tables with atomic, idempotent writes, so retries never duplicate or lose rows.

Each write goes to a new folder and is committed by a small version file that lists it. This makes
writes atomic, even on an object store, and gives readers snapshot isolation. A write is skipped if
its ``Load`` has already been committed. Each table supports only one writer at a time.
"""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import accumulate
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count_if, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from wardlight.functions.times import utc_date
from wardlight.session import cached, run_concurrently, records_to_df
from wardlight.sources.files import Location
from wardlight.sources.journal import CommitLog
from wardlight.sources.schemas import DATE

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE = "_schema.json"
_ROWS_PER_FILE = 10_000_000
_SMALL_FOLDER_BYTES = 2**20
_MAX_CONCURRENT_WRITES = 8

DayFilter = Callable[[date | None], bool]
Transform = Callable[[DataFrame], DataFrame]

# Per-table queue of (superseded time, path) for paths this process both created and superseded.
_superseded_by_this_process: dict[str, deque[tuple[datetime, str]]] = defaultdict(deque)


class Load(NamedTuple):
    """Idempotency key of a write. A stream numbers its batches in order under one ``source``."""

    source: str
    number: int = 0

    @staticmethod
    def fingerprint(*columns: str) -> Column:
        """Build an aggregate checksum that is independent of row order and file layout."""
        return concat_ws(
            "-", F.count("*"), F.sum(xxhash64(*columns).cast("decimal(20)"))
        )

    @classmethod
    def of(cls, df: DataFrame) -> "Load":
        """Derive a load from the contents of ``df``, so duplicate deliveries are detected."""
        return cls(df.agg(cls.fingerprint(*df.columns)).first()[0])


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    Rows are partitioned by the date column ``partition`` and sorted by ``cluster_by`` within each
    file. If ``partition_time`` is set, the partition column is derived from its UTC date.
    """

    schema: StructType
    partition: str | None = None
    partition_time: str | None = None
    cluster_by: Sequence[str] = ()

    def day(self) -> Column:
        """Return the expression for a row's partition date."""
        return (
            utc_date(self.partition_time)
            if self.partition_time
            else col(self.partition)
        )

    def stored_schema(self) -> StructType:
        """Return the read schema, including the partition column."""
        derived_fields = (
            [StructField(self.partition, DATE)] if self.partition_time else []
        )
        return StructType(self.schema.fields + derived_fields)

    def days_of(self, df: DataFrame) -> DayFilter:
        """Scan ``df`` and return a filter that matches its partition dates."""
        return {
            day for (day,) in df.select(self.day()).distinct().collect()
        }.__contains__

    def write(self, df: DataFrame, path: str, rebalance: bool = True) -> None:
        """Write ``df`` to a new folder. A null in a required column fails the write."""
        df = df.selectExpr(*map(_build_checked_column_expr, self.schema))
        partition_cols = [self.partition] if self.partition else []
        if partition_cols:
            df = df.withColumn(self.partition, self.day())
        if rebalance:
            # Unlike a repartition, a rebalance splits a skewed date partition across many tasks.
            df = df.hint("rebalance", *partition_cols)
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self.cluster_by)
        df.write.partitionBy(*partition_cols).parquet(path)


def _build_checked_column_expr(column: StructField) -> str:
    expr = f"cast({column.name} AS {column.dataType.simpleString()})"
    if not column.nullable:
        expr = f"coalesce({expr}, raise_error('Null in required column {column.name}'))"
    return f"{expr} AS {column.name}"


@dataclass(frozen=True)
class _Snapshot:
    """A table version: active folders with their compaction levels, and each source's last load."""

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def has(self, load: Load) -> bool:
        return self.loads.get(load.source, -1) >= load.number

    def on(self, day_filter: DayFilter) -> list[str]:
        return [
            folder
            for folder in self.folders
            if day_filter(_parse_partition_date(folder))
        ]


def _parse_partition_date(folder: str) -> date | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


def _repartition_by_file_count(
    scan_df: DataFrame, day_col: Column, file_counts: dict[date | None, int]
) -> DataFrame:
    """Repartition each date into one task per target file. Dates never share a task."""
    task_ranges = (
        {"_day": day, "_files": count, "_first": offset}
        for (day, count), offset in zip(
            file_counts.items(), accumulate(file_counts.values(), initial=0)
        )
    )
    task_ranges_df = records_to_df(
        scan_df.sparkSession, task_ranges, "_day date, _files int, _first int"
    )
    return (
        scan_df.withColumn(
            "_spread", xxhash64("_metadata.file_size", "_metadata.row_index")
        )
        .join(broadcast(task_ranges_df), day_col.eqNullSafe(col("_day")))
        .withColumn("_task", F.expr("int(_first + pmod(_spread, _files))"))
        .repartitionById(sum(file_counts.values()), "_task")
    )


def every_day(_: date | None) -> bool:
    """Match every partition."""
    return True


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a ``Table`` rather than plain Parquet files."""
    return (Location(spark, path) / _SCHEMA_FILE).exists()


class Table:
    """A versioned Parquet table. Opening creates it if missing and fails on a schema mismatch.

    Read it only through this class: a plain Parquet reader would also see superseded folders.
    Compaction is tiered: once a partition has ``MERGE_AT`` folders at one level, they are merged
    into one at the next. A stream therefore leaves few folders and rewrites each row only a
    logarithmic number of times. An oversized folder is promoted to the next level without being
    rewritten, so late rows do not trigger a rewrite of the whole partition.

    If the rows are partial aggregates, ``reduce`` combines them during merges and on read. If a
    ``grace`` period is set, every write ends with ``remove_superseded``.
    """

    MERGE_AT = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        reduce: Transform = lambda df: df,
        grace: timedelta | None = None,
    ):
        self.spark, self.layout = spark, layout
        self.root = Location(spark, path)
        self._reduce, self._grace = reduce, grace
        self._versions = CommitLog(self.root / "_versions")
        schema_file = self.root / _SCHEMA_FILE
        if not schema_file.exists():
            schema_file.publish_json(layout.schema.jsonValue())
        elif StructType.fromJson(schema_file.read_json()) != layout.schema:
            raise ValueError(f"The table at {path} has another schema.")

    def _current(self) -> _Snapshot:
        version, manifest = self._versions.read()
        return _Snapshot(version, **manifest or {})

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self.layout.stored_schema()
        if not folders:
            return records_to_df(self.spark, [], schema)
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).select(*schema.names)

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self.layout.partition:
            return [write_dir]
        return [
            f"{write_dir}/{entry}"
            for entry in (self.root / write_dir).names()
            if "=" in entry
        ]

    def has(self, load: Load) -> bool:
        """Return whether ``load`` has been committed."""
        return self._current().has(load)

    def sources(self) -> set[str]:
        """Return the sources of all committed loads."""
        return set(self._current().loads)

    def days(self) -> list[date | None]:
        """Return the sorted dates of non-empty partitions, with None (the null partition) first."""
        return sorted(
            {*map(_parse_partition_date, self._current().folders)},
            key=lambda day: day or date.min,
        )

    def read(self, day_filter: DayFilter = every_day) -> DataFrame:
        """Read matching partitions from the current snapshot, without listing any others."""
        return self._reduce(self._scan(self._current().on(day_filter)))

    def read_as_filed(self, day_filter: DayFilter = every_day) -> DataFrame:
        """Read matching partitions as stored. ``starts_file`` flags the first row of each file."""
        folders = self._current().on(day_filter)
        is_first_row = col("_metadata.row_index") == 0 if folders else lit(False)
        return self._scan(folders).withColumn("starts_file", is_first_row)

    def _write(self, df: DataFrame, rebalance: bool = True) -> Location:
        target = self.root.new_folder("write=w")
        self.layout.write(df, target.path, rebalance)
        return target

    def _commit(
        self,
        snapshot: _Snapshot,
        replaced_folders: Sequence[str],
        target: Location,
        load: Load | None = None,
        merges: int = 0,
    ) -> _Snapshot:
        new_folders = self._folders_in(target.path.rpartition("/")[2])
        folders = snapshot.folders | dict.fromkeys(new_folders, merges)
        for folder in replaced_folders:
            del folders[folder]
        loads = snapshot.loads | dict([load] if load else [])
        superseded = self._versions.write(
            snapshot.number, {"folders": folders, "loads": loads}
        )
        superseded += [self.root / folder for folder in replaced_folders] + (
            [] if new_folders else [target]
        )
        now = datetime.now(UTC)
        _superseded_by_this_process[self.root.path].extend(
            (now, loc.path) for loc in superseded if loc.is_own
        )
        if self._grace is not None:
            self.remove_superseded(self._grace)
        return _Snapshot(snapshot.number + 1, folders, loads)

    def _outsized(self, folders: Sequence[str]) -> list[str]:
        """Return the ``folders`` already larger than a merge of median-sized ones would be."""
        sizes = {folder: (self.root / folder).size() for folder in folders}
        max_bytes = max(self.MERGE_AT * median(sizes.values()), _SMALL_FOLDER_BYTES)
        return [folder for folder, size in sizes.items() if size > max_bytes]

    def _merge_crowded(self, snapshot: _Snapshot, merges: int = 0) -> None:
        folders_by_day = defaultdict(list)
        for folder in (
            name for name, level in snapshot.folders.items() if level == merges
        ):
            folders_by_day[_parse_partition_date(folder)].append(folder)
        if merge_groups := [
            group for group in folders_by_day.values() if len(group) >= self.MERGE_AT
        ]:
            promoted = {
                name: merges + 1
                for group in merge_groups
                for name in self._outsized(group)
            }
            to_merge = [
                name for group in merge_groups for name in group if name not in promoted
            ]
            snapshot = _Snapshot(
                snapshot.number, snapshot.folders | promoted, snapshot.loads
            )
            target = self._write(self._reduce(self._scan(to_merge)))
            self._merge_crowded(
                self._commit(snapshot, to_merge, target, merges=merges + 1), merges + 1
            )

    def rewrite(
        self, day_filter: DayFilter, transform: Transform, load: Load | None = None
    ) -> None:
        """Overwrite matching partitions with the result of applying ``transform`` to their rows.

        Omit ``load`` only if ``transform`` is idempotent.
        """
        snapshot = self._current()
        if not (load and snapshot.has(load)):
            replaced_folders = snapshot.on(day_filter)
            target = self._write(transform(self._scan(replaced_folders)))
            self._merge_crowded(self._commit(snapshot, replaced_folders, target, load))

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df`` unless ``load`` has already been committed."""
        self.rewrite(lambda _: False, lambda _: self._reduce(df), load)

    def append_each(self, loads: Sequence[tuple[DataFrame, Load]]) -> None:
        """Append a backlog of ``loads``, committing each separately in the given order.

        A single small load underutilises the cluster, so several are written concurrently.
        """
        for start in range(0, len(loads), _MAX_CONCURRENT_WRITES):
            planned_snapshot = _Snapshot(loads=self._current().loads)
            write_tasks = {}
            for df, load in loads[start : start + _MAX_CONCURRENT_WRITES]:
                if not planned_snapshot.has(load):
                    planned_snapshot.loads[load.source] = load.number
                    write_tasks[load] = partial(self._write, self._reduce(df))
            if write_tasks:
                for load, target in zip(
                    write_tasks, run_concurrently(self.spark, *write_tasks.values())
                ):
                    self._merge_crowded(self._commit(self._current(), [], target, load))

    def fold(self, df: DataFrame, reduce: Transform, load: Load) -> None:
        """Merge partial aggregates into their partitions by reducing existing and new rows."""

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return reduce(existing_df.select(*self.layout.schema.names).unionByName(df))

        if not (self.layout.partition and self.days()):
            self.rewrite(every_day, merge_with_existing, load)
        elif not self.has(load):
            with cached(df):
                self.rewrite(self.layout.days_of(df), merge_with_existing, load)

    def expire(self, time_col: str, cutoff: datetime) -> None:
        """Delete rows whose ``time_col``, the source of the partition date, is before ``cutoff``.

        Partitions entirely before the cutoff are dropped without being read.
        """
        cutoff_date = cutoff.astimezone(UTC).date()
        day_col = col(self.layout.partition)
        is_retained = (day_col.isNull() | (day_col == cutoff_date)) & (
            col(time_col) >= cutoff
        )
        self.rewrite(
            lambda day: day is None or day <= cutoff_date,
            lambda df: df.filter(is_retained),
        )

    def compact(
        self, day_filter: DayFilter = every_day, rows_per_file: int = _ROWS_PER_FILE
    ) -> None:
        """Compact matching partitions that have more files than their row count requires."""
        snapshot = self._current()
        day_col = col(self.layout.partition)
        if not snapshot.on(day_filter):
            return
        stats_df = (
            self.read_as_filed(day_filter)
            .groupBy(day_col)
            .agg(F.count("*"), count_if("starts_file"))
        )
        target_file_counts = {
            day: math.ceil(row_count / rows_per_file)
            for day, row_count, file_count in stats_df.collect()
            if file_count > math.ceil(row_count / rows_per_file)
        }
        if folders := snapshot.on(target_file_counts.__contains__):
            target = self._write(
                _repartition_by_file_count(
                    self._scan(folders), day_col, target_file_counts
                ),
                rebalance=False,
            )
            self._commit(snapshot, folders, target, merges=self.MERGE_AT)

    def remove_superseded(self, grace: timedelta = timedelta(0)) -> None:
        """Delete table paths that this process wrote and then superseded at least ``grace`` ago.

        Readers that run longer than ``grace`` may fail. Data written by earlier runs is never
        deleted, only listed by ``superseded_folders``.
        """
        deletion_queue = _superseded_by_this_process[self.root.path]
        while deletion_queue and deletion_queue[0][0] + grace <= datetime.now(UTC):
            Location(self.spark, deletion_queue.popleft()[1]).remove_own()

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer references. They are safe to delete when no job runs."""
        active_folders = self._current().folders
        active_write_dirs = {folder.partition("/")[0] for folder in active_folders}
        superseded = []
        for name in (name for name in self.root.names() if name.startswith("write=")):
            if name not in active_write_dirs:
                superseded.append(name)
            else:
                superseded += [
                    folder
                    for folder in self._folders_in(name)
                    if folder not in active_folders
                ]
        return sorted(f"{self.root.path}/{folder}" for folder in superseded)
