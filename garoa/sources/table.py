"""Parquet tables with atomic, idempotent writes.

Overwriting Parquet in place loses data when a job fails, and appending duplicates data when a job
is retried. Instead, Spark writes each change to a new directory, and a small numbered version file
then commits it by listing the directories added to and removed from the table::

    TABLE/data/WRITE_ID/period=2018-11-04/part-....parquet
    TABLE/versions/7.json

A table supports one writer at a time. Readers always see a consistent snapshot.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from garoa.functions import ColumnOrName, as_column
from garoa.functions.clock import date_of
from garoa.operators.columns import conform_to_schema
from garoa.schemas import Columns, to_ddl
from garoa.session import new_checkpoint_path, enable_concurrent_writers
from garoa.sources.location import Location

UNDATED_PARTITION = "undated"

# Dates outside this range go to the undated partition, so bad timestamps cannot create an unbounded
# number of partitions.
_PARTITION_DATE_RANGE = (date(1900, 1, 1), date(2199, 12, 31))

# Shuffle before writing if files (one per task and partition) would average fewer rows than this.
_MIN_ROWS_PER_FILE = 5_000


def _partition_name(date_col: Column) -> Column:
    return when(
        date_col.between(*_PARTITION_DATE_RANGE), date_col.cast("string")
    ).otherwise(UNDATED_PARTITION)


def collect_date_partitions(
    rows: DataFrame, date_col: ColumnOrName, until: Column | None = None
) -> set[str]:
    """Return the partition names for ``date_col``, or for every date from it through ``until``.

    At most one name per calendar day is collected to the driver, regardless of the row count.
    """
    if until is not None:
        rows, date_col = (
            rows.select(explode(sequence(date_col, until)).alias("day")),
            "day",
        )
    return {
        name
        for (name,) in rows.select(_partition_name(as_column(date_col)))
        .distinct()
        .collect()
    }


def null_if_before_days(date_col: str, days: Collection[str]) -> Column:
    """Null out ``date_col`` values before the earliest of ``days``, so they form a single group."""
    if not days or UNDATED_PARTITION in days:
        return col(date_col)
    return when(col(date_col) >= date.fromisoformat(min(days)), col(date_col))


@dataclass(frozen=True)
class Layout:
    """A table's schema, keys and partitioning.

    ``keys`` identify a row in keyed writes. ``dated_by`` names the date or timestamp column that
    partitions the table by UTC day; rows with the same key must have the same value. A table
    without dates can instead be partitioned by ``split_by``, a low-cardinality, non-null column.

    If ``numbered`` is set, rows written without an ``id`` get one greater than all previously
    stored ids. If ``counted`` is set, the row count is maintained incrementally across writes.
    """

    name: str
    columns: Columns
    keys: tuple[str, ...] = ()
    dated_by: str | None = None
    split_by: str | None = None
    numbered: bool = False
    counted: bool = False

    def __post_init__(self) -> None:
        if "period" in self.columns:
            raise ValueError("The column name period is taken by the partitions")

    @property
    def is_partitioned(self) -> bool:
        return bool(self.dated_by or self.split_by)

    def period(self) -> Column:
        """Return each row's partition name, derived from its date or ``split_by`` value."""
        if self.dated_by:
            return _partition_name(self._day())
        return (
            col(self.split_by).cast("string")
            if self.split_by
            else lit(UNDATED_PARTITION)
        )

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        if not self.is_partitioned:
            return {UNDATED_PARTITION}
        return {name for (name,) in rows.select(self.period()).distinct().collect()}

    def within(self, rows: DataFrame, periods: Collection[str]) -> DataFrame:
        """Filter ``rows`` to the partitions in ``periods``."""
        return rows.filter(self.period().isin(sorted(periods)))

    def is_arranged(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` would produce few files without a shuffle. Triggers a scan."""
        assignments = rows.select(
            spark_partition_id().alias("task"), self.period().alias("period")
        )
        aggregates = F.count("*"), count_distinct("period"), zeroifnull(F.sum("count"))
        num_files, num_partitions, num_rows = (
            assignments.groupBy("task", "period").count().agg(*aggregates).first()
        )
        return num_files <= num_partitions + num_rows // _MIN_ROWS_PER_FILE

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition to avoid writing many small files."""
        if not self.is_partitioned:
            return rows
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        return (
            rows.withColumn("period", self.period())
            .hint("rebalance", "period")
            .drop("period")
        )

    def _day(self) -> Column:
        is_date = self.columns[self.dated_by] == "date"
        return col(self.dated_by) if is_date else date_of(self.dated_by)


@dataclass(frozen=True)
class Version:
    """Metadata for a complete snapshot of a table."""

    number: int
    columns: dict[str, str]
    # Data directories, each of the form WRITE_ID/period=PERIOD.
    folders: list[str] = field(default_factory=list)
    # Maps each write label to the version number it committed.
    labels: dict[str, int] = field(default_factory=dict)
    # Directories added by the latest write, and the maximum id assigned before that write.
    newest: list[str] = field(default_factory=list)
    id_floor: int | None = None
    # Row count excluding the latest write. Only set for counted tables.
    older_rows: int | None = None


def _parse_partition_name(folder: str) -> str:
    return folder.rpartition("=")[2]


def _unique_row_id() -> Column:
    """Return an id that is unique within a stage and below 64 * task count * max rows per task.

    ``monotonically_increasing_id`` reserves 2**33 ids per task. This encoding uses only as many
    bits as the task id needs, and stores that bit width in the lowest bits.
    """
    task_id = spark_partition_id()
    task_bits = length(F.bin(task_id))
    row_index = monotonically_increasing_id() % 2**33
    return (
        (call_function("shiftleft", row_index, task_bits) + task_id) * 32
        + task_bits
        - 1
    )


class Table:
    """A versioned Parquet table. Use ``Warehouse.table`` to get an instance.

    Writes accept an optional ``label``, such as a run or batch id, as an idempotency key. A second
    write with the same label is a no-op, which makes retries and replays safe.
    """

    def __init__(self, location: Location, layout: Layout) -> None:
        self.spark = location.spark
        self.location = location
        self.layout = layout
        self._latest: Version | None = None
        self._totals_by_version: dict[int, tuple[int | None, int]] = {}

    def create_if_absent(self) -> Table:
        if not self._version_file(0).exists():
            self._publish(Version(0, dict(self.layout.columns)))
        return self

    def latest(self) -> Version:
        """Return the latest version, using exponential search to avoid listing version files."""
        if self._latest is None or self._version_file(self._latest.number + 1).exists():
            upper_bound = 1
            while self._version_file(upper_bound).exists():
                upper_bound *= 2
            first_missing = bisect_left(
                range(upper_bound),
                True,
                lo=1,
                key=lambda n: not self._version_file(n).exists(),
            )
            self._latest = self.version(first_missing - 1)
        return self._latest

    def version(self, version_number: int) -> Version:
        """Reconstruct a version from its own file and its chain of base versions."""
        metadata = self._version_file(version_number).read_json()
        if base_number := metadata.pop("base", 0):
            base = self.version(base_number)
            dropped = set(metadata.pop("dropped"))
            metadata["folders"] = [
                f for f in base.folders if f not in dropped
            ] + metadata["folders"]
            metadata["labels"] = base.labels | metadata["labels"]
        return Version(**metadata)

    def is_empty(self) -> bool:
        return not self.latest().folders

    def labels(self) -> set[str]:
        """Return the labels of committed writes."""
        return set(self.latest().labels)

    def has(self, label: str | None) -> bool:
        return label in self.latest().labels

    def periods(self, written_by: str | None = None) -> set[str]:
        """Return the non-empty partitions, or those written under the label ``written_by``."""
        folders = (
            self.latest().folders
            if written_by is None
            else self._folders_of(written_by)
        )
        return set(map(_parse_partition_name, folders))

    def periods_from(self, days: Collection[str]) -> set[str]:
        """Return existing partitions that may contain rows on or after the earliest of ``days``."""
        if UNDATED_PARTITION in days:
            return self.periods()
        return {
            partition for partition in self.periods() if days and partition >= min(days)
        }

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in ``periods``.

        Later writes do not affect the returned DataFrame.
        """
        folders = self.latest().folders
        return self._scan(
            [
                f
                for f in folders
                if periods is None or _parse_partition_name(f) in periods
            ]
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written under ``label``, even if they have since been overwritten."""
        return self._scan(self._folders_of(label))

    def changes_since(self, version_number: int) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows written after the given version and the rows they replaced, if any."""
        old_folders = set(self.version(version_number).folders)
        current_folders = set(self.latest().folders)
        replaced = (
            None
            if old_folders <= current_folders
            else self._scan(sorted(old_folders - current_folders))
        )
        return self._scan(sorted(current_folders - old_folders)), replaced

    def appended_since(self, version_number: int) -> DataFrame | None:
        """Return the rows appended after the given version, or None if older rows were replaced."""
        written, replaced = self.changes_since(version_number)
        return written if replaced is None else None

    def highest_id(self) -> int:
        """Return a numbered table's id high-water mark, or 0. Scans only the latest write."""
        return self._highest_id(self.latest()) or 0

    def count(self) -> int:
        """Return the row count. For a counted table, only the latest write is scanned."""
        version = self.latest()
        if version.older_rows is None:
            return self._count(version.folders)
        return version.older_rows + self._newest_totals(version)[1]

    def append(
        self, rows: DataFrame, label: str | None = None, arranged: bool = False
    ) -> None:
        """Append ``rows``, matching columns by name. Unknown columns raise an error."""
        self.overwrite(rows, periods=(), label=label, arranged=arranged)

    def overwrite(
        self,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        label: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``periods``, with ``rows``.

        ``rows`` may be derived from this table. Set ``arranged`` to skip the shuffle when each task
        already holds rows for only a few partitions.
        """
        current = self.latest()
        if label in current.labels:
            return
        id_floor = self._highest_id(current)
        new_folders = self._write(
            conform_to_schema(rows, current.columns), id_floor or 0, arranged
        )
        retained_folders = [
            f
            for f in current.folders
            if periods is not None and _parse_partition_name(f) not in periods
        ]
        replaced_folders = set(current.folders) - set(retained_folders)
        retained_count = (
            self.count() - self._count(replaced_folders)
            if self.layout.counted
            else None
        )
        version_number = current.number + 1
        labels = (
            current.labels
            if label is None
            else {**current.labels, label: version_number}
        )
        self._publish(
            Version(
                version_number,
                current.columns,
                retained_folders + new_folders,
                labels,
                new_folders,
                id_floor,
                retained_count,
            )
        )

    def add_columns(self, columns: Columns) -> None:
        """Add columns to the schema without rewriting files. They are null for existing rows."""
        current = self.latest()
        type_conflicts = [
            name
            for name, dtype in columns.items()
            if current.columns.get(name, dtype) != dtype
        ]
        if type_conflicts:
            raise ValueError(
                f"Columns exist with another type: {', '.join(type_conflicts)}"
            )
        merged_schema = {**current.columns, **columns}
        if merged_schema != current.columns:
            self._publish(
                replace(current, number=current.number + 1, columns=merged_schema)
            )

    def superseded_folders(self) -> list[str]:
        """Return directories the latest version does not reference, for retention cleanup.

        Call this only between writes: an uncommitted write's directories are also unreferenced.
        """
        data_dir = self.location / "data"
        write_ids = data_dir.children() if data_dir.exists() else []
        all_folders = {
            f"{write_id}/{partition}"
            for write_id in write_ids
            for partition in (data_dir / write_id).children()
        }
        return [
            f"{data_dir.path}/{folder}"
            for folder in sorted(all_folders - set(self.latest().folders))
        ]

    def _folders_of(self, label: str) -> list[str]:
        return self.version(self.latest().labels[label]).newest

    def _version_file(self, version_number: int) -> Location:
        return self.location / f"versions/{version_number}.json"

    def _publish(self, version: Version) -> None:
        """Commit ``version`` as a delta against its base version.

        The base number is the version number with its lowest set bit cleared. Every second file
        therefore covers one write, every fourth covers two, and so on. Reconstructing a version
        reads at most one file per bit of its number.
        """
        metadata = asdict(version)
        if base_number := version.number & (version.number - 1):
            base = self.version(base_number)
            base_folders = set(base.folders)
            metadata |= {
                "base": base_number,
                "dropped": sorted(base_folders - set(version.folders)),
                "folders": [
                    folder for folder in version.folders if folder not in base_folders
                ],
                "labels": {
                    label: n for label, n in version.labels.items() if n > base_number
                },
            }
        self._version_file(version.number).publish_json(metadata)
        self._latest = version

    def _scan(self, folders: Collection[str]) -> DataFrame:
        columns = self.latest().columns
        if not folders:
            return conform_to_schema(self.spark.range(1).select().limit(0), columns)
        paths = [f"{self.location.path}/data/{folder}" for folder in folders]
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def _count(self, folders: Collection[str]) -> int:
        return self._scan(folders).count() if folders else 0

    def _newest_totals(self, version: Version) -> tuple[int | None, int]:
        """Return the id high-water mark and the row count of the latest write."""
        if not version.newest:
            return version.id_floor, 0
        if version.number not in self._totals_by_version:
            max_id = lit(version.id_floor)
            if self.layout.numbered:
                max_id = greatest(F.max("id"), max_id)
            totals = self._scan(version.newest).agg(max_id, F.count("*")).first()
            self._totals_by_version = {version.number: tuple(totals)}
        return self._totals_by_version[version.number]

    def _highest_id(self, version: Version) -> int | None:
        return (
            self._newest_totals(version)[0]
            if self.layout.numbered
            else version.id_floor
        )

    def _write(self, rows: DataFrame, id_floor: int, arranged: bool) -> list[str]:
        if arranged:
            enable_concurrent_writers(rows.sparkSession)
        else:
            rows = self.layout.arrange(rows)
        rows = rows.withColumn("period", self.layout.period())
        if self.layout.numbered:
            # Generate ids after the last shuffle, in the task that writes them. Tasks use disjoint
            # id sets and only one attempt per task commits, so retries cannot duplicate an id.
            rows = rows.withColumn(
                "id", coalesce("id", _unique_row_id() + (id_floor + 1))
            )
        write_id = uuid.uuid4().hex
        folder = self.location / f"data/{write_id}"
        # Skip the _SUCCESS marker: the version file is what commits the write.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy("period").parquet(folder.path, compression="zstd")
        return [f"{write_id}/{partition}" for partition in folder.children()]


class Warehouse:
    """A directory of tables on storage accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_checkpoint_path(spark))

    def table(self, layout: Layout) -> Table:
        """Return the table for ``layout``, creating an empty one only if it does not exist."""
        return Table(self.root / layout.name, layout).create_if_absent()

    def read(self, name: str) -> DataFrame:
        """Read an existing table by name."""
        (self.root / f"{name}/versions").require(f"Table {name}")
        return Table(self.root / name, Layout(name, {})).read()

    def save(self, name: str, rows: DataFrame, dated_by: str | None = None) -> Table:
        """Save ``rows`` as the table ``name``, overwriting any existing data."""
        table = self.table(Layout(name, dict(rows.dtypes), dated_by=dated_by))
        table.add_columns(table.layout.columns)
        table.overwrite(rows)
        return table

    def register_views(self) -> list[str]:
        """Register each table's current snapshot as a temporary view with the same name."""
        names = [
            name
            for name in self.root.children()
            if (self.root / name / "versions").exists()
        ]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names
