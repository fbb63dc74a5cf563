"""A Parquet table with atomic commits.

Overwriting Parquet in place loses rows when a job fails midway, and retrying an append duplicates
them. Each load is therefore staged in a new folder, then committed with a small version file::

    <table>/data/load=<id>/<partition column>=<value>/part-*.parquet
    <table>/versions/0000000007.json      the schema, and the folders of each partition

Files are never overwritten or deleted. A table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tripgrid.scaling.settings import limit_listing_parallelism, force_parallel_writes
from tripgrid.sources.folder import Folder

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Placeholder partition name for the loads of an unpartitioned table.
_UNPARTITIONED = ""
# Number of loads per partition that triggers compaction for frequent writers.
MAX_LOADS = 8


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


class StagedLoad(NamedTuple):
    """A load that has been written but not committed, so it is not yet visible to readers."""

    name: str
    partitions: list[str]


@dataclass(frozen=True)
class TableVersion:
    """Snapshot metadata: table layout, loads per partition, and last committed batch per writer."""

    number: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    partition_by: str | None = None
    loads: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table, pinned to the snapshot that this instance opened or last committed.

    Partitions are named by their value as a string. Columns that other writers have added to the
    declared ``schema`` are also read and preserved, and are null in rows written without them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._declared = schema
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self._versions = Folder(spark, f"{self.path}/versions")
        self.version = self._newest_version()

    @staticmethod
    def open(spark: SparkSession, path: str) -> "Table":
        """Open any existing table using its stored schema and partitioning."""
        table = Table(spark, path, StructType()).require()
        table.partition_by = table.version.partition_by
        return table

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any additional stored columns."""
        stored_schema = StructType.fromJson(self.version.schema)
        extra_fields = (
            column
            for column in stored_schema
            if column.name not in self._declared.names
        )
        return StructType([*self._declared, *extra_fields])

    def require(self) -> Self:
        """Return this table, raising if it doesn't exist so a wrong path isn't read as empty."""
        if self.version.number == 0:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the partitions that contain data."""
        return sorted(self.version.loads)

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.version.batches.get(
            batch.writer, -1
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Others are pruned before file listing."""
        if self.version.loads and self.version.partition_by != self.partition_by:
            raise ValueError(f"The table at {self.path} is stored in another layout")
        selected = self.partitions if partitions is None else sorted(set(partitions))
        active_loads = (
            (load, name)
            for name in selected
            for load in self.version.loads.get(name, [])
        )
        return self._scan([self._folder(load, name) for load, name in active_loads])

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without modifying existing data."""
        self.replace_partitions(rows, (), batch)

    def append_and_fold(self, rows: DataFrame, batch: Batch) -> None:
        """Compact with ``fold_loads``, then append a batch. Intended for continuous ingestion."""
        if not self.has_batch(batch):
            self.fold_loads()
            self.append(rows, batch)

    def fold_loads(self) -> None:
        """Compact the small, recent loads of each partition that has at least ``MAX_LOADS`` loads.

        Older loads are skipped while larger than all later ones combined, limiting write amplification.
        """
        retained_loads = dict(self.version.loads)
        folders_to_compact = []
        for name, loads in self.version.loads.items():
            if len(loads) >= MAX_LOADS:
                folders = [self._folder(load, name) for load in loads]
                sizes = [Folder(self.spark, folder).size_bytes() for folder in folders]
                candidate_indices = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                start_index = next(candidate_indices, len(loads) - 2)
                retained_loads[name] = loads[:start_index]
                folders_to_compact += folders[start_index:]
        if folders_to_compact:
            load = self.stage(self._folded(self._scan(folders_to_compact)))
            self._commit(replace(self.version, loads=retained_loads), load, self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Create the table, or replace all of its rows."""
        self.publish(self.stage(rows), replacing=None)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch: Batch | None = None
    ) -> None:
        """Atomically truncate the given partitions and append rows."""
        if not self.has_batch(batch):
            self.publish(self.stage(rows), partitions, batch)

    def stage(self, rows: DataFrame) -> StagedLoad:
        """Write rows in the table's layout without committing them."""
        known = {*rows.columns, *self._declared.names}
        missing = {
            x.name: F.lit(None).cast(x.dataType)
            for x in self.schema
            if x.name not in known
        }
        return self.stage_as_is(self._arrange(rows.withColumns(missing)))

    def stage_as_is(
        self, rows: DataFrame, rows_per_file: int | None = None
    ) -> StagedLoad:
        """Write rows that the caller has repartitioned and sorted, without committing them."""
        load_name = f"v{self.version.number + 1}-{uuid.uuid4().hex}"
        folder = self._folder(load_name, _UNPARTITIONED)
        writer = rows.select(*self.schema.names).to(self.schema).write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        with (
            force_parallel_writes(rows.sparkSession)
            if self.partition_by
            else nullcontext()
        ):
            writer.parquet(folder, partitionBy=self.partition_by)
        return StagedLoad(load_name, self._partitions_in(folder))

    def read_staged(self, load: StagedLoad) -> DataFrame:
        """Read a staged load so it can be validated before it is committed."""
        return self._scan([self._folder(load.name, name) for name in load.partitions])

    def publish(
        self,
        load: StagedLoad,
        replacing: Collection[str] | None,
        batch: Batch | None = None,
    ) -> None:
        """Commit a load, overwriting the ``replacing`` partitions; ``None`` resets the whole table.

        An already committed batch is skipped. Raises ``FileExistsError`` if another writer has
        committed since this instance's snapshot, and ``ValueError`` if the load does not match the
        stored partition column or column types.
        """
        if self.has_batch(batch):
            return
        if replacing is None or self.version.number == 0:
            base, schema = TableVersion(partition_by=self.partition_by), self._declared
        else:
            base, schema = self.version, self.schema
        if base.partition_by != self.partition_by or any(
            schema[column.name].simpleString() != column.simpleString()
            for column in StructType.fromJson(base.schema)
        ):
            raise ValueError(f"The table at {self.path} is stored in another layout")
        overwritten = set(replacing or ())
        loads = {
            name: load_names
            for name, load_names in base.loads.items()
            if name not in overwritten
        }
        batches = base.batches | ({batch.writer: batch.number} if batch else {})
        self._commit(replace(base, loads=loads, batches=batches), load, schema)

    def superseded_folders(self) -> list[str]:
        """List folders that can be vacuumed, as neither this version nor a later one uses them."""
        entries = Folder(self.spark, f"{self.path}/data").names()
        loads = (
            entry.removeprefix("load=")
            for entry in entries
            if entry.startswith("load=")
        )
        return [
            self._folder(load, partition)
            for load in loads
            if int(load.partition("-")[0].removeprefix("v")) <= self.version.number
            for partition in self._partitions_in(self._folder(load, _UNPARTITIONED))
            if load not in self.version.loads.get(partition, [])
        ]

    def _newest_version(self) -> TableVersion:
        number = _find_latest_version(self._versions)
        if number == 0:
            return TableVersion()
        meta = json.loads(self._versions.read_text(_version_file(number)))
        if "schema" in meta:
            return TableVersion(**meta)
        schema, partition_by = self._layout_of_files(meta["loads"])
        return TableVersion(
            number, schema.jsonValue(), partition_by, meta["loads"], meta["batches"]
        )

    def _layout_of_files(
        self, loads: dict[str, list[str]]
    ) -> tuple[StructType, str | None]:
        """Infer the schema and partition column for a legacy version file that records neither.

        This reads the Parquet footers of all active files, until the next write records the layout.
        """
        active = [
            (self._folder(load, _UNPARTITIONED), name)
            for name in loads
            for load in loads[name]
        ]
        if not active:
            return self._declared, self.partition_by
        reader = self.spark.read.option("mergeSchema", True)
        if _UNPARTITIONED in loads:
            return reader.parquet(*(root for root, _ in active)).schema, None
        column = Folder(self.spark, active[0][0]).names()[0].partition("=")[0]
        with limit_listing_parallelism(self.spark):
            file_schema = reader.parquet(
                *(f"{root}/{column}={name}" for root, name in active)
            ).schema
        data_type = (
            self._declared[column].dataType
            if column in self._declared.names
            else StringType()
        )
        return StructType([*file_schema]).add(column, data_type), column

    def _commit(self, base: TableVersion, load: StagedLoad, schema: StructType) -> None:
        updates = {
            name: [*base.loads.get(name, []), load.name] for name in load.partitions
        }
        number = self.version.number + 1
        version = replace(
            base, number=number, schema=schema.jsonValue(), loads=base.loads | updates
        )
        self._versions.create_text(_version_file(number), json.dumps(asdict(version)))
        self.version = version

    def _folded(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write during compaction. Subclasses can override this to merge them."""
        return rows

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing. Rebalancing splits skewed partitions across tasks."""
        partition_cols = [self.partition_by] if self.partition_by else []
        rebalanced_df = rows.select(*self.schema.names).hint(
            "rebalance", *partition_cols
        )
        sort_cols = [*partition_cols, *self.cluster_by]
        return (
            rebalanced_df.sortWithinPartitions(*sort_cols)
            if sort_cols
            else rebalanced_df
        )

    def _folder(self, load: str, partition: str) -> str:
        root = f"{self.path}/data/load={load}"
        return (
            root
            if partition == _UNPARTITIONED
            else f"{root}/{self.partition_by}={partition}"
        )

    def _partitions_in(self, folder: str) -> list[str]:
        if self.partition_by is None:
            return [_UNPARTITIONED]
        return [name.partition("=")[2] for name in Folder(self.spark, folder).names()]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_array = F.lit(None).cast(ArrayType(self.schema))
            return self.spark.range(1).select(F.inline(null_array)).filter(F.lit(False))
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*folders).select(*self.schema.names)


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _find_latest_version(versions: Folder) -> int:
    """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""

    def is_missing(number: int) -> bool:
        return not versions.holds(_version_file(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, upper_bound // 2, key=is_missing)


def partition_name(value: Column) -> Column:
    """Return the partition name for a value, using ``NULL_PARTITION`` for nulls."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


def partition_names(rows: DataFrame, value: Column) -> list[str]:
    """Collect the distinct partition names of ``rows``. Cardinality is low (days or buckets)."""
    return [row[0] for row in rows.select(partition_name(value)).distinct().collect()]
