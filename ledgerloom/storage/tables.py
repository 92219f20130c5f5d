"""Date-partitioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting it in place exposes partial writes. Spark therefore
always writes to a new folder, and a small versioned JSON manifest then lists the folders that make
up each partition::

    fact_trades/ledgerloom-5f1c.../part=2025-03-01/*.parquet
    fact_trades/_versions/00000002.json

A job that fails before writing the manifest leaves the table unchanged, and unaffected partitions
are not rewritten. Each table supports one writer at a time.

A writer processing a backlog can pass the keys of its upcoming writes as ``awaited``. A bucketed
table then stores their rows in a subpartition such as ``part=2025-03-01.awaited``, so those writes
rewrite only that subpartition. This is transparent to readers.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.periods import Period
from ledgerloom.storage.buckets import FOLDER_COLUMN, read_buckets, write_buckets
from ledgerloom.storage.files import Folder, TemporaryFolder
from ledgerloom.storage.scratch import new_scratch_path

PARTITION_SETTING = "spark.ledgerloom.partitionPeriod"
BUCKET_SETTING = "spark.ledgerloom.buckets"
UNDATED = "undated"
# Each bucket is sorted by one task, and its rows take about 15x their input size in memory.
BUCKET_INPUT_BYTES = 16 << 20

_PART = "part"
_AWAITED = ".awaited"
_VERSIONS = "_versions"
_UNKNOWN_SIZE_BYTES = 1 << 50

type Folders = dict[str, list[str]]
type Progress = Mapping[str, Any]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, merge key and optional partition date expression.

    The key determines the partition unless ``keys_move`` is set, e.g. when a correction can change
    a date. Partition granularity comes from ``period``, or from the session config if unset. Rows
    are shuffled by partition before writing, unless they are already roughly ``in_date_order``.
    Within a bucket, new rows are sorted on the ``sorted_by`` column to improve compression.

    ``owner`` is a high-cardinality key column by which incoming rows are evenly distributed.
    """

    name: str
    keys: tuple[str, ...] = ()
    partition_date: Callable[[], Column] | None = None
    keys_move: bool = False
    period: Period | None = None
    in_date_order: bool = False
    sorted_by: str | None = None
    owner: str | None = None


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, with the folders of each partition."""

    schema: StructType
    folders: Folders
    buckets: int = 0


@dataclass(frozen=True)
class _TableVersion:
    period: str
    buckets: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: Folders = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


def choose_bucket_count(spark: SparkSession, input_bytes: int = 0) -> int:
    """Return the configured bucket count. Defaults to one per core, more for known large inputs."""
    size_based_count = (
        input_bytes // BUCKET_INPUT_BYTES if input_bytes < _UNKNOWN_SIZE_BYTES else 0
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    default = min(
        max(size_based_count, spark.sparkContext.defaultParallelism), max_buckets
    )
    return int(spark.conf.get(BUCKET_SETTING, str(default)))


class Table:
    """A snapshot of a stored table, as of when it was opened or last written by this instance.

    Columns whose names start with an underscore are internal, and :meth:`read` drops them. Each
    commit can atomically record ``progress`` metadata describing the input processed so far.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._versions = Folder(spark, f"{self.path}/{_VERSIONS}")
        self._own_writes: list[TemporaryFolder] = []
        stems = [name.removesuffix(".json") for name in self._versions.names()]
        self.version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if self.exists():
            self._current = _TableVersion(
                **json.loads(self._versions.read_text(_version_filename(self.version)))
            )
        else:
            period = spec.period or Period(spark.conf.get(PARTITION_SETTING, "monthly"))
            self._current = _TableVersion(period)

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version > 0

    @property
    def progress(self) -> Progress:
        """Metadata recorded by writers about the input processed so far."""
        return self._current.progress

    @property
    def buckets(self) -> int:
        """The number of buckets that keys are hashed into, or 0 if the table is not bucketed."""
        return self._current.buckets

    def read(self, since: date | None = None) -> DataFrame:
        """Read all partitions, or those from ``since`` onward, without internal columns."""
        df = self.scan(None if since is None else self.partitions_since(since))
        return df.drop(*[name for name in df.columns if name.startswith("_")])

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including internal columns."""
        return self.rows_of(self._stored(partitions))

    @contextmanager
    def scan_for_join(
        self, partitions: Collection[str] | None = None
    ) -> Iterator[DataFrame]:
        """Yield a scan that exposes the table's bucketing, if any, to Spark inside the context."""
        snapshot = self._stored(partitions)
        if not (snapshot.buckets and snapshot.folders):
            yield self.rows_of(snapshot)
            return
        paths = self._paths(snapshot)
        with read_buckets(
            self.spark, snapshot.schema, paths, self.spec.keys, snapshot.buckets
        ) as df:
            yield df.drop(FOLDER_COLUMN)

    def awaited_parts(self) -> set[str]:
        """Return the subpartitions that hold the rows of awaited keys."""
        return {
            _parse_partition_value(folder)
            for folder in self._used_folders()
            if folder.endswith(_AWAITED)
        }

    def partitions_holding(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        within: Collection[str] | None = None,
    ) -> set[str]:
        """Return the partitions or awaited subpartitions with rows selected by ``filter_rows``."""
        snapshot = self._stored(within)
        if not (snapshot.buckets and snapshot.folders and self.spec.partition_date):
            return self.partitions_of(filter_rows(self.rows_of(snapshot)))
        paths = self._paths(snapshot)
        with read_buckets(
            self.spark, snapshot.schema, paths, self.spec.keys, snapshot.buckets
        ) as df:
            folder_indices = filter_rows(df).select(FOLDER_COLUMN).distinct().collect()
        return {_parse_partition_value(paths[index]) for (index,) in folder_indices}

    def partitions_of(self, df: DataFrame, date_col: Column | None = None) -> set[str]:
        """Return the partitions (one per period) that ``df`` maps to, by ``date_col`` if given."""
        if self.spec.partition_date is None:
            return {UNDATED}
        return {
            name
            for (name,) in df.select(self._partition(date_col)).distinct().collect()
        }

    def partitions_since(self, since: date) -> set[str]:
        """Return the stored partitions that may contain dates on or after ``since``."""
        dated = self._current.folders.keys() - {UNDATED}
        on_or_before = sorted(
            name for name in dated if name[0].isdigit() and name <= since.isoformat()
        )
        return dated - set(on_or_before[:-1])

    def stage(
        self, df: DataFrame, num_buckets: int = 0, awaited: DataFrame | None = None
    ) -> StagedWrite:
        """Write rows to a new folder, which readers ignore until it is committed."""
        # Repartition first, or every task would write a small file to each bucket or partition.
        if num_buckets:
            df = df.repartition(num_buckets, *self.spec.keys)
        return self._write(df, num_buckets, awaited, self.spec.sorted_by)

    def stage_addition(
        self, df: DataFrame, awaited: DataFrame | None = None
    ) -> StagedWrite:
        """Stage rows using the table's existing bucket layout."""
        return self.stage(df, self.buckets, awaited)

    def rows_of(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write."""
        return self.spark.read.schema(staged.schema).parquet(*self._paths(staged))

    def replace(self, staged: StagedWrite, progress: Progress | None = None) -> None:
        """Commit a staged write as the table's entire contents, discarding previous progress."""
        schema = staged.schema.jsonValue()
        new_progress = dict(progress or {})
        manifest = _TableVersion(
            self._current.period, staged.buckets, schema, staged.folders, new_progress
        )
        self._versions.publish_text(
            _version_filename(self.version + 1), json.dumps(asdict(manifest))
        )
        self.version, self._current = self.version + 1, manifest

    def overwrite(
        self, df: DataFrame, progress: Progress | None = None, bucketed: bool = False
    ) -> None:
        """Stage rows and commit them as the table's entire contents.

        Use ``bucketed`` for tables often joined on their key, which must then never be null.
        """
        self.replace(
            self.stage(df, choose_bucket_count(self.spark) if bucketed else 0), progress
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows without reading existing data."""
        self._extend((), [self.stage_addition(df)], progress)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        staged: StagedWrite | None = None,
        progress: Progress | None = None,
        awaited: DataFrame | None = None,
    ) -> None:
        """Rewrite the given partitions with ``transform`` and append any ``staged`` rows."""
        staged_writes = [staged] if staged else []
        if partitions:
            with self.scan_for_join(partitions) as existing_df:
                staged_writes.append(
                    self._write(transform(existing_df), self.buckets, awaited)
                )
        self._extend(partitions, staged_writes, progress)

    def unused_paths(self) -> list[str]:
        """List superseded data, aborted writes and old manifests for a retention policy to delete.

        They are left in place because a reader of an earlier version may still need them.
        """
        old_manifests = set(self._versions.names()) - {_version_filename(self.version)}
        return sorted(
            [
                *self.unused_folders(),
                *[f"{self._versions.path}/{n}" for n in old_manifests],
            ]
        )

    def unused_folders(self) -> list[str]:
        """List the data folders among :meth:`unused_paths`."""
        used = self._used_folders()
        write_roots = {folder.partition("/")[0] for folder in used}
        unused = set(Folder(self.spark, self.path).names()) - write_roots - {_VERSIONS}
        for write_root in write_roots - used:
            names = _list_partition_folders(self.spark, f"{self.path}/{write_root}")
            unused |= {f"{write_root}/{name}" for name in names} - used
        return sorted(f"{self.path}/{name}" for name in unused)

    def remove_own_replaced(self) -> None:
        """Delete folders written by this instance that the table no longer references.

        Use this for data that must not be retained. Readers of an earlier version will fail.
        """
        write_roots = {folder.partition("/")[0] for folder in self._used_folders()}
        for folder in self._own_writes:
            if folder.name not in write_roots:
                folder.remove()

    def _used_folders(self) -> set[str]:
        return {
            folder for folders in self._current.folders.values() for folder in folders
        }

    def _write(
        self,
        df: DataFrame,
        num_buckets: int,
        awaited: DataFrame | None,
        sorted_by: str | None = None,
    ) -> StagedWrite:
        self._own_writes.append(
            staging_folder := TemporaryFolder(self.spark, self.path)
        )
        folder = staging_folder.name
        path = staging_folder.path
        if self.spec.partition_date:
            output_df = df.withColumn(_PART, self._partition())
            if num_buckets and awaited is not None:
                output_df = self._set_apart(output_df, awaited, num_buckets)
            # There are few enough monthly partitions for every task to write a file to each.
            skip_rebalance = self.spec.owner and self._current.period == Period.MONTHLY
            if not (num_buckets or skip_rebalance or self.spec.in_date_order):
                output_df = output_df.hint("rebalance", _PART)
            writer = output_df.write.partitionBy(_PART)
        else:
            writer = df.write
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = writer.option("compression", codec)
        if num_buckets:
            writer = writer.sortBy(sorted_by) if sorted_by else writer
            write_buckets(self.spark, writer, path, self.spec.keys, num_buckets)
        else:
            writer.parquet(path)
        if not self.spec.partition_date:
            return StagedWrite(df.schema, {UNDATED: [folder]}, num_buckets)
        names = _list_partition_folders(self.spark, path)
        mappings = [
            {_parse_partition_value(name).removesuffix(_AWAITED): [f"{folder}/{name}"]}
            for name in names
        ]
        return StagedWrite(df.schema, _merge_partition_folders(*mappings), num_buckets)

    def _set_apart(
        self, df: DataFrame, awaited: DataFrame, num_buckets: int
    ) -> DataFrame:
        keys = list(self.spec.keys)
        bucketed_keys = awaited.select(keys).distinct().repartition(num_buckets, *keys)
        suffix_df = bucketed_keys.withColumn("_suffix", F.lit(_AWAITED)).hint(
            "shuffle_hash"
        )
        joined_df = df.join(suffix_df, keys, "left")
        return joined_df.withColumn(_PART, F.concat_ws("", _PART, "_suffix")).select(
            df.columns
        )

    def _stored(self, partitions: Collection[str] | None = None) -> StagedWrite:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        folders = self._current.folders
        if partitions is not None:
            folders, _ = _split(folders, partitions)
        return StagedWrite(
            StructType.fromJson(self._current.schema), folders, self.buckets
        )

    def _paths(self, staged: StagedWrite) -> list[str]:
        return [
            f"{self.path}/{name}" for names in staged.folders.values() for name in names
        ]

    def _partition(self, date_col: Column | None = None) -> Column:
        date_col = self.spec.partition_date() if date_col is None else date_col
        return F.coalesce(
            Period(self._current.period).start(date_col).cast("string"), F.lit(UNDATED)
        )

    def _extend(
        self,
        dropped_partitions: Collection[str],
        writes: list[StagedWrite],
        progress: Progress | None,
    ) -> None:
        snapshot = self._stored() if self.exists() else replace(writes[0], folders={})
        if any(
            staged.schema.simpleString() != snapshot.schema.simpleString()
            for staged in writes
        ):
            raise ValueError(f"The new rows do not have the columns of {self.path}")
        _, retained_folders = _split(snapshot.folders, dropped_partitions)
        folders = _merge_partition_folders(
            retained_folders, *[staged.folders for staged in writes]
        )
        new_progress = {**self.progress, **(progress or {})}
        if not self.exists() or (folders, new_progress) != (
            snapshot.folders,
            self.progress,
        ):
            self.replace(replace(snapshot, folders=folders), new_progress)


class Warehouse:
    """A folder of tables. Without a root path, it uses scratch storage lasting for the session."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")

    def table(self, spec: TableSpec) -> Table:
        """Open the latest version of a table, which need not exist yet."""
        return Table(self.spark, self.root, spec)

    def tables(self) -> dict[str, Table]:
        """Return all stored tables by name, opened for reading."""
        names = sorted(Folder(self.spark, self.root).names())
        tables = {name: self.table(TableSpec(name)) for name in names}
        return {name: table for name, table in tables.items() if table.exists()}

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.table(TableSpec(name)).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def register_views(self) -> None:
        """Register the latest version of each table as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)


def _version_filename(version: int) -> str:
    return f"{version:08d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _split(folders: Folders, partitions: Collection[str]) -> tuple[Folders, Folders]:
    """Split folders into those in the given partitions or awaited subpartitions, and the rest."""
    selected, remaining = {}, {}
    for name, partition_folders in folders.items():
        for folder in partition_folders:
            group = (
                selected
                if name in partitions or _parse_partition_value(folder) in partitions
                else remaining
            )
            group.setdefault(name, []).append(folder)
    return selected, remaining


def _merge_partition_folders(*mappings: Folders) -> Folders:
    names = sorted({name for mapping in mappings for name in mapping})
    return {
        name: [folder for mapping in mappings for folder in mapping.get(name, ())]
        for name in names
    }


def _list_partition_folders(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in Folder(spark, path).names() if name.startswith(f"{_PART}=")
    ]
