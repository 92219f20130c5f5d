"""Batch and streaming readers that conform raw tables to their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NullType,
    NumericType,
    TimestampNTZType,
)

from ledgerloom.functions.times import from_utc_ntz, parse_timestamp
from ledgerloom.sources.schemas import INSTANT, NUMBER, TEXT, RawTable
from ledgerloom.storage.files import Folder

CATALOG_PREFIX = "catalog:"
# A backlog is processed in micro-batches of about this many bytes, each committed separately.
STREAM_BATCH_BYTES = 256 << 30
# Files are tracked by fingerprint, so a file overwritten at the same path is treated as new.
_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class SchemaError(ValueError):
    """A declared column is missing from a raw table or has an incompatible type."""


@dataclass(frozen=True)
class IncrementalBatch:
    """Unprocessed rows, and the fingerprints (``files``) to checkpoint once they are ingested."""

    rows: DataFrame
    files: Mapping[str, list[int] | None]
    is_new: bool


class RawSource:
    """Reader for raw tables in a directory or a catalog database.

    ``root`` is either a directory with a ``<table>.parquet`` file or subdirectory per table, or
    ``catalog:<database>`` for a Spark catalog database with tables in any format.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._database = (
            root.removeprefix(CATALOG_PREFIX)
            if root.startswith(CATALOG_PREFIX)
            else None
        )
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: RawTable) -> DataFrame:
        """Read the declared columns. The listing is cached, so every read sees the same files."""
        return conform_to_schema(self._open(table), table)

    def files(self, table: RawTable) -> list[int] | None:
        """Return a fingerprint of each file's path, size and mtime, or None for a catalog table."""
        if self._database:
            return None
        listing = self.spark.read.load(
            self._path(table), "binaryFile", recursiveFileLookup=True
        )
        return sorted(
            fingerprint
            for (fingerprint,) in listing.selectExpr(_FILE_FINGERPRINT_EXPR).collect()
        )

    def unseen(
        self, table: RawTable, checkpoint: Mapping[str, Any]
    ) -> IncrementalBatch:
        """Read files added or modified since ``checkpoint``. Catalog tables are read in full."""
        fingerprints = self.files(table)
        if fingerprints is None:
            return IncrementalBatch(self.read(table), {table.name: None}, is_new=True)
        new_fingerprints = set(fingerprints) - set(checkpoint.get(table.name) or ())
        # Open the table after listing it, so no file can be checkpointed without being read.
        df = self.spark.read.parquet(self._path(table))
        if len(new_fingerprints) < len(fingerprints):
            df = df.filter(
                f"{_FILE_FINGERPRINT_EXPR} IN ({', '.join(map(str, new_fingerprints)) or 'NULL'})"
            )
        return IncrementalBatch(
            conform_to_schema(df, table),
            {table.name: fingerprints},
            is_new=bool(new_fingerprints),
        )

    def stream(self, table: RawTable, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        # By default, Spark skips late-arriving files more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        if self._database:
            return conform_to_schema(
                reader.table(f"{self._database}.{table.name}"), table
            )
        name = f"{table.name}.parquet"
        # The streaming file source accepts a single file only as a glob pattern.
        path = name if Folder(self.spark, self.root).has_folder(name) else f"{{{name}}}"
        df = reader.schema(self._open(table).schema).parquet(f"{self.root}/{path}")
        return conform_to_schema(df, table)

    def _open(self, table: RawTable) -> DataFrame:
        # Infer the schema from the files; an explicit schema would read missing columns as nulls.
        if table.name not in self._opened:
            self._opened[table.name] = (
                self.spark.table(f"{self._database}.{table.name}")
                if self._database
                else self.spark.read.parquet(self._path(table))
            )
        return self._opened[table.name]

    def _path(self, table: RawTable) -> str:
        return f"{self.root}/{table.name}.parquet"


def conform_to_schema(df: DataFrame, table: RawTable) -> DataFrame:
    """Select and cast the table's declared columns, or raise :class:`SchemaError`.

    String columns also accept numbers and dates. Timestamp columns also accept strings and
    ``TIMESTAMP_NTZ`` values, interpreted as UTC.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == list(table.columns.items()):
        return df
    missing = [name for name in table.columns if name not in actual_types]
    if missing:
        raise SchemaError(f"{table.name} lacks the columns {', '.join(missing)}")
    return df.select(
        [
            _cast_column(table, name, actual_types[name]).alias(name)
            for name in table.columns
        ]
    )


def _cast_column(table: RawTable, name: str, actual_type: DataType) -> Column:
    expected_type = table.columns[name]
    column = F.col(name)
    if expected_type == INSTANT and actual_type == TEXT:
        return parse_timestamp(column)
    if expected_type == INSTANT and isinstance(actual_type, TimestampNTZType):
        return from_utc_ntz(column)
    if (
        actual_type in (expected_type, NullType())
        or (expected_type == TEXT and isinstance(actual_type, NumericType | DateType))
        or (expected_type == NUMBER and isinstance(actual_type, IntegralType))
    ):
        return column.cast(expected_type)
    raise SchemaError(
        f"{table.name}.{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
    )
