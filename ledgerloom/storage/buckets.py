"""Read and write Parquet in Spark's bucketed layout, for key joins without a shuffle or sort.

Spark supports bucketing only through its catalog, so directories are registered as an external
table while in use. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.storage.files import Folder

FOLDER_COLUMN = "_folder"


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    buckets: int,
) -> None:
    """Write bucketed Parquet to a new directory. Each task writes one file per non-empty bucket."""
    with _temporary_catalog_table(spark) as table_name:
        writer.bucketBy(buckets, *keys).saveAsTable(
            table_name, "parquet", path=_to_absolute_path(spark, path)
        )


@contextmanager
def read_buckets(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    keys: Sequence[str],
    buckets: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame over identically bucketed directories, for use within the ``with`` block.

    The last column, ``FOLDER_COLUMN``, holds the index in ``paths`` of each row's directory.
    """
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}, {FOLDER_COLUMN} int) USING parquet "
            f"PARTITIONED BY ({FOLDER_COLUMN}) "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS {_build_location_clause(spark, paths[0])}"
        )
        partition_clauses = (
            f"PARTITION ({FOLDER_COLUMN} = {index}) {_build_location_clause(spark, path)}"
            for index, path in enumerate(paths)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")
        yield spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make the path absolute, as the catalog resolves relative paths against its own directory."""
    return (
        path
        if path.startswith("/") or ":/" in path
        else Folder(spark, path).qualified_path()
    )


def _build_location_clause(spark: SparkSession, path: str) -> str:
    escaped = _to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
