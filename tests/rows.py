"""Helpers for building small raw tables and collecting results as plain Python values."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources import schemas

_ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.INSTANT: pa.timestamp("us", "UTC"),
    schemas.DATE: pa.date32(),
    schemas.NUMBER: pa.int64(),
}


def at(text: str | None) -> datetime | None:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def trade(
    trade_id,
    created,
    *,
    user="u1",
    token="BTC",
    side="BUY",
    price="10",
    quantity="1",
    status="FILLED",
    updated=None,
) -> tuple:
    """Build a raw trade row. `updated` defaults to `created`."""
    return (
        trade_id,
        user,
        token,
        side,
        price,
        quantity,
        status,
        at(created),
        at(updated or created),
    )


def transfer(
    transfer_id,
    created,
    *,
    sender="u1",
    receiver="u2",
    token="BTC",
    amount="1",
    status="SUCCESS",
    updated=None,
) -> tuple:
    """Build a raw transfer row. `updated` defaults to `created`."""
    return (
        transfer_id,
        sender,
        receiver,
        token,
        amount,
        status,
        at(created),
        at(updated or created),
    )


def create_raw_df(
    spark: SparkSession, table: schemas.RawTable, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows using the raw table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def append_raw_file(
    source: Path | str, table: schemas.RawTable, rows: Iterable[Sequence]
) -> None:
    """Append the rows to a raw table as a new Parquet file."""
    table_dir = Path(source) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def overwrite_raw_file(
    source: Path | str, table: schemas.RawTable, rows: Iterable[Sequence]
) -> None:
    """Overwrite a raw table's only file with the given rows."""
    (file,) = Path(source, f"{table.name}.parquet").iterdir()
    pq.write_table(_to_arrow_table(table, rows), file)


def write_source(source: Path, **rows: Iterable[Sequence]) -> str:
    """Write all raw tables (empty unless rows are given) and return the source directory."""
    for table in schemas.ALL_TABLES:
        append_raw_file(source, table, rows.pop(table.name, ()))
    assert not rows, f"Unknown tables: {sorted(rows)}"
    return str(source)


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls last, timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in table.to_pylist()]


def count_written_rows(directory: Path | str) -> int:
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def _to_arrow_table(table: schemas.RawTable, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
