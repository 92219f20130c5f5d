"""Ingest CSV trade exports line by line, quarantining invalid lines.

Spark's CSV reader tolerates stray and unclosed quotes, so it would load malformed lines with
shifted fields. This parser enforces the quoting rules strictly and parses each line independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import parse_timestamp
from ledgerloom.parallel import run_concurrently
from ledgerloom.sources.outcomes import HEADER, LOADED, MALFORMED, NO_ID
from ledgerloom.sources.schemas import RAW_TRADES
from ledgerloom.storage.merge import insert_new
from ledgerloom.storage.tables import TableSpec, Warehouse

IMPORTED_TRADES = TableSpec("imported_trades", ("_line_id",))
QUARANTINED_LINES = TableSpec("quarantined_trade_lines", ("line_id",))

HEADER_LINE = ",".join(RAW_TRADES.columns)

# A field is either fully quoted, with embedded quotes doubled, or contains no commas or quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD}){{{len(RAW_TRADES.columns) - 1}}}\z"


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add ``outcome``, classifying ``line_text`` as 'header', 'malformed', 'no_id' or 'loaded'."""
    text = F.col("line_text")
    # Most lines have no quotes, and splitting them is far cheaper than matching the full regex.
    has_all_fields = F.size(F.split(text, ",")) == len(RAW_TRADES.columns)
    is_well_formed = F.when(text.contains('"'), text.rlike(_LINE)).otherwise(
        has_all_fields
    )
    outcome = (
        F.when(text == HEADER_LINE, HEADER)
        .when(text.isNull() | ~is_well_formed, MALFORMED)
        .when(text.startswith(",") | text.startswith('"",'), NO_ID)
        .otherwise(LOADED)
    )
    return lines.withColumn("outcome", outcome)


def parse_trades(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``line_id`` and the raw trade columns.

    Fields are unquoted but not trimmed. Empty fields and unparseable timestamps become null.
    """
    columns = [
        F.nullif(F.col("fields")[index], F.lit("")).alias(name)
        for index, name in enumerate(RAW_TRADES.columns)
    ]
    return (
        with_outcome(lines)
        .filter(F.col("outcome") == LOADED)
        .withColumn("fields", _fields(F.col("line_text")))
        .select("line_id", *columns)
        .withColumns(
            {name: parse_timestamp(F.col(name)) for name in RAW_TRADES.instants}
        )
    )


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load new lines as trades or quarantine them, and return the outcome of every line so far.

    Inserts into both tables are keyed on line id, so reruns are idempotent even if an earlier run
    wrote to only one table.
    """
    trades = warehouse.table(IMPORTED_TRADES)
    quarantine = warehouse.table(QUARANTINED_LINES)
    rejected = with_outcome(lines).filter(F.col("outcome").isin(MALFORMED, NO_ID))
    run_concurrently(
        warehouse.spark,
        lambda: insert_new(
            trades, parse_trades(lines).withColumnRenamed("line_id", "_line_id")
        ),
        lambda: insert_new(quarantine, rejected),
    )
    headers = lines.filter(F.col("line_text") == HEADER_LINE)
    skipped = headers.select("line_id", F.lit(HEADER).alias("outcome")).unionByName(
        quarantine.read().select("line_id", "outcome")
    )
    loaded = trades.scan().select(
        F.col("_line_id").alias("line_id"),
        F.lit(LOADED).alias("outcome"),
        *RAW_TRADES.columns,
    )
    return loaded.unionByName(skipped, allowMissingColumns=True)


def _fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
