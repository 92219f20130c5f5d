"""Key uniqueness and referential integrity checks, and column profiling, for the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ledgerloom.functions.numbers import sum_if
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.assertions import unique
from ledgerloom.operators.joins import join_lookup


def duplicate_trade_ids(raw_trades: DataFrame) -> DataFrame:
    """Find duplicate trade ids and classify each as 'copy', 'versions' or 'conflict'.

    'copy' means exact duplicates and 'versions' means successive updates. 'conflict' means that
    different rows share the id's latest updated time.
    """
    duplicate_ids = unique(raw_trades, "trade_id").select("trade_id")
    latest_distinct_count = F.max(F.struct("trade_updated_time", "distinct_rows"))[
        "distinct_rows"
    ]
    kind = F.when(F.sum("distinct_rows") == 1, "copy").when(
        latest_distinct_count > 1, "conflict"
    )
    return (
        join_lookup(raw_trades, duplicate_ids, ["trade_id"], "left_semi")
        .groupBy(*raw_trades.columns)
        .agg(F.count("*").alias("row_count"))
        .groupBy("trade_id", "trade_updated_time")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.min("trade_created_time").alias("created"),
        )
        .groupBy("trade_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            utc_date(F.min("created")).alias("snapshot_date"),
            kind.otherwise("versions").alias("kind"),
        )
    )


def orphan_references(
    trades: DataFrame, transfers: DataFrame, users: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Find orphan user and token ids in the facts, with row counts and first/last seen times."""
    trade_refs = _explode_foreign_keys(
        trades, trade_user=("user", "user_id"), trade_token=("token", "token_id")
    )
    transfer_refs = _explode_foreign_keys(
        transfers,
        transfer_sender=("user", "sender_id"),
        transfer_receiver=("user", "receiver_id"),
        transfer_token=("token", "token_id"),
    )
    dim_keys = users.selectExpr("'user' AS list", "user_id AS missing_id").unionByName(
        tokens.selectExpr("'token' AS list", "token_id AS missing_id")
    )
    # Use a left join because Spark would push an anti join down to the unaggregated, skewed facts.
    return (
        trade_refs.unionByName(transfer_refs)
        .groupBy("relationship", "list", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_ts_utc").alias("first_seen_ts"),
            F.max("event_ts_utc").alias("last_seen_ts"),
        )
        .join(
            dim_keys.distinct().withColumn("found", F.lit(True)),
            ["list", "missing_id"],
            "left",
        )
        .filter("found IS NULL")
        .select(
            "relationship", "missing_id", "row_count", "first_seen_ts", "last_seen_ts"
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct and duplicate counts per column, scanning each table once."""
    # Identify columns by index, which is far cheaper to hash and shuffle than table/column names.
    columns = [(table, column) for table, df in tables.items() for column in df.columns]
    unpivoted_dfs = [
        _unpivot_columns(df, columns.index((name, df.columns[0])))
        for name, df in tables.items()
    ]
    table_names, column_names = (
        F.lit(list(names)) for names in zip(*columns, strict=True)
    )
    has_value = F.isnotnull("text") | F.isnotnull("micros")
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("number", "text", "micros")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("number")
        .agg(
            F.get(table_names, "number").alias("table_name"),
            F.get(column_names, "number").alias("column_name"),
            F.sum("rows").alias("row_count"),
            sum_if(~has_value, "rows").alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.count_if(has_value & (F.col("rows") > 1)).alias("repeated_values"),
            F.max(F.length("text")).alias("max_length"),
        )
        .drop("number")
    )


def _explode_foreign_keys(
    facts: DataFrame, **relationships: tuple[str, str]
) -> DataFrame:
    """Return one row per fact row and non-null foreign key, given (dimension, column) pairs."""
    stack_args = ", ".join(
        f"'{name}', '{dim}', {key}" for name, (dim, key) in relationships.items()
    )
    stack_expr = (
        f"stack({len(relationships)}, {stack_args}) AS (relationship, list, missing_id)"
    )
    return facts.selectExpr(stack_expr, "event_ts_utc").filter("missing_id IS NOT NULL")


def _unpivot_columns(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count row per column to cover empty tables."""
    cell_exprs = [
        (
            f"{index}L, string(NULL), unix_micros(`{field.name}`)"
            if field.dataType == TimestampType()
            else f"{index}L, string(`{field.name}`), bigint(NULL)"
        )
        for index, field in enumerate(df.schema, start_index)
    ]
    stack_expr = (
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (number, text, micros)"
    )
    indices = df.sparkSession.range(
        start_index, start_index + len(cell_exprs), numPartitions=1
    )
    placeholders = indices.selectExpr("id AS number", "0 AS rows")
    return df.selectExpr(stack_expr, "1 AS rows").unionByName(
        placeholders, allowMissingColumns=True
    )
