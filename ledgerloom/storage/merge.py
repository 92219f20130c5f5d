"""Key-based merge operations on stored tables. Each write is atomic and idempotent."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import EPOCH
from ledgerloom.storage.keys import filter_by_keys, semi_join, anti_join
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.sizes import estimate_size_bytes, fits_broadcast
from ledgerloom.storage.tables import Progress, Table

MAX_RETAINED_KEY_BYTES = 8 << 20


def upsert(
    table: Table,
    source_df: DataFrame,
    *,
    deleting: DataFrame | None = None,
    null_safe: bool = True,
    progress: Progress | None = None,
    awaited: DataFrame | None = None,
    within: Collection[str] | None = None,
) -> None:
    """Merge ``source_df`` into the table, replacing rows with matching keys and inserting new ones.

    ``source_df`` must have one row per key. The table is created if missing, and the stored rows in
    ``deleting`` are deleted in the same commit. Only affected partitions are rewritten. Without
    ``null_safe``, keys containing a null never match, as in SQL, and are reinserted on every run.
    Pass the keys of upcoming upserts as ``awaited`` to reduce how much those upserts rewrite.
    Keys that can change partition are looked up in all partitions, unless limited by ``within``.
    """
    staged = table.stage_addition(source_df, awaited)
    if not table.exists():
        table.replace(staged, progress)
        return
    keys_to_remove, partitions = table.rows_of(staged).select(*table.spec.keys), set(
        staged.folders
    )
    if partitions and table.spec.keys_move:
        partitions = table.partitions_holding(
            lambda target_df: _join_stored(
                table, target_df, keys_to_remove, "left_semi"
            ),
            within,
        )
    if deleting is not None:
        partitions |= table.partitions_of(deleting)
        keys_to_remove = keys_to_remove.unionByName(deleting.select(*table.spec.keys))

    def drop_matched_rows(target_df: DataFrame) -> DataFrame:
        if table.spec.owner and null_safe and not fits_broadcast(keys_to_remove):
            return _find_retained_rows(table, target_df, keys_to_remove)
        return _join_stored(table, target_df, keys_to_remove, "left_anti", null_safe)

    table.rewrite(partitions, drop_matched_rows, staged, progress, awaited)


@contextmanager
def stored_matches(
    table: Table, keys: DataFrame, within: Collection[str] | None = None
) -> Iterator[DataFrame]:
    """Yield the stored rows matching the distinct ``keys``. Valid only inside the context."""
    with table.scan_for_join(within) as target_df:
        yield _join_stored(table, target_df, keys, "left_semi")


def insert_new(table: Table, source_df: DataFrame) -> None:
    """Append the rows whose key is not stored yet. The key must determine the partition."""
    if table.exists():
        source_df = anti_join(
            source_df, table.scan(table.partitions_of(source_df)), table.spec.keys
        )
    table.append(source_df)


def get_high_water_mark(table: Table, column: str) -> date:
    """Return the latest date in a table column, or 1970-01-01 if there is none."""
    (max_date,) = table.read().select(F.max(column)).first()
    return max_date or EPOCH


def _find_retained_rows(
    table: Table, target_df: DataFrame, keys_to_remove: DataFrame
) -> DataFrame:
    """Anti join by shuffling only the keys, partitioned by owner. Best when few rows remain."""
    keys = table.spec.keys
    retained_keys = materialize(
        target_df.select(*keys, F.lit(False).alias("_leaves"))
        .unionByName(keys_to_remove.withColumn("_leaves", F.lit(True)))
        .repartition(table.spec.owner)
        .groupBy(*keys)
        .agg(F.bool_or("_leaves").alias("_leaves"))
        .filter("NOT _leaves")
        .select(*keys)
    )
    can_broadcast = estimate_size_bytes(retained_keys) <= MAX_RETAINED_KEY_BYTES
    return semi_join(
        target_df, F.broadcast(retained_keys) if can_broadcast else retained_keys, keys
    )


def _join_stored(
    table: Table,
    target_df: DataFrame,
    other: DataFrame,
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    keys = table.spec.keys
    if not table.buckets:
        return filter_by_keys(target_df, other, keys, how, null_safe)
    # Match the table's bucketing and use a hash join so stored rows need no shuffle or sort.
    bucketed_keys = (
        other.select(*keys).repartition(table.buckets, *keys).hint("shuffle_hash")
    )
    return filter_by_keys(target_df, bucketed_keys, keys, how, null_safe=False)
