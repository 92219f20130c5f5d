"""A streaming query that updates cohort sizes incrementally from membership changes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.core.activity import (
    union_events,
    filter_attributable_events,
    first_activity,
)
from ledgerloom.core.products import TRADES, TRANSFERS
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.operators.versions import get_first_per_key
from ledgerloom.storage.merge import stored_matches
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import TableSpec, Warehouse
from ledgerloom.streaming.runner import LAST_BATCH_KEY, StreamRunner, append_once

COHORT_SIZES = TableSpec("cohort_sizes", ("cohort_date", "cohort_type"))
LISTED_USERS = TableSpec("cohort_listed_users", ("user_id",))
# Each user's membership history, with the ID of the batch in which each membership began.
MEMBERSHIPS = TableSpec("cohort_memberships", ("user_id",))

_MEMBERSHIP_COLUMNS = ["user_id", *COHORT_SIZES.keys, "used_both"]
_MEMBERSHIP_LOG_SCHEMA = "user_id string, cohort_date date, cohort_type string, used_both boolean, batch long"
_USER_FILES_KEY = "user files"


def start_cohort_sizes(
    runner: StreamRunner,
    raw_trades: DataFrame,
    raw_transfers: DataFrame,
    users: DataFrame,
    user_files: list[int] | None = None,
) -> StreamingQuery:
    """Start a query that counts the given ``users`` per cohort, and how many use both products.

    Each user's first events are kept in the state store. A late event can reassign a user, and
    empty cohorts are dropped. All cohorts are recounted on start unless ``user_files`` is given and
    matches the previous run.
    """
    counter = _CohortCounter(runner.warehouse)
    if user_files is None or counter.sizes.progress.get(_USER_FILES_KEY) != user_files:
        counter.recount(users, user_files)
    events = filter_attributable_events(
        union_events(TRADES.facts(raw_trades), TRANSFERS.facts(raw_transfers))
    )
    used_both = F.isnotnull("first_p2p_ts") & F.isnotnull("first_trade_ts")
    members = (
        first_activity(events)
        .withColumn("used_both", used_both)
        .select(_MEMBERSHIP_COLUMNS)
    )
    return runner.start(COHORT_SIZES.name, members, counter.apply, "update")


class _CohortCounter:
    """Maintains cohort counts, with user and membership tables bucketed by user for lookups."""

    def __init__(self, warehouse: Warehouse):
        tables = map(warehouse.table, (COHORT_SIZES, LISTED_USERS, MEMBERSHIPS))
        self.sizes, self.listed, self.memberships = tables
        if not self.memberships.exists():
            self.memberships.overwrite(
                create_literal_df(warehouse.spark, [], _MEMBERSHIP_LOG_SCHEMA),
                bucketed=True,
            )

    def recount(self, users: DataFrame, user_files: list[int] | None) -> None:
        """Replace the user list and recompute cohort sizes as of the last applied batch."""
        self.listed.overwrite(
            users.select("user_id").dropna().distinct(), bucketed=True
        )
        last_batch_id = self.sizes.progress.get(LAST_BATCH_KEY, -1)
        members = _get_latest_as_of_batch(self.memberships.read(), last_batch_id).join(
            self.listed.read(), "user_id"
        )
        progress = {_USER_FILES_KEY: user_files, LAST_BATCH_KEY: last_batch_id}
        self.sizes.overwrite(
            _sum_cohort_counts(_build_count_deltas(members, 1)), progress
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently move the batch's users from their previous cohorts to their current ones."""
        current_df = materialize(
            batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        )
        if self.sizes.progress[LAST_BATCH_KEY] == batch_id:
            return
        with stored_matches(self.memberships, current_df) as history_df:
            previous_df = materialize(_get_latest_as_of_batch(history_df, batch_id - 1))
        append_once(
            self.memberships,
            current_df.join(previous_df, _MEMBERSHIP_COLUMNS, "left_anti"),
            batch_id,
        )
        deltas = _build_count_deltas(current_df, 1).unionByName(
            _build_count_deltas(previous_df, -1)
        )
        with stored_matches(self.listed, current_df) as listed_users:
            sizes = _sum_cohort_counts(
                self.sizes.read(), deltas.join(listed_users, "user_id").drop("user_id")
            )
            self.sizes.overwrite(
                sizes, {**self.sizes.progress, LAST_BATCH_KEY: batch_id}
            )


def _get_latest_as_of_batch(history_df: DataFrame, batch_id: int) -> DataFrame:
    return get_first_per_key(
        history_df.filter(F.col("batch") <= batch_id), ["user_id"], [F.desc("batch")]
    )


def _build_count_deltas(members: DataFrame, sign: int) -> DataFrame:
    measures = f"{sign} AS cohort_size", f"{sign} * int(used_both) AS used_both"
    return members.selectExpr("user_id", *COHORT_SIZES.keys, *measures)


def _sum_cohort_counts(*counts: DataFrame) -> DataFrame:
    cohorts = reduce(DataFrame.unionByName, counts).groupBy(*COHORT_SIZES.keys)
    totals = [F.sum(name).alias(name) for name in ("cohort_size", "used_both")]
    return cohorts.agg(*totals).filter("cohort_size > 0")
