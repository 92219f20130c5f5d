"""Mart definitions: target tables, source facts and refresh logic."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.compliance import thresholds
from ledgerloom.core.activity import compact_events_before
from ledgerloom.core.facts import with_load_timestamp
from ledgerloom.core.ledger import Ledger
from ledgerloom.core.products import PRODUCTS, TRADES, Product
from ledgerloom.functions.periods import CALENDAR_PERIODS, Period
from ledgerloom.marts import concentration, funnel, quality_report, retention, summaries
from ledgerloom.parallel import run_concurrently
from ledgerloom.sources.schemas import RAW_TOKENS, RAW_USERS, RawTable
from ledgerloom.storage.merge import get_high_water_mark, upsert
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import Progress, TableSpec, Warehouse

RUN_TIME_KEY = "run_time"


class RefreshMode(StrEnum):
    """How a refresh handles a mart's existing rows."""

    # Upsert from the high-water mark onward, leaving earlier cohorts and snapshots unchanged.
    HIGH_WATER = "high-water"
    # Upsert all dates. Rows that the source facts no longer produce are not deleted.
    ALL_DATES = "all-dates"
    # Overwrite all rows so that the mart exactly reflects the source facts.
    REBUILD = "rebuild"


class Run:
    """The inputs of one run, and the daily aggregates shared across its marts.

    Set ``share_events`` when refreshing both cohort marts so that they also reuse compacted events.
    """

    def __init__(self, ledger: Ledger, run_time: datetime, share_events: bool = False):
        self.ledger = ledger
        self.time = run_time
        self.user_days = _materialize_once(
            lambda: summaries.user_days(ledger.trades, ledger.unique_ids)
        )
        self.token_days = _materialize_once(
            lambda: concentration.token_days(ledger.trades)
        )
        self._share_events = share_events
        self._condensed: dict[date, Callable[[], DataFrame]] = {}

    def events(self, since: date | None) -> DataFrame:
        """Return the events, compacted for cohorts from ``since`` onward if sharing is enabled."""
        if since is None or not self._share_events:
            return self.ledger.events
        get_compacted = _materialize_once(
            lambda: compact_events_before(self.ledger.events, since)
        )
        return self._condensed.setdefault(since, get_compacted)()


@dataclass(frozen=True)
class Mart:
    """A stored mart whose rows are built by ``compute`` from a :class:`Run`.

    ``reads`` declares its source facts and ``lists`` its user or token reference tables. If a
    ``high_water`` column is set, ``compute`` also accepts a start date for incremental refreshes.
    """

    table: TableSpec
    reads: tuple[Product, ...]
    compute: Callable[..., DataFrame]
    high_water: str | None = None
    lists: tuple[RawTable, ...] = ()

    def is_past(self, warehouse: Warehouse, run_time: datetime) -> bool:
        """Return whether the mart has already been refreshed by a run later than ``run_time``."""
        last_run_time = warehouse.table(self.table).progress.get(RUN_TIME_KEY)
        return (
            last_run_time is not None
            and datetime.fromisoformat(last_run_time) > run_time
        )

    def build(self, warehouse: Warehouse, run: Run) -> DataFrame:
        """Overwrite the mart with the output of this run."""
        return warehouse.store(self.table, self.compute(run))

    def refresh(
        self,
        warehouse: Warehouse,
        run: Run,
        mode: RefreshMode = RefreshMode.HIGH_WATER,
        progress: Progress | None = None,
    ) -> None:
        """Refresh or create the mart, rejecting runs older than its last refresh."""
        if self.is_past(warehouse, run.time):
            raise ValueError(
                f"{self.table.name} already holds a later run than that of {run.time}"
            )
        table = warehouse.table(self.table)
        progress = {**(progress or {}), RUN_TIME_KEY: run.time.isoformat()}
        if mode == RefreshMode.REBUILD or not table.exists():
            table.overwrite(self.compute(run), progress)
        elif mode == RefreshMode.HIGH_WATER and self.high_water:
            since = get_high_water_mark(table, self.high_water)
            upsert(table, self.compute(run, since), progress=progress)
        else:
            upsert(table, self.compute(run), progress=progress)


def _materialize_once(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes the result on first use and then reuses it."""
    lock, cache = Lock(), []

    def get_or_compute() -> DataFrame:
        with lock:
            if not cache:
                cache.append(materialize(compute()))
        return cache[0]

    return get_or_compute


def _make_user_summary_mart(period: Period) -> Mart:
    table = TableSpec(
        f"user_trx_summary_{period}",
        ("user_id", "period_type", "period_id"),
        (
            None
            if period == Period.LIFETIME
            else lambda: period.start_of_label(F.col("period_id"))
        ),
        owner="user_id",
    )
    return Mart(
        table,
        (TRADES,),
        lambda run: summaries.compute_summary_from_daily(run.user_days(), period),
    )


def _make_token_concentration_mart(period: Period) -> Mart:
    def compute(run: Run) -> DataFrame:
        return with_load_timestamp(
            concentration.compute_concentration_from_daily(run.token_days(), period),
            run.time,
        )

    keys = (concentration.PERIOD_COLUMNS[period], "token_id")
    return Mart(TableSpec(f"token_concentration_{period}", keys), (TRADES,), compute)


def _compute_retention_mart(run: Run, since: date | None = None) -> DataFrame:
    df = retention.user_retention(
        run.events(since), run.ledger.users, run.ledger.tokens, since
    )
    return with_load_timestamp(df, run.time, "loaded_at")


def _compute_funnel_mart(run: Run, since: date | None = None) -> DataFrame:
    df = funnel.build_funnel_by_first_transfer(
        run.events(since), run.ledger.users, since=since
    )
    return with_load_timestamp(df, run.time)


def _compute_quality_mart(run: Run, since: date | None = None) -> DataFrame:
    ledger = run.ledger
    check_thresholds = run_concurrently(
        ledger.raw.spark,
        lambda: thresholds.compute_trade_threshold(ledger, run.time),
        lambda: materialize(thresholds.compute_transfer_thresholds(ledger, run.time)),
    )
    df = quality_report.build_quality_report(
        ledger.trades,
        ledger.transfers,
        *check_thresholds,
        run.time,
        ledger.unique_ids,
        since,
    )
    return with_load_timestamp(df, run.time, "loaded_at")


USER_SUMMARIES = {period: _make_user_summary_mart(period) for period in Period}
TOKEN_CONCENTRATIONS = {
    period: _make_token_concentration_mart(period) for period in CALENDAR_PERIODS
}
RETENTION = Mart(
    TableSpec("user_retention", retention.RETENTION_KEYS),
    PRODUCTS,
    _compute_retention_mart,
    "cohort_date",
    (RAW_USERS, RAW_TOKENS),
)
FUNNEL = Mart(
    TableSpec("cross_product_funnel", funnel.FUNNEL_KEYS),
    PRODUCTS,
    _compute_funnel_mart,
    "cohort_date",
    (RAW_USERS,),
)
QUALITY = Mart(
    TableSpec("data_quality_check", ("snapshot_date", "check_name")),
    PRODUCTS,
    _compute_quality_mart,
    "snapshot_date",
)
MARTS = (
    *USER_SUMMARIES.values(),
    *TOKEN_CONCENTRATIONS.values(),
    RETENTION,
    FUNNEL,
    QUALITY,
)
