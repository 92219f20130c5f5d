"""End-of-day backlog of pending records, reconstructed from their version history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.facts import PENDING
from ledgerloom.core.products import Product
from ledgerloom.functions.text import normalize_code
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.versions import get_first_per_key

_DELTA_COLUMNS = ("opened", "closed", "overdue")


def compute_pending_backlog(
    product: Product, records_df: DataFrame, overdue_days: int = 7
) -> DataFrame:
    """Count pending, opened, closed and overdue records per UTC date, from first to last update.

    A record's state is its latest version as of each date; rows with a null ID or update timestamp
    are ignored. A pending record is overdue if that version's creation date is more than
    ``overdue_days`` days earlier. Totals are running sums of state changes, so the cost does not
    grow with how long a record stays pending.
    """
    versions_df = records_df.dropna(subset=[product.id, product.updated]).withColumns(
        {
            "date": utc_date(product.updated),
            "is_pending": normalize_code("status").eqNullSafe(PENDING),
        }
    )
    date_range_df = versions_df.agg(
        F.sequence(F.min("date"), F.max("date")).alias("dates")
    )
    calendar_df = date_range_df.select(F.explode("dates").alias("date"))
    deltas_df = _compute_daily_deltas(
        _get_end_of_day_states(product, versions_df), overdue_days
    )
    running_window = Window.partitionBy("product").orderBy("date")
    return (
        calendar_df.join(deltas_df, "date", "left")
        .fillna(0, _DELTA_COLUMNS)
        .withColumn("product", F.lit(product.name))
        .select(
            "product",
            "date",
            F.sum(F.col("opened") - F.col("closed"))
            .over(running_window)
            .alias("pending"),
            "opened",
            "closed",
            F.sum("overdue").over(running_window).alias("overdue"),
        )
    )


def _get_end_of_day_states(product: Product, versions_df: DataFrame) -> DataFrame:
    """Return the end-of-day state on each update date for every record that was ever pending."""
    ever_pending_df = versions_df.filter("is_pending").select(product.id).distinct()
    end_of_day_df = get_first_per_key(
        join_lookup(versions_df, ever_pending_df, [product.id], "left_semi"),
        [product.id, "date"],
        [F.desc_nulls_last(name) for name in product.version_columns],
    )
    # Each window partition has at most one row per date, however many versions the record has.
    history_window = Window.partitionBy(product.id).orderBy("date")
    return end_of_day_df.select(
        "date",
        "is_pending",
        utc_date(product.created).alias("created"),
        F.lag("is_pending", default=False).over(history_window).alias("was_pending"),
        F.lead("date").over(history_window).alias("replaced"),
    )


def _compute_daily_deltas(states_df: DataFrame, overdue_days: int) -> DataFrame:
    """Return the opened and closed counts and the net change in overdue records for each date."""
    overdue_date = F.greatest("date", F.date_add("created", overdue_days + 1))
    is_current_when_overdue = F.isnull("replaced") | (overdue_date < F.col("replaced"))
    deltas_expr = f"""stack(3,
        date, int(is_pending AND NOT was_pending), int(was_pending AND NOT is_pending), 0,
        due, 0, 0, 1,
        if(due IS NULL, NULL, replaced), 0, 0, -1
    ) AS (date, {", ".join(_DELTA_COLUMNS)})"""
    return (
        states_df.withColumn(
            "due",
            F.when(
                F.col("is_pending") & F.isnotnull("created") & is_current_when_overdue,
                overdue_date,
            ),
        )
        .selectExpr(deltas_expr)
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(*[F.sum(name).alias(name) for name in _DELTA_COLUMNS])
    )
