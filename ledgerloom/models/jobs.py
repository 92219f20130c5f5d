"""Jobs that train a model, store it, and score users from the stored model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.core.ledger import Ledger, Source
from ledgerloom.defaults import RUN_TIME
from ledgerloom.models import segments
from ledgerloom.models.features import HORIZON_DAYS
from ledgerloom.models.propensity import CHURN, TRADE_ADOPTION, train_and_score
from ledgerloom.storage.tables import Warehouse

# The latest cutoff whose outcome window is complete at the default run time.
CUTOFF = RUN_TIME.date() - timedelta(days=HORIZON_DAYS)


def churn_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict which recently active users will neither trade nor transfer in the next 30 days."""
    events = Ledger.open(spark, source).events
    return train_and_score(CHURN, Warehouse(spark, target), events, cutoff)


def trade_adoption_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict which transfer-only users will make their first trade in the next 30 days."""
    events = Ledger.open(spark, source).events
    return train_and_score(TRADE_ADOPTION, Warehouse(spark, target), events, cutoff)


def user_segments(
    spark: SparkSession, source: Source, target: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster users into segments by activity volume, frequency and recency."""
    features = segments.build_behaviour_features(Ledger.open(spark, source).events)
    model = Warehouse(spark, target).store(
        segments.SEGMENT_MODEL, segments.train(features, count)
    )
    return segments.assign_segments(features, model)
