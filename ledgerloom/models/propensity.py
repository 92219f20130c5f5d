"""Logistic regression propensity models for user behaviour in the 30 days after a cutoff.

To prevent data leakage, models train on earlier cutoffs whose 30-day outcome windows end by the
scoring cutoff. A model is stored as a table of coefficients and scored with a column expression.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.activity import collect_active_dates
from ledgerloom.models.features import HORIZON_DAYS, build_feature_snapshots
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.storage.scratch import materialize, materialize_with_metrics
from ledgerloom.storage.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

TRAINING_CUTOFFS = 4
DAYS_BETWEEN_CUTOFFS = 10
# L2 penalty strength, measured in training examples, so it only matters for small training sets.
PENALTY_EXAMPLES = 1.0
AUC_CELLS = 10_000
INTERCEPT = "1"


@dataclass(frozen=True)
class PropensitySpec:
    """A propensity model definition. Non-name fields are SQL over ``build_feature_snapshots``."""

    name: str
    outcome_name: str
    population: str
    outcome: str
    features: tuple[str, ...]

    @property
    def probability_name(self) -> str:
        """The name of the score column."""
        return f"{self.name}_probability"


CHURN = PropensitySpec(
    name="churn",
    outcome_name="churned",
    population=f"idle_days <= {HORIZON_DAYS}",
    outcome="later_active_days = 0",
    features=(
        "ln(idle_days)",
        "ln(tenure_days)",
        "ln(active_days)",
        "log1p(active_days_30d)",
        "log1p(active_days_7d)",
        "log1p(trade_days)",
        "log1p(transfer_days)",
        # Expected active days in the current idle period, at the user's historical activity rate.
        "log1p((idle_days - 1) * active_days / (tenure_days - idle_days + 7))",
    ),
)
TRADE_ADOPTION = PropensitySpec(
    name="adoption",
    outcome_name="adopted",
    population="trade_days = 0",
    outcome="later_trade_days > 0",
    features=(
        "ln(idle_days)",
        "ln(tenure_days)",
        "least(idle_days, 60) / 30",
        "least(tenure_days, 90) / 30",
        "log1p(active_days_30d)",
        "log1p(transfer_days)",
    ),
)


def train(spec: PropensitySpec, activity: DataFrame, cutoff: date) -> DataFrame:
    """Fit on outcomes known before the cutoff and return a ``coefficient`` per ``feature``.

    If either class is missing from the training data, return an intercept-only model that predicts
    the smoothed base rate.
    """
    training_cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS + step * DAYS_BETWEEN_CUTOFFS)
        for step in range(TRAINING_CUTOFFS)
    ]
    feature_columns = [f"x{index}" for index in range(len(spec.features))]
    examples, class_counts = materialize_with_metrics(
        build_feature_snapshots(activity, training_cutoffs)
        .filter(spec.population)
        .selectExpr(f"double({spec.outcome})", *spec.features)
        .toDF("label", *feature_columns),
        yes=F.count_if(F.col("label") == 1),
        no=F.count_if(F.col("label") == 0),
    )
    if class_counts["yes"] and class_counts["no"]:
        penalty = PENALTY_EXAMPLES / (class_counts["yes"] + class_counts["no"])
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-4
        )
        assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
        model = regression.fit(assembler.transform(examples))
        coefficients = zip(spec.features, model.coefficients.tolist(), strict=True)
        weights = [(INTERCEPT, model.intercept), *coefficients]
    else:
        weights = [
            (INTERCEPT, math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1)))
        ]
    return create_literal_df(
        activity.sparkSession, weights, "feature string, coefficient double"
    )


def score(
    spec: PropensitySpec, model: DataFrame, activity: DataFrame, cutoff: date
) -> DataFrame:
    """Return the predicted probability and actual outcome for each user eligible at the cutoff."""
    weights = dict(model.collect())
    unknown_features = weights.keys() - {INTERCEPT, *spec.features}
    if unknown_features:
        raise ValueError(
            f"The model was trained on other features: {sorted(unknown_features)}"
        )
    log_odds = sum(F.expr(feature) * weights[feature] for feature in sorted(weights))
    return (
        build_feature_snapshots(activity, [cutoff])
        .filter(spec.population)
        .select(
            "user_id",
            (1 / (1 + F.exp(-log_odds))).alias(spec.probability_name),
            F.expr(spec.outcome).alias(spec.outcome_name),
        )
    )


def evaluate(spec: PropensitySpec, scores: DataFrame) -> DataFrame:
    """Return one row with ``roc_auc`` and the MSE of the scores and of the best constant baseline.

    AUC is computed from a histogram of the scores, so only the bins are sorted, not the users.
    """
    probability = F.col(spec.probability_name)
    label = F.col(spec.outcome_name)
    histogram = scores.groupBy(
        F.lit(spec.name).alias("model"), F.floor(probability * AUC_CELLS).alias("cell")
    ).agg(
        F.count_if(label).alias("yes"),
        F.count_if(~label).alias("no"),
        F.sum((probability - label.cast("int")) ** 2).alias("error"),
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy("model").orderBy("cell")) - F.col("no") / 2
    )
    user_count = F.sum("yes") + F.sum("no")
    base_rate = F.sum("yes") / user_count
    return (
        histogram.withColumn("wins", F.col("yes") * negatives_below)
        .groupBy("model")
        .agg(
            user_count.alias("users"),
            base_rate.alias("outcome_rate"),
            F.expr("try_divide(sum(wins), double(sum(yes)) * sum(no))").alias(
                "roc_auc"
            ),
            (F.sum("error") / user_count).alias("mean_squared_error"),
            (base_rate * (1 - base_rate)).alias("constant_squared_error"),
        )
    )


def train_and_score(
    spec: PropensitySpec, warehouse: Warehouse, events: DataFrame, cutoff: date
) -> DataFrame:
    """Write ``<name>_model``, ``<name>_scores`` and ``<name>_quality``, and return the scores."""
    activity = materialize(collect_active_dates(events))
    model = warehouse.store(
        TableSpec(f"{spec.name}_model"), train(spec, activity, cutoff)
    )
    scores = score(spec, model, activity, cutoff)
    scores = warehouse.store(TableSpec(f"{spec.name}_scores"), scores)
    quality = warehouse.store(TableSpec(f"{spec.name}_quality"), evaluate(spec, scores))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Quality over the %d days from %s: %s",
            HORIZON_DAYS,
            cutoff,
            quality.first(),
        )
    return scores
