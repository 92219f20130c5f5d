"""Brute-force Python reference implementations for logic that is hard to express in SQL."""

import csv
import json
import math
import re
from datetime import UTC, datetime

import numpy as np

from ledgerloom.sources.schemas import RAW_TRADES, RAW_TRANSFERS


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"(?a)\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def instant(text: str | None) -> datetime | None:
    pattern = r"(?a)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    if text is None or not re.fullmatch(pattern, text):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_csv_line(text: str | None) -> tuple:
    """Parse a trade CSV line and return the outcome followed by its nine field values."""
    nulls = (None,) * 9
    field_pattern = r'("([^"]|"")*"|[^,"]*)'
    if text == ",".join(RAW_TRADES.columns):
        return "header", *nulls
    if text is None or not re.fullmatch(",".join([field_pattern] * 9), text):
        return "malformed", *nulls
    values = [value or None for value in next(csv.reader([text]))]
    if values[0] is None:
        return "no_id", *nulls
    return "loaded", *values[:7], *map(instant, values[7:])


def parse_message(payload: str | None) -> tuple:
    """Parse a transfer JSON payload and return the outcome followed by its eight field values."""
    nulls = (None,) * 8
    try:
        parsed = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return "malformed", *nulls
    if not isinstance(parsed, dict):
        return "malformed", *nulls
    *ids, amount, status, created, updated = map(parsed.get, RAW_TRANSFERS.columns)
    if ids[0] is None:
        return "no_id", *nulls
    status = "SUCCESS" if status == "success" else status
    return "loaded", *ids, number(amount), status, instant(created), instant(updated)


def pagerank(weights: dict[tuple, float], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = {
        node: index
        for index, node in enumerate({end for edge in weights for end in edge})
    }
    transition = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transition[nodes[target], nodes[source]] = weight
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * transition, teleport))
    )


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def best_k_means_cost(
    points: np.ndarray, num_clusters: int, num_runs: int = 10
) -> float:
    """Return the lowest sum of squared distances over several converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)

    for _ in range(num_runs):
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            min_distances = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)
