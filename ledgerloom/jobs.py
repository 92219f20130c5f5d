"""Job registry. Each job takes a SparkSession and the raw table folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.compliance import jobs as compliance
from ledgerloom.core import jobs as core
from ledgerloom.engagement import jobs as engagement
from ledgerloom.market import jobs as market
from ledgerloom.marts import jobs as marts
from ledgerloom.models import jobs as models
from ledgerloom.plans import jobs as plans
from ledgerloom.quality import jobs as quality
from ledgerloom.sources import jobs as sources
from ledgerloom.streaming import jobs as streaming

_MODULES = (
    sources,
    core,
    marts,
    plans,
    quality,
    market,
    engagement,
    compliance,
    streaming,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
