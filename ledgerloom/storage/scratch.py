"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing an intermediate result as Parquet cuts its lineage in a way that survives the loss of any
executor, and tells Spark its true size, on which the choice of a join depends. An application makes
one subfolder of its own there, which goes away when it ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerloom.storage.files import TemporaryFolder
from ledgerloom.storage.sizes import fits_broadcast

_application_folders: dict[str, TemporaryFolder] = {}
_context_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)
_result_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_folder_creation_lock = Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this application's scratch folder."""
    return f"{_get_current_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, as streams must after each micro-batch."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _context_folder.set(folder)
    try:
        yield
    finally:
        _context_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so they are computed only once."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _result_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read again."""
    for df in dfs:
        _result_folders.pop(df).remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize the rows unless their input is small enough that recomputing them is cheaper.

    Either way, the result is cheap to read repeatedly and has a known size.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _context_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_root = get_checkpoint_root(spark)
    with _folder_creation_lock:
        if checkpoint_root not in _application_folders:
            _application_folders[checkpoint_root] = TemporaryFolder(
                spark, checkpoint_root
            )
            _application_folders[checkpoint_root].remove_on_exit()
        return _application_folders[checkpoint_root]
