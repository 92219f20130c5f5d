"""Dependency-ordered writes of the fact tables and their downstream marts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from ledgerloom.core.products import PRODUCTS, Product
from ledgerloom.marts.catalog import MARTS, Mart
from ledgerloom.parallel import run_concurrently

LAYERS = {
    **{product.fact_name: "core" for product in PRODUCTS},
    **{mart.table.name: "mart" for mart in MARTS},
}


class WarehouseError(RuntimeError):
    """Raised when some table writes ``failed`` and any downstream tables were ``skipped``.

    Successful writes are not rolled back.
    """

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        messages = [f"{name} failed: {error}" for name, error in failed.items()]
        super().__init__(
            "\n".join([*messages, f"Skipped: {', '.join(skipped) or 'none'}"])
        )
        self.failed = failed
        self.skipped = skipped


def write_layers(
    spark: SparkSession,
    write_fact: Callable[[Product], object],
    write_mart: Callable[[Mart], object],
    marts: tuple[Mart, ...] = MARTS,
) -> None:
    """Write both fact tables concurrently, then every mart whose upstream writes succeeded."""
    failed: dict[str, Exception] = {}

    def try_write(table_name: str, write: Callable[[], object]) -> None:
        try:
            write()
        except Exception as error:
            failed[table_name] = error

    run_concurrently(
        spark,
        *[partial(try_write, p.fact_name, partial(write_fact, p)) for p in PRODUCTS],
    )
    ready_marts = [
        mart
        for mart in marts
        if not any(fact.fact_name in failed for fact in mart.reads)
    ]
    run_concurrently(
        spark,
        *[
            partial(try_write, m.table.name, partial(write_mart, m))
            for m in ready_marts
        ],
    )
    if failed:
        skipped = [mart.table.name for mart in marts if mart not in ready_marts]
        raise WarehouseError(failed, skipped) from next(iter(failed.values()))
