"""Corpus tables, each stored as a ``<table>.parquet`` file or folder under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``root``, which can be on any file system Spark can access."""

    spark: SparkSession
    root: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
        return self._read("documents")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id`` and the numeric array ``embedding``."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """The pages table: ``page_id``, ``url`` and raw ``html``."""
        return self._read("pages")

    def labels(self, label_column: str) -> DataFrame:
        """Return ``doc_id`` and a 0/1 ``label`` from a column such as ``toxic`` or ``quality``."""
        return (
            self._read("labels").select("doc_id", label_column).toDF("doc_id", "label")
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
