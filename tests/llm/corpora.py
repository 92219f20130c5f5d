"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """key row hash bits word block bucket size count copies number node pivot root
    digest winner stays score label draw draws rejected tokens record entry a.b""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns with clashing names, plus a map column, which cannot be hashed or compared."""
    extra_cols = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    return docs_df.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("notes")
    )


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a reference SQL query in DuckDB over the corpus in a directory."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random synthetic words whose n-grams are almost always unique."""
    return [f"w{rng.randrange(3000)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1, 1])] = generate_words(
            rng, rng.choice([0, 1, 1])
        )
    return words
