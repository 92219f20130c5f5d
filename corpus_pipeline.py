"""Corpus preprocessing pipeline: toxicity filtering, deduplication, mixing and tokenization.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so
losing an executor recomputes at most one stage. All stages but the last preserve the document
schema. See the operator modules for how null, empty, long and duplicate texts are handled; empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.jobs import TRAINING_MIX, load_multilingual_vocabulary
from ledgerloom.llm.mixing import CorpusMix
from ledgerloom.llm.near_dedup import drop_near_duplicates
from ledgerloom.llm.shingles import JaccardSimilarity
from ledgerloom.llm.toxicity import drop_toxic
from ledgerloom.storage.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score at or above the toxicity threshold of their language."""
    return drop_toxic(docs, Corpus(spark, sf_dir).labels("toxic"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, threshold=0.8))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, dropping those with no words."""
    return CorpusMix(docs, TRAINING_MIX).documents()


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``; null text yields no tokens."""
    token_ids = bpe.encode("text", load_multilingual_vocabulary()).alias("token_ids")
    encoded = docs.select("doc_id", "lang", "source", token_ids)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
