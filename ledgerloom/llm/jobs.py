"""Jobs that run each corpus operator over a full table with the project's standard parameters."""

import os
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.exact_dedup import mark_exact_duplicates
from ledgerloom.llm.html_text import extract_main_text
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.mixing import CorpusMix, MixConfig
from ledgerloom.llm.near_dedup import mark_near_duplicates
from ledgerloom.llm.neighbours import find_nearest_neighbours
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.sharding import write_shards
from ledgerloom.llm.shingles import JaccardSimilarity
from ledgerloom.llm.texts import text_or_empty
from ledgerloom.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from ledgerloom.llm.training import held_out
from ledgerloom.storage.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A shard record's size is counted as its text bytes plus a header of this size.
RECORD_HEADER_BYTES = 16
QUALITY_THRESHOLD = 0.5
# Weights are assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixConfig(
    lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
    scale=1.5,
    max_epochs=2,
)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level vocabulary from a directory (default ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity.

    ``predicted`` uses a global threshold, while ``rejected`` uses the per-language threshold.
    """
    corpus = Corpus(spark, source)
    scored_df = score_toxicity(corpus.documents, corpus.labels("toxic"))
    return scored_df.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "lang", "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality."""
    corpus = Corpus(spark, source)
    scored_df = score_quality(corpus.documents, corpus.labels("quality"))
    return scored_df.select(*_prediction_columns(QUALITY_THRESHOLD))


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with the licenses detected in its text.

    The base columns cover exact phrase matches only. ``score`` is the strength of the best match:
    1 for a phrase, the containment for a template, and 0 if nothing matches.
    """
    return scan_licenses(Corpus(spark, source).documents).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
    )


def token_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for auditing both steps."""
    round_trip_col = bpe.round_trip(
        "text", load_multilingual_vocabulary(tokenizers)
    ).alias("trip")
    round_trip_df = (
        Corpus(spark, source)
        .documents.select("doc_id", round_trip_col)
        .select("doc_id", "trip.*")
    )
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return mark_exact_duplicates(Corpus(spark, source).documents)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return mark_near_duplicates(
        Corpus(spark, source).documents, JaccardSimilarity(3, 0.85)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return CorpusMix(Corpus(spark, source).documents, TRAINING_MIX).usage()


def embedding_neighbours(
    spark: SparkSession, source: str, query_step: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_step``."""
    vectors_df = Corpus(spark, source).embeddings
    queries_df = vectors_df.filter(F.col("vec_id") % query_step == 0)
    return find_nearest_neighbours(vectors_df, queries_df, k=10).withColumnRenamed(
        "distance", "score"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article text from every web page."""
    texts_df = Corpus(spark, source).pages.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def shard_manifest(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 40
) -> DataFrame:
    """Write all documents to shuffled shards with equal row counts, and return their manifest.

    ``law`` is the balancing criterion. ``grown_shard`` is always null, because changing the shard
    count shifts every shard boundary rather than reassigning individual rows.
    """
    path = target or new_scratch_path(spark, "shards")
    text_bytes = text_or_empty().cast("binary")
    return write_shards(Corpus(spark, source).documents, path, shards).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _prediction_columns(threshold: float) -> list[str | Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out().alias("held_out"), "score", predicted]
