"""Document toxicity scoring and filtering with per-language thresholds.

A convolutional network is trained on a size-limited sample of the labels and scores each document
in full, using only its text. Scores are less reliable for languages with few examples, so each
language's threshold is calibrated on all of its labelled documents that were not used for training.
Held-out labels are never read.

Null text is scored as an empty string, and identical texts get identical scores. A null language,
or one with too few toxic examples, uses the default threshold. Ties between thresholds go to the
one closest to the default. Duplicate rows and null ids are allowed. With no labels, every score is
0.5 and nothing is rejected. Empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import BloomFilter
from ledgerloom.llm.rows import document_key
from ledgerloom.llm.text_cnn import TextCnn
from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.training import (
    SampleLimits,
    sample_examples,
    collect_sample,
    get_training_labels,
)
from ledgerloom.operators.joins import join_lookup
from ledgerloom.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.7
# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 20
MIN_TOXIC_EXAMPLES = 10
# One in this many labels is excluded from training, so even a small corpus has calibration data.
CALIBRATION_ONE_IN = 6


def score_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` flag.

    ``labels`` has the columns ``doc_id`` and ``label``, where 1 means toxic. Extra columns in
    either input are ignored.
    """
    predictions = _classify_toxicity(docs, labels, limits)
    return predictions.select("key.doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Drop rows classified as toxic, keeping all columns. Only Bloom filter hits are shuffled."""
    rejected_keys = materialize(
        _classify_toxicity(docs, labels, limits)
        .filter("rejected")
        .select("key")
        .distinct()
    )
    key = document_key("text", "lang")
    candidates, clean_docs = BloomFilter.of(rejected_keys, F.col("key.hash")).split(
        docs, key["hash"]
    )
    keyed_candidates = candidates.select(key.alias("key"), F.struct("*").alias("row"))
    return clean_docs.union(
        keyed_candidates.join(rejected_keys, "key", "left_anti").select("row.*")
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per ``lang``, given ``score`` and ``label``."""
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("documents")
    )
    threshold_stats = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.expr("sum(if(step >= cut, toxic, 0)) AS caught"),
            F.expr("sum(if(step >= cut, documents, 0)) AS rejected"),
        )
        .filter(F.col("toxic") >= MIN_TOXIC_EXAMPLES)
    )
    threshold = F.col("cut") / THRESHOLD_STEPS
    f1 = F.expr("2 * caught / (toxic + rejected)")
    ranking_key = F.struct(f1, -F.abs(threshold - DEFAULT_THRESHOLD), threshold)
    return threshold_stats.groupBy("lang").agg(
        F.max_by(threshold, ranking_key).alias("threshold")
    )


def _classify_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    labels = get_training_labels(labels)
    in_train_split = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_ONE_IN)) != 0
    train_labels = sample_examples(labels.filter(in_train_split), limits)
    model = TextCnn.fit(collect_sample(docs, labels, train_labels, limits))
    score = map_texts(model.score, "double", "text").alias("score")
    scored = materialize(
        docs.select(document_key("text", "lang").alias("key"), "lang", score)
    )

    calibration_labels = materialize(
        labels.join(F.broadcast(train_labels), "doc_id", "left_anti")
    )
    calibration_set = scored.select("key.doc_id", "lang", "score").join(
        calibration_labels, "doc_id"
    )
    thresholds = materialize(calibrate_thresholds(calibration_set))
    return (
        join_lookup(scored, thresholds, ["lang"], "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )
