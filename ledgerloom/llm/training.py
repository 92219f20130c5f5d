"""Training utilities for the text classifiers: held-out split, bounded sampling and optimizer."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import iter_chunk_slices, mix64
from ledgerloom.llm.texts import (
    CHUNK_BYTES,
    WHITE_SPACE,
    split_words,
    text_or_empty,
    hash_word_ngrams,
)
from ledgerloom.storage.scratch import materialize

Parameters = dict[str, np.ndarray]

# Number of MinHash LSH bands, two hashes each. Examples that match in any band are near-duplicates.
_NEAR_DUPLICATE_CHECKS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Each class gets at most half of ``examples``.

    Texts larger than ``example_bytes`` are skipped, never truncated, which bounds the memory of a
    training step. Only this sample is collected to the driver; all texts are still scored.
    """

    examples: int = 12_000
    text_bytes: int = 48 << 20
    example_bytes: int = 256 << 10


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts, with weights that restore the class distribution of all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def batches(
        self, num_steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield random example indices for each training step, or nothing for an empty sample."""
        num_examples = len(self.labels)
        for _ in range(num_steps if num_examples else 0):
            yield rng.choice(num_examples, min(batch_size, num_examples), replace=False)

    def loss_gradient(self, batch: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """Return the gradient of the batch's mean weighted cross-entropy w.r.t. each logit."""
        errors = (sigmoid(logits) - self.labels[batch]) * self.weights[batch]
        return (errors / len(batch)).astype(np.float32)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of all ids held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id`` that is not held out.

    Nulls are ignored, and conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col("label").isin(0, 1) & ~held_out()
    )
    return materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )


def sample_examples(labels: DataFrame, limits: SampleLimits) -> DataFrame:
    """Return a deterministic, stratified sample of at most ``limits.examples`` training labels."""
    shuffled = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    negatives, positives = (
        shuffled.filter(F.col("label") == label).limit(limits.examples // 2)
        for label in (0, 1)
    )
    return materialize(negatives.union(positives))


def collect_sample(
    docs: DataFrame, labels: DataFrame, sampled_labels: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Collect the texts for ``sampled_labels``, a subset of ``labels``, up to the size limits.

    Near-duplicates are dropped, since many copies would make all of their words look predictive.
    """
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    candidates = materialize(
        docs.select("doc_id", text)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(
            {"draw": F.xxhash64("text", "doc_id"), "bytes": F.octet_length("text")}
        )
        .filter(F.col("bytes") <= limits.example_bytes)
    )
    sizes = (
        candidates.select("draw", "bytes")
        .distinct()
        .sort("draw")
        .limit(limits.examples)
        .toArrow()
    )
    hashes_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= limits.text_bytes
    ]
    selected = candidates.filter(
        F.col("draw") <= int(hashes_in_budget[-1])
        if len(hashes_in_budget)
        else F.lit(False)
    )
    # Each step copies the texts; rebinding the variable frees the previous copy.
    examples = selected.dropDuplicates(["draw"]).toArrow()
    examples = examples.combine_chunks()
    examples = examples.sort_by("draw")
    examples = examples.filter(
        _near_dedup_mask(
            _to_contiguous_array(examples["text"]), examples["label"].to_numpy()
        )
    )
    texts = _to_contiguous_array(examples["text"])
    classes = examples["label"].to_numpy()
    pa.default_memory_pool().release_unused()

    class_counts = labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    weights = (np.array(class_counts) / np.bincount(classes, minlength=2).clip(1))[
        classes
    ]
    return TrainingSample(
        texts, classes, weights * len(weights) / max(weights.sum(), 1)
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over the texts in chunks that are small enough to tokenize at once."""
    return (
        texts[chunk]
        for chunk in iter_chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam with decoupled weight decay and a learning rate that decays linearly to zero."""

    def __init__(
        self,
        parameters: Parameters,
        num_steps: int,
        learning_rate: float,
        weight_decay: float,
    ):
        self.parameters = parameters
        self.steps = num_steps
        self.rate = learning_rate
        self.decay = weight_decay
        self._moments = {
            name: np.zeros((2, *p.shape), p.dtype) for name, p in parameters.items()
        }
        self._step = 0

    def step(self, gradients: Parameters) -> None:
        """Apply one optimization step, updating the parameter arrays in place."""
        learning_rate = self.rate * (1 - self._step / self.steps)
        self._step += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._step)) + 1e-6
            update = first_moment / (1 - 0.9**self._step) / denominator
            self.parameters[name] -= learning_rate * (
                update + self.decay * self.parameters[name]
            )


def _to_contiguous_array(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that is false for near-duplicates of an earlier text with the same label."""
    salts = np.arange(2 * _NEAR_DUPLICATE_CHECKS, dtype=np.uint64)[:, None]
    seen, keep_mask = set(), []
    for chunk in iter_text_chunks(texts):
        ngrams, offsets = hash_word_ngrams(
            split_words(chunk, WHITE_SPACE), 2, keep_short=True
        )
        for text_ngrams in np.split(ngrams, offsets[1:-1]):
            signature = mix64(text_ngrams + salts).min(
                axis=1, initial=np.iinfo(np.uint64).max
            )
            band_keys = {
                (labels[len(keep_mask)], *band)
                for band in signature.reshape(-1, 2).tolist()
            }
            keep_mask.append(seen.isdisjoint(band_keys))
            seen |= band_keys
    return np.array(keep_mask, bool)
