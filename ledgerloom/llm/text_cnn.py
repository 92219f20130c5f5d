"""A convolutional text classifier in NumPy: embeddings, filters of several widths, max pooling.

Embeddings are looked up by word hash, so there is no vocabulary. As in Kim's two-channel network
("Convolutional neural networks for sentence classification", EMNLP 2014), some channels are learned
and others are fixed. The fixed channels hold the positive-class log odds ratios of the word and its
stem. Max pooling propagates a gradient to only one position in a text, so without these features
the model would be very slow to find a few predictive words among thousands.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import hash_spans, segment_ids, get_bytes_and_offsets
from ledgerloom.llm.texts import NOT_ALPHANUMERIC, split_words
from ledgerloom.llm.training import (
    Adam,
    Parameters,
    TrainingSample,
    sigmoid,
    iter_text_chunks,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# A word's log odds ratio is copied into one of these extra channels, chosen by hash. This lets the
# model distinguish several predictive words from a single one, which one maximum cannot do.
LANES = 4
FIXED_CHANNELS, LEARNED_CHANNELS = 2 + LANES, 4
EMBEDDING_ROWS = 1 << 16
COUNTER_CELLS = 1 << 21
STEM_BYTES = 5
# Word counts are smoothed with this many pseudo-examples that follow the class prior.
PRIOR_EXAMPLES = 4
STEPS, BATCH_SIZE = 400, 48
RATE, EMBEDDING_RATE, DECAY = 0.02, 0.1, 0.02

_CHANNELS = FIXED_CHANNELS + LEARNED_CHANNELS
_WINDOW = max(FILTER_WIDTHS)
_WIDTH_PER_FILTER = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
# Restricts each filter to its own width within the widest window.
_FILTER_MASK = np.arange(_WINDOW * _CHANNELS) < _WIDTH_PER_FILTER[:, None] * _CHANNELS
# Non-ASCII punctuation, spaces and symbols that also separate words.
_OTHER_SEPARATORS = (
    r"[\x{80}-\x{bf}\x{2000}-\x{2bff}\x{3000}-\x{303f}\x{1f000}-\x{1faff}]"
)


@dataclass(frozen=True)
class WordCounts:
    """A count-min sketch of the per-class document frequency of each word and stem."""

    cells: np.ndarray
    positive_share: float

    @classmethod
    def of(cls, sample: TrainingSample) -> "WordCounts":
        """Build the sketch from a sample, counting each hash once per example."""
        cells = np.zeros((COUNTER_CELLS, 2), np.min_scalar_type(len(sample.labels)))
        labels = iter(sample.labels)
        for hashes, offsets in map(hash_words, iter_text_chunks(sample.texts)):
            for example_hashes in np.split(hashes, offsets[1:-1]):
                cells[np.concatenate(_counter_cells(example_hashes)), next(labels)] += 1
        totals = cells.sum(axis=0) + 1.0
        return cls(cells, float(totals[1] / totals.sum()))

    def evidence(
        self, hashes: np.ndarray, example_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's fixed features: word and stem log odds ratios, plus hashed channels.

        For words from training examples, pass ``example_labels`` to use leave-one-out counts.
        """
        first_counts, second_counts = (
            self.cells.take(idx, axis=0) for idx in _counter_cells(hashes)
        )
        counts = np.minimum(first_counts, second_counts).astype(np.float32)
        if example_labels is not None:
            counts -= example_labels[:, None, None] == np.arange(2)
        negative = 1 + counts[..., 0] / (PRIOR_EXAMPLES * (1 - self.positive_share))
        positive = 1 + counts[..., 1] / (PRIOR_EXAMPLES * self.positive_share)
        log_odds = np.log(positive / negative)
        channel_mask = (hashes[:, :1] >> 45) % LANES == np.arange(LANES)
        return np.hstack([log_odds, log_odds[:, :1] * channel_mask])


@dataclass(frozen=True)
class TextCnn:
    """A trained text CNN. The model is about 10 MB regardless of corpus size."""

    counts: WordCounts
    embeddings: np.ndarray
    layers: Parameters

    @classmethod
    def fit(cls, sample: TrainingSample, seed: int = 0) -> "TextCnn":
        """Train on the sample. If the sample is empty, the model scores every text 0.5."""
        counts = WordCounts.of(sample)
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((EMBEDDING_ROWS, LEARNED_CHANNELS), np.float32)
        model = cls(counts, embeddings, _initial_layers(rng))
        optimizer = Adam(model.layers, STEPS, RATE, DECAY)
        for batch in sample.batches(STEPS, BATCH_SIZE, rng):
            # Embed per batch: the whole sample would take several times the memory of its texts.
            hashes, offsets = hash_words(sample.texts.take(batch))
            fixed = counts.evidence(hashes, sample.labels[batch][segment_ids(offsets)])
            embedding_idx = _embedding_rows(hashes)
            forward = ForwardPass(
                model.layers, fixed, embeddings[embedding_idx], offsets
            )
            layer_grads, word_idx, word_grads = forward.gradients(
                sample.loss_gradient(batch, forward.logits)
            )
            optimizer.step(layer_grads)
            np.subtract.at(
                embeddings, embedding_idx[word_idx], EMBEDDING_RATE * word_grads
            )
        return model

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the positive-class probability of each text, without truncating it."""
        hashes, offsets = hash_words(texts)
        learned = self.embeddings.take(_embedding_rows(hashes), axis=0)
        forward = ForwardPass(
            self.layers, self.counts.evidence(hashes), learned, offsets
        )
        return pa.array(sigmoid(forward.logits))


class ForwardPass:
    """A forward pass over embedded texts that caches the activations for backpropagation."""

    def __init__(
        self, layers: Parameters, fixed: np.ndarray, learned: np.ndarray, offsets
    ):
        # Zero-pad each text so filters can extend past its ends and an empty text has a window.
        padding = _WINDOW - 1
        self._layers = layers
        self._bounds = offsets + padding * np.arange(len(offsets))
        self._word_places = np.arange(offsets[-1]) + padding * (
            segment_ids(offsets) + 1
        )
        inputs = np.zeros((self._bounds[-1] + padding, _CHANNELS), learned.dtype)
        inputs[self._word_places] = np.hstack([fixed, learned])
        self._windows = sliding_window_view(inputs.ravel(), _WINDOW * _CHANNELS)[
            ::_CHANNELS
        ]
        self._responses = layers["filters"] @ np.ascontiguousarray(self._windows).T
        max_responses = np.maximum.reduceat(
            self._responses, self._bounds[:-1], axis=1
        ).T
        self._pooled = np.maximum(max_responses + layers["filter_bias"], 0)
        self.logits = (self._pooled * layers["output"]).sum(
            axis=1, dtype=float
        ) + layers["bias"]

    def gradients(
        self, logit_grads: np.ndarray
    ) -> tuple[Parameters, np.ndarray, np.ndarray]:
        """Return layer gradients, indices of the max-pooled words and their embedding gradients."""
        pooled_grads = (
            logit_grads[:, None] * self._layers["output"] * (self._pooled > 0)
        )
        spans = zip(self._bounds, self._bounds[1:])
        max_positions = np.array(
            [start + self._responses[:, start:end].argmax(1) for start, end in spans]
        )
        layer_grads = {
            "filters": np.einsum(
                "tf,tfw->fw", pooled_grads, self._windows[max_positions]
            )
            * _FILTER_MASK,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": logit_grads @ self._pooled,
            "bias": logit_grads.sum(keepdims=True),
        }
        position_to_word = np.full(len(self._windows) + _WINDOW, -1)
        position_to_word[self._word_places] = np.arange(len(self._word_places))
        word_idx = position_to_word[
            max_positions[..., None] + np.arange(_WINDOW)
        ].ravel()
        input_grads = (pooled_grads[..., None] * self._layers["filters"]).reshape(
            -1, _CHANNELS
        )
        return (
            layer_grads,
            word_idx[word_idx >= 0],
            input_grads[word_idx >= 0, FIXED_CHANNELS:],
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes of every lowercased word, and the per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    words = split_words(normalized, NOT_ALPHANUMERIC)
    stem_ends = np.minimum(words.ends, words.starts + STEM_BYTES)
    stem_hashes = hash_spans(
        get_bytes_and_offsets(normalized)[0], words.starts, stem_ends
    )
    return np.stack([words.hashes, ~stem_hashes], axis=1).view(np.int64), words.bounds


def _initial_layers(rng: np.random.Generator) -> Parameters:
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    filter_idx = np.arange(len(filters))
    filters[filter_idx, filter_idx % FIXED_CHANNELS] += 0.7
    layers = {
        "filters": filters * _FILTER_MASK,
        "filter_bias": rng.uniform(-1.5, 0, len(filters)),
        "output": np.zeros(len(filters)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in layers.items()}


def _counter_cells(hashes: np.ndarray) -> list[np.ndarray]:
    return [hashes & (COUNTER_CELLS - 1), (hashes >> 24) & (COUNTER_CELLS - 1)]


def _embedding_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, 0] >> 48) & (EMBEDDING_ROWS - 1)
