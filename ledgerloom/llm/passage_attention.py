"""Multiple-instance learning in numpy: a document is a bag of passages, and only it has a label.

Every passage is described by its bytes, word lengths and repetitions, and encoded by a dense layer.
Gated attention weighs the passages of a document, and their weighted encoding is scored. So the
network learns by itself which passages matter, and one bad passage can decide a long document.
(After Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", ICML 2018.)
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    get_bytes_and_offsets,
    segment_positions,
)
from ledgerloom.llm.texts import WHITE_SPACE, split_words, hash_word_ngrams
from ledgerloom.llm.training import (
    Adam,
    Parameters,
    TrainingSample,
    sigmoid,
    iter_text_chunks,
)

PASSAGE_WORDS = 64
MAX_WORD_BYTES = 20
ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS, BATCH_SIZE = 1000, 64
RATE, DECAY = 0.01, 0.1

# Bytes are counted in these classes; each other ASCII punctuation mark is a class of its own.
_BYTE_CLASSES = [
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(bytes([code]) for code in range(0x21, 0x7F) if not chr(code).isalnum()),
    bytes(range(0x80)),
]
_CLASS_OF_BYTE = bytes(
    next(number for number, members in enumerate(_BYTE_CLASSES) if code in members)
    for code in range(256)
)
NUM_FEATURES = len(_BYTE_CLASSES) + MAX_WORD_BYTES + 4


@dataclass(frozen=True)
class PassageAttention:
    """A fitted network, with the mean and spread by which it standardizes the features."""

    mean: np.ndarray
    spread: np.ndarray
    layers: Parameters

    @classmethod
    def fit(cls, sample: TrainingSample, seed: int = 0) -> "PassageAttention":
        """Train on the sample. Without examples, the network scores every text 0.5."""
        bags = []
        for portion in iter_text_chunks(sample.texts):
            features, bounds = extract_passage_features(portion)
            bags += np.split(features, bounds[1:-1])
        passages = np.concatenate(bags or [np.zeros((1, NUM_FEATURES), np.float32)])
        random = np.random.default_rng(seed)
        network = cls(
            passages.mean(axis=0), passages.std(axis=0) + 0.05, _init_layers(random)
        )
        optimizer = Adam(network.layers, STEPS, RATE, DECAY)
        for batch in sample.batches(STEPS, BATCH_SIZE, random):
            chosen = [bags[number] for number in batch]
            run = network.attend(
                np.concatenate(chosen), lengths_to_offsets([len(bag) for bag in chosen])
            )
            optimizer.step(run.gradients(sample.loss_gradient(batch, run.logits)))
        return network

    def score(self, texts: pa.Array) -> pa.Array:
        """The probability that each whole text is positive."""
        return pa.array(sigmoid(self.attend(*extract_passage_features(texts)).logits))

    def attend(self, features: np.ndarray, bounds: np.ndarray) -> "AttentionPooling":
        """Pass the described passages of some texts through the network."""
        return AttentionPooling(
            self.layers, (features - self.mean) / self.spread, bounds
        )


class AttentionPooling:
    """One pass through the layers: each passage's ``attention``, and each bag's ``logits``."""

    def __init__(self, layers: Parameters, inputs: np.ndarray, bounds: np.ndarray):
        self._layers = layers
        self._inputs = inputs
        self._bag = segment_ids(bounds)
        starts = bounds[:-1]
        self._encoded = np.tanh(inputs @ layers["encoder"] + layers["encoder_bias"])
        self._content = np.tanh(self._encoded @ layers["content"])
        self._gate = sigmoid(self._encoded @ layers["gate"])
        energy = (self._content * self._gate) @ layers["energy"]
        shares = np.exp(energy - np.maximum.reduceat(energy, starts)[self._bag])
        self.attention = shares / np.add.reduceat(shares, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.logits = self._pooled @ layers["output"] + layers["bias"]

    def gradients(self, by_logit: np.ndarray) -> Parameters:
        """The gradient of each layer, given that of each bag's logit."""
        layers = self._layers
        encoded = self._encoded
        content = self._content
        gate = self._gate
        by_vote = by_logit[self._bag] * self.attention
        by_energy = by_vote * ((encoded - self._pooled[self._bag]) @ layers["output"])
        by_gated = np.outer(by_energy, layers["energy"])
        by_content = by_gated * gate * (1 - content**2)
        by_gate = by_gated * content * gate * (1 - gate)
        by_encoded = np.outer(by_vote, layers["output"])
        by_encoded += by_content @ layers["content"].T + by_gate @ layers["gate"].T
        by_sum = by_encoded * (1 - encoded**2)
        return {
            "encoder": self._inputs.T @ by_sum,
            "encoder_bias": by_sum.sum(axis=0),
            "content": encoded.T @ by_content,
            "gate": encoded.T @ by_gate,
            "energy": by_energy @ (content * gate),
            "output": by_logit @ self._pooled,
            "bias": by_logit.sum(keepdims=True),
        }


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of all passages, and each text's run of them.

    A text is cut into equal passages of at most ``PASSAGE_WORDS``; without words it is one passage.
    """
    data, text_bounds = get_bytes_and_offsets(texts)
    words = split_words(texts, WHITE_SPACE)
    text_words = np.diff(words.bounds)
    counts = np.maximum(-(-text_words // PASSAGE_WORDS), 1)
    bounds = lengths_to_offsets(counts)
    text = segment_ids(bounds)
    place = segment_positions(bounds)
    first_words = words.bounds[text] + place * text_words[text] // counts[text]
    first_bytes = text_bounds[text]
    first_bytes[place > 0] = words.starts[first_words[place > 0]]
    of_word = segment_ids(np.append(first_words, words.bounds[-1]))
    of_byte = segment_ids(np.append(first_bytes, len(data)))

    def shares(passage: np.ndarray, kind: np.ndarray, kinds: int) -> np.ndarray:
        table = np.bincount(
            passage * kinds + kind, minlength=len(text) * kinds
        ).reshape(-1, kinds)
        return np.sqrt(table / table.sum(axis=1, keepdims=True).clip(1))

    grams, gram_bounds = hash_word_ngrams(words, 3)
    gram_text = segment_ids(gram_bounds)
    of_gram = of_word[words.bounds[gram_text] + segment_positions(gram_bounds)]
    byte_classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    features = [
        shares(of_byte, byte_classes, len(_BYTE_CLASSES)),
        shares(
            of_word,
            np.minimum(words.ends - words.starts, MAX_WORD_BYTES) - 1,
            MAX_WORD_BYTES,
        ),
        shares(of_word, _is_repeated_in_scope(words.hashes, of_word), 2)[:, 1],
        shares(of_gram, _is_repeated_in_scope(grams, gram_text), 2)[:, 1],
        np.log1p(np.bincount(of_word, minlength=len(text))),
        1 / counts[text],
    ]
    return np.column_stack(features).astype(np.float32), bounds


def _is_repeated_in_scope(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Whether each hash occurs more than once within its scope."""
    codes = (
        pa.array(hashes + scope.astype(np.uint64) * GOLDEN_GAMMA)
        .dictionary_encode()
        .indices
    )
    return np.bincount(codes)[codes] > 1


def _init_layers(random: np.random.Generator) -> Parameters:
    def dense(*shape: int) -> np.ndarray:
        return random.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    return {
        "encoder": dense(NUM_FEATURES, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": dense(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": dense(ENCODING_SIZE, ATTENTION_SIZE),
        "energy": dense(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "bias": np.zeros(1),
    }
