"""Word shingle sets and exact Jaccard similarity for texts within a single task.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains the 64-bit
hash of every n-gram of length ``words``. A shorter text has one shingle covering all its words,
and a text with no words has none.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    segment_ids,
)
from ledgerloom.llm.texts import WHITE_SPACE, split_words, hash_word_ngrams

# Maximum number of entries in each text-by-shingle matrix used to compute intersection sizes.
MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold above 0 and at most 1"
            )

    @property
    def overlap_share(self) -> Fraction:
        """The minimum ratio of intersection size to summed set sizes at which two texts match."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return threshold / (1 + threshold)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        ngrams, offsets = hash_word_ngrams(
            split_words(texts, WHITE_SPACE), self.words, keep_short=True
        )
        ngrams, spans = ngrams.view(np.int64), list(
            zip(offsets.tolist(), offsets[1:].tolist())
        )
        for start, end in spans:
            ngrams[start:end].sort()
        is_first = np.append(ngrams != np.roll(ngrams, 1), True)
        is_first[offsets] = True
        return [ngrams[start:end][is_first[start:end]] for start, end in spans]

    def listed(self, texts: pa.Array) -> pa.Array:
        """Return the shingle sets as an Arrow list array."""
        return _sets_to_list_array(self.sets(texts))

    def compare(self, texts: pa.Array, references: pa.Array) -> pa.Array:
        """Compare each text with its reference text.

        ``linked`` says whether they match. For matches, ``extra`` holds the text's shingles that
        are missing from the reference.
        """
        encoded = references.dictionary_encode()
        reference_sets = self.sets(encoded.dictionary)
        is_match, extras = [], []
        for shingles, reference_idx in zip(
            self.sets(texts), encoded.indices.to_pylist()
        ):
            reference = reference_sets[reference_idx]
            extra = shingles[
                reference.take(np.searchsorted(reference, shingles), mode="clip")
                != shingles
            ]
            is_match.append(
                self._links(len(shingles) - len(extra), len(shingles) + len(reference))
            )
            extras.append(extra if is_match[-1] else extra[:0])
        return to_struct_array(
            linked=pa.array(is_match, pa.bool_()), extra=_sets_to_list_array(extras)
        )

    def connect(
        self, texts: pa.Array, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> np.ndarray:
        """Return the smallest index in each text's connected component of left-right matches."""
        shingle_sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        is_match = self._links(
            _intersection_sizes(shingle_sets, left_mask, right_mask),
            sizes[left_mask, None] + sizes[right_mask],
        )
        edges = [
            np.flatnonzero(mask)[idx]
            for mask, idx in zip((left_mask, right_mask), is_match.nonzero())
        ]
        roots = np.arange(len(shingle_sets))
        while (roots[edges[0]] != roots[edges[1]]).any():
            left_roots = roots[edges[0]]
            right_roots = roots[edges[1]]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return roots

    def _links(self, overlap, total_size):
        min_ratio = self.overlap_share
        return overlap * min_ratio.denominator >= total_size * min_ratio.numerator


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left-right pair of sets; not valid for self-pairs."""
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    text_idx = segment_ids(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    )[order]
    _, doc_freq = np.unique(all_shingles[order], return_counts=True)
    text_idx = text_idx[np.repeat(doc_freq > 1, doc_freq)]
    offsets = lengths_to_offsets(doc_freq[doc_freq > 1])
    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    chunk_size = max(MATRIX_ENTRIES // len(shingle_sets), 1)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(shingle_sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            text_idx[chunk_offsets[0] : chunk_offsets[-1]], segment_ids(chunk_offsets)
        ] = 1
        overlaps += (incidence[left_mask] @ incidence[right_mask].T).astype(np.int64)
    return overlaps


def _sets_to_list_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )
