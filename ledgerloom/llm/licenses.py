"""Detect license notices in documents, including reworded or line-wrapped ones.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A single
pass finds exact phrase matches and splits each text into overlapping blocks of words, so that every
notice fits entirely within one block. Each block is represented as a set of word bigrams. An exact
set-similarity join then finds every block that contains enough of a template's bigrams.

Null or empty texts have no words and no labels, and long texts are not truncated. All matching
templates are reported, so no tie-breaking is needed. Each input row yields one output row, even if
it is a duplicate or has a null id. Other columns are ignored, and an empty table yields no rows.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from ledgerloom.llm.containment import containment_join
from ledgerloom.llm.license_notices import PHRASES, TEMPLATES
from ledgerloom.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    map_texts,
    split_words,
    hash_word_ngrams,
)
from ledgerloom.storage.scratch import materialize

TOKEN_WORDS = 2
# The stride is the larger of this and the longest template's word count. A block spans two strides.
MIN_STRIDE_WORDS = 64


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases``, ``notices`` and sorted ``labels`` for each row.

    Each phrase match has its zero-based start offset (``word``) and ``label``. Each notice has its
    block's start offset (``word``), the template's ``label`` and a ``containment`` of at least
    ``threshold``.
    """
    scanner = _Scanner(list(templates), list(phrases))
    scan_col = map_texts(scanner, scanner.RETURNS, "text").alias("scan")
    scanned_df = materialize(
        docs_df.select("doc_id", scan_col).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
        )
    )
    blocks_df = scanned_df.select("row", F.inline("blocks"))
    notice_col = F.struct(
        "word", _lookup_label(templates, F.col("template")), "containment"
    )
    notices_df = (
        containment_join(blocks_df, scanner.templates, threshold)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(notice_col)).alias("notices"))
    )
    result_df = scanned_df.join(notices_df, "row", "left").select(
        "doc_id",
        "n_words",
        F.transform(
            "hits", lambda hit: F.struct(hit.word, _lookup_label(phrases, hit.phrase))
        ).alias("phrases"),
        F.coalesce("notices", F.array()).alias("notices"),
    )
    return result_df.withColumn(
        "labels", F.sort_array(F.array_union("phrases.label", "notices.label"))
    )


def _lookup_label(labels: Mapping[str, str], index: Column) -> Column:
    return F.lit(list(labels.values())).cast("array<string>")[index].alias("label")


class _Scanner:
    """Scans texts for exact phrase matches and for the template tokens present in each block."""

    RETURNS = """struct<
        n_words: long,
        hits: array<struct<word: long, phrase: int>>,
        blocks: array<struct<word: long, tokens: array<int>>>>"""

    def __init__(self, templates: Sequence[str], phrases: Sequence[str]):
        self.phrases = [_tokenize([phrase]).hashes for phrase in phrases]
        if not all(map(len, self.phrases)):
            raise ValueError("Every phrase must have a word")
        words = _tokenize(templates)
        ngrams, offsets = hash_word_ngrams(words, TOKEN_WORDS)
        self.vocabulary, tokens = np.unique(ngrams, return_inverse=True)
        self.templates = [
            set(tokens[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
        ]
        self.stride = int(np.diff(words.bounds).max(initial=MIN_STRIDE_WORDS))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        return to_struct_array(
            n_words=np.diff(words.bounds),
            hits=self._hits(words),
            blocks=self._blocks(words),
        )

    def _hits(self, words: TokenizedTexts) -> pa.Array:
        matches = [np.empty((0, 3), np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            starts = np.flatnonzero(words.hashes == phrase[0])
            text_ids = np.searchsorted(words.bounds, starts, "right") - 1
            windows = words.hashes.take(
                starts[:, None] + np.arange(len(phrase)), mode="clip"
            )
            is_match = (windows == phrase).all(1) & (
                starts + len(phrase) <= words.bounds[text_ids + 1]
            )
            candidates = [
                text_ids,
                starts - words.bounds[text_ids],
                np.full_like(starts, phrase_id),
            ]
            matches.append(np.column_stack(candidates)[is_match])
        match_text_ids, positions, phrase = np.unique(np.concatenate(matches), axis=0).T
        return _group_by_text(
            to_struct_array(word=positions, phrase=phrase.astype(np.int32)),
            match_text_ids,
            words,
        )

    def _blocks(self, words: TokenizedTexts) -> pa.Array:
        ngrams, offsets = hash_word_ngrams(words, TOKEN_WORDS)
        tokens = pc.index_in(ngrams, pa.array(self.vocabulary)).fill_null(-1).to_numpy()
        positions = np.flatnonzero(tokens >= 0)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        block_ids = (positions - offsets[text_ids]) // self.stride
        entries = [
            np.column_stack([text_ids, block, tokens[positions]])
            for block in (block_ids, block_ids - 1)
        ]
        unique_entries = np.unique(np.concatenate(entries).clip(0), axis=0)
        blocks, sizes = np.unique(unique_entries[:, :2], axis=0, return_counts=True)
        block_tokens = to_list_array(
            unique_entries[:, 2].astype(np.int32), lengths_to_offsets(sizes)
        )
        block_structs = to_struct_array(
            word=blocks[:, 1] * self.stride, tokens=block_tokens
        )
        return _group_by_text(block_structs, blocks[:, 0], words)


def _tokenize(texts: Sequence[str]) -> TokenizedTexts:
    return split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


def _group_by_text(
    values: pa.Array, text_ids: np.ndarray, words: TokenizedTexts
) -> pa.Array:
    return to_list_array(
        values, np.searchsorted(text_ids, np.arange(len(words.bounds)))
    )
