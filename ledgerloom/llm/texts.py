"""Running numpy code over a column of texts, and splitting many texts into words at once."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_spans,
    get_bytes_and_offsets,
    segment_positions,
    iter_chunk_slices,
    mix64,
)

# A task works on this much text at a time, or on one longer text; that bounds its memory.
CHUNK_BYTES = 1 << 19
# Each row also costs working memory of its own, however short its text is.
ROW_BYTES = 64

# The bytes that separate words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with the empty text in place of null."""
    return F.coalesce(column, F.lit(""))


def map_texts(
    compute: Callable[..., pa.Array],
    returns: str,
    *columns: str | Column,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column of type ``returns``, computed from Arrow arrays of the text columns in portions.

    ``compute`` sees null as the empty text, and U+FFFD in place of bytes that are not UTF-8.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.flatten()
            sizes = (
                sum(pc.binary_length(column).to_numpy() for column in texts) + ROW_BYTES
            )
            for portion in iter_chunk_slices(sizes, portion_bytes):
                yield compute(*(column[portion] for column in texts))

    valid = F.struct(*(F.make_valid_utf8(text_or_empty(column)) for column in columns))
    # So marked, the function is never copied into a filter and then evaluated twice.
    return F.arrow_udf(apply, returns).asNondeterministic()(valid)


class TokenizedTexts(NamedTuple):
    """The words of consecutive texts: their hashes, their bytes' range, and each text's run."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """The runs of bytes between separators, hashed with A-Z in lower case."""
    data, text_bounds = get_bytes_and_offsets(texts)
    is_word_byte = bytes(code not in separators for code in range(256))
    inside = np.frombuffer(b"\0" + data.translate(is_word_byte) + b"\0", bool)
    before, after = inside[:-1], inside[1:]
    edge = before != after
    edge[text_bounds] = True
    starts = np.flatnonzero(edge & after)
    ends = np.flatnonzero(edge & before)
    hashes = hash_spans(data.lower(), starts, ends)
    return TokenizedTexts(hashes, starts, ends, np.searchsorted(starts, text_bounds))


def hash_word_ngrams(
    words: TokenizedTexts, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``width`` consecutive words of a text, in order, and each text's run.

    With ``keep_short``, a text that has words, but fewer than that, gives one hash of them all.
    """
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    bounds = lengths_to_offsets(counts)
    # Zeros after each text keep a short text's gram from reaching into the next text.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    grams = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        grams *= GOLDEN_GAMMA
        grams += padded[offset : offset + len(grams)]
    firsts = words.bounds[:-1] + (width - 1) * np.arange(len(lengths))
    return mix64(grams[np.repeat(firsts, counts) + segment_positions(bounds)]), bounds
