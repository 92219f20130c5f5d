"""Column functions for byte-level BPE encoding and decoding with a given merge rank table.

A regex splits each text into pre-tokens, which are encoded in two stages. A minimal perfect hash
resolves exact vocabulary matches in one vectorized lookup per chunk. The rest are merged from
their bytes, lowest rank first, using a heap over a linked list, which takes O(n log n) for a
pre-token of any length. No shuffle is required.

Null or empty text encodes to no tokens, and a null or empty id list decodes to empty bytes. Special
tokens are treated as ordinary text. Each row is encoded in full and independently, so extra
columns, duplicate rows and empty input need no special handling. Letters and digits newer than
Arrow's Unicode tables are split as symbols, matching other encoders for these vocabularies.
"""

import base64
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    hash_spans,
    interleave,
    get_bytes_and_offsets,
    iter_chunk_slices,
)
from ledgerloom.llm.byte_merges import ByteMerger
from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.llm.texts import map_texts

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct pre-token is looked up once per chunk of this size.
CHUNK_BYTES = 1 << 20
CHUNK_TOKENS = 1 << 19

# A noncharacter that no Unicode version will classify as a letter, digit or whitespace.
_SYMBOL = "\U0010ffff"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes and ids, indexed by a perfect hash of the token bytes."""

    tokens: pa.Array = field(repr=False)
    ids: np.ndarray = field(repr=False)
    index: PerfectHash = field(repr=False)
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary that uses each token's rank as its id. Lower ranks merge first."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups or regex.match(pattern, ""):
            raise ValueError(
                "The split pattern must not capture groups or match the empty text"
            )
        tokens = pa.array(list(ranks), pa.binary())
        hashes = _hash_pieces(tokens)
        index = PerfectHash.of(hashes)
        slot_order = np.argsort(index.slots(hashes))
        ids = np.fromiter(ranks.values(), np.int32)
        return cls(tokens.take(slot_order), ids[slot_order], index, pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.of({token: rank for token, rank in ranks.items() if token}, pattern)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return the token id of each non-empty piece, or -1 if it is not in the vocabulary."""
        slots = self.index.slots(_hash_pieces(pieces))
        is_match = pc.equal(self.tokens.take(slots), pieces).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, self.ids[slots], -1)

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or null if any id is null or unknown."""
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        tokens = self.tokens.take(pc.index_in(ids.flatten(), pa.array(self.ids)))
        return pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(token_counts)), b""
        )


def encode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids."""
    return map_texts(
        _Encoder(vocabulary), "array<int>", text, portion_bytes=CHUNK_BYTES
    )


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, or null if any id is null or not in the vocabulary.

    Cast the result to a string if the ids encode a complete text.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            token_counts = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk_slice in iter_chunk_slices(token_counts, CHUNK_TOKENS):
                yield vocabulary.spell(batch[chunk_slice])

    return F.arrow_udf(apply, "binary")(ids)


def round_trip(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode text, returning a struct of token ``ids`` and ``decoded`` bytes.

    Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    encoder = _Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(ids=ids, decoded=vocabulary.spell(ids))

    return_type = "struct<ids: array<int>, decoded: binary>"
    return map_texts(encode_and_decode, return_type, text, portion_bytes=CHUNK_BYTES)


class _Encoder:
    """Encodes chunks of text. Each task lazily builds its own merge table."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(vocabulary.pattern)
        self.too_new = _arrow_unsupported_char_class()

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._split(texts)
        pieces = pa.array(
            list(chain.from_iterable(pre_tokens)), pa.binary()
        ).dictionary_encode()
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        text_offsets = lengths_to_offsets(
            [len(text_pieces) for text_pieces in pre_tokens]
        )
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[text_offsets])

    def _split(self, texts: pa.Array) -> list[list[str]]:
        pre_tokens = [
            self.pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.too_new)
        ).to_pylist():
            text = texts[row].as_py()
            masked = regex.sub(self.too_new, _SYMBOL, text)
            pre_tokens[row] = [
                text[slice(*m.span())] for m in self.pattern.finditer(masked)
            ]
        return pre_tokens

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        ids = self.vocabulary.find(pieces)
        in_vocab = ids >= 0
        single_token_ids = to_list_array(ids[in_vocab], np.arange(in_vocab.sum() + 1))
        return interleave(
            in_vocab, single_token_ids, self._merger.merge(pieces.filter(~in_vocab))
        )

    @cached_property
    def _merger(self) -> ByteMerger:
        tokens = self.vocabulary.tokens.to_pylist()
        ids = self.vocabulary.ids.tolist()
        return ByteMerger(dict(zip(tokens, ids)))


@cache
def _arrow_unsupported_char_class() -> str:
    """Build a character class of the letters and digits recognized by ``regex`` but not Arrow."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    unsupported_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    code_points = np.array([*map(ord, unsupported_chars), ord(_SYMBOL)])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(pieces)
    return hash_spans(data, offsets[:-1], offsets[1:])
