"""Blocked Bloom filters over 64-bit hashes, built and probed using only Spark SQL functions.

A hash selects one block of 15 cells, and one cell in each of the block's three slices. A counting
filter uses 4-bit cells, so a block fits in one integer and Spark's ``sum`` merges per-task filters.
With 1-bit cells, four blocks are interleaved in one integer, and 64 blocks make up a page.

The final filter is a DataFrame of non-empty pages. Blocks are mapped onto at most ``max_pages``
pages, which bounds the broadcast size for any input. A higher fill ratio causes more false
positives, which add shuffle cost but do not affect results. There are no false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.storage.scratch import materialize

# A 32 MB bitset. The false positive rate is about 2.5% for up to 16 million hashes.
MAX_PAGES = 1 << 18
BLOCKS_PER_KEY = 4

_THIRDS, _CELLS_PER_THIRD, _CELL_BITS = 3, 5, 4
_PAGE_WORDS = 16
_MAX_COUNT = (1 << _CELL_BITS) - 1
_THIRD_BITS = _CELLS_PER_THIRD * _CELL_BITS
_BITS_PER_THIRD = sum(1 << _CELL_BITS * cell for cell in range(_CELLS_PER_THIRD))
_THIRD_LOW_BIT_MASK = [
    _BITS_PER_THIRD << _THIRD_BITS * third for third in range(_THIRDS)
]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``blocks`` blocks, stored as the ``bits`` of each non-empty ``page``."""

    pages: DataFrame
    blocks: int
    max_pages: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_pages: int = MAX_PAGES
    ) -> "BloomFilter":
        """Build a filter containing every row's key. ``df`` should be cheap to count."""
        num_blocks = max(df.count(), 1) * BLOCKS_PER_KEY
        masks_df = df.select(
            F.pmod(key, F.lit(num_blocks)).alias("block"),
            _key_cell_mask(key).alias("cells"),
        )
        return cls._fold(masks_df, num_blocks, max_pages)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, row_count: int, max_pages: int = MAX_PAGES
    ) -> "BloomFilter":
        """Build a filter containing every key that occurs more than once.

        The intermediate counting filter has one block per row and stays distributed. Only cells
        with a count of at least two are merged into the result, so unique keys do not saturate it.
        """
        num_blocks = max(row_count, 1)
        counts_df = df.groupBy(F.pmod(key, F.lit(num_blocks)).alias("block")).agg(
            F.count("*").alias("rows"),
            F.try_sum(_key_cell_mask(key)).alias("counts"),
            F.bit_or(_key_cell_mask(key)).alias("seen"),
        )
        high_bits = " | ".join(
            f"shiftright(counts, {bit})" for bit in range(1, _CELL_BITS)
        )
        # Counters may overflow in a block with too many rows, so keep every cell that was hit.
        duplicate_mask = F.expr(
            f"if(rows > {_MAX_COUNT}, seen, ({high_bits}) & {sum(_THIRD_LOW_BIT_MASK)})"
        )
        masks_df = counts_df.select("block", duplicate_mask.alias("cells"))
        all_slices_set = " AND ".join(
            f"cells & {mask} != 0" for mask in _THIRD_LOW_BIT_MASK
        )
        return cls._fold(masks_df.filter(all_slices_set), num_blocks, max_pages)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        keyed_df = df.select(F.struct("*").alias("row"), key.alias("key"))
        block = F.pmod("key", F.lit(self.blocks))
        page, word, probe_mask = _locate_block(
            block, _key_cell_mask(F.col("key")), self.max_pages
        )
        probed_df = keyed_df.withColumn("page", page).join(
            F.broadcast(self.pages), "page", "left"
        )
        is_hit = F.col("bits")[word].bitwiseAND(probe_mask).eqNullSafe(probe_mask)
        return probed_df.filter(is_hit).select("row.*"), probed_df.filter(
            ~is_hit
        ).select("row.*")

    @classmethod
    def _fold(
        cls, masks_df: DataFrame, num_blocks: int, max_pages: int
    ) -> "BloomFilter":
        word_bits_df = masks_df.select(
            *_locate_block(F.col("block"), F.col("cells"), max_pages)
        )
        words = (
            F.expr(f"bit_or(if(word = {word}, bits, 0))") for word in range(_PAGE_WORDS)
        )
        pages_df = (
            word_bits_df.toDF("page", "word", "bits")
            .groupBy("page")
            .agg(F.array(*words))
        )
        return cls(materialize(pages_df.toDF("page", "bits")), num_blocks, max_pages)


def _key_cell_mask(key: Column) -> Column:
    """Return a block mask with the key's three cells set to one and all others zero."""
    cells = (
        F.pmod(F.xxhash64(key, F.lit(third)), F.lit(_CELLS_PER_THIRD))
        + third * _CELLS_PER_THIRD
        for third in range(_THIRDS)
    )
    cell_masks = (
        _shift_left(F.lit(1).cast("long"), cell * _CELL_BITS) for cell in cells
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), cell_masks)


def _locate_block(
    block: Column, mask: Column, max_pages: int
) -> tuple[Column, Column, Column]:
    """Return a block's page index, word index within the page and bit mask within the word."""
    word = F.call_function("div", block, F.lit(_CELL_BITS))
    page = F.call_function("div", word, F.lit(_PAGE_WORDS)) % max_pages
    return page, (word % _PAGE_WORDS).cast("int"), _shift_left(mask, block % _CELL_BITS)


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits.cast("int"))
