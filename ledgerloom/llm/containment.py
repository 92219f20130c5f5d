"""An exact, shuffle-free set-similarity join between many token blocks and a few templates.

Tokens are sorted by ascending frequency across all blocks. If a block and a template share
``needed`` tokens, the first shared token is followed by at least ``needed - 1`` others in both.
The join therefore only uses short prefixes of rare tokens (prefix filtering), and only candidates
that pass the length and positional filters are verified in full. Based on Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", WWW 2008.
"""

import json
import math
from collections.abc import Sequence, Set
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.literals import create_literal_df

# Caps the size of the broadcast index, which repeats a template's tokens for each prefix token.
MAX_INDEX_TOKENS = 1 << 24


def containment_join(
    blocks_df: DataFrame, templates: Sequence[Set[int]], threshold: float
) -> DataFrame:
    """Return one row per (block, template) pair with a containment of at least ``threshold``.

    Containment is the fraction of a template's tokens found in the block. Token ids start at 0,
    and ``tokens`` must hold the block's distinct tokens that occur in any template. The output
    replaces ``tokens`` with the ``template`` index and the ``containment`` score.
    """
    if not 0 < threshold <= 1 or not all(templates):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and no template be empty"
        )
    ranks = _rank_tokens_by_frequency(
        blocks_df, 1 + max(map(max, templates), default=0)
    )
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(template)) for template in templates
    ]
    entries = []
    for template_id, (template, min_overlap) in enumerate(zip(templates, min_overlaps)):
        tokens = sorted(ranks[token] for token in template)
        entries += [
            (token, template_id, min_overlap, tokens)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    if sum(len(tokens) for *_, tokens in entries) > MAX_INDEX_TOKENS:
        raise ValueError(
            "Too many templates for one broadcast; join them in several parts"
        )
    index_df = create_literal_df(
        blocks_df.sparkSession,
        entries,
        "token int, template int, needed int, wanted array<int>",
    )

    min_size = min(min_overlaps, default=1)
    rank_lookup = F.from_json(F.lit(json.dumps(ranks)), "array<int>")
    ranked_df = blocks_df.filter(F.size("tokens") >= min_size).select(
        F.struct(*blocks_df.drop("tokens").columns).alias("block"),
        F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])).alias(
            "held"
        ),
    )
    prefix = F.posexplode(F.slice("held", 1, F.size("held") - min_size + 1)).alias(
        "place", "token"
    )
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.size("held") - F.col("place") >= F.col("needed")
    return (
        ranked_df.select("*", prefix)
        .join(F.broadcast(index_df), "token")
        .filter(length_filter & positional_filter)
        .withColumn("shared", F.array_intersect("held", "wanted"))
        # A pair can match on several tokens. Keep the first to deduplicate without a shuffle.
        .filter("array_min(shared) = token AND size(shared) >= needed")
        .selectExpr("block.*", "template", "size(shared) / size(wanted) AS containment")
    )


def _rank_tokens_by_frequency(blocks_df: DataFrame, vocabulary_size: int) -> list[int]:
    counts = dict(
        blocks_df.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    tokens_by_frequency = sorted(
        range(vocabulary_size), key=lambda token: counts.get(token, 0)
    )
    return sorted(range(vocabulary_size), key=tokens_by_frequency.__getitem__)
