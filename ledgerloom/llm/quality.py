"""Document quality scoring with attention over passages.

The model is trained on a size-limited sample of the labels that are not held out. It then scores
every passage of every document in a single pass, using only the text and without a shuffle.

Null text is scored as an empty string, which counts as one passage with no words. Identical texts
get identical scores, and duplicate rows and null ids are allowed. With no labels, every score is
0.5. Empty input produces empty output.
"""

from pyspark.sql import DataFrame

from ledgerloom.llm.passage_attention import PassageAttention
from ledgerloom.llm.texts import map_texts
from ledgerloom.llm.training import (
    SampleLimits,
    sample_examples,
    collect_sample,
    get_training_labels,
)


def score_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, replacing any existing column of that name.

    ``labels`` has the columns ``doc_id`` and ``label``, where 1 means good quality.
    """
    labels = get_training_labels(labels)
    sample = collect_sample(docs, labels, sample_examples(labels, limits), limits)
    return docs.withColumn(
        "score", map_texts(PassageAttention.fit(sample).score, "double", "text")
    )
