"""Each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import corpus_pipeline
from ledgerloom.llm import bpe, jobs
from ledgerloom.operators.literals import create_literal_df
from tests.llm.corpora import documents, generate_words, with_clashing_columns
from tests.rows import collect_tuples


def write_corpus(spark, output_dir, rows, toxic_ids) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, *_ in rows]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(17)
    texts = {doc_id: " ".join(generate_words(rng, 100)) for doc_id in range(180)}
    # A made-up insult marks the toxic documents.
    toxic = {doc_id: f"{texts[doc_id]} grobnitz" for doc_id in range(120, 180)}
    texts |= toxic | {
        200: texts[0],
        201: f"{texts[1]} more",
        202: None,
        203: "",
        None: "w1 w2",
    }
    texts[204] = " ".join(generate_words(rng, 2000))
    source_by_id = {
        doc_id: ["a", "b", "b", None, None, None][(doc_id or 0) % 6] for doc_id in texts
    }
    rows = [
        (doc_id, text, None, source_by_id[doc_id]) for doc_id, text in texts.items()
    ]
    source = write_corpus(spark, tmp_path, rows + rows[2:4], toxic)
    outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: outputs.append(materialize(df)) or outputs[-1],
    )

    encoded_df = corpus_pipeline.run(spark, source)

    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_tuples(df, "doc_id"))
        for df in outputs[:-1]
    )
    assert non_toxic == Counter([*texts.keys() - toxic.keys(), 2, 3])
    assert exact_deduped == Counter(non_toxic.keys() - {0, 202})
    assert near_deduped == Counter(exact_deduped.keys() - {201})
    # The two higher-weighted sources hit the two-epoch cap, and the third fills the remainder.
    capped = {doc_id: 2 for doc_id in near_deduped if source_by_id[doc_id]}
    assert {
        doc_id: count for doc_id, count in mixed.items() if source_by_id[doc_id]
    } == capped
    assert (
        20 < mixed.total() - sum(capped.values()) < 60
        and mixed.keys() < near_deduped.keys()
    )
    input_dtypes = spark.read.parquet(f"{source}/documents.parquet").dtypes
    assert [df.dtypes for df in outputs[:-1]] == [input_dtypes] * 4
    text = (
        bpe.decode("token_ids", jobs.load_multilingual_vocabulary())
        .cast("string")
        .alias("text")
    )
    decoded = Counter(collect_tuples(encoded_df.select("doc_id", text)))
    assert decoded == {
        (doc_id, texts[doc_id]): count for doc_id, count in mixed.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], ()))
    assert encoded_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert encoded_df.isEmpty()
