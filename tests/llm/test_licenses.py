"""Tests for the license scan and the exactness of its underlying set-similarity join."""

import random
from fractions import Fraction

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.containment import containment_join
from ledgerloom.llm.definitions import LICENSE_PHRASES_SQL
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.operators.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, run_sql, with_clashing_columns
from tests.rows import collect_tuples

REWORDED_BSD = """ * Redistribution and use in source and compiled forms, with or
 * without modification, are permitted provided that the following conditions are met:"""


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    templates = [set(rng.sample(range(24), size)) for size in (2, 3, 5, 10, 10, 16)]
    blocks = list(
        enumerate(rng.sample(range(24), rng.randrange(25)) for _ in range(400))
    )
    scores = [
        (
            key,
            template_index,
            Fraction(len(template.intersection(tokens)), len(template)),
        )
        for key, tokens in blocks
        for template_index, template in enumerate(templates)
    ]
    blocks_df = create_literal_df(spark, blocks, "key int, tokens array<int>")
    assert collect_tuples(containment_join(blocks_df, templates, threshold)) == [
        (*pair, float(score))
        for *pair, score in scores
        if score >= Fraction(str(threshold))
    ]


def test_job_matches_reference_phrase_counts_and_adds_labels(spark, sample_source):
    result_df = jobs.license_labels(spark, sample_source)
    expected = run_sql(LICENSE_PHRASES_SQL, sample_source)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert set(collect_tuples(result_df, "base_labels", "labels", "score")) == {
        ("", "", 0),
        ("", "apache-2.0", 1),
        ("", "mit", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("gpl", "gpl", 1),
        ("reserved", "reserved", 1),
    }


def test_returns_one_row_per_edge_case_document(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "all rights"), (4, "reserved cc byé")]
    rows += [(5, "é All\nRIGHTS_reserved"), (6, "x " * 200_000 + "cc-by")]
    rows += [(None, "cc by cc BY general public license")] * 2
    docs_df = (
        with_clashing_columns(documents(spark, rows))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(jobs.license_labels(spark, str(tmp_path))) == [
        (1, 0, 0, None, None, "", "", 0),
        (2, 0, 0, None, None, "", "", 0),
        (3, 2, 0, None, None, "", "", 0),
        (4, 3, 0, None, None, "", "", 0),
        (5, 4, 1, 1, 1, "reserved", "reserved", 1),
        (6, 200_002, 1, 200_000, 200_000, "cc-by", "cc-by", 1),
        *[(None, 7, 3, 0, 4, "cc-by,gpl", "cc-by,gpl", 1)] * 2,
    ]


def test_detects_reworded_notice_at_any_offset_unless_fragmented(spark):
    rows = [
        (offset, "x " * offset + REWORDED_BSD + " y" * 200) for offset in range(140)
    ]
    fragmented = REWORDED_BSD.replace("\n", " z" * 200)
    result_df = scan_licenses(documents(spark, [*rows, (140, fragmented)]))
    max_scores_df = result_df.selectExpr(
        "doc_id", "array_join(labels, ',')", "array_max(notices.containment)"
    )
    assert collect_tuples(max_scores_df.toDF("doc_id", "labels", "best")) == [
        *[(offset, "bsd", 18 / 20) for offset in range(140)],
        (140, "", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
