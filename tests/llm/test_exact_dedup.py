"""Tests that deduplication stays exact with a saturated Bloom filter and shuffles few rows."""

import hashlib

from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.bloom import BloomFilter
from ledgerloom.llm.definitions import EXACT_DUPLICATES_SQL
from ledgerloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, run_sql, with_clashing_columns
from tests.rows import collect_tuples

LONG_TEXT = "long " * 300_000
ROWS = [
    (1, "a"),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (4, "A"),
    (5, "a "),
    (6, None),
    (7, ""),
]
ROWS += [(8, f"{LONG_TEXT}x"), (9, f"{LONG_TEXT}y"), (None, "b"), (None, "b")]


def test_job_matches_reference_sql(spark, sample_source):
    actual = jobs.exact_duplicates(spark, sample_source).toArrow()
    assert_same_rows(actual, run_sql(EXACT_DUPLICATES_SQL, sample_source))


def test_marks_each_row_with_retained_doc_id(strained_spark):
    marked_df = mark_exact_duplicates(
        with_clashing_columns(documents(strained_spark, ROWS))
    )
    actual = collect_tuples(marked_df)
    assert [row[:4] for row in actual] == [
        (1, 3, 4, False),
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (None, 3, 4, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    assert actual[5][4] == hashlib.sha256(b"").hexdigest()


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")] == [
        3,
        4,
        5,
        7,
        8,
        9,
        None,
    ]


def test_bloom_filter_flags_all_duplicates_past_counter_limit_with_few_false_positives(
    spark,
):
    # Each key k below 40 occurs k + 2 times, and hot key 40 makes up a third of the rows.
    count_expr = "CASE WHEN id < 40 THEN id + 2 WHEN id = 40 THEN 10000 ELSE 1 END"
    df = spark.range(20_000).selectExpr(
        f"explode(array_repeat(id, int({count_expr}))) AS id"
    )
    key = F.xxhash64("id")
    candidates_df, unique_df = BloomFilter.of_repeats(df, key, df.count()).split(
        df, key
    )
    assert unique_df.filter("id <= 40").isEmpty()
    assert candidates_df.filter("id > 40").count() < 0.03 * 20_000


def test_undersized_bloom_filter_does_not_change_results(spark):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id % 3000}") for doc_id in range(4000)]
    )
    assert collect_tuples(drop_exact_duplicates(docs_df, 1), "doc_id") == [
        (doc_id,) for doc_id in range(1000, 4000)
    ]


def test_plan_has_no_python_udfs_and_does_not_shuffle_unique_rows(
    spark, sample_source, capsys
):
    drop_exact_duplicates(
        spark.read.parquet(f"{sample_source}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
