"""Tests for the corpus jobs CLI, run in the shared test Spark session."""

import pytest

from ledgerloom.llm.__main__ import JOBS, main
from tests.llm.corpora import documents
from tests.rows import collect_tuples


def test_job_writes_shards_and_saves_manifest(spark, tmp_path):
    documents(spark, [(1, "é"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_args = ["--target", f"{tmp_path}/shards", "--output", f"{tmp_path}/manifest"]

    main(["shard_manifest", "--source", str(tmp_path), *output_args])

    assert collect_tuples(spark.read.parquet(f"{tmp_path}/shards"), "text") == [
        ("é",),
        (None,),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/manifest"), "size") == [
        (16,),
        (18,),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
