"""CLI tests, run in-process with the shared test SparkSession."""

import pytest

from ledgerloom.cli import main
from ledgerloom.jobs import JOBS
from tests.rows import at, trade, collect_tuples, write_source

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    trades = [
        trade("t1", "2025-01-01"),
        trade("t2", "2025-01-02", user="u2", price="30"),
    ]
    users = [("u1", "ID", None), ("u2", "SG", None)]
    return write_source(tmp_path / "raw", raw_trades=trades, raw_users=users)


def test_build_creates_queryable_warehouse(source, warehouse, capsys):
    target = ["--target", warehouse.root]
    assert (
        main(
            [
                "build",
                "--source",
                source,
                *target,
                "--run-time",
                "2025-02-01T07:00+07:00",
            ]
        )
        == 0
    )
    assert "Schema tests passed" in capsys.readouterr().out
    assert set(collect_tuples(warehouse.read("fact_trades"), "loaded_at_utc")) == {
        (at("2025-02-01"),)
    }

    assert (
        main(
            [
                "sql",
                "SELECT sum(total_value_usd) FROM user_trx_summary_lifetime",
                *target,
            ]
        )
        == 0
    )
    assert "40.0" in capsys.readouterr().out
    assert (
        main(["run", "first_activity", "--source", source, "--facts", warehouse.root])
        == 0
    )
    assert "trade_first" in capsys.readouterr().out


def test_exit_code_reflects_schema_test_result(source, awkward_source):
    assert main(["test", "--source", source]) == 0
    assert main(["test", "--source", awkward_source]) == 1


def test_schema_tests_validate_stored_fact_table(spark, source, warehouse, tmp_path):
    orphan_source = write_source(
        tmp_path / "other", raw_trades=[trade("t1", None, user="unlisted")]
    )
    JOBS["fact_trades"](spark, orphan_source, warehouse.root)
    assert main(["test", "--source", source, "--facts", warehouse.root]) == 1


def test_run_accepts_parameters_and_writes_output(spark, source, tmp_path):
    job = "top_traders_per_token"
    output = str(tmp_path / "top")
    assert (
        main(["run", job, "--source", source, "--set", "count=1", "--output", output])
        == 0
    )
    assert collect_tuples(spark.read.parquet(output), "user_id", "token_share") == [
        ("u2", 0.75)
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["top_traders_per_token", "--set", "count=many"],
        ["top_traders_per_token", "--set", "colour=red"],
        ["top_traders_per_token", "--target", "somewhere"],
        ["stg_raw_trades", "--facts", "somewhere"],
    ],
)
def test_rejects_invalid_arguments(source, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--source", source])


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(JOBS)
