"""Tests for row validation, column profiling and drift detection."""

from collections import Counter

import pytest

from ledgerloom.quality import jobs, validation
from ledgerloom.sources.schemas import BASE_TABLES, TEXT
from tests import awkward
from tests.rows import trade, collect_tuples, write_source


def test_union_of_clean_and_quarantined_trades_equals_input(
    spark, warehouse, awkward_source
):
    rejected_df = jobs.trade_row_validation(spark, awkward_source, warehouse.root).drop(
        "reasons"
    )
    clean_rows = collect_tuples(warehouse.read(validation.CLEAN_TRADES.name))
    assert clean_rows
    assert Counter(clean_rows + collect_tuples(rejected_df)) == Counter(
        awkward.tables()["raw_trades"]
    )


def test_nothing_is_written_on_row_count_mismatch(
    spark, warehouse, awkward_source, monkeypatch
):
    with_reasons = validation.with_reasons
    monkeypatch.setattr(
        validation, "with_reasons", lambda *dfs: with_reasons(*dfs).distinct()
    )
    with pytest.raises(validation.RowCountError):
        jobs.trade_row_validation(spark, awkward_source, warehouse.root)
    assert not warehouse.tables()


@pytest.mark.parametrize("is_empty", [False, True])
def test_column_profile_matches_reference_counts(
    spark, awkward_source, empty_source, is_empty
):
    expected = []
    for table in BASE_TABLES:
        rows = [] if is_empty else awkward.tables()[table.name]
        for index, (name, data_type) in enumerate(table.columns.items()):
            value_counts = Counter(row[index] for row in rows)
            null_count = value_counts.pop(None, 0)
            num_duplicated = sum(count > 1 for count in value_counts.values())
            max_length = (
                max(map(len, value_counts), default=None) if data_type == TEXT else None
            )
            expected.append(
                (
                    table.name,
                    name,
                    len(rows),
                    null_count,
                    len(value_counts),
                    num_duplicated,
                    max_length,
                )
            )

    profile_df = jobs.raw_column_profile(
        spark, empty_source if is_empty else awkward_source
    )

    assert collect_tuples(profile_df) == sorted(expected)


def test_unit_change_is_flagged_as_drift(spark, tmp_path):
    scales = {("BTC", "01"): 1, ("BTC", "02"): 1, ("ETH", "01"): 1, ("ETH", "02"): 100}
    trades = [
        trade(f"t{i}", f"2025-{month}-10", token=token, price=str(i * scale))
        for (token, month), scale in scales.items()
        for i in range(1, 150)
    ]
    drift_df = jobs.trade_value_drift(spark, write_source(tmp_path, raw_trades=trades))
    assert collect_tuples(drift_df, "month_id", "token_id", "has_drifted") == [
        ("2025-02", "BTC", False),
        ("2025-02", "ETH", True),
    ]
