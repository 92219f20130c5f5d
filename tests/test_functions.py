"""Tests for column expressions, run in a session whose time zone is far from UTC.

The malformed numbers, codes and timestamps are synthetic test data.
"""

import random
from datetime import date, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import times
from ledgerloom.functions.numbers import parse_number
from ledgerloom.functions.periods import CALENDAR_PERIODS, Period
from ledgerloom.functions.text import normalize_code
from ledgerloom.operators.literals import create_literal_df
from tests import brute_force
from tests.rows import at

X = "x"


@pytest.fixture
def apply(strained_spark):
    def evaluate(expression, values, data_type="string"):
        df = create_literal_df(
            strained_spark, [(value,) for value in values], f"{X} {data_type}"
        )
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate


def test_parse_number_accepts_sign_decimal_point_exponent_and_whitespace(apply):
    cases = {
        "12.": 12,
        ".5": 0.5,
        "+3": 3,
        "-2": -2,
        "0": 0,
        "1.2E-05": 1.2e-5,
        "\t7 \n": 7,
    }
    assert apply(parse_number(F.col(X)), cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(apply):
    texts = [
        "",
        " ",
        "N/A",
        "1,234.50",
        "1.5d",
        "2f",
        "1_000",
        "0x1A",
        "0x1p3",
        "NaN",
        "Infinity",
    ]
    texts += [
        "1e400",
        "-1e400",
        "9" * 5_000,
        "\uff11",
        "\u00a01",
        "1\x00",
        "1 2",
        ".",
        "e5",
        None,
    ]
    assert set(apply(parse_number(F.col(X)), texts)) == {None}


def test_parse_number_matches_reference_on_random_input(apply):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0199..eE+- \vd", k=rng.randint(1, 6)))
        for _ in range(5_000)
    ]
    assert apply(parse_number(F.col(X)), texts) == list(map(brute_force.number, texts))


def test_normalize_code_uppercases_and_trims_only_unicode_whitespace(apply):
    cases = {
        "\t filled\r\n": "FILLED",
        "\u00a0Buy\u3000": "BUY",
        "sell\u2003": "SELL",
        "not filled": "NOT FILLED",
        "\u200bsell": "\u200bSELL",
        "\x1cbuy": "\x1cBUY",
        "~échec": "~ÉCHEC",
        " \u00a0": "",
        "": "",
        None: None,
    }
    assert apply(normalize_code(X), cases) == list(cases.values())


def test_time_conversions_ignore_session_time_zone(apply):
    # Cover midnight in UTC and Jakarta, the session time zone's DST transitions, and the epoch.
    texts = [
        "2025-01-02",
        "2025-01-01 23:59:59.999999",
        "2025-01-02 16:59:59",
        "2025-01-02 17:00",
    ]
    texts += ["2025-03-08 19:30", "2024-11-03 04:45", "1969-12-31 23:59:59.5"]
    timestamps = list(map(at, texts))
    local_times = [
        ts.astimezone(ZoneInfo("Asia/Jakarta")).replace(tzinfo=None)
        for ts in timestamps
    ]
    utc_hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert apply(times.utc_date(X), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(times.utc_hour(X), timestamps, "timestamp") == utc_hours
    assert apply(times.to_local_ntz(X), timestamps, "timestamp") == local_times
    assert apply(times.local_date(X), timestamps, "timestamp") == [
        ts.date() for ts in local_times
    ]


def test_parse_timestamp_accepts_only_well_formed_valid_timestamps(apply):
    dates = [
        "2025-01-18",
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "2025-1-18",
        "18/01/2025",
    ]
    time_parts = [
        " 13:58:06",
        "T00:00:00",
        " 24:00:00",
        " 23:59:60",
        " 13:58",
        "t13:58:06",
        "",
    ]
    suffixes = [
        "",
        ".5",
        ".123456Z",
        ".1234567",
        ".",
        "Z",
        "z",
        "+07:00",
        ".25-03:30",
        "+0700",
    ]
    suffixes += ["+07:60", " ", "\n", " UTC"]
    texts = [
        day + time + suffix
        for day in dates
        for time in time_parts
        for suffix in suffixes
    ]
    assert apply(times.parse_timestamp(F.col(X)), texts) == list(
        map(brute_force.instant, texts)
    )


@pytest.mark.parametrize(
    ("period", "form"),
    list(zip(CALENDAR_PERIODS, ["%Y-%m-%d", "%G-%V", "%Y-%m"], strict=True)),
)
def test_period_labels_match_calendar_and_round_trip(apply, period: Period, form):
    days = [date(2019, 12, 20) + timedelta(days=offset) for offset in range(2_600)]
    start = period.start(F.col(X))
    assert apply(period.label(start), days, "date") == [
        day.strftime(form) for day in days
    ]
    assert all(apply(period.start_of_label(period.label(start)) == start, days, "date"))
