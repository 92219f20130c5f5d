"""A small synthetic exchange dataset with a high rate of edge cases.

All rows, including the corrupt ones, are generated for the tests. Timestamps use a coarse grid, so
ties and exact window boundaries occur often; the data is skewed towards one user, one token and one
trade id; and November has no activity at all.
"""

import json
import random
from datetime import date, datetime, timedelta

from ledgerloom.sources.schemas import RAW_TRADES, RAW_TRANSFERS
from tests.rows import at, trade, transfer

USERS = [f"u{index:02d}" for index in range(60)] + [
    "",
    " u01",
    "U01",
    "\uffee",
    "\U0001f600",
]
TOKENS = ["BTC"] * 4 + ["ETH", "ETH", "DOGE", "btc", "UNLISTED", "", None]
REGIONS = ["ID", "ID", "SG", "VN", "id", " SG", "", "unknown", "Việt", None]
# Multiples of a power of two, so floating-point sums are exact in any order.
VALID_NUMBERS = [
    "1",
    "2",
    "2.5",
    "4",
    "8",
    "64",
    "12.",
    ".5",
    "+3",
    " 1.25E2\t",
    "0",
    "-0",
    "-2",
]
INVALID_NUMBERS = [
    "",
    "N/A",
    "1,234.50",
    "1.5d",
    "1_000",
    "0x1A",
    "NaN",
    "1e400",
    "\uff11",
    None,
]
SIDES = ["BUY", "SELL", "SELL", " buy", "\u00a0Sell\n", "hold", "", None]
TRADE_STATUSES = ["FILLED"] * 8 + [
    " filled\u3000",
    "FAILED",
    "pending",
    "SUCCESS",
    " ",
    None,
]
TRANSFER_STATUSES = (
    ["SUCCESS"] * 6 + ["success"] * 3 + ["Success", " SUCCESS", "FAILED", None]
)
SIGNUP_DATES = [
    "2024-10-01",
    " 2024-12-28\t",
    "2025-03-30",
    "2025-02-30",
    "1/2/2025",
    "",
    None,
]

ACTIVE_WEEK_STARTS = [
    "2024-10-20",
    "2024-12-27",
    "2025-01-26",
    "2025-02-25",
    "2025-03-25",
]
DAYS = [
    at(week) + timedelta(days=day) for week in ACTIVE_WEEK_STARTS for day in range(7)
]
TIMES_OF_DAY = [timedelta(hours=hour) for hour in (0, 0, 9, 17)] + [
    timedelta(days=1, microseconds=-1)
]
BATCH_DATES = [date(2025, 4, day) for day in (2, 3, 4)]
EXTRACT_DATES = [
    date(2024, 12, 1),
    date(2025, 1, 1),
    date(2025, 1, 28),
    date(2025, 3, 1),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = RawRowGenerator(seed)
    trades = rng.with_versions(
        [rng.trade(f"t{index}") for index in range(900)], rng.trade
    )
    trades += [trades[0]] * 200 + [rng.trade("t1") for _ in range(200)]
    trades.append(
        trade("huge", "2025-01-01", price="1e200", quantity="1e200", status="FAILED")
    )
    transfers = [rng.transfer(f"p{index}") for index in range(1_200)]
    transfers = rng.with_versions(transfers, rng.transfer)
    # Rows above the recent thresholds: old rows, rows with null timestamps and redeliveries.
    trades += [trade("large", time, price="65536") for time in ("2025-01-01", None)]
    transfers += [
        transfer("large", time, amount="4096") for time in ("2025-01-01", None)
    ]
    alerts = [
        (*transfer("alert", None, amount=amount), batch_date)
        for amount in ("512", "512.", "1024")
        for batch_date in BATCH_DATES
    ]
    profiles = [rng.profile(user_id) for user_id in [*USERS[4:], *USERS[::5], None]]
    return {
        "raw_trades": trades,
        "raw_p2p_transfers": transfers,
        "raw_users": profiles + profiles[:6] + [("idle", "SG", "2025-01-05")],
        "raw_tokens": [
            ("BTC", "Bit", "layer1"),
            ("BTC", "Bit", "layer1"),
            ("ETH", None, "layer1"),
            ("ETH", "Eth", " DeFi"),
            ("DOGE", "Doge", None),
            ("DOGE", "Doge", "unknown"),
            ("", "Blank", ""),
            (None, "Nameless", "meme"),
        ],
        "raw_trade_batches": rng.batches(trades, rng.trade),
        "raw_p2p_batches": rng.batches(transfers, rng.transfer) + alerts,
        "raw_user_extracts": [
            (
                *(profile if rng.random() < 0.7 else rng.profile(profile[0])),
                extract_date,
            )
            for extract_date in EXTRACT_DATES
            for profile in rng.sample(profiles, 60)
        ],
        "raw_trade_lines": [
            (index, "export.csv", line)
            for index, line in enumerate(_build_csv_lines(trades[:40]))
        ],
        "raw_p2p_messages": [
            (index, DAYS[0], payload)
            for index, payload in enumerate(_build_payloads(transfers[:40]))
        ],
    }


class RawRowGenerator(random.Random):
    """Generates random raw rows. A user's index sets when they join and which products they use."""

    def trade(self, trade_id: str | None) -> tuple:
        user_id, timestamps = self._user_and_times(without=1)
        numeric_fields = self._number(), self._number()
        token, side, status = map(self.choice, (TOKENS, SIDES, TRADE_STATUSES))
        return trade_id, user_id, token, side, *numeric_fields, status, *timestamps

    def transfer(self, transfer_id: str | None) -> tuple:
        sender, timestamps = self._user_and_times(without=2)
        group_start = USERS.index(sender) // 5 * 5 if sender is not None else 0
        receiver = self.choice([*USERS[group_start : group_start + 5] * 4, None])
        token = self.choice(TOKENS)
        status = self.choice(TRANSFER_STATUSES)
        return transfer_id, sender, receiver, token, self._number(), status, *timestamps

    def profile(self, user_id: str | None) -> tuple:
        return user_id, self.choice(REGIONS), self.choice(SIGNUP_DATES)

    def with_versions(self, rows: list[tuple], make_row) -> list[tuple]:
        """Return the rows plus duplicates, updates, conflicting versions and rows with null ids."""
        null_row = (None,) * len(rows[0])
        return [
            *rows,
            *self._revisions(rows, make_row),
            *(make_row(None) for _ in range(9)),
            null_row,
        ]

    def batches(self, existing_rows: list[tuple], make_row) -> list[tuple]:
        late = [make_row(f"late{index}") for index in range(40)]
        april_times = [
            at("2025-04-01") + self.choice(TIMES_OF_DAY) * 2 for _ in range(40)
        ]
        new = [
            (*make_row(f"new{index}")[:-2], time, time)
            for index, time in enumerate(april_times)
        ]
        new.append((f"first {len(existing_rows)}", "idle", *new[0][2:]))
        rows = self.with_versions(late + new, make_row) + self._revisions(
            existing_rows, make_row
        )
        return [(*row, self.choice(BATCH_DATES)) for row in rows]

    def _revisions(self, rows: list[tuple], make_row) -> list[tuple]:
        duplicates = self.choices(rows, k=30)
        updates = [make_row(row[0]) for row in self.choices(rows, k=40)]
        conflicts = []
        for row in self.choices(rows, k=40):
            prefix_len = self.randrange(1, len(row) - 1)
            conflicts.append(
                (*row[:prefix_len], *make_row(None)[prefix_len:-1], row[-1])
            )
        return duplicates + updates + conflicts

    def _number(self) -> str | None:
        return self.choice(VALID_NUMBERS if self.random() < 0.9 else INVALID_NUMBERS)

    def _user_and_times(self, without: int) -> tuple[str | None, tuple]:
        candidates = [index for index in range(len(USERS)) if index % 7 != without]
        index = 0 if self.random() < 1 / 3 else self.choice(candidates)
        created = self.choice(DAYS[index // 2 :][: 40 - index % 30]) + self.choice(
            TIMES_OF_DAY
        )
        updated = created + timedelta(seconds=self.choice([0, 0, 1, 30, 4_000, -5]))
        user_id, *timestamps = (
            None if self.random() < 0.03 else value
            for value in (USERS[index], created, updated)
        )
        return user_id, (None, updated) if user_id == "u59" else tuple(timestamps)


def _build_csv_lines(trades: list[tuple]) -> list[str | None]:
    lines = [
        ",".join(f'"{_serialize_field(field) or ""}"' for field in row)
        for row in trades
    ]
    return [
        ",".join(RAW_TRADES.columns),
        *lines,
        lines[0],
        lines[1][:-9],
        ",,,,,,,,",
        "",
        None,
    ]


def _build_payloads(transfers: list[tuple]) -> list[str | None]:
    payloads = [
        json.dumps(dict(zip(RAW_TRANSFERS.columns, map(_serialize_field, row))))
        for row in transfers
    ]
    return [*payloads, payloads[0], payloads[1][:-9], "{}", "[]", "", None]


def _serialize_field(field: str | datetime | None) -> str | None:
    return field.isoformat() if isinstance(field, datetime) else field
