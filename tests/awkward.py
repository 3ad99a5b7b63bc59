"""Small input tables covering edge cases. All values, including the corrupted lines, are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ledgersift.sources.schemas import (
    EXPORT_LINES,
    FEED,
    GATEWAY_COUNTS,
    LEDGER,
    REVIEWS,
    RISK_SCORES,
    Table,
)
from tests.support import write_table

# This ten-day window includes New York's daylight saving gap at 02:00 on 10 March.
START = datetime(2024, 3, 4)
HOURS = 240

EVENTS = Table(
    "events",
    StructType()
    .add("event_id", LongType())
    .add("ts", TimestampNTZType())
    .add("user_id", LongType())
    .add("event_type", StringType())
    .add("value", DoubleType()),
)

EDGE_CASE_AMOUNTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.999,
    -250.0,
    0.0,
    -0.0,
    1e15,
)

VALID_CSV_LINE = "7,2024-03-10 02:30:00,3,12.50,2,0,1,0"
CSV_LINES = (
    "ref,booked,shop,total,qty,risk,logins,fraud",
    VALID_CSV_LINE,
    " 007 , 2024-02-29 23:59:59 ,, NaN ,,,, ",
    "7,2024-03-10 02:30:00,3,oops,2,0,1,0",
    "8,1969-12-31 23:00:00,000000000000000001,-0.01,999999999,1,0,1",
    "8,1969-12-31 23:00:00,000000000000000001,-0.01,999999999,1,0,1",
    None,
    "",
    "   ",
    "\t",
    ",,,,,,,",
    VALID_CSV_LINE + ",",
    VALID_CSV_LINE + "\n",
    VALID_CSV_LINE + VALID_CSV_LINE,
    "NaN,2024-03-10 02:30:00,3,1,2,0,1,0",
    "1234567890123456789,2024-03-10 02:30:00,3,1,2,0,1,0",
    "９,2024-03-10 02:30:00,3,1,2,0,1,0",
    "+9,2024-03-10 02:30:00,3,1,2,0,1,0",
    *(
        f"9,{ts},3,1,2,0,1,0"
        for ts in (
            "",
            "2023-02-29 00:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10 02:30:60",
            "2024-3-10 02:30:00",
        )
    ),
    *(
        f"9,2024-03-10 02:30:00,3,{amount},2,0,1,0"
        for amount in ("1.", ".5", "1e3", "$4", "nan", " 1")
    ),
    "9,2024-03-10 02:30:00,-3,1,2,0,1,0",
    "9,2024-03-10 02:30:00,3,1,1234567890,2,1,0",
    "9,2024-03-10 02:30:00,3,1,2,01,1,0",
    "9,2024-03-10 02:30:00,3,1,2,0,1.0,0",
    "9,2024-03-10 02:30:00,3,1,2,0,1,yes",
)


def make_transaction(rng: random.Random, txn_id: int, start_hour: int = 0) -> dict:
    """Generate a row skewed toward merchant 1 and amount 19.99. Any field but ``txn_id`` and ``ts`` may be an edge case."""
    is_anomaly = rng.random() < 0.08

    def maybe_inject_edge_case(value: object, *edge_cases: object) -> object:
        return rng.choice((None, *edge_cases)) if rng.random() < 0.04 else value

    amount = rng.choice(
        (
            19.99,
            round(rng.lognormvariate(8 if is_anomaly else 4, 1), 2),
            rng.lognormvariate(4, 1),
        )
    )
    hour_offset = HOURS - 5 if rng.random() < 0.04 else rng.randrange(HOURS)
    return {
        "txn_id": txn_id,
        "ts": START
        + timedelta(
            hours=start_hour + hour_offset,
            microseconds=rng.choice((0, 1, 3_599_999_999)),
        ),
        "merchant_id": maybe_inject_edge_case(
            rng.choice((1, 1, 0, -2, 3)), 100 + txn_id % 7
        ),
        "amount": maybe_inject_edge_case(amount, *EDGE_CASE_AMOUNTS),
        "hour": maybe_inject_edge_case(
            rng.choice((2, 6, 22)) if is_anomaly else rng.randrange(24), 24, -1
        ),
        "num_items": maybe_inject_edge_case(
            rng.choice((1, 99)) if is_anomaly else rng.randint(1, 6), 0
        ),
        "day_of_week": maybe_inject_edge_case(rng.randrange(7), 7),
        "country_risk": maybe_inject_edge_case(
            int(rng.random() < (0.6 if is_anomaly else 0.05)), 2
        ),
        "sessions_today": maybe_inject_edge_case(
            rng.choice((10, 11, 25)) if is_anomaly else rng.randint(1, 5), 0
        ),
        "is_anomaly": maybe_inject_edge_case(int(is_anomaly), 2, -1),
        "memo": maybe_inject_edge_case(None, "", " two\nlines ", "éé" * 500),
    }


def make_edge_case_tables() -> dict[Table, list[dict]]:
    """Generate all input tables. The rows satisfy their schema contracts, with no further guarantees."""
    rng = random.Random(5)
    ledger = [make_transaction(rng, 3 * i - 30) for i in range(1200)]
    ledger += [
        make_transaction(rng, 5000 + i) | {"merchant_id": 50, "amount": 0.1}
        for i in range(3)
    ]
    ledger.append(make_transaction(rng, 5010) | {"merchant_id": 51, "amount": None})
    ledger.append(make_transaction(rng, 5011) | {"merchant_id": 52})

    feed = [make_transaction(rng, 6000 + i, HOURS - 10) for i in range(250)]
    feed += [make_transaction(rng, row["txn_id"]) for row in ledger[-40:]]
    feed = [
        row | {"sent_at": row["ts"] + timedelta(hours=rng.randint(-1, 90))}
        for row in feed
    ]
    feed += feed[::9] + [feed[0]] * 150

    scores = []
    for row in ledger[::2] + feed[:20]:
        signal = 0.4 * (row["is_anomaly"] == 1)
        score_by_scorer = {
            "device": rng.gauss(40 * signal, 10),
            "network": round(signal + rng.random() * 0.6, 1),
            "issuer": round(signal + rng.random() * 0.5, 3),
            "trial": 0.5,
            "Issuer ": rng.random() if row["is_anomaly"] == 0 else None,
            "alarmist": rng.random() if row["is_anomaly"] == 1 else None,
        }
        for scorer, score in score_by_scorer.items():
            reported_score = (
                rng.choice((None, math.nan, math.inf, -math.inf))
                if rng.random() < 0.05
                else score
            )
            n_copies = rng.choice((1, 1, 1, 1, 1, 2, 0))
            scores += [
                {"txn_id": row["txn_id"], "scorer": scorer, "score": reported_score}
            ] * n_copies
    scores += [scores[0]] * 1500

    reviewed_ids = [
        row["txn_id"] for row in feed[:80] + ledger[:60] + ledger[-10:] + [feed[3]] * 60
    ] + [-7, 99999]
    reviews = [
        {
            "review_id": i,
            "txn_id": rng.choice(reviewed_ids),
            "reviewed_at": START + timedelta(days=20 + rng.randrange(3)),
            "is_anomaly": rng.choice((0, 0, 1, 1, None, 2)),
        }
        for i in range(400)
    ]

    events = [
        {
            "event_id": i // 2,
            "ts": rng.choice(
                (None, datetime(1969, 12, 31, 23, 30), row["ts"], row["ts"])
            ),
            "user_id": row["merchant_id"],
            "event_type": rng.choice((None, "view", " View")),
            "value": row["amount"],
        }
        for i, row in enumerate(ledger[:400])
    ]
    lines = [
        {"line_id": i, "file_name": f"{i % 2}.csv", "line": line}
        for i, line in enumerate(CSV_LINES)
    ]
    tables = {
        LEDGER: ledger,
        FEED: feed,
        RISK_SCORES: scores,
        REVIEWS: reviews,
        EVENTS: events + events[:9],
    }
    tables |= {EXPORT_LINES: lines, GATEWAY_COUNTS: _make_readings(rng)}
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _make_readings(rng: random.Random) -> list[dict]:
    counts_by_gateway = {
        1: [rng.choice((None, 0, *range(20, 40))) for _ in range(320)],
        2: [7] * 150,
        3: [rng.randrange(9) for _ in range(99)],
        4: [rng.randrange(9) for _ in range(100)],
        5: [12],
        6: [None, None],
        7: [5] * 110 + [rng.randrange(9) for _ in range(48)],
        8: list(range(200)),
        9: [3, 8] * 100,
        10: [4_000_000_000 + rng.randrange(5_000_000_000) for _ in range(150)],
        11: [1] + [0] * 160 + [1],
    }
    readings = [
        {
            "gateway_id": gateway,
            "hour_bucket": START + timedelta(hours=hour),
            "txn_count": count,
        }
        for gateway, counts in counts_by_gateway.items()
        for hour, count in enumerate(counts)
        if count != 0 or hour in (0, len(counts) - 1)
    ]
    unaligned_reading = {
        "gateway_id": 1,
        "hour_bucket": START + timedelta(minutes=90),
        "txn_count": 4,
    }
    return [*readings, *readings[::7], *[unaligned_reading] * 600]


def write_data_dir(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for table, rows in tables.items():
        write_table(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)
