"""Tables made up for the tests. All ids, ratings, damaged lines and log messages are invented."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
BASE_TIMESTAMP = datetime.datetime(2025, 1, 1)
HOT_USER, HOT_ITEM = -1, 7
USER_IDS = [
    HOT_USER,
    -(2**63),
    2**63 - 1,
    0,
    7,
    1_000_000_000,
    1_000_000_001,
    *range(11, 1500, 10),
]
ITEM_IDS = [HOT_ITEM, 2**63 - 1, 0, -5, 9, 10, *range(100, 2500, 20)]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.table(
        {
            column: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (column, data_type) in enumerate(columns)
        }
    )


def write(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small, shuffled tables with edge-case rows and a hot user, item, pair, file and run."""
    rng = random.Random(5)
    tables = {
        "ratings": _make_ratings(rng),
        "rating_feed": _make_feed(rng),
        "score_requests": [
            (index, *_random_pair(rng), _random_timestamp(rng)) for index in range(500)
        ]
        + [
            (1000 + index, HOT_USER, item, BASE_TIMESTAMP)
            for index, item in enumerate(ITEM_IDS)
        ],
        "user_factors": _make_vectors(rng, [*USER_IDS[:130], 555_555]),
        "item_factors": _make_vectors(rng, [*ITEM_IDS[:115], 555_555]),
        "flat_lines": _make_flat_lines(rng),
        "blocked_lines": _make_blocked_lines(rng),
        "training_runs": _make_runs(rng),
        "run_costs": _costs(rng),
        "run_log_lines": _make_logs(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.02 else value


def _random_pair(rng: random.Random) -> tuple:
    user = HOT_USER if rng.random() < 0.35 else rng.choice(USER_IDS)
    item = HOT_ITEM if rng.random() < 0.35 else rng.choice(ITEM_IDS)
    return _maybe_null(rng, user), _maybe_null(rng, item)


def _random_rating(rng: random.Random) -> int | None:
    return _maybe_null(rng, rng.choice([1, 2, 3, 3, 4, 4, 4, 5, 5, 5, -1, 0, 10]))


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return BASE_TIMESTAMP + datetime.timedelta(
        hours=6 * rng.randrange(40), seconds=rng.choice([0, 0, 1, -1])
    )


def _make_ratings(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        *(
            datetime.date(2024, 12, 31) - datetime.timedelta(days)
            for days in (0, 30, 31, 32, 90, 91, 400, 1000)
        ),
    ]
    rows = [
        (
            *_random_pair(rng),
            _random_rating(rng),
            rng.choice([*dates, BASE_TIMESTAMP.date()]),
        )
        for _ in range(3400)
    ]
    rows += [(21, item, 3, dates[4]) for item in ITEM_IDS[:70]]
    # Add two disconnected components: a long user-item chain and a single pair.
    rows += [
        (90_000 + step, 80_000 + step + offset, 4, dates[5])
        for step in range(60)
        for offset in (0, 1)
    ]
    return [*rows, (70_000, 70_000, 2, None)]


def _make_feed(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(600):
        received_at = _random_timestamp(rng)
        rated_at = received_at - datetime.timedelta(
            seconds=rng.choice([0, -30, 86_400, 86_401, 6e7])
        )
        user, item = (
            _random_pair(rng)
            if event_id % 20
            else (60_000 + event_id % 7, rng.choice([3, 60_001, HOT_ITEM]))
        )
        events.append(
            (
                event_id,
                user,
                item,
                _random_rating(rng),
                rng.choice([rated_at, rated_at, None, BASE_TIMESTAMP]),
                received_at,
            )
        )
    return events + events[:40] + [events[41]] * 300


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    centroids = [[rng.gauss(0.1, 0.4) for _ in range(50)] for _ in range(6)]
    vectors = [[rng.gauss(mean, 0.1) for mean in rng.choice(centroids)] for _ in ids]
    invalid_vectors = [
        None,
        [],
        [1.0] * 49,
        [1.0] * 51,
        *([value] + [0.5] * 49 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    tied_vectors = [[0.0] * 50] * 2 + [[3 * x for x in vectors[0]]] + [vectors[0]] * 35
    vectors[10 : 10 + len(invalid_vectors) + len(tied_vectors)] = (
        invalid_vectors + tied_vectors
    )
    return list(zip(ids, vectors))


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_flat_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        *(
            "",
            "  ",
            "\r",
            " \r",
            "\t",
            "1",
            "1,2",
            ",,",
            "1,,3",
            "1,2,",
            "user,item,rating",
            "1;2;3",
            '"1","2","3"',
        ),
        *(
            "1, 2,3",
            "1,2,3 ",
            "1,2,3.0",
            "1e1,2,3",
            "1,2,3\r\r",
            "1\r,2,3",
            "+,2,3",
            "--1,2,3",
            "١,2,3",
            "1_0,2,3",
        ),
        *(
            "9223372036854775808,2,3",
            "9223372036854775807,-9223372036854775808,3",
            "+007,-00,+4",
            "0" * 40 + "5,2,3",
        ),
        *(
            "1,2,3,",
            "1,2,3,a\rb",
            "1,2,3\r",
            "1,2,3," + "é" * 20_000,
            "1,10,3",
            "1,9,3",
        ),
    ]
    regular_lines = [
        ",".join(map(str, (*_random_pair(rng), _random_rating(rng))))
        for _ in range(900)
    ]
    crlf_lines = [f"{line}\r" for line in regular_lines[700:]]
    return _number_lines(
        {
            "big.csv": regular_lines[:700],
            "a b%20+é/=.csv": edge_case_lines,
            "_windows.csv": crlf_lines,
            "007": ["5,5,5"],
        }
    )


def _make_blocked_lines(rng: random.Random) -> list[tuple]:
    def make_rating_lines(count: int) -> list[str]:
        return [
            f"{rng.choice(USER_IDS)},{rng.randint(1, 5)},2024-01-01"
            for _ in range(count)
        ]

    edge_case_lines = [
        *(
            "1,2",
            "",
            "9:",
            " 5 ,\t4 ",
            "",
            "  ",
            "6",
            "6,",
            "x,1",
            "6,1.5",
            "+06,-1,z",
            "9223372036854775808,1",
        ),
        *("10: ", "6,2", "-3:", "6,3", "x,x", ":", "6,4", "item 4:", "6,5"),
        *(" +010 :", "6,1,2024:", "7,1", "0:", "7,2", "9:", "9:"),
    ]
    return _number_lines(
        {
            "big.txt": [
                "7:",
                *make_rating_lines(300),
                "100:",
                *make_rating_lines(40),
                "120:",
                "140:",
                *make_rating_lines(3),
                "7:",
                *make_rating_lines(20),
            ],
            "a b%20+é/=.txt": edge_case_lines,
            "_windows.txt": [
                f"{line}\r" for line in ["7:", *make_rating_lines(30), "160:"]
            ],
            "orphans.txt": make_rating_lines(25),
            "007": ["5:"],
        }
    )


def _make_runs(rng: random.Random) -> list[tuple]:
    paths = ["/a", "/a", "/a", "/A", "/a "]
    caps = [5, 5, 5, None]
    limits = [None, 0, 3, 10, 100]
    reg_params = [0.1, 0.1, 0.1, 0.1, 0.0, None, math.nan, math.inf]
    return [
        (
            run_id,
            *map(rng.choice, (paths, caps, limits, reg_params)),
            BASE_TIMESTAMP + datetime.timedelta(run_id % 3),
        )
        for run_id in range(1, 45)
    ]


def _costs(rng: random.Random) -> list[tuple]:
    cost_series = [
        [9, 8],
        [100, 60, 40, 20.5],
        [100, 4],
        [100, 60, 60, 60],
        [100, 79, 59, 50],
        [100, 90, 100],
        [0, 0, 0],
        [0.5, -3, -4, -5],
        [5, math.nan, 4, 3, 2, math.inf, None, 1],
        [None, 5, 4, 3],
        [math.nan],
        [1000 / step**0.5 for step in range(1, 400)],
        *(
            [50 + 100 * rate**step for step in range(rng.randint(2, 25))]
            for rate in [0.5, 0.85, 0.97] * 10
        ),
    ]
    rows = [
        (run_id, step, cost)
        for run_id, costs in enumerate(cost_series)
        for step, cost in enumerate(costs, start=1)
    ]
    rows = [row for row in rows if row[0] < 20 or rng.random() < 0.9]
    return [*rows, *rows[:30], *[rows[3]] * 200, (1, 2**31 - 1, 3.0)]


def _make_logs() -> list[tuple]:
    valid_lines = [
        f"Iteration({step}) Cost: {100.0 - step} Delta: 1.0"
        for step in range(1, 60)
        if step % 17
    ]
    edge_case_lines = [
        "12:00 INFO - Iteration(1) Cost: 1.25E7 Delta: 1.25E7 DeltaDelta: Infinity",
        "Iteration(1) Cost: 3.0 Delta: 3.0",
        "Iteration(2) Cost: 1.3E+7 Delta: 500000",
        "Iteration(002) Cost: 1.0 Delta: 1.0 DeltaDelta: 4.0E-4",
        "Iteration(3) Cost: -5.5 Delta: NaN DeltaDelta: NaN",
        "Iteration(4) Cost: +6 Delta: Infinity",
        "Iteration(5) Cost: NaN Delta: 1.0",
        "Iteration(6) Cost: Infinity Delta: 1.0",
        "Iteration(7) Cost: 1.0 Delta: 1.0 Iteration(8) Cost: 2.0 Delta: 1E999",
        "Iteration(0) Cost: 1.0 Delta: 1.0",
        "Iteration(999999999) Cost: 1.0 Delta: 1.0",
        "Iteration(1234567890) Cost: 1.0 Delta: 1.0",
        "iteration(9) Cost: 1.0 Delta: 1.0",
        "Iteration(9) Cost: 1e3 Delta: 1.0",
        *(
            f"Iteration(9) Cost: 1.0 D{suffix}"
            for suffix in ("", "elta: 1.0 ", "elta: 1.0\r", "elta: 1.0 DeltaDelta:")
        ),
        *("WARN slow task in Iteration(9)", "", "List(1.0, 2.0)"),
    ]
    return _number_lines(
        {
            "sound.log": valid_lines,
            "odd.log": edge_case_lines,
            "silent.log": ["started", ""],
        }
    )
