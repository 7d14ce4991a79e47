"""Small test tables in which almost every row is an edge case. All values and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

LARGE_ID = 2**62
LABELS = [
    *(
        "Chairs",
        "Chairs",
        "Phones",
        "chairs",
        " Chairs",
        "Chairs\N{NO-BREAK SPACE}",
        "Décor",
        "DÉCOR",
        "",
        None,
    ),
    # In UTF-16 these two sort in the opposite order.
    *("\N{REPLACEMENT CHARACTER}", "\N{PACKAGE}"),
    *('say "hi", \\ or', "two\nlines", "cr\r\nlf", "\r", "null", "#", '"', "\\"),
]
AMOUNTS = [
    10.0,
    10.0,
    19.99,
    250.5,
    700.25,
    0.125,
    -0.125,
    -30.5,
    0.0,
    9999.99,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
QUANTITIES = [1, 5, 10, 0, -200, 40_000, None]
PRODUCT_IDS = [-5, 0, 2, 3, 10, 17, 100, LARGE_ID]
CUSTOMER_IDS = [-1, 0, 7, 8, 9, 21, LARGE_ID + 1]
TIMESTAMPS = [
    *(
        datetime(2020, 2, 29),
        datetime(2020, 12, 31, 23, 59, 59, 999999),
        datetime(2021, 1, 1),
        datetime(2021, 1, 1, 9),
    ),
    *(
        datetime(2021, 1, 15),
        datetime(2021, 1, 30),
        datetime(2021, 2, 28, 12),
        datetime(2021, 8, 9),
    ),
    # This hour falls in a daylight saving time gap in the test session's time zone.
    *(
        datetime(2021, 9, 5),
        datetime(2021, 9, 5, 0, 30),
        datetime(2021, 9, 11),
        datetime(2021, 12, 4),
        None,
    ),
]
FILE_NAMES = [
    "a.jsonl",
    "_b c+d%20.jsonl",
    "e/f:*.jsonl",
    "g.JSONL",
    "a.jsonl.bak",
    ".h",
    "007",
    "",
]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "upload failed",
    '{"transaction_id":"t1","amou',
    "[1]",
    '[{"amount":1}]',
    "null",
    "3",
]
MALFORMED_LINES += [
    '{"amount":1} x',
    '{"amount":1}{"amount":2}',
    '{"amount":1},{"amount":2}',
    "{'amount':1}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    return {
        "shop_transactions": _generate_transactions(rng),
        "shop_feed": _generate_feed(rng),
        "shop_products": [
            (key, choice(LABELS), choice(AMOUNTS)) for key in [*PRODUCT_IDS[1:], 555]
        ],
        "shop_customers": [
            (key, choice(TIMESTAMPS), choice(LABELS))
            for key in [*CUSTOMER_IDS[1:], 555]
        ],
        "shop_regions": [
            (1, "Upper"),
            (2, "Upper"),
            (3, ""),
            (LARGE_ID, "Far"),
            (555, "Unused"),
        ],
        "daily_sales": [
            (
                i * 3 - 40,
                choice(TIMESTAMPS),
                choice(["A-1", "B-1", "C-1", "D-1", "a-1", " A-1", "", None]),
                choice(AMOUNTS),
            )
            for i in rng.sample(range(200), 200)
        ],
        "trade_orders": [
            (
                choice([*CUSTOMER_IDS, None]),
                choice([*PRODUCT_IDS, None]),
                choice(QUANTITIES),
                choice(TIMESTAMPS),
            )
            for _ in range(200)
        ]
        + [(7, 17, 50, TIMESTAMPS[3])] * 100
        + [(None, None, None, None)] * 2,
        "trade_articles": [
            (key, choice(LABELS), choice(LABELS)) for key in PRODUCT_IDS[1:]
        ]
        + [(1000 + i, label, label) for i, label in enumerate(LABELS)],
        "trade_buyers": [
            (key, choice(LABELS), choice(LABELS)) for key in CUSTOMER_IDS[1:-1]
        ]
        + [(1000 + i, label, label) for i, label in enumerate(LABELS)],
        "trade_prices": [
            (
                entry_id,
                choice(PRODUCT_IDS[:-1]),
                choice([10, 10, 20, 49, 0, None]),
                choice(TIMESTAMPS),
            )
            for entry_id in range(-5, 60)
        ],
        "retail_orders": [
            (
                i * 7 - 300,
                choice(TIMESTAMPS),
                choice(TIMESTAMPS),
                choice(LABELS),
                choice(AMOUNTS),
                choice(AMOUNTS),
            )
            + (choice(LABELS[:10]), choice(LABELS[:10]), choice([1, 2, 19, None]))
            for i in rng.sample(range(300), 300)
        ],
        "retail_regions": [
            ("Chairs", 1.5, 2.5),
            ("", 0.0, 0.0),
            ("Décor", -3.0, 4.0),
            ("Unused", 9.0, 9.0),
        ],
    }


def _generate_transactions(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    for transaction_id in ["", "T1", " t1", *(f"t{i}" for i in range(400))]:
        for batch_no in rng.sample([-1, 0, 3, 4, LARGE_ID], choice([1, 1, 1, 2, 3])):
            foreign_keys = (
                choice([*CUSTOMER_IDS, None]),
                choice([*PRODUCT_IDS, None]),
                choice([1, 2, 3, 4, LARGE_ID, None]),
            )
            sale = (
                choice([1, 1, 2, 5, 0, -128, 127, None]),
                choice(AMOUNTS),
                choice(TIMESTAMPS),
            )
            row = (
                transaction_id,
                *foreign_keys,
                *sale,
                choice([2020, 2021, 2021, -1, None]),
                choice([1, 2, 9, None]),
                batch_no,
            )
            rows += [row] * choice([1, 1, 1, 2])
    rows += [("t400", 7, 17, 1, 1, 10.0, TIMESTAMPS[2], 2021, 1, 3)] * (len(rows) // 2)
    # The latest batch updates the only 1999 row, moving it out of that year.
    rows += [
        ("moved", 7, 2, 1, 1, 1.0, None, 1999, 1, 0),
        ("moved", 7, 2, 1, 1, 2.0, None, None, 1, LARGE_ID),
    ]
    return rng.sample(rows, len(rows))


def _generate_feed(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    key_values = [
        2,
        3,
        3,
        "3",
        "003",
        17,
        7,
        -5,
        "-5",
        LARGE_ID,
        2**64,
        "n/a",
        "",
        " 3",
        3.5,
        True,
        None,
    ]
    values_by_field = {
        "transaction_id": [*(f"t{i}" for i in range(380, 420)), "T1", "", 12, None],
        "customer_id": key_values,
        "product_id": key_values,
        "region_id": key_values,
        "quantity": [1, 2, 3, -128, 128, 2.0, "2", None],
        "amount": [
            19.99,
            19.99,
            400,
            650.5,
            -300.25,
            0.126,
            1e3,
            "12.5",
            "12,5",
            "NaN",
            True,
            [1],
            {"a": 1},
            None,
        ],
        "ts": [
            "2021-09-05",
            "2021-09-19",
            "2021-10-04",
            "2021-08-06",
            "2021-08-05",
            "2021-02-30",
            "2021-9-5",
            5,
            None,
        ],
        "year": [2021, 2021, 2022, "2021", 2021.0, 2**40, None],
        "note": ['a "quoted" \\ note \N{PACKAGE}\n', {"amount": 5}, [], False],
    }
    arrival_times = [
        datetime(2021, 9, 5, 0, 30) + timedelta(days=days)
        for days in (0, 0, 20, 30, 250, 400, 400.5)
    ]
    lines = [
        (choice(FILE_NAMES), choice(arrival_times), text)
        for text in MALFORMED_LINES * 2
    ]
    lines.append(("only blanks.jsonl", arrival_times[0] + timedelta(days=130), " "))
    for _ in range(400):
        fields = [
            field
            for field in rng.sample(list(values_by_field), len(values_by_field))
            if rng.random() < 0.9
        ]
        text = json.dumps(
            {field: choice(values_by_field[field]) for field in fields},
            separators=choice([(",", ":"), (" , ", " : ")]),
        )
        lines += [
            (choice(FILE_NAMES), choice(arrival_times), choice(["", " "]) + text)
        ] * choice([1, 1, 1, 3])
    return [
        (line_id * 10**10 - 5, *line)
        for line_id, line in enumerate(sorted(lines, key=lambda line: line[1]))
    ]
