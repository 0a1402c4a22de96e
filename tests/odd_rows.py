"""A small synthetic source dataset in which nearly every row is an edge case.

Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.helpers import (
    TransactionChange,
    TransactionHeader,
    ItemRecord,
    TransactionLine,
    Message,
    parse_ts,
)

_random = Random(7)
_pick = _random.choice

NAMES = [None, "", "  ", " Mill ", "MILL", "\tTab", 'a\n"b"', "\N{SHOPPING TROLLEY}"]
NAMES += ["Caf\xe9", "Cafe\N{COMBINING ACUTE ACCENT}"]
ITEM_NAMES = [
    *NAMES,
    "ab",
    "Trolley \N{SHOPPING TROLLEY}\N{SHOPPING TROLLEY} token,\nbrass, large",
    "Trolley \N{SHOPPING TROLLEY} token,\nbrass, large",
    "Acme fine rolled oats 500g",
    " ACME fine rolled oats 500g",
    "Acme fine rolled oats 500 g",
    "Acme coarse sea salt 1kg",
    "\xc9clair chocolate box of six",
    "\xe9clair chocolate box of six",
    " ".join(f"word{n}" for n in range(600)),
    " ".join(f"word{n}" for n in range(601)),
]
PRICES = [
    None,
    *map(Decimal, ["0", "-1.00", "0.01", "1.99", "1.99", "2.50", "2.50", "7.25"]),
]
TOTALS = [None, *map(Decimal, ["0", "-3.98", "1.99", "2.50", "12.34", "9999999999.99"])]
STATUSES = [None, "", " ", "paid", "PAID", " refund ", "pending", "P\xc4ID\t"]

# Month and year boundaries, and times that daylight saving skips or repeats in New York.
EDGE_TIMES = [
    parse_ts("2023-11-05 01:30"),
    parse_ts("2023-12-31 23:59:59.999999"),
    parse_ts("2024-02-29 23:45"),
    parse_ts("2024-03-10 02:30"),
    parse_ts("2024-04-01 00:00"),
    parse_ts("2024-06-01 00:00"),
]

# Time deltas exactly at and just above the time thresholds used by the jobs.
_TIME_THRESHOLDS = [
    timedelta(seconds=120),
    timedelta(minutes=30),
    timedelta(hours=24),
    timedelta(hours=720),
]
TIME_DELTAS = [
    timedelta(0),
    timedelta(0),
    *_TIME_THRESHOLDS,
    *(threshold + timedelta.resolution for threshold in _TIME_THRESHOLDS),
]

RECORDS = [
    *(
        json.dumps({"city": city, "country": country, "locations": 2, "count": count})
        for city in ("Alta", "Alta", "ALTA", " Alta", "\xc1lta", "Bor", "")
        for country in ("NO", "no")
        for count in (0, 5, 9, 2**31 - 1)
    ),
    '{"city":"Bor","country":"SE","locations":"3","count":1.5}',
    '{"city":"Bor","country":"SE","locations":-1,"count":3000000000}',
    '{"city":"Bor","country":"SE","locations":1,"count":-4}',
    '{"city":7,"country":true,"locations":1,"count":2}',
    '{"city":{"a":[1]},"country":[2],"locations":null,"count":2}',
    '{"CITY":"Bor","country":"SE","count":1,"note":"a \\"b\\" \\\\","tags":[],"geo":{}}',
    '{ "count" : 5, "locations" : 2, "country" : "NO", "city" : "\\u0041lta" }',
    *("{}", "null", "7", '"7"', '"[text]"', "[]", '[{"city":"Bor"}]'),
]

# Deliberately corrupted messages.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \r\n\t",
    b"junk",
    b'{"city":"Bor","count":',
    b"\xff\xfe",
    b"{'city':'Bor'}",
]
MALFORMED_PAYLOADS += [b'{"city":"Bor"} trailing']
MALFORMED_PAYLOADS += [b'{"city":"B\xe2\x82r","country":"SE","locations":1,"count":1}']


def _random_timestamp():
    if _random.random() < 0.5:
        return _pick(EDGE_TIMES) + _pick(TIME_DELTAS)
    return parse_ts("2024-04-01 09:00") + timedelta(
        weeks=_random.randrange(13), days=_pick([0, 0, 0, 4])
    )


def _maybe_null(value, null_probability=0.1):
    return None if _random.random() < null_probability else value


def _with_duplicates(records):
    records = (
        records + _random.choices(records, k=len(records) // 8) + [records[0]] * 30
    )
    return _random.sample(records, len(records))


def _generate_org_units():
    """Generate a hierarchy with a deep chain, a self-reference, a cycle with a child, and orphans."""
    parents = {
        1: None,
        **{n: n - 1 for n in range(2, 12)},
        20: 20,
        21: 22,
        22: 21,
        23: 22,
    }
    parents |= {30: 99, 31: 30, 40: None}
    return [
        (unit, _pick([1, 3]), _pick(NAMES), parent) for unit, parent in parents.items()
    ]


def _generate_outlets():
    units = [None, 1, 5, 11, 20, 23, 31, 77]
    return [
        (
            version,
            version % 6,
            _pick([1, 1, 3]),
            _pick(NAMES),
            _pick(units),
            _pick(NAMES),
        )
        + (_pick([None, "NO", " se"]), _maybe_null(_random_timestamp()))
        for version in range(30)
    ]


def _generate_items():
    """Generate item versions skewed to item 1, with chained, cyclic and dangling successors."""
    ids = [*range(40), *_random.choices(range(40), k=80), *[1] * 90]
    sizes = [
        None,
        "",
        "6",
        " 012 ",
        "six",
        "1.5",
        "-2",
        "+3",
        "\u0663",
        "7\n",
        "2147483648",
    ]
    barcodes = [None, "", " ", "000", *[f"{n:03}" for n in range(60)], "7", " 007 "]
    successors = {n: n + 1 for n in range(10, 22)} | {
        3: 3,
        4: 5,
        5: 4,
        6: 4,
        7: 999,
        8: 12,
    }
    return [
        ItemRecord(
            version,
            item_id,
            _pick(ITEM_NAMES),
            _pick([None, 0, 1, 1, 2, 3, 99]),
            _pick([None, "dairy", "dairy", "Dairy", "bread", ""]),
            _pick(sizes),
            _pick(PRICES),
            None if item_id == 1 else _pick(barcodes),
            successors.get(item_id),
            _maybe_null(_random_timestamp()),
        )
        for version, item_id in enumerate(_random.sample(ids, len(ids)))
    ]


def _generate_header(transaction_id):
    sold_at = _random_timestamp()
    return TransactionHeader(
        transaction_id,
        _pick([1, 1, 1, 1, 2, 3, 4, 9]),
        _maybe_null(_pick([0, 0, 0, 1, 2, 3, 88])),
        _maybe_null(_pick([1, 1, 1, *range(2, 12)]), 0.3),
        _maybe_null(sold_at, 0.05),
        _pick(STATUSES),
        _pick(TOTALS),
        sold_at + _pick([1, 1, 1, -1]) * _pick(TIME_DELTAS),
    )


def _generate_lines(header):
    return [
        TransactionLine(
            header.transaction_id,
            line_number,
            _maybe_null(_pick([1, 1, 1, 2, 2, 500, _random.randrange(40)]), 0.05),
            _pick([None, 0, -1, -2, 1, 1, 1, 1, 1, 2, 3]),
            _pick(PRICES),
            _pick(
                [
                    None,
                    None,
                    Decimal(0),
                    Decimal("0.50"),
                    Decimal("0.50"),
                    Decimal("-0.50"),
                ]
            ),
            header.posted_at + _pick([0, 0, 1, -1]) * _pick(TIME_DELTAS),
        )
        for line_number in range(_random.randrange(7))
    ]


def _receipts():
    """Generate receipts with duplicates, missing headers, and line count and amount outliers."""
    headers = [_generate_header(transaction_id) for transaction_id in range(520)]
    lines = [line for header in headers for line in _generate_lines(header)]
    for original in headers[:40]:
        duplicate_id = original.transaction_id + 2**40
        duplicate_sold_at = original.sold_at and original.sold_at + _pick(
            TIME_DELTAS[:3] + TIME_DELTAS[6:7]
        )
        headers.append(
            original._replace(transaction_id=duplicate_id, sold_at=duplicate_sold_at)
        )
        original_lines = [
            line for line in lines if line.transaction_id == original.transaction_id
        ]
        lines += [
            line._replace(transaction_id=duplicate_id, line_number=-n)
            for n, line in enumerate(original_lines)
        ]
    lines += [TransactionLine(50, 100 + n, item_id=n) for n in range(150)]
    lines += [
        TransactionLine(51, 100 + n, 9, 2**31 - 1, Decimal("99999999.99"))
        for n in range(2)
    ]
    return headers[:500] + headers[520:], lines


def _generate_changes():
    changes = []
    for version in range(160):
        op = _pick("IUUUD")
        after_image = _generate_header(_pick([0, 0, 505, 9000, _random.randrange(520)]))
        values = after_image[:2] + (None,) * 5 if op == "D" else after_image[:-1]
        changes.append(TransactionChange(version, op, *values, _random_timestamp()))
    return changes


def _generate_responses():
    def make_page(records):
        return f'{{"meta": {{"results": [1]}}, "results": [{", ".join(records)}]}}'

    malformed_bodies = [
        None,
        "",
        "<html>",
        make_page(RECORDS)[:-9],
        '{"results": {}}',
        '{"results": null}',
        "[]",
    ]
    bodies = [*malformed_bodies, make_page([]), make_page(RECORDS)]
    bodies += [make_page(_random.sample(RECORDS, 9)) for _ in range(9)]
    return [
        (i, f"https://feed.example/cities?page={i % 13}", _random_timestamp())
        + (_pick([200, 200, 200, 429, None]), body)
        for i, body in enumerate(bodies)
    ]


def _generate_messages():
    payloads = MALFORMED_PAYLOADS + [record.encode() for record in RECORDS[20:]]
    initial_messages = [
        Message(offset, msg_value=payload) for offset, payload in enumerate(payloads)
    ]
    offsets = _random.sample(range(2**31, 2**31 + 400), 300)
    topics = ["test"] * 8 + ["TEST", "staging"]
    return initial_messages + [
        Message(
            offset,
            _pick([0, 1, 5]),
            _pick(topics),
            _random_timestamp(),
            _pick(payloads),
        )
        for offset in offsets
    ]


HEADERS, LINES = _receipts()
ITEMS = _generate_items()

EDGE_CASE_EXTRACTS = {
    "retailers": [
        (0, "", "V1"),
        *[(1, name, None) for name in ("north_2", "north", "north", None)],
        (2, None, "V2"),
        *[(retail_id, "../shared schema", "V1") for retail_id in (3, 4)],
        (5, "idle", "V2"),
    ],
    "org_units": _generate_org_units(),
    "outlet_records": _generate_outlets(),
    "manufacturer_records": [
        (n, n % 5, _pick(NAMES), _maybe_null(_random_timestamp())) for n in range(20)
    ],
    "item_records": ITEMS,
    "pos_transactions": _with_duplicates(HEADERS),
    "pos_lines": _with_duplicates(LINES),
    "transaction_changes": _with_duplicates(_generate_changes()),
    "api_responses": _generate_responses(),
    "topic_messages": _generate_messages(),
}
