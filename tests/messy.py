"""Test data for a small warehouse with hot keys, ties, nulls, orphans and incomplete feed runs.

All names, keys and malformed payloads are synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.support import parse_timestamp, compact

COURIER_WATERMARK = parse_timestamp("2026-05-10 12:00:00")
DELIVERY_WATERMARK = parse_timestamp("2026-05-12 08:30:00.250000")

_SALES_WATERMARK = parse_timestamp("2026-10-01")
_CUTOFF = parse_timestamp("2025-06-20")
_TICK = timedelta(microseconds=1)
_MONTHS = [(2025, 5), (2025, 6), (2025, 7), (2025, 12), (2026, 1), (2026, 4), (2026, 5)]
_NAMES = [
    "Ann",
    "O'Hara",
    'Bo "B" D\'Arc',
    " pad ",
    "",
    "Жанна",
    "Zoé 🚲",
    "None, True",
    "a\nb",
]
_STORED_COURIERS = ["fleet", *(f"c{n}" for n in range(1, 14))]
_NEW_COURIERS = ["staged-only", "landed-only"]
_FAILED_BODIES = [
    None,
    "",
    '[{"_id":"cut',
    '{"code":429}',
    "<html>502</html>",
    "null",
    "[1]",
]
_UNREADABLE_PAYLOADS = [
    "not json",
    '"just text"',
    "{'_id': 'cut",
    "[]",
    "{'_id': 'c1', 'name': None}",
]
_ORDERS = 330


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    random = Random(seed)
    timestamp_rows = _generate_timestamp_rows(random)
    orders = [
        (
            order_id,
            (
                "shared"
                if order_id % 11 == 0
                else None if order_id % 59 == 0 else f"o{order_id}"
            ),
            random.choice(["CLOSED"] * 25 + ["OPEN", "closed", "CLOSED ", None]),
            (
                random.choice([order_id] * 18 + [8] * 9 + [None, 9999])
                if order_id > 8
                else order_id
            ),
        )
        for order_id in range(1, _ORDERS + 1)
    ]
    page_ids, run_ids = count(1), count(1)
    sales = _generate_sales_rows(random)
    journal_timestamps = [
        _SALES_WATERMARK + _TICK,
        _SALES_WATERMARK + timedelta(days=3),
        *[_SALES_WATERMARK] * 20,
    ]
    return {
        "dm_timestamps": timestamp_rows,
        "dm_orders": orders,
        "fct_product_sales": sales,
        "sales_journal": [
            (n, *line, journal_timestamps[n % len(journal_timestamps)])
            for n, line in enumerate(sales)
        ],
        "dm_couriers": [
            (2 * n + 1, key, random.choice(_NAMES))
            for n, key in enumerate(_STORED_COURIERS)
        ],
        "dm_deliveries": _generate_delivery_rows(random),
        "dm_courier_ledger": _generate_ledger_rows(random),
        "api_couriers": _generate_staged_rows(
            random, 70, COURIER_WATERMARK, _generate_courier_record
        ),
        "api_deliveries": _generate_staged_rows(
            random, 420, DELIVERY_WATERMARK, _generate_delivery_record
        ),
        "courier_pages": _pages(
            random, page_ids, run_ids, _generate_landed_courier_record
        ),
        "delivery_pages": _pages(random, page_ids, run_ids, _generate_delivery_record),
        "srv_wf_settings": [
            ("stage_couriers", '{"last_offset": 7}'),
            ("load_couriers", compact({"last_update_ts": str(COURIER_WATERMARK)})),
            ("load_deliveries", compact({"last_update_ts": str(DELIVERY_WATERMARK)})),
            ("load_menus", '{"last_update_ts": null,  "batch_size": 5}'),
            ("load_zones", None),
        ],
    }


def _random_timestamp(random: Random):
    year, month = random.choice(_MONTHS)
    return parse_timestamp(
        f"{year}-{month:02d}-{random.randint(1, 30):02d} {random.choice([0, 23]):02d}:30"
    )


def _generate_timestamp_rows(random: Random) -> list[tuple]:
    hot_ts = parse_timestamp("2025-07-08 12:00")
    boundaries = [
        _CUTOFF,
        _CUTOFF - _TICK,
        parse_timestamp("2026-06-02 01:00"),
        parse_timestamp("2026-05-27"),
    ]
    week_boundaries = [
        hot_ts + timedelta(days=7),
        hot_ts + timedelta(days=7) - _TICK,
        hot_ts - _TICK,
        hot_ts,
    ]
    rows = [
        (n, ts, ts.year, ts.month)
        for n, ts in enumerate(boundaries + week_boundaries, start=1)
    ]
    for timestamp_id in range(len(rows) + 1, _ORDERS + 1):
        ts = _random_timestamp(random)
        invalid_values = [
            (None, ts.year, ts.month),
            (ts, None, ts.month),
            (ts, ts.year, 13),
            (ts, 2025, 0),
        ]
        rows.append(
            (
                timestamp_id,
                *random.choice([(ts, ts.year, ts.month)] * 30 + invalid_values),
            )
        )
    return rows


def _generate_sales_rows(random: Random) -> list[tuple]:
    def random_amount():
        return random.choice(
            [Decimal(random.randint(1, 250_000)) / 100] * 20 + [None, -900]
        )

    lines = [
        (order_id, random_amount())
        for order_id in range(1, _ORDERS + 1)
        for _ in range(random.choice([0, 1, 2, 3, 3]))
    ]
    lines += [(8, "12.50")] * 300 + [(None, 5), (None, None), (7777, 1), (7777, 1)]
    lines += [(order_id, "999999999999.99") for order_id in (20, 20, 21)]
    random.shuffle(lines)
    return [(order_id, 1, 1, total, total) for order_id, total in lines]


def _generate_delivery_rows(random: Random) -> list[tuple]:
    courier_ids = [1] * 7 + [2 * n + 1 for n in range(len(_STORED_COURIERS))] + [29]
    order_ids = random.sample([*range(1, _ORDERS + 1), 8888], 280)
    return [
        (
            3 * index + 1,
            order_id,
            f"d{order_id % 200}",
            random.choice(courier_ids),
            random.choice([5, 5, 5, 5, 4, 4, 3, 1]),
            random.choice([0, 0, 50, "12.35", "199.99"]),
        )
        for index, order_id in enumerate(order_ids)
    ]


def _generate_ledger_rows(random: Random) -> list[tuple]:
    periods = [*_MONTHS, (2025, 2), (2025, 13), (2026, 0)]
    keys = [
        (courier, *period)
        for courier in ("1", "3", "03", "28", "gone")
        for period in periods
    ]
    rows = []
    for index, (courier, year, month) in enumerate(random.sample(keys, 38)):
        order_count = random.randint(1, 4)
        rating = random.choice(["4.5", "4.5", "0.0", "5.1"])
        fee = random.choice([250, "250.01", "250.02", -1])
        reward = random.choice([380, "379.99", "379.98", -5])
        name = random.choice(_NAMES)
        measures = (order_count, 1000, rating, fee, 300, 100, reward)
        rows.append((5 * index, courier, name, year, month, *measures))
    return rows


def _generate_courier_record(random: Random) -> dict:
    key = random.choice(["fleet"] * 7 + _STORED_COURIERS[:-2] + _NEW_COURIERS[:1] * 3)
    record = {"_id": key, "name": random.choice(_NAMES), "shift": random.randint(1, 9)}
    edge_cases = [
        {"_ID": key, "name": "x"},
        {"_id": key},
        {"_id": key, "name": None},
        {"_id": 5, "name": 6},
    ]
    return random.choice([record] * 25 + edge_cases)


def _generate_landed_courier_record(random: Random) -> dict:
    return random.choice(
        [_generate_courier_record(random)] * 9
        + [{"_id": _NEW_COURIERS[1], "name": "New"}]
    )


def _generate_delivery_record(random: Random) -> dict:
    order_ts = _random_timestamp(random)
    order_id = random.randint(1, _ORDERS + 15)
    record = {
        "order_id": random.choice(["shared", f"o{order_id}", f"o{order_id}"]),
        "order_ts": str(order_ts),
        "delivery_id": f"d{order_id % 200}",
        "courier_id": random.choice(
            ["fleet"] * 7 + _STORED_COURIERS + _NEW_COURIERS + ["FLEET"]
        ),
        "address": random.choice(
            ["1 High St", 'gate [B], "ring"\\ {twice}\n', "ул. Мира 🚲"]
        ),
        "delivery_ts": str(
            order_ts + timedelta(minutes=random.choice([-5, 20, 45.01, 3000]))
        ),
        "rate": random.choice([5, 5, 5, 4, 4, 3, 2, "5"]),
        "tip_sum": random.choice([0, 50, 12.345, "7.10", 199.99]),
        "sum": random.choice([12.5, 1000, -3, "n/a"]),
    }
    if random.random() < 0.2:
        field_overrides = [
            *(("rate", rate) for rate in (0, 4.0, "good", None)),
            *(("tip_sum", tip) for tip in (-1, "1,5", None, 10**13)),
            ("courier_id", None),
            ("order_ts", "0000-00-00 00:00:00"),
            ("order_ts", None),
            ("contactless", True),
            ("vehicle", {"kind": "bike", "rate": 9}),
            ("tags", ["bag"]),
            ("courier_id", f"u{order_id}"),
        ]
        record.update([random.choice(field_overrides)])
    if random.random() < 0.08:
        del record[random.choice(["tip_sum", "delivery_id", "delivery_ts"])]
    return record


def _generate_staged_rows(
    random: Random, size: int, watermark, make_record
) -> list[tuple]:
    payloads = {
        random.choice([compact, repr])(make_record(random)) for _ in range(size)
    }
    timestamps = [
        watermark,
        watermark + _TICK,
        *(watermark + timedelta(days=days) for days in (-600, -9, -1, 1, 4)),
    ]
    return [
        (2 * index + 1, payload, random.choice(timestamps))
        for index, payload in enumerate(
            random.sample(sorted(payloads), len(payloads)) + _UNREADABLE_PAYLOADS
        )
    ]


def _pages(random: Random, page_ids, run_ids, make_record) -> list[tuple]:
    """Generate pages for one long feed run and several short ones, out of start-time order."""
    record_pool = [make_record(random) for _ in range(160)]
    rows = []
    runs = [
        (3, 9, None),
        (45, 2, None),
        (0, 5, None),
        (3, 9, None),
        (4, -3, None),
        (2, 3, None),
    ]
    for num_pages, days, fault in [
        *runs,
        (12, 20, "gap"),
        (2, 21, "no end"),
        (2, 22, "no start"),
    ]:
        run_id, started_at, offset = (
            next(run_ids),
            DELIVERY_WATERMARK + timedelta(days=days),
            0,
        )
        for page_index in range(num_pages + (fault != "no end")):
            records = random.choices(
                record_pool, k=random.randint(1, 6) if page_index < num_pages else 0
            )
            responses = [(offset, compact(records))]
            if random.random() < 0.2:
                responses.insert(0, (offset, random.choice(_FAILED_BODIES)))
            if random.random() < 0.2:
                responses.append((offset, compact(random.choices(record_pool, k=2))))
            if len(records) > 1 and random.random() < 0.3:
                responses.append(
                    (
                        offset + 1,
                        compact(random.choices(record_pool, k=random.randint(0, 9))),
                    )
                )
            if (fault, page_index) not in {("gap", 9), ("no start", 0)}:
                rows += [
                    (next(page_ids), run_id, started_at, *response)
                    for response in responses
                ]
            offset += len(records)
    return sorted(
        rows + random.sample(rows, 6) + rows[3:4] * 40, key=lambda row: row[0]
    )
