"""A small dataset covering many edge cases. All data, including the corrupt text, is synthetic.

Timestamps fall on and near minute, day and window boundaries, in a DST gap and before 1970. Values
fall on limits and thresholds. It includes orphan rows, ties, duplicates and skew toward one sensor.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from gaugeline import schemas
from tests.support import write_dataset

ANCHOR_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2025, 3, 9, 2),
    datetime(2025, 7, 2, 8),
    datetime(2025, 7, 2, 12),
    datetime(2025, 7, 3),
    datetime(2025, 7, 5, 18),
    datetime(2025, 7, 6, 15),
    datetime(2025, 7, 6, 18),
]
TIME_TEXTS = [
    *["2025-07-02 08:00:00", "2025-07-02 08:01:00", "2025-07-03 00:00:00"] * 6,
    " 2025-07-02 08:00:00 ",
    "2025-03-09 02:30:00",
    "2024-02-29 23:59:59",
    "2025-02-29 10:00:00",
    "2025-07-02 24:00:00",
    "2025-7-2 08:00:00",
    "2025-07-02T08:00:00",
    "2025-07-02 08:00:00.5",
    "\t2025-07-02 08:00:00",
    "",
    None,
]
NUMBER_TEXTS = [
    *["28", "28,0", "31.5", "-3,75"] * 6,
    *"+3 .5 7. 2.5e1 -200 -199.99 999.99 1e3 1e999 nan inf 12f 0x10 1.234,5 - . ١٢".split(),
    " 12 ",
    "12\n",
    "",
    None,
]
NOISE_LINES = [
    b"",
    b" \t\r",
    b"Terminal on port-3 | 57600",
    b"Terminal on \r",
    b"terminal on port-3",
    b"## Contador,Fosforo,Potassio,PH,Umidade,Bomba",
    b"# #contador,fosforo,potassio,ph,umidade,bomba",
    b"\xef\xbb\xbf1,0,1,6.8,75,1",
    b"1,0,1,6.\xef\xbf\xbd8,75,1",
    b"1,0,1,6.\xef\xbf\xbd8,7\xff5,1",
    b"\xfe\xff",
    b"1,0,1,6,8,75,1",
    b"1,2,1,6.8,75,1",
    b"1,0,1,.5,75,1",
    b"1,0,1,7.,75,1",
    b"1,0,1,-7,75,1",
    b"1,0,1,7,75,1\xc2\x85",
    b"1,0,1,7,75",
]
EDGE_CASE_SAMPLES = [
    b"\t9 , 1,0, 6 ,33.505,0 \r",
    b"00\xff7,1,\xe2\x820,7.00125,50.00,1",
    b"99999999999999999999,1,0,7,999.995,1",
    b"9223372036854775807,1,0,7,999.994,1",
    b"0,1,0,7.00,50.01,1",
]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def random_timestamp(jitter_minutes: int = 12) -> datetime:
        seconds = rng.choice([0, 0, 0, 0.000001, 0.5, 30, 59.999999])
        minutes = rng.randint(-jitter_minutes, jitter_minutes)
        return rng.choice(ANCHOR_TIMESTAMPS) + timedelta(
            minutes=minutes, seconds=seconds
        )

    readings = _generate_readings(rng, random_timestamp)
    events = [
        (
            event_id,
            rng.choice([1, 1, 1, 2, 3, 4, 77]),
            random_timestamp(2) + timedelta(hours=rng.choice([0, 0, 24])),
            rng.choice(["FALHA", "FALHA", "REPARO", "INSPECAO"]),
            rng.choice([None, 1.0, 2.5, 5.0]),
        )
        for event_id in range(150)
    ]
    staged_readings = [
        (
            row_id,
            row_id // 50,
            rng.choice([None, None, None, readings[0][0], 9000, 9001, 9002 + row_id]),
            rng.choice([1, 1, 1, 2, 3, 9, 99, None]),
            rng.choice(TIME_TEXTS),
            rng.choice(NUMBER_TEXTS),
        )
        for row_id in range(-5, 300)
    ]
    staged_records = [_generate_staged_record(rng, row_id) for row_id in range(400)]
    tables = {
        schemas.PLANTS: [(1, "North"), (2, "North", "Coast"), (3, "Unused")],
        schemas.ASSETS: [
            (1, 1, "Press ", "PRESS"),
            (2, 1, "Press ", "press"),
            (3, 2, 'Moinho "São"', "MILL"),
            (4, 2, "No sensors", "PUMP"),
            (5, 66, "No plant", "PUMP"),
        ],
        schemas.SENSORS: [
            (1, 1, "TEMPERATURA", "C", 20.0, 72.0),
            (2, 1, "VIBRACAO", "MM_S", None, 28.0),
            (3, 1, "UMIDADE", "C", 40.0, 20.0),
            (4, 2, "TEMPERATURA", "C"),
            (5, 2, "VIBRACAO", "MM_S", 28.0),
            (6, 3, "VIBRACAO", "MM_S"),
            (7, 3, "TEMPERATURA", "C"),
            (8, 5, "VIBRACAO", "MM_S"),
            (9, 77, "TEMPERATURA", "C", 0.0, 1.0),
            (10, 3, "UMIDADE", "PCT"),
        ],
        schemas.READINGS: readings,
        schemas.MAINTENANCE_EVENTS: events,
        schemas.SENSOR_PAIRS: [
            (1, 1, 2),
            (2, 1, 2, ""),
            (3, 1, 1, "Umidade"),
            (4, 4, 5),
            (5, 5, 4),
            (6, 6, 3),
            (7, 7, 1),
            (8, 7, 7),
            (9, 10, 1),
            (10, 1, 404),
            (11, 404, 405),
            (-1, 99, 9),
        ],
        schemas.SERIAL_LOGS: [
            (1, "a.log", 1, 2, None, False, datetime(2025, 7, 6, 17, 0, 0, 999999)),
            (2, "a.log", 1, 99, 45, True, datetime(2025, 3, 9, 1, 55)),
            (3, "b.log", 4, 4, 0, False, datetime(1969, 12, 31, 23, 59, 59, 500000)),
            (4, "junk.log", 1, 2, 60, False, ANCHOR_TIMESTAMPS[2]),
            (5, "missing.log", 1, 2, 60, True, ANCHOR_TIMESTAMPS[2]),
        ],
        schemas.SERIAL_LINES: _add_redeliveries(rng, _generate_serial_lines(rng)),
        schemas.STAGED_READINGS: _add_redeliveries(rng, staged_readings),
        schemas.STAGED_RECORDS: _add_redeliveries(rng, staged_records),
    }
    return write_dataset(folder, tables)


def _generate_readings(rng: random.Random, random_timestamp) -> list[tuple]:
    def random_value() -> float:
        typical = round(rng.gauss(28, 2), 1)
        return rng.choice(
            [typical] * 30 + [28.0] * 5 + [20.0, 72.0, 73.0, -199.99, 999.99]
        )

    rows = [
        (
            rng.choice([1, 1, 1, 1, 2, 2, 3, 8, 9, 99]),
            random_timestamp(),
            random_value(),
        )
        for _ in range(1500)
    ]
    rows += [
        (4, ANCHOR_TIMESTAMPS[4] + timedelta(minutes=4 * step), random_value())
        for step in range(-8, 8)
    ]
    rows += [
        (5, ANCHOR_TIMESTAMPS[4] + timedelta(minutes=m), random_value())
        for m in (-30, -26, -5, -2, 2, 7, 33)
    ]
    rows += [(6, random_timestamp(), 28.1) for _ in range(150)]
    rows += [(7, ANCHOR_TIMESTAMPS[3] + timedelta(hours=5), 30.0)]
    rows += rng.sample(rows, 100)
    ids = rng.sample(range(-100, 5000), len(rows))
    return [(reading_id, *row) for reading_id, row in zip(ids, rows)]


def _generate_serial_lines(rng: random.Random) -> list[tuple]:
    rows = [(4, line_no, line) for line_no, line in enumerate(NOISE_LINES)]
    for log_id, num_lines in ((1, 200), (2, 30), (3, 10), (66, 10)):
        counter = 0
        rows.append((log_id, -200_000, b"\xef\xbb\xbf1,0,1,6.8,75,1"))
        for line_no in sorted(rng.sample(range(-100_000, 400_000), num_lines)):
            counter = max(0, counter + rng.choice([1, 1, 1, 1, 0, 3, -5]))
            sample = f"{counter},0,1,{rng.uniform(5, 9):.2f},{rng.uniform(20, 80):.2f},1".encode()
            line = rng.choice(
                [sample] * 4 + [rng.choice(NOISE_LINES), rng.choice(EDGE_CASE_SAMPLES)]
            )
            rows.append((log_id, line_no, line))
    return rows


def _generate_staged_record(rng: random.Random, row_id: int) -> dict:
    def sample_value(typical: list, *edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical)

    tables = [
        "plants",
        "assets",
        "assets",
        "sensors",
        "sensors",
        "sensors",
        "maintenance_events",
    ]
    return {
        "row_id": row_id,
        "target_table": sample_value(tables, "Plants", "unknown"),
        "plant_id": sample_value(range(1, 12), None, 500),
        "asset_id": sample_value(range(1, 30), None, 31),
        "sensor_id": sample_value(range(1, 70), None),
        "event_id": sample_value([None, *range(145, 160)], None),
        "name": sample_value(["Kiln", " ", "é" * 40], None, "", "é" * 41),
        "location": sample_value([None, "", "x" * 120], "x" * 121),
        "asset_type": sample_value(["KILN"], None, "", "x" * 41),
        "sensor_type": sample_value(
            ["TEMPERATURA", "VIBRACAO", "UMIDADE"], "", "VIBRAÇÃO", "x" * 41
        ),
        "unit": sample_value(["C", "MM_S", "PCT"], None, "c", "C "),
        "ts": sample_value(ANCHOR_TIMESTAMPS[2:4], None),
        "event_type": sample_value(["FALHA", "REPARO"], "", "falha"),
        "severity": sample_value([None, 1.0, 2.5, 5.0], 0.99, 5.01),
        "description": sample_value([None, "", "two\nlines"], "ç" * 201),
    }


def _add_redeliveries(rng: random.Random, rows: list) -> list:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(with_duplicates)
    return with_duplicates
