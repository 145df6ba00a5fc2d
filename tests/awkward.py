"""Small synthetic tables covering the edge cases their schemas allow.

They include hot and negative keys, frequent ties, pre-1970 timestamps, gaps exactly at the jobs'
thresholds, and strings that sort differently by code point than by UTF-16 code unit.
"""

import random
from datetime import date
from pathlib import Path

from camtally.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from camtally.model import DETECTION_SCHEMA, INBOX_SCHEMA
from tests.support import (
    CAMERA_SCHEMA,
    LOCATION_SCHEMA,
    NEW_YEAR_MS,
    UPDATE_SCHEMA,
    write_file,
)

LOCATIONS = [-7, 0, *range(1, 22), 2**40]
PLAIN_ITEMS = ["cat", "dog", "bus", "van", "kite", "pram"]
EDGE_CASE_ITEMS = [
    *(
        None,
        None,
        "",
        " ",
        "\t\n",
        "Cat",
        " cat\t",
        "c  at",
        "c at",
        "a:b",
        ":",
        '"quoted"\n',
    ),
    *(
        "caf\u00e9",
        "cafe\u0301",
        "CAF\u00c9",
        "\uff56",
        "\U0001f6f4",
        "\u00a0cat",
        "x" * 5000,
    ),
]
THRESHOLDS_MS = [1000, 5000, MINUTE_MS, HOUR_MS, 72 * HOUR_MS]
GAPS_MS = [
    0,
    1,
    *(threshold + offset for threshold in THRESHOLDS_MS for offset in (-1, 0, 1)),
]
INBOX_START_MS = NEW_YEAR_MS + 28 * DAY_MS


def write_tables(folder: Path, with_rows: bool = True) -> str:
    """Write all tables to `folder` (schema only if `with_rows` is false) and return its path."""
    rng = random.Random(5)
    detections = _generate_detections(rng)
    tables = {
        "detections": (detections, DETECTION_SCHEMA),
        "detection_inbox": (_generate_inbox(rng, detections), INBOX_SCHEMA),
        "surge_detections": (
            _generate_surge(rng),
            "item_name string, geographical_location_oid bigint, detection_oid bigint",
        ),
        "geo_locations": (_locations(), LOCATION_SCHEMA),
        "location_updates": (_generate_updates(rng, detections), UPDATE_SCHEMA),
        "video_cameras": (_generate_cameras(rng), CAMERA_SCHEMA),
        "lineitem": (
            _generate_order_lines(rng),
            "l_orderkey bigint, l_suppkey bigint, l_returnflag string, l_shipdate date",
        ),
        "supplier": (
            [(1, "one"), (2, None), (3, "one")],
            "s_suppkey bigint, s_name string",
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_file(folder / f"{name}.parquet", rows if with_rows else [], schema)
    return str(folder)


def _random_item(rng: random.Random, location: int) -> str | None:
    frequent_item = PLAIN_ITEMS[location % len(PLAIN_ITEMS)]
    return rng.choice(
        [
            frequent_item,
            frequent_item,
            rng.choice(PLAIN_ITEMS),
            rng.choice(EDGE_CASE_ITEMS),
        ]
    )


def _random_camera(rng: random.Random, location: int) -> int:
    return 10 * location + rng.randrange(3)


def _generate_detections(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        location = rng.choice([1, *rng.sample(LOCATIONS, 2)])
        event_time = (
            NEW_YEAR_MS + rng.randrange(28 * 4) * 6 * HOUR_MS - rng.choice([0, 1, 2500])
        )
        if rng.random() < 0.04:
            event_time = rng.choice([-DAY_MS - 1, -3000, 0, 2_021_000_000_000])
        camera = _random_camera(rng, location)
        item = _random_item(rng, location)
        for _ in range(rng.randint(1, 8)):
            rows.append((location, camera, len(rows) - 100, item, event_time))
            event_time += rng.choice(GAPS_MS[: rng.choice([8, 11, len(GAPS_MS)])])
            camera = rng.choice([camera, camera, _random_camera(rng, location)])
            item = rng.choice([item, _random_item(rng, location)])

    for minute in range(3):
        for item in PLAIN_ITEMS + EDGE_CASE_ITEMS:
            rows.append(
                (2, 20, len(rows) - 100, item, NEW_YEAR_MS + minute * MINUTE_MS)
            )
    for gaps in ([0], [72 * HOUR_MS], [72 * HOUR_MS, 72 * HOUR_MS + 1]):
        rows.append((30, 300, len(rows) - 100, None, NEW_YEAR_MS + sum(gaps)))
    rows.append((31, 310, len(rows) - 100, "seen nowhere else", 500 * DAY_MS))

    for location, camera, detection, item, event_time in rng.sample(rows[:1500], 400):
        duplicates = [
            (location, camera, detection, item, event_time),
            (location, camera, detection, _random_item(rng, location), event_time),
            (location, _random_camera(rng, location), detection, item, event_time),
            (
                rng.choice(LOCATIONS),
                camera,
                detection,
                item,
                event_time + rng.choice([0, DAY_MS]),
            ),
        ]
        rows.append(rng.choice(duplicates))
    placeholder_id_rows = [
        (*row[:2], 0, *row[3:]) for row in rng.sample(rows[:1500], 700)
    ]
    return rows + placeholder_id_rows + [rows[7]] * 400


def _generate_inbox(rng: random.Random, detections: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(250):
        location, camera, detection, item, event_time = rng.choice(detections)
        received_time = INBOX_START_MS + rng.randrange(40) * HOUR_MS // 2
        if rng.random() < 0.6:
            detection = 10_000 + rng.randrange(120)
            event_time = received_time - rng.choice([-1, *GAPS_MS])
        for _ in range(rng.randint(1, 4)):
            values = [location, camera, detection, item, event_time]
            for null_index in rng.sample(range(5), rng.choice([0] * 12 + [1, 3])):
                values[null_index] = None
            rows.append((len(rows), rng.choice([-1, 0, 2, 10]), received_time, *values))
            received_time += rng.choice([0, 1, HOUR_MS - 1, HOUR_MS, HOUR_MS + 1])
            event_time += rng.choice([0, 0, -1, -DAY_MS, 1])
            item = rng.choice([item, _random_item(rng, location)])

    sole_detection_of_day = next(
        row for row in detections if row[3] == "seen nowhere else"
    )
    edge_cases = [
        (2, (*sole_detection_of_day[:4], 400 * DAY_MS)),
        (2, (1, 10, 20_000, "\U0001f6f4" * 5000, INBOX_START_MS)),
        (2, (1, 10, 20_001, "x" * 5000 + " ", INBOX_START_MS)),
        (7, (None, None, None, "x" * 5001, None)),
    ]
    for batch_id, values in edge_cases:
        rows.append((len(rows), batch_id, INBOX_START_MS, *values))
    return rows


def _generate_surge(rng: random.Random) -> list[tuple]:
    return [
        (
            _random_item(rng, 1),
            rng.choice([1] * 8 + [None, rng.choice(LOCATIONS)]),
            rng.choice([None, *rng.sample(range(1500, 2200), 9)]),
        )
        for _ in range(900)
    ]


def _locations() -> list[tuple]:
    names_by_location = {
        1: ["Alder", "Birch", None],
        2: ["Birch"],
        3: [None],
        4: ["", None],
        5: ["Cedar", "Cedar"],
        6: ["", "Elm"],
        7: ["\uff56", "\U0001f6f4"],
        8: ["cedar"],
        9: [" "],
        10: ["Fir"],
        11: ["Fir", None],
        -7: ["Hazel"],
        99: ["Idle"],
    }
    return [
        (location, name)
        for location, names in names_by_location.items()
        for name in names
    ]


def _generate_updates(rng: random.Random, detections: list[tuple]) -> list[tuple]:
    rows = []
    for location, _, _, _, event_time in rng.sample(detections, 60):
        effective_time = rng.choice(
            [event_time, event_time + 1, event_time - event_time % DAY_MS]
        )
        for _ in range(rng.choice([1, 1, 2])):
            name = rng.choice([None, "", f"name {len(rows)}", f"name {len(rows)}"])
            rows.append((len(rows), location, name, rng.random() < 0.3, effective_time))
    return rows + [(-1, 77, "New", False, 0), (-2, 78, None, True, 0)]


def _generate_cameras(rng: random.Random) -> list[tuple]:
    return [
        (10 * location + index, rng.choice(["north", "south", None]), assigned_location)
        for location in [*LOCATIONS, 30, 99]
        for index, assigned_location in enumerate(
            [location, rng.choice([None, 1, location])]
        )
    ]


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.randrange(150),
            rng.choice([None, *range(12)]),
            rng.choice([None, "A", "N", "R"]),
            rng.choice([None, date(1995, 1, 1), date(1995, 1, 2)]),
        )
        for _ in range(400)
    ]
