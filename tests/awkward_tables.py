"""Small synthetic test tables covering the edge cases allowed in real data.

The data is skewed, with a third of the rows belonging to one user and one producer. It also includes tied and
boundary timestamps, null and non-finite numbers, and many deliberately malformed payloads.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

ROWS = 900

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "17",
    "{}",
    '[{"user_id":1,"v1":1}]',
    '{"user_id":1,"v1":1',
    '{"user_id":1,"v1":1} and more',
    '{"user_id":1,"v1":1}{"user_id":2}',
    '{"user_id":1,"v1":5},null],"x":[1',
    "{'user_id':1}",
    '{"USER_ID":1,"v1":1}',
    '{"user_id":null,"v1":1}',
    '{"user_id":true,"v1":1}',
    '{"user_id":"true","v1":1}',
    '{"user_id":7.5,"v1":1}',
    '{"user_id":"7.5","v1":1}',
    '{"user_id":"007","v1":"2.5"}',
    '{"user_id":" 7","v1":-1e-3}',
    '{"user_id":"","v1":4}',
    '{"user_id":-3}',
    '{"user_id":9007199254740993,"v1":1}',
    '{"user_id":9223372036854775808,"v1":1}',
    '{"user_id":1,"v1":"n/a","v1":2}',
    '{"user_id":1,"v1":2,"v1":null}',
    '{"user_id":1,"v4":"NaN"}',
    '{"user_id":1,"v6":[1]}',
    '{"user_id":1,"v2":true}',
    '{"user_id":1,"v3":""}',
    '{"user_id":2,"actor":7,"v1":0.5,"location":"nowhere"}',
    '{"user_id":2,"actor":"7","v1":0.5,"location":{"zip":"1","zip":"2"}}',
    '{"user_id":2,"device":{"user_id":5,"v1":"x"},"note":"said \\"v1\\":3 }","location":[{"zip":"1"}]}',
    '\n{ "v1" : 3 ,\r\n "user_id" : "g\\u00e4st" }\n',
]

AREAS = [
    ("00001", "37.77", "-122.41"),
    ("00002", "37.78", "-122.41"),
    ("00003", "37.77", "-122.428"),
    ("00004", "37.77", "-122.429"),
    ("00005", "37.785", "-122.41"),
    ("00006", "51.94", "179.999"),
    ("00007", "51.94", "-179.96"),
    ("00008", "51.94", "179.999"),
    ("00009", "89.99", "10"),
    ("00010", None, "-122.41"),
    ("00011", "3.777e1", "-122.41"),
    ("00012", "37.77", "237.59"),
]

LOCATIONS = [
    *AREAS,
    (None, "51.94", "-179.999"),
    ("99999", "89.99", "-170"),
    ("00001", "37.8", "-122.35"),
    ("00002", "37.9", "-122.41"),
    ("00003", " 37.77", "-122.41"),
    ("00003", "-122.41", "37.77"),
]

TIMESTAMP_STRINGS = [
    "2024-12-20 08:15:02.117",
    "2024-03-10 02:30:00.000",
    "2024-12-31T23:59:59Z",
    "1969-12-31 23:59:59.999",
    "2023-02-29 00:00:00.000",
    "2024-12-20 24:00:00.000",
    "2024-12-20 08:15:02",
    "2024-12-20T08:15:02Z\n",
    "",
    None,
]

FILE_PATHS = [
    "a/2025/01/01/00/events-x-20241231T235000Z-20250101T000000Z-pane-0-00-of-03.json",
    "a/2025/01/01/00/events-x-20241231T235000Z-20250101T000000Z-pane-0-02-of-03.json",
    "elsewhere/events-x-20241231T235000Z-20250101T000000Z-pane-0-7-of-3.json",
    "a/2025/01/01/00/events-x-20241231T235000Z-20250101T000000Z-pane-1-00-of-01.json",
    "a/2025/01/01/00/events-x-20250101T000000Z-20250101T001000Z-pane-0-00-of-01.json",
    "a/2024/12/31/23/trial-20241231T232000Z-20241231T232500Z-pane-0-00-of-00.json",
    "a/2025/01/02/00/20241231T000000Z-20250102T000000Z-pane-0-00-of-12.json",
    "dt=1/ö x+%41:[1]/_odd p+%2F-20241231T230000Z-20241231T233000Z-pane-0-0-of-1.json",
    "a/events-x-20241331T235000Z-20250101T000000Z-pane-0-00-of-01.json",
    "a/Events-x-20241231T235000Z-20250101T000000Z-pane-0-00-of-01.JSON",
    "a/.temp-0/000012",
    "a/.temp-0/events-unfinished",
    "../events-outside",
    "events-folder/readme",
]


def make_event_spec(
    actor_weights: dict[str, float], near: str, miles: float
) -> list[dict]:
    return [
        {"name": "user_id", "class": "foreign-key", "size": 50, "skew": 1.2},
        {"name": "actor", "class": "string", "dist": actor_weights},
        {"name": "ts", "class": "current-time"},
        {"name": "v1", "class": "sin", "period": 24},
        {
            "name": "v4",
            "class": "random-walk",
            "precision": {"class": "gamma", "dof": 2},
        },
        {"name": "v5", "class": "gamma", "alpha": 0.3, "beta": 2},
        {"name": "v6", "class": "random-walk", "mean": 10, "sd": 2},
        {
            "name": "location",
            "class": "zip",
            "near": near,
            "milesFrom": miles,
            "fields": "zip, latitude",
        },
    ]


SPECS = {
    1: json.dumps(
        make_event_spec({"kiosk": 3, 'tü"r': 1, "buoy": 0}, "37.77,-122.41", 1)
    ),
    2: json.dumps(make_event_spec({"buoy": 1}, "51.94, 179.995", 2.5)[::-1]),
    3: json.dumps(
        [
            {"name": "a.b`c", "class": "gamma", "dof": 4},
            {"name": "A.B`C", "class": "random-walk", "s": 2},
        ]
    ),
    4: json.dumps(make_event_spec({"kiosk": 1}, "0,0", 1)),
    5: json.dumps(make_event_spec({}, "37.77,-122.41", 1)),
    6: json.dumps(make_event_spec({"kiosk": 1}, "37.77,-122.41", 1))[:-9],
}


def write(output_dir: Path, without_rows: bool = False) -> str:
    """Write all tables as Parquet files.

    If ``without_rows`` is set, only the reference tables (specs and postal areas) are populated.
    """
    rng = Random(7)
    deliveries = _make_deliveries(rng)
    reference_tables = {
        "record_specs": [
            {"spec_id": key, "spec_name": f"spec{key}", "spec_json": text}
            for key, text in SPECS.items()
        ],
        "postal_areas": [
            dict(zip(("zip", "latitude", "longitude"), area)) for area in AREAS
        ],
    }
    data_tables = {
        "producers": _make_producers(),
        "ticks": _make_ticks(rng),
        "topic_messages": deliveries,
        "file_lines": _make_file_lines(rng, deliveries),
        "raw_events": _make_raw_events(rng),
        "totals_log": _make_totals_log(rng),
        "events": _make_events(rng),
    }
    for name, rows in (reference_tables | data_tables).items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        if name == "producers":
            table = table.drop_columns("num_shards").append_column(
                "num_shards", table["num_shards"].cast(pa.int32())
            )
        pq.write_table(
            table[:0] if without_rows and name in data_tables else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_skewed_key(rng: Random, max_key: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randint(1, max_key)


def _maybe_replace(rng: Random, value: object, *replacements: object) -> object:
    return rng.choice(replacements) if rng.random() < 0.08 else value


def _make_producers() -> list[dict]:
    configs = [
        (1, 7, 300, None, None, None, None, None),
        (2, 3, 5, "7m", 12, "NEWS-YYYY-", ".S", "P_W_S_of_NNN"),
        (3, 1, None, "090s", 1, "", None, ""),
        (4, 0, 10, "2h", 2, "x", ".json", "SSWWxNSN"),
        (5, -2, -5, "0s", 1, None, None, None),
        (6, 1000, 1, "10M", 1, None, None, None),
        (99, 2, 0, "5m\n", 1, None, None, None),
        (1, 2, 2, "1m", 0, None, None, None),
    ]
    columns = ("spec_id", "qps", "run_seconds", "window_duration", "num_shards")
    columns += ("filename_prefix", "filename_suffix", "shard_template")
    common = {
        "start_time": at(minutes=-4, microseconds=999_700),
        "output_directory": "SUMMARY/YYYYY/DD/HH",
    }
    return [
        {"producer_id": index, **common, **dict(zip(columns, values))}
        for index, values in enumerate(configs)
    ]


def _make_ticks(rng: Random) -> list[dict]:
    tick_ids = [*rng.sample(range(-50, 5_000), ROWS), 2**62 + 1]
    return [
        {
            "tick_id": tick_id,
            "producer_id": _random_skewed_key(rng, 8),
            "tick_time": at(
                seconds=5 * (_random_skewed_key(rng, 160) - 80),
                microseconds=_maybe_replace(rng, 0, 1, -1, 999_700),
            ),
        }
        for tick_id in tick_ids
    ]


def _make_deliveries(rng: Random) -> list[dict]:
    def make_valid_payload() -> str:
        event = {
            "user_id": _random_skewed_key(rng, 40),
            "actor": rng.choice(["kiosk", "buoy"]),
            "ts": "2025-01-01 00:00:00.000",
        }
        event |= {
            "v1": rng.choice([-3, -1.5, 0.1, 0.2, 1.5, 2.7]),
            "v2": 0.5,
            "v3": 1,
            "v4": -2.5,
        }
        event |= {
            "v5": rng.expovariate(1),
            "v6": 3e-7,
            "location": {"latitude": "1", "longitude": "2", "zip": "3"},
        }
        return json.dumps(event, separators=rng.choice([(",", ":"), (", ", ": ")]))

    deliveries = []
    for delivery_id, payload in enumerate(
        [*EDGE_CASE_PAYLOADS * 3, *(make_valid_payload() for _ in range(ROWS))]
    ):
        publish_minute = 5 * rng.randrange(-576, 576, 12)
        delay_minutes = rng.choice(
            [0, 0, 0.01, 1, 5, 60, 1440, 1444.99, 1445, 3000, -7]
        )
        deliveries.append(
            {
                "delivery_id": delivery_id * 7 % 1009,
                "message_id": ROWS - 100 + _random_skewed_key(rng, 600),
                "producer_id": _maybe_replace(rng, _random_skewed_key(rng, 5), None),
                "publish_time": at(minutes=publish_minute),
                "delivery_time": at(minutes=publish_minute + delay_minutes),
                "payload": payload,
            }
        )
    return deliveries


def _make_file_lines(rng: Random, deliveries: list[dict]) -> list[dict]:
    payloads = [
        row["payload"]
        for row in deliveries
        if row["payload"] is not None and "\n" not in row["payload"]
    ]
    edge_cases = ["\ufeffled by a byte order mark", "", " padded\t", "温度\u2028", ""]
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "modified_time": at(seconds=i - 2.5),
        }
        for i, path in enumerate(FILE_PATHS)
        for line_no, text in enumerate(
            edge_cases[i % 3 :] + rng.choices(payloads, k=200 if i == 0 else 25),
            start=1,
        )
    ]


def _make_raw_events(rng: Random) -> list[dict]:
    minutes = sorted(rng.randrange(-9 * 1440, 0, 15) for _ in range(2 * ROWS))
    counts, positions, events = {}, {}, []
    for message_id, minute in enumerate(minutes, start=-ROWS):
        producer = _random_skewed_key(rng, 11)
        counts[producer] = counts.get(producer, -1) + 1
        steps = (rng.gauss(), rng.gauss(0, producer + 1))
        steps += (math.tan(math.pi * rng.random()), rng.gauss(50 * producer))
        steps = (1.0,) * 4 if producer == 3 else steps
        positions[producer] = v2, v3, v4, v6 = [
            sum(pair) for pair in zip(positions.get(producer, (0,) * 4), steps)
        ]
        v1 = (
            0.0
            if producer == 3
            else round(
                2 * math.sin(math.tau * counts[producer] / (4 + 4 * (producer % 3))), 3
            )
        )
        v5 = (
            2.0
            if producer == 3
            else _maybe_replace(rng, rng.gammavariate(0.2 + producer, 2), 0.0, -1.0)
        )
        measures = dict(
            zip(("v1", "v2", "v3", "v4", "v5", "v6"), (v1, v2, v3, v4, v5, v6))
        )
        if producer != 3:
            measures = {
                name: _maybe_replace(rng, v, None, math.nan, math.inf, -math.inf)
                for name, v in measures.items()
            }
        zip_code, latitude, longitude = rng.choice(LOCATIONS)
        event = {
            "message_id": message_id,
            "producer_id": None if producer == 11 else producer,
            "publish_time": at(minutes=minute),
            "ts": rng.choice(TIMESTAMP_STRINGS),
            "user_id": _maybe_replace(
                rng, _random_skewed_key(rng, 60), None, 2**53 + 1, -3
            ),
            "actor": _maybe_replace(
                rng,
                "kiosk" if producer < 6 else "buoy",
                None,
                "kiosk ",
                "Kiosk",
                "7",
                'tü"r\n',
            ),
            "location": _maybe_replace(
                rng,
                {"longitude": longitude, "latitude": latitude, "zip": zip_code},
                None,
            ),
        }
        events += [event | measures] * (
            ROWS if message_id == 5 else _maybe_replace(rng, 1, 2)
        )
    return events


def _make_totals_log(rng: Random) -> list[dict]:
    rows = [
        {
            "user_id": _maybe_replace(
                rng, str(_random_skewed_key(rng, 30)), "007", "", "guest-1", "-3"
            ),
            "v1_total": float(rng.randint(-3, 3)),
            "ts": at(minutes=rng.randrange(-8 * 1440, -1440, 180)),
            "launch_id": rng.choice([1, 1, 2, 5]),
            "batch_id": batch_id,
        }
        for batch_id in range(ROWS)
    ]
    return rows + rng.choices(rows, k=50) + rows[:1] * 300


def _make_events(rng: Random) -> list[dict]:
    return [
        {
            "event_id": index // 2,
            "ts": _maybe_replace(rng, at(seconds=index).replace(tzinfo=None), None),
            "user_id": _maybe_replace(rng, _random_skewed_key(rng, 9), None, 2**53 + 1),
            "event_type": _maybe_replace(rng, "click", None),
            "value": _maybe_replace(
                rng, rng.random(), None, math.nan, -math.inf, 1e-300
            ),
        }
        for index in range(ROWS)
    ]
