"""Small test tables of edge-case rows. All records, including the malformed JSON, are
synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from propensity.delivery.tables import SCHEMAS

Rows = list[dict]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "\ttab",
    "# not a comment",
    "null",
    "\\N",
    "NaN",
    "name",
    "Ünï 食堂 👍",
]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2018-12-31 23:59:59",
    "2019-01-01 00:00:00",
    " 2019-01-01 00:00:00",
    "  2019-12-31 23:59:59 ",
    "2020-01-01 00:00:00",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "2020-02-29 12:00:00",
    "2019-02-29 12:00:00",
    "2019-06-01 24:00:00",
    "2019-06-01 10:00:60",
    "0000-00-00 00:00:00",
    "2019-06-01",
    "2019-06-01T10:00:00",
    "2019-6-1 1:2:3",
    "2019-06-01 10:00:00.5",
    "2019-06-01 10:00:00\n",
    "\t2019-06-01 10:00:00",
    "9999-12-31 23:59:59",
]

_BUSINESSES = [f"b{i}" for i in range(110)] + ["B0", "b0 ", "é"]
_USERS = [f"u{i}" for i in range(60)] + ["U1"]
# The last two sort differently by code point and by UTF-16 code unit.
_CITIES = [None, "", "unknown", "Oakby", "oakby", "Oakby ", "Ås", "Ås", "Ａ", "😀"]
_LATITUDES = [None, math.nan, 0.0, 25.0, 52.0, 52.01]
_STATES = [None, "", "AZ", "az", "NV", "N.V"]
_CATEGORIES = [
    None,
    "",
    ",",
    " Pizza",
    "pizza",
    "Pizza,",
    "Bars, Pizza, Bars",
    "Local Services",
]
_FLAGS = ["TRUE"] * 5 + ["FALSE"] * 7 + [None, "", "true", "TRUE ", "maybe"]
_SENTENCES = [
    None,
    "",
    "The PIZZA, the pizza!",
    "Don't miss table 4b",
    "café or café?",
    "Очень вкусно 👍",
    "a b c\nsoup_of_the_day",
]
_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "export interrupted",
    "null",
    "42",
    '[{"business_id": "b1"}]',
    '{"business_id": "b1", "date": "2019-05-05 10:00',
    '{"business_id": "b1"} trailing',
    '{"business_id": "b1"}{"business_id": "b2"}',
    "{'business_id': 'b1'}",
]


def _business(rng: random.Random, business_id: str | None) -> dict:
    return {
        "business_id": business_id,
        "name": rng.choice(EDGE_CASE_TEXTS),
        "city": rng.choice(_CITIES),
        "state": rng.choice(_STATES),
        "latitude": rng.choice(_LATITUDES + [rng.uniform(25, 52)] * 12),
        "longitude": rng.choice(
            [None, math.nan, -130.0, -65.0, -80.1, rng.uniform(-131, -64)]
        ),
        "stars": rng.choice([None, math.nan] + [1.0, 2.5, 3.0, 4.5, 5.0] * 3),
        "review_count": rng.choice([None, 2**31] + [3, 20, 20, 40, 65, 66, 900] * 3),
        "is_open": rng.choice([None] + [0, 1, 1] * 5),
        "categories": rng.choice(_CATEGORIES + ["Pizza, Bars"] * 6),
        "attributes_wifi": rng.choice([None, "", "None", "free"]),
    }


def _activity(rng: random.Random) -> dict:
    event_time = dt.datetime(2018, 1, 1) + dt.timedelta(
        seconds=rng.randrange(75_000_000)
    )
    return {
        "business_id": (
            "b0" if rng.random() < 1 / 3 else rng.choice([*_BUSINESSES, None, "ghost"])
        ),
        "user_id": "u0" if rng.random() < 1 / 3 else rng.choice([*_USERS, None, None]),
        "date": rng.choice(EDGE_CASE_DATES) if rng.random() < 0.25 else str(event_time),
        "compliment_count": rng.choice([None, None, 0, 1, 2**30]),
        "stars": rng.choice([None, 1.0, 2.0, 3.5, 4, 5]),
        "useful": rng.choice([None, -1, 0, 7]),
        "funny": rng.choice([None, 0, 1]),
        "cool": rng.choice([0, 2]),
        "text": rng.choice(_SENTENCES),
    }


def _report(rng: random.Random) -> dict:
    return {
        "business_id": rng.choice([*_BUSINESSES, None, "ghost"]),
        "delivery_or_takeout": rng.choice(_FLAGS),
        "banner": "FALSE",
    }


def _to_raw_record(rng: random.Random, record: dict) -> dict:
    """Convert to raw field names, drop NaN values and a few random fields, and shuffle the order."""
    raw_names = {
        "delivery_or_takeout": "delivery or takeout",
        "attributes_wifi": "attributes.wifi",
    }
    fields = [
        (raw_names.get(name, name), value)
        for name, value in record.items()
        if rng.random() > 0.04 and not (isinstance(value, float) and math.isnan(value))
    ]
    rng.shuffle(fields)
    return dict(fields)


def _random_received_at(rng: random.Random) -> dt.datetime:
    return dt.datetime(2020, 1, 2) + dt.timedelta(seconds=rng.choice([0, 0, 1, 3600]))


def _feed(rng: random.Random) -> Rows:
    lines = list(
        itertools.product(["checkin", "review", "lockdown", "photo"], _MALFORMED_LINES)
    )
    for _ in range(700):
        source = rng.choice(["checkin", "tip", "review", "review", "lockdown", "photo"])
        record = _report(rng) if source == "lockdown" else _activity(rng)
        if source == "review":
            record["review_id"] = rng.choice(
                [None] + [f"r{rng.randrange(-30, 120)}"] * 20
            )
        schema_drift = rng.choice(
            [{}] * 30
            + [
                {"useful": "n/a"},
                {"useful": 1.0},
                {"stars": "4"},
                {"compliment_count": True},
            ]
            + [
                {"text": 12},
                {"app": {"build": 3}},
                {"app": [1]},
                {"seen": False},
                {"void": None},
            ]
        )
        payload = json.dumps(
            _to_raw_record(rng, record) | schema_drift, ensure_ascii=rng.random() < 0.5
        )
        lines += [(source, payload)] * rng.choice([1] * 9 + [2])
    rng.shuffle(lines)
    return [
        {
            "line_id": line_id,
            "source": source,
            "received_at": _random_received_at(rng),
            "payload": payload,
        }
        for line_id, (source, payload) in enumerate(lines)
    ]


def _business_files(rng: random.Random) -> Rows:
    def make_record() -> dict:
        business_id = rng.choice([*_BUSINESSES[:8], "new1", "new2", None])
        return _to_raw_record(rng, _business(rng, business_id))

    valid_json = json.dumps(make_record())
    bodies = [
        json.dumps([make_record() for _ in range(size)], indent=2)
        for size in (0, 1, 5, 9, 9)
    ]
    bodies += [
        valid_json,
        f"\n {valid_json}\n",
        "",
        "null",
        f"[{valid_json}, {valid_json[:20]}",
        f"{valid_json}, {valid_json}",
    ]
    bodies += [f"[{valid_json}, null]", f"[{valid_json}, 7]"]
    bodies += [f'[{valid_json}, {{"review_count": 1.5}}]', f"[{valid_json}] x"]
    return [
        {"file_id": file_id, "received_at": _random_received_at(rng), "body": body}
        for file_id, body in enumerate(bodies)
    ]


def build(seed: int = 7) -> dict[str, Rows]:
    """Build all ten tables. Hot keys ``b0`` (business) and ``u0`` (user) each get a third of the activity."""
    rng = random.Random(seed)
    checkins = [_activity(rng) for _ in range(900)]
    rules = [
        (5, "Pizza", "Food&Beverage"),
        (2, "Bars", "Nightlife"),
        (9, "", "Unheard of"),
    ]
    rules += [
        (4, "Local Services", "Health"),
        (3, "Local Services", "Beauty and lifestyle"),
    ]
    return {
        "business": [_business(rng, business_id) for business_id in _BUSINESSES],
        "checkin": checkins + checkins[:40],
        "tip": [_activity(rng) for _ in range(700)],
        "review": [_activity(rng) | {"review_id": f"r{i}"} for i in range(600)],
        "reviewer": [
            {
                "user_id": user,
                "fans": rng.choice([None, 0, 9]),
                "average_stars": rng.uniform(1, 5),
            }
            for user in _USERS[:50]
        ],
        "lockdown": [_report(rng) for _ in range(260)],
        "feed_line": _feed(rng),
        "business_file": _business_files(rng),
        "category_bucket": [
            dict(zip(("rule_id", "category", "bucket"), rule)) for rule in rules
        ],
        "stop_word": [{"word": word} for word in ("the", "or", "of", "don")],
    }


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Atomically write `rows` to one Parquet file, keeping only the columns in the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), temp_path
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table to `data_dir`. Tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
