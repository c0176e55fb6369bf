"""Small input tables that cover edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

from geoevents.functions.categories import KNOWN_CATEGORIES
from tests.support import record

EDGE_CASE_CATEGORIES = [
    None,
    "",
    "Caves",
    "caves ",
    "höhlen",
    "\U0001f30b",
    "～",
    "All Categories",
    "null",
]
EDGE_CASE_COORDINATES = [
    *(
        None,
        "",
        "None",
        "nan",
        "NaN",
        "inf",
        "-Infinity",
        "41,275",
        "12.5N",
        "1.5d",
        "2f",
        "0x1p3",
        "1_0",
        "١٢",
        ".",
    ),
    *(
        "-0.0",
        "0",
        "+.5",
        "5.",
        " 47 ",
        "\t47.0\n",
        "\x0b47",
        "47\x00",
        "4.7e1",
        "1e-7",
        "1e400",
        "-1e-400",
        "e5",
    ),
    *(
        "0.6",
        "-0.2",
        "90",
        "-90",
        "180",
        "-180",
        "90.0001",
        "999999.9",
        "1e6",
        "-999999.99999999995",
        "0.00005",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2000",
        "2000-02",
        "2000-13",
        "2000-02-29",
        "1900-02-29",
        "2000-13-45",
        "2000-00-10",
        "unknown",
    ),
    *(
        "1000-01-01",
        "0999-12-31",
        "2100-12-31",
        "2101-01-01",
        "0000-01-01",
        "1582-10-10",
        "1500-02-29",
        "1969-12-31",
    ),
    *(
        "2000-01-01\n",
        " 2000-01-01",
        "2000-1-1",
        "2000-01-01T25:61:00",
        "2000-01-01 10:00",
        "2/29/2001",
        "12/3/1999",
    ),
    *("٢٠٠٠-٠١-٠١", "1950-01-01", "1949-12-31", "2025-12-31", "2026-01-01"),
]

# On the equator, on both sides of the antimeridian, near each pole, and at a typical mid-latitude location.
TOWNS = [
    (0.0, 0.0),
    (-17.0, 179.99),
    (-17.0, -179.99),
    (89.95, 30.0),
    (-89.99, -100.0),
    (47.6, -120.8),
]

START = datetime(2026, 1, 1, 22, tzinfo=UTC)

VALID_FILES = [
    "[]",
    " \r\n\t[ ] \n",
    "[{}]",
    '[{"category": "caves", "latitude": 47.50, "longitude": -1e2, "name": "a", "description": "b", "date": null}]',
    '[{"latitude": null, "longitude": " 7 ", "Name": "miscased", "extra": {"name": "nested", "deep": [1]}}]',
    '[{"latitude": NaN, "longitude": -Infinity, "name": Infinity, "date": 20000101}]',
    '[{"name": "\\"NaN\\"", "description": "NaN, -Infinity", "latitude": NaN}]',
    '[{"name": "first", "name": "last", "category": "x", "category": null}]',
    '[{"category": true, "name": ["a",1], "description": {"k":null}, "latitude": false, "longitude": [1]}]',
    '[{"n\\u0061me": "h\\u00f6hle \\ud83c\\udf0b \\"quoted\\" ]} INF +Infinity", "description": "two\\nlines"}]',
    '[{"latitude": 12345678901234567890123, "longitude": -0.0, "": "empty key"}]',
]
INVALID_FILES = [
    *(
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "{}",
        '{"name": "a"}\n{"name": "b"}',
        '[{"name": "cut',
        '[{"name": "a"}',
    ),
    *(
        "[{},]",
        "[,{}]",
        '[{"a": 1,}]',
        "[{}, 1]",
        "[{}, null]",
        '[{}, ""]',
        "[[{}]]",
        "[{}] x",
        "[{}][{}]",
    ),
    *(
        "[{}]]",
        "[{'a': 1}]",
        "[{a: 1}]",
        '[{"a": 01}]',
        '[{"a": +1}]',
        '[{"a": nan}]',
        '[{"a": INF}]',
        '[{"a": .5}]',
    ),
    *(
        '[{"a": +Infinity}]',
        '[{"a": "raw\nbreak"}]',
        '[{"a": "\\q"}]',
        "[{}] // note",
        "\ufeff[{}]",
        "[{} {}]",
    ),
    *(
        "[{}],[{}]",
        "[{NaN : 1}]",
        "[NaN]",
        '[{"a": -NaN}]',
        '[{"a": NaNNaN}]',
        '[{}]], "parts": [[{}]',
    ),
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    places = _generate_records(rng, 900)
    places += [
        record("tornadoes", text, "47", date="2001-05-01")
        for text in EDGE_CASE_COORDINATES
    ]
    places += [record("ufo_sightings", "0.6", text) for text in EDGE_CASE_COORDINATES]
    places += [record("earthquakes", date=text) for text in EDGE_CASE_DATES]
    places += [record("caves", longitude, latitude) for latitude, longitude in TOWNS]
    places += [
        {**row, "description": rng.choice([None, "", "retold"])}
        for row in rng.sample(places, 80)
    ]
    return {
        "raw_places": places,
        "prior_places": rng.choices(places, k=600) + _generate_records(rng, 60),
        "place_feed": _generate_feed(rng, places),
        "place_corrections": _generate_corrections(rng, places),
        "assessed_sites": _generate_sites(rng),
        "territories": _generate_territories(rng),
        "source_files": _generate_release_files(places),
    }


def random_point_near_town(
    rng: random.Random, stddev_degrees: float
) -> tuple[float, float]:
    """Return a valid (latitude, longitude) pair roughly ``stddev_degrees`` from a random town."""
    latitude, longitude = rng.choice(TOWNS)
    latitude = max(-90.0, min(90.0, rng.gauss(latitude, stddev_degrees)))
    longitude = (
        rng.uniform(-180, 180)
        if abs(latitude) > 89.9
        else rng.gauss(longitude, stddev_degrees)
    )
    return round(latitude, 5), round((longitude + 180) % 360 - 180, 5)


def _random_position(rng: random.Random) -> tuple:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_COORDINATES), rng.choice(EDGE_CASE_COORDINATES)
    return random_point_near_town(rng, rng.choice([0, 0.004, 0.15]))


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        latitude, longitude = _random_position(rng)
        is_storm = isinstance(latitude, float) and latitude < 0 and rng.random() < 0.5
        categories = (
            ["tornadoes", "storm_events"]
            if is_storm
            else [*KNOWN_CATEGORIES * 4, *EDGE_CASE_CATEGORIES]
        )
        day = date(
            rng.choice([1951, 1969, 2000, 2003, 2017, 2024]), 12, 20
        ) + timedelta(rng.randrange(24))
        event_date = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else day
        name = rng.choice([None, "", "a", "b"])
        description = rng.choice([None, "", " ", "pale light", "洞窟"])
        rows.append(
            record(
                rng.choice(categories),
                latitude,
                longitude,
                name,
                description,
                event_date,
            )
        )
    return rows


def _random_timestamp(rng: random.Random, hours: int) -> datetime:
    """Return a timestamp on a half-hour boundary, so exact one-hour gaps occur, occasionally plus one microsecond."""
    return START + timedelta(
        minutes=30 * rng.randrange(2 * hours), microseconds=rng.choice([0, 0, 0, 1])
    )


def _simulate_deliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    deliveries = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(deliveries)
    return deliveries


def _generate_feed(rng: random.Random, places: list[dict]) -> list[dict]:
    messages = []
    for index, row in enumerate(_generate_records(rng, 300) + rng.sample(places, 40)):
        received_at = _random_timestamp(rng, 20)
        delay = rng.choice([None, -5, 0, 60, 60.0001, 600])
        reported_at = None if delay is None else received_at - timedelta(minutes=delay)
        messages.append(
            {
                **row,
                "message_id": index - 5,
                "reported_at": reported_at,
                "received_at": received_at,
            }
        )
    return _simulate_deliveries(rng, messages)


def _generate_corrections(rng: random.Random, places: list[dict]) -> list[dict]:
    targets = rng.sample(places, 30) + _generate_records(rng, 5)
    targets += [
        record("tornadoes", text, "47.00", date="2001-05-01")
        for text in ("47", "0.0", "none")
    ]
    change_kinds = ["upsert"] * 5 + ["delete"] * 3 + [None, "UPSERT"]
    corrections = [
        {
            **rng.choice(targets),
            "description": rng.choice([None, f"version {correction_id}"]),
            "correction_id": correction_id,
            "issued_at": _random_timestamp(rng, 2),
            "change_kind": rng.choice(change_kinds),
        }
        for correction_id in range(150)
    ]
    return _simulate_deliveries(rng, corrections)


def _generate_sites(rng: random.Random) -> list[dict]:
    positions = [_random_position(rng) for _ in range(120)] + [
        (-47.6, 59.2),
        (90, 0),
        (20, 100),
        (1, None),
    ] * 3
    return [
        record(
            latitude=latitude,
            longitude=longitude,
            site_id=site_id,
            portfolio_id=rng.choice([None, 1, 1, 2, 100 + site_id]),
            purpose=("insurance", "tourism", rng.choice([None, "Tourism", "research"]))[
                site_id % 3
            ],
            insured_value=rng.choice([None, 0, -50, 50, 10**15]),
        )
        for site_id, (latitude, longitude) in enumerate(positions)
    ]


def _generate_territories(rng: random.Random) -> list[dict]:
    square = [
        (-0.123456, -0.123456),
        (-0.123456, 0.234567),
        (0.234567, 0.234567),
        (0.234567, -0.123456),
    ]
    world_box = [
        (-89.123456, -179.999999),
        (-89.123456, 179.999999),
        (89.987654, 179.999999),
        (89.987654, -179.999999),
    ]
    random_rings = [
        [(rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 0.5)) for _ in range(size)]
        for size in (3, 5, 9, 40)
    ]
    valid_rings = [
        square,
        square[::-1],
        square + square[:1],
        square * 2,
        world_box,
        [(5, 5)] * 3,
        *random_rings,
    ]
    invalid_rings = [
        [],
        square[:2],
        [*square, (None, 1.0)],
        [*square, (91.0, 0.0)],
        [*square, (float("nan"), 0.0)],
    ]
    rings = [
        [dict(zip(("latitude", "longitude"), vertex)) for vertex in ring]
        for ring in valid_rings + invalid_rings
    ]
    rings += [None, [*rings[0], None]]
    return [
        {
            "territory_id": territory_id,
            "territory_name": rng.choice([None, "Vale"]),
            "boundary": ring,
        }
        for territory_id, ring in enumerate(rings)
    ]


def _generate_release_files(places: list[dict]) -> list[dict]:
    releases = {
        -1: ["[{}", "[{}]"],
        2: [json.dumps(places[:20])] * 2,
        3: ["[]"],
        10: [*VALID_FILES, json.dumps(places[:300], indent=1, ensure_ascii=False)],
        11: [json.dumps(places[:5]), ""],
        12: INVALID_FILES,
    }
    contents = [
        (release_no, content)
        for release_no, texts in releases.items()
        for content in texts
    ]
    return [
        {
            "file_id": file_id,
            "release_no": release_no,
            "delivered_at": START - timedelta(file_id),
            "content": content,
        }
        for file_id, (release_no, content) in enumerate(contents)
    ]
