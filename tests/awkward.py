"""Small tables covering the edge cases that the jobs must handle. All data is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.tools import timestamp_at, point, post, status, nth_window_end

TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "A  b ",
    " leading",
    "a\nb\tc\vd\fe\rf",
    "trailing line end\n",
    "no\u00a0break wide\u3000space zero\u200bwidth next\u0085line\u0085",
    "ПРИВЕТ привет Éa e\u0301a",
    '"quoted" back\\slash &amp;',
    "#Tag #tag, #tag_2! ##double x#inner # #\u0301mark #ホー #٣",
    "😀 \uffff \ue000 z",
    "echo echo echo echo echo echo echo",
    "long " * 1500 + "end",
    "w" * 3000,
]
WORDS = [
    "sun",
    "Sun",
    "rain",
    "photo",
    "look",
    "#view",
    "#Food",
    "at",
    "the",
    "😀",
    "ухо",
    "ねこ",
]

INVALID_POINTS = [
    None,
    point(None, None),
    point(None, 3.0),
    point(3.0, None),
    point(math.nan, 3.0),
    point(3.0, math.nan),
    point(math.inf, -math.inf),
    point(1e300, 0.0),
    point(math.nextafter(90, 91), 0.0),
    point(0.0, math.nextafter(-180, -181)),
]
BOUNDARY_POINTS = [
    point(latitude, longitude)
    for latitude in (-90.0, -5e-324, 0.0, math.nextafter(45, 0), 45.0, 90.0)
    for longitude in (-180.0, -1e-20, 0.0, 180.0)
]

BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
TIMES = [
    None,
    BEFORE_1970,
    timestamp_at(0),
    timestamp_at(-1e-6),
    timestamp_at(299.999999),
    timestamp_at(300),
    timestamp_at(86_400),
    timestamp_at(3 * 86_400),
]

MAX_ID = 2**63 - 1


def _random_text(rng: random.Random) -> str | None:
    return (
        rng.choice(TEXTS)
        if rng.random() < 0.3
        else " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))
    )


def _location(rng: random.Random) -> dict | None:
    clustered_point = point(rng.gauss(0, 0.06), rng.gauss(45, 0.06))
    return rng.choices(
        [rng.choice(INVALID_POINTS), rng.choice(BOUNDARY_POINTS), clustered_point],
        [1, 4, 5],
    )[0]


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        rng.choice(TIMES) if rng.random() < 0.6 else timestamp_at(rng.randrange(3_000))
    )


def _generate_posts(rng: random.Random) -> list[dict]:
    posts = [
        post(
            rng.choice(
                [rng.randrange(300), MAX_ID - rng.randrange(50), -rng.randrange(50)]
            ),
            _random_text(rng),
            user_id=rng.choice([rng.randrange(25), MAX_ID, -1]),
            location=_location(rng),
            has_media=rng.random() < 0.4,
            ts=_random_timestamp(rng),
        )
        for _ in range(600)
    ]
    duplicate_post = post(
        7, "the same again", user_id=3, location=point(10.0, 10.0), ts=timestamp_at(60)
    )
    return (
        posts
        + [duplicate_post] * 150
        + [duplicate_post | {"id": 1_000 + i} for i in range(150)]
    )


def _generate_archived_posts(rng: random.Random, posts: list[dict]) -> list[dict]:
    overrides = [
        {},
        {},
        {"text": "edited"},
        {"location": None},
        {"id": 5_000},
        {"id": 5_001},
        {"id": -MAX_ID},
    ]
    window_ends = [
        -300_000,
        0,
        nth_window_end(1),
        nth_window_end(2),
        nth_window_end(2) + 300_001,
        nth_window_end(9),
        nth_window_end(10),
    ]
    by_key = {}
    for original in rng.choices(posts, k=150):
        row = (
            original
            | rng.choice(overrides)
            | {"window_end_ms": rng.choice(window_ends)}
        )
        use_null_ts = row["window_end_ms"] in (-300_000, nth_window_end(9))
        by_key[row["id"], row["window_end_ms"]] = row | (
            {"ts": None} if use_null_ts else {}
        )
    rows = list(by_key.values())
    return rows + rng.choices(rows, k=40)


def _generate_statuses(rng: random.Random) -> list[dict]:
    attachments = [None, [], [None], [{"id": None}], [{"id": 1}, {"id": 2}]]
    by_key = {}
    for _ in range(300):
        key = rng.randrange(200), rng.choice(
            [0, 300, 360, 360.000001, 90_000, rng.randrange(3_000)]
        )
        fields = {
            "geo_location": _location(rng),
            "media_entities": rng.choice(attachments),
            "ts": _random_timestamp(rng),
        }
        by_key[key] = status(
            *key, _random_text(rng), user_id=rng.randrange(9), **fields
        )
    rows = list(by_key.values())
    return rows + rng.choices(rows, k=30) + [rows[0]] * 150


def _generate_feed_lines(statuses: list[dict]) -> list[dict]:
    def is_json_compliant(location: dict | None) -> bool:
        return all(
            value is None or math.isfinite(value) for value in (location or {}).values()
        )

    payloads = [
        json.dumps(
            {
                "id": row["id"],
                "user": {"id": row["user_id"]},
                "text": row["text"],
                "geoLocation": row["geo_location"],
                "mediaEntities": row["media_entities"],
                "ts": row["ts"] and row["ts"].isoformat(),
            }
        )
        for row in statuses
        if is_json_compliant(row["geo_location"])
    ]
    payloads += [
        "",
        " \t",
        '{"limit":{"track":3}}',
        '{"delete":null}',
        "null",
        "[]",
        "7",
        payloads[0][:-1],
    ]
    return [
        {
            "line_id": line_id,
            "received_at": timestamp_at(0) + timedelta(seconds=2 * line_id),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]


def generate_tables() -> dict[str, list[dict]]:
    """Generate the rows of all four tables deterministically."""
    rng = random.Random(1)
    posts = _generate_posts(rng)
    statuses = _generate_statuses(rng)
    return {
        "posts": posts,
        "archived_posts": _generate_archived_posts(rng, posts),
        "statuses": statuses,
        "feed_lines": _generate_feed_lines(statuses),
    }
