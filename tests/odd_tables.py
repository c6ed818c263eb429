"""Small synthetic test tables with a high proportion of edge cases and malformed rows."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from functools import cache

from tests.support import START, to_datetime

DEVICES = ["cam-1"] * 5 + [
    "cam-2",
    "CAM-1",
    "cam-2 ",
    "\tcam-2",
    "b\tc",
    "c",
    "東口",
    "",
    "*",
    "41",
]
IDS = (
    ["hot"] * 8
    + [f"v{i}" for i in range(24)]
    + [None, "null", "", "a\tb", "a", "did:x", "é\n"]
)
ORGS = ["root", "a", "b", "leaf", "loop-1", "self", "orphan", "unlisted", "", None]

# Offsets start just below block and word boundaries, and one partition's offsets exceed 2^32.
PARTITIONS = {
    ("main", 0): (2**20 - 600, 1_300),
    ("main", 1): (0, 250),
    ("main", 7): (2**33 - 70, 200),
    ("annex", 0): (63, 150),
}

MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "123",
    '"text"',
    "[{}]",
    "{bad",
    '{"cameraId":"c',
    "{}",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "unset",
    " 5 ",
    "1.5",
    f"+{START}",
    -86_401,
    2**63,
    9 * 10**12,
    946_684_800,
]
EDGE_CASE_FACES = [
    None,
    3,
    "none",
    "",
    [3],
    [[]],
    [None],
    [{}],
    [{"vids": "v1"}],
    {"vids": ["v2"]},
]
EDGE_CASE_OFFSETS = [None, "", " 5", "5.0", "-3", "+70", "9" * 20, str(2**63 - 1)]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return rows in random order for every table except ``wire_messages``."""
    rng = random.Random(7)
    messages = _generate_messages(rng)
    tables = {
        "capture_messages": messages,
        "offset_commits": _generate_commits(rng, messages),
        "erasure_requests": [
            (i, entity_id, to_datetime(START))
            for i, entity_id in enumerate(["a", "", None, "?"])
        ],
        "capture_archive": _generate_archive(rng),
        "device_registry": [
            ("cam-1", "leaf", "m", "America/New_York"),
            ("cam-2", "a", None, "Australia/Lord_Howe"),
            ("Cam-2", None, "m", "+08:00"),
            ("c", "*", "m", "CST"),
            ("東口", "unlisted", "m", "Local/Unset"),
            ("", "a", "m", None),
            ("never", "root", "m", "UTC"),
        ],
        "org_units": [
            ("root", None, "Root"),
            ("a", "root", "Twin"),
            ("b", "root", "Twin"),
            ("leaf", "a", None),
            ("loop-1", "loop-2", "Loop"),
            ("loop-2", "loop-1", "Loop"),
            ("self", "self", "Self"),
            ("orphan", "unlisted", "Orphan"),
            ("idle", "b", "Idle"),
        ],
        "device_inspections": [
            (i, rng.choice(DEVICES), date(2024, 12, 22) + timedelta(i % 16), is_faulty)
            for i, is_faulty in enumerate(rng.choices([True, False, False, None], k=60))
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_faces(rng: random.Random) -> list[dict | None]:
    faces = [
        {"vids": rng.choices(IDS, k=rng.randrange(4))} for _ in range(rng.randrange(4))
    ]
    return faces + rng.choice([[], [], [], [], [None], [{"vids": None}]])


def _generate_payload(rng: random.Random, arrival_time: int) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    capture_time = arrival_time - rng.choice(
        [0, 1, 2, 300, -200, 4_000, 30_000, 200_000, 366 * 86_400]
    )
    faces = _generate_faces(rng)
    body = {
        "cameraId": rng.choice([*DEVICES, 41, None]),
        "captureTime": rng.choice(
            [capture_time] * 7
            + [str(capture_time), capture_time * 1000, rng.choice(EDGE_CASE_TIMES)]
        ),
        "orgIds": rng.choice(
            [rng.choices(ORGS, k=2)] * 5 + ["a,,b,a", '["a","b"]', [7], 7, None]
        ),
        "captureFaces": rng.choice(
            [faces] * 8 + [json.dumps(faces), rng.choice(EDGE_CASE_FACES)]
        ),
        "relay": rng.choice([{"cameraId": "hub"}, True, "true", "7", 7, None, "it's"]),
    }
    payload = json.dumps(
        {name: value for name, value in body.items() if rng.random() > 0.04}
    )
    with_duplicate_keys = (
        '{"cameraId": [], "captureTime": null, ' + payload[1:]
        if len(payload) > 2
        else payload
    )
    return rng.choice(
        [payload] * 12 + [f"{payload} eof", f"\n {payload}", with_duplicate_keys]
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for (topic, partition), (offset, count) in PARTITIONS.items():
        arrival_time = START
        for _ in range(count):
            arrival_time += rng.choice(
                [0] * 30 + [0.004, 1, 10, 150, 300, 301, 900, -40, 25_000]
            )
            is_resent = rows and rng.random() < 0.05
            payload = (
                rng.choice(rows)[4]
                if is_resent
                else _generate_payload(rng, int(arrival_time))
            )
            row = (
                topic,
                partition,
                offset,
                rng.choice([*DEVICES, None]),
                payload,
                to_datetime(arrival_time),
            )
            rows += [row] * rng.choice([1] * 15 + [2, 3])
            offset += rng.choice([1] * 200 + [2, 65, 700])
    return rows


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    commits = []
    for topic, partition, offset, _, _, arrived_at in rng.sample(messages, 400):
        group = rng.choice(["raw_counter", "day_counter", "audit"])
        offset_text = rng.choice(
            [str(offset + rng.randrange(-20, 40))] * 9 + [rng.choice(EDGE_CASE_OFFSETS)]
        )
        committed_at = arrived_at + timedelta(
            seconds=rng.choice([0, 0.5, 60, 3_600, 3_601, -100])
        )
        if (group, topic) != ("raw_counter", "annex") and (group, partition) != (
            "day_counter",
            7,
        ):
            commits.append((group, topic, partition, offset_text, committed_at))

    last_offsets = {
        ("raw_counter", "main", 0): str(2**20),
        ("raw_counter", "main", 1): "none",
        ("raw_counter", "main", 7): "5",
        ("day_counter", "main", 0): str(2**20 + 1),
        ("day_counter", "main", 1): str(2**63 - 1),
        ("day_counter", "annex", 0): "-1",
        ("audit", "gone", 0): "12",
    }
    commits += [
        (*key, offset_text, to_datetime(START))
        for key, offset_text in last_offsets.items()
    ]
    return [(i * 40_000, *commit) for i, commit in enumerate(commits)]


def _generate_archive(rng: random.Random) -> list[tuple]:
    rows = []
    for capture_id in range(2_500):
        day_offset = rng.choice([rng.randrange(84)] * 9 + [50])
        capture_time = (
            START - (day_offset + 1) * 86_400 + rng.choice([0, 4, 5, 6, 23]) * 3_600
        )
        capture_time += rng.choice([0, 0, -1, 900, 1_800, -1_801])
        row = (
            capture_id,
            rng.choice([*DEVICES, None]),
            rng.choice(
                [capture_time] * 20
                + [None, 0, capture_time * 1000, 4_102_444_799, 4_102_444_800]
            ),
            rng.choice([rng.choices(ORGS, k=rng.randrange(4))] * 9 + [None]),
            rng.choice([_generate_faces(rng)] * 9 + [None]),
        )
        rows += [row] * rng.choice([1] * 15 + [2])
    return rows
