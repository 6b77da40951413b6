"""Small tables of edge cases: unusual keys, nulls, duplicates, ties, cycles and hot keys.

All data is synthetic, including the corrupted bodies and malformed JSON.
"""

from __future__ import annotations

import json
from random import Random
from urllib.parse import quote

from tests.support import at, append_crc32, make_byte_sequence, make_valid_body

EDGE_CASE_KEYS = [
    *[
        "",
        "z",
        "Z",
        "é",
        "00",
        "0a-x",
        "AB1",
        "ab1",
        "Ab1",
        "_t",
        "_tmp/a",
        "_Tx",
        "xt",
        ".a1",
        "*a1",
        "1'x",
        "()",
    ],
    *[
        "a/b",
        "/root",
        "../x",
        "./x",
        " lead",
        "a b",
        "~home",
        "éa1",
        "aé",
        "📁/a",
        "ab📁",
        "ab～",
        "ab\U0010ffff",
    ],
    *[
        "ab",
        "ab/",
        "ab/c",
        "ab/c/d",
        "ab//c",
        "ab/.",
        "ab/c ",
        "ab c%20+",
        "cd/x",
        "cd/y/x",
        "cd/X",
        "cd.gz",
    ],
    *[
        "café",
        "cafe\u0301",
        "caK",
        "ca\u212a",
        "ab;",
        "ab\u037e",
        "ab\nline",
        "ab\r\nline",
        "ab\rline",
        "ab\0nul",
    ],
    *[
        'ab"quoted", \\',
        'ab""',
        "\ufeffab",
        "#hash",
        "007",
        "1e5",
        "null",
        "NULL",
        "object_key",
        "ab\t",
    ],
    *[
        "lo/" + "n" * 300,
        "lo/" + "é" * 128,
        "lo/" + "/".join(["folder"] * 160),
        "lo",
        "lo/ok",
    ],
]
SKEWED_KEYS = [
    f"logs/app/2025/{day:02d}/{part}.gz" for day in range(12) for part in range(4)
] + ["deep/" + "x" * length for length in range(70)]
BUCKETS = ["a", "b", "c", "d", "e", "A", "ü"]
STYLES = [
    None,
    "all",
    "ALL",
    "hex",
    "Hex",
    "numeric",
    "letters",
    "nonnumeric",
    "alphanumerics",
    "",
    " all",
    "octal",
]
METADATA = [
    None,
    {},
    {"a": ""},
    {"a": None},
    {"a": "1", "B": "2"},
    {"B": "2", "a": "1"},
    {"a": "1;B=2"},
    {"é": "値"},
]

# Two different bodies with the same MD5, from the published collision of Wang and Yu.
MD5_COLLISION_PAIR = [
    bytes.fromhex(
        "d131dd02c5e6eec4693d9a0698aff95c2fcab58712467eab4004583eb8fb7f8955ad340609f4b30283e488832571415a"
        "085125e8f7cdc99fd91dbdf280373c5bd8823e3156348f5bae6dacd436c919c6dd53e2b487da03fd02396306d248cda0"
        "e99f33420f577ee8ce54b67080a80d1ec69821bcb6a8839396f9652b6ff72a70"
    ),
    bytes.fromhex(
        "d131dd02c5e6eec4693d9a0698aff95c2fcab50712467eab4004583eb8fb7f8955ad340609f4b30283e4888325f1415a"
        "085125e8f7cdc99fd91dbd7280373c5bd8823e3156348f5bae6dacd436c919c6dd53e23487da03fd02396306d248cda0"
        "e99f33420f577ee8ce54b67080280d1ec69821bcb6a8839396f965ab6ff72a70"
    ),
]
SAMPLE_BODIES = [
    b"",
    b"\0",
    b"\xff\xfe",
    b"one",
    b"two",
    b"x" * 512,
    b"x" * 513,
    *MD5_COLLISION_PAIR,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    keys = EDGE_CASE_KEYS + SKEWED_KEYS
    runs = _generate_job_runs(rng)
    return {
        "origin_objects": _generate_objects(rng, rng.sample(keys, 150))
        + [_make_object_row("ab twin", MD5_COLLISION_PAIR[0])],
        "dest_objects": _generate_objects(rng, rng.sample(keys, 110))
        + [_make_object_row("ab twin", MD5_COLLISION_PAIR[1])],
        "test_objects": _generate_test_objects(rng),
        "key_requests": [
            (request_id, rng.choice([*keys, None, "absent", "AB"]))
            for request_id in range(200)
        ],
        "listings": _generate_listings(rng, keys),
        "list_pages": _generate_listing_pages(rng),
        "object_events": _generate_events(rng),
        "job_runs": runs,
        "transfer_log": _generate_transfer_log(rng, runs),
        "bucket_configs": [
            ("a", "s3", "north", None, "acct"),
            ("b", "Azure", None, None, ""),
            ("c", "GRID", "", "https://grid.test", "acct"),
            ("d", "s3", "", None, None),
            ("A", "grid", "north", "", "acct"),
            ("ü", " s3", "north", None, "acct"),
            ("unlisted", "azure", None, None, None),
            ("void", None),
        ],
        "sync_rules": [
            (
                100 - i,
                *(rng.choice([*BUCKETS, "unlisted", "void"]) for _ in "od"),
                rng.choice(STYLES),
            )
            for i in range(30)
        ],
        "fill_requests": [
            (
                request_id,
                rng.choice([*BUCKETS, "unlisted"]),
                rng.choice(STYLES),
                count,
                rng.choice([None, 3, 4, 64]),
            )
            for request_id, count in enumerate(
                [None, -5, 0, 1, 256, 257, 6_000_000_000, 2**63 - 1] * 3
            )
        ],
        "origin_writes": _generate_writes(rng),
        "sync_samples": _generate_samples(rng),
    }


def _make_object_row(
    key: str, body: bytes, metadata: dict | None = None, offset_days: float = 0
) -> tuple:
    return key, len(body), body, metadata, at(offset_days * 86_400)


def _generate_objects(rng: Random, keys: list[str]) -> list[tuple]:
    """Generate object rows, some with a reported size that differs from the body length."""
    objects = [
        _make_object_row(
            key, rng.choice(SAMPLE_BODIES), rng.choice(METADATA), rng.randint(-5, 14)
        )
        for key in keys
    ]
    return [
        (key, rng.choice([size, size, 3, 260]), *rest) for key, size, *rest in objects
    ]


def _generate_writes(rng: Random) -> list[tuple]:
    """Generate writes across three dates, with tied timestamps, midnight boundaries and a hot key."""
    keys = [*EDGE_CASE_KEYS, "ab twin", "new key", *["ab/c"] * 30]
    times = [-1e-6, 0, 0, 86_399.999999, 259_200, 259_201]
    bodies = {
        write_id: rng.choice(SAMPLE_BODIES) for write_id in rng.sample(range(5000), 900)
    }
    return [
        (
            write_id,
            rng.choice(keys),
            len(body),
            body,
            rng.choice(METADATA),
            at(rng.choice(times)),
        )
        for write_id, body in bodies.items()
    ]


def _generate_samples(rng: Random) -> list[tuple]:
    choices = (
        [None, 16, 64, 4900],
        [at(0)],
        [None, 0, 1000, 60_000],
        [None, 0, 99, 6000],
        [None, 0, 0, 1, 70],
    )
    samples = [
        (i, 1, *rng.sample(BUCKETS[:4], 2), *map(rng.choice, choices))
        for i in range(300)
    ]
    return samples + samples[:40]


def _generate_test_objects(rng: Random) -> list[tuple]:
    def flip_bits(body: bytes, *positions: int) -> bytes:
        return bytes(
            byte ^ (position in positions) for position, byte in enumerate(body)
        )

    bodies = [
        b"",
        b"\0",
        b"\0\1\2",
        make_byte_sequence(4),
        append_crc32(b"other"),
        b"plain text",
        *MD5_COLLISION_PAIR,
    ]
    for size in (4, 5, 8, 260, 261, 1024):
        body = make_valid_body(size)
        bodies += [
            body,
            body,
            make_byte_sequence(size),
            flip_bits(body, size - 1),
            flip_bits(body, 0),
            flip_bits(body, 1, size - 2),
        ]
    keys = EDGE_CASE_KEYS[:20] + [
        f"{rng.choice(['00', '01', '0a', 'ff', 'FF'])}-{i}" for i in range(300)
    ]
    return [
        _make_object_row(key, bodies[i % len(bodies)]) for i, key in enumerate(keys)
    ]


def _generate_listings(rng: Random, keys: list[str]) -> list[tuple]:
    def make_entry(bucket: str, key: str) -> tuple:
        size = rng.choice([None, 0, 7, 2**29, 2**30, 2**37])
        digest = rng.choice([None, "", "m1", "m1", "M1"])
        return bucket, key, size, digest, rng.choice([None, at(0), at(60.000001)])

    entries = [
        make_entry(bucket, key)
        for bucket in BUCKETS
        for key in rng.sample(keys, rng.randint(20, len(keys)))
    ]
    hot_key_entries = [
        make_entry("a", "locks/heartbeat") for _ in range(len(entries) // 2)
    ]
    return (
        entries
        + hot_key_entries
        + rng.sample(entries, 100)
        + [make_entry("tiny", "/"), make_entry("tiny", "é")]
    )


def _generate_listing_pages(rng: Random) -> list[tuple]:
    uris = [f"https://host/bucket/{quote(key, safe='/+')}" for key in EDGE_CASE_KEYS]
    uris += [
        f"https://host/bucket/{text}"
        for text in ("%", "%zz", "%4", "%ff", "%C3", "%2541", "%EF%BF%BD", "%+1", "é")
    ]
    entries = [{"key": key} for key in EDGE_CASE_KEYS] + [
        {"uri": uri} for uri in [*uris, "https://host/bucket"]
    ]
    entries += [
        {"key": 7},
        {"key": None, "uri": uris[5]},
        {"key": "", "uri": uris[5]},
        {"folder": "x"},
    ]

    def make_payload() -> str | None:
        sized_entries = [
            entry | {"size": rng.choice([1, 2**40, None, "9", 9.5])}
            for entry in rng.sample(entries, 8)
        ]
        text = json.dumps(
            {"entries": [*sized_entries, rng.choice([5, None, "text", [], {}])]},
            ensure_ascii=rng.random() < 0.5,
        )
        malformed = [
            None,
            "",
            "{}",
            "[]",
            "null",
            '{"entries": {}}',
            f"[{text}]",
            text[:-1],
            text + "x",
            text + text,
        ]
        return (
            rng.choice([text, f" {text}\n"])
            if rng.random() < 0.7
            else rng.choice(malformed)
        )

    markers = [None, "", "m1", "m2", "m3", "M1"]
    return [
        (
            listing_id,
            rng.choice("ab"),
            "ab",
            *(rng.choice(markers) for _ in "mn"),
            status,
            make_payload(),
            at(rng.randint(0, 1)),
        )
        for listing_id in range(60)
        for status in rng.choices([200, 200, 200, 200, 503, None], k=rng.randint(1, 9))
    ]


_HOT_KEYS = ["locks/heartbeat"] * 4 + ["ab", "Ab", "ab ", "é", "", "cd/x"]


def _random_event_time(rng: Random) -> float:
    """Return an offset in seconds. Values often tie or are exactly a minute or an hour apart."""
    minute_start = rng.choice([-3600, 0, 3600, 7200, 86_340]) + 60 * rng.randint(0, 4)
    return minute_start + rng.choice([0, 0, 0, 1e-6, 30])


def _generate_events(rng: Random) -> list[tuple]:
    events = []
    for event_id in rng.sample(range(1000), 400):
        event_time = _random_event_time(rng)
        event_type = rng.choice(["put", "put", "delete", "tag", "PUT"])
        size_and_digest = rng.choice([None, 5, 2**40]), rng.choice([None, "m1", "m2"])
        published_at = at(event_time + rng.choice([0, 600, 600.000001, 400_000]))
        events.append(
            (
                event_id,
                rng.choice(BUCKETS),
                rng.choice(_HOT_KEYS),
                event_type,
                *size_and_digest,
                at(event_time),
                published_at,
            )
        )
    return rng.sample(events + events[:60], 460)


def _generate_job_runs(rng: Random) -> list[tuple]:
    return [
        (
            run_id,
            rng.choice(["sync", "sync", "sync", "empty"]),
            rng.choice(BUCKETS),
            rng.choice([*BUCKETS, None]),
            rng.choice(STYLES),
            rng.choice([None, False, False, True]),
            rng.choice([None, False, True]),
            rng.choice([None, 0, 64, 4900]),
            at(0),
            rng.choice([None, at(0), at(-1), at(0.3), at(2.5)]),
        )
        for run_id in range(40)
    ]


def _generate_transfer_log(rng: Random, runs: list[tuple]) -> list[tuple]:
    entries = [
        (
            entry_id,
            rng.randrange(len(runs) + 2),
            rng.choice(_HOT_KEYS),
            rng.choice(["copy", "copy", "copy", "delete", "put"]),
            rng.choice(["ok", "ok", "failed", "failed", "planned", "conflict"]),
            rng.randint(1, 3),
            rng.choice([None, 0, 10, 2**37]),
            rng.choice([None, "503 slow down", "403 denied\n\tat frame"]),
            at(_random_event_time(rng)),
            rng.choice([None, 0, 1, 30_000, 60_000, 3_600_000]),
        )
        for entry_id in rng.sample(range(5000), 900)
    ]
    return rng.sample(entries + entries[:100], 1000)
