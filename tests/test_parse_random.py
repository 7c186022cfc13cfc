"""Randomised payloads: Spark's parse equals the brute-force standard-library parser.

The payloads are made up for the test from a seeded grammar: objects with
random keys and value types, assorted time and number shapes, and damaged
payloads (truncated, trailing text, non-objects, invalid UTF-8).
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from test_parse import as_utc, brute_force

from hitlog.functions.wire import parse_records
from hitlog.schema import RECORD_SCHEMA
from hitlog.session import configure

FIELDS = ["host", "time", "method", "url", "response", "bytes", "referrer", "referer", "useragent", "latency", "extra"]

TIMES = [
    "2025-01-23T21:00:00Z",
    "2025-01-23T21:00:00.5Z",
    "2025-01-23 21:00:00.123456+00:00",
    "2025-01-23T23:30:00.000001+02:30",
    "2025-01-23T13:00:00-08:00",
    "2025-01-23T21:00:00",
    "2025-01-23 21:00:00.25",
    "2024-02-29T00:00:00Z",
    "2025-02-29T00:00:00Z",
    "2025-01-23T24:00:00Z",
    "2025-01-23",
    "2025-01-23T21:00Z",
    "23/Jan/2025:21:00:00 +0000",
    "1737666000",
    "bad",
    "",
    " 2025-01-23T21:00:00Z",
]

NUMBER_TEXTS = ["512", " 512 ", "+7", "-3", "0", "12.7", "1e3", "-", "", "abc", "2147483647", "2147483648", "-2147483648", "٣"]


def random_text(rng: random.Random) -> str:
    alphabet = "abcXYZ/ ?=&%é€中\\\"'\t"
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))


def random_value(rng: random.Random, key: str):
    kind = rng.random()
    if key == "time" and kind < 0.7:
        return rng.choice(TIMES)
    if key in ("bytes", "response", "latency") and kind < 0.5:
        return rng.choice(NUMBER_TEXTS)
    if kind < 0.25:
        return random_text(rng)
    if kind < 0.45:
        return rng.choice([0, 7, -3, 404, 500, 2**31 - 1, 2**31, -(2**31), 10**20])
    if kind < 0.55:
        return round(rng.uniform(-1000, 1000), rng.randint(1, 3))
    if kind < 0.62:
        return rng.choice([True, False])
    if kind < 0.72:
        return None
    if kind < 0.8:
        return {"z": rng.randint(0, 9)}
    if kind < 0.85:
        return [1, "a"]
    return rng.choice(["GET", "get ", "/a", "200", "oops"])


def random_payload(rng: random.Random) -> bytes | None:
    keys = rng.sample(FIELDS, rng.randint(0, len(FIELDS)))
    obj = {k: random_value(rng, k) for k in keys}
    text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
    damage = rng.random()
    if damage < 0.06:
        text = text[: rng.randint(0, max(0, len(text) - 1))]
    elif damage < 0.09:
        text = text + " trailing"
    elif damage < 0.12:
        text = "[" + text + "]"
    elif damage < 0.14:
        text = json.dumps(random_text(rng))
    elif damage < 0.16:
        text = "  " + text + "\n"
    elif damage < 0.18:
        return None
    data = text.encode("utf-8")
    if rng.random() < 0.03:
        data = data[:1] + b"\xff" + data[1:]
    return data


def test_random_payloads_match_brute_force(spark):
    configure(spark)
    rng = random.Random(20250123)
    payloads = [random_payload(rng) for _ in range(3000)]
    records = spark.createDataFrame(
        [(None, p, "web-access", 0, i, datetime(2025, 1, 23, 22), 1) for i, p in enumerate(payloads)],
        RECORD_SCHEMA,
    )
    parsed = parse_records(records.repartition(4), keep=["offset"]).collect()
    assert len(parsed) == len(payloads)
    mismatches = []
    for row in parsed:
        want = brute_force(payloads[row["offset"]])
        got = row.asDict()
        got["time"] = as_utc(got["time"])
        for key, expected in want.items():
            if expected != "<nested>" and got[key] != expected:
                mismatches.append((row["offset"], key, got[key], expected, payloads[row["offset"]]))
    assert not mismatches, mismatches[:5]
