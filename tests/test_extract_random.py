"""Randomised extract text: typing equals a plain-Python statement of the same rules.

The text values are made up for the test from a seeded grammar of signs,
digits, fractions, white space, exponents and junk.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timezone

from hitlog.schema import EXTRACT_TEXT_SCHEMA
from hitlog.session import configure
from hitlog.sources.extract import type_extract

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?", re.ASCII)
WHOLE = re.compile(r"\s*([+-]?)(\d*)(\.0*)?\s*", re.ASCII)
DECIMAL = re.compile(r"\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*", re.ASCII)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def expected_time(text):
    if not text or not ISO.fullmatch(text):
        return None
    try:
        moment = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return (moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)


def expected_bytes(text):
    match = WHOLE.fullmatch(text) if text else None
    if not match or not re.search(r"\d", text, re.ASCII):
        return None
    value = int(match.group(1) + (match.group(2) or "0"))
    return value if INT_MIN <= value <= INT_MAX else None


def expected_latency(text):
    match = DECIMAL.fullmatch(text) if text else None
    return float(match.group(1)) if match else None


def random_number_text(rng: random.Random) -> str:
    parts = [rng.choice(["", "", "+", "-"]), "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 11)))]
    if rng.random() < 0.5:
        parts.append("." + "".join(rng.choice("00000123") for _ in range(rng.randint(0, 12))))
    if rng.random() < 0.05:
        parts.append(rng.choice(["e3", "E-2", "x", "٣", ","]))
    text = "".join(parts)
    pad = rng.choice(["", "", " ", "\t", "  "])
    return rng.choice([text, pad + text, text + pad, rng.choice(["", "n/a", "NaN", ".", "-", "1e3", "Infinity"])])


def random_time_text(rng: random.Random) -> str:
    day = f"2025-{rng.randint(1, 13):02d}-{rng.randint(1, 31):02d}"
    clock = f"{rng.randint(0, 24):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
    fraction = rng.choice(["", ".5", ".123", ".123456"])
    zone = rng.choice(["", "Z", "+00:00", "-08:00", "+05:30", "+14:00"])
    text = day + rng.choice(["T", " "]) + clock + fraction + zone
    return rng.choice([text, text, text, "NaT", "bad", "", text[:10], " " + text, text + "\n", text + " "])


def test_random_extract_text_matches_the_rules(spark):
    configure(spark)
    rng = random.Random(7)
    lines = [
        (f"h{i}", random_time_text(rng), None, "GET", "/", "200", random_number_text(rng), "-", "ua", random_number_text(rng))
        for i in range(4000)
    ]
    text = spark.createDataFrame(lines, EXTRACT_TEXT_SCHEMA)
    typed = {r["host"]: r for r in type_extract(text).select("host", "time", "bytes", "latency").collect()}
    mismatches = []
    for host, time_text, _, _, _, _, bytes_text, _, _, latency_text in lines:
        row = typed[host]
        got_time = None if row["time"] is None else row["time"].astimezone(timezone.utc)
        for name, got, want in (
            ("time", got_time, expected_time(time_text)),
            ("bytes", row["bytes"], expected_bytes(bytes_text)),
            ("latency", row["latency"], expected_latency(latency_text)),
        ):
            if got != want:
                mismatches.append((name, time_text if name == "time" else bytes_text if name == "bytes" else latency_text, got, want))
    assert not mismatches, mismatches[:8]
