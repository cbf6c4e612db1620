"""Generate small synthetic feeds covering the edge cases their schemas allow.

IDs are drawn from small pools to produce duplicates, collisions and orphaned foreign keys, and are
skewed so that a third of all flight references point to one flight. Timestamps use coarse
intervals, so ties are common, and span a daylight-saving gap.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from flightloom.feeds import CSV_FEEDS, FEEDS, JSON_FEEDS, TIMESTAMP, Feed, Field
from flightloom.sources.tables import GLOSSARY, LEXICON, STAGED_CSV, STAGED_JSON

AIRPORTS = ["AAA", "BBB", "CCC", "DDD", "TO"]
SAMPLE_TEXTS = [
    "fog",
    "severe fog, resolved",
    "Grêle! Late crew?\nAll ready. Fog: 2 km. ",
    "no issue: category none. Стоянка занята. 搭乗口 ✈",
    " ",
]
STRING_VALUES = {
    "flight_number": ["XA1", "XA2", "Ferry 7", "from-to"],
    "allocation_status": ["ALLOCATED", "CHANGED", "RELEASED"],
    "readiness_status": ["READY", "AT_RISK", "BLOCKED"],
    "status": ["CLEARED", "PENDING"],
    "status_code": ["LATE", "ON_TIME", "EARLY", "UNKNOWN_STATUS"],
    "event_type": ["DELAY", "BOARDING", "Fog. Late crew! Gate change? All ready. Fog"],
    "severity": ["LOW", "HIGH", ""],
    "delay_reason": SAMPLE_TEXTS,
    "issue_category": SAMPLE_TEXTS,
    "recommendation": SAMPLE_TEXTS,
}
NUMERIC_VALUES = {
    "manufacture_year": [2001, 2020, 2025, 2026],
    "seating_capacity": [0, 180],
}
MINUTES = [-5, 0, 15, 16, 30, 31, 31, 600]
BASE_TIMESTAMPS = [datetime(2024, 3, 10)] * 6 + [
    datetime(2023, 12, 31, 20),
    datetime(2026, 9, 26, 20),
]
END_TO_START_COLUMN = {
    "scheduled_arrival_ts": "scheduled_departure_ts",
    "duty_end_ts": "duty_start_ts",
    "turnaround_end_ts": "turnaround_start_ts",
}


def _random_text(field_name: str, rng: random.Random) -> str:
    if field_name == "flight_id":
        value = f"FL{0 if rng.random() < 1 / 3 else rng.randrange(60)}"
    elif field_name.endswith("_id"):
        value = f"{field_name[:2].upper()}{rng.randrange(40)}"
    elif "airport" in field_name:
        value = rng.choice(AIRPORTS)
    else:
        value = rng.choice(STRING_VALUES.get(field_name, ["Y", "N", "é"]))
    return rng.choice([value] * 16 + [value.lower(), f" {value} ", f"{value}\t"])


def _random_value(field: Field, row: dict, rng: random.Random):
    if rng.random() < 0.06:
        return None
    if field.members:
        return {member: rng.choice(["x", None]) for member in field.members}
    if field.repeated:
        return rng.choices(["ops", "", None], k=rng.randrange(4))
    if field.type == TIMESTAMP:
        start = row.get(END_TO_START_COLUMN.get(field.name))
        if start:
            return start + timedelta(minutes=30 * rng.randrange(-1, 6))
        return rng.choice(BASE_TIMESTAMPS) + timedelta(minutes=30 * rng.randrange(30))
    if field.type == "string":
        return _random_text(field.name, rng)
    return rng.choice(NUMERIC_VALUES.get(field.name, MINUTES))


def generate_feed_rows(feed: Feed, num_rows: int, rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        row = {}
        for field in feed.fields:
            row[field.name] = _random_value(field, row, rng)
        rows.append(rng.choice(rows) if rows and rng.random() < 0.1 else row)
    return rows


def render_csv(rows: list[dict], line_terminator: str = "\n") -> str:
    def format_value(value) -> str:
        return "" if value is None else str(value).replace(",", ";").replace("\n", " ")

    return line_terminator.join(
        ["header", *(",".join(map(format_value, row.values())) for row in rows)]
    )


def json_content(rows: list[dict]) -> str:
    return json.dumps(rows, default=datetime.isoformat)


def _generate_staged_files(
    feeds, extension: str, render, rng: random.Random
) -> list[dict]:
    files = []
    for feed in feeds:
        for file_index, num_rows in enumerate([0, 12, 12, 12, 5]):
            content = render(generate_feed_rows(feed, num_rows, rng))
            files.append(
                {
                    "file_name": f"{feed.table}_{file_index}.{extension}",
                    "feed": feed.table,
                    "arrived_ts": datetime(2026, 6, 1, 23, 50)
                    + file_index * timedelta(seconds=225),
                    # The last file of each feed is intentionally malformed.
                    "content": content + ",," if num_rows == 5 else content,
                }
            )
    return files


def generate_messy_tables(seed: int, rows_per_feed: int = 200) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    translations = {
        "flight": "vol",
        "from": "de",
        "to": "à",
        "ferry": "convoyage",
        "vol": "theft",
    }
    return {
        **{feed.table: generate_feed_rows(feed, rows_per_feed, rng) for feed in FEEDS},
        FEEDS[0].table: generate_feed_rows(FEEDS[0], rows_per_feed // 3, rng),
        STAGED_CSV: _generate_staged_files(
            CSV_FEEDS,
            "csv",
            lambda rows: render_csv(rows, rng.choice(["\n", "\r\n"])),
            rng,
        ),
        STAGED_JSON: _generate_staged_files(JSON_FEEDS, "json", json_content, rng),
        LEXICON: [
            {"term": term, "weight": weight}
            for term, weight in {
                "delay": -2,
                "fog": -2,
                "grêle": -3,
                "ready": 2,
                "all": 0,
            }.items()
        ],
        GLOSSARY: [
            {
                "term": term,
                "from_lang": "en",
                "to_lang": language,
                "replacement": translation + suffix,
            }
            for term, translation in translations.items()
            for language, suffix in (("fr", ""), ("es", "o"))
        ],
    }
