"""A small input dataset covering edge cases. All values are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path
from feedlens.operators.export_lines import FIELDS_BY_SERVICE
from feedlens.sources.schemas import EXPERIMENTS, SCHEMAS
from tests.support import Record, to_datetime, day, message, view

START = to_datetime("2023-08-21")
NOW = to_datetime("2023-10-20 18:07")
HOT_USER = 7
USERS = [*range(1, 140), 0, -1, -(2**63), 2**63 - 1, 2**40]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "unknown",
    "all",
    "ios",
    "Android ",
    "a\tb",
    'say "hi"\\',
    "two\nlines",
]
EDGE_CASE_STRINGS += [
    "cr\r\nlf",
    "\\N",
    "#1",
    "Планшет ✓",
    "\U0001f600",
    "～",
    "x" * 1500,
]
EDGE_CASE_VALUES = {
    "gender": [None, 9],
    "age": [None, -1, 999],
    "os": EDGE_CASE_STRINGS,
    "source": [None, "", "Ads", " organic", "unknown", "all", "ads", "organic"],
    "exp_group": [None, 0, 1, 2, 3, -1],
    "action": [None, "", "View", "like ", "share"],
    "post_id": [None, -5],
    "receiver_id": [None, 10**15],
}
# Boundaries of every period used by a job, skewed clocks, and times that fall in DST gaps.
EDGE_CASE_TIMESTAMPS = [
    to_datetime(text) + timedelta(microseconds=offset)
    for text in (
        *(
            "2023-08-21",
            "2023-09-01",
            "2023-09-20",
            "2023-09-21",
            "2023-09-28",
            "2023-10-05",
        ),
        *(
            "2023-10-12",
            "2023-10-13",
            "2023-10-16",
            "2023-10-19",
            "2023-10-20",
            "2023-10-21",
        ),
        *(
            "2023-10-20 17:45",
            "2023-10-20 18:00",
            "2023-08-01",
            "1970-01-01",
            "2024-10-01",
        ),
        *("2023-09-03 00:30", "2023-10-01 02:15", "2023-12-05"),
    )
    for offset in (-1, 0)
]
LOAD_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-90.5, 0.25, 899, 900, 1800, 3600 * 30, 3600 * 47, 86400 * 5)
]


def _inject_edge_cases(row: Record, rng: random.Random) -> Record:
    edge_values = {
        name: rng.choice(EDGE_CASE_VALUES[name])
        for name in row
        if name in EDGE_CASE_VALUES
    }
    row = {
        **row,
        **{name: value for name, value in edge_values.items() if rng.random() < 0.04},
    }
    if rng.random() < 0.03:
        row["time"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    delay = rng.choice(LOAD_DELAYS) if rng.random() < 0.2 else timedelta()
    return {
        **row,
        "loaded_at": min(max(row["time"] + delay, START), NOW + timedelta(hours=1)),
    }


def _generate_logs(rng: random.Random) -> tuple[list[Record], list[Record]]:
    feed, messages = [], []
    for index, user_id in enumerate(USERS):
        profile = {
            "gender": index % 2,
            "age": rng.choice([20, 21, 35, None]),
            "os": (
                EDGE_CASE_STRINGS[index]
                if index < len(EDGE_CASE_STRINGS)
                else rng.choice(["iOS", "Android"])
            ),
            "source": rng.choice(["ads", "organic"]),
        }
        signup_time = START + (NOW - START) * (
            0 if user_id == HOT_USER else rng.random()
        )
        for _ in range(700 if user_id == HOT_USER else rng.randint(1, 20)):
            event_time = signup_time + (NOW - signup_time) * rng.random()
            for _ in range(rng.randint(0, 5)):
                action = "like" if rng.random() < 0.25 else "view"
                attributes = {
                    "post_id": rng.randint(1, 25),
                    "exp_group": index % 5,
                    **profile,
                }
                feed.append(
                    _inject_edge_cases(
                        view(user_id, event_time, action=action, **attributes), rng
                    )
                )
            for _ in range(rng.randint(0, 2) if index % 3 else 0):
                receiver_id = USERS[(index + rng.randint(-3, 3)) % len(USERS)]
                messages.append(
                    _inject_edge_cases(
                        message(user_id, receiver_id, event_time, **profile), rng
                    )
                )
    for log in (feed, messages):
        duplicates, redelivered = rng.sample(log, 60), rng.sample(log, 30)
        log += duplicates + [{**row, "loaded_at": NOW} for row in redelivered]
        rng.shuffle(log)
    return feed, messages


def _generate_event_lines(
    logs: dict[str, list[Record]], rng: random.Random
) -> list[Record]:
    # Synthetic, deliberately corrupted field values.
    corrupt_values = [
        "",
        "\\N",
        " 1",
        "+1",
        "1.0",
        "-",
        "-0",
        "007",
        "２７",
        "1\n",
        "user_id",
        "View",
    ]
    corrupt_values += [
        str(2**31),
        str(2**63),
        str(-(2**63)),
        "2023-02-29 10:00:00",
        "2023-10-07",
    ]
    corrupt_values += [
        "2023-10-07T10:00:00",
        "2023-10-07 24:00:00",
        "0000-01-01 00:00:00",
    ]
    raw_lines = [("other", "1\t2"), ("Feed", None)]
    for service, log in logs.items():
        raw_lines += [
            (service, line)
            for line in (None, "", "\t".join(FIELDS_BY_SERVICE[service]))
        ]
        for row in rng.sample(
            [row for row in log if row["time"] >= to_datetime("2023-10-15")], 150
        ):
            row["time"] = row["time"].replace(microsecond=0)
            fields = [
                "\\N" if row[name] is None else str(row[name])
                for name in FIELDS_BY_SERVICE[service]
            ]
            if rng.random() < 0.6:
                fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
            fields = rng.choices([fields, fields[:-1], [*fields, ""]], [18, 1, 1])[0]
            raw_lines += [(service, "\t".join(fields))] * rng.choice([1, 1, 2])
    return [
        {
            "line_id": n,
            "file_name": f"{service}-{n % 3}.tsv",
            "service": service,
            "raw_line": line,
        }
        for n, (service, line) in enumerate(raw_lines)
    ]


def _generate_experiments() -> list[Record]:
    rows = [
        (1, "plain", day("2023-09-28"), day("2023-10-04"), 1, 2),
        (2, None, day("2023-09-01"), None, 2, 0),
        (3, "one day", day("2023-10-01"), day("2023-10-01"), 1, 3),
        (4, "empty arm", day("2023-10-05"), day("2023-10-11"), 0, 7),
        (5, "same arm twice", day("2023-10-05"), day("2023-10-25"), 3, 3),
        (6, "ends before it starts", day("2023-10-05"), day("2023-10-01"), 0, 1),
        (7, "planned", day("2023-12-04"), day("2023-12-10"), 0, 1),
    ]
    return [dict(zip(SCHEMAS[EXPERIMENTS], row)) for row in rows]
